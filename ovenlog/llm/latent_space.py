"""Latent semantic analysis of passages using a distributed randomised SVD (Halko et al., 2011).

The matrix A has one TF-IDF row per passage and is never materialized. The first pass accumulates term
frequencies and a sparse random sign sketch of A, whose orthonormal basis Q approximately spans A's top
right singular vectors. The second accumulates the Gram matrix of AQ, whose eigenvectors rotate Q into
those vectors. Each task emits a fixed-size partial aggregate, regardless of how many passages it reads.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id

from ovenlog.llm.batches import split_by_text_bytes
from ovenlog.llm.passages import (
    NO_TERM,
    Passages,
    HashedWords,
    split_passages,
    mix64,
    hash_words,
)

TEXT_BYTES_PER_SLICE = 2 * 2**20
# Half-passages embedded per step, chosen so that their vectors fit in the CPU cache.
HALVES_PER_STEP = 128
SUMS_PER_GROUP = 256
SIGNS_PER_PASSAGE = 4


@dataclass(frozen=True)
class SpaceSettings:
    """Passage size and latent space dimensions. The broadcast matrix has ``n_terms * rank`` floats."""

    half_words: int = 12
    n_terms: int = 2**14
    rank: int = 128
    oversampling: int = 16

    def passages(self, words: HashedWords) -> Passages:
        """Split hashed words into passages using these settings."""
        return split_passages(words, self.half_words, self.n_terms)


@dataclass(frozen=True)
class LatentSpace:
    """A fitted LSA model: the top singular values and IDF-weighted right singular vectors, one row per term.

    Passages are projected without rescaling, so their cosine similarity to a passage that lies in the space
    is at least their TF-IDF cosine, regardless of how small the benchmark is or how often it has leaked.
    """

    settings: SpaceSettings
    singular_values: np.ndarray
    term_vectors: np.ndarray

    def directions(self, passages: Passages) -> np.ndarray:
        """Return L2-normalised passage embeddings, whose dot products are cosine similarities."""
        vectors = _embed(passages, self.term_vectors)
        vectors /= np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-12)[
            :, None
        ]
        return vectors


def fit_latent_space(
    datasets: Sequence[DataFrame], settings: SpaceSettings = SpaceSettings()
) -> LatentSpace:
    """Fit an LSA model on all passages in the ``text`` column of the given datasets.

    Rows are scaled to weight each dataset equally, so that a large corpus does not dominate a small benchmark.
    IDF is based on the number of half-passages containing a term, across all datasets.
    """
    texts = [df.select(coalesce("text", lit("")).alias("text")) for df in datasets]
    width = settings.rank + settings.oversampling
    sums = [
        _tree_aggregate(
            df, partial(_accumulate_sketch, settings), (width + 1, settings.n_terms)
        )
        for df in texts
    ]
    n_halves = [total[-1, NO_TERM] for total in sums]
    weights = [1 / max(count, 1) for count in n_halves]
    idf = np.log1p(sum(n_halves) / np.maximum(sum(total[-1] for total in sums), 1))
    idf[NO_TERM] = 0

    sketch = (
        sum(total[:-1] * math.sqrt(weight) for total, weight in zip(sums, weights))
        * idf
    )
    weighted_basis = np.ascontiguousarray(
        np.linalg.qr(sketch.T)[0] * idf[:, None], np.float32
    )
    grams = [
        _tree_aggregate(
            df, partial(_accumulate_gram, settings, weighted_basis), (width, width)
        )
        for df in texts
    ]
    eigenvalues, eigenvectors = np.linalg.eigh(
        sum(gram * weight for gram, weight in zip(grams, weights))
    )
    top_indices = np.argsort(-eigenvalues)[: settings.rank]
    term_vectors = np.ascontiguousarray(
        weighted_basis @ eigenvectors[:, top_indices], np.float32
    )
    return LatentSpace(
        settings, np.sqrt(np.maximum(eigenvalues[top_indices], 0)), term_vectors
    )


def _accumulate_sketch(
    settings: SpaceSettings, texts: pa.Array, total: np.ndarray
) -> None:
    """Add each passage to a few sketch rows of ``total``, and accumulate term counts in the last row.

    Rows and signs are chosen by hashing the passage's source text and offset.
    """
    words = hash_words(texts)
    passages = settings.passages(words)
    counts = np.bincount(passages.halves.ravel(), minlength=settings.n_terms)
    counts[NO_TERM] = len(passages.halves)
    total[-1] += counts

    prefix_sums = np.append(np.uint64(0), np.cumsum(words.hashes))
    hashes = np.diff(prefix_sums[words.offsets])[passages.text] + passages.start.astype(
        np.uint64
    )
    hashes = mix64(
        mix64(hashes)[:, None] + np.arange(SIGNS_PER_PASSAGE, dtype=np.uint64)
    )
    signed_rows = (hashes.ravel() % np.uint64(2 * (len(total) - 1))).astype(np.uint16)
    terms = passages.terms(slice(None))
    passages_by_row = np.argsort(signed_rows, kind="stable") // SIGNS_PER_PASSAGE
    for signed_row, bucket in enumerate(
        np.split(passages_by_row, np.cumsum(np.bincount(signed_rows))[:-1])
    ):
        row, is_negative = divmod(signed_row, 2)
        total[row] += (-1) ** is_negative * np.bincount(
            terms[bucket].ravel(), minlength=settings.n_terms
        )


def _accumulate_gram(
    settings: SpaceSettings,
    term_vectors: np.ndarray,
    texts: pa.Array,
    total: np.ndarray,
) -> None:
    vectors = _embed(settings.passages(hash_words(texts)), term_vectors)
    total += vectors.T @ vectors


def _embed(passages: Passages, term_vectors: np.ndarray) -> np.ndarray:
    half_vectors = np.empty((len(passages.halves), term_vectors.shape[1]), np.float32)
    for start in range(0, len(half_vectors), HALVES_PER_STEP):
        batch = slice(start, start + HALVES_PER_STEP)
        term_vectors.take(passages.halves[batch].T, axis=0).sum(
            axis=0, out=half_vectors[batch]
        )
    return (half_vectors[:-1] + half_vectors[1:]).take(passages.first_half, axis=0)


def _tree_aggregate(
    texts: DataFrame,
    seq_op: Callable[[pa.Array, np.ndarray], None],
    shape: tuple[int, int],
) -> np.ndarray:
    """Accumulate one matrix per partition with ``seq_op``, then sum them by row in a tree with bounded fan-in."""

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in split_by_text_bytes(batches, TEXT_BYTES_PER_SLICE):
            seq_op(batch["text"], total)
        rows = np.flatnonzero(total.any(axis=1))
        yield pa.record_batch(
            {
                "row": rows,
                "cells": pa.array([total[row].tobytes() for row in rows], pa.binary()),
            }
        )

    def merge_partial_sums(group: pa.Table) -> pa.Table:
        cells = sum(np.frombuffer(cells.as_buffer()) for cells in group["cells"])
        return pa.table(
            {
                "row": group["row"][:1],
                "cells": [cells.tobytes()],
                "part": group["part"][:1],
            }
        )

    sums = texts.mapInArrow(aggregate_partition, "row bigint, cells binary").withColumn(
        "part", spark_partition_id()
    )
    n_partitions = texts.rdd.getNumPartitions()
    while n_partitions > 1:
        n_partitions = math.ceil(n_partitions / SUMS_PER_GROUP)
        groups = sums.withColumn("part", col("part") % n_partitions).groupBy(
            "row", "part"
        )
        sums = groups.applyInArrow(
            merge_partial_sums, "row bigint, cells binary, part int"
        )
    total = np.zeros(shape)
    for row, cells, _ in sums.collect():
        total[row] += np.frombuffer(cells)
    return total
