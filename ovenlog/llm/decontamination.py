"""Benchmark decontamination: detect documents that contain verbatim or paraphrased benchmark items.

Corpus and benchmark passages are embedded in a shared latent semantic space and compared by cosine
similarity. For each similar pair, the benchmark item is aligned with the matching span of the document,
ignoring case and punctuation. The match is then classified in the ``evidence`` column as

- ``copy`` if their longest common subsequence (LCS) of words covers most of the item,
- ``paraphrase`` if the LCS covers less, but the span also contains the item's answer, or
- ``excerpt`` if they share a long word n-gram.

The benchmark is split into blocks by size and broadcast, so the documents are never shuffled.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, octet_length, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from ovenlog.llm.batches import split_by_text_bytes
from ovenlog.llm.documents import document_key, null_to_empty, exclude_keys
from ovenlog.llm.latent_space import (
    TEXT_BYTES_PER_SLICE,
    LatentSpace,
    SpaceSettings,
    fit_latent_space,
)
from ovenlog.llm.passages import NO_TERM, Passages, hash_words, mask_duplicate_terms
from ovenlog.session import materialize

BLOCK_BYTES = 8 * 2**20
ROW_OVERHEAD_BYTES = 16
PASSAGES_PER_TILE = 640

_LEAK_SCHEMA = "overlap double, cosine double, evidence string"


@dataclass(frozen=True)
class LeakRule:
    """Leak detection thresholds. The ``*_share`` fields are fractions of the item's word count.

    A passage pair is a candidate if it reaches ``min_cosine`` and shares ``min_shared_terms`` distinct terms.
    Fewer than ``min_words`` common words could occur by chance, so shorter items never flag a document.
    An item with no answer is treated as a cloze task, using its last ``answer_words`` words as the answer.
    """

    min_cosine: float = 0.4
    min_shared_terms: int = 7
    copy_share: float = 0.7
    paraphrase_share: float = 0.5
    excerpt_words: int = 13
    min_words: int = 8
    answer_words: int = 3


def mark_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    settings: SpaceSettings = SpaceSettings(),
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and the worst leak's columns (null if clean) for each row.

    See :func:`find_leaks`. The worst leak has the highest overlap, with ties broken by smallest ``item_id``.
    Null and empty texts are clean. Duplicate rows and null ids are processed normally, and long texts are
    not truncated. Other columns are ignored. Empty ``docs`` yields no rows; an empty benchmark, no leaks.
    """
    leak = struct("item_id", "overlap", "cosine", "evidence")
    worst_leak = min_by(leak, struct(-col("overlap"), leak)).alias("leak")
    leaks_by_doc = (
        find_leaks(docs, benchmark, rule, settings).groupBy("key").agg(worst_leak)
    )
    joined = docs.select(document_key().alias("key")).join(leaks_by_doc, "key", "left")
    return joined.select(
        "key.doc_id", col("leak").isNotNull().alias("contaminated"), "leak.*"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    settings: SpaceSettings = SpaceSettings(),
) -> DataFrame:
    """Drop rows that leak a benchmark item, preserving all columns."""
    return exclude_keys(
        docs, find_leaks(docs, benchmark, rule, settings).select("key").distinct()
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    settings: SpaceSettings = SpaceSettings(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row for each pair of a ``docs`` row and a ``benchmark`` item that it leaks.

    The benchmark has ``item_id``, ``text`` and optionally ``answer``; null texts and answers count as empty.
    The result has the document's ``key``, ``item_id``, ``overlap`` (the fraction of the item's words in the LCS),
    ``cosine`` and ``evidence``. The corpus is scanned once per benchmark block of about ``block_bytes``.
    """
    answer = (
        null_to_empty(col("answer").cast("string"))
        if "answer" in benchmark.columns
        else lit("")
    )
    items = benchmark.select(
        "item_id", null_to_empty().alias("text"), answer.alias("answer")
    ).distinct()
    texts = docs.select(document_key().alias("key"), null_to_empty().alias("text"))
    space = fit_latent_space([texts, items], settings)

    n_bytes = items.agg(
        F.sum(octet_length("text") + octet_length("answer") + ROW_OVERHEAD_BYTES)
    ).first()[0]
    n_blocks = math.ceil((n_bytes or 1) / block_bytes)
    blocks = (
        items.filter(pmod(xxhash64(*items.columns), lit(n_blocks)) == block)
        for block in range(n_blocks)
    )
    schema = StructType(
        [
            texts.schema["key"],
            items.schema["item_id"],
            *StructType.fromDDL(_LEAK_SCHEMA),
        ]
    )
    block_leaks = (
        texts.mapInArrow(
            partial(_find_leaks_in_batches, space, block.toArrow(), rule), schema
        )
        for block in blocks
    )
    return reduce(DataFrame.union, map(materialize, block_leaks))


def lcs_length(first: Sequence[int], second: Sequence[int]) -> int:
    """Return the longest common subsequence length, using a bit-parallel algorithm (Hyyrö, 2004)."""
    match_masks: dict[int, int] = {}
    for position, word in enumerate(first):
        match_masks[word] = match_masks.get(word, 0) | 1 << position
    row = full_mask = (1 << len(first)) - 1
    for mask in filter(None, map(match_masks.get, second)):
        matched = row & mask
        row = ((row + matched) | (row - matched)) & full_mask
    return len(first) - row.bit_count()


def score_overlap(
    item: list[int], answer: list[int], span: list[int], rule: LeakRule
) -> tuple[float, str | None]:
    """Return the fraction of an item's words found in order in a document span, and the evidence type, if any."""
    n_common = lcs_length(item, span)
    overlap = n_common / len(item)
    answer = answer or item[-rule.answer_words :]
    if n_common < rule.min_words:
        return overlap, None
    if overlap >= rule.copy_share:
        return overlap, "copy"
    if overlap >= rule.paraphrase_share and tuple(answer) in _ngrams(span, len(answer)):
        return overlap, "paraphrase"
    if n_common >= rule.excerpt_words and _ngrams(item, rule.excerpt_words) & _ngrams(
        span, rule.excerpt_words
    ):
        return overlap, "excerpt"
    return overlap, None


def _ngrams(words: list[int], length: int) -> set[tuple[int, ...]]:
    return set(zip(*(words[start:] for start in range(length))))


class _Leak(NamedTuple):
    overlap: float
    cosine: float
    evidence: str


class _BenchmarkBlock:
    """A block of benchmark items with precomputed word hashes and passage embeddings."""

    def __init__(self, space: LatentSpace, items: pa.Table, rule: LeakRule) -> None:
        self._space, self._rule = space, rule
        self._words = hash_words(items["text"].combine_chunks())
        self._answers = hash_words(items["answer"].combine_chunks())
        self._passages = space.settings.passages(self._words)
        self._directions = space.directions(self._passages)
        self._distinct_terms = mask_duplicate_terms(self._passages.terms(slice(None)))

    def leaks(self, texts: pa.Array) -> dict[tuple[int, int], _Leak]:
        """Return the highest-scoring leak for each matching (text index, item index) pair."""
        words = hash_words(texts)
        passages = self._space.settings.passages(words)
        # Adjacent passages of one leak imply the same item start offset, so deduplicate on that offset.
        alignments: dict[tuple[int, int, int], float] = {}
        for passage_idx, probe_idx, cosine in self._candidates(passages):
            offset = passages.start[passage_idx] - self._passages.start[probe_idx]
            alignment = (
                passages.text[passage_idx],
                self._passages.text[probe_idx],
                offset,
            )
            alignments[alignment] = max(cosine, alignments.get(alignment, cosine))

        leaks: dict[tuple[int, int], _Leak] = {}
        for (text_idx, item_idx, offset), cosine in alignments.items():
            item_words = self._words.of_text(item_idx).tolist()
            answer = self._answers.of_text(item_idx).tolist()
            margin = 2 * self._space.settings.half_words + len(item_words) // 4
            span = words.of_text(text_idx)[
                max(offset - margin, 0) : offset
                + len(item_words)
                + len(answer)
                + margin
            ]
            overlap, evidence = score_overlap(
                item_words, answer, span.tolist(), self._rule
            )
            if evidence:
                leak = _Leak(overlap, cosine, evidence)
                leaks[text_idx, item_idx] = max(
                    leak, leaks.get((text_idx, item_idx), leak)
                )
        return leaks

    def _candidates(self, passages: Passages) -> Iterator[tuple[int, int, float]]:
        """Yield (document passage, benchmark passage, cosine) for each candidate pair, computed in tiles."""
        embeddings = self._space.directions(passages)
        tiles = product(
            *(
                range(0, len(side), PASSAGES_PER_TILE)
                for side in (embeddings, self._directions)
            )
        )
        for row_start, col_start in tiles:
            cosines = (
                embeddings[row_start:][:PASSAGES_PER_TILE]
                @ self._directions[col_start:][:PASSAGES_PER_TILE].T
            )
            matches = np.flatnonzero(cosines >= self._rule.min_cosine)
            rows, cols = np.divmod(matches, cosines.shape[1])
            rows, cols = row_start + rows, col_start + cols
            n_shared = _count_shared_terms(
                passages.terms(rows), self._distinct_terms[cols]
            )
            mask = n_shared >= self._rule.min_shared_terms
            yield from zip(
                rows[mask].tolist(),
                cols[mask].tolist(),
                cosines.ravel()[matches[mask]].tolist(),
            )


def _count_shared_terms(terms: np.ndarray, distinct_terms: np.ndarray) -> np.ndarray:
    """Count the distinct terms shared by each pair of corresponding rows."""
    merged = np.sort(np.hstack([mask_duplicate_terms(terms), distinct_terms]), axis=1)
    return np.count_nonzero(
        (merged[:, 1:] == merged[:, :-1]) & (merged[:, 1:] != NO_TERM), axis=1
    )


def _find_leaks_in_batches(
    space: LatentSpace,
    items: pa.Table,
    rule: LeakRule,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    block = _BenchmarkBlock(space, items, rule)
    item_ids = items["item_id"].combine_chunks()
    for batch in split_by_text_bytes(batches, TEXT_BYTES_PER_SLICE):
        if leaks := block.leaks(batch["text"]):
            text_indices, item_indices = np.array(list(leaks)).T
            columns = [
                batch["key"].take(text_indices),
                item_ids.take(item_indices),
                *map(pa.array, zip(*leaks.values())),
            ]
            yield pa.record_batch(columns, ["key", "item_id", *_Leak._fields])
