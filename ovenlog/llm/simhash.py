"""Near-duplicate detection with SimHash, using meet-in-the-middle Hamming ball hashing.

Two fingerprints are within a given Hamming distance if and only if their balls of half that radius
intersect. Each distinct fingerprint is therefore exploded into the variants in its ball, which serve as
shuffle keys. However many duplicates a text has, the number of fingerprints per variant is bounded by
the ball size: 65 for a distance of 2.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
)
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from ovenlog.llm.documents import document_key, null_to_empty, row_struct, exclude_keys
from ovenlog.operators.components import find_connected_components
from ovenlog.operators.joins import salted_join
from ovenlog.session import materialize

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
# Each fingerprint expands to 2,081 variants at this distance, and to 43,745 at the next.
MAX_RADIUS = 4
HASH_SEED = 42


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a signed long) and ``component_id`` for every row.

    Fingerprints are connected if they differ in at most ``max_distance`` bits. ``component_id`` is the
    smallest id in the connected component, with nulls last. A text with no words has fingerprint 0 and is
    matched like any other. Duplicate rows get identical results, and long texts are not truncated. Other
    columns are ignored, and empty input returns no rows.
    """
    grouped = _with_representatives(
        materialize(compute_fingerprints(docs, shingle_words)), max_distance
    )
    return grouped.select(
        "key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one full row per :func:`group_near_duplicates` component: the one with the smallest id."""
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    deduped = exclude_keys(
        docs,
        _with_representatives(fingerprints, max_distance).filter(
            col("key") != col("leader")
        ),
    )
    if fingerprints.groupBy("key").count().filter(col("count") > 1).isEmpty():
        return deduped
    return (
        deduped.select(row_struct(), document_key().alias("key"))
        .dropDuplicates(["key"])
        .select("row.*")
    )


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Compute each row's ``key`` and SimHash ``fingerprint`` without a shuffle.

    ASCII letters are lowercased, and each shingle of ``shingle_words`` consecutive words is joined with
    spaces and hashed with XXH64 (seed 42). A shorter text forms a single shingle. A fingerprint bit is set
    if it is set in more than half of the hashes.
    """
    texts = docs.select(
        document_key().alias("key"), null_to_empty().cast("binary").alias("text")
    )
    schema = StructType([texts.schema["key"]]).add("fingerprint", "long")
    return texts.mapInArrow(partial(_fingerprint_batches, shingle_words), schema)


def build_fingerprint_edges(
    distinct_df: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Build edges (``a``, ``b``) that connect all fingerprints in ``distinct_df`` within ``max_distance`` bits.

    Fingerprints that share a variant are paired only with the one nearest to that variant. This preserves
    connectivity: a matching pair has a variant at its midpoint, and any fingerprint at least as near to
    that variant as both also matches both. Candidate pairs are verified because the ball radius is rounded
    up for odd distances.
    """
    if not 0 <= max_distance <= MAX_RADIUS:
        raise ValueError(
            f"max_distance must be from 0 to {MAX_RADIUS}, not {max_distance}."
        )
    exploded = distinct_df.select(
        "fingerprint",
        explode(lit(_hamming_ball_masks((max_distance + 1) // 2))).alias("flips"),
    )
    variants = exploded.select(
        "fingerprint", expr("fingerprint ^ flips").alias("variant")
    )
    variant_window = Window.partitionBy("variant").orderBy(
        expr("bit_count(fingerprint ^ variant)"), "fingerprint"
    )
    nearest = first("fingerprint").over(
        variant_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    candidate_pairs = variants.select(col("fingerprint").alias("a"), nearest.alias("b"))
    return (
        candidate_pairs.filter(expr("bit_count(a ^ b)").between(1, max_distance))
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )


def _fingerprint_batches(
    shingle_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = np.fromiter(
            (_fingerprint(text.as_py(), shingle_words) for text in batch["text"]),
            np.int64,
        )
        yield pa.record_batch([batch["key"], fingerprints], ["key", "fingerprint"])


def _fingerprint(text: bytes, shingle_words: int) -> np.int64:
    """Compute the SimHash of a text. Takes bytes so that lowercasing and whitespace splitting are ASCII-only."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0]


def _with_representatives(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add a ``leader`` column holding the smallest key in each document's connected component."""
    distinct_df = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("first"))
    )
    roots = find_connected_components(
        build_fingerprint_edges(distinct_df, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    components = distinct_df.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    components = materialize(components)
    representatives = components.groupBy("root").agg(F.min("first").alias("leader"))
    lookup = salted_join(
        components, representatives, ["root"], spread_by="fingerprint"
    ).select("fingerprint", "leader")
    return salted_join(fingerprints, lookup, ["fingerprint"], spread_by="key")


def _hamming_ball_masks(radius: int) -> np.ndarray:
    """Return all bitmasks with at most ``radius`` bits set, as signed longs."""
    masks = [
        sum(1 << bit for bit in bits)
        for size in range(radius + 1)
        for bits in combinations(range(BITS), size)
    ]
    return np.array(masks, np.uint64).view(np.int64)
