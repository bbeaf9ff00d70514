"""Broadcast and salted joins for skewed join keys.

Adaptive query execution (AQE) alone is not enough. It detects skew by compressed partition size, which hides
hot keys caused by duplicate rows, and it discovers that one side is small only after shuffling both.
"""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)

MAX_BROADCAST_BYTES = 32 * 2**20
BYTES_PER_VALUE = 8
BYTES_PER_HASH = 32

# A key is hot if this many keys of its size would fill an average partition. This also bounds the hot key count.
HOT_KEYS_PER_PARTITION = 10
# Keys with fewer rows cannot overload a task, regardless of their share of the data.
MIN_HOT_ROWS = 20_000
SAMPLED_SHARE = 0.005
# Use many small salt buckets per partition to smooth out uneven hash distribution.
SALTS_PER_PARTITION = 16


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether ``df`` is small enough to broadcast, sizing each row as text plus eight bytes per column.

    If Spark's size estimate exceeds the limit, count the rows first. This rules out most large inputs
    without reading any columns.
    """
    min_row_bytes = BYTES_PER_VALUE * len(df.columns)
    if (
        _estimate_size_bytes(df) > MAX_BROADCAST_BYTES
        and df.count() * min_row_bytes > MAX_BROADCAST_BYTES
    ):
        return False
    row_bytes = octet_length(struct("*").cast("string")) + min_row_bytes
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def hashes_fit_broadcast(n_hashes: int) -> bool:
    """Check whether ``n_hashes`` 64-bit hashes fit within the broadcast limit."""
    return n_hashes * BYTES_PER_HASH <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` fits. The size check evaluates it, so pass a scan or materialized DataFrame."""
    return broadcast(df) if fits_broadcast(df) else df


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    spread_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a much smaller ``lookup``, using a broadcast join if it fits and a salted join otherwise.

    Either side may be read twice, and should be a scan or materialized.
    """
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(key), how)
    return salted_join(df, lookup, key, spread_by, how)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    spread_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join ``df`` to a ``lookup`` of any size with one or a few rows per key, salting hot keys.

    Each hot key gets salt buckets in proportion to its share of rows. Its rows are distributed by hashing
    ``spread_by``, which should distinguish them, and its lookup rows are replicated to every bucket. The
    salt is deterministic, so task retries assign the same buckets. ``df`` is also read to detect hot keys,
    and should be a scan or materialized.
    """
    key_hash = xxhash64(*key)
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_key_shares = estimate_hot_key_shares(
        df, key_hash, HOT_KEYS_PER_PARTITION * n_partitions
    )
    if not hot_key_shares:
        return df.join(lookup, list(key), how)
    if df.select(*key).dtypes != lookup.select(*key).dtypes:
        raise TypeError(
            f"Both sides need the same types in {key}, or their hashes would differ."
        )
    salt_counts = [
        math.ceil(share * SALTS_PER_PARTITION * n_partitions)
        for share in hot_key_shares.values()
    ]
    salt_lookup = broadcast(
        df.sparkSession.createDataFrame(
            pa.table({"_hash": list(hot_key_shares), "_n_salts": salt_counts})
        )
    )
    n_salts = coalesce("_n_salts", lit(1))

    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = side.withColumn("_hash", key_hash).join(
            salt_lookup, "_hash", "left"
        )
        return with_salt_counts.withColumn("_salt", salt).drop("_hash", "_n_salts")

    salted = with_salt(df, pmod(F.hash(spread_by), n_salts))
    replicated_lookup = with_salt(lookup, explode(sequence(lit(0), n_salts - 1)))
    return salted.join(replicated_lookup, [*key, "_salt"], how).drop("_salt")


def estimate_hot_key_shares(
    df: DataFrame, key_col: Column, max_hot_keys: int
) -> dict[int, float]:
    """Estimate the share of each key that accounts for at least ``1 / max_hot_keys`` of the rows.

    Sampling error affects only performance, never query results.
    """
    sample = df.select(key_col.alias("value")).sample(SAMPLED_SHARE, seed=0)
    min_sample_count = MIN_HOT_ROWS * SAMPLED_SHARE
    frequent_keys = (
        sample.rollup("value").count().filter(col("count") >= min_sample_count)
    )
    counts = dict(
        frequent_keys.orderBy(desc("count"), asc_nulls_first("value")).take(
            max_hot_keys + 1
        )
    )
    total = counts.pop(None, 0)
    return {
        hot_key: count / total
        for hot_key, count in counts.items()
        if count * max_hot_keys >= total
    }


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
