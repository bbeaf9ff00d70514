"""Skew-aware exact deduplication that avoids shuffling very large duplicate groups.

Texts are duplicates if their SHA-256 digests match after removing whitespace. Misra-Gries summaries
identify candidate hot keys. These are counted exactly and their canonical records are broadcast, so
their duplicates are resolved map-side. All other rows are shuffled by digest.

The canonical record has the most code points, with ties broken by smallest ``doc_id`` (nulls last).
Null, empty and blank texts form one group. Only DataFrame functions are used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    length,
    lit,
    nth_value,
    regexp_replace,
    sha2,
    spark_partition_id,
    struct,
    xxhash64,
)

from ovenlog.llm.documents import WHITE_SPACE, null_to_empty, row_struct
from ovenlog.session import materialize

MIN_COUNTERS = 1000
# Limits each shuffled group to 1 / COUNTERS_PER_PARTITION of an average partition.
COUNTERS_PER_PARTITION = 4


def mark_exact_duplicates(docs: DataFrame, n_counters: int | None = None) -> DataFrame:
    """Return ``doc_id``, ``keep_id`` (the canonical id), ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Rows with the same id and text each count towards ``group_size`` and get the same ``kept`` flag.
    ``n_counters`` bounds the summary and broadcast sizes. By default it scales with the number of shuffle
    partitions, and it never affects the result. Texts are compared in full, regardless of length. Other
    columns are ignored, and empty input yields no rows.
    """
    digests = materialize(docs.select(*_digest_and_rank()))
    hot_keys = broadcast(_aggregate_hot_keys(digests, n_counters))
    digest_window = Window.partitionBy("digest")
    cold_rows = digests.join(hot_keys, "digest", "left_anti").withColumns(
        {
            "winner": F.min("rank").over(digest_window),
            "group_size": count("*").over(digest_window),
        }
    )
    return (
        digests.join(hot_keys, "digest")
        .unionByName(cold_rows)
        .select(
            "rank.doc_id",
            col("winner.doc_id").alias("keep_id"),
            "group_size",
            (col("rank") == col("winner")).alias("kept"),
            col("digest").alias("text_sha256"),
        )
    )


def drop_exact_duplicates(docs: DataFrame, n_counters: int | None = None) -> DataFrame:
    """Keep exactly one row per duplicate group, with all its columns, even if the canonical row is repeated."""
    hot_keys = broadcast(
        _aggregate_hot_keys(materialize(docs.select(*_digest_and_rank())), n_counters)
    )
    candidates = (
        docs.select(row_struct(), *_digest_and_rank())
        .join(hot_keys, "digest", "left")
        .filter(col("winner").isNull() | (col("rank") == col("winner")))
    )
    row_number = F.row_number().over(Window.partitionBy("digest").orderBy("rank"))
    return (
        candidates.withColumn("place", row_number)
        .filter(col("place") == 1)
        .select("row.*")
    )


def find_heavy_hitters(df: DataFrame, value: Column, n_counters: int) -> DataFrame:
    """Return up to ``n_counters`` values, including all that occur in more than 1 / (n_counters + 1) of the rows.

    Each partition is reduced to a Misra-Gries summary: all its counts are decremented until at most
    ``n_counters`` stay positive. Summaries are merged by summing the counters and keeping the largest
    (Agarwal et al., "Mergeable Summaries", 2012). ``count`` is a lower bound on the true count.
    """
    counts = (
        df.select(spark_partition_id().alias("part"), value.alias("value"))
        .groupBy("part", "value")
        .count()
    )
    count_window = Window.partitionBy("part").orderBy(desc("count"))
    unbounded_window = count_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    decrement = coalesce(
        nth_value("count", n_counters + 1).over(unbounded_window), lit(0)
    )
    summaries = counts.select(
        "value", (col("count") - decrement).alias("count")
    ).filter(col("count") > 0)
    merged = summaries.groupBy("value").agg(F.sum("count").alias("count"))
    return merged.orderBy(desc("count"), "value").limit(n_counters)


def _aggregate_hot_keys(digests: DataFrame, n_counters: int | None) -> DataFrame:
    """Compute the exact group size and canonical record for up to ``n_counters`` frequent digests."""
    n_partitions = int(digests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_counters = n_counters or max(MIN_COUNTERS, COUNTERS_PER_PARTITION * n_partitions)
    candidates = find_heavy_hitters(digests, col("digest"), n_counters).select(
        col("value").alias("digest")
    )
    return materialize(
        digests.join(broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.min("rank").alias("winner"), count("*").alias("group_size"))
        .filter(col("group_size") > 1)
    )


def _digest_and_rank() -> tuple[Column, Column]:
    """Return the deduplication key and a sort key that orders the canonical record first."""
    text = null_to_empty()
    rank = struct(
        (-length(text)).alias("shortness"),
        col("doc_id").isNull().alias("has_no_id"),
        "doc_id",
        xxhash64(text).alias("text_hash"),
    )
    return sha2(regexp_replace(text, f"[{WHITE_SPACE}]+", ""), 256).alias(
        "digest"
    ), rank.alias("rank")
