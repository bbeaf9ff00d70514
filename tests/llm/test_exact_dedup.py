import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from ovenlog.llm.exact_dedup import (
    drop_exact_duplicates,
    find_heavy_hitters,
    mark_exact_duplicates,
)
from tests.llm.support import EDGE_CASE_DOCUMENTS, to_multiset, create_documents_df
from tests.support import create_df

ROWS = EDGE_CASE_DOCUMENTS + [
    (20, "a b"),
    (21, "a\u00a0b"),
    (22, "A b"),
    (23, "\ta b"),
    (24, "ab  "),
]
ROWS += [(100 + n, "much" + " " * (n % 3) + "copied") for n in range(30)]


def remove_whitespace(text):
    return b"".join((text or "").encode().split())


def expected_dedup_rows(rows):
    for row in rows:
        group = [
            other
            for other in rows
            if remove_whitespace(other[1]) == remove_whitespace(row[1])
        ]
        canonical = min(
            group,
            key=lambda other: (-len(other[1] or ""), other[0] is None, other[0] or 0),
        )
        yield row, canonical, len(group)


@pytest.mark.parametrize("counters", [1, 3, None])
def test_duplicate_marking_is_independent_of_broadcast_groups(
    spark, only_scalable_plans, counters
):
    assert to_multiset(
        mark_exact_duplicates(create_documents_df(spark, ROWS), counters)
    ) == to_multiset(
        (
            row[0],
            canonical[0],
            size,
            row == canonical,
            hashlib.sha256(remove_whitespace(row[1])).hexdigest(),
        )
        for row, canonical, size in expected_dedup_rows(ROWS)
    )


@pytest.mark.parametrize("counters", [1, None])
def test_keeps_each_canonical_row_once_with_all_columns(spark, counters):
    canonical_rows = {canonical for _, canonical, _ in expected_dedup_rows(ROWS)}
    assert to_multiset(
        drop_exact_duplicates(create_documents_df(spark, ROWS), counters)
    ) == to_multiset(create_documents_df(spark, canonical_rows))


def test_empty_input_has_no_duplicates(spark):
    assert mark_exact_duplicates(create_documents_df(spark, [])).isEmpty()


def test_heavy_hitters_include_all_frequent_values_within_error_bound(spark):
    rng, counters = random.Random(0), 12
    values = (
        sorted(int(rng.paretovariate(0.5)) for _ in range(3000))
        + [7, 10**9, 10**9 + 1] * 400
    )
    estimated_counts = dict(
        find_heavy_hitters(
            create_df(spark, "n bigint", zip(values)), col("n"), counters
        ).collect()
    )
    assert len(estimated_counts) <= counters
    for value, count in Counter(values).items():
        assert (
            count - len(values) / (counters + 1)
            <= estimated_counts.get(value, 0)
            <= count
        )


def test_large_duplicate_group_does_not_skew_partitions(spark, as_on_a_cluster):
    text = when(col("id") % 3 == 0, "copy").otherwise(col("id").cast("string"))
    marked_df = mark_exact_duplicates(
        spark.range(60_000, numPartitions=8).select("id", text).toDF("doc_id", "text")
    )
    partition_sizes = [
        size for _, size in marked_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 60_000
    assert max(partition_sizes) < 10_000
