"""Compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, date_add, lit

from ovenlog.operators import quantiles, stores
from ovenlog.plans import deliveries, quality
from ovenlog.plans.common_sql import RATE
from tests.support import day, run_sql, collect_sorted_tuples


def assert_quantiles_within_rank_error(estimates, groups):
    """Check each (*key, count, p50, p95, p99) estimate against the exact ranks in its (*key, values) group."""
    assert len(estimates) == len(groups)
    for (*key, count, p50, p95, p99), (*exact_key, values) in zip(estimates, groups):
        assert (key, count) == (exact_key, len(values))
        assert p50 <= p95 <= p99
        values = sorted(values)
        tolerance = 2 * quantiles.RANK_ERROR * count + 1
        for level, estimate in zip(quantiles.LEVELS.values(), (p50, p95, p99)):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert min_rank <= max_rank, f"{estimate} does not occur in {key}"
            assert min_rank - tolerance <= level * count <= max_rank + tolerance


def test_defect_rate_quantiles_are_within_rank_error(spark, any_dataset):
    groups_sql = f"""
        SELECT category, date_trunc('month', production_date)::DATE, list({RATE})
        FROM production_metrics WHERE qty_produced <> 0 GROUP BY ALL"""
    estimates_df = quality.defect_rate_quantiles(spark, any_dataset)
    assert_quantiles_within_rank_error(
        collect_sorted_tuples(estimates_df),
        collect_sorted_tuples(run_sql(groups_sql, any_dataset)),
    )


def test_delivery_size_quantiles_are_within_rank_error(spark, any_dataset):
    groups = run_sql(
        "SELECT store_id, list(qty_delivered) FROM store_deliveries GROUP BY ALL",
        any_dataset,
    )
    assert_quantiles_within_rank_error(
        collect_sorted_tuples(deliveries.delivery_size_quantiles(spark, any_dataset)),
        collect_sorted_tuples(groups),
    )


def test_quantiles_merged_across_partitions_are_within_rank_error(spark):
    sizes_df = (
        spark.range(300_000, numPartitions=40)
        .select(lit("Store_9"), "id")
        .toDF("store_id", "qty_delivered")
    )
    assert_quantiles_within_rank_error(
        collect_sorted_tuples(quantiles.compute_delivery_size_quantiles(sizes_df)),
        [("Store_9", range(300_000))],
    )


def test_assortment_estimates_are_within_five_percent(spark, any_dataset):
    exact_sql = """
        WITH weekly AS (SELECT *, date_trunc('week', delivery_date)::DATE AS week_start FROM store_deliveries)
        SELECT store_id, week_start, count(*) AS n_deliveries, count(DISTINCT sku) AS week_skus,
               (SELECT count(DISTINCT sku) FROM weekly earlier
                WHERE earlier.store_id = weekly.store_id AND earlier.week_start <= weekly.week_start) AS skus_to_date
        FROM weekly GROUP BY store_id, week_start"""
    estimates = collect_sorted_tuples(
        deliveries.store_assortment_estimate(spark, any_dataset)
    )
    for actual, expected in zip(
        estimates, collect_sorted_tuples(run_sql(exact_sql, any_dataset)), strict=True
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05)


def test_merging_large_sketches_does_not_double_count_skus(spark):
    week = (col("id") / 100_000).cast("int")
    overlapping_df = spark.range(300_000).select(
        lit("Store_9").alias("store_id"),
        date_add(lit(day(0)), 7 * week).alias("delivery_date"),
        (col("id") - 50_000 * week).cast("string").alias("sku"),
    )
    sketches_df = stores.build_weekly_assortment_sketches(overlapping_df)
    skus_to_date = [
        n
        for _, n in collect_sorted_tuples(
            stores.estimate_assortments(sketches_df), "week_start", "skus_to_date"
        )
    ]
    assert skus_to_date == pytest.approx([100_000, 150_000, 200_000], rel=0.03)
    later_weeks_df = stores.estimate_combined_assortments(
        sketches_df.filter(col("week_start") > day(0))
    )
    assert collect_sorted_tuples(later_weeks_df) == [
        ("Store_9", pytest.approx(150_000, rel=0.03))
    ]
