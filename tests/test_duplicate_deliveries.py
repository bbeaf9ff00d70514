"""Tests that duplicate delivery detection keeps partitions small enough to aggregate in memory."""

from pyspark.sql.functions import col, greatest, lit, when

from ovenlog.operators import audits
from ovenlog.schemas import DELIVERY
from ovenlog.session import materialize
from tests.support import day, get_physical_plan, collect_sorted_tuples


def generate_deliveries(spark, n_rows, sku):
    df = spark.range(n_rows, numPartitions=4).select(
        "id", lit(day(0)), sku.cast("string"), lit("S"), lit(3)
    )
    return materialize(df.toDF("id", *DELIVERY.columns))


def test_deliveries_are_repartitioned_by_size_before_aggregation(spark, monkeypatch):
    n_tasks = spark.sparkContext.defaultParallelism + 5
    deliveries = generate_deliveries(spark, 100 * n_tasks, greatest("id", lit(1)))
    _, _, pre_shuffle_plan = get_physical_plan(
        audits.find_duplicate_deliveries(deliveries)
    ).partition("Exchange")
    assert "Aggregate" not in pre_shuffle_plan

    monkeypatch.setattr(audits, "DELIVERIES_PER_TASK", 100)
    duplicates = audits.find_duplicate_deliveries(deliveries)
    assert duplicates.rdd.getNumPartitions() == n_tasks
    assert collect_sorted_tuples(duplicates) == [(day(0), "1", "S", 3, 2, 0, 1, 3)]


def test_skewed_key_is_partially_aggregated_before_shuffle(spark):
    sku = when(col("id") % 2 == 0, 0).when(col("id") > 3, col("id"))
    duplicates = audits.find_duplicate_deliveries(
        generate_deliveries(spark, 200_000, sku)
    )
    assert "partial_count" in get_physical_plan(duplicates).rpartition("Exchange")[2]
    assert collect_sorted_tuples(
        duplicates, "sku", "n_copies", "first_id", "last_id"
    ) == [("0", 100_000, 0, 199_998), (None, 2, 1, 3)]
