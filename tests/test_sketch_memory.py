"""Tests that weekly delivery sketches are built without falling back to sort-based aggregation."""

from ovenlog.plans import deliveries
from tests.support import (
    before_each_action,
    day,
    add_row_ids,
    collect_sorted_tuples,
    write_dataset,
)


def count_sorting_tasks(df):
    df.collect()
    node = df._jdf.queryExecution().executedPlan()
    n_tasks = 0
    while node.children().nonEmpty():
        if node.nodeName() == "ObjectHashAggregate":
            n_tasks += node.metrics().apply("numTasksFallBacked").value()
        node = node.children().head()
    return n_tasks


def test_sketch_aggregation_avoids_sort_fallback_with_spark_defaults(
    spark, tmp_path, configure, monkeypatch
):
    threshold_key = "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
    configure({threshold_key: "128", "spark.sql.adaptive.enabled": "false"})
    spark.conf.unset(threshold_key)
    delivery_rows = [
        (day(7 * week), sku, f"Store_{store}", 1)
        for week in range(10)
        for store in range(100)
        for sku in "AB"
    ]
    dataset = write_dataset(tmp_path, store_deliveries=add_row_ids(delivery_rows))
    fallback_counts = []
    with monkeypatch.context() as patch:
        before_each_action(
            spark, patch, lambda df: fallback_counts.append(count_sorting_tasks(df))
        )
        estimates_df = deliveries.store_assortment_estimate(spark, dataset)

    assert fallback_counts == [0]
    assert (
        collect_sorted_tuples(estimates_df, "n_deliveries", "week_skus", "skus_to_date")
        == [(2, 2, 2)] * 1000
    )
    assert spark.conf.get(threshold_key, None) is None
