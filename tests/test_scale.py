"""Scalability tests: balanced partitions, minimal shuffles, and predicate pushdown."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    lit,
    repeat,
    row_number,
    spark_partition_id,
    when,
)

from ovenlog.cli import main
from ovenlog.jobs.history import import_history
from ovenlog.jobs.monitor import monitor_warehouse, refresh_limits
from ovenlog.operators import joins, traceability, validation
from ovenlog.operators.joins import fits_broadcast, join_lookup
from ovenlog.operators.ordering import ascending, with_ranks
from ovenlog.plans import dashboard, deliveries, models, quality, reports
from ovenlog.schemas import ENTRY_SCHEMA, PRODUCTION
from tests.support import (
    ARRIVAL,
    before_each_action,
    day,
    create_df,
    make_production_history,
    get_physical_plan,
    create_production_df,
    collect_sorted_tuples,
    find_unscalable_operators,
)

N_ROWS = 150_000


@pytest.fixture
def skewed(spark, as_on_a_cluster, configure):
    """Return a DataFrame where a third of the rows have key 0, with AQE skew join handling disabled."""
    configure({"spark.sql.adaptive.skewJoin.enabled": "false"})
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000 + 1)
    return spark.range(N_ROWS, numPartitions=8).withColumn("key", key)


def assert_complete_and_balanced(df):
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == N_ROWS
    assert max(partition_sizes) < N_ROWS / 4


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join(spark, skewed, how):
    lookup_df = create_df(
        spark,
        "key bigint, value bigint",
        [(0, -1), *((key, 10 * key) for key in range(500))],
    )
    salted_df = join_lookup(skewed, lookup_df, ["key"], spread_by="id", how=how)
    assert "_salt" in get_physical_plan(salted_df)
    assert collect_sorted_tuples(salted_df) == collect_sorted_tuples(
        skewed.join(lookup_df, "key", how)
    )


def test_broadcast_decision_uses_byte_size_not_row_count(spark):
    assert fits_broadcast(spark.range(10_000).withColumn("sku", lit("SKU_Rye")))
    assert not fits_broadcast(
        spark.range(100).withColumn("skus", array(repeat(lit("x"), 1_000_000)))
    )


def test_lot_tracing_balances_partitions_for_hot_sku_and_day(spark, skewed):
    deliveries_df = skewed.select(
        "id", lit(day(0)), col("key").cast("string"), lit("Store_9")
    )
    production_df = create_production_df(spark, make_production_history("0", [1]))
    assert_complete_and_balanced(
        traceability.trace_lots(
            production_df, deliveries_df.toDF("id", "delivery_date", "sku", "store_id")
        )
    )


def test_validation_balances_partitions_for_large_file(spark, skewed):
    entries_df = create_df(
        spark,
        ENTRY_SCHEMA,
        [(file_id, "delivery.csv", False, ARRIVAL) for file_id in range(1001)],
    )
    lines_df = skewed.select("key", col("id") + 2, lit("2025-10-06,SKU_Rye,Store_9,4"))
    assert_complete_and_balanced(
        validation.validate_lines(
            validation.route_files(entries_df),
            lines_df.toDF("file_id", "line_no", "line_text"),
        )
    )


def test_ranking_balances_partitions_for_skewed_sort_key(skewed):
    assert_complete_and_balanced(with_ranks(skewed, {"place": ascending("key", "id")}))


@pytest.mark.parametrize(
    "plan",
    [
        quality.spc_breach_check,
        quality.spc_backtest,
        quality.spc_chart_series,
        quality.spc_rolling_limits,
        quality.spc_p_chart,
        quality.spc_run_rules,
        quality.spc_ewma_chart,
        quality.spc_cusum_chart,
        quality.spc_robust_limits,
        quality.spc_trimmed_limits,
        quality.breach_episodes,
        models.defect_trend,
        models.defect_change_points,
        reports.running_totals,
        reports.production_gaps,
        deliveries.reconcile_deliveries,
        deliveries.duplicate_deliveries,
    ],
    ids=lambda plan: plan.__name__,
)
def test_plan_shuffles_once(spark, sample_dataset, plan):
    assert get_physical_plan(plan(spark, sample_dataset)).count("Exchange") == 1


def test_period_and_sku_filters_are_pushed_down_and_columns_pruned(
    spark, sample_dataset
):
    period_plan = get_physical_plan(
        dashboard.filter_period(spark, sample_dataset, (day(0), day(6))), "formatted"
    )
    assert (
        "GreaterThanOrEqual(production_date,2025-10-06), LessThanOrEqual(production_date,2025-10-12)"
        in period_plan
    )
    sku_plan = get_physical_plan(
        dashboard.sku_history(spark, sample_dataset, "SKU_Rye"), "formatted"
    )
    assert "EqualTo(sku,SKU_Rye)" in sku_plan
    assert (
        "struct<production_date:date,sku:string,qty_produced:bigint,qty_defective:bigint>"
        in sku_plan
    )


def test_existing_key_lookup_scans_only_incoming_dates(spark, plant, monkeypatch):
    existing_rows = make_production_history(
        "SKU_Rye", [1] * 90
    ) + make_production_history("SKU_Roll", [1] * 90)
    import_history(
        plant.warehouse, {PRODUCTION: create_production_df(spark, existing_rows)}
    )
    incoming_df = create_production_df(
        spark, make_production_history("SKU_Roll", [1], start=30)
    )
    assert collect_sorted_tuples(
        plant.warehouse.production_near(incoming_df), "production_date", "sku"
    ) == [(day(30), "SKU_Roll")]

    monkeypatch.setattr("ovenlog.operators.joins.MAX_BROADCAST_BYTES", 0)
    candidates_df = plant.warehouse.production_near(incoming_df)
    assert collect_sorted_tuples(candidates_df, "production_date", "sku") == [
        (day(30), "SKU_Roll"),
        (day(30), "SKU_Rye"),
    ]
    assert re.search(
        r"PartitionFilters: .*production_month.*2025-11-01",
        get_physical_plan(candidates_df, "formatted"),
    )
    date_filter = "GreaterThanOrEqual(production_date,2025-11-05), LessThanOrEqual(production_date,2025-11-05)"
    assert date_filter in get_physical_plan(candidates_df, "formatted")


def test_day_and_period_filters_prune_month_partitions(spark, plant):
    history_df = create_production_df(
        spark,
        make_production_history("SKU_Rye", [1] * 80)
        + make_production_history("SKU_Roll", [1] * 80),
    ).repartition(8)
    import_history(plant.warehouse, {PRODUCTION: history_df})
    warehouse_dir = str(plant.table_dir)
    for plan in (
        dashboard.filter_day,
        dashboard.filter_period,
        dashboard.latest_day_rows,
    ):
        assert re.search(
            "PartitionFilters: .*month.*2025-12-01",
            get_physical_plan(plan(spark, warehouse_dir), "formatted"),
        )
    as_of_plan = get_physical_plan(
        dashboard.filter_as_of(spark, warehouse_dir, day(30)), "formatted"
    )
    assert re.search("PartitionFilters: .*month[^,]* <= 2025-11-01", as_of_plan)

    # Each month partition has one file. Corrupt the earlier two to verify that the report does not read them.
    october_file, november_file, _ = sorted(
        plant.table_dir.glob("production_metrics/*/*/part-*")
    )
    for path in (october_file, november_file):
        path.write_bytes(b"no Parquet")
    main(["report", "--warehouse", warehouse_dir])
    assert (
        collect_sorted_tuples(plant.warehouse.outbox.reports.read(), "report_date")
        == [(day(79),)] * 2
    )


def test_new_alert_sku_filter_is_pushed_down_to_history_scan(spark, plant, monkeypatch):
    history_rows = make_production_history(
        "SKU_Rye", [2] * 10 + [50]
    ) + make_production_history("SKU_Roll", [2] * 11)
    import_history(
        plant.warehouse, {PRODUCTION: create_production_df(spark, history_rows)}
    )
    refresh_limits(plant.warehouse)
    executed_dfs = []
    before_each_action(spark, monkeypatch, lambda df: executed_dfs.append(df))
    monitor_warehouse(plant.warehouse)
    scans = [
        plan
        for plan in (get_physical_plan(df, "formatted") for df in executed_dfs)
        if "production_month" in plan
    ]
    assert len(scans) == 1 and "EqualTo(sku,SKU_Rye)" in scans[0]


@pytest.mark.parametrize(("partitions", "is_salted"), [(8, False), (20_000, True)])
def test_hot_key_detection_depends_on_partition_count(
    spark, configure, monkeypatch, partitions, is_salted
):
    monkeypatch.setattr(joins, "SAMPLED_SHARE", 1.0)
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 50)
    configure({"spark.sql.shuffle.partitions": str(partitions)})
    df = spark.range(N_ROWS, numPartitions=2).withColumn(
        "key", greatest("id", lit(100))
    )
    joined_df = joins.salted_join(
        df, create_df(spark, "key bigint", [(100,)]), ["key"], spread_by="id"
    )
    assert ("_salt" in get_physical_plan(joined_df)) == is_salted


def test_find_unscalable_operators_flags_global_windows_and_cross_joins(spark):
    df = spark.range(9, numPartitions=3)
    assert find_unscalable_operators(
        df.withColumn("place", row_number().over(Window.orderBy("id")))
    )
    assert find_unscalable_operators(df.crossJoin(df))
    assert not find_unscalable_operators(df.agg(F.max("id")))
