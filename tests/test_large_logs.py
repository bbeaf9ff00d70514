"""Test import and compaction of logs that are too large to shuffle. All rows are synthetic."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, lit

from ovenlog.jobs import compaction, history
from ovenlog.schemas import DELIVERY, LOGS, PRODUCTION
from ovenlog.session import default_setting
from ovenlog.sources.rewrites import PartitionRewrite
from tests.plant import PlannedCrash
from tests.support import (
    before_each_action,
    day,
    get_physical_plan,
    collect_sorted_tuples,
)


def generate_log_rows(spark, log, n_rows, n_partitions):
    date_col = date_add(lit(day(0)), (col("id") % 2 * 31).cast("int"))
    columns = [
        date_col,
        F.hash("id").cast("string"),
        lit("S"),
        *["id"] * len(log.quantity_columns),
    ]
    return (
        spark.range(n_rows, numPartitions=n_partitions)
        .select("id", *columns)
        .toDF("id", *log.columns)
    )


def test_large_log_is_imported_and_compacted_into_evenly_sized_files_without_shuffle(
    spark, plant, monkeypatch
):
    plans, target_file_bytes = [], 5 * 2**20
    before_each_action(
        spark,
        monkeypatch,
        lambda df: "sku" in df.columns and plans.append(get_physical_plan(df)),
    )
    history.import_history(
        plant.warehouse, {DELIVERY: generate_log_rows(spark, DELIVERY, 1_200_000, 7)}
    )
    compaction.compact_tables(plant.warehouse, target_file_bytes)
    assert plans and not any("Exchange" in plan for plan in plans)

    files = sorted(plant.table_dir.glob("store_deliveries/batch_no=*/*/part-*"))
    assert all(0.5 < path.stat().st_size / target_file_bytes < 1.2 for path in files)
    assert collect_sorted_tuples(
        compaction.get_monthly_file_stats(plant.warehouse, DELIVERY), "n_rows", "units"
    ) == [(600_000, sum(range(first_id, 1_200_000, 2))) for first_id in (0, 1)]
    compaction.compact_tables(plant.warehouse, target_file_bytes)
    assert sorted(plant.table_dir.glob("store_deliveries/batch_no=*/*/part-*")) == files


def test_crash_during_compaction_file_copy_does_not_lose_or_duplicate_rows(
    spark, plant, monkeypatch
):
    def add_file_then_crash(*args):
        add_file(*args)
        raise PlannedCrash

    monkeypatch.setattr("ovenlog.sources.warehouse.MAX_GATHERED_ROWS", 0)
    monkeypatch.setattr(compaction, "MIN_COPIED_BYTES", 0)
    add_file = PartitionRewrite.add_file
    df_by_log = {log: generate_log_rows(spark, log, 100, 3) for log in LOGS}
    history.import_history(plant.warehouse, df_by_log)
    with monkeypatch.context() as patch, pytest.raises(PlannedCrash):
        patch.setattr(PartitionRewrite, "add_file", add_file_then_crash)
        compaction.compact_tables(plant.warehouse)
    compaction.compact_tables(plant.warehouse)

    for log, df in df_by_log.items():
        assert collect_sorted_tuples(
            plant.warehouse.log(log).read(), *df.columns
        ) == collect_sorted_tuples(df)
        assert collect_sorted_tuples(
            compaction.get_monthly_file_stats(plant.warehouse, log), "n_files"
        ) == [(1,), (1,)]
    for path in plant.table_dir.glob(f"{PRODUCTION.table}/batch_no=*/*/part-*"):
        skus = pq.ParquetFile(path).read()["sku"].to_pylist()
        assert skus == sorted(skus)


def test_default_setting_lasts_until_last_context_exits_and_respects_session_config(
    spark, configure
):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    first_context = default_setting(spark, config_key, "5")
    first_context.__enter__()
    with default_setting(spark, config_key, "5"):
        first_context.__exit__(None, None, None)
        assert spark.conf.get(config_key) == "5"
    assert spark.conf.get(config_key, None) is None

    configure({config_key: "2"})
    with default_setting(spark, config_key, "5"):
        assert spark.conf.get(config_key) == "2"
    assert spark.conf.get(config_key) == "2"
