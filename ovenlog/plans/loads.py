"""Plans that run each warehouse write job against a temporary copy of the stored logs."""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from ovenlog.jobs import (
    compaction,
    corrections,
    daily,
    history,
    ingest,
    repairs,
    withdrawal,
)
from ovenlog.operators.audits import compute_monthly_control_totals
from ovenlog.operators.loading import PRODUCTION_VALUES
from ovenlog.plans import uploads
from ovenlog.plans.rehearsal import (
    HISTORY_BATCH,
    BATCH_CUTOFFS,
    create_temp_drop_folder,
    scratch_warehouse,
)
from ovenlog.schemas import DELIVERY, LOGS, PRODUCTION, PRODUCTION_KEY
from ovenlog.session import materialize, scratch_folder
from ovenlog.sources.csv_export import get_export_name, read_export
from ovenlog.sources.dataset import Dataset
from ovenlog.sources.tables import BATCH_COLUMN
from ovenlog.sources.warehouse import Warehouse

# The recovery simulation interrupts the run that loads files that arrived before this time.
SIMULATION_CUTOFF = datetime(2025, 12, 15)


def ensure_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun table creation on an existing warehouse and return the row count of each log table.

    Tables are read as plain Parquet using their stored schema, which is present even when a table is empty.
    """
    warehouse = scratch_warehouse(Dataset(spark, data_dir), *LOGS)
    warehouse.create_tables()
    tables = {
        log.table: spark.read.parquet(warehouse.log(log).files.path) for log in LOGS
    }
    counts = (
        df.agg(lit(name).alias("table_name"), count("*").alias("n_rows"))
        for name, df in tables.items()
    )
    return reduce(DataFrame.union, counts)


def import_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import both logs into a new warehouse twice to check idempotency, and return monthly control totals.

    Totals are computed from the written tables, so comparing them with the source totals validates the migration.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, scratch_folder(spark, "warehouse"))
    for _ in range(2):
        history.import_history(warehouse, {log: dataset.log(log) for log in LOGS})
    return reduce(
        DataFrame.union,
        (
            compute_monthly_control_totals(warehouse.log(log).read(), log)
            for log in LOGS
        ),
    )


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export both logs to CSV and return the rows read back from the exported files."""
    dataset = Dataset(spark, data_dir)
    export_dir = scratch_folder(spark, "export")
    history.export_history(spark, {log: dataset.log(log) for log in LOGS}, export_dir)
    production, deliveries = (
        read_export(spark, log, export_dir)
        .withColumnRenamed(log.date_column, "log_date")
        .withColumn("log_name", lit(get_export_name(log)))
        for log in LOGS
    )
    return production.unionByName(deliveries, allowMissingColumns=True).select(
        "log_name",
        "log_date",
        "sku",
        "category",
        "store_id",
        "qty_produced",
        "qty_defective",
        "qty_delivered",
    )


def validate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid lines from the drop folder and return them.

    Each line is stored verbatim with the first applicable reason (``bad_width``, ``missing_field``, ``bad_date``,
    ``bad_quantity``) so that the source kitchen can fix it. Invalid lines never block valid ones.
    """
    dataset = Dataset(spark, data_dir)
    return ingest.screen_pending_files(
        create_temp_drop_folder(dataset), scratch_warehouse(dataset)
    ).drop("arrived_at", BATCH_COLUMN)


def ingest_drop_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and archive all routed files, and return the ingestion ledger.

    The ledger has one row per file and target log, where lines read = inserted + duplicate + rejected.
    """
    warehouse = scratch_warehouse(Dataset(spark, data_dir), *LOGS)
    ledger = ingest.ingest_drop_folder(
        spark, data_dir, warehouse.folder, scratch_folder(spark, "archive")
    )
    return ledger.drop("arrived_at", "file_path", BATCH_COLUMN)


def load_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the production files, keeping the first row per date and SKU, and return the full table.

    Existing rows are never updated, so reloading is idempotent. Inserted rows record their source file and line.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = scratch_warehouse(dataset, PRODUCTION)
    ingest.load_pending_files(create_temp_drop_folder(dataset), warehouse, [PRODUCTION])
    return warehouse.production.read().select(
        *PRODUCTION_KEY, "id", *PRODUCTION_VALUES, "file_id", "line_no"
    )


def load_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivery files without deduplicating rows, and return the appended rows.

    Deliveries have no natural key to distinguish a duplicate from a second delivery. The only guarantee is that
    each file is loaded at most once.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = scratch_warehouse(dataset, DELIVERY)
    ingest.load_pending_files(create_temp_drop_folder(dataset), warehouse, [DELIVERY])
    return warehouse.deliveries.read(after_batch=HISTORY_BATCH).select(
        "file_id", "line_no", "id", *DELIVERY.columns
    )


def apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest uploaded production row per date and SKU, and return the table with each row's outcome."""
    dataset = Dataset(spark, data_dir)
    warehouse = scratch_warehouse(dataset, PRODUCTION)
    corrections.apply_corrections(create_temp_drop_folder(dataset), warehouse)
    is_existing = col(BATCH_COLUMN) == HISTORY_BATCH
    outcome = (
        when(~is_existing, "inserted")
        .when(col("file_id").isNotNull(), "updated")
        .otherwise("unchanged")
    )
    return warehouse.production.read().select(
        *PRODUCTION.columns,
        outcome.alias("outcome"),
        when(is_existing, col("id")).alias("stored_id")
    )


def reload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load quarantined lines that are valid after date repair, and return the outcome of every line.

    The outcome is ``inserted``, ``duplicate`` (of an existing or earlier production row) or ``held`` (still
    quarantined, with null values). All three are read back from the written tables.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = scratch_warehouse(dataset, *LOGS)
    history.import_quarantine(warehouse, dataset.quarantined_lines())
    repairs.reload_quarantine(warehouse)
    return ingest.get_line_outcomes(warehouse, after_batch=HISTORY_BATCH).drop(
        "reject_reason"
    )


def withdraw_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all files, then roll back those that were superseded by a re-upload or use day-first dates.

    Returns one row per record ``removed``, or ``restored`` after being skipped as a duplicate of a withdrawn row.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = scratch_warehouse(dataset, *LOGS)
    ingest.load_pending_files(create_temp_drop_folder(dataset), warehouse)
    superseded = uploads.repeated_uploads(spark, data_dir).select(
        col("first_file_id").alias("file_id")
    )
    withdrawal.withdraw_files(
        warehouse,
        superseded.union(uploads.day_first_files(spark, data_dir).select("file_id")),
    )
    return warehouse.withdrawals.read().drop(BATCH_COLUMN)


def compact_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the files in three batches and compact both logs.

    Returns one row per log and month, with row and unit totals after compaction and file counts before and after.
    """
    dataset = Dataset(spark, data_dir)
    drop_folder = create_temp_drop_folder(dataset)
    warehouse = scratch_warehouse(dataset, *LOGS)
    for cutoff in (*BATCH_CUTOFFS, None):
        ingest.load_pending_files(drop_folder, warehouse, arrived_before=cutoff)
    ingest.archive_loaded_files(drop_folder, warehouse)

    def get_file_stats(count_column: str) -> DataFrame:
        stats_per_log = (
            compaction.get_monthly_file_stats(warehouse, log) for log in LOGS
        )
        return reduce(DataFrame.union, stats_per_log).withColumnRenamed(
            "n_files", count_column
        )

    stats_before = materialize(get_file_stats("files_before").drop("n_rows", "units"))
    compaction.compact_tables(warehouse)
    join_keys = ["table_name", "month_start"]
    return (
        get_file_stats("files_after")
        .join(stats_before, join_keys)
        .select(*join_keys, "n_rows", "units", "files_before", "files_after")
    )


def daily_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily load, monitoring and reporting stages, and return the resulting status of each SKU.

    Returns one row per SKU with its control limit and breach flag, plus its report rank if it was produced on
    the latest day.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = scratch_warehouse(dataset, *LOGS)
    daily.run_daily_operations(create_temp_drop_folder(dataset), warehouse)
    insert_counts = (
        warehouse.production.read(after_batch=HISTORY_BATCH)
        .groupBy("sku")
        .agg(count("*").alias("rows_added"))
    )
    sku_summary = daily.get_sku_summary(warehouse)
    return (
        sku_summary.join(insert_counts, "sku", "left")
        .fillna(0, ["rows_added"])
        .select(
            "sku",
            "n_points",
            "rows_added",
            *sku_summary.drop("sku", "n_points").columns
        )
    )


def daily_operations_restart(
    spark: SparkSession, data_dir: str, cutoff: datetime = SIMULATION_CUTOFF
) -> DataFrame:
    """Simulate failure recovery: stop a run after its load stage, restart it, then process the remaining files.

    The restart relies only on state persisted to disk. Returns row and unit totals per date for both logs and
    both outboxes, which must match the result of two uninterrupted runs.
    """
    dataset = Dataset(spark, data_dir)
    drop_folder = create_temp_drop_folder(dataset)
    table_dir = scratch_warehouse(dataset, *LOGS).folder
    daily.run_load_stage(
        drop_folder, Warehouse(spark, table_dir), arrived_before=cutoff
    )
    daily.run_daily_operations(
        drop_folder, Warehouse(spark, table_dir), arrived_before=cutoff
    )
    daily.run_daily_operations(drop_folder, Warehouse(spark, table_dir))

    warehouse = Warehouse(spark, table_dir)
    reports = (
        warehouse.outbox.reports.read().select("report_date", "total_good").distinct()
    )
    daily_totals = [
        _aggregate_daily_totals(
            "production",
            warehouse.production.read(),
            "production_date",
            col("qty_produced"),
        ),
        _aggregate_daily_totals(
            "deliveries",
            warehouse.deliveries.read(),
            "delivery_date",
            col("qty_delivered"),
        ),
        _aggregate_daily_totals(
            "alerts",
            warehouse.outbox.alerts.read(),
            "alert_date",
            lit(None).cast("bigint"),
        ),
        _aggregate_daily_totals("reports", reports, "report_date", col("total_good")),
    ]
    return reduce(DataFrame.union, daily_totals)


def _aggregate_daily_totals(
    table_name: str, df: DataFrame, day: str, units: Column
) -> DataFrame:
    return df.groupBy(
        lit(table_name).alias("table_name"), col(day).alias("row_date")
    ).agg(count("*").alias("n_rows"), F.sum(units).alias("units"))
