"""The streaming jobs, each run over a replay of the dataset with a stop and restart between micro-batches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from ovenlog.functions.file_names import is_arrival_before
from ovenlog.jobs import daily
from ovenlog.operators.validation import join_file_lines
from ovenlog.plans.rehearsal import (
    HISTORY_BATCH,
    BATCH_CUTOFFS,
    UnreliableDropFolder,
    create_temp_drop_folder,
    scratch_warehouse,
)
from ovenlog.schemas import DELIVERY, ENTRY_SCHEMA, LOGS, PRODUCTION, LogSpec
from ovenlog.session import run_concurrently, scratch_folder
from ovenlog.sources.dataset import ENTRIES_TABLE, LINES_TABLE, Dataset
from ovenlog.sources.tables import BATCH_COLUMN, Table
from ovenlog.sources.warehouse import Warehouse
from ovenlog.streaming import arrivals, live_views
from ovenlog.streaming.lifecycle import await_batch
from ovenlog.streaming.replay import (
    PART_COLUMN,
    Replay,
    arrival_position,
    assign_replay_parts,
    run_replay,
)


def stream_drop_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the lines of every CSV file into a landing table and return line counts per file."""
    replay = _replay_arrivals(Dataset(spark, data_dir))
    landing_table = Table(
        spark, scratch_folder(spark, "landing"), arrivals.ARRIVAL_SCHEMA
    )
    run_replay(partial(arrivals.land_lines, replay.stream, landing_table), replay)
    return arrivals.summarize_landed_files(landing_table.read())


def stream_idempotent_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load production rows as they arrive and return the inserted rows.

    The result matches a single batch load, regardless of micro-batch boundaries or how late a row arrives.
    """
    replay, warehouse = _create_replay_and_warehouse(
        Dataset(spark, data_dir), PRODUCTION
    )
    run_replay(
        partial(arrivals.load_arrivals, replay.stream, warehouse, [PRODUCTION]), replay
    )
    return warehouse.production.read(after_batch=HISTORY_BATCH).select(
        *PRODUCTION.columns, "file_id", "line_no"
    )


def stream_load_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append delivery rows as they arrive and aggregate the table by day and store."""
    replay, warehouse = _create_replay_and_warehouse(Dataset(spark, data_dir), DELIVERY)
    run_replay(
        partial(arrivals.load_arrivals, replay.stream, warehouse, [DELIVERY]), replay
    )
    return (
        warehouse.deliveries.read()
        .groupBy("delivery_date", "store_id")
        .agg(
            count("*").alias("n_rows"),
            count_if(col(BATCH_COLUMN) > HISTORY_BATCH).alias("rows_added"),
            F.sum("qty_delivered").alias("qty_delivered"),
        )
    )


def stream_daily_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, monitor and report after each arrival, and return the final summary for each SKU.

    ``n_alerts`` counts the dates on which a check found the SKU in breach. It is the only column that depends on
    micro-batch boundaries.
    """
    replay, warehouse = _create_replay_and_warehouse(Dataset(spark, data_dir), *LOGS)
    run_replay(partial(arrivals.operate_on_arrivals, replay.stream, warehouse), replay)
    # A no-op unless the stream was empty, in which case the stored history has not been checked yet.
    daily.publish_stage(warehouse)
    alert_counts_df = (
        warehouse.outbox.alerts.read().groupBy("sku").agg(count("*").alias("n_alerts"))
    )
    sku_summary_df = daily.get_sku_summary(warehouse).drop("report_date", "yield_pct")
    return sku_summary_df.join(alert_counts_df, "sku", "left").fillna(0, ["n_alerts"])


def stream_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery: a watcher receives three batches of files, fails to read the second, and continues.

    Returns the run log, with one row per run and pending file and the number of rows loaded from that file.
    The second batch's files appear twice: once as failed, and once as loaded with the third batch.
    """
    data = Dataset(spark, data_dir)
    part_number = 1 + sum(
        (~is_arrival_before(cutoff)).cast("int") for cutoff in BATCH_CUTOFFS
    )
    replay = Replay(
        data.entries().withColumn(PART_COLUMN, part_number),
        ENTRY_SCHEMA,
        at_least=len(BATCH_CUTOFFS) + 1,
    )
    folder = UnreliableDropFolder(data, scratch_folder(spark, "archive"))
    warehouse = scratch_warehouse(data, *LOGS)
    watcher = arrivals.watch_entries(
        replay.stream, folder, warehouse, interval="100 milliseconds"
    )
    try:
        for batch_id, is_offline in enumerate((False, True, False)):
            folder.is_offline = is_offline
            replay.release_part()
            await_batch(watcher, batch_id)
    finally:
        watcher.stop()
    runs_df = warehouse.run_log.read().filter(col("file_id").isNotNull())
    return runs_df.select(
        col(BATCH_COLUMN).alias("run_no"),
        "file_id",
        "status",
        "production_added",
        "deliveries_added",
    )


def stream_archive_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive routed files from a copy of the drop folder as they arrive and return each entry's final location."""
    data = Dataset(spark, data_dir)
    data_copy = Dataset(spark, scratch_folder(spark, "drop"))
    replay, *_ = run_concurrently(
        spark,
        lambda: Replay(
            assign_replay_parts(data.entries(), arrival_position()), ENTRY_SCHEMA
        ),
        lambda: data.entries().write.parquet(data_copy.path(ENTRIES_TABLE)),
        lambda: data.lines().write.parquet(data_copy.path(LINES_TABLE)),
    )
    folder = create_temp_drop_folder(data_copy)
    run_replay(
        partial(
            arrivals.archive_consumed,
            replay.stream,
            folder,
            scratch_folder(spark, "checkpoint"),
        ),
        replay,
    )
    return folder.inventory()


def stream_spc_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live view of each SKU's control limit and breach flag, and return the final table."""
    replay = _replay_log(Dataset(spark, data_dir), PRODUCTION)
    view = live_views.live_limits(replay.stream, scratch_folder(spark, "limits"))
    return _replay_and_read(view, replay).drop("is_eligible", "sigma")


def stream_daily_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live view of daily good units and yield, and return the final table."""
    replay = _replay_log(Dataset(spark, data_dir), PRODUCTION)
    return _replay_and_read(
        live_views.live_daily_yield(replay.stream, scratch_folder(spark, "yield")),
        replay,
    )


def stream_period_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live view of the dashboard's default period, and return the final table."""
    replay = _replay_log(Dataset(spark, data_dir), PRODUCTION)
    return _replay_and_read(
        live_views.live_period_summary(replay.stream, scratch_folder(spark, "period")),
        replay,
    )


def stream_reconcile_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live view of over-deliveries by day and SKU from both logs, and return the final table."""
    production, deliveries = run_concurrently(
        spark, *(partial(_replay_log, Dataset(spark, data_dir), log) for log in LOGS)
    )
    view = live_views.live_overdeliveries(
        production.stream, deliveries.stream, scratch_folder(spark, "overdeliveries")
    )
    return _replay_and_read(view, production, deliveries)


def _replay_log(data: Dataset, log: LogSpec) -> Replay:
    """Create a replay of a stored log in id order, which reproduces late arrivals."""
    return Replay(assign_replay_parts(data.log(log), col("id")), log.schema)


def _replay_arrivals(data: Dataset) -> Replay:
    entries_df = assign_replay_parts(data.entries(), arrival_position())
    return Replay(join_file_lines(entries_df, data.lines()), arrivals.ARRIVAL_SCHEMA)


def _create_replay_and_warehouse(
    data: Dataset, *logs: LogSpec
) -> tuple[Replay, Warehouse]:
    replay, warehouse = run_concurrently(
        data.spark,
        partial(_replay_arrivals, data),
        partial(scratch_warehouse, data, *logs),
    )
    return replay, warehouse


def _replay_and_read(view: live_views.LiveView, *replays: Replay) -> DataFrame:
    run_replay(view.start, *replays)
    return view.table.read()
