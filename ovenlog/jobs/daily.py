"""Daily job that runs ingestion, monitoring and reporting.

A failed stage raises an exception, so downstream stages do not run. Progress is recorded in the journal,
and the next run resumes from there.
"""

import logging
from collections.abc import Callable
from dataclasses import asdict
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from ovenlog.functions.calendar import date_literal
from ovenlog.functions.file_names import is_routed
from ovenlog.jobs.ingest import (
    archive_loaded_files,
    is_archiving_due,
    load_pending_files,
    get_pending_files,
)
from ovenlog.jobs.monitor import publish_staged_alerts, stage_warehouse_alerts
from ovenlog.operators.control_limits import THREE_SIGMA, LimitRule
from ovenlog.operators.reports import build_daily_report
from ovenlog.schemas import DELIVERY, PRODUCTION
from ovenlog.session import materialize, run_concurrently
from ovenlog.sources.drop_folder import DropFolder
from ovenlog.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def run_daily_operations(
    folder: DropFolder,
    warehouse: Warehouse,
    arrived_before: datetime | None = None,
    rule: LimitRule = THREE_SIGMA,
) -> None:
    """Load and archive pending files, then publish new alerts and the latest day's report.

    If the previous run stopped after loading, its alerts and report are published first, because newer
    rows would otherwise supersede them.
    """
    if warehouse.journal.get("is_publication_due"):
        publish_stage(warehouse, rule)
    run_load_stage(folder, warehouse, arrived_before)
    publish_stage(
        warehouse, rule, first=partial(archive_loaded_files, folder, warehouse)
    )


def run_load_stage(
    folder: DropFolder, warehouse: Warehouse, arrived_before: datetime | None = None
) -> None:
    """Load pending files into the tables and mark the outboxes as stale in the same commit."""
    load_pending_files(
        folder, warehouse, arrived_before=arrived_before, is_publication_due=True
    )


def publish_stage(
    warehouse: Warehouse,
    rule: LimitRule = THREE_SIGMA,
    first: Callable[[], None] = lambda: None,
) -> None:
    """Run the ``first`` callback, then publish unless the outboxes already reflect the latest batch and ``rule``.

    The alerts and report are computed concurrently with ``first``, but each is published only if all
    preceding steps succeeded.
    """
    warehouse.finish_rewrite()
    if not _is_publication_stale(warehouse, rule):
        first()
        return
    report_date = warehouse.latest_day()
    report_df, has_alerts, _ = run_concurrently(
        warehouse.spark,
        lambda: materialize(
            build_daily_report(warehouse.production.read(), report_date)
        ),
        partial(stage_warehouse_alerts, warehouse, rule),
        first,
    )
    if has_alerts:
        publish_staged_alerts(warehouse.outbox)
    warehouse.outbox.reports.replace_partitions(report_df)
    warehouse.journal.record(
        published_batch=warehouse.journal.batch_no,
        published_rule=asdict(rule),
        published_day=report_date and report_date.isoformat(),
        is_publication_due=False,
    )


def has_pending_work(
    folder: DropFolder, warehouse: Warehouse, rule: LimitRule = THREE_SIGMA
) -> bool:
    """Return True if the drop folder contains routed files, or if archiving or publishing is still pending."""
    is_unfinished = is_archiving_due(warehouse) or _is_publication_stale(
        warehouse, rule
    )
    return is_unfinished or not folder.entries().filter(is_routed()).isEmpty()


def run_and_log(
    folder: DropFolder,
    warehouse: Warehouse,
    arrived_before: datetime | None = None,
    rule: LimitRule = THREE_SIGMA,
) -> None:
    """Run the daily job and append it to the run log as one batch. Failures are recorded there instead of raised.

    The run log gets one row per pending or loaded file, with the number of rows this run inserted from
    it. If there were no files, it gets a single row with null file columns.
    """
    started_at = datetime.now(UTC)
    last_batch = warehouse.journal.batch_no
    error = None
    pending_df = warehouse.ledger.files.empty()
    try:
        pending_df = materialize(
            get_pending_files(
                folder.entries(), warehouse, arrived_before=arrived_before
            )
        )
        run_daily_operations(folder, warehouse, arrived_before, rule)
    except Exception as exc:
        logger.exception("The daily run failed. What it did not load keeps waiting.")
        error = f"{type(exc).__name__}: {exc}"

    insert_counts = {
        name: F.sum(when(col("target") == log.target, col("rows_inserted")))
        for name, log in (
            ("production_added", PRODUCTION),
            ("deliveries_added", DELIVERY),
        )
    }
    file_stats_df = materialize(
        pending_df.unionByName(
            warehouse.ledger.parts(after_batch=last_batch), allowMissingColumns=True
        )
        .groupBy("file_id", "file_path")
        .agg(*(total.alias(name) for name, total in insert_counts.items()))
    )
    if file_stats_df.isEmpty():
        file_stats_df = file_stats_df.unionByName(
            warehouse.spark.range(1), allowMissingColumns=True
        )
    run_metadata = {
        "started_at": started_at,
        "status": "failed" if error else "loaded",
        "error": error,
    }
    run_log_df = file_stats_df.withColumns(
        {name: lit(value) for name, value in run_metadata.items()}
    )
    warehouse.run_log.stage(run_log_df.fillna(0, list(insert_counts)))
    warehouse.run_log.journal.commit()


def get_sku_summary(warehouse: Warehouse) -> DataFrame:
    """Return each SKU's published control limit with the latest report's date, yield and rank for that SKU."""
    published_day = warehouse.journal.get("published_day")
    report_date = date_literal(published_day and date.fromisoformat(published_day))
    report_df = warehouse.outbox.reports.read().filter(
        col("report_date") == report_date
    )
    status_columns = [
        "sku",
        "n_points",
        "latest_date",
        "latest_defect",
        "ucl",
        "is_breached",
    ]
    return (
        warehouse.limits.read()
        .join(
            report_df.select("sku", col("worst_rank").alias("report_rank")),
            "sku",
            "left",
        )
        .withColumns(
            {
                "report_date": report_date,
                "yield_pct": report_df.filter("worst_rank = 1")
                .select("yield_pct")
                .scalar(),
            }
        )
        .select(*status_columns, "report_date", "yield_pct", "report_rank")
    )


def _is_publication_stale(warehouse: Warehouse, rule: LimitRule) -> bool:
    journal = warehouse.journal
    published_state = (journal.get("published_batch"), journal.get("published_rule"))
    return journal.batch_no > 0 and published_state != (journal.batch_no, asdict(rule))
