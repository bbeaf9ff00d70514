"""Import historical data into a warehouse and export it as CSV."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ovenlog.operators.audits import find_incomplete_rows, find_duplicate_keys
from ovenlog.operators.validation import validate_fields
from ovenlog.schemas import LOGS, PRODUCTION, LogSpec
from ovenlog.session import run_concurrently
from ovenlog.sources.csv_export import export_log
from ovenlog.sources.warehouse import HighWaterMark, Warehouse

logger = logging.getLogger(__name__)


class InvalidHistoryError(ValueError):
    """Raised when historical data violates a constraint of its target table."""


def import_history(
    warehouse: Warehouse, history: Mapping[LogSpec, DataFrame], check: bool = True
) -> None:
    """Create any missing tables and import the history into each empty table, preserving ids.

    Nothing is imported if a required value is missing or a (date, SKU) key is duplicated. Disable ``check``
    only when copying a table that already satisfies these constraints.
    """
    pending = {
        log: rows
        for log, rows in history.items()
        if log.target not in warehouse.last_ids
    }
    for log in history.keys() - pending.keys():
        logger.info("%s already has rows, so nothing is imported into it.", log.table)
    warehouse.begin_batch()
    if not pending:
        return
    null_lineage = dict.fromkeys(["file_id", "line_no"], lit(None).cast("bigint"))
    high_water_marks = run_concurrently(
        warehouse.spark,
        *(
            rows.agg(F.max("id"), F.max(log.date_column)).first
            for log, rows in pending.items()
        ),
        *(
            partial(warehouse.stage_history, log, rows.withColumns(null_lineage))
            for log, rows in pending.items()
        ),
        *(
            partial(_validate_history, log, rows)
            for log, rows in pending.items()
            if check
        ),
    )
    warehouse.commit(
        {
            log.target: HighWaterMark(*mark)
            for log, mark in zip(pending, high_water_marks)
            if mark[0] is not None
        }
    )


def import_quarantine(warehouse: Warehouse, lines: DataFrame) -> None:
    """Import externally rejected lines into the quarantine, unless a previous import has already run.

    ``lines`` must have ``file_id``, ``line_no``, ``target``, ``arrived_at`` and ``line_text``. If there is no
    ``reject_reason`` column, it is derived from the current validation rules and is null for lines that now pass.
    """
    warehouse.begin_batch()
    if warehouse.journal.get("has_imported_quarantine"):
        logger.info("A quarantine was imported before, so nothing is imported.")
        return
    if "reject_reason" not in lines.columns:
        validated = validate_fields(
            lines.withColumn("as_written", col("line_text")),
            LOGS,
            warehouse.date_patterns,
        )
        lines = validated.withColumn("line_text", col("as_written"))
    warehouse.quarantine.stage(lines)
    warehouse.commit({}, has_imported_quarantine=True)


def export_history(
    spark: SparkSession, history: Mapping[LogSpec, DataFrame], output_dir: str
) -> None:
    """Write each log as CSV files to its own subdirectory of ``output_dir``."""
    run_concurrently(
        spark,
        *(partial(export_log, rows, log, output_dir) for log, rows in history.items()),
    )


def _validate_history(log: LogSpec, rows: DataFrame) -> None:
    if violation := find_incomplete_rows(rows, log).first():
        raise InvalidHistoryError(f"{log.table} lacks a required value in {violation}")
    if log == PRODUCTION and (violation := find_duplicate_keys(rows).first()):
        raise InvalidHistoryError(f"{log.table} has more than one row for {violation}")
