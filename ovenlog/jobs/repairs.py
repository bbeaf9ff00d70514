"""Recover quarantined lines that were rejected only because of their date format."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from ovenlog.jobs.history import export_history
from ovenlog.jobs.ingest import SCREENED_AFTER_KEY, stage_valid_rows
from ovenlog.operators.uploads import repair_dates, with_repaired_dates
from ovenlog.operators.validation import BAD_ENCODING, validate_fields
from ovenlog.schemas import LOGS, SOURCE_LINE
from ovenlog.session import materialize, run_concurrently, repartition_if_few_splits
from ovenlog.sources.warehouse import Warehouse


def export_repairs(warehouse: Warehouse, output_dir: str, after_batch: int = 0) -> None:
    """Repair the dates of lines quarantined after ``after_batch`` and export them as CSV files for the drop folder.

    Repaired dates are inferred, so nothing is loaded. Review the files manually, then submit them only once.
    """
    repaired = materialize(repair_dates(_revalidate_quarantine(warehouse, after_batch)))
    repaired_by_log = {
        log: repaired.filter(col("target") == log.target).withColumnRenamed(
            "repaired_date", log.date_column
        )
        for log in LOGS
    }
    export_history(warehouse.spark, repaired_by_log, output_dir)


def reload_quarantine(warehouse: Warehouse) -> None:
    """Load quarantined lines that now pass validation or have a repairable date. The rest stay quarantined.

    As in any load, existing rows are never updated and the first row per (date, SKU) is kept. Lines move from
    the quarantine to the logs in a single commit. The ledger still reflects the original load.
    """
    warehouse.begin_batch()
    if warehouse.journal.get(SCREENED_AFTER_KEY) is not None:
        raise RuntimeError(
            "The quarantine holds lines of screened files that still wait. Load those first."
        )
    repair_exprs = {
        "parsed_date": coalesce("parsed_date", "repaired_date"),
        "reject_reason": when(col("repaired_date").isNull(), col("reject_reason")),
    }
    validated = with_repaired_dates(_revalidate_quarantine(warehouse)).withColumns(
        repair_exprs
    )
    valid_lines = materialize(
        validated.filter(col("reject_reason").isNull()).drop(
            "line_text", "date_raw", "date_text"
        )
    )
    if valid_lines.isEmpty():
        return
    high_water_marks, _ = run_concurrently(
        warehouse.spark,
        lambda: stage_valid_rows(warehouse, valid_lines),
        lambda: warehouse.rewrite(warehouse.quarantine).stage_without(
            valid_lines, ["target", *SOURCE_LINE]
        ),
    )
    warehouse.commit(high_water_marks, [warehouse.quarantine])


def _revalidate_quarantine(warehouse: Warehouse, after_batch: int = 0) -> DataFrame:
    """Revalidate quarantined lines, skipping those with encoding errors, which would pass with a garbled name."""
    lines = warehouse.quarantine.read(after_batch).filter(
        ~col("reject_reason").eqNullSafe(BAD_ENCODING)
    )
    return validate_fields(
        repartition_if_few_splits(lines.drop("reject_reason")),
        LOGS,
        warehouse.date_patterns,
    )
