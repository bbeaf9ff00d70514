"""Ingest files from the drop folder into the warehouse.

Each load is one batch. It quarantines invalid lines, inserts production rows with a new (date, SKU)
key, appends all deliveries and records every file in the ledger. Files in the ledger are never
reloaded, and they are archived only after the batch is committed.
"""

import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, size

from ovenlog.functions.dates import DATE_PATTERNS
from ovenlog.functions.file_names import (
    archive_name,
    is_arrival_before,
    feeds,
    is_routed,
)
from ovenlog.operators import loading
from ovenlog.operators.joins import broadcast_if_small
from ovenlog.operators.validation import (
    validate_lines,
    get_rejected_lines,
    route_files,
    get_valid_rows,
)
from ovenlog.schemas import LOGS, PRODUCTION, SOURCE_LINE, LogSpec
from ovenlog.session import cached, materialize, run_concurrently
from ovenlog.sources.drop_folder import MIN_FILE_AGE, DropFolder, open_drop_folder
from ovenlog.sources.warehouse import HighWaterMark, Warehouse

logger = logging.getLogger(__name__)

# Journal key for the batch after which screening quarantined lines from files that are not loaded yet.
SCREENED_AFTER_KEY = "screened_after"
# Journal key for the batch up to which all loaded files have been moved out of the drop folder.
ARCHIVED_BATCH_KEY = "archived_batch"


def ingest_drop_folder(
    spark: SparkSession,
    drop_dir: str,
    table_dir: str,
    archive_dir: str,
    date_patterns: Sequence[str] = DATE_PATTERNS,
    settling_time: timedelta = MIN_FILE_AGE,
) -> DataFrame:
    """Load all pending files into the warehouse at ``table_dir``, archive them, and return the ledger.

    Files modified within ``settling_time`` may be only partially written and are deferred to the next load.
    """
    folder = open_drop_folder(spark, drop_dir, archive_dir, settling_time)
    warehouse = Warehouse(spark, table_dir, date_patterns)
    load_pending_files(folder, warehouse)
    archive_loaded_files(folder, warehouse)
    return warehouse.ledger.read()


def get_pending_files(
    entries: DataFrame,
    warehouse: Warehouse,
    logs: Sequence[LogSpec] = LOGS,
    arrived_before: datetime | None = None,
) -> DataFrame:
    """Return the routed files that are not yet in the ledger, one row per file and target."""
    if arrived_before:
        entries = entries.filter(is_arrival_before(arrived_before))
    return route_files(entries, logs).join(
        warehouse.ledger.parts(), loading.FILE_KEY, "left_anti"
    )


def load_pending_files(
    folder: DropFolder,
    warehouse: Warehouse,
    logs: Sequence[LogSpec] = LOGS,
    arrived_before: datetime | None = None,
    **metadata: Any,
) -> None:
    """Load the pending files for the given logs as one batch and commit it together with ``metadata``."""
    if set(logs) == set(LOGS) and not arrived_before:
        metadata = {SCREENED_AFTER_KEY: None, **metadata}
    stage = partial(stage_lines, warehouse, logs=logs)
    high_water_marks = stage_stable_files(
        folder, warehouse, stage, logs, arrived_before
    )
    if high_water_marks is None:
        logger.info("No files are waiting.")
        return
    warehouse.commit(high_water_marks, **metadata)
    log_last_batch(warehouse)


def stage_stable_files(
    folder: DropFolder,
    warehouse: Warehouse,
    stage: Callable[[DataFrame, DataFrame], dict[str, HighWaterMark]],
    logs: Sequence[LogSpec],
    arrived_before: datetime | None = None,
) -> dict[str, HighWaterMark] | None:
    """Call ``stage`` with the pending files and their lines. Return its result, or None if there are no files.

    A file that changes during staging is still being copied, so the batch is restaged without it.
    """
    warehouse.begin_batch()
    _set_aside_changed_files(folder, warehouse)
    files = materialize(
        get_pending_files(folder.entries(), warehouse, logs, arrived_before)
    )
    while not files.isEmpty():
        high_water_marks = stage(files, folder.lines(files))
        if folder.still_holds(files):
            return high_water_marks
        logger.warning(
            "Some files changed while they were read, and will wait for the next load."
        )
        files = materialize(files.join(folder.entries(), "file_id", "left_semi"))
    return None


def stage_lines(
    warehouse: Warehouse, files: DataFrame, lines: DataFrame, logs: Sequence[LogSpec]
) -> dict[str, HighWaterMark]:
    """Validate the lines of routed ``files`` and stage them with :func:`stage_load`."""
    with cached(validate_for_load(warehouse, files, lines, logs)) as checked:
        return stage_load(warehouse, files, checked, logs)


def validate_for_load(
    warehouse: Warehouse, files: DataFrame, lines: DataFrame, logs: Sequence[LogSpec]
) -> DataFrame:
    """Validate the lines of routed ``files`` and drop the columns not needed for loading."""
    return validate_lines(files, lines, logs, warehouse.date_patterns).drop(
        "date_raw", "date_text"
    )


def filter_new_lines(
    warehouse: Warehouse, files: DataFrame, checked: DataFrame
) -> DataFrame:
    """Filter out already processed lines. The warehouse is scanned only if some of the files are in the ledger."""
    loaded_files = materialize(
        files.join(warehouse.ledger.parts(), loading.FILE_KEY, "left_semi").select(
            "file_id"
        )
    )
    if loaded_files.isEmpty():
        return checked
    join_keys = ["target", *SOURCE_LINE]
    processed = (
        get_line_outcomes(warehouse)
        .select(join_keys)
        .union(warehouse.withdrawals.read().select(join_keys))
    )
    return checked.join(
        processed.join(broadcast_if_small(loaded_files), "file_id", "left_semi"),
        join_keys,
        "left_anti",
    )


def stage_load(
    warehouse: Warehouse,
    files: DataFrame,
    checked: DataFrame,
    logs: Sequence[LogSpec],
    pick: loading.Deduplicator = loading.first_per_key,
) -> dict[str, HighWaterMark]:
    """Stage valid rows, rejected lines and ledger entries, and return the new high-water marks by target."""
    high_water_marks, _ = run_concurrently(
        warehouse.spark,
        partial(
            stage_valid_rows,
            warehouse,
            checked,
            logs,
            pick,
            partial(loading.ledger_rows, files),
        ),
        partial(_stage_quarantine, warehouse, checked),
    )
    return high_water_marks


def stage_valid_rows(
    warehouse: Warehouse,
    checked: DataFrame,
    logs: Sequence[LogSpec] = LOGS,
    pick: loading.Deduplicator = loading.first_per_key,
    account: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
) -> dict[str, HighWaterMark]:
    """Stage each valid line in its log or the duplicates table, and return the new high-water marks by target.

    ``account`` builds ledger rows from the counts of lines read and rows inserted. Insert counts are
    read back from the staged tables, so they reflect what was actually written.
    """
    spark = warehouse.spark

    def count_lines_and_assign_ids() -> tuple[DataFrame, DataFrame]:
        counts = materialize(loading.count_lines(checked))
        return counts, loading.with_reserved_ids(
            checked, materialize(loading.reserve_ids(counts, warehouse.last_ids))
        )

    def read_existing_rows() -> DataFrame | None:
        return (
            warehouse.production_near(get_valid_rows(checked, PRODUCTION))
            if PRODUCTION in logs
            else None
        )

    (line_counts, lines_with_ids), existing = run_concurrently(
        spark, count_lines_and_assign_ids, read_existing_rows
    )

    def stage_new_rows(log: LogSpec) -> DataFrame:
        rows = get_valid_rows(lines_with_ids, log, "id")
        warehouse.stage(
            log,
            (
                loading.get_new_production_rows(rows, existing, pick)
                if log == PRODUCTION
                else rows
            ),
        )
        staged = warehouse.log(log).next_batch().read()
        return staged.select(
            "id",
            "file_id",
            col(log.date_column).alias("day"),
            lit(log.target).alias("target"),
        )

    inserted = dict(
        zip(
            logs,
            run_concurrently(spark, *(partial(stage_new_rows, log) for log in logs)),
        )
    )

    def stage_duplicates() -> None:
        if PRODUCTION in logs:
            duplicates = get_valid_rows(lines_with_ids, PRODUCTION, "id").join(
                inserted[PRODUCTION], "id", "left_anti"
            )
            warehouse.duplicates.stage(duplicates.hint("rebalance"))

    def summarize_inserts() -> dict[str, HighWaterMark]:
        max_exprs = [F.max(name).alias(name) for name in ("id", "day")]
        counts = materialize(
            loading.count_inserted_rows(
                reduce(DataFrame.union, inserted.values()), *max_exprs
            )
        )
        high_water_marks, _ = run_concurrently(
            spark,
            counts.groupBy("target").agg(*max_exprs).collect,
            lambda: account and warehouse.ledger.stage(account(line_counts, counts)),
        )
        return {target: HighWaterMark(*mark) for target, *mark in high_water_marks}

    return run_concurrently(spark, summarize_inserts, stage_duplicates)[0]


def log_last_batch(warehouse: Warehouse) -> None:
    """Log the ledger totals for the last committed batch. They are computed only if INFO logging is enabled."""
    if logger.isEnabledFor(logging.INFO):
        batch_no = warehouse.journal.batch_no
        totals = (
            warehouse.ledger.parts(after_batch=batch_no - 1)
            .agg(*map(F.sum, loading.LEDGER_COUNTS))
            .first()
        )
        message = (
            "Committed batch %d: %d lines read, %d inserted, %d duplicate, %d rejected."
        )
        logger.info(message, batch_no, *(total or 0 for total in totals))


def get_line_outcomes(warehouse: Warehouse, after_batch: int = 0) -> DataFrame:
    """Return the current outcome of each line after ``after_batch``: ``inserted``, ``duplicate`` or ``held``.

    Quarantined (``held``) lines have a ``reject_reason``. The others have ``log_date`` and their log's values.
    """

    def with_outcome(rows: DataFrame, log: LogSpec, outcome: str) -> DataFrame:
        labels = {"target": lit(log.target), "outcome": lit(outcome)}
        return rows.withColumnRenamed(log.date_column, "log_date").withColumns(labels)

    outcome_dfs = [
        *(
            with_outcome(warehouse.log(log).read(after_batch), log, "inserted")
            for log in LOGS
        ),
        with_outcome(warehouse.duplicates.read(after_batch), PRODUCTION, "duplicate"),
        warehouse.quarantine.read(after_batch).withColumn("outcome", lit("held")),
    ]
    lines = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), outcome_dfs
    )
    value_columns = [
        "log_date",
        "sku",
        "category",
        "store_id",
        "qty_produced",
        "qty_defective",
        "qty_delivered",
    ]
    return lines.select(
        *SOURCE_LINE, "target", "outcome", *value_columns, "reject_reason"
    )


def screen_pending_files(folder: DropFolder, warehouse: Warehouse) -> DataFrame:
    """Quarantine the invalid lines of pending files without loading anything, and return the quarantine table.

    Neither a rerun nor the subsequent load quarantines the same line twice.
    """
    warehouse.begin_batch()
    files = materialize(get_pending_files(folder.entries(), warehouse))
    _stage_quarantine(
        warehouse, validate_for_load(warehouse, files, folder.lines(files), LOGS)
    )
    is_first_screening = warehouse.journal.get(SCREENED_AFTER_KEY) is None
    warehouse.commit(
        {},
        **(
            {SCREENED_AFTER_KEY: warehouse.journal.batch_no}
            if is_first_screening
            else {}
        ),
    )
    return warehouse.quarantine.read()


def archive_loaded_files(folder: DropFolder, warehouse: Warehouse) -> None:
    """Archive the files that are in the ledger for all their targets, and leave everything else in place."""
    loaded = (
        warehouse.ledger.parts()
        .groupBy("file_id")
        .agg(size(collect_set("target")).alias("n_loaded"))
    )
    is_fully_loaded = col("n_loaded") == sum(feeds(log).cast("int") for log in LOGS)
    archive_files(
        folder,
        folder.entries()
        .join(loaded, "file_id")
        .filter(is_fully_loaded)
        .drop("n_loaded"),
    )
    if is_archiving_due(warehouse):
        _set_aside_changed_files(folder, warehouse)
        warehouse.journal.record(**{ARCHIVED_BATCH_KEY: warehouse.journal.batch_no})


def is_archiving_due(warehouse: Warehouse) -> bool:
    """Return True if files from recent batches may still be in the drop folder."""
    return warehouse.journal.get(ARCHIVED_BATCH_KEY, 0) < warehouse.journal.batch_no


def archive_files(folder: DropFolder, entries: DataFrame) -> None:
    """Archive the routed files in ``entries`` under their timestamped names."""
    files = materialize(
        entries.filter(is_routed()).withColumn("archive_name", archive_name())
    )
    if not files.isEmpty():
        folder.archive(files)


def _set_aside_changed_files(folder: DropFolder, warehouse: Warehouse) -> None:
    if is_archiving_due(warehouse):
        folder.set_aside_changed(
            warehouse.ledger.parts(
                after_batch=warehouse.journal.get(ARCHIVED_BATCH_KEY, 0)
            )
        )


def _stage_quarantine(warehouse: Warehouse, checked: DataFrame) -> None:
    rejected = get_rejected_lines(checked)
    screened_after = warehouse.journal.get(SCREENED_AFTER_KEY)
    if screened_after is not None:
        rejected = rejected.join(
            warehouse.quarantine.read(screened_after),
            ["target", *SOURCE_LINE],
            "left_anti",
        )
    warehouse.quarantine.stage(rejected.hint("rebalance"))
