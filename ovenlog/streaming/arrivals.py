"""Streaming ingestion from the drop folder.

*Arrivals* are a stream of lines with their file metadata, as a file shipper would send them. A file may span
several micro-batches. Batch order only affects which production row counts as the first for its key.
The warehouse is the only state, so deduplication keys never expire.
"""

import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    count,
    count_if,
    expr,
    shiftright,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ovenlog.functions.fields import is_data_line
from ovenlog.functions.file_names import triggers_run
from ovenlog.jobs import ingest
from ovenlog.jobs.daily import has_pending_work, publish_stage, run_and_log
from ovenlog.operators.control_limits import THREE_SIGMA, LimitRule
from ovenlog.operators.joins import fits_broadcast
from ovenlog.operators.validation import route_files
from ovenlog.schemas import ENTRY_SCHEMA, LOGS, SOURCE_LINE, LogSpec
from ovenlog.session import cached, materialize, run_concurrently, scratch_folder
from ovenlog.sources.drop_folder import DropFolder
from ovenlog.sources.tables import Table
from ovenlog.sources.warehouse import Warehouse
from ovenlog.streaming.lifecycle import is_new_batch, start

logger = logging.getLogger(__name__)

ARRIVAL_SCHEMA = f"{ENTRY_SCHEMA}, line_no bigint, line_text string"
WATCH_INTERVAL = "10 seconds"


def land_lines(
    arrivals: DataFrame, landing: Table, interval: str | None = None
) -> StreamingQuery:
    """Append every line of every CSV file, routed or not, to a landing table exactly once."""
    writer = (
        arrivals.filter(triggers_run())
        .writeStream.format("parquet")
        .option("path", landing.path)
    )
    return start(writer, f"{landing.path}/_checkpoint", interval)


def summarize_landed_files(landed_lines: DataFrame) -> DataFrame:
    """Count the total lines and data lines of each file in a landing table."""
    return landed_lines.groupBy("file_id", "file_path").agg(
        count("*").alias("n_lines"), count_if(is_data_line()).alias("n_data_lines")
    )


def load_arrivals(
    arrivals: DataFrame,
    warehouse: Warehouse,
    logs: Sequence[LogSpec] = LOGS,
    after_load: Callable[[], None] | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Load each micro-batch as one warehouse batch, then call ``after_load``.

    Loads are idempotent: the micro-batch id is committed with its rows, so a batch that Spark replays is skipped.
    Lines that the shipper resends in a later micro-batch are also skipped.
    """
    stream_name = "_".join(["stream", *(log.target for log in logs)])

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_new_batch(batch_id, warehouse.journal.get(stream_name)):
            files, lines = _extract_files_and_lines(batch_df, logs)
            warehouse.begin_batch()
            validated = ingest.validate_for_load(warehouse, files, lines, logs)
            with cached(
                ingest.filter_new_lines(warehouse, files, validated)
            ) as new_lines:
                high_water_marks = ingest.stage_load(warehouse, files, new_lines, logs)
            # Streamed files are not in a drop folder, so a file there with the same name is not a modified version.
            archive_metadata = (
                {}
                if ingest.is_archiving_due(warehouse)
                else {ingest.ARCHIVED_BATCH_KEY: warehouse.journal.batch_no + 1}
            )
            warehouse.commit(
                high_water_marks, **archive_metadata, **{stream_name: batch_id}
            )
            ingest.log_last_batch(warehouse)
        if after_load:
            after_load()

    return start(
        arrivals.writeStream.foreachBatch(load_batch),
        f"{warehouse.folder}/_checkpoints/{stream_name}",
        interval,
    )


def operate_on_arrivals(
    arrivals: DataFrame,
    warehouse: Warehouse,
    rule: LimitRule = THREE_SIGMA,
    interval: str | None = None,
) -> StreamingQuery:
    """Load each micro-batch, then recheck all control limits and overwrite the latest day's report."""
    return load_arrivals(
        arrivals, warehouse, LOGS, partial(publish_stage, warehouse, rule), interval
    )


def archive_consumed(
    entries: DataFrame,
    folder: DropFolder,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Archive the routed files in a stream of consumed entries, each during the micro-batch that contains it.

    Spark's ``cleanSource`` option archives a batch only when the next one arrives, so it would miss the last batch.
    """

    def archive_batch(batch_df: DataFrame, _batch_id: int) -> None:
        ingest.archive_files(
            folder, folder.entries().join(batch_df, "file_id", "left_semi")
        )

    return start(
        entries.writeStream.foreachBatch(archive_batch), checkpoint_dir, interval
    )


def watch_drop_folder(
    folder: DropFolder,
    warehouse: Warehouse,
    rule: LimitRule = THREE_SIGMA,
    interval: str = WATCH_INTERVAL,
) -> StreamingQuery:
    """Poll a drop folder and run the daily job whenever work is pending. Failures do not stop the watcher.

    A rate source drives this stream. Spark's file source is unsuitable because it tracks files by path, and
    kitchens reuse the same file name every day. All progress is stored in the warehouse, not the checkpoint.
    """

    def poll(_tick: DataFrame) -> None:
        if has_pending_work(folder, warehouse, rule):
            run_and_log(folder, warehouse, rule=rule)

    rate_stream = (
        warehouse.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    return start(
        _foreach_batch_ignoring_errors(rate_stream, poll),
        scratch_folder(warehouse.spark, "watcher"),
        interval,
    )


def watch_entries(
    entries: DataFrame,
    folder: DropFolder,
    warehouse: Warehouse,
    rule: LimitRule = THREE_SIGMA,
    interval: str | None = None,
) -> StreamingQuery:
    """Like :func:`watch_drop_folder`, but triggered by a stream of folder entries instead of polling.

    Each micro-batch runs the daily job once, over all pending files up to the latest arrival time seen in the
    stream. Files left by a failed run are therefore retried on the next arrival.
    """
    journal = warehouse.run_log.journal

    def run_daily_job(batch_df: DataFrame) -> None:
        cutoff = datetime.fromisoformat(
            journal.get("announced_before", datetime.min.isoformat())
        )
        if latest_arrival := batch_df.agg(F.max("arrived_at")).first()[0]:
            cutoff = max(cutoff, latest_arrival + timedelta.resolution)
            journal.record(announced_before=cutoff.isoformat())
        run_and_log(folder, warehouse, cutoff, rule)

    return start(
        _foreach_batch_ignoring_errors(entries, run_daily_job),
        f"{warehouse.folder}/_checkpoints/watcher",
        interval,
    )


def _extract_files_and_lines(
    batch_df: DataFrame, logs: Sequence[LogSpec]
) -> tuple[DataFrame, DataFrame]:
    """Return a micro-batch's routed files and its deduplicated lines.

    Each line sets a bit in a per-file bitmap of 64-line blocks. A block with more lines than set bits contains a
    duplicate. Only the text of files with duplicates is shuffled, unless there are too many file ids to broadcast.
    """
    entry_columns = batch_df.drop("line_no", "line_text").columns
    blocks = materialize(
        batch_df.groupBy(*entry_columns, shiftright("line_no", 6).alias("block")).agg(
            count("*").alias("n_lines"),
            bit_or(expr("shiftleft(1L, int(line_no & 63))")).alias("bits"),
        )
    )

    def deduplicate_lines() -> DataFrame:
        lines = batch_df.select(*SOURCE_LINE, "line_text")
        has_duplicates = (F.sum("n_lines") > bit_count(bit_or("bits"))).alias(
            "has_repeat"
        )
        blocks_with_duplicates = (
            blocks.groupBy("file_id", "block").agg(has_duplicates).filter("has_repeat")
        )
        files_with_duplicates = materialize(
            blocks_with_duplicates.select("file_id").distinct()
        )
        if files_with_duplicates.isEmpty():
            return lines
        if not fits_broadcast(files_with_duplicates):
            return materialize(lines.dropDuplicates(SOURCE_LINE))
        unique_lines, lines_to_dedupe = (
            lines.join(broadcast(files_with_duplicates), "file_id", how)
            for how in ("left_anti", "left_semi")
        )
        return unique_lines.union(
            materialize(lines_to_dedupe.dropDuplicates(SOURCE_LINE))
        )

    files, lines = run_concurrently(
        batch_df.sparkSession,
        lambda: materialize(route_files(blocks.select(entry_columns).distinct(), logs)),
        deduplicate_lines,
    )
    return files, lines


def _foreach_batch_ignoring_errors(
    stream: DataFrame, handler: Callable[[DataFrame], None]
) -> DataStreamWriter:
    """Call ``handler`` on each micro-batch, logging and suppressing errors such as failed listings or run log writes."""

    def try_handle_batch(batch_df: DataFrame, _batch_id: int) -> None:
        try:
            handler(batch_df)
        except Exception:
            logger.exception(
                "The watcher could not start or log a run, and will try again."
            )

    return stream.writeStream.foreachBatch(try_handle_batch)
