"""The warehouse directory, which holds the production and delivery logs and their supporting tables."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce
from itertools import accumulate
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, xxhash64

from ovenlog.functions.calendar import is_in_dates, month_start
from ovenlog.functions.dates import DATE_PATTERNS
from ovenlog.operators.control_limits import MOMENTS_SCHEMA
from ovenlog.operators.joins import hashes_fit_broadcast
from ovenlog.operators.loading import FILE_KEY, LEDGER_COUNTS
from ovenlog.operators.selection import filter_by_period, latest_day
from ovenlog.schemas import DELIVERY, PRODUCTION, PRODUCTION_KEY, LogSpec
from ovenlog.session import unsorted_writes
from ovenlog.sources.outbox import Outbox
from ovenlog.sources.rewrites import PartitionRewrite
from ovenlog.sources.tables import BATCH_COLUMN, BatchTable, Journal, SnapshotTable

# Lineage columns: a row's source file and line. Both are null for imported history.
SOURCE_SCHEMA = "file_id bigint, line_no bigint"
DUPLICATE_SCHEMA = (
    "production_date date, sku string, category string, qty_produced bigint, qty_defective bigint, "
    f"{SOURCE_SCHEMA}, arrived_at timestamp_ntz"
)
QUARANTINE_SCHEMA = f"{SOURCE_SCHEMA}, target string, reject_reason string, line_text string, arrived_at timestamp_ntz"
LEDGER_SCHEMA = (
    "file_id bigint, target string, rows_read bigint, rows_inserted bigint, rows_duplicate bigint, "
    "rows_rejected bigint, archive_name string, arrived_at timestamp_ntz, file_path string"
)
WITHDRAWAL_SCHEMA = f"target string, {SOURCE_SCHEMA}, action string, log_date date, sku string, qty bigint"
RUN_LOG_SCHEMA = (
    "started_at timestamp, file_id bigint, file_path string, status string, "
    "production_added bigint, deliveries_added bigint, error string"
)
LIMITS_SCHEMA = f"{MOMENTS_SCHEMA}, mean_defect double, sigma double, ucl double, is_breached boolean"

# Above this row count, output files are large enough without rebalancing by month first.
MAX_GATHERED_ROWS = 1_000_000


def is_warehouse(spark: SparkSession, folder: str) -> bool:
    """Return True if a job has committed a batch to the folder."""
    return Journal(spark, folder).exists()


def get_sort_columns(log: LogSpec) -> list[str]:
    """Return the sort columns for a log's files. Alerts read only a few SKUs, so sorting enables data skipping."""
    return ["sku"] if log == PRODUCTION else []


class HighWaterMark(NamedTuple):
    """The maximum id and latest date among the rows that a batch adds to a log."""

    last_id: int
    last_day: date


class Ledger(BatchTable):
    """Per-file row counts by load outcome. A stream may load a file over several batches, each stored separately."""

    def parts(self, after_batch: int = 0) -> DataFrame:
        """Return one row per batch, file and target."""
        return super().read(after_batch)

    def read(self, after_batch: int = 0) -> DataFrame:
        """Return one row per file and target, labeled with the last batch that loaded part of the file."""
        sum_aggs = (F.sum(name).alias(name) for name in LEDGER_COUNTS)
        max_aggs = (
            F.max(name).alias(name)
            for name in ("archive_name", "arrived_at", "file_path", BATCH_COLUMN)
        )
        return self.parts(after_batch).groupBy(FILE_KEY).agg(*sum_aggs, *max_aggs)


class Warehouse:
    """A set of ``tables`` that share one journal, so a load commits to all of them atomically.

    Every loaded line goes to a log, to ``quarantine`` or, if another row with its date and SKU took precedence, to
    ``duplicates``. The logs are partitioned by month. ``limits`` holds each SKU's moments and control limit,
    versioned by the batch they reflect. ``date_patterns`` are the date formats that loads accept, in priority order.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        date_patterns: Sequence[str] = DATE_PATTERNS,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.date_patterns = date_patterns
        self.journal = Journal(spark, folder)
        self.tables: list[BatchTable] = []
        self.production, self.deliveries = (
            self._add(
                log.table,
                f"{log.schema}, {SOURCE_SCHEMA}, {log.month_column} date",
                log.month_column,
            )
            for log in (PRODUCTION, DELIVERY)
        )
        self.duplicates = self._add("duplicates", DUPLICATE_SCHEMA)
        self.quarantine = self._add("quarantine", QUARANTINE_SCHEMA)
        self.withdrawals = self._add("withdrawals", WITHDRAWAL_SCHEMA)
        self.ledger = Ledger(spark, f"{folder}/ledger", LEDGER_SCHEMA, self.journal)
        self.tables.append(self.ledger)
        self.limits = SnapshotTable(spark, f"{folder}/limits", LIMITS_SCHEMA)
        self.outbox = Outbox(spark, f"{folder}/outbox")
        self.run_log = BatchTable(
            spark,
            f"{folder}/run_log",
            RUN_LOG_SCHEMA,
            Journal(spark, f"{folder}/run_log"),
        )

    def log(self, log: LogSpec) -> BatchTable:
        """Return the table for the given log."""
        return {PRODUCTION: self.production, DELIVERY: self.deliveries}[log]

    def create_tables(self) -> None:
        """Create both log tables, empty but with their schemas, if they do not exist. Existing rows are preserved."""
        self.production.create()
        self.deliveries.create()

    def create_views(self) -> None:
        """Register each table's committed rows as a temporary view with the table's name."""
        for table in (*self.tables, self.run_log):
            table.read().createOrReplaceTempView(table.name)

    @property
    def last_ids(self) -> dict[str, int]:
        """The last assigned id for each non-empty target. Stored in the journal to avoid a scan on every load."""
        return self.journal.get("last_ids", {})

    @property
    def last_rewrite(self) -> int:
        """The last batch that invalidated incremental updates of the control limits, or 0 if none did."""
        return self.journal.get("last_rewrite", 0)

    def latest_day(self) -> date | None:
        """Return the latest production date. Loads record it in the journal, so a scan is rarely needed."""
        cached_date = self.journal.get("latest_day")
        return (
            date.fromisoformat(cached_date)
            if cached_date
            else latest_day(self.production.read())
        )

    def production_near(self, df: DataFrame) -> DataFrame:
        """Return a cheaply computed superset of the stored production rows that share a key with ``df``.

        Only the month partitions present in ``df`` are read. Months with the fewest rows in ``df`` are filtered
        by key hash, as long as the hashes fit in a broadcast, and the rest by date. Late-arriving rows therefore
        cause a scan of their history but no shuffle of it, regardless of the size of the load.
        """
        date_col = PRODUCTION.date_column
        month_col = PRODUCTION.month_column
        keys = df.select(*PRODUCTION_KEY, month_start(date_col).alias(month_col))
        month_stats = (
            keys.groupBy(month_col)
            .agg(F.min(date_col), F.max(date_col), count("*").alias("n_keys"))
            .collect()
        )
        if not month_stats:
            return self.production.files.empty()

        def semi_join_on(join_key: Column, stats: Sequence[Row]) -> DataFrame:
            months, min_dates, max_dates, _ = zip(*stats)
            stored = filter_by_period(
                self.production.read().filter(is_in_dates(month_col, months)),
                min(min_dates),
                max(max_dates),
            )
            lookup_keys = (
                keys.filter(is_in_dates(month_col, months))
                .select(join_key.alias("wanted"))
                .distinct()
            )
            return stored.join(
                broadcast(lookup_keys), join_key == col("wanted"), "left_semi"
            )

        month_stats.sort(key=lambda row: row.n_keys)
        n_sparse = sum(
            map(hashes_fit_broadcast, accumulate(row.n_keys for row in month_stats))
        )
        # Years have four digits, so there are fewer than four million distinct dates to broadcast.
        strategies = [
            (xxhash64(*PRODUCTION_KEY), month_stats[:n_sparse]),
            (col(date_col), month_stats[n_sparse:]),
        ]
        return reduce(
            DataFrame.union,
            (semi_join_on(join_key, stats) for join_key, stats in strategies if stats),
        )

    def begin_batch(self) -> None:
        """Prepare to stage a batch, completing or discarding any work left by an interrupted job."""
        self.create_tables()
        self.finish_rewrite()
        for table in self.tables:
            table.discard_staged()

    def stage(self, log: LogSpec, df: DataFrame) -> None:
        """Stage new log rows, rebalanced by month to avoid small files. Rows must include their id and source line."""
        with_month = df.withColumn(log.month_column, month_start(log.date_column)).hint(
            "rebalance", log.month_column
        )
        self.log(log).stage(
            with_month.sortWithinPartitions(log.month_column, *get_sort_columns(log))
        )

    def stage_history(self, log: LogSpec, df: DataFrame) -> None:
        """Stage a log's full history. Like :meth:`stage`, but large inputs are written without a shuffle."""
        with_month = df.withColumn(log.month_column, month_start(log.date_column))
        if df.count() <= MAX_GATHERED_ROWS:
            self.stage(log, df)
        elif sort_columns := get_sort_columns(log):
            self.log(log).stage(
                with_month.sortWithinPartitions(log.month_column, *sort_columns)
            )
        else:
            with unsorted_writes(self.spark):
                self.log(log).stage(with_month)

    def rewrite(self, table: BatchTable) -> PartitionRewrite:
        """Return the next batch's staging area for rewritten partitions. Also pass the table to :meth:`commit`."""
        return PartitionRewrite(table, self.folder, self.journal.batch_no + 1)

    def commit(
        self,
        high_water_marks: Mapping[str, HighWaterMark],
        rewritten: Sequence[BatchTable] = (),
        **metadata: Any,
    ) -> None:
        """Commit the staged batch, recording its ``high_water_marks`` per target and any extra job metadata."""
        state = {
            "last_ids": {
                **self.last_ids,
                **{target: mark.last_id for target, mark in high_water_marks.items()},
            }
        }
        if mark := high_water_marks.get(PRODUCTION.target):
            previous_latest_day = (
                PRODUCTION.target in self.last_ids and self.latest_day()
            )
            state["latest_day"] = max(
                previous_latest_day or date.min, mark.last_day
            ).isoformat()
        self.journal.commit(
            **{**state, "rewritten": [table.name for table in rewritten], **metadata}
        )
        self.finish_rewrite()

    def finish_rewrite(self) -> None:
        """Swap in the partitions rewritten by the last commit, if the swap is still pending."""
        if table_names := self.journal.get("rewritten"):
            for table in self.tables:
                if table.name in table_names:
                    PartitionRewrite(table, self.folder, self.journal.batch_no).swap()
            self.journal.record(rewritten=[])

    def _add(self, name: str, schema: str, *partition_by: str) -> BatchTable:
        self.tables.append(
            BatchTable(
                self.spark, f"{self.folder}/{name}", schema, self.journal, partition_by
            )
        )
        return self.tables[-1]
