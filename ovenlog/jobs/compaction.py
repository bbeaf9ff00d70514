"""Small-file compaction for the log tables.

Every load adds a partition to each month it touches. Within a month, partitions containing small files are
merged into the earliest of them. Other partitions are skipped to avoid rewriting years of history.
Each output file is written by a single task. Only months with very little data are shuffled.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import accumulate, compress, groupby, pairwise
from operator import attrgetter

import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_distinct,
    format_string,
    input_file_name,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from ovenlog.functions.calendar import is_in_dates
from ovenlog.functions.measures import widen_to_decimal
from ovenlog.schemas import LOGS, PRODUCTION, SOURCE_LINE, LogSpec
from ovenlog.session import materialize, run_concurrently
from ovenlog.sources.rewrites import PartitionRewrite
from ovenlog.sources.tables import BATCH_COLUMN, Table
from ovenlog.sources.warehouse import Warehouse, get_sort_columns

TARGET_FILE_BYTES = 128 * 2**20
# Output files below this size do not justify the overhead of a separate Spark job.
MIN_COPIED_BYTES = 2 * 2**20
# An input file spanning several output files is split in blocks of 2^10 rows, since adjacent rows compress well.
RUN_BITS = 10


class CompactionError(RuntimeError):
    """Raised when the compacted files do not contain the same rows as the originals. The table is unchanged."""


def compact_tables(warehouse: Warehouse, file_bytes: int = TARGET_FILE_BYTES) -> None:
    """Compact each month of both log tables into files of about ``file_bytes``, or a single file if it fits.

    Rows keep their ids and values but are reassigned to the earliest batch they were merged with.
    Compacted files are often smaller than their combined inputs, so this repeats until nothing is left to merge.
    """
    while True:
        warehouse.begin_batch()
        was_compacted = run_concurrently(
            warehouse.spark,
            *(partial(_stage_compaction, warehouse, log, file_bytes) for log in LOGS),
        )
        compacted_logs = list(compress(LOGS, was_compacted))
        if not compacted_logs:
            return
        batch_no = warehouse.journal.batch_no
        invalidates_limits = (
            PRODUCTION in compacted_logs and warehouse.limits.version != batch_no
        )
        last_rewrite = batch_no + 1 if invalidates_limits else warehouse.last_rewrite
        warehouse.commit(
            {},
            [warehouse.log(log) for log in compacted_logs],
            last_rewrite=last_rewrite,
        )


def get_monthly_file_stats(warehouse: Warehouse, log: LogSpec) -> DataFrame:
    """Return the row count, total units and file count for each month of a log table."""
    month = col(log.month_column).alias("month_start")
    return (
        warehouse.log(log)
        .read()
        .withColumn("file", input_file_name())
        .groupBy(lit(log.table).alias("table_name"), month)
        .agg(
            count("*").alias("n_rows"),
            F.sum(widen_to_decimal(col(log.units_column)))
            .try_cast("bigint")
            .alias("units"),
            count_distinct("file").alias("n_files"),
        )
    )


def _stage_compaction(warehouse: Warehouse, log: LogSpec, file_bytes: int) -> bool:
    """Stage and verify the compacted partitions of a log table. Return False if there is nothing to compact."""
    files = _list_file_sizes(warehouse, log)
    partitions_df = materialize(
        _select_partitions_to_compact(files, log.month_column, file_bytes)
    )
    if partitions_df.isEmpty():
        return False
    rewrite = warehouse.rewrite(warehouse.log(log))
    source_df = rewrite.take_over(partitions_df)
    skip_shuffle = col("bytes") >= col("n_wanted") * MIN_COPIED_BYTES
    _compact_with_shuffle(rewrite, log, source_df, partitions_df.filter(~skip_shuffle))
    _compact_without_shuffle(
        rewrite,
        log,
        files.join(
            partitions_df.filter(skip_shuffle), [BATCH_COLUMN, log.month_column]
        ),
    )
    compacted_df = rewrite.staged.read()
    before, after = run_concurrently(
        warehouse.spark,
        partial(_compute_checksums, log, source_df),
        partial(_compute_checksums, log, compacted_df),
    )
    if before != after:
        raise CompactionError(f"{log.table} would change: {sorted(before ^ after)}")
    return True


def _compact_with_shuffle(
    rewrite: PartitionRewrite, log: LogSpec, rows: DataFrame, partitions_df: DataFrame
) -> None:
    """Repartition and stage all months in ``partitions_df`` in a single job."""
    month_column = log.month_column
    # Safe to collect: one row per month, and the full date range has about 120,000 months.
    months = (
        partitions_df.select(month_column, "first_batch", "n_wanted")
        .distinct()
        .toArrow()
    )
    if not months:
        rewrite.stage(rewrite.staged.empty(), get_sort_columns(log))
        return
    end_offsets = pc.cumulative_sum(months["n_wanted"])
    layout_df = broadcast(
        rows.sparkSession.createDataFrame(months.append_column("end", end_offsets))
    )
    partition_id = (col("end") - 1 - pmod(xxhash64("id"), "n_wanted")).cast("int")
    joined_df = rows.filter(
        is_in_dates(month_column, months[month_column].to_pylist())
    ).join(layout_df, month_column)
    repartitioned_df = joined_df.withColumn(
        BATCH_COLUMN, col("first_batch")
    ).repartitionById(end_offsets[-1].as_py(), partition_id)
    rewrite.stage(repartitioned_df, get_sort_columns(log))


def _compact_without_shuffle(
    rewrite: PartitionRewrite, log: LogSpec, files: DataFrame
) -> None:
    """Compact ``files`` by month without a shuffle, staging up to one output file per core at a time."""
    spark = files.sparkSession
    month_column = log.month_column
    folder = format_string(
        f"{BATCH_COLUMN}=%d/{month_column}=%s",
        "first_batch",
        col(month_column).cast("string"),
    ).alias("folder")
    input_files = sorted(
        files.select(folder, BATCH_COLUMN, "path", "length", "n_wanted").collect()
    )
    output_files = [
        (partition, file_no, df)
        for partition, month_files in groupby(input_files, attrgetter("folder"))
        for file_no, df in enumerate(
            _split_by_byte_range(rewrite.staged, list(month_files))
        )
    ]
    n_workers = min(len(output_files), spark.sparkContext.defaultParallelism)

    def write_files(worker_id: int) -> None:
        for output_file in output_files[worker_id::n_workers]:
            rewrite.add_file(*output_file, get_sort_columns(log))

    run_concurrently(
        spark, *(partial(write_files, worker_id) for worker_id in range(n_workers))
    )


def _split_by_byte_range(table: Table, files: list[Row]) -> Iterator[DataFrame]:
    """Split a month's files, treated as concatenated, into ``n_wanted`` byte ranges and yield a DataFrame for each."""

    def read_parquet(*paths: str) -> DataFrame:
        return table.spark.read.schema(table.schema).parquet(*paths)

    offsets = [0, *accumulate(file.length for file in files)]
    n_splits = files[0].n_wanted
    block_hash = xxhash64(shiftright("_metadata.row_index", RUN_BITS))
    for split_start, split_end in pairwise(
        offsets[-1] * i // n_splits for i in range(n_splits + 1)
    ):
        whole_file_paths, partial_dfs = [], []
        for file, (file_start, file_end) in zip(files, pairwise(offsets)):
            if split_start <= file_start and file_end <= split_end:
                whole_file_paths.append(file.path)
            elif file_start < split_end and split_start < file_end:
                partial_dfs.append(
                    read_parquet(file.path).filter(
                        (file_start + pmod(block_hash, lit(file.length))).between(
                            split_start, split_end - 1
                        )
                    )
                )
        yield reduce(
            DataFrame.union,
            (
                [*partial_dfs, read_parquet(*whole_file_paths)]
                if whole_file_paths
                else partial_dfs
            ),
        )


def _list_file_sizes(warehouse: Warehouse, log: LogSpec) -> DataFrame:
    """List the partition, ``path`` and ``length`` of each committed file without reading its contents."""
    files = warehouse.spark.read.format("binaryFile").load(
        warehouse.log(log).files.path
    )
    committed_df = files.filter(
        col(BATCH_COLUMN).cast("bigint").between(1, warehouse.journal.batch_no)
    )
    month = col(log.month_column).cast("date")
    return committed_df.filter(month.isNotNull()).select(
        col(BATCH_COLUMN).cast("bigint"), month, "path", "length"
    )


def _select_partitions_to_compact(
    files: DataFrame, month_column: str, file_bytes: int
) -> DataFrame:
    """Select the partitions whose compaction would reduce a month's file count.

    If the month fits in one file, all its partitions are candidates. Otherwise, only partitions
    containing a file smaller than half of ``file_bytes`` are.
    """
    month_window = Window.partitionBy(month_column)
    return (
        files.groupBy(BATCH_COLUMN, month_column)
        .agg(
            count("*").alias("n_files"),
            F.sum("length").alias("bytes"),
            F.min("length").alias("smallest"),
        )
        .withColumn("fits", F.sum("bytes").over(month_window) <= file_bytes)
        .filter(col("fits") | (2 * col("smallest") < file_bytes))
        .select(
            BATCH_COLUMN,
            month_column,
            F.min(BATCH_COLUMN).over(month_window).alias("first_batch"),
            F.sum("n_files").over(month_window).alias("n_files"),
            F.sum("bytes").over(month_window).alias("bytes"),
            ceil(F.sum("bytes").over(month_window) / file_bytes).alias("n_wanted"),
        )
        .filter(col("n_wanted") < col("n_files"))
    )


def _compute_checksums(log: LogSpec, rows: DataFrame) -> set[Row]:
    row_hash = widen_to_decimal(xxhash64("id", *log.columns, *SOURCE_LINE))
    return set(
        rows.groupBy(log.month_column)
        .agg(count("*").alias("n_rows"), F.sum(row_hash).alias("sum"))
        .collect()
    )
