"""The drop folder where kitchens upload CSV files, and the archive for loaded files.

Two implementations share one interface: the raw CSV files, or a capture of them stored as two
Parquet tables. Use the capture when there are too many small files to list.
"""

import logging
import time
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from functools import partial
from itertools import filterfalse, islice
from typing import Protocol, TypeVar
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    make_dt_interval,
    monotonically_increasing_id,
    posexplode_outer,
    replace,
    shiftrightunsigned,
    unix_millis,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ovenlog.functions.file_names import is_routed
from ovenlog.operators.joins import join_lookup
from ovenlog.operators.validation import join_file_lines
from ovenlog.schemas import ENTRY_SCHEMA, LINE_SCHEMA
from ovenlog.session import (
    get_size_setting_bytes,
    materialize,
    run_concurrently,
    scratch_folder,
    materialize_compressed,
)
from ovenlog.sources import mounted_files
from ovenlog.sources.dataset import ENTRIES_TABLE, LINES_TABLE, Dataset
from ovenlog.sources.mounted_files import (
    ESCAPED_FOLDER,
    LISTING_SCHEMA,
    UNREADABLE_NAME_PATTERN,
    iter_archive_paths,
    get_escaped_path,
)
from ovenlog.sources.storage import DirectoryEntry, Storage
from ovenlog.sources.tables import BatchTable, Journal, Table

logger = logging.getLogger(__name__)

# How long a file must remain unmodified before its upload is considered complete.
MIN_FILE_AGE = timedelta(seconds=3)
# Number of file names the driver holds in memory at a time.
FILES_PER_PAGE = 10_000
PARALLEL_RENAMES = 16
# A mounted folder with more entries than this is listed, read and archived on the executors.
FEW_FILES = 32
# Each listing task scans all names, but only stats the files in its own shard.
MAX_LISTING_TASKS = 8
CHANGED_FOLDER = "changed"

_TEXT_SCHEMA = "file_id bigint, split bigint, read_order bigint, line_text string"

Item = TypeVar("Item")


class DropFolder(Protocol):
    """Drop folder interface for jobs. ``files`` arguments have ``file_id`` and ``file_path`` columns."""

    def entries(self) -> DataFrame:
        """Return the entries ready to load: ``file_id``, ``file_path``, ``is_directory`` and ``arrived_at``."""

    def lines(self, files: DataFrame) -> DataFrame:
        """Return the lines of at least the given files: ``file_id``, ``line_no`` and ``line_text``."""

    def still_holds(self, files: DataFrame) -> bool:
        """Return True if none of the files has been modified or removed since it was listed."""

    def archive(self, files: DataFrame) -> None:
        """Archive the entries under their ``archive_name``, excluding them from future listings."""

    def set_aside_changed(self, files: DataFrame) -> None:
        """Quarantine files modified between loading and archiving, so they are not loaded again."""


def open_drop_folder(
    spark: SparkSession,
    drop_dir: str,
    archive_dir: str,
    settling_time: timedelta = MIN_FILE_AGE,
) -> DropFolder:
    """Open ``drop_dir`` as a captured or CSV drop folder, depending on its contents."""
    capture = Dataset(spark, drop_dir)
    if Storage(spark).exists(capture.path(ENTRIES_TABLE)):
        return CapturedDropFolder(capture, archive_dir)
    return CsvDropFolder(spark, drop_dir, archive_dir, settling_time)


def capture_drop_folder(drop_folder: DropFolder, target: Dataset) -> None:
    """Snapshot a drop folder into a dataset for plans to audit, overwriting any previous capture."""
    entries_df = drop_folder.entries()
    tables = {
        target.path(ENTRIES_TABLE): entries_df,
        target.path(LINES_TABLE): drop_folder.lines(entries_df.where(is_routed())),
    }
    for path in tables:
        Storage(target.spark).claim(path)
    for path, df in tables.items():
        df.write.parquet(path, mode="overwrite")


class CsvDropFolder:
    """A folder of CSV files on the same file system as its archive.

    A file's arrival time is its modification time in UTC, and it is ready once ``settling_time`` has elapsed.
    Its id is a hash of its name, modification time and size, so a reused name counts as a new file. Files with
    names Spark cannot open are moved to a subfolder for reading, but are reported under their original names.

    Hadoop file operations and Spark's text reader take milliseconds per file, mostly on the driver. A local or
    mounted folder with many files is therefore distributed across tasks, which use direct file I/O.
    """

    def __init__(
        self,
        spark: SparkSession,
        drop_dir: str,
        archive_dir: str,
        settling_time: timedelta = MIN_FILE_AGE,
    ) -> None:
        self._spark = spark
        self._storage = Storage(spark)
        self._drop_dir = drop_dir
        self._escaped_dir = f"{drop_dir}/{ESCAPED_FOLDER}"
        self._archive_dir = archive_dir
        self._settling_time = settling_time
        self._mounted_dir = self._storage.mounted_path(drop_dir)
        self._mounted_archive = self._storage.mounted_path(archive_dir)
        self._storage.make_folder(drop_dir)

    def entries(self) -> DataFrame:
        """Return entries at least ``settling_time`` old. Spark's own listing is not used because it skips some files."""
        cutoff_ms = 1000 * (time.time() - self._settling_time.total_seconds())
        return _listing_to_entries(
            self._listing().where(col("modified_ms") <= cutoff_ms)
        )

    def lines(self, files: DataFrame) -> DataFrame:
        """Read only the given files, once, and materialize their lines. A modified file gets a different id.

        In a mounted folder with many files, any file no larger than Spark's open cost is read whole by one task.
        """
        names_df = files.select("file_path")
        if not self._is_crowded():
            return self._lines_by_splits(names_df.distinct())
        max_bytes = get_size_setting_bytes(
            self._spark, "spark.sql.files.openCostInBytes"
        )
        read_files = partial(
            mounted_files.read_small_files, self._mounted_dir, max_bytes
        )
        contents_df = (
            self._shared_out(names_df, "file_path")
            .distinct()
            .mapInArrow(read_files, mounted_files.CONTENT_SCHEMA)
        )
        unread_name = when(col("lines").isNull(), col("name")).alias("unread")
        per_file_df = contents_df.select(
            _file_id("name", "modified_ms", "size"), unread_name, "lines"
        )
        lines_df = materialize_compressed(
            per_file_df.select(
                "file_id", "unread", posexplode_outer("lines").alias("place", "line")
            )
        )
        small_file_lines_df = lines_df.where(col("place").isNotNull()).select(
            "file_id",
            (col("place").cast("bigint") + 1).alias("line_no"),
            lines_df.line.cast("string").alias("line_text"),
        )
        large_files_df = lines_df.select("unread").dropna()
        return (
            small_file_lines_df
            if large_files_df.isEmpty()
            else small_file_lines_df.union(
                self._lines_by_splits(large_files_df.distinct())
            )
        )

    def still_holds(self, files: DataFrame) -> bool:
        """List the folder again and check that every file id is still present."""
        return files.join(self.entries(), "file_id", "left_anti").isEmpty()

    def archive(self, files: DataFrame) -> None:
        """Move each file to ``<archive>/<file_id>/<archive_name>``, so duplicate names never collide.

        A file re-uploaded with its original modification time has the same id, and goes to ``<file_id>.2``.
        """
        if self._is_crowded():
            listing_df = self._listing().withColumn(
                "file_id", _file_id("name", "modified_ms", "size")
            )
            to_archive_df = self._shared_out(
                listing_df.join(files.select("file_id", "archive_name"), "file_id"),
                "name",
            )
            archive_partition = partial(
                mounted_files.archive_files, self._mounted_dir, self._mounted_archive
            )
            to_archive_df.mapInArrow(archive_partition, "nothing int").collect()
            return

        def archive_file(file: Row) -> None:
            self._retire(file.file_path, str(file.file_id), file.archive_name)

        with ThreadPoolExecutor(PARALLEL_RENAMES) as pool:
            for page in _paginate(
                files.select("file_id", "file_path", "archive_name").toLocalIterator()
            ):
                list(pool.map(archive_file, page))

    def set_aside_changed(self, files: DataFrame) -> None:
        """Quarantine modified files in ``<archive>/changed/<file_id>/``. Telling appends from overwrites needs manual review."""
        current_df = _listing_to_entries(self._listing()).select(
            "file_path", col("file_id").alias("present_id")
        )
        changed_df = files.join(current_df, "file_path").where(
            col("file_id") != col("present_id")
        )
        for file_id, name in (
            changed_df.select("file_id", "file_path").distinct().toLocalIterator()
        ):
            if not self._storage.exists(f"{self._archive_dir}/{file_id}"):
                quarantine_path = self._retire(
                    name, f"{CHANGED_FOLDER}/{file_id}", name
                )
                logger.error(
                    "%r changed after it was loaded as file %d, and was set aside: %s",
                    name,
                    file_id,
                    quarantine_path,
                )

    def _is_crowded(self) -> bool:
        is_mounted = bool(self._mounted_dir and self._mounted_archive)
        return is_mounted and mounted_files.has_more_entries_than(
            self._mounted_dir, FEW_FILES
        )

    def _shared_out(self, files: DataFrame, name: str) -> DataFrame:
        """Repartition by file name. The rows are so small that AQE would otherwise coalesce them into one task."""
        return files.repartition(2 * self._spark.sparkContext.defaultParallelism, name)

    def _list(self) -> Iterator[DirectoryEntry]:
        """Yield the folder's entries. An escaped file shadows any newer upload with the same name until it is moved."""
        if self._storage.exists(self._escaped_dir):
            escaped_entries = self._storage.list_folder(self._escaped_dir)
            yield from (
                entry._replace(name=unquote(entry.name)) for entry in escaped_entries
            )
        top_level_entries = self._storage.list_folder(self._drop_dir)
        yield from (
            entry
            for entry in top_level_entries
            if self._path_of(entry.name) == f"{self._drop_dir}/{entry.name}"
        )

    def _listing(self) -> DataFrame:
        """Return the current listing. At most one page stays in memory; the rest spills to the shared scratch folder."""
        if self._is_crowded():
            n_tasks = min(
                self._spark.sparkContext.defaultParallelism, MAX_LISTING_TASKS
            )
            shards_df = self._spark.range(n_tasks, numPartitions=n_tasks)
            list_entries = partial(
                mounted_files.list_shares, self._mounted_dir, n_tasks
            )
            return materialize_compressed(
                shards_df.mapInArrow(list_entries, from_arrow_schema(LISTING_SCHEMA))
            )

        def to_dataframe(page: list[DirectoryEntry]) -> DataFrame:
            return self._spark.createDataFrame(
                pa.Table.from_pylist(
                    list(map(DirectoryEntry._asdict, page)), LISTING_SCHEMA
                )
            )

        pages = _paginate(self._list())
        first_page_df = to_dataframe(next(pages, []))
        spill_table = Table(
            self._spark,
            scratch_folder(self._spark, "listing"),
            first_page_df.schema.toDDL(),
        )
        for page in pages:
            to_dataframe(page).write.parquet(spill_table.path, mode="append")
        return first_page_df.union(spill_table.read())

    def _lines_by_splits(self, names_df: DataFrame) -> DataFrame:
        """Read files in splits, numbering lines within each split and offsetting by the preceding splits' line counts."""
        scratch_table = Table(
            self._spark, scratch_folder(self._spark, "lines"), _TEXT_SCHEMA
        )
        for page in _paginate(names_df.toLocalIterator()):
            self._read([self._make_readable(name) for (name,) in page]).write.parquet(
                scratch_table.path, mode="append"
            )
        lines_df = scratch_table.read()
        last_line_no = F.sum(count("*")).over(
            Window.partitionBy("file_id").orderBy("split")
        )
        offsets_df = materialize(
            lines_df.groupBy("file_id", "split").agg(
                (last_line_no - F.max("read_order")).alias("offset")
            )
        )
        return join_lookup(
            lines_df, offsets_df, ["file_id", "split"], spread_by="read_order"
        ).select(
            "file_id", (col("read_order") + col("offset")).alias("line_no"), "line_text"
        )

    def _escaped_path(self, name: str) -> str:
        return get_escaped_path(self._drop_dir, name)

    def _path_of(self, name: str) -> str:
        is_escaped = UNREADABLE_NAME_PATTERN.search(name) and self._storage.exists(
            self._escaped_path(name)
        )
        return self._escaped_path(name) if is_escaped else f"{self._drop_dir}/{name}"

    def _make_readable(self, name: str) -> str:
        if UNREADABLE_NAME_PATTERN.search(name) and not self._storage.exists(
            self._escaped_path(name)
        ):
            self._storage.move(f"{self._drop_dir}/{name}", self._escaped_path(name))
        return self._path_of(name)

    def _read(self, paths: list[str]) -> DataFrame:
        uri = col("_metadata.file_path")
        encoded_name = col("_metadata.file_name")
        is_escaped = uri.endswith(
            concat(lit(f"{self._storage.uri_path(self._escaped_dir)}/"), encoded_name)
        )
        name = when(
            is_escaped, _percent_decode(_percent_decode(encoded_name))
        ).otherwise(_percent_decode(encoded_name))
        return self._spark.read.text(paths).select(
            _file_id(
                name,
                unix_millis("_metadata.file_modification_time"),
                "_metadata.file_size",
            ),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("read_order"),
            col("value").alias("line_text"),
        )

    def _retire(self, name: str, folder: str, archive_name: str) -> str:
        archive_path = next(
            filterfalse(
                self._storage.exists,
                iter_archive_paths(self._archive_dir, folder, archive_name),
            )
        )
        self._storage.move(self._path_of(name), archive_path)
        return archive_path


class CapturedDropFolder:
    """A drop folder captured as an entries table and a lines table.

    The capture is read-only. Archiving copies a file's entry and lines into the two archive
    tables, which excludes the file from subsequent listings.
    """

    def __init__(self, capture: Dataset, archive_dir: str) -> None:
        spark = capture.spark
        self._capture = capture
        self._journal = Journal(spark, archive_dir)
        self.archived_files = BatchTable(
            spark,
            f"{archive_dir}/files",
            f"{ENTRY_SCHEMA}, archive_name string",
            self._journal,
        )
        self.archived_lines = BatchTable(
            spark, f"{archive_dir}/lines", LINE_SCHEMA, self._journal
        )

    def entries(self) -> DataFrame:
        """Return the captured entries that have not been archived."""
        return self._capture.entries().join(
            self.archived_files.read(), "file_id", "left_anti"
        )

    def lines(self, files: DataFrame) -> DataFrame:
        """Return all captured lines."""
        return self._capture.lines()

    def still_holds(self, files: DataFrame) -> bool:
        """Always return True, since captured files are immutable."""
        return True

    def set_aside_changed(self, files: DataFrame) -> None:
        """Do nothing, since captured files are immutable."""

    def archive(self, files: DataFrame) -> None:
        """Copy the files, unchanged, into the archive as one batch."""
        run_concurrently(
            self._capture.spark,
            lambda: self.archived_files.stage(files),
            lambda: self.archived_lines.stage(
                join_file_lines(files.select("file_id"), self.lines(files))
            ),
        )
        self._journal.commit()

    def inventory(self) -> DataFrame:
        """Return each entry's current location (drop or archive), name and line count."""

        def summarize_folder(
            folder: str, files: DataFrame, name: str, lines_df: DataFrame
        ) -> DataFrame:
            return files.join(
                lines_df.groupBy("file_id").count(), "file_id", "left"
            ).select(
                "file_id",
                lit(folder).alias("folder"),
                col(name).alias("final_name"),
                coalesce("count", lit(0)).alias("n_lines"),
            )

        archived_df = summarize_folder(
            "archive",
            self.archived_files.read(),
            "archive_name",
            self.archived_lines.read(),
        )
        return archived_df.union(
            summarize_folder("drop", self.entries(), "file_path", self._capture.lines())
        )


def _paginate(items: Iterable[Item]) -> Iterator[list[Item]]:
    iterator = iter(items)
    while page := list(islice(iterator, FILES_PER_PAGE)):
        yield page


def _listing_to_entries(listing_df: DataFrame) -> DataFrame:
    since_epoch = make_dt_interval(lit(0), lit(0), lit(0), lit(0.001)) * col(
        "modified_ms"
    )
    return listing_df.select(
        _file_id("name", "modified_ms", "size"),
        col("name").alias("file_path"),
        "is_directory",
        (lit("1970-01-01").cast("timestamp_ntz") + since_epoch).alias("arrived_at"),
    )


def _percent_decode(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))


def _file_id(
    name: Column | str, modified_ms: Column | str, size: Column | str
) -> Column:
    """Hash file metadata into an id, kept non-negative because it is also used as a folder name."""
    return shiftrightunsigned(xxhash64(name, modified_ms, size), 1).alias("file_id")
