"""Parquet tables with idempotent writes.

Parquet folders are not transactional, so a job writes to a location that only its own retry would
overwrite, then records the commit in a :class:`Journal`. Each folder supports one writer at a time.
"""

import json
from collections.abc import Sequence
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ovenlog.operators.joins import broadcast_if_small
from ovenlog.sources.storage import Storage

BATCH_COLUMN = "batch_no"


class Journal:
    """Durable key-value metadata for a folder's tables, stored as numbered JSON files. The latest holds the current state."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._storage = Storage(spark)
        self._folder = f"{folder}/_journal"
        self._last_read: dict[str, Any] | None = None

    def exists(self) -> bool:
        """Return True if the journal has been written to."""
        return self._storage.exists(self._folder)

    def get(self, key: str, default: Any = None) -> Any:
        """Return the latest value recorded for ``key``, or ``default``."""
        return self._last_entry().get(key, default)

    def record(self, **updates: Any) -> None:
        """Atomically update the given keys."""
        last_entry = self._last_entry()
        entry = {**last_entry, **updates, "entry_no": last_entry["entry_no"] + 1}
        self._storage.create_text(self._path_after(last_entry), json.dumps(entry))
        self._last_read = entry

    @property
    def batch_no(self) -> int:
        """The last committed batch number, or 0 before the first commit."""
        return self.get(BATCH_COLUMN, 0)

    def commit(self, **updates: Any) -> None:
        """Make the staged batch visible in all tables that share this journal."""
        self.record(**{BATCH_COLUMN: self.batch_no + 1}, **updates)

    def _last_entry(self) -> dict[str, Any]:
        """Return the latest entry. Entries are immutable, so the folder is listed once and then only probed for newer ones."""
        entry = self._last_read
        if entry is None:
            path = self._storage.last_match(self._folder, "*.json")
            entry = (
                json.loads(self._storage.read_text(path)) if path else {"entry_no": 0}
            )
        while self._storage.exists(self._path_after(entry)):
            entry = json.loads(self._storage.read_text(self._path_after(entry)))
        self._last_read = entry
        return entry

    def _path_after(self, entry: dict[str, Any]) -> str:
        return f"{self._folder}/{entry['entry_no'] + 1:012d}.json"


class Table:
    """A Parquet folder with a declared schema. It reads as empty before the first write."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = list(partition_by)

    def exists(self) -> bool:
        """Return True if the table's folder exists."""
        return Storage(self.spark).exists(self.path)

    def empty(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return self.spark.sql(
            f"SELECT row.* FROM (SELECT CAST(NULL AS struct<{self.schema}>) AS row) LIMIT 0"
        )

    def read(self) -> DataFrame:
        """Read the table's current rows."""
        return (
            self.spark.read.schema(self.schema).parquet(self.path)
            if self.exists()
            else self.empty()
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table."""
        self._writer(df).option("partitionOverwriteMode", "static").parquet(self.path)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``."""
        self._writer(df).option("partitionOverwriteMode", "dynamic").parquet(self.path)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return (
            df.to(StructType.fromDDL(self.schema))
            .write.mode("overwrite")
            .partitionBy(self.partition_by)
        )


class BatchTable:
    """A table appended to in numbered batches, each in its own ``batch_no`` partition."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        journal: Journal,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.journal = journal
        self.files = Table(
            spark,
            path,
            f"{schema}, {BATCH_COLUMN} bigint",
            [BATCH_COLUMN, *partition_by],
        )
        self._batch_layout = (schema, partition_by)

    @property
    def name(self) -> str:
        """The name of the table's folder."""
        return self.files.path.rpartition("/")[2]

    def create(self) -> None:
        """Write a schema-only file as batch 0, so any Parquet reader can open the table.

        Additional partition columns must be dates. Existing rows are unaffected.
        """
        storage, (schema, partition_by) = Storage(self.files.spark), self._batch_layout
        path_segments = [
            self.files.path,
            f"{BATCH_COLUMN}=0",
            *(f"{name}=1970-01-01" for name in partition_by),
        ]
        path = "/".join([*path_segments, "columns.parquet"])
        if not storage.exists(path):
            buffer = pa.BufferOutputStream()
            pq.write_table(
                to_arrow_schema(StructType.fromDDL(schema))
                .empty_table()
                .drop(list(partition_by)),
                buffer,
            )
            storage.create_file(path, buffer.getvalue().to_pybytes())

    def read(self, after_batch: int = 0) -> DataFrame:
        """Read the committed batches, optionally only those after ``after_batch``."""
        last_batch_no = self.journal.batch_no
        return (
            self.files.read().where(
                col(BATCH_COLUMN).between(after_batch + 1, last_batch_no)
            )
            if last_batch_no
            else self.files.empty()
        )

    def next_batch(self) -> Table:
        """Return the table where the next batch is staged until the journal commits it."""
        path = f"{self.files.path}/{BATCH_COLUMN}={self.journal.batch_no + 1}"
        return Table(self.files.spark, path, *self._batch_layout)

    def stage(self, df: DataFrame) -> None:
        """Stage the next batch, overwriting any data left by a failed attempt."""
        self.next_batch().replace(df)

    def discard_staged(self) -> None:
        """Clear data staged by a failed attempt, so another job's commit does not make it visible."""
        staging_table = self.next_batch()
        if staging_table.exists():
            staging_table.replace(staging_table.empty())


class SnapshotTable:
    """A summary table that is fully rewritten on each write, with writer-assigned version numbers.

    Versions alternate between two folders, so the next can be computed from the current one and a failed
    write leaves the current one intact. A DataFrame from :meth:`read` stays valid through one subsequent write.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.path = path
        self._journal = Journal(spark, path)
        self._slots = [Table(spark, f"{path}/slot_{slot}", schema) for slot in range(2)]

    @property
    def version(self) -> int | None:
        """The current version, or None before the first write."""
        return self._journal.get("version")

    @property
    def made_with(self) -> Any:
        """Writer-supplied metadata describing how the current version was computed."""
        return self._journal.get("made_with")

    def read(self) -> DataFrame:
        """Read the current version."""
        slot = self._journal.get("slot")
        return self._slots[0].empty() if slot is None else self._slots[slot].read()

    def replace(
        self, df: DataFrame, version: int | None = None, made_with: Any = None
    ) -> None:
        """Publish ``df`` as ``version``, which defaults to the next version number."""
        slot = 1 - self._journal.get("slot", 1)
        self._slots[slot].replace(df)
        version = (self.version or 0) + 1 if version is None else version
        self._journal.record(slot=slot, version=version, made_with=made_with)

    def upserted(self, updates_df: DataFrame, key_cols: list[str]) -> DataFrame:
        """Return the current rows with ``updates_df`` upserted on ``key_cols``. ``updates_df`` must be materialized."""
        return (
            self.read()
            .join(
                broadcast_if_small(updates_df.select(key_cols)), key_cols, "left_anti"
            )
            .unionByName(updates_df)
        )
