"""Test harness for a plant's on-disk directories and CSV files, with crash injection for its jobs."""

import os
from collections import Counter
from collections.abc import Callable, Iterable
from datetime import UTC, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from ovenlog.jobs.ingest import ingest_drop_folder
from ovenlog.sources.drop_folder import DropFolder, open_drop_folder
from ovenlog.sources.storage import Storage
from ovenlog.sources.warehouse import Warehouse
from tests.support import ARRIVAL, collect_sorted_tuples


class PlantHarness:
    """Reopens the drop folder and warehouse on every access, so jobs share only on-disk state."""

    def __init__(self, spark: SparkSession, root: Path) -> None:
        self.spark = spark
        self.drop_dir = root / "drop"
        self.table_dir = root / "tables"
        self.archive_dir = root / "archive"
        self.drop_dir.mkdir(parents=True)
        self._clock = ARRIVAL.replace(tzinfo=UTC)

    @property
    def folder(self) -> DropFolder:
        return open_drop_folder(self.spark, str(self.drop_dir), str(self.archive_dir))

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, str(self.table_dir))

    def drop(
        self,
        name: str,
        lines: Iterable[str],
        ending: str = "\n",
        encoding: str = "utf-8",
    ) -> None:
        """Atomically add a file to the drop folder, with an mtime one minute after the previous file's."""
        temp_path = self.drop_dir.parent / "draft"
        path = self.drop_dir / name
        temp_path.write_bytes("".join(line + ending for line in lines).encode(encoding))
        os.utime(temp_path, (self._clock.timestamp(),) * 2)
        path.parent.mkdir(exist_ok=True)
        temp_path.rename(path)
        self._clock += timedelta(minutes=1)

    def ingest(self) -> None:
        """Ingest with no settling time, since the tests add files atomically."""
        folders = map(str, (self.drop_dir, self.table_dir, self.archive_dir))
        ingest_drop_folder(self.spark, *folders, settling_time=timedelta(0))

    def waiting(self) -> list[str]:
        return sorted(
            str(path.relative_to(self.drop_dir))
            for path in self.drop_dir.rglob("*")
            if path.is_file()
        )

    def archived(self) -> dict[str, bytes]:
        return {
            path.name: path.read_bytes() for path in self.archive_dir.rglob("*.csv")
        }

    def everything(self) -> list:
        """Return a snapshot of the files and table rows, for comparing two plants."""
        warehouse = self.warehouse
        tables = [*warehouse.tables, warehouse.limits]
        tables.remove(warehouse.withdrawals)
        tables += [
            warehouse.outbox.alerts,
            warehouse.outbox.alert_charts,
            warehouse.outbox.reports,
        ]
        return [
            self.waiting(),
            self.archived(),
            *(collect_sorted_tuples(table.read()) for table in tables),
        ]


class PlannedCrash(Exception):
    pass


class CrashInjector:
    """Fails every rename twice, just before and just after it, which covers all commits and archive moves."""

    def __init__(self, monkeypatch: pytest.MonkeyPatch) -> None:
        self._monkeypatch = monkeypatch
        self.count = 0

    def survive(self, job: Callable[[], object]) -> None:
        """Retry a job under injected crashes until it succeeds."""
        attempts, original_move = Counter(), Storage.move

        def failing_move(storage: Storage, source: str, destination: str) -> None:
            attempts[destination] += 1
            if attempts[destination] > 1:
                original_move(storage, source, destination)
            raise PlannedCrash

        with self._monkeypatch.context() as patch:
            patch.setattr(Storage, "move", failing_move)
            while not self._gets_through(job):
                self.count += 1
                assert self.count < 50, "The job makes no progress."

    @staticmethod
    def _gets_through(job: Callable[[], object]) -> bool:
        try:
            job()
        except PlannedCrash:
            return False
        except StreamingQueryException as error:
            if PlannedCrash.__name__ not in str(error):
                raise
            return False
        return True
