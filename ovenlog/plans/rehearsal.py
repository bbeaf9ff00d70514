"""Temporary copies in the shared folder for running jobs without modifying the source dataset."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ovenlog.jobs.history import import_history
from ovenlog.schemas import LogSpec
from ovenlog.session import scratch_folder
from ovenlog.sources.dataset import Dataset
from ovenlog.sources.drop_folder import CapturedDropFolder
from ovenlog.sources.outbox import Outbox
from ovenlog.sources.warehouse import Warehouse

# Batch ID of the historical rows imported into a temporary warehouse.
HISTORY_BATCH = 1

# Multi-batch simulations load the files that arrived before each cutoff, then the remaining files.
BATCH_CUTOFFS = (datetime(2025, 12, 8), datetime(2025, 12, 15))


class UnreliableDropFolder(CapturedDropFolder):
    """Drop folder for fault injection: file reads fail while ``is_offline`` is set."""

    is_offline = False

    def lines(self, files: DataFrame) -> DataFrame:
        """Return the captured lines, or raise ``OSError`` if the folder is offline."""
        if self.is_offline:
            raise OSError("The drop folder is offline for a drill.")
        return super().lines(files)


def scratch_warehouse(data: Dataset, *logs: LogSpec) -> Warehouse:
    """Create a temporary warehouse seeded with a copy of the given stored logs."""
    warehouse = Warehouse(data.spark, scratch_folder(data.spark, "warehouse"))
    import_history(warehouse, {log: data.log(log) for log in logs}, check=False)
    return warehouse


def create_temp_drop_folder(data: Dataset) -> CapturedDropFolder:
    """Return the dataset's drop folder with an empty temporary archive."""
    return CapturedDropFolder(data, scratch_folder(data.spark, "archive"))


def create_temp_outbox(spark: SparkSession) -> Outbox:
    """Create an empty temporary outbox."""
    return Outbox(spark, scratch_folder(spark, "outbox"))
