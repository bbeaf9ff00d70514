"""A read-only folder of input tables, each stored as ``NAME.parquet``.

A warehouse can also be read as a dataset. Its logs expose only committed rows, and other tables can be stored
alongside them.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ovenlog import schemas
from ovenlog.operators.selection import latest_day
from ovenlog.schemas import DELIVERY, PRODUCTION, LogSpec
from ovenlog.sources.warehouse import Warehouse, is_warehouse

ENTRIES_TABLE = "drop_files"
LINES_TABLE = "drop_lines"


@dataclass(frozen=True)
class Dataset:
    """Reader for the stored logs, the product and store catalogs, and a snapshot of the drop folder."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the Parquet path of a table."""
        return f"{self.folder}/{table}.parquet"

    def log(self, log: LogSpec) -> DataFrame:
        """Read the stored rows of the given log."""
        if is_warehouse(self.spark, self.folder):
            return (
                Warehouse(self.spark, self.folder)
                .log(log)
                .read()
                .select("id", *log.columns)
            )
        return self._read(log.table, log.schema)

    def production(self) -> DataFrame:
        """Read the production log, which has one row per date and SKU."""
        return self.log(PRODUCTION)

    def production_by_month(self) -> DataFrame:
        """Read the production log, including a warehouse's month column so that date filters can prune partitions."""
        if is_warehouse(self.spark, self.folder):
            return Warehouse(self.spark, self.folder).production.read()
        return self.production()

    def latest_day(self) -> date | None:
        """Return the latest date in the production log, or None if the log is empty."""
        if is_warehouse(self.spark, self.folder):
            return Warehouse(self.spark, self.folder).latest_day()
        return latest_day(self.production())

    def deliveries(self) -> DataFrame:
        """Read the delivery log, which has no natural key."""
        return self.log(DELIVERY)

    def products(self) -> DataFrame:
        """Read the product catalog, with planned daily volume and planned defect rate."""
        return self._read("products", schemas.PRODUCT_SCHEMA)

    def stores(self) -> DataFrame:
        """Read the store catalog."""
        return self._read("stores", schemas.STORE_SCHEMA)

    def entries(self) -> DataFrame:
        """Return one row per file or folder that appeared in the drop folder."""
        return self._read(ENTRIES_TABLE, schemas.ENTRY_SCHEMA)

    def lines(self) -> DataFrame:
        """Read the raw text of the uploaded files, one row per line."""
        return self._read(LINES_TABLE, schemas.LINE_SCHEMA)

    def quarantined_lines(self) -> DataFrame:
        """Read the lines quarantined by previous loads."""
        if is_warehouse(self.spark, self.folder):
            return Warehouse(self.spark, self.folder).quarantine.read()
        return self._read("quarantined_lines", schemas.QUARANTINED_SCHEMA)

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table))
