"""CSV export of the stored logs, using the layout and file names that a drop folder accepts."""

from pyspark.sql import DataFrame, SparkSession

from ovenlog.functions.fields import CSV_DIALECT
from ovenlog.schemas import LogSpec
from ovenlog.sources.storage import Storage

ROWS_PER_FILE = 5_000_000

_OPTIONS = {
    **CSV_DIALECT,
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
}


def get_export_name(log: LogSpec) -> str:
    """Return the name of a log's export subfolder, which is also its file name prefix."""
    return f"{log.target}_log"


def export_log(rows: DataFrame, log: LogSpec, folder: str) -> None:
    """Write a log as CSV under ``folder``, without ids, overwriting only that log's previous export."""
    Storage(rows.sparkSession).claim(f"{folder}/{get_export_name(log)}")
    (
        rows.select(log.columns)
        .withColumnRenamed(log.date_column, "date")
        .write.mode("overwrite")
        .options(**_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE)
        .option("mapreduce.output.basename", get_export_name(log))
        .csv(f"{folder}/{get_export_name(log)}")
    )


def read_export(spark: SparkSession, log: LogSpec, folder: str) -> DataFrame:
    """Read an exported log. Values may contain line breaks, so each file is read by a single task."""
    schema = ", ".join(
        [
            f"{log.date_column} date",
            *(f"{name} string" for name in log.text_columns),
            *(f"{name} bigint" for name in log.quantity_columns),
        ]
    )
    df = spark.read.options(**_OPTIONS, multiLine=True, mode="FAILFAST").csv(
        f"{folder}/{get_export_name(log)}", schema
    )
    # The CSV reader parses empty strings as null. Stored text is never null, so restore them.
    return df.fillna("", list(log.text_columns))
