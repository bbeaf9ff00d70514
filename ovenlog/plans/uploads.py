"""Plans that inspect the files in the drop folder without loading them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trim, when

from ovenlog.operators import loading, uploads, validation
from ovenlog.schemas import DELIVERY, LOGS, PRODUCTION, LogSpec
from ovenlog.session import materialize
from ovenlog.sources.dataset import Dataset


def route_drop_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which logs each entry is routed to, based on its name, and whether it triggers the watcher.

    An entry that triggers the watcher but matches no log is usually a misnamed upload, such as ``deliveries.csv``.
    """
    return validation.compute_routing_flags(Dataset(spark, data_dir).entries())


def scan_production_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split production data lines into five raw fields, returning malformed lines in ``corrupt_line``."""
    return _read_raw_fields(Dataset(spark, data_dir), PRODUCTION)


def scan_delivery_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split delivery data lines into four raw fields, returning malformed lines in ``corrupt_line``."""
    return _read_raw_fields(Dataset(spark, data_dir), DELIVERY)


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the date field of every line that has the expected number of fields.

    Ambiguous dates are parsed month-first. A date that matches no supported format becomes null instead of raising.
    """
    return _read_lines_with_dates(Dataset(spark, data_dir)).select(
        "file_id", "line_no", "date_raw", "parsed_date"
    )


def truncate_to_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date fields that include a time component, with the truncated date used for storage."""
    timestamped_df = _read_lines_with_dates(Dataset(spark, data_dir)).filter(
        col("date_text") != trim("date_raw")
    )
    return timestamped_df.select(
        "file_id", "line_no", "date_raw", "date_text", "parsed_date"
    )


def repair_free_form_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined lines that become valid with lenient date parsing.

    There is one row per recovered line with its typed values, for manual review and resubmission. Loads do not
    parse leniently, because a production row stored under the wrong date would occupy that date's key.
    """
    return uploads.repair_dates(read_validated_lines(Dataset(spark, data_dir)))


def new_production_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the production rows that a load would insert, with their source file and line number."""
    return read_insertable_production(Dataset(spark, data_dir)).select(
        *PRODUCTION.columns, "file_id", "line_no"
    )


def assign_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive ids to the rows a load would insert, in arrival order, continuing from each log's max id."""
    data = Dataset(spark, data_dir)
    insertable_df = loading.get_insertable_lines(
        materialize(read_validated_lines(data)), data.production()
    )
    max_ids = {log.target: loading.get_max_id(data.log(log)) or 0 for log in LOGS}
    return loading.assign_consecutive_ids(insertable_df, max_ids)


def ingest_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the load and count the lines per file that it would insert, skip as duplicates and reject."""
    data = Dataset(spark, data_dir)
    validated_df = materialize(read_validated_lines(data))
    insert_counts_df = loading.count_inserted_rows(
        loading.get_insertable_lines(validated_df, data.production())
    )
    ledger_df = loading.ledger_rows(
        validation.route_files(data.entries()),
        loading.count_lines(validated_df),
        insert_counts_df,
    )
    return ledger_df.drop("arrived_at", "file_path")


def ignored_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find re-uploaded production rows that a load would skip as duplicates even though their values differ.

    Each row also includes the retained values. Load genuine corrections with the correction job.
    """
    data = Dataset(spark, data_dir)
    return loading.find_ignored_corrections(
        _read_valid_production(data), data.production()
    )


def repeated_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that were already uploaded, under any name, and would duplicate rows in the delivery log.

    Two files are duplicates if their data lines match in text and order. ``first_file_id`` is the earliest copy.
    """
    data = Dataset(spark, data_dir)
    return uploads.find_duplicate_uploads(data.entries(), data.lines())


def upload_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the delay between each row's event date and its arrival in the drop folder.

    Returns one row per log and arrival date. Late rows change limits and totals that were already published, and
    future-dated rows indicate misparsed or mistyped dates.
    """
    return uploads.compute_upload_lateness(
        read_validated_lines(Dataset(spark, data_dir))
    )


def day_first_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files in day-first date format, whose ambiguous dates would be parsed incorrectly.

    An unambiguous date like ``13/12/2025`` identifies such a file. ``suspect_rows`` counts its ambiguous dates,
    like ``5/12/2025``.
    """
    return uploads.find_day_first_files(read_validated_lines(Dataset(spark, data_dir)))


def read_validated_lines(data: Dataset, logs: Sequence[LogSpec] = LOGS) -> DataFrame:
    """Parse and validate every data line of the dataset's routed files."""
    return validation.validate_lines(
        validation.route_files(data.entries(), logs), data.lines(), logs
    )


def read_insertable_production(data: Dataset) -> DataFrame:
    """Return the uploaded production rows whose (date, SKU) key is not stored yet."""
    return loading.get_new_production_rows(
        _read_valid_production(data), data.production()
    )


def _read_valid_production(data: Dataset) -> DataFrame:
    return validation.get_valid_rows(
        read_validated_lines(data, [PRODUCTION]), PRODUCTION
    )


def _read_raw_fields(data: Dataset, log: LogSpec) -> DataFrame:
    fields_df = validation.split_lines(
        validation.route_files(data.entries(), [log]), data.lines(), [log]
    )
    corrupt_line = when(col("is_misfit"), col("line_text")).alias("corrupt_line")
    return fields_df.select("file_id", "line_no", *log.raw_columns, corrupt_line)


def _read_lines_with_dates(data: Dataset) -> DataFrame:
    fields_df = validation.split_lines(
        validation.route_files(data.entries()), data.lines()
    )
    return validation.with_parsed_dates(fields_df.filter(~col("is_misfit")))
