"""Data quality checks for uploads: duplicate files, late-arriving data, and ambiguous or unparseable dates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_xor,
    coalesce,
    col,
    concat_ws,
    conv,
    count,
    count_distinct,
    count_if,
    datediff,
    floor,
    greatest,
    nullif,
    row_number,
    sha2,
    split,
    struct,
    substring,
    when,
    xxhash64,
)

from ovenlog.functions import dates
from ovenlog.functions.fields import is_data_line
from ovenlog.functions.file_names import is_routed
from ovenlog.operators.joins import salted_join
from ovenlog.operators.validation import (
    BAD_DATE,
    evaluate_once,
    has_missing_fields,
    join_file_lines,
)
from ovenlog.schemas import LOGS
from ovenlog.session import materialize

LINES_PER_BLOCK = 1_000_000
MONTHS_PER_YEAR = 12


def find_duplicate_uploads(
    entries: DataFrame, lines: DataFrame, lines_per_block: int = LINES_PER_BLOCK
) -> DataFrame:
    """Find routed files whose data lines match those of an earlier upload in both content and order.

    A cheap, order-independent checksum first filters out files that cannot be duplicates. Only the remaining
    candidates are shuffled and compared using a 256-bit digest of each line and its position.
    """
    data_lines = lines.filter(is_data_line())
    checksums = data_lines.groupBy("file_id").agg(
        count("*").alias("n_lines"), bit_xor(xxhash64("line_text")).alias("checksum")
    )
    files = materialize(entries.filter(is_routed()).join(checksums, "file_id"))
    duplicate_checksums = (
        files.groupBy("n_lines", "checksum")
        .count()
        .filter(col("count") > 1)
        .drop("count")
    )
    candidates = salted_join(
        files, duplicate_checksums, ["n_lines", "checksum"], spread_by="file_id"
    ).select("file_id")
    candidate_lines = materialize(join_file_lines(candidates, data_lines))
    file_digests = materialize(
        files.join(
            _compute_content_digests(candidate_lines, lines_per_block), "file_id"
        )
    )
    first_uploads = file_digests.groupBy("digest").agg(
        F.min(struct("arrived_at", "file_id"))["file_id"].alias("first_file_id")
    )
    return (
        salted_join(file_digests, first_uploads, ["digest"], spread_by="file_id")
        .filter(col("file_id") != col("first_file_id"))
        .select("file_id", "file_path", "first_file_id", "n_lines")
    )


def compute_upload_lateness(validated_lines: DataFrame) -> DataFrame:
    """Summarize the delay in days from record date to arrival for valid rows, by target and arrival date."""
    delay_days = datediff("arrival_date", "parsed_date").cast("bigint")
    return (
        validated_lines.filter(col("reject_reason").isNull())
        .withColumn("arrival_date", col("arrived_at").cast("date"))
        .groupBy("target", "arrival_date")
        .agg(
            count_distinct("file_id").alias("n_files"),
            count("*").alias("n_rows"),
            count_if(delay_days > 0).alias("late_rows"),
            count_if(delay_days < 0).alias("future_rows"),
            avg(delay_days).alias("mean_delay"),
            F.max(delay_days).alias("max_delay"),
        )
    )


def find_day_first_files(validated_lines: DataFrame) -> DataFrame:
    """Find files containing a valid day-first date such as ``13/9/2025``, and count their ambiguous dates."""
    first_part, second_part = (
        split("date_text", "/")[index].try_cast("int") for index in (0, 1)
    )
    is_ambiguous = (greatest(first_part, second_part) <= MONTHS_PER_YEAR) & (
        first_part != second_part
    )
    return (
        validated_lines.filter(col("reject_reason").isNull())
        .filter(col("date_text").rlike(r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"))
        .groupBy("file_id")
        .agg(
            count_if(first_part > MONTHS_PER_YEAR).alias("day_first_rows"),
            count_if(second_part > MONTHS_PER_YEAR).alias("month_first_rows"),
            count_if(is_ambiguous).alias("suspect_rows"),
        )
        .filter(col("day_first_rows") > 0)
    )


def repair_dates(validated_lines: DataFrame) -> DataFrame:
    """Recover lines that were rejected only because of an unsupported date format."""
    value_columns = dict.fromkeys(
        name for log in LOGS for name in (*log.text_columns, *log.quantity_columns)
    )
    return (
        with_repaired_dates(validated_lines.filter(col("reject_reason") == BAD_DATE))
        .filter(col("repaired_date").isNotNull())
        .select(
            "file_id",
            "line_no",
            "target",
            "date_raw",
            "repaired_date",
            "other_reading",
            *value_columns,
        )
    )


def with_repaired_dates(
    validated_lines: DataFrame, serial_tolerance_days: int = 3660
) -> DataFrame:
    """Add ``repaired_date`` to validated lines. It is null unless the date is the line's only validation error.

    Handles weekday names, ordinals, arbitrary separators and all common orders of day, month and year.
    If day and month are ambiguous, as in ``01.12.2025``, the date closer to the file's arrival is used
    (month-first on a tie) and the alternative is returned in ``other_reading``. A bare number is treated
    as a spreadsheet serial date if it falls within ``serial_tolerance_days`` days of arrival. Incomplete
    dates such as ``12/2025`` are not repaired.
    """
    normalized_text = col("words")
    candidate_dates = {
        "spelled": dates.parse_date(normalized_text, dates.UNAMBIGUOUS_PATTERNS),
        "month_first": dates.parse_date(normalized_text, dates.MONTH_FIRST_PATTERNS),
        "day_first": dates.parse_date(normalized_text, dates.DAY_FIRST_PATTERNS),
        "day_number": dates.spreadsheet_date("date_raw"),
    }
    is_day_first_closer = _days_from_arrival("day_first") < _days_from_arrival(
        "month_first"
    )
    repaired_date = coalesce(
        "spelled",
        when(is_day_first_closer, col("day_first")),
        "month_first",
        "day_first",
        when(
            _days_from_arrival("day_number") <= serial_tolerance_days, col("day_number")
        ),
    )
    alternative_date = when(is_day_first_closer, col("month_first")).otherwise(
        col("day_first")
    )
    has_only_date_error = (col("reject_reason") == BAD_DATE) & ~has_missing_fields(
        {log: log.quantity_columns for log in LOGS}
    )
    return (
        validated_lines.withColumn("words", dates.normalize_date_text("date_raw"))
        .transform(evaluate_once, candidate_dates)
        .withColumn("repaired_date", when(has_only_date_error, repaired_date))
        .withColumn("other_reading", nullif(alternative_date, col("repaired_date")))
        .drop("words", *candidate_dates)
    )


def _days_from_arrival(date_column: str) -> Column:
    return F.abs(datediff(date_column, col("arrived_at").cast("date")))


def _compute_content_digests(data_lines: DataFrame, lines_per_block: int) -> DataFrame:
    """Compute a digest per file by XORing the SHA-256 of each data line and its position among the data lines.

    Rows are numbered within blocks of lines and then offset, so no single task processes an entire large file.
    """
    lines_with_block = data_lines.withColumn(
        "block", floor(col("line_no") / lines_per_block)
    )
    file_window = Window.partitionBy("file_id").orderBy("block")
    block_offsets = (
        lines_with_block.groupBy("file_id", "block")
        .count()
        .select(
            "file_id",
            "block",
            (F.sum("count").over(file_window) - col("count")).alias("start"),
        )
    )
    block_window = Window.partitionBy("file_id", "block").orderBy("line_no")
    position = col("start") + row_number().over(block_window)
    hash_chunks = [
        conv(substring("sha", start, 8), 16, 10).cast("bigint")
        for start in range(1, 64, 8)
    ]
    return (
        lines_with_block.join(block_offsets, ["file_id", "block"])
        .select(
            "file_id",
            sha2(concat_ws(":", position.cast("string"), "line_text"), 256).alias(
                "sha"
            ),
        )
        .groupBy("file_id")
        .agg(array(*map(bit_xor, hash_chunks)).alias("digest"))
    )
