"""Route files, parse their raw lines into typed rows, and assign a reject reason to invalid lines.

Once lines are joined to their files, every step is row-level, so a very large file is distributed
across tasks like any other input.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    get,
    inline,
    is_valid_utf8,
    isnull,
    lit,
    make_valid_utf8,
    size,
    struct,
    when,
)

from ovenlog.functions.dates import DATE_PATTERNS, parse_date, strip_time
from ovenlog.functions.fields import (
    parse_csv_line,
    is_data_line,
    parse_quantity,
    plain_fields,
    nullify_missing,
)
from ovenlog.functions.file_names import feeds, triggers_run
from ovenlog.operators.joins import join_lookup
from ovenlog.schemas import ARRIVAL_ORDER, LOGS, LogSpec
from ovenlog.session import repartition_if_few_splits

# Reject reasons in order of precedence. Each rejected line gets the first one that applies.
BAD_ENCODING = "bad_encoding"
BAD_WIDTH = "bad_width"
MISSING_FIELD = "missing_field"
BAD_DATE = "bad_date"
BAD_QUANTITY = "bad_quantity"


def compute_routing_flags(entries: DataFrame) -> DataFrame:
    """Flag which logs each entry is routed to and whether it triggers a file watcher run."""
    flags = [feeds(log).alias(f"is_{log.target}") for log in LOGS]
    return entries.select(
        "file_id", "file_path", *flags, triggers_run().alias("triggers_run")
    )


def route_files(entries: DataFrame, logs: Sequence[LogSpec] = LOGS) -> DataFrame:
    """Return one row per file and matching ``target`` log. A file name can match both logs."""
    targets = array(*(when(feeds(log), log.target) for log in logs))
    routes = entries.select(
        "file_id", "file_path", "arrived_at", explode(targets).alias("target")
    )
    return routes.filter(col("target").isNotNull())


def join_file_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Join lines to their file metadata, distributing very large files across all tasks to avoid skew."""
    return join_lookup(lines, files, ["file_id"], spread_by="line_no")


def split_lines(
    files: DataFrame, lines: DataFrame, logs: Sequence[LogSpec] = LOGS
) -> DataFrame:
    """Split the data lines of routed ``files`` into their target's raw columns, alongside the file metadata."""
    return split_fields(_get_data_lines(files, lines), logs)


def split_fields(lines: DataFrame, logs: Sequence[LogSpec] = LOGS) -> DataFrame:
    """Split each routed line into the raw columns of its ``target``.

    Missing fields are null. A line with the wrong field count or an unknown target gets all-null fields and
    is flagged ``is_misfit``. The CSV parser is slow, so it is only used for lines that a plain comma split
    cannot handle.
    """
    line = col("line_text")
    tokens = col("plain_fields")

    def parse_record(log: LogSpec) -> Column:
        values = (
            get(tokens, index).alias(name) for index, name in enumerate(log.raw_columns)
        )
        corrupt_record = when(size(tokens) != len(log.raw_columns), line)
        split_record = struct(
            lit("").alias("padding"), *values, corrupt_record.alias("misfit")
        )
        return when(tokens.isNotNull(), split_record).otherwise(
            parse_csv_line(line, log.raw_columns)
        )

    records = {
        log.target: when(col("target") == log.target, parse_record(log)) for log in logs
    }

    def get_field(name: str) -> Column:
        return coalesce(
            *(
                f"{log.target}.{name}"
                for log in logs
                if name in (*log.raw_columns, "misfit")
            )
        )

    is_malformed = get_field("misfit").isNotNull() | ~col("target").isin(*records)
    raw_columns = dict.fromkeys(name for log in logs for name in log.raw_columns)
    fields = nullify_missing(
        {name: when(~is_malformed, get_field(name)) for name in raw_columns}
    )
    return (
        lines.transform(evaluate_once, {"plain_fields": plain_fields(line)})
        .withColumns(records)
        .transform(evaluate_once, {**fields, "is_misfit": is_malformed})
        .drop("plain_fields", *records)
    )


def with_parsed_dates(
    raw_rows: DataFrame, patterns: Sequence[str] = DATE_PATTERNS
) -> DataFrame:
    """Add ``date_text`` (the raw date without its time component) and parse it into ``parsed_date``."""
    return raw_rows.withColumn("date_text", strip_time("date_raw")).transform(
        evaluate_once, {"parsed_date": parse_date(col("date_text"), patterns)}
    )


def validate_lines(
    files: DataFrame,
    lines: DataFrame,
    logs: Sequence[LogSpec] = LOGS,
    patterns: Sequence[str] = DATE_PATTERNS,
) -> DataFrame:
    """Validate every data line of routed ``files`` with :func:`validate_fields`."""
    return validate_fields(_get_data_lines(files, lines), logs, patterns)


def validate_fields(
    lines: DataFrame,
    logs: Sequence[LogSpec] = LOGS,
    patterns: Sequence[str] = DATE_PATTERNS,
) -> DataFrame:
    """Parse routed lines into typed columns and add ``reject_reason``, which is null for valid lines.

    Only the format is validated: negative quantities, unknown SKUs and duplicate keys are accepted.
    ``line_text`` is retained only for rejected lines, with invalid UTF-8 bytes replaced by U+FFFD.
    """
    quantities = {
        name: parse_quantity(raw_name)
        for log in logs
        for name, raw_name in zip(
            log.quantity_columns, log.raw_quantity_columns, strict=True
        )
    }
    reject_reason = (
        when(~is_valid_utf8("line_text"), BAD_ENCODING)
        .when(col("is_misfit"), BAD_WIDTH)
        .when(has_missing_fields({log: log.raw_columns for log in logs}), MISSING_FIELD)
        .when(col("parsed_date").isNull(), BAD_DATE)
        .when(
            has_missing_fields({log: log.quantity_columns for log in logs}),
            BAD_QUANTITY,
        )
    )
    return (
        with_parsed_dates(split_fields(lines, logs), patterns)
        .transform(evaluate_once, quantities)
        .withColumn("reject_reason", reject_reason)
        .withColumn(
            "line_text",
            when(col("reject_reason").isNotNull(), make_valid_utf8("line_text")),
        )
        .drop(
            "is_misfit",
            *(raw_name for log in logs for raw_name in log.raw_quantity_columns),
        )
    )


def get_valid_rows(
    validated_lines: DataFrame, log: LogSpec, *extra_columns: str
) -> DataFrame:
    """Return a log's valid rows with its table's column names, the arrival order columns and ``extra_columns``."""
    return (
        validated_lines.filter(
            (col("target") == log.target) & col("reject_reason").isNull()
        )
        .withColumnRenamed("parsed_date", log.date_column)
        .select(*ARRIVAL_ORDER, *log.columns, *extra_columns)
    )


def get_rejected_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with their raw text, source and reject reason."""
    rejected = validated_lines.filter(col("reject_reason").isNotNull())
    return rejected.select(
        "file_id", "line_no", "target", "reject_reason", "line_text", "arrived_at"
    )


def has_missing_fields(required: Mapping[LogSpec, Sequence[str]]) -> Column:
    """Return a predicate that is true if any column required by the row's target is null."""
    return reduce(
        or_,
        (
            (col("target") == log.target) & reduce(or_, map(isnull, columns))
            for log, columns in required.items()
        ),
    )


def evaluate_once(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns so that downstream filters reuse their values instead of recomputing them.

    Predicate pushdown inlines projected expressions into the filter, which would parse each line dozens
    of times. Spark does not push a filter below a generator whose output it references.
    """
    values = struct(*(expr.alias(name) for name, expr in columns.items()))
    return rows.select("*", inline(array(values)))


def _get_data_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    return join_file_lines(
        files.drop("file_path"), repartition_if_few_splits(lines)
    ).filter(is_data_line())
