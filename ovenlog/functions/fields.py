"""Column expressions for parsing the lines and field values of incoming CSV files."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    from_csv,
    lit,
    regexp_extract,
    split,
    trim,
    when,
)

from ovenlog.schemas import HEADER_LINE

# Placeholders that spreadsheets and data tools use for missing values.
MISSING_VALUE_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
CSV_DIALECT = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# The only characters other than the delimiter that the CSV parser treats specially.
_SPECIAL_CHARACTERS = '"\r\n\0'
_FIELD = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_QUANTITY = r"\A *([+-]?[0-9]+)(?:\.0+)? *\z"


def is_data_line() -> Column:
    """Return true for non-blank lines after the header."""
    return (
        (col("line_no") > HEADER_LINE)
        & col("line_text").isNotNull()
        & (trim("line_text") != "")
    )


def plain_fields(line: Column) -> Column:
    """Split a line on commas, or return null if it contains special characters that need the CSV parser."""
    return when(~reduce(or_, map(line.contains, _SPECIAL_CHARACTERS)), split(line, ","))


def parse_csv_line(line: Column, columns: Sequence[str]) -> Column:
    """Parse a CSV line into a struct by position, setting ``misfit`` if the field count is wrong.

    Quotes inside unquoted fields are literal. Null lines, and lines with a quoted field that does not end
    in a closing quote, are also flagged as malformed. A padding field is prepended because Spark's
    CSV reader strips a byte order mark only from the first line of each task, which would make the result
    depend on the partitioning.
    """
    schema = ", ".join(f"{name} string" for name in ("padding", *columns, "misfit"))
    options = {
        **CSV_DIALECT,
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": "misfit",
    }
    # Pass only well-formed lines to the parser, because it throws on too many fields.
    line_regex = rf"\A{_FIELD}(?:,{_FIELD}){{{len(columns) - 1}}}\z"
    padded_line = when(line.rlike(line_regex), concat(lit(","), line))
    return from_csv(padded_line.otherwise("padding alone"), schema, options)


def nullify_missing(fields: Mapping[str, Column]) -> dict[str, Column]:
    """Replace missing-value markers with null, leaving other values unchanged."""
    markers = [lit(marker) for marker in MISSING_VALUE_MARKERS]
    return {name: when(~field.isin(markers), field) for name, field in fields.items()}


def parse_quantity(text: Column | str) -> Column:
    """Parse a 64-bit integer such as ``-5`` or ``5.0``. Return null for ``2.5``, ``1,200`` or ``12 pcs``."""
    return regexp_extract(text, _QUANTITY, 1).try_cast("bigint")
