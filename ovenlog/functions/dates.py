"""Date parsing for the formats found in manually entered data and spreadsheet exports."""

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    date_add,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    substring_index,
    trim,
    try_to_date,
    when,
)

from ovenlog.functions.calendar import date_literal

# Date formats accepted at ingestion, in priority order. Ambiguous dates are parsed as month-first.
DATE_PATTERNS = (
    "yyyy-M-d",
    "M/d/yyyy",
    "d/M/yyyy",
    "M/d/yy",
    "yyyy/M/d",
    "M-d-yyyy",
    "d-MMM-yyyy",
    "d-MMM-yy",
    "MMM d, yyyy",
    "MMMM d, yyyy",
    "yyyyMMdd",
)

# Formats for text that :func:`normalize_date_text` has reduced to day, month and year.
UNAMBIGUOUS_PATTERNS = (
    "d MMM yyyy",
    "MMM d yyyy",
    "yyyy MMM d",
    "yyyy M d",
    "d MMM yy",
    "MMM d yy",
    "yyyyMMdd",
)
MONTH_FIRST_PATTERNS = ("M d yyyy", "M d yy")
DAY_FIRST_PATTERNS = ("d M yyyy", "d M yy")

# Day zero for spreadsheet serial dates.
SPREADSHEET_EPOCH = date(1899, 12, 30)

_TIME_OF_DAY = r"(?s)[ T][0-9]{1,2}:[0-9]{2}.*"
_FIELD_REGEXES = {
    "yyyy": "(?!0000)[0-9]{4}",
    "yy": "[0-9]{2}",
    "MMMM": "[A-Za-z]{3,9}",
    "MMM": "[A-Za-z]{3}",
    "MM": "[0-9]{2}",
    "M": "(?:0?[1-9]|1[0-2])",
    "dd": "[0-9]{2}",
    "d": "[0-9]{1,2}",
}

# Regex replacements, applied in order to lowercase text, that leave only the day, month and year.
_CLEANUPS = (
    (r"(?s)(?:(?<=[0-9])t|[\s,@]+)[0-9]{1,2}(?:[:h][0-9]{2}|\s*[ap]\.?m\b).*", ""),
    (r"(?s)(?<=^[0-9]{8})[t_ ]?[0-9]{4,6}z?\z", ""),
    (r"(?<=[0-9])(?=[a-z])|(?<=[a-z])(?=[0-9])|[^a-z0-9]+", " "),
    (
        r"\b(?:(?:mon|tues?|wed(?:nes)?|thu(?:rs?)?|fri|sat(?:ur)?|sun)(?:day)?|st|nd|rd|th|the|of|on|at)\b",
        "",
    ),
    (
        r"\b(?=january|february|march|april|june|july|august|sept|october|november|december)([a-z]{3})[a-z]+",
        "$1",
    ),
    (r" +", " "),
)


def strip_time(text: Column | str) -> Column:
    """Trim a date string and remove its time component. No time zone conversion is applied."""
    trimmed = trim(text)
    return when(
        trimmed.contains(":"), regexp_replace(trimmed, _TIME_OF_DAY, "")
    ).otherwise(trimmed)


def parse_date(text: Column, patterns: Sequence[str] = DATE_PATTERNS) -> Column:
    """Parse ``text`` with the first pattern that fully matches, or return null if none does.

    Spark's parser throws an exception on a mismatch, which is slow, so each pattern is guarded by a regex
    check. ``text`` is evaluated once per pattern and should be a plain column reference.
    """
    return coalesce(
        *(
            when(
                text.rlike(_pattern_to_regex(pattern)),
                _parse_with_pattern(text, pattern),
            )
            for pattern in patterns
        )
    )


def normalize_date_text(text: Column | str) -> Column:
    """Reduce free-form text to its date: ``Tuesday, the 9th of December 2025`` gives ``9 dec 2025``."""
    normalized = lower(trim(text))
    for pattern, replacement in _CLEANUPS:
        normalized = regexp_replace(normalized, pattern, replacement)
    return trim(normalized)


def spreadsheet_date(text: Column | str) -> Column:
    """Convert a five-digit spreadsheet serial number such as ``45992`` or ``45992.75`` to a date."""
    serial_number = regexp_extract(
        text, r"\A *([0-9]{5})(?:\.[0-9]+)? *\z", 1
    ).try_cast("int")
    return date_add(date_literal(SPREADSHEET_EPOCH), serial_number)


def _parse_with_pattern(text: Column, pattern: str) -> Column:
    """Parse text matching ``pattern``. Numeric dates are cast in ISO order where possible, which is much faster."""
    if pattern == "yyyy-M-d":
        return text.try_cast("date")
    field_names = pattern.split("/")
    if sorted(field_names) not in (["M", "d", "yy"], ["M", "d", "yyyy"]):
        return try_to_date(text, pattern)
    parts = {
        name: substring_index(substring_index(text, "/", n), "/", -1)
        for n, name in enumerate(field_names, 1)
    }
    year = parts["yyyy"] if "yyyy" in parts else concat(lit("20"), parts["yy"])
    return concat_ws("-", year, parts["M"], parts["d"]).try_cast("date")


def _pattern_to_regex(pattern: str) -> str:
    """Convert a date pattern to a regex matching the strings it could parse."""
    tokens = re.findall(r"y+|M+|d+|.", pattern)
    unsupported = [
        token for token in tokens if token.isalpha() and token not in _FIELD_REGEXES
    ]
    if unsupported:
        raise ValueError(
            f"The date pattern {pattern!r} has unsupported fields: {', '.join(unsupported)}"
        )
    return (
        r"\A"
        + "".join(_FIELD_REGEXES.get(token) or re.escape(token) for token in tokens)
        + r"\z"
    )
