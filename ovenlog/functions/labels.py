"""Label formatting for reports and dashboards."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, date_format, format_number, lit, replace, when

# Date display formats: "2025-03-09", "March 09, 2025", "Mar 09" and "Mar 09, 2025".
ISO_DATE = "yyyy-MM-dd"
LONG_DATE = "MMMM dd, yyyy"
SHORT_DATE = "MMM dd"
SHORT_DATE_WITH_YEAR = "MMM dd, yyyy"

# Substring removed from product codes for display in reports.
SKU_MARKER = "SKU_"


def sku_name(sku: Column | str) -> Column:
    """Return the display name of a SKU: ``SKU_A_SKU_B`` becomes ``A_B``."""
    return replace(sku, lit(SKU_MARKER), lit(""))


def iso_label(day: Column | str) -> Column:
    """Format a date as ``2025-03-09``, which is also safe in file names."""
    return date_format(day, ISO_DATE)


def day_label(day: Column | str) -> Column:
    """Format a date as ``March 09, 2025``."""
    return date_format(day, LONG_DATE)


def period_label(start_date: Column | str, end_date: Column | str) -> Column:
    """Format a date range as ``Mar 02 to Mar 09, 2025``."""
    start = date_format(start_date, SHORT_DATE)
    end = date_format(end_date, SHORT_DATE_WITH_YEAR)
    return concat(start, lit(" to "), end)


def decimal_label(value: Column | str, decimals: int) -> Column:
    """Format a number with fixed decimal places and no thousands separators.

    ``format_number`` applies half-even rounding to the double's exact value, so 0.35, which is stored
    as 0.3499..., is formatted as 0.3. ``format_string`` and ``bround`` would give 0.4.
    """
    return replace(format_number(value, decimals), lit(","), lit(""))


def percent_label(value: Column | str, decimals: int = 1) -> Column:
    """Format a percentage as ``96.2%``, preserving nulls."""
    return concat(decimal_label(value, decimals), lit("%"))


def units_label(units: Column | str) -> Column:
    """Format a unit count with thousands separators, as in ``1,250``."""
    return format_number(units, 0)


def short_units_label(units: Column) -> Column:
    """Format a unit count as plain digits below 1,000, and in the form ``1.2k`` otherwise."""
    thousands = concat(decimal_label(units / 1000, 1), lit("k"))
    return when(units >= 1000, thousands).otherwise(units.cast("string"))
