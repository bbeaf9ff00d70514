"""Production metrics: good units, defect rate and yield.

The metrics read ``qty_produced`` and ``qty_defective``, so they work on individual rows and give
volume-weighted results on the output of :func:`quantity_sums`, which uses the same column names.
64-bit integer overflow returns null, so a single extreme value cannot fail a job.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, try_divide, try_subtract, try_sum, when


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``. Division by zero returns null, not infinity."""
    return try_divide(numerator, denominator) * 100


def good_units() -> Column:
    """Return produced units minus defective units."""
    return try_subtract("qty_produced", "qty_defective")


def defect_rate() -> Column:
    """Return defective units as a percentage of produced units, or null if none were produced."""
    return percent("qty_defective", "qty_produced")


def yield_pct() -> Column:
    """Return good units as a percentage of produced units if ``qty_produced`` is positive, otherwise 0."""
    return when(
        col("qty_produced") > 0, percent(good_units().cast("double"), "qty_produced")
    ).otherwise(0.0)


def quantity_sums() -> list[Column]:
    """Return sum aggregates for both production quantities, aliased to their original column names."""
    return [try_sum(name).alias(name) for name in ("qty_produced", "qty_defective")]


def widen_to_decimal(quantity: Column) -> Column:
    """Cast an integer to decimal to avoid overflow when summing or scaling it."""
    return quantity.cast("decimal(20, 0)")
