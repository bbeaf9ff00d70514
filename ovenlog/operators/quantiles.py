"""Approximate quantiles, computed from per-task sketches that Spark merges.

Each estimate is an actual value from its group, with a rank error of at most ``relative_error`` times the group size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, percentile_approx

from ovenlog.functions.calendar import month_start
from ovenlog.operators.control_limits import with_defect_rate

LEVELS = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
RANK_ERROR = 0.0005


def compute_defect_rate_quantiles(
    production: DataFrame, relative_error: float = RANK_ERROR
) -> DataFrame:
    """Compute unweighted quantiles of daily defect rates per category and month."""
    group_cols = ["category", month_start("production_date").alias("month_start")]
    return _compute_quantiles(
        with_defect_rate(production),
        group_cols,
        "defect_rate",
        "n_rates",
        relative_error,
    )


def compute_delivery_size_quantiles(
    deliveries: DataFrame, relative_error: float = RANK_ERROR
) -> DataFrame:
    """Compute quantiles of units per delivery for each store."""
    return _compute_quantiles(
        deliveries, ["store_id"], "qty_delivered", "n_deliveries", relative_error
    )


def _compute_quantiles(
    df: DataFrame,
    group_cols: list[Column | str],
    value_col: str,
    count_col: str,
    relative_error: float,
) -> DataFrame:
    estimates = percentile_approx(
        value_col, list(LEVELS.values()), int(1 / relative_error)
    )
    return (
        df.filter(col(value_col).isNotNull())
        .groupBy(*group_cols)
        .agg(count("*").alias(count_col), estimates.alias("estimates"))
        .withColumns(
            {name: col("estimates")[index] for index, name in enumerate(LEVELS)}
        )
        .drop("estimates")
    )
