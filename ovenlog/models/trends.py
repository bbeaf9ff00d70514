"""Linear trends and change point detection for each SKU's defect rate."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    count,
    covar_pop,
    get,
    lit,
    pandas_udf,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
    unix_date,
    var_pop,
    when,
)

from ovenlog.operators.control_limits import with_defect_rate
from ovenlog.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Costs that differ by less than this fraction of the unsplit cost are treated as equal.
_COST_TOLERANCE = 1e-12


def fit_defect_trend(production: DataFrame, min_rates: int = 10) -> DataFrame:
    """Fit a least-squares line to each SKU's defect rate over calendar days, to find worsening products."""
    rate = col("defect_rate")
    day = unix_date("production_date")
    is_constant = F.min(rate) == F.max(rate)
    covariance = covar_pop(rate, day)
    slope = when(is_constant, 0.0).otherwise(try_divide(covariance, var_pop(day)))
    return (
        with_defect_rate(production)
        .where(rate.isNotNull())
        .groupBy("sku")
        .agg(
            count("*").alias("n_rates"),
            slope.alias("slope_per_day"),
            (avg(rate) + slope * (F.max(day) - avg(day))).alias("fitted_latest"),
            when(~is_constant, try_divide(slope * covariance, var_pop(rate))).alias(
                "r_squared"
            ),
        )
        .where(col("n_rates") >= min_rates)
    )


def detect_change_points(
    production: DataFrame, min_length: int = 10, max_cost_ratio: float = 0.75
) -> DataFrame:
    """Split each SKU's rates into constant-mean segments using binary segmentation.

    A segment's cost is its sum of squared deviations from the mean. The best split with at least ``min_length``
    rates on each side is accepted if the cost falls below ``max_cost_ratio`` times the unsplit cost. Recursion
    depth varies by SKU, so the search runs in NumPy on each SKU's array of at most one rate per day.
    """

    @pandas_udf("array<int>")
    def find_bounds(histories: pd.Series) -> pd.Series:
        return pd.Series(
            [
                _find_segment_bounds(history, min_length, max_cost_ratio)
                for history in histories
            ]
        )

    start, end = col("start"), col("end")
    total = aggregate(
        F.slice("points.defect_rate", start + 1, end - start),
        lit(0.0),
        lambda acc, x: acc + x,
    )
    return (
        with_defect_rate(production)
        .where(col("defect_rate").isNotNull())
        .repartition("sku")
        .groupBy("sku")
        .agg(
            sort_array(collect_list(struct("production_date", "defect_rate"))).alias(
                "points"
            )
        )
        .where(size("points") >= min_length)
        .withColumn("bounds", find_bounds("points.defect_rate"))
        .select("*", posexplode("bounds").alias("segment_no", "end"))
        .where(col("segment_no") > 0)
        .withColumn("start", get("bounds", col("segment_no") - 1))
        .select(
            "sku",
            col("segment_no").cast("bigint"),
            get("points.production_date", start).alias("start_date"),
            get("points.production_date", end - 1).alias("end_date"),
            (end - start).cast("bigint").alias("n_points"),
            (total / (end - start)).alias("mean_defect"),
        )
    )


def _find_segment_bounds(
    history: np.ndarray, min_length: int, max_cost_ratio: float
) -> list[int]:
    """Return 0 followed by the exclusive end index of each final segment."""
    bounds, pending_ends = [0], [len(history)]
    while pending_ends:
        if split_index := _find_best_split(
            history[bounds[-1] : pending_ends[-1]], min_length, max_cost_ratio
        ):
            pending_ends.append(bounds[-1] + split_index)
        else:
            bounds.append(pending_ends.pop())
    return bounds


def _find_best_split(
    segment: np.ndarray, min_length: int, max_cost_ratio: float
) -> int | None:
    """Return the best split index (the earliest on ties), or None if no valid split reduces the cost enough."""
    length = len(segment)
    if length < 2 * min_length or segment.min() == segment.max():
        return None
    centred = segment - segment.mean()
    n_left = np.arange(min_length, length - min_length + 1)
    relative_gain = (
        centred.cumsum()[n_left - 1] ** 2
        * length
        / (n_left * (length - n_left))
        / (centred @ centred)
    )
    if relative_gain.max() <= 1 - max_cost_ratio + _COST_TOLERANCE:
        return None
    return int(
        n_left[np.argmax(relative_gain >= relative_gain.max() - _COST_TOLERANCE)]
    )
