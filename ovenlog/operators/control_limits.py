"""Upper control limits for each SKU's defect rate, and breach checks on its latest rate.

A limit is the unweighted mean of the SKU's rates plus a multiple of their sample standard deviation.
Limits are derived from *moments*, fixed-size summary statistics of a set of rows. Moments are mergeable,
so limits can be updated incrementally from new rows alone.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_first,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    first,
    greatest,
    least,
    lit,
    max_by,
    median,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
)

from ovenlog.functions.measures import defect_rate

MOMENTS_SCHEMA = (
    "sku string, n_points bigint, n_rates bigint, rate_mean double, rate_variance double, "
    "rate_min double, rate_max double, latest_date date, latest_defect double"
)
STATUS_COLUMNS = [
    "sku",
    "n_points",
    "is_eligible",
    "mean_defect",
    "sigma",
    "ucl",
    "latest_date",
    "latest_defect",
    "is_breached",
]

# Scales a median absolute deviation to an estimate of sigma, assuming normally distributed rates.
MAD_TO_SIGMA = 1.4826


@dataclass(frozen=True)
class LimitRule:
    """Control limit settings: the sigma multiplier and the minimum number of rows per SKU."""

    sigmas: float = 3.0
    min_points: int = 10


THREE_SIGMA = LimitRule()


def sku_window() -> WindowSpec:
    """Return a window partitioned by SKU. Each partition has at most one row per day."""
    return Window.partitionBy("sku")


def sku_date_window() -> WindowSpec:
    """Return a window partitioned by SKU and ordered by production date."""
    return sku_window().orderBy("production_date")


def with_defect_rate(production: DataFrame) -> DataFrame:
    """Add the ``defect_rate`` column."""
    return production.withColumn("defect_rate", defect_rate())


def moment_aggregates() -> list[Column]:
    """Return aggregate expressions for the moments of ``defect_rate``."""
    return [expr.alias(name) for name, expr in _moments("defect_rate").items()]


def moments_over(
    window: WindowSpec, rate: Column | str = "defect_rate"
) -> dict[str, Column]:
    """Return window expressions for the moments of ``rate``, keyed by column name."""
    return {name: expr.over(window) for name, expr in _moments(rate).items()}


def compute_rate_moments(production: DataFrame, *extra_group_columns: str) -> DataFrame:
    """Compute each SKU's rate moments and its latest date and rate. Rows with a null rate still count as points."""
    return (
        with_defect_rate(production)
        .groupBy("sku", *extra_group_columns)
        .agg(
            *moment_aggregates(),
            F.max("production_date").alias("latest_date"),
            max_by("defect_rate", "production_date").alias("latest_defect"),
        )
    )


def accumulate_moments(moments: DataFrame, *order_columns: str) -> DataFrame:
    """Replace each row's moments with the SKU's cumulative moments, ordered by ``order_columns``.

    Sums are centred on the SKU's first mean rather than on zero, which keeps the variance numerically stable
    when it is small relative to the mean.
    """
    running_window = (
        sku_window().orderBy(*order_columns).rowsBetween(Window.unboundedPreceding, 0)
    )
    n_rates = col("n_rates")
    offset = col("rate_mean") - col("origin")
    sum_squares = (
        coalesce(col("rate_variance") * (n_rates - 1), lit(0.0))
        + n_rates * offset * offset
    )
    running_aggs = {
        "n_points": F.sum("n_points"),
        "n_rates": F.sum("n_rates"),
        "offsets": F.sum(n_rates * offset),
        "squares": F.sum(sum_squares),
        "rate_min": F.min("rate_min"),
        "rate_max": F.max("rate_max"),
        "latest_date": F.max("latest_date"),
        "latest_defect": max_by("latest_defect", "latest_date"),
    }
    mean_offset = try_divide("offsets", "n_rates")
    centred_sum_squares = greatest(
        col("squares") - col("offsets") * mean_offset, lit(0.0)
    )
    return (
        moments.withColumn(
            "origin", first("rate_mean", ignorenulls=True).over(running_window)
        )
        .withColumns(
            {name: expr.over(running_window) for name, expr in running_aggs.items()}
        )
        .withColumn("rate_mean", col("origin") + mean_offset)
        .withColumn(
            "rate_variance", when(n_rates > 1, centred_sum_squares / (n_rates - 1))
        )
        .select(moments.columns)
    )


def merge_moments(stored: DataFrame, added: DataFrame) -> DataFrame:
    """Merge each SKU's moments from two disjoint sets of rows (Chan et al., 1979)."""

    def column_pair(name: str) -> tuple[Column, Column]:
        return col(f"stored.{name}"), col(f"added.{name}")

    def null_safe_sum(*values: Column) -> Column:
        return sum(coalesce(value, lit(0)) for value in values)

    (n_stored, n_added), (stored_mean, added_mean) = column_pair(
        "n_rates"
    ), column_pair("rate_mean")
    n_rates = null_safe_sum(n_stored, n_added)
    delta = added_mean - stored_mean
    within_squares = (
        variance * (n - 1)
        for variance, n in zip(column_pair("rate_variance"), column_pair("n_rates"))
    )
    sum_squares = null_safe_sum(
        *within_squares, try_divide(delta * delta * n_stored * n_added, n_rates)
    )
    latest_date = greatest(*column_pair("latest_date"))
    return (
        stored.alias("stored")
        .join(added.alias("added"), "sku", "full")
        .select(
            "sku",
            null_safe_sum(*column_pair("n_points")).alias("n_points"),
            n_rates.alias("n_rates"),
            coalesce(
                stored_mean + try_divide(delta * n_added, n_rates),
                stored_mean,
                added_mean,
            ).alias("rate_mean"),
            when(n_rates > 1, try_divide(sum_squares, n_rates - 1)).alias(
                "rate_variance"
            ),
            least(*column_pair("rate_min")).alias("rate_min"),
            greatest(*column_pair("rate_max")).alias("rate_max"),
            latest_date.alias("latest_date"),
            when(col("added.latest_date") == latest_date, col("added.latest_defect"))
            .otherwise(col("stored.latest_defect"))
            .alias("latest_defect"),
        )
    )


def with_limits(moments: DataFrame, rule: LimitRule = THREE_SIGMA) -> DataFrame:
    """Add ``is_eligible`` and, for eligible SKUs, ``mean_defect``, ``sigma`` and ``ucl``.

    A SKU with a constant rate gets exactly that rate as its mean and a sigma of 0. In floating point, the mean of
    ten rates of 0.1 falls just below 0.1, so a constant process would otherwise breach its own limit.
    """
    is_eligible = col("n_points") >= rule.min_points
    mean = when(is_eligible, exact_mean())
    sigma = when(is_eligible, sqrt(exact_variance()))
    return moments.withColumns(
        {
            "is_eligible": is_eligible,
            "mean_defect": mean,
            "sigma": sigma,
            "ucl": mean + rule.sigmas * sigma,
        }
    )


def exact_mean() -> Column:
    """Return the mean from a row of moments, without floating-point error when all rates are equal."""
    return when(col("rate_min") == col("rate_max"), col("rate_min")).otherwise(
        col("rate_mean")
    )


def exact_variance() -> Column:
    """Return the sample variance from a row of moments: 0 if all rates are equal, null for fewer than two rates."""
    is_constant = (col("n_rates") > 1) & (col("rate_min") == col("rate_max"))
    return when(is_constant, 0.0).otherwise(col("rate_variance"))


def is_above(rate_column: str, limit_column: str = "ucl") -> Column:
    """Return whether the rate is strictly above the limit. The result is false if either is null."""
    return coalesce(col(rate_column) > col(limit_column), lit(False))


def with_breach_status(moments: DataFrame, rule: LimitRule = THREE_SIGMA) -> DataFrame:
    """Add the limits and ``is_breached``. The latest rate is included in the baseline it is tested against."""
    return with_limits(moments, rule).withColumn(
        "is_breached", is_above("latest_defect")
    )


def check_breaches(production: DataFrame, rule: LimitRule = THREE_SIGMA) -> DataFrame:
    """Test each SKU's latest rate against its control limit in a single aggregation."""
    return with_breach_status(compute_rate_moments(production), rule).select(
        STATUS_COLUMNS
    )


def with_control_limits(
    production: DataFrame,
    rule: LimitRule = THREE_SIGMA,
    baseline: WindowSpec | None = None,
) -> DataFrame:
    """Add each row's defect rate and the limits over its ``baseline`` window, by default the SKU's full history."""
    # Ordering by date makes the floating-point sums deterministic, and later windows reuse the sort.
    baseline = baseline or sku_date_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return with_limits(
        with_defect_rate(production).withColumns(moments_over(baseline)), rule
    )


def compute_limit_shifts(
    before: DataFrame, after: DataFrame, added: DataFrame, rule: LimitRule = THREE_SIGMA
) -> DataFrame:
    """Report how the production rows in ``added`` changed their SKUs' limits, given the moments before and after."""
    status_before = with_breach_status(before, rule).select(
        "sku",
        "latest_date",
        col("ucl").alias("ucl_before"),
        col("is_breached").alias("breached_before"),
    )
    status_after = with_breach_status(after, rule).select(
        "sku", col("ucl").alias("ucl_after"), col("is_breached").alias("breached_after")
    )
    return (
        added.join(status_before, "sku", "left")
        .groupBy("sku")
        .agg(
            count("*").alias("rows_added"),
            count_if(col("production_date") < col("latest_date")).alias("late_rows"),
            F.max("ucl_before").alias("ucl_before"),
            coalesce(F.max("breached_before"), lit(False)).alias("breached_before"),
        )
        .join(status_after, "sku")
        .select(
            "sku",
            "rows_added",
            "late_rows",
            "ucl_before",
            "ucl_after",
            "breached_before",
            "breached_after",
        )
    )


def compute_robust_limits(
    production: DataFrame, rule: LimitRule = THREE_SIGMA
) -> DataFrame:
    """Compute outlier-resistant limits from the exact median and median absolute deviation (MAD)."""
    return (
        with_defect_rate(production)
        .withColumn("median_rate", median("defect_rate").over(sku_window()))
        .groupBy("sku")
        .agg(
            count("*").alias("n_points"),
            F.max("median_rate").alias("median_rate"),
            median(F.abs(col("defect_rate") - col("median_rate"))).alias("mad"),
            max_by("defect_rate", "production_date").alias("latest_defect"),
        )
        .filter((col("n_points") >= rule.min_points) & col("median_rate").isNotNull())
        .withColumn(
            "robust_ucl", col("median_rate") + rule.sigmas * MAD_TO_SIGMA * col("mad")
        )
        .withColumn("is_breached", is_above("latest_defect", "robust_ucl"))
        .select(
            "sku", "median_rate", "mad", "robust_ucl", "latest_defect", "is_breached"
        )
    )


def compute_trimmed_limits(
    production: DataFrame, rule: LimitRule = THREE_SIGMA
) -> DataFrame:
    """Compute each SKU's in-control baseline by dropping rates above the limit and recomputing until none exceed it.

    The retained rates are always the k lowest for some k. One window computes the limit for every k, and a
    single fold from the highest rate down applies all trimming rounds, avoiding a Spark job per round.
    """
    running_window = (
        sku_window()
        .orderBy(asc_nulls_first("defect_rate"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    baseline = struct(
        "n_rates", col("defect_rate").alias("highest"), "mean_defect", "sigma", "ucl"
    )

    def trim(state: Column, candidate: Column) -> Column:
        limit = state["kept"]["ucl"]
        is_next_baseline = (state["kept"]["highest"] > limit) & (
            candidate["highest"] <= limit
        )
        return when(
            is_next_baseline, build_state(state["trims"] + 1, candidate)
        ).otherwise(state)

    def build_state(n_rounds: Column, current_baseline: Column) -> Column:
        return struct(n_rounds.alias("trims"), current_baseline.alias("kept"))

    full_baseline = col("baselines")[0]
    return (
        with_control_limits(
            production, LimitRule(rule.sigmas, min_points=1), running_window
        )
        .filter(col("n_rates") > 0)
        .groupBy("sku")
        .agg(
            F.max("n_points").alias("n_points"),
            sort_array(collect_list(baseline), asc=False).alias("baselines"),
        )
        .filter((col("n_points") >= rule.min_points) & (size("baselines") > 1))
        .withColumn(
            "end",
            aggregate(
                "baselines", build_state(lit(0).cast("bigint"), full_baseline), trim
            ),
        )
        .select(
            "sku",
            col("end.trims").alias("n_rounds"),
            col("end.kept.n_rates").alias("n_kept"),
            (full_baseline["n_rates"] - col("end.kept.n_rates")).alias("n_removed"),
            "end.kept.mean_defect",
            "end.kept.sigma",
            "end.kept.ucl",
        )
    )


def _moments(rate: Column | str) -> dict[str, Column]:
    return {
        "n_points": count("*"),
        "n_rates": count(rate),
        "rate_mean": avg(rate),
        "rate_variance": var_samp(rate),
        "rate_min": F.min(rate),
        "rate_max": F.max(rate),
    }
