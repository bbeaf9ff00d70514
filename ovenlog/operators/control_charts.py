"""Control chart data, one row per point. Each chart takes one shuffle by SKU followed by window functions."""

import math
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    floor,
    greatest,
    last,
    least,
    lit,
    row_number,
    sqrt,
    unix_date,
    when,
)

from ovenlog.functions.labels import percent_label
from ovenlog.operators.control_limits import (
    THREE_SIGMA,
    LimitRule,
    sku_window,
    sku_date_window,
    is_above,
    with_control_limits,
    with_defect_rate,
)

POINT_COLUMNS = ["sku", "production_date", "defect_rate"]

# Upper-side Western Electric rules: (sigmas above the mean, points required, window size).
RUN_RULES = {
    "beyond_limit": (3, 1, 1),
    "two_of_three": (2, 2, 3),
    "four_of_five": (1, 4, 5),
    "eight_above": (0, 8, 8),
}

# Small enough not to affect the EWMA at double precision, yet large enough that its inverse is far from overflow.
_NEGLIGIBLE_WEIGHT = 1e-100


def build_chart_series(
    production: DataFrame, rule: LimitRule = THREE_SIGMA
) -> DataFrame:
    """Return every point of each eligible SKU with its mean, upper control limit and their legend labels."""
    return (
        with_control_limits(production, rule)
        .filter("is_eligible")
        .select(
            "sku",
            "production_date",
            row_number().over(sku_date_window()).cast("bigint").alias("point_no"),
            col("defect_rate").alias("defect_pct"),
            "mean_defect",
            "ucl",
            concat(lit("Mean ("), percent_label("mean_defect", 2), lit(")")).alias(
                "mean_label"
            ),
            concat(
                lit(f"UCL ({rule.sigmas:g}-Sigma: "), percent_label("ucl", 2), lit(")")
            ).alias("ucl_label"),
        )
    )


def compute_rolling_limits(
    production: DataFrame, days: int = 28, rule: LimitRule = THREE_SIGMA
) -> DataFrame:
    """Test each day against the preceding ``days``, so neither older history nor the day itself masks a breach."""
    trailing_window = (
        sku_window().orderBy(unix_date("production_date")).rangeBetween(-days, -1)
    )
    return (
        with_control_limits(production, rule, trailing_window)
        .withColumn("ucl", when(col("n_rates") >= rule.min_points, col("ucl")))
        .select(
            *POINT_COLUMNS,
            col("n_rates").alias("n_baseline"),
            "ucl",
            is_above("defect_rate").alias("is_breached"),
        )
    )


def filter_binomial_lots(production: DataFrame) -> DataFrame:
    """Keep valid binomial samples: a positive unit count and a defect count between zero and that count."""
    return production.filter(
        (col("qty_produced") > 0) & col("qty_defective").between(0, col("qty_produced"))
    )


def build_p_chart(production: DataFrame, rule: LimitRule = THREE_SIGMA) -> DataFrame:
    """Build a p-chart with binomial limits around each SKU's pooled rate. Smaller lots get wider limits."""
    p_bar, rate = col("share"), col("defect_rate")
    margin = rule.sigmas * sqrt(p_bar * (1 - p_bar) / col("qty_produced"))
    pooled_stats = {
        "n_lots": count("*").over(sku_window()),
        "share": F.sum("qty_defective").over(sku_window())
        / F.sum("qty_produced").over(sku_window()),
    }
    return (
        with_defect_rate(filter_binomial_lots(production))
        .withColumns(pooled_stats)
        .filter(col("n_lots") >= rule.min_points)
        .select(
            *POINT_COLUMNS,
            (100 * p_bar).alias("center"),
            greatest(100 * (p_bar - margin), lit(0.0)).alias("lcl"),
            least(100 * (p_bar + margin), lit(100.0)).alias("ucl"),
        )
        .withColumn(
            "verdict",
            when(rate > col("ucl"), "high")
            .when(rate < col("lcl"), "low")
            .otherwise("within"),
        )
    )


def apply_run_rules(production: DataFrame, rule: LimitRule = THREE_SIGMA) -> DataFrame:
    """Return the points that trigger a run rule, with one flag column for each of ``RUN_RULES``.

    At the start of a SKU's history, rules are evaluated on a partial window. Rules that require every point
    in the window then require every available point; the others still require their full count.
    """
    flags = {}
    for name, (sigmas, n_required, window_size) in RUN_RULES.items():
        is_high = col("defect_rate") > col("mean_defect") + sigmas * col("sigma")
        trailing_window = sku_date_window().rowsBetween(1 - window_size, 0)
        min_count = (
            count("*").over(trailing_window)
            if n_required == window_size
            else n_required
        )
        flags[name] = is_high & (count_if(is_high).over(trailing_window) >= min_count)
    return (
        get_chart_points(production, rule)
        .withColumns(flags)
        .filter(reduce(or_, map(col, flags)))
        .select(*POINT_COLUMNS, *flags)
    )


def build_ewma_chart(
    production: DataFrame, weight: float = 0.2, rule: LimitRule = THREE_SIGMA
) -> DataFrame:
    """Build an EWMA chart, starting from the mean, to detect small but sustained increases.

    The recurrence unrolls into a running sum of deviations scaled by inverse powers of the decay. These
    would overflow on a long history, so the sum restarts in each block of points and carries over the previous
    block's decayed final value. Blocks are long enough for anything older to have negligible weight.
    """
    if not 0 < weight < 1:
        raise ValueError(
            "The weight of the newest point must lie strictly between 0 and 1."
        )
    decay = 1 - weight
    block_size = math.ceil(math.log(_NEGLIGIBLE_WEIGHT, decay))
    point_no = col("point_no")
    mean = col("mean_defect")
    decay_factor = F.pow(lit(decay), point_no - col("block") * block_size)
    block_window = (
        Window.partitionBy("sku", "block")
        .orderBy("point_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_window = (
        sku_window()
        .orderBy("block", "point_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_end = when(point_no == (col("block") + 1) * block_size, col("from_block"))
    carryover = coalesce(
        last(block_end, ignorenulls=True).over(preceding_window), lit(0.0)
    )
    variance_factor = weight / (2 - weight) * (1 - F.pow(lit(decay), 2 * point_no))
    return (
        get_chart_points(production, rule)
        .withColumn("point_no", row_number().over(sku_date_window()))
        .withColumn("block", floor((point_no - 1) / block_size))
        .withColumn(
            "from_block",
            weight
            * decay_factor
            * F.sum((col("defect_rate") - mean) / decay_factor).over(block_window),
        )
        .select(
            *POINT_COLUMNS,
            (mean + col("from_block") + decay_factor * carryover).alias("ewma"),
            (mean + rule.sigmas * col("sigma") * sqrt(variance_factor)).alias(
                "ewma_ucl"
            ),
        )
        .withColumn("is_signal", is_above("ewma", "ewma_ucl"))
    )


def build_cusum_chart(
    production: DataFrame,
    slack: float = 0.5,
    threshold: float = 5.0,
    rule: LimitRule = THREE_SIGMA,
) -> DataFrame:
    """Build an upper CUSUM chart to detect a shift in the mean. ``slack`` and ``threshold`` are in sigmas.

    A cumulative sum floored at zero at each step equals the plain running sum minus its running minimum.
    """
    running_window = sku_date_window().rowsBetween(Window.unboundedPreceding, 0)
    excess = col("defect_rate") - col("mean_defect") - slack * col("sigma")
    return (
        get_chart_points(production, rule)
        .withColumn("walk", F.sum(excess).over(running_window))
        .withColumn(
            "cusum", col("walk") - least(F.min("walk").over(running_window), lit(0.0))
        )
        .select(
            *POINT_COLUMNS,
            "cusum",
            (col("cusum") > threshold * col("sigma")).alias("is_signal"),
        )
    )


def get_chart_points(production: DataFrame, rule: LimitRule = THREE_SIGMA) -> DataFrame:
    """Return the rows that have both a defect rate and a control limit from their SKU's full history."""
    return with_control_limits(production, rule).filter(
        col("defect_rate").isNotNull() & col("ucl").isNotNull()
    )
