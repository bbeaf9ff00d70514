"""Control limit breaches: current and historical alerts, breach episodes and common-cause days."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    desc,
    format_string,
    lead,
    lit,
    max_by,
    row_number,
    struct,
)

from ovenlog.functions.labels import iso_label
from ovenlog.functions.measures import percent
from ovenlog.operators.control_charts import get_chart_points
from ovenlog.operators.control_limits import (
    THREE_SIGMA,
    LimitRule,
    accumulate_moments,
    with_breach_status,
    sku_date_window,
    is_above,
    with_control_limits,
    compute_rate_moments,
)

# Alert subject prefix; the SKU is appended.
ALERT_SUBJECT = "URGENT: SPC Control Limit Breached - "


def build_breach_alerts(status: DataFrame) -> DataFrame:
    """Build one alert per breached SKU, dated by its latest row, with a subject and chart file name."""
    return status.filter("is_breached").select(
        "sku",
        col("latest_date").alias("alert_date"),
        col("latest_defect").alias("defect_rate"),
        "ucl",
        concat(lit(ALERT_SUBJECT), "sku").alias("subject"),
        format_string("SPC_%s_%s.png", "sku", iso_label("latest_date")).alias(
            "chart_name"
        ),
    )


def backtest_alerts(production: DataFrame, rule: LimitRule = THREE_SIGMA) -> DataFrame:
    """Return the alerts that would have fired on each day, using only rows dated up to that day."""
    return (
        with_control_limits(production, rule, baseline=sku_date_window())
        .filter(is_above("defect_rate"))
        .select("sku", "production_date", "n_points", "defect_rate", "ucl")
    )


def replay_alerts(
    existing: DataFrame, inserted: DataFrame, rule: LimitRule = THREE_SIGMA
) -> DataFrame:
    """Return the alerts raised by loading files one at a time, each with the file that first triggered it.

    ``inserted`` holds the rows that a load would insert. A file affects only the SKUs that it adds
    rows to, so the per-file checks reduce to one cumulative merge of moments per SKU.
    """
    arrival_cols = ["arrived_at", "file_id"]
    moments = compute_rate_moments(inserted, *arrival_cols).unionByName(
        compute_rate_moments(existing), allowMissingColumns=True
    )
    return (
        with_breach_status(accumulate_moments(moments, *arrival_cols), rule)
        .filter("is_breached")
        .groupBy("sku", col("latest_date").alias("alert_date"))
        .agg(
            F.min(
                struct(
                    *arrival_cols,
                    "n_points",
                    col("latest_defect").alias("defect_rate"),
                    "ucl"
                )
            ).alias("first")
        )
        .select(
            "sku",
            "alert_date",
            "first.file_id",
            "first.n_points",
            "first.defect_rate",
            "first.ucl",
        )
    )


def find_breach_episodes(
    production: DataFrame, rule: LimitRule = THREE_SIGMA
) -> DataFrame:
    """Find runs of consecutive rates above each SKU's limit. Missing days and null rates do not end a run."""
    running_window = sku_date_window().rowsBetween(Window.unboundedPreceding, 0)
    return (
        get_chart_points(production, rule)
        .withColumn("episode", count_if(~is_above("defect_rate")).over(running_window))
        .withColumn("next_date", lead("production_date").over(sku_date_window()))
        .filter(is_above("defect_rate"))
        .groupBy("sku", "episode")
        .agg(
            F.min("production_date").alias("start_date"),
            F.max("production_date").alias("end_date"),
            count("*").alias("n_points"),
            F.max("defect_rate").alias("peak_rate"),
            F.sum("qty_defective").alias("qty_defective"),
            max_by("next_date", "production_date").alias("recovered_on"),
        )
        .drop("episode")
    )


def rank_common_cause_days(
    production: DataFrame, rule: LimitRule = THREE_SIGMA
) -> DataFrame:
    """Rank each category's days by the percentage of its SKUs above their control limits."""
    rank_window = Window.partitionBy("category").orderBy(
        desc("above_pct"), "production_date"
    )
    return (
        get_chart_points(production, rule)
        .groupBy("category", "production_date")
        .agg(
            count("*").alias("n_skus"),
            count_if(is_above("defect_rate")).alias("n_above"),
        )
        .withColumn("above_pct", percent("n_above", "n_skus"))
        .withColumn("day_rank", row_number().over(rank_window).cast("bigint"))
    )
