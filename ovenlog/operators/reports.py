"""Management reports: daily, weekly and monthly summaries, and defect analysis."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    date_sub,
    get,
    grouping_id,
    lag,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from ovenlog.functions.calendar import month_start, week_start
from ovenlog.functions.labels import iso_label, percent_label, sku_name, units_label
from ovenlog.functions.measures import (
    defect_rate,
    good_units,
    percent,
    quantity_sums,
    widen_to_decimal,
    yield_pct,
)
from ovenlog.operators.ordering import descending, with_running_totals
from ovenlog.operators.selection import filter_by_day
from ovenlog.operators.summaries import (
    compute_daily_yield,
    rank_skus,
    aggregate_sku_totals,
)

# Daily report subject prefix; the report date is appended.
REPORT_SUBJECT = "📊 Daily Commissary Report - "


def build_daily_report(production: DataFrame, day: date | None = None) -> DataFrame:
    """Build the report for ``day`` (default: latest), with one ranked row per SKU and daily totals on every row."""
    sku_totals = (
        filter_by_day(production, day)
        .groupBy(col("production_date").alias("report_date"), "sku")
        .agg(*quantity_sums())
    )
    decimal_totals = sku_totals.agg(
        *(
            F.sum(widen_to_decimal(col(name))).alias(name)
            for name in ("qty_produced", "qty_defective")
        )
    )
    totals = decimal_totals.select(
        struct(good_units().try_cast("bigint").alias("good"), yield_pct().alias("pct"))
    )
    return (
        rank_skus(sku_totals, "worst_rank", "rate_rank", "volume_rank")
        .withColumn("totals", totals.scalar())
        .select(
            "report_date",
            "sku",
            concat(lit(REPORT_SUBJECT), iso_label("report_date")).alias("subject"),
            col("totals.good").alias("total_good"),
            col("totals.pct").alias("yield_pct"),
            units_label("totals.good").alias("good_label"),
            percent_label("totals.pct").alias("yield_label"),
            sku_name("sku").alias("sku_name"),
            "qty_produced",
            "defect_rate",
            units_label("qty_produced").alias("produced_label"),
            percent_label("defect_rate").alias("rate_label"),
            "worst_rank",
            "rate_rank",
            "volume_rank",
        )
    )


def report_history(production: DataFrame, n_worst: int = 10) -> DataFrame:
    """Return one row per production day with its totals and its ``n_worst`` SKUs by defect rate.

    Spark applies the rank filter in every task before the shuffle, so a day's window receives only the
    top ``n_worst`` rows from each task.
    """
    rank_window = Window.partitionBy("production_date").orderBy(
        defect_rate().desc_nulls_last(), "sku"
    )
    worst_skus = (
        production.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= n_worst)
        .groupBy("production_date")
        .agg(
            sort_array(collect_list(struct("place", "sku")))["sku"].alias("worst_skus")
        )
    )
    return (
        compute_daily_yield(production)
        .join(worst_skus, "production_date")
        .select(
            col("production_date").alias("report_date"),
            "n_skus",
            col("qty_produced").alias("total_produced"),
            col("qty_defective").alias("total_defective"),
            col("qty_good").alias("total_good"),
            "yield_pct",
            "worst_skus",
        )
    )


def compute_weekly_sku_trend(production: DataFrame) -> DataFrame:
    """Compute weekly (Monday to Sunday) metrics per SKU, with the previous calendar week's rate and rank."""
    weekly_totals = production.groupBy(
        "sku", week_start("production_date").alias("week_start")
    ).agg(count("*").alias("n_days"), *quantity_sums())
    week_window = Window.partitionBy("sku").orderBy("week_start")
    is_consecutive_week = lag("week_start").over(week_window) == date_sub(
        "week_start", 7
    )
    return rank_skus(weekly_totals, "worst_rank", within=("week_start",)).withColumns(
        {
            "previous_rate": when(
                is_consecutive_week, lag("defect_rate").over(week_window)
            ),
            "previous_rank": when(
                is_consecutive_week, lag("worst_rank").over(week_window)
            ),
        }
    )


def build_category_rollup(production: DataFrame) -> DataFrame:
    """Aggregate volume, defects and yield by category and month, with both subtotals and the grand total.

    Rows are pre-aggregated by SKU and month, so the cube expands those aggregates rather than the full log.
    """
    grains = lit(["category_month", "category", "month", "total"])
    return (
        production.groupBy(
            "category", month_start("production_date").alias("month_start"), "sku"
        )
        .agg(*quantity_sums())
        .cube("category", "month_start")
        .agg(
            grouping_id().cast("int").alias("level"),
            count_distinct("sku").alias("n_skus"),
            *quantity_sums(),
        )
        .select(
            get(grains, "level").alias("grain"),
            "category",
            "month_start",
            "n_skus",
            "qty_produced",
            "qty_defective",
            defect_rate().alias("defect_rate"),
            yield_pct().alias("yield_pct"),
        )
    )


def compute_running_totals(production: DataFrame) -> DataFrame:
    """Compute each SKU's cumulative volume, defects and defect rate as of each of its production dates."""
    running_window = Window.partitionBy("sku").orderBy("production_date")
    return production.select(
        "sku",
        "production_date",
        F.sum("qty_produced").over(running_window).alias("running_produced"),
        F.sum("qty_defective").over(running_window).alias("running_defective"),
    ).withColumn("running_rate", percent("running_defective", "running_produced"))


def compute_defect_pareto(production: DataFrame, vital_pct: int = 80) -> DataFrame:
    """Rank SKUs by defective units and flag the Pareto "vital few" needed to reach ``vital_pct`` of all defects."""
    defective = col("qty_defective")
    cumulative = col("cumulative")
    total = col("total")
    ranked = with_running_totals(
        aggregate_sku_totals(production)
        .select("sku", "qty_defective")
        .filter(defective > 0),
        descending("qty_defective", "sku"),
        {"defect_rank": lit(1), "cumulative": defective},
    )
    return ranked.withColumn("total", ranked.agg(F.sum(defective)).scalar()).select(
        "sku",
        "qty_defective",
        "defect_rank",
        percent(defective, total).alias("share_pct"),
        percent(cumulative, total).alias("cumulative_pct"),
        (
            widen_to_decimal(cumulative - defective) * 100
            < widen_to_decimal(total) * vital_pct
        ).alias("is_vital"),
    )


def compute_plan_attainment(
    production: DataFrame, products: DataFrame, tolerance_pct: int = 15
) -> DataFrame:
    """Compare each listed product's monthly production with its plan.

    A day is off plan if its volume deviates by more than ``tolerance_pct`` in either direction.
    """
    plans = products.select("sku", "avg_vol", col("defect_rate").alias("planned_share"))
    scaled_actual = widen_to_decimal(col("qty_produced")) * 100
    planned = widen_to_decimal(col("avg_vol"))
    is_off_plan = (scaled_actual < planned * (100 - tolerance_pct)) | (
        scaled_actual > planned * (100 + tolerance_pct)
    )
    return (
        production.join(plans, "sku")
        .groupBy("sku", month_start("production_date").alias("month_start"))
        .agg(
            count("*").alias("n_days"),
            *quantity_sums(),
            F.sum("avg_vol").alias("planned_qty"),
            F.sum(is_off_plan.cast("int")).alias("days_off_plan"),
            F.max("planned_share").alias("planned_share"),
        )
        .select(
            "sku",
            "month_start",
            "n_days",
            "qty_produced",
            "qty_defective",
            "planned_qty",
            percent("qty_produced", "planned_qty").alias("attainment_pct"),
            "days_off_plan",
            (col("qty_produced") * col("planned_share")).alias("expected_defective"),
        )
    )
