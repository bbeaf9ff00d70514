"""Dashboard queries. Omitted filters default to all SKUs, the latest day and the week ending on that day.

Default dates are computed from the full production log, regardless of the SKU filter.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_sub

from ovenlog.functions import labels, measures
from ovenlog.operators import selection, summaries
from ovenlog.operators.ordering import ascending, with_ranks
from ovenlog.operators.selection import Period, SkuList
from ovenlog.schemas import PRODUCTION, PRODUCTION_KEY
from ovenlog.sources.dataset import Dataset


def scan_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the production log with good units, defect rate, display name and row number within each SKU."""
    return selection.annotate_log(Dataset(spark, data_dir).production())


def good_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the good units for each production row."""
    return (
        Dataset(spark, data_dir)
        .production()
        .select(*PRODUCTION_KEY, measures.good_units().alias("qty_good"))
    )


def row_defect_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the defect rate for each production row."""
    return (
        Dataset(spark, data_dir)
        .production()
        .select(*PRODUCTION_KEY, measures.defect_rate().alias("defect_rate"))
    )


def chronological_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all production rows by date and SKU, alongside ``id``, which reflects arrival order."""
    rows = Dataset(spark, data_dir).production().select(*PRODUCTION_KEY, "id")
    return with_ranks(rows, {"row_no": ascending(*PRODUCTION_KEY)})


def sku_history(
    spark: SparkSession, data_dir: str, sku: str | None = None
) -> DataFrame:
    """Return a SKU's defect rates in date order. Defaults to the SKU with the most units produced."""
    production = Dataset(spark, data_dir).production()
    return selection.get_sku_history(
        production, selection.get_highest_volume_sku(production) if sku is None else sku
    )


def distinct_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct SKUs in sort order, for the SKU filter."""
    return selection.get_distinct_skus(Dataset(spark, data_dir).production())


def clean_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct SKU with its display name."""
    skus = Dataset(spark, data_dir).production().select("sku").distinct()
    return skus.withColumn("sku_name", labels.sku_name("sku"))


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the selectable date range, the default period and their display labels."""
    return selection.get_date_bounds(Dataset(spark, data_dir).production())


def date_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return display labels for each production date and the default-length period ending on it."""
    day = col("production_date")
    return (
        Dataset(spark, data_dir)
        .production()
        .select(day)
        .distinct()
        .select(
            day,
            labels.iso_label(day).alias("iso_label"),
            labels.day_label(day).alias("day_label"),
            labels.period_label(
                date_sub(day, selection.DEFAULT_LOOKBACK_DAYS), day
            ).alias("period_label"),
        )
    )


def number_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each production row's volume, good units and defect rate for display."""
    production = Dataset(spark, data_dir).production()
    return production.select(
        *PRODUCTION_KEY,
        labels.units_label("qty_produced").alias("produced_label"),
        labels.short_units_label(measures.good_units()).alias("good_label"),
        labels.percent_label(measures.defect_rate()).alias("rate_label"),
    )


def filter_skus(spark: SparkSession, data_dir: str, skus: SkuList = None) -> DataFrame:
    """Return production rows for the selected SKUs."""
    return _select_sku_rows(Dataset(spark, data_dir).production(), skus)


def filter_day(
    spark: SparkSession, data_dir: str, day: date | None = None, skus: SkuList = None
) -> DataFrame:
    """Return production rows for the selected SKUs on ``day``."""
    dataset = Dataset(spark, data_dir)
    return _select_sku_rows(
        selection.filter_by_day(
            dataset.production_by_month(), day or dataset.latest_day()
        ),
        skus,
    )


def filter_period(
    spark: SparkSession,
    data_dir: str,
    period: Period | None = None,
    skus: SkuList = None,
) -> DataFrame:
    """Return production rows for the selected SKUs within ``period``. Both bounds are inclusive."""
    dataset = Dataset(spark, data_dir)
    period = period or selection.get_default_period(dataset.latest_day())
    return _select_sku_rows(
        selection.filter_by_period(dataset.production_by_month(), *period), skus
    )


def filter_as_of(
    spark: SparkSession, data_dir: str, day: date | None = None, skus: SkuList = None
) -> DataFrame:
    """Return production rows for the selected SKUs on or before ``day``."""
    production = Dataset(spark, data_dir).production_by_month()
    return _select_sku_rows(
        selection.filter_through_day(production, day) if day else production, skus
    )


def latest_day_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows for the latest date in the production log."""
    return filter_day(spark, data_dir)


def latest_day_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline good units and yield for the latest day, across all SKUs."""
    return summaries.build_yield_headline(latest_day_rows(spark, data_dir))


def selected_day_yield(
    spark: SparkSession, data_dir: str, day: date | None = None, skus: SkuList = None
) -> DataFrame:
    """Return the headline good units and yield for the selected day and SKUs. Empty if no rows match."""
    return summaries.build_yield_headline(filter_day(spark, data_dir, day, skus))


def worst_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all SKUs on the latest day by defect rate, highest first."""
    return summaries.build_reject_table(latest_day_rows(spark, data_dir))


def reject_table(
    spark: SparkSession, data_dir: str, day: date | None = None, skus: SkuList = None
) -> DataFrame:
    """Rank the selected SKUs on ``day`` by defect rate, highest first, with display labels."""
    return summaries.build_reject_table(filter_day(spark, data_dir, day, skus))


def daily_sku_summary(
    spark: SparkSession, data_dir: str, day: date | None = None, skus: SkuList = None
) -> DataFrame:
    """Aggregate volume and defects per SKU on ``day``, ranked by volume and by defect rate."""
    totals = summaries.aggregate_sku_totals(filter_day(spark, data_dir, day, skus))
    return summaries.rank_skus(totals, "volume_rank", "rate_rank")


def period_sku_summary(
    spark: SparkSession,
    data_dir: str,
    period: Period | None = None,
    skus: SkuList = None,
) -> DataFrame:
    """Aggregate volume and defects per SKU over ``period``, ranked by volume and by defect rate."""
    totals = summaries.aggregate_sku_totals(
        filter_period(spark, data_dir, period, skus)
    )
    return summaries.rank_skus(totals, "volume_rank", "rate_rank")


def cumulative_sku_summary(
    spark: SparkSession, data_dir: str, day: date | None = None, skus: SkuList = None
) -> DataFrame:
    """Aggregate volume and defects per SKU through ``day``, ranked by volume, defective units and defect rate."""
    totals = summaries.aggregate_sku_totals(filter_as_of(spark, data_dir, day, skus))
    return summaries.rank_skus(totals, "volume_rank", "defective_rank", "rate_rank")


def volume_ranking(
    spark: SparkSession,
    data_dir: str,
    day: date | None = None,
    period: Period | None = None,
    skus: SkuList = None,
) -> DataFrame:
    """Rank SKUs by volume, lowest first, for each view's bar chart."""
    totals = summaries.aggregate_view_totals(
        Dataset(spark, data_dir).production_by_month(), day, period, skus
    )
    return _build_chart_ranking(totals, "qty_produced", "volume_rank")


def defect_rate_ranking(
    spark: SparkSession,
    data_dir: str,
    day: date | None = None,
    period: Period | None = None,
    skus: SkuList = None,
) -> DataFrame:
    """Rank SKUs by defect rate, lowest first, for each view's bar chart."""
    totals = summaries.aggregate_view_totals(
        Dataset(spark, data_dir).production_by_month(), day, period, skus
    )
    return _build_chart_ranking(totals, "defect_rate", "rate_rank")


def defective_units_ranking(
    spark: SparkSession, data_dir: str, day: date | None = None, skus: SkuList = None
) -> DataFrame:
    """Rank SKUs by cumulative defective units through ``day``, lowest first, for the bar chart."""
    totals = summaries.aggregate_sku_totals(filter_as_of(spark, data_dir, day, skus))
    return summaries.rank_skus(totals, "defective_rank").select(
        "sku", "qty_defective", "defective_rank"
    )


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    day: date | None = None,
    period: Period | None = None,
    skus: SkuList = None,
) -> DataFrame:
    """Build the day, period and cumulative views. Defaults to all SKUs, the latest day and the week ending on it.

    Returns one row per view and SKU. Rates are volume-weighted, and ranks give the sort order of each view's charts.
    """
    return summaries.build_dashboard_views(
        Dataset(spark, data_dir).production_by_month(), day, period, skus
    )


def _select_sku_rows(production: DataFrame, skus: SkuList) -> DataFrame:
    return selection.filter_by_skus(production, skus).select(PRODUCTION.columns)


def _build_chart_ranking(totals: DataFrame, measure: str, rank: str) -> DataFrame:
    return summaries.rank_skus(totals, rank, within=("view_name",)).select(
        "view_name", "sku", measure, rank
    )
