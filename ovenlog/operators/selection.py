"""Production log filters by day, period and SKU. Date and SKU-list predicates are pushed down to the Parquet scan.

If the log has a month partition column, as in a warehouse, date filters also prune partitions.
"""

import operator
from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, desc, greatest, row_number

from ovenlog.functions.calendar import date_literal, month_start
from ovenlog.functions.labels import day_label, iso_label, period_label, sku_name
from ovenlog.functions.measures import defect_rate, good_units
from ovenlog.operators.control_limits import sku_date_window
from ovenlog.operators.ordering import ascending, with_ranks
from ovenlog.schemas import PRODUCTION

# The default period starts this many days before the latest date. Both ends are inclusive, so it spans one extra day.
DEFAULT_LOOKBACK_DAYS = 7

# A small collection of SKUs, a DataFrame of any size with a ``sku`` column, or None for all SKUs.
SkuList = Collection[str] | DataFrame | None

# ``(start, end)``, or ``(start,)`` for a single day.
Period = tuple[date, date] | tuple[date]


def filter_by_skus(production: DataFrame, skus: SkuList) -> DataFrame:
    """Filter to rows that exactly match one of ``skus``. An empty list matches no rows."""
    if skus is None:
        return production
    if isinstance(skus, DataFrame):
        return production.join(skus.select("sku"), "sku", "left_semi").select(
            production.columns
        )
    return production.filter(col("sku").isin(list(skus)))


def latest_day(production: DataFrame) -> date | None:
    """Return the latest date in ``production``, or None if it is empty."""
    return production.agg(F.max("production_date")).first()[0]


def filter_by_day(production: DataFrame, day: date | None = None) -> DataFrame:
    """Filter to a single day, by default the latest in ``production``."""
    return _filter_by_date_comparison(
        production, operator.eq, day or latest_day(production)
    )


def filter_by_period(
    production: DataFrame, start: date | None, end: date | None = None
) -> DataFrame:
    """Filter to rows from ``start`` to ``end``, inclusive. ``end`` defaults to ``start``."""
    return filter_through_day(
        _filter_by_date_comparison(production, operator.ge, start), end or start
    )


def filter_through_day(production: DataFrame, day: date | None) -> DataFrame:
    """Filter to rows dated on or before ``day``."""
    return _filter_by_date_comparison(production, operator.le, day)


def get_default_period(last_day: date | None) -> Period:
    """Return the dashboard's default period, ending on the log's last date, or ``(None, None)`` for an empty log."""
    return (
        last_day
        and date.fromordinal(max(last_day.toordinal() - DEFAULT_LOOKBACK_DAYS, 1)),
        last_day,
    )


def get_date_bounds(
    production: DataFrame, lookback_days: int = DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """Return one row with the selectable date range, default period and labels, or no rows if the log is empty."""
    return (
        production.agg(
            F.min("production_date").alias("min_date"),
            F.max("production_date").alias("max_date"),
        )
        .filter(col("max_date").isNotNull())
        .withColumn(
            "default_start", greatest(date_sub("max_date", lookback_days), "min_date")
        )
        .select(
            "*",
            iso_label("max_date").alias("iso_label"),
            day_label("max_date").alias("day_label"),
            period_label("default_start", "max_date").alias("period_label"),
        )
    )


def get_distinct_skus(production: DataFrame) -> DataFrame:
    """Return the distinct SKUs exactly as logged, ranked in code point order."""
    return with_ranks(
        production.select("sku").distinct(), {"sku_rank": ascending("sku")}
    )


def get_highest_volume_sku(production: DataFrame) -> str | None:
    """Return the SKU with the most units produced, breaking ties by code point order."""
    volumes = production.groupBy("sku").agg(F.sum("qty_produced").alias("volume"))
    top_row = volumes.orderBy(desc("volume"), "sku").first()
    return top_row.sku if top_row else None


def annotate_log(production: DataFrame) -> DataFrame:
    """Return the log with display name, good units, defect rate and a per-SKU row number in date order."""
    return production.select(
        "production_date",
        "sku",
        sku_name("sku").alias("sku_name"),
        "category",
        "qty_produced",
        "qty_defective",
        good_units().alias("qty_good"),
        defect_rate().alias("defect_rate"),
        row_number().over(sku_date_window()).cast("bigint").alias("point_no"),
    )


def get_sku_history(production: DataFrame, sku: str | None) -> DataFrame:
    """Return one SKU's defect rates, numbered by date. Missing days are not filled."""
    history = annotate_log(production.filter(col("sku") == sku))
    return history.select(
        "sku", "production_date", col("defect_rate").alias("defect_pct"), "point_no"
    )


def _filter_by_date_comparison(
    production: DataFrame, compare: Callable[[Column, Column], Column], day: date | None
) -> DataFrame:
    """Filter to rows where ``compare(production_date, day)`` is true.

    The month partition filter is added explicitly because Spark does not infer it from the date predicate.
    """
    if PRODUCTION.month_column in production.columns:
        production = production.filter(
            compare(col(PRODUCTION.month_column), month_start(date_literal(day)))
        )
    return production.filter(compare(col("production_date"), date_literal(day)))
