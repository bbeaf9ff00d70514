"""One-week-ahead forecast of daily deliveries per store and SKU.

A forecast is the store-SKU pair's median delivery size over the last four weeks, times a scaling factor for its
segment. Segments are defined by the weekday, how regularly the pair was served on it, and whether the pair is
still active. The factors are fitted across all pairs on all earlier weeks to minimise absolute error.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_repeat,
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    concat,
    date_sub,
    datediff,
    explode,
    floor,
    get,
    greatest,
    lag,
    lead,
    lit,
    log,
    sequence,
    shiftright,
    size,
    sort_array,
    weekday,
    when,
)

from ovenlog.functions.calendar import date_literal
from ovenlog.session import materialize

DAYS_PER_WEEK = 7
HISTORY_WEEKS = 4
SEGMENT_COLUMNS = ["weekday", "weeks_served", "weeks_active", "is_current"]

# Factors are estimated from a log-scale histogram with 1% buckets, so even large factors need few buckets.
BUCKET_RATIO = 1.01


def backtest_demand(deliveries: DataFrame) -> DataFrame:
    """Forecast the last stored week from earlier rows and return it with the actuals and a flat baseline.

    Every store and SKU with a delivery in the preceding four weeks gets a row for each of the seven dates.
    """
    features = _build_features(deliveries)
    factors = _fit_scaling_factors(features.filter(col("weeks_back") > 0))
    is_regularly_served = (2 * col("weeks_served") >= col("weeks_active")) & col(
        "is_current"
    )
    forecast = col("usual_qty") * coalesce("factor", is_regularly_served.cast("double"))
    # The factors are safe to broadcast: there are at most 7 x 5 x 5 x 2 segments.
    return (
        features.filter(col("weeks_back") == 0)
        .join(broadcast(factors), SEGMENT_COLUMNS, "left")
        .select(
            "store_id",
            "sku",
            "forecast_date",
            "actual_qty",
            "baseline_qty",
            forecast.alias("forecast_qty"),
        )
    )


def _build_features(deliveries: DataFrame) -> DataFrame:
    """Build one row of history features per store, SKU and date, for every week with delivery history."""
    last_date = date_literal(deliveries.agg(F.max("delivery_date")).first()[0])
    history = col("history")
    offset = col("offset")
    sizes = sort_array(F.filter(history, lambda units: units > 0))
    is_active = [
        array_max(F.slice(history, DAYS_PER_WEEK * week + 1, DAYS_PER_WEEK)) > 0
        for week in range(HISTORY_WEEKS)
    ]
    was_served = [
        get(history, DAYS_PER_WEEK * week + offset) > 0 for week in range(HISTORY_WEEKS)
    ]
    total = aggregate(
        array_compact(history), lit(0).cast("bigint"), lambda acc, units: acc + units
    )
    forecast_date = date_sub(last_date, DAYS_PER_WEEK * col("weeks_back") + offset)
    return (
        _with_history(materialize(_aggregate_weekly_units(deliveries, last_date)))
        .filter(array_max(history).isNotNull())
        .withColumn("sizes", sizes)
        .withColumns(
            {
                "baseline_qty": total / (DAYS_PER_WEEK * HISTORY_WEEKS),
                "usual_qty": coalesce(
                    get("sizes", shiftright(size("sizes"), 1)), lit(0)
                ),
                "weeks_active": _count_true(is_active),
                "is_current": _count_true(is_active[:1]) > 0,
            }
        )
        .withColumn("offset", explode(sequence(lit(0), lit(DAYS_PER_WEEK - 1))))
        .withColumns(
            {
                "forecast_date": forecast_date,
                "weekday": weekday(forecast_date),
                "weeks_served": _count_true(was_served),
                "actual_qty": coalesce(get("units", offset), lit(0)),
            }
        )
        .drop("units", "history", "sizes", "offset")
    )


def _aggregate_weekly_units(deliveries: DataFrame, last_date: Column) -> DataFrame:
    """Build a daily ``units`` array per store, SKU and week, latest day first and null for days without a delivery."""
    age_days = datediff(last_date, "delivery_date")
    daily_sums = (
        F.sum(when(age_days % DAYS_PER_WEEK == offset, col("qty_delivered")))
        for offset in range(DAYS_PER_WEEK)
    )
    weeks_back = floor(age_days / DAYS_PER_WEEK).cast("int").alias("weeks_back")
    return deliveries.groupBy("store_id", "sku", weeks_back).agg(
        array(*daily_sums).alias("units")
    )


def _with_history(weekly: DataFrame) -> DataFrame:
    """Fill in missing weeks up to four weeks after a delivery, then add the previous four weeks as ``history``."""
    latest_first = Window.partitionBy("store_id", "sku").orderBy("weeks_back")
    week = col("weeks_back")
    empty_week = array_repeat(lit(None).cast("bigint"), DAYS_PER_WEEK)
    last_idle = greatest(
        lag(week, default=-1).over(latest_first) + 1, week - HISTORY_WEEKS
    )

    def get_lagged_units(n_weeks: int) -> Column:
        week_exists = lead(week, n_weeks).over(latest_first) == week + n_weeks
        return when(week_exists, lead("units", n_weeks).over(latest_first)).otherwise(
            empty_week
        )

    return (
        weekly.withColumn("last_idle", last_idle)
        .withColumn("filled", explode(sequence("last_idle", week)))
        .withColumn(
            "units", when(col("filled") == week, col("units")).otherwise(empty_week)
        )
        .withColumn("weeks_back", col("filled"))
        .withColumn(
            "history", concat(*map(get_lagged_units, range(1, HISTORY_WEEKS + 1)))
        )
        .drop("last_idle", "filled")
    )


def _fit_scaling_factors(features: DataFrame) -> DataFrame:
    """Estimate each segment's median actual-to-usual ratio, weighted by ``usual_qty``. Net returns count as zero."""
    actual = greatest("actual_qty", lit(0)).cast("double")
    usual = col("usual_qty").cast("double")
    bucket = floor(log(BUCKET_RATIO, actual / usual) + 0.5)
    segment_window = Window.partitionBy(SEGMENT_COLUMNS)
    running_window = segment_window.orderBy(asc_nulls_first("bucket"))
    return (
        features.filter(usual > 0)
        .groupBy(*SEGMENT_COLUMNS, bucket.alias("bucket"))
        .agg(F.sum(actual).alias("units"), F.sum(usual).alias("weight"))
        .withColumn(
            "reaches_half",
            2 * F.sum("weight").over(running_window)
            >= F.sum("weight").over(segment_window),
        )
        .filter("reaches_half")
        .groupBy(SEGMENT_COLUMNS)
        .agg(F.min(col("units") / col("weight")).alias("factor"))
    )


def _count_true(conditions: list[Column]) -> Column:
    return sum(when(condition, 1).otherwise(0) for condition in conditions)
