"""Volume, defect and yield aggregates by SKU or day, and the dashboard rankings derived from them."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from ovenlog.functions.calendar import date_literal
from ovenlog.functions.labels import percent_label, short_units_label
from ovenlog.functions.measures import defect_rate, good_units, quantity_sums, yield_pct
from ovenlog.operators.ordering import Order, ascending, descending, with_ranks
from ovenlog.operators.selection import (
    Period,
    SkuList,
    get_date_bounds,
    filter_by_skus,
    filter_through_day,
)
from ovenlog.session import materialize


def aggregate_sku_totals(production: DataFrame) -> DataFrame:
    """Sum produced and defective units per SKU."""
    return production.groupBy("sku").agg(*quantity_sums())


def rank_skus(
    totals: DataFrame, *rank_columns: str, within: tuple[str, ...] = ()
) -> DataFrame:
    """Add ``defect_rate`` and the requested rank columns to SKU totals, breaking ties by SKU.

    ``volume_rank``, ``defective_rank`` and ``rate_rank`` sort ascending. ``worst_rank`` sorts by defect
    rate descending. Null rates sort last in both directions.
    """
    sort_orders: dict[str, Order] = {
        "volume_rank": ascending("qty_produced", "sku"),
        "defective_rank": ascending("qty_defective", "sku"),
        "rate_rank": ascending(defect_rate(), "sku"),
        "worst_rank": descending(defect_rate(), "sku"),
    }
    ranked = with_ranks(
        totals, {name: sort_orders[name] for name in rank_columns}, within
    )
    return ranked.select(
        *totals.columns, defect_rate().alias("defect_rate"), *rank_columns
    )


def compute_daily_yield(production: DataFrame) -> DataFrame:
    """Compute the row count, unit totals and yield per day. Supports batch and streaming input."""
    return (
        production.groupBy("production_date")
        .agg(count("*").alias("n_skus"), *quantity_sums())
        .withColumns({"qty_good": good_units(), "yield_pct": yield_pct()})
    )


def build_yield_headline(production: DataFrame) -> DataFrame:
    """Return daily good units and yield, with short display labels for the dashboard headline."""
    labels = {
        "good_label": short_units_label(col("qty_good")),
        "yield_label": percent_label("yield_pct"),
    }
    return compute_daily_yield(production).drop("n_skus").withColumns(labels)


def build_reject_table(production: DataFrame) -> DataFrame:
    """Rank SKUs by defect rate, highest first. Ranking uses the numeric rate, not the formatted label."""
    rate_label = percent_label("defect_rate").alias("rate_label")
    ranked = rank_skus(aggregate_sku_totals(production), "worst_rank")
    return ranked.select(
        "sku", "qty_produced", "qty_defective", "defect_rate", rate_label, "worst_rank"
    )


def aggregate_view_totals(
    production: DataFrame,
    day: date | None = None,
    period: Period | None = None,
    skus: SkuList = None,
) -> DataFrame:
    """Sum units per SKU for the ``day``, ``period`` and ``cumulative`` views in a single aggregation.

    ``day`` defaults to the latest date and ``period`` to the default from :func:`get_date_bounds`. Both
    defaults are computed before filtering by SKU. The cumulative view covers the earliest date through ``day``.
    """
    bounds = (
        get_date_bounds(production)
        .select("min_date", "max_date", "default_start")
        .first()
    )
    min_date, max_date, default_start = bounds or (None, None, None)
    day = day or max_date
    period = period or (default_start, max_date)
    date_ranges = {
        "day": (day, day),
        "period": (period[0], period[-1]),
        "cumulative": (min_date, day),
    }
    views = [
        struct(
            lit(name).alias("view_name"),
            date_literal(start_date).alias("first_date"),
            date_literal(end_date).alias("last_date"),
        )
        for name, (start_date, end_date) in date_ranges.items()
    ]
    return (
        filter_by_skus(
            filter_through_day(
                production, max(filter(None, (day, period[-1])), default=None)
            ),
            skus,
        )
        .select("*", inline(array(*views)))
        .filter(col("production_date").between(col("first_date"), col("last_date")))
        .groupBy("view_name", "sku", "first_date", "last_date")
        .agg(*quantity_sums())
    )


def build_dashboard_views(
    production: DataFrame,
    day: date | None = None,
    period: Period | None = None,
    skus: SkuList = None,
) -> DataFrame:
    """Return the views from :func:`aggregate_view_totals` with chart ranks, plus overall yield for the day view."""
    totals = materialize(
        aggregate_view_totals(production, day, period, skus).withColumn(
            "qty_good", good_units()
        )
    )
    view_name = col("view_name")
    day_yield = (
        totals.filter(view_name == "day")
        .agg(*quantity_sums())
        .select(yield_pct())
        .scalar()
    )
    cumulative = rank_skus(
        totals.filter(view_name == "cumulative"), "defective_rank"
    ).drop("defect_rate")
    views = totals.filter(view_name != "cumulative").unionByName(
        cumulative, allowMissingColumns=True
    )
    return rank_skus(views, "volume_rank", "rate_rank", within=("view_name",)).select(
        *totals.columns,
        "defect_rate",
        "volume_rank",
        "rate_rank",
        "defective_rank",
        when(view_name == "day", day_yield).alias("yield_pct"),
    )
