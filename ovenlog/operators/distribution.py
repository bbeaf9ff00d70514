"""Store allocation, daily reconciliation of good and delivered units, and stock tracking.

Deliveries are pre-aggregated by SKU and day, so even a heavily skewed SKU has only one row per day
in downstream windows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    datediff,
    desc,
    explode,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from ovenlog.functions.measures import good_units
from ovenlog.operators.joins import broadcast_if_small
from ovenlog.operators.ordering import ascending, with_ranks
from ovenlog.session import run_concurrently


def allocate_to_stores(production: DataFrame, stores: DataFrame) -> DataFrame:
    """Split each row's good units equally over all stores. The lowest store numbers get the remainder.

    Each row is exploded only for the stores that receive units, which avoids generating zero-quantity rows.
    """

    def rank_stores() -> DataFrame:
        ranked = with_ranks(stores, {"place": ascending("store_no", "store_id")})
        return broadcast_if_small(ranked.select("place", "store_id"))

    store_ranks, store_count = run_concurrently(
        stores.sparkSession, rank_stores, stores.count
    )
    qty_good = col("qty_good")
    n_stores = lit(max(store_count, 1))
    qty_allocated = call_function("div", qty_good, n_stores) + (
        col("place") <= qty_good % n_stores
    ).cast("int")
    return (
        production.select(
            col("production_date").alias("delivery_date"),
            "sku",
            good_units().alias("qty_good"),
        )
        .filter(qty_good > 0)
        .withColumn("place", explode(sequence(lit(1), least(qty_good, n_stores))))
        .join(store_ranks, "place")
        .select(
            "delivery_date", "sku", "store_id", qty_allocated.alias("qty_delivered")
        )
    )


def aggregate_daily_flows(production: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Sum good and delivered units per ``log_date`` and SKU in either log. Also supports streaming input.

    A union followed by one aggregation replaces a full outer join and needs only a single shuffle.
    """
    produced = production.select(
        col("production_date").alias("log_date"), "sku", good_units().alias("qty_good")
    )
    delivered = deliveries.select(
        col("delivery_date").alias("log_date"), "sku", "qty_delivered"
    )
    return (
        produced.unionByName(delivered, allowMissingColumns=True)
        .groupBy("log_date", "sku")
        .agg(
            (count("qty_good") > 0).alias("has_production"),
            count("qty_delivered").alias("n_deliveries"),
            coalesce(F.sum("qty_good"), lit(0)).alias("qty_good"),
            coalesce(F.sum("qty_delivered"), lit(0)).alias("qty_delivered"),
        )
    )


def reconcile_deliveries(production: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Classify each SKU's daily deliveries as ``balanced``, ``under`` or ``over`` relative to its good units."""
    balance = col("qty_good") - col("qty_delivered")
    status = when(balance > 0, "under").when(balance < 0, "over").otherwise("balanced")
    return aggregate_daily_flows(production, deliveries).withColumns(
        {"balance": balance, "status": status}
    )


def compute_stock_balance(production: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compute closing stock per SKU and active day, with the start date of any ongoing shortage."""
    running_window = (
        Window.partitionBy("sku")
        .orderBy("log_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    net_change = col("qty_good") - col("qty_delivered")
    stock = col("closing_stock")
    shortage_start = when((stock < 0) & (stock - net_change >= 0), col("log_date"))
    return (
        aggregate_daily_flows(production, deliveries)
        .select(
            "sku",
            "log_date",
            "qty_good",
            "qty_delivered",
            F.sum(net_change).over(running_window).alias("closing_stock"),
        )
        .withColumn(
            "short_since", when(stock < 0, F.max(shortage_start).over(running_window))
        )
    )


def compute_fifo_stock_age(production: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Match delivered units to production days in FIFO order and compute their age at delivery.

    A SKU's cumulative produced and delivered quantities define interval boundaries. The interval between
    two adjacent boundaries maps to one production day and one delivery day, so sorting the boundaries
    together avoids a pairwise comparison of days.
    """
    flows = aggregate_daily_flows(
        production.filter(good_units() > 0), deliveries.filter(col("qty_delivered") > 0)
    )
    running_window = (
        Window.partitionBy("sku")
        .orderBy("log_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    flow_structs = [
        struct(
            lit(is_production).alias("is_made"),
            col(qty_col).alias("units"),
            F.sum(qty_col).over(running_window).alias("end"),
        )
        for is_production, qty_col in ((True, "qty_good"), (False, "qty_delivered"))
    ]
    boundaries = (
        flows.select("sku", "log_date", array(*flow_structs).alias("kinds"))
        .select("sku", "log_date", inline("kinds"))
        .filter(col("units") > 0)
    )
    descending_window = Window.partitionBy("sku").orderBy(desc("end"))
    return (
        boundaries.select(
            "sku",
            F.min(when(col("is_made"), col("log_date")))
            .over(descending_window)
            .alias("production_date"),
            F.min(when(~col("is_made"), col("log_date")))
            .over(descending_window)
            .alias("delivery_date"),
            (col("end") - lead("end", default=0).over(descending_window)).alias(
                "qty_matched"
            ),
        )
        .withColumn(
            "age_days", datediff("delivery_date", "production_date").cast("bigint")
        )
        .filter((col("qty_matched") > 0) & col("age_days").isNotNull())
    )
