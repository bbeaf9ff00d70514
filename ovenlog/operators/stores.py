"""Delivery metrics per store. The log may be skewed toward one store, so all metrics use partial aggregation."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    struct,
    when,
    xxhash64,
)

from ovenlog.functions.calendar import week_start
from ovenlog.functions.measures import percent
from ovenlog.session import SESSION_DEFAULTS, default_setting, materialize

ASSORTMENT_SCHEMA = (
    "store_id string, week_start date, n_deliveries bigint, sku_sketch binary"
)

# 2^14 registers give a standard error of 0.8% in at most 8 KB, so a 5% error is a six-sigma event.
SKETCH_PRECISION = 14
SKETCHES_PER_TASK_SETTING = "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"


def build_store_scorecard(deliveries: DataFrame, stores: DataFrame) -> DataFrame:
    """Summarize deliveries, days, SKUs, units, share and top SKU for every store that is listed or has deliveries."""
    store = col("store_id")
    sku = col("sku")
    day = col("delivery_date")
    is_sku_total = sku.isNotNull()
    store_metrics = materialize(
        deliveries.groupingSets([[store, sku], [store, day]], store, sku, day)
        .agg(count("*").alias("n_rows"), F.sum("qty_delivered").alias("units"))
        .groupBy("store_id")
        .agg(
            F.sum(when(is_sku_total, col("n_rows"))).alias("n_deliveries"),
            count(day).alias("n_days"),
            count(sku).alias("n_skus"),
            F.sum(when(is_sku_total, col("units"))).alias("qty_delivered"),
            F.min(when(is_sku_total, struct(-col("units"), sku)))["sku"].alias(
                "top_sku"
            ),
        )
    )
    total_units = store_metrics.agg(F.sum("qty_delivered")).scalar()
    count_cols = ["n_deliveries", "n_days", "n_skus", "qty_delivered"]
    return (
        store_metrics.join(
            stores.select("store_id", lit(True).alias("is_listed")), "store_id", "full"
        )
        .fillna({"is_listed": False, **dict.fromkeys(count_cols, 0)})
        .select(
            "store_id",
            "is_listed",
            *count_cols,
            percent("qty_delivered", total_units).alias("share_pct"),
            "top_sku"
        )
    )


def build_weekly_assortment_sketches(deliveries: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of delivered SKUs per store and week. Sketches can be merged across any weeks."""
    # Hash the SKU because the sketch ignores empty strings.
    return deliveries.groupBy(
        "store_id", week_start("delivery_date").alias("week_start")
    ).agg(
        count("*").alias("n_deliveries"),
        hll_sketch_agg(xxhash64("sku"), SKETCH_PRECISION).alias("sku_sketch"),
    )


def keep_sketches_in_memory(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that configures any session for computing :func:`build_weekly_assortment_sketches`.

    By default, Spark holds 128 sketches per task, about one week's worth, then falls back to sort-based
    aggregation and spills the remaining deliveries.
    """
    return default_setting(
        spark, SKETCHES_PER_TASK_SETTING, SESSION_DEFAULTS[SKETCHES_PER_TASK_SETTING]
    )


def estimate_combined_assortments(weekly_sketches: DataFrame) -> DataFrame:
    """Estimate each store's distinct SKU count across the given weekly sketches."""
    return weekly_sketches.groupBy("store_id").agg(
        hll_sketch_estimate(hll_union_agg("sku_sketch")).alias("n_skus")
    )


def estimate_assortments(weekly_sketches: DataFrame) -> DataFrame:
    """Estimate each store's weekly and cumulative distinct SKU counts using only the weekly sketches."""
    running_window = (
        Window.partitionBy("store_id")
        .orderBy("week_start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return weekly_sketches.select(
        "store_id",
        "week_start",
        "n_deliveries",
        hll_sketch_estimate("sku_sketch").alias("week_skus"),
        hll_sketch_estimate(hll_union_agg("sku_sketch").over(running_window)).alias(
            "skus_to_date"
        ),
    )
