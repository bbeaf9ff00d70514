"""Lot traceability: trace deliveries back to their lots, and out-of-control lots forward to stores.

A lot is a production row with good units. Each delivery is matched to the latest lot of its SKU
produced on or before the delivery date.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    count,
    datediff,
    equal_null,
    explode,
    last,
    lead,
    struct,
)

from ovenlog.functions.measures import defect_rate, good_units
from ovenlog.operators.control_limits import (
    THREE_SIGMA,
    LimitRule,
    sku_window,
    is_above,
    with_control_limits,
)
from ovenlog.operators.joins import join_lookup, salted_join
from ovenlog.session import materialize


def trace_lots(production: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return each delivery with its lot's id, date, age and defect rate, or nulls if no lot matches."""
    lots = _join_lots_as_of(production, deliveries)
    return salted_join(
        deliveries, lots, ["sku", "delivery_date"], spread_by="id", how="left"
    ).select(
        col("id").alias("delivery_id"),
        "delivery_date",
        "sku",
        "store_id",
        "lot_id",
        "lot_date",
        datediff("delivery_date", "lot_date").cast("bigint").alias("age_days"),
        "lot_defect_rate",
    )


def build_recall_list(
    production: DataFrame, deliveries: DataFrame, rule: LimitRule = THREE_SIGMA
) -> DataFrame:
    """Aggregate deliveries by store for each lot that exceeds its SKU's upper control limit."""
    delivery_date = col("delivery_date")

    def is_current_at_delivery(lot: Column) -> Column:
        return (lot["lot_date"] <= delivery_date) & (
            lot["replaced_on"].isNull() | (delivery_date < lot["replaced_on"])
        )

    return (
        join_lookup(
            deliveries.filter(col("qty_delivered") > 0),
            _collect_breached_lots(production, rule),
            ["sku"],
            spread_by="id",
        )
        .withColumn("lot", explode(F.filter("bad_lots", is_current_at_delivery)))
        .groupBy("sku", "lot.lot_date", "store_id")
        .agg(
            F.max("lot.defect_rate").alias("defect_rate"),
            count("*").alias("n_deliveries"),
            F.sum("qty_delivered").alias("qty_delivered"),
            F.max(delivery_date).alias("last_delivery"),
        )
    )


def _join_lots_as_of(production: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Find the current lot per SKU and delivery date, using an as-of join built from a union and a window.

    Deliveries are deduplicated by SKU and date first, so window partition size does not depend on delivery volume.
    """
    lot_date = col("production_date")
    lot = struct(
        lot_date.alias("lot_date"),
        col("id").alias("lot_id"),
        defect_rate().alias("lot_defect_rate"),
    )
    lots = production.filter(good_units() > 0).select(
        "sku", lot_date.alias("day"), lot.alias("made")
    )
    delivery_keys = deliveries.select(
        "sku", col("delivery_date").alias("day")
    ).distinct()
    window = (
        sku_window()
        .orderBy("day", asc_nulls_last("made.lot_id"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        lots.unionByName(delivery_keys, allowMissingColumns=True)
        .withColumn("lot", last("made", ignorenulls=True).over(window))
        .filter(col("made").isNull() & col("lot").isNotNull())
        .select("sku", col("day").alias("delivery_date"), "lot.*")
    )


def _collect_breached_lots(production: DataFrame, rule: LimitRule) -> DataFrame:
    """Collect each SKU's lots above the upper control limit, with the date each was superseded by the next lot.

    The arrays stay small: a SKU has at most one lot per day, and at most 10% of values in any distribution
    lie three standard deviations above the mean.
    """
    return materialize(
        with_control_limits(production, rule)
        .filter(good_units() > 0)
        .withColumn(
            "replaced_on",
            lead("production_date").over(sku_window().orderBy("production_date", "id")),
        )
        .filter(is_above("defect_rate") & ~equal_null("replaced_on", "production_date"))
        .withColumnRenamed("production_date", "lot_date")
        .groupBy("sku")
        .agg(
            collect_list(struct("lot_date", "replaced_on", "defect_rate")).alias(
                "bad_lots"
            )
        )
    )
