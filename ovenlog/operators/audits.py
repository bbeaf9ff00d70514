"""Data quality checks on the stored logs for issues not caught at load time. They only report and never delete."""

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    when,
    xxhash64,
)

from ovenlog.functions.calendar import month_start
from ovenlog.operators.joins import estimate_hot_key_shares
from ovenlog.schemas import DELIVERY, PRODUCTION, PRODUCTION_KEY, LogSpec

# Aggregating this many distinct deliveries takes about 150 MB per task.
DELIVERIES_PER_TASK = 750_000


def find_catalog_mismatches(
    production: DataFrame, deliveries: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Return mismatches between the logs and the product and store catalogs, one row per issue and item.

    Each log is aggregated per item before the join, so high-volume stores or SKUs do not cause skew.
    """
    catalog_skus = products.select(
        "sku", col("category").alias("listed_category"), lit(True).alias("is_listed")
    )
    catalog_stores = stores.select("store_id", lit(True).alias("is_listed"))
    is_unlisted = col("is_listed").isNull()
    is_unused = col("n_rows").isNull()
    production_findings = _build_findings(
        _aggregate_usage(production, PRODUCTION, "sku", "category").join(
            catalog_skus, "sku", "full"
        ),
        "sku",
        when(is_unlisted, "unlisted_sku_produced")
        .when(is_unused, "never_produced")
        .when(col("category") != col("listed_category"), "wrong_category"),
    )
    delivery_findings = _build_findings(
        _aggregate_usage(deliveries, DELIVERY, "sku").join(
            catalog_skus, "sku", "left_anti"
        ),
        "sku",
        lit("unlisted_sku_delivered"),
    )
    store_findings = _build_findings(
        _aggregate_usage(deliveries, DELIVERY, "store_id").join(
            catalog_stores, "store_id", "full"
        ),
        "store_id",
        when(is_unlisted, "unlisted_store").when(is_unused, "never_served"),
    )
    return (
        production_findings.union(delivery_findings)
        .union(store_findings)
        .groupBy("issue", "item")
        .agg(
            coalesce(F.sum("n_rows"), lit(0)).alias("n_rows"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )


def find_implausible_quantities(
    production: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Return stored rows with implausible quantities, each labelled with the first matching issue."""
    produced = col("qty_produced")
    defective = col("qty_defective")
    delivered = col("qty_delivered")
    production_issue = (
        when((produced < 0) | (defective < 0), "negative")
        .when(defective > produced, "defective_above_produced")
        .when(produced == 0, "zero")
    )
    delivery_issue = when(delivered < 0, "negative").otherwise("zero")

    def select_findings(df: DataFrame, log_spec: LogSpec, issue: Column) -> DataFrame:
        table_name = lit(log_spec.table).alias("table_name")
        row_date = col(log_spec.date_column).alias("row_date")
        return df.select(table_name, "id", row_date, "sku", issue.alias("issue"))

    return select_findings(
        production.filter(production_issue.isNotNull()), PRODUCTION, production_issue
    ).union(
        select_findings(deliveries.filter(delivered <= 0), DELIVERY, delivery_issue)
    )


def find_duplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return groups of deliveries that differ only by id, with the excess units if they are true duplicates.

    Most deliveries are unique, so map-side aggregation would only spill and widen the rows. They are repartitioned
    by date and SKU first, except for hot keys that would overload a task. Detecting those keys also reads
    ``deliveries``, so it should be a plain scan or materialized.
    """

    def aggregate_duplicates(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(DELIVERY.columns)
            .agg(
                count("*").alias("n_copies"),
                F.min("id").alias("first_id"),
                F.max("id").alias("last_id"),
            )
            .filter(col("n_copies") > 1)
            .withColumn("excess_qty", (col("n_copies") - 1) * col("qty_delivered"))
        )

    partition_key = ["delivery_date", "sku"]
    n_cores = deliveries.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(math.ceil(deliveries.count() / DELIVERIES_PER_TASK), n_cores)
    hot_keys = estimate_hot_key_shares(
        deliveries, xxhash64(*partition_key), n_partitions
    )
    is_hot_key = xxhash64(*partition_key).isin(list(hot_keys))
    duplicates = aggregate_duplicates(
        deliveries.filter(~is_hot_key).repartition(n_partitions, *partition_key)
    )
    return (
        duplicates.union(aggregate_duplicates(deliveries.filter(is_hot_key)))
        if hot_keys
        else duplicates
    )


def find_incomplete_rows(df: DataFrame, log_spec: LogSpec) -> DataFrame:
    """Return rows with a null in any column. All log columns are required."""
    return df.filter(reduce(or_, map(isnull, ["id", *log_spec.columns])))


def find_duplicate_keys(production: DataFrame) -> DataFrame:
    """Return the (date, SKU) keys that have more than one production row."""
    return (
        production.groupBy(PRODUCTION_KEY)
        .agg(count("*").alias("n_rows"))
        .filter(col("n_rows") > 1)
    )


def compute_monthly_control_totals(df: DataFrame, log_spec: LogSpec) -> DataFrame:
    """Compute counts, id range and total units per month, to reconcile a copy of a log with its source."""
    return df.groupBy(
        lit(log_spec.table).alias("table_name"),
        month_start(log_spec.date_column).alias("month_start"),
    ).agg(
        count("*").alias("n_rows"),
        count_distinct("sku").alias("n_skus"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        F.sum(log_spec.units_column).alias("units"),
    )


def _aggregate_usage(
    df: DataFrame, log_spec: LogSpec, *group_columns: str
) -> DataFrame:
    return df.groupBy(*group_columns).agg(
        count("*").alias("n_rows"),
        F.min(log_spec.date_column).alias("first_date"),
        F.max(log_spec.date_column).alias("last_date"),
    )


def _build_findings(usage: DataFrame, item_column: str, issue: Column) -> DataFrame:
    findings = usage.select(
        issue.alias("issue"),
        col(item_column).alias("item"),
        "n_rows",
        "first_date",
        "last_date",
    )
    return findings.filter(col("issue").isNotNull())
