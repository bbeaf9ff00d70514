"""Plans for delivery allocation, reconciliation, inventory and lot traceability."""

from pyspark.sql import DataFrame, SparkSession

from ovenlog.operators import audits, distribution, quantiles, stores, traceability
from ovenlog.session import scratch_folder, repartition_if_few_splits
from ovenlog.sources.dataset import Dataset
from ovenlog.sources.tables import Table


def allocate_to_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each production row's good units evenly across all stores.

    Returns one row per day, SKU and store with a nonzero allocation. Allocations sum exactly to the good units.
    """
    dataset = Dataset(spark, data_dir)
    return distribution.allocate_to_stores(
        repartition_if_few_splits(dataset.production()), dataset.stores()
    )


def reconcile_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile delivered units against good units by day and SKU.

    Deliveries cannot exceed production, so ``over`` indicates a duplicate upload, a missing production row or
    stock from an earlier day. Days are reconciled independently; :func:`stock_balance` carries units forward.
    """
    dataset = Dataset(spark, data_dir)
    return distribution.reconcile_deliveries(dataset.production(), dataset.deliveries())


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate stored deliveries, which likely come from duplicate uploads.

    Identical deliveries can also be legitimate, so they are reported for manual review and never removed.
    """
    return audits.find_duplicate_deliveries(Dataset(spark, data_dir).deliveries())


def stock_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily running balance of undelivered good units per SKU.

    Stock starts at zero and never expires. While it is negative, ``short_since`` is the day it fell below zero.
    """
    dataset = Dataset(spark, data_dir)
    return distribution.compute_stock_balance(
        dataset.production(), dataset.deliveries()
    )


def fifo_stock_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stock age at delivery, assuming first in, first out (FIFO).

    Returns one row per SKU, production date and delivery date with matched units. A negative age means that
    cumulative deliveries exceeded recorded production.
    """
    dataset = Dataset(spark, data_dir)
    return distribution.compute_fifo_stock_age(
        dataset.production(), dataset.deliveries()
    )


def delivery_lot_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each delivery to the most recent production lot it could have come from.

    The logs have no lot numbers, so this is the starting point for investigating a store's delivery complaint.
    """
    dataset = Dataset(spark, data_dir)
    return traceability.trace_lots(dataset.production(), dataset.deliveries())


def breach_store_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the recall list of stores that received goods from lots above their control limit.

    Returns one row per breached lot and store. Product returns and zero-quantity deliveries are excluded.
    """
    dataset = Dataset(spark, data_dir)
    return traceability.build_recall_list(dataset.production(), dataset.deliveries())


def store_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each store's deliveries and its share of all delivered units.

    Includes both listed stores with no deliveries and unlisted stores with deliveries, which helps identify
    misspelled store IDs.
    """
    dataset = Dataset(spark, data_dir)
    return stores.build_store_scorecard(dataset.deliveries(), dataset.stores())


def delivery_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delivery size quantiles for each store."""
    return quantiles.compute_delivery_size_quantiles(
        Dataset(spark, data_dir).deliveries()
    )


def store_assortment_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch per store and week, then use the sketches to estimate each store's distinct SKU count."""
    sketch_table = Table(
        spark, scratch_folder(spark, "assortments"), stores.ASSORTMENT_SCHEMA
    )
    with stores.keep_sketches_in_memory(spark):
        sketch_table.replace(
            stores.build_weekly_assortment_sketches(
                Dataset(spark, data_dir).deliveries()
            )
        )
    return stores.estimate_assortments(sketch_table.read())
