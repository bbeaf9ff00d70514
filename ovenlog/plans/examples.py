"""Example dashboard queries for Bread and Pastry products in autumn 2025.

These show how to pass a SKU list of any length as a DataFrame. They require the ``products`` table.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ovenlog.plans import dashboard
from ovenlog.sources.dataset import Dataset

DAY = date(2025, 10, 15)
PERIOD = (date(2025, 9, 15), date(2025, 10, 20))
CATEGORIES = ("Bread", "Pastry")


def example_sku_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the production rows for the example SKUs."""
    return dashboard.filter_skus(spark, data_dir, _read_example_skus(spark, data_dir))


def example_day_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows for the example SKUs on the example day."""
    return dashboard.filter_day(
        spark, data_dir, DAY, _read_example_skus(spark, data_dir)
    )


def example_period_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows for the example SKUs in the example period."""
    return dashboard.filter_period(
        spark, data_dir, PERIOD, _read_example_skus(spark, data_dir)
    )


def example_rows_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows for the example SKUs up to the example day."""
    return dashboard.filter_as_of(
        spark, data_dir, DAY, _read_example_skus(spark, data_dir)
    )


def example_day_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute good units and yield for the example SKUs on the example day."""
    return dashboard.selected_day_yield(
        spark, data_dir, DAY, _read_example_skus(spark, data_dir)
    )


def example_reject_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the example SKUs by reject rate on the example day."""
    return dashboard.reject_table(
        spark, data_dir, DAY, _read_example_skus(spark, data_dir)
    )


def example_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize volume and defects for each example SKU on the example day."""
    return dashboard.daily_sku_summary(
        spark, data_dir, DAY, _read_example_skus(spark, data_dir)
    )


def example_period_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize volume and defects for each example SKU over the example period."""
    return dashboard.period_sku_summary(
        spark, data_dir, PERIOD, _read_example_skus(spark, data_dir)
    )


def example_cumulative_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize volume and defects for each example SKU up to the example day."""
    return dashboard.cumulative_sku_summary(
        spark, data_dir, DAY, _read_example_skus(spark, data_dir)
    )


def _read_example_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).products().filter(col("category").isin(*CATEGORIES))
