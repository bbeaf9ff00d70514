"""Plans for model fitting and prediction."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ovenlog.models import (
    breach_risk,
    clusters,
    defect_odds,
    demand,
    short_history,
    trends,
)
from ovenlog.sources.dataset import Dataset

EXAMPLE_CUTOFF = date(2025, 11, 1)


def defect_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each SKU's defect rates.

    The slope is in percentage points per calendar day. This detects gradual quality drift, which raises the
    control limit along with the rate and so never triggers a breach.
    """
    return trends.fit_defect_trend(Dataset(spark, data_dir).production())


def defect_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each SKU's history at change points in its defect rate.

    Returns one row per segment of at least ten rates. Only the last segment is a valid baseline for new limits.
    """
    return trends.detect_change_points(Dataset(spark, data_dir).production())


def defect_odds_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model the probability that a unit is defective as a function of category and weekday.

    Fitting both jointly prevents the product mix from confounding the weekday effect.
    """
    dataset = Dataset(spark, data_dir)
    return defect_odds.fit_defect_odds(dataset.production(), dataset.products())


def short_history_rate_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate defect rates for new SKUs by shrinking them toward the category mean.

    Returns one row per SKU with too few rows for a control limit. ``own_weight`` increases with the SKU's history.
    """
    return short_history.estimate_short_history_rates(
        Dataset(spark, data_dir).production()
    )


def breach_risk_model(
    spark: SparkSession, data_dir: str, cutoff: date = EXAMPLE_CUTOFF
) -> DataFrame:
    """Train on lots before ``cutoff`` and predict the breach probability of each lot on or after it."""
    return breach_risk.score_breach_risk(Dataset(spark, data_dir).production(), cutoff)


def store_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the delivery forecast per store and SKU against actuals for the last stored week."""
    return demand.backtest_demand(Dataset(spark, data_dir).deliveries())


def sku_quality_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group SKUs into five clusters by defect level, variability and volume."""
    return clusters.cluster_skus(Dataset(spark, data_dir).production())
