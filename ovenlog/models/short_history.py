"""Empirical Bayes defect rate estimates for SKUs with too little history for control limits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, max_by, var_samp, when

from ovenlog.operators.control_limits import (
    exact_mean,
    exact_variance,
    moment_aggregates,
    with_defect_rate,
)
from ovenlog.operators.joins import join_lookup
from ovenlog.session import materialize


def estimate_short_history_rates(
    production: DataFrame, min_points: int = 10
) -> DataFrame:
    """Shrink each new SKU's mean rate towards the mean of the established SKUs in its latest category.

    The weight of the SKU's own mean grows with its number of rates and with the ratio of between-SKU to
    within-SKU variance in the category. A prior requires at least two established SKUs.
    """
    sku_stats = materialize(
        with_defect_rate(production)
        .groupBy("sku")
        .agg(
            max_by("category", "production_date").alias("category"),
            *moment_aggregates()
        )
        .withColumn("own_rate", exact_mean())
    )
    own_rate = col("own_rate")
    priors = materialize(
        sku_stats.filter(col("n_rates") >= min_points)
        .groupBy("category")
        .agg(
            count("*").alias("n_peers"),
            avg(own_rate).alias("prior_rate"),
            when(F.min(own_rate) < F.max(own_rate), var_samp(own_rate))
            .otherwise(0.0)
            .alias("between"),
            avg(exact_variance()).alias("within"),
        )
        .filter(col("n_peers") > 1)
    )
    scaled_between = col("n_rates") * col("between")
    weight = col("own_weight")
    estimate = weight * coalesce(own_rate, lit(0.0)) + (1 - weight) * col("prior_rate")
    return (
        join_lookup(
            sku_stats.filter(col("n_points") < min_points),
            priors,
            ["category"],
            spread_by="sku",
            how="left",
        )
        .withColumn(
            "own_weight",
            when(scaled_between == 0, 0.0).otherwise(
                scaled_between / (scaled_between + col("within"))
            ),
        )
        .select(
            "sku",
            "category",
            "n_rates",
            "own_rate",
            "prior_rate",
            "own_weight",
            estimate.alias("estimated_rate"),
        )
    )
