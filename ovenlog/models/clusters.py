"""Cluster SKUs by mean defect rate, variability and volume."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, get, lit, log, sqrt

from ovenlog.operators.control_limits import (
    exact_mean,
    exact_variance,
    moment_aggregates,
    with_defect_rate,
)
from ovenlog.session import materialize

FEATURES = ["mean_defect", "sigma", "log_volume"]
SKUS_PER_TASK = 100_000
MIN_TASKS = 4


def cluster_skus(
    production: DataFrame, n_clusters: int = 5, min_points: int = 10, seed: int = 1
) -> DataFrame:
    """Run k-means on standardized features for the SKUs with at least ``min_points`` days of production.

    Clusters are numbered from 0 in order of mean defect rate. Initial centroids are sampled per partition,
    so the partition count depends only on the number of SKUs. This makes the clusters for a given log
    reproducible across sessions.
    """
    skus = materialize(
        with_defect_rate(production.filter(col("qty_produced") > 0))
        .groupBy("sku")
        .agg(*moment_aggregates(), log(avg("qty_produced")).alias("log_volume"))
        .filter(col("n_points") >= min_points)
        .select(
            "sku",
            exact_mean().alias("mean_defect"),
            sqrt(exact_variance()).alias("sigma"),
            "log_volume",
        )
    )
    n_skus = skus.count()
    if not n_skus:
        return skus.withColumn("cluster_no", lit(0).cast("bigint"))
    n_partitions = max(n_skus // SKUS_PER_TASK, MIN_TASKS)
    repartitioned = materialize(
        skus.repartition(n_partitions, "sku").sortWithinPartitions("sku")
    )
    profiles = repartitioned.withColumn("profile", array_to_vector(array(*FEATURES)))
    scaled = (
        StandardScaler(inputCol="profile", outputCol="features", withMean=True)
        .fit(profiles)
        .transform(profiles)
    )
    model = KMeans(k=n_clusters, maxIter=200, tol=1e-3, seed=seed).fit(scaled)
    cluster_ranks = (
        np.argsort([centroid[0] for centroid in model.clusterCenters()])
        .argsort()
        .tolist()
    )
    cluster_no = get(lit(cluster_ranks), "prediction").cast("bigint")
    return model.transform(scaled).select(
        "sku", *FEATURES, cluster_no.alias("cluster_no")
    )
