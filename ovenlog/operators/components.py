"""Connected components using the alternating large-star/small-star algorithm of Kiveris et al. (SoCC 2014).

The number of iterations grows with the logarithm of a component's size rather than with its diameter,
and the number of edges never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    when,
)

from ovenlog.operators.joins import salted_join
from ovenlog.session import materialize, scratch_folder


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each connected node to the minimum node of its component.

    ``edges`` has the columns ``a`` and ``b``. The result has ``node`` and ``root``; roots get no row of their own.
    """
    directed_edges = materialize(
        edges.filter(col("a") != col("b"))
        .select(greatest("a", "b").alias("node"), least("a", "b").alias("other"))
        .distinct()
    )
    # Unlike a checkpoint, a Parquet round trip also resets Spark's size estimate, which each iteration would square.
    spark = edges.sparkSession
    scratch_path = scratch_folder(spark, "links")
    while not _has_converged(directed_edges):
        _small_star(materialize(_large_star(directed_edges))).write.parquet(
            scratch_path, mode="overwrite"
        )
        directed_edges = spark.read.schema(directed_edges.schema).parquet(scratch_path)
    return directed_edges.withColumnRenamed("other", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = (
        edges.groupBy("node")
        .agg(F.min("other").alias("least"))
        .withColumnRenamed("node", "other")
    )
    return (
        salted_join(edges, min_neighbours, ["other"], spread_by="node", how="left")
        .select("node", coalesce("least", "other").alias("other"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_neighbours = edges.groupBy("node").agg(F.min("other").alias("least"))
    source_node = when(col("other") == col("least"), col("node")).otherwise(
        col("other")
    )
    return (
        salted_join(edges, min_neighbours, ["node"], spread_by="other")
        .select(source_node.alias("node"), col("least").alias("other"))
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return True if every node with an edge to a smaller node has no other edge."""
    endpoints = edges.select("node", lit(True).alias("is_larger")).union(
        edges.select("other", lit(False))
    )
    degrees = endpoints.groupBy("node").agg(
        bool_or("is_larger").alias("is_leaf"), count("*").alias("degree")
    )
    return degrees.filter(col("is_leaf") & (col("degree") > 1)).isEmpty()
