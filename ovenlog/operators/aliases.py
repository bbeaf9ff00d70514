"""Fuzzy matching of manually entered SKU spellings that likely refer to the same product."""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    left,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    substr,
    translate,
    trim,
    when,
    xxhash64,
)

from ovenlog.operators.components import find_connected_components
from ovenlog.operators.joins import salted_join
from ovenlog.session import materialize


def normalize_sku(sku: Column | str) -> Column:
    """Trim the SKU, replace the remaining spaces with underscores and lowercase ASCII letters."""
    return translate(
        trim(sku), " " + string.ascii_uppercase, "_" + string.ascii_lowercase
    )


def group_sku_aliases(production: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Group SKUs whose normalized forms are connected by single edits, with the most frequent as ``main_sku``."""
    spellings = materialize(
        production.select("sku")
        .union(deliveries.select("sku"))
        .groupBy("sku")
        .agg(count("*").alias("n_rows"))
        .withColumn("form", normalize_sku("sku"))
    )
    nodes = materialize(
        spellings.select("form")
        .distinct()
        .withColumn("node", monotonically_increasing_id())
    )
    roots = nodes.join(
        find_connected_components(_build_single_edit_edges(nodes)), "node", "left"
    ).select("form", coalesce("root", "node").alias("root"))
    members = materialize(
        salted_join(spellings, roots, ["form"], spread_by="sku").drop("form")
    )
    groups = members.groupBy("root").agg(
        F.min(struct(-col("n_rows"), "sku"))["sku"].alias("main_sku"),
        count("*").alias("group_size"),
    )
    return salted_join(members, groups, ["root"], spread_by="sku").drop("root")


def _build_single_edit_edges(nodes: DataFrame) -> DataFrame:
    """Build enough edges to connect all forms that differ by one inserted, deleted or substituted code point.

    Two such forms share a deletion variant (``remnant``): either both drop the code point at the same position,
    or one drops any code point and the other none (position 0). All forms with the same variant and position
    are one edit apart, so linking each to one representative gives the same connectivity as linking all pairs.
    Variants are shuffled as hashes; only those whose hash matches another form's are rebuilt and compared as text.
    """
    position = col("position")
    deletion_variant = concat(left("form", position - 1), substr("form", position + 1))
    hash_window = Window.partitionBy("remnant_hash")
    unedited_node = F.min(when(position == 0, col("node"))).over(
        Window.partitionBy("remnant")
    )
    min_peer_node = F.min("node").over(Window.partitionBy("remnant", "position"))
    return (
        nodes.withColumn("position", explode(sequence(lit(0), length("form"))))
        .select("node", "position", xxhash64(deletion_variant).alias("remnant_hash"))
        .withColumn(
            "is_shared",
            F.min("node").over(hash_window) < F.max("node").over(hash_window),
        )
        .filter("is_shared")
        .join(nodes, "node")
        .select("node", "position", deletion_variant.alias("remnant"))
        .select(
            col("node").alias("a"), coalesce(unedited_node, min_peer_node).alias("b")
        )
    )
