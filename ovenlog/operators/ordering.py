"""Ranks and running totals over groups that are too large for one task.

A regular window sends a whole group, such as all SKUs of one week, to a single task. This module instead
sorts rows into range partitions of similar size, so a skewed value cannot overload a task. A *segment* is
the part of a group in one range partition. Each segment is computed locally, then offset by the totals of
the group's preceding segments. Sorted groups share a partition only at their boundaries, so there are fewer
segments than partitions plus groups, which bounds the broadcast size.

Use ``within`` for a few large groups with non-null keys, such as views, logs or weeks. For many small groups,
use a regular window. The ordering must be total, so end it with a unique column.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    count,
    desc_nulls_last,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from ovenlog.session import materialize

Order = Sequence[Column]

# Constant grouping column that puts all rows in one group when ``within`` is empty.
_GLOBAL_GROUP = "_all"


def ascending(*cols: Column | str) -> list[Column]:
    """Return ascending, nulls-last sort expressions for ``cols``."""
    return [asc_nulls_last(col) for col in cols]


def descending(col: Column | str, *tie_breakers: Column | str) -> list[Column]:
    """Return nulls-last sort expressions for ``col`` descending, then ``tie_breakers`` ascending."""
    return [desc_nulls_last(col), *ascending(*tie_breakers)]


def with_ranks(
    df: DataFrame, orders: Mapping[str, Order], within: Sequence[str] = ()
) -> DataFrame:
    """Add one column per entry of ``orders`` that numbers each group's rows from 1 in that order."""
    partitioned = df
    for rank_col, order in orders.items():
        partitioned = _range_partition_and_sort(
            partitioned, order, within, f"_range_of_{rank_col}", rank_col
        )
    ranked = partitioned
    for rank_col in orders:
        segment_key = [_GLOBAL_GROUP, *within, f"_range_of_{rank_col}"]
        offset = _sum_preceding_ranges(count("*"), segment_key) - F.min(rank_col) + 1
        offsets = partitioned.groupBy(segment_key).agg(
            offset.alias(f"_offset_of_{rank_col}")
        )
        ranked = ranked.join(broadcast(offsets), segment_key)
    return ranked.select(
        *df.columns,
        *(
            (F.col(rank_col) + F.col(f"_offset_of_{rank_col}")).alias(rank_col)
            for rank_col in orders
        ),
    )


def with_running_totals(
    df: DataFrame,
    order: Order,
    totals: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a per-group running total, including the current row, for each entry of ``totals``."""
    partitioned = _range_partition_and_sort(df, order, within, "_range", "_position")
    segment_key = [_GLOBAL_GROUP, *within, "_range"]
    offsets = partitioned.groupBy(segment_key).agg(
        *(
            _sum_preceding_ranges(F.sum(value), segment_key).alias(f"_before_{name}")
            for name, value in totals.items()
        )
    )
    running_window = (
        Window.partitionBy(segment_key)
        .orderBy("_position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.join(broadcast(offsets), segment_key).select(
        *df.columns,
        *(
            (F.col(f"_before_{name}") + F.sum(value).over(running_window)).alias(name)
            for name, value in totals.items()
        ),
    )


def _range_partition_and_sort(
    df: DataFrame,
    order: Order,
    within: Sequence[str],
    partition_col: str,
    position_col: str,
) -> DataFrame:
    """Range-partition and sort ``df``, adding each row's partition id and a position that increments within it.

    Range bounds are sampled, so the result is materialized to ensure every consumer sees the same partitions.
    """
    return materialize(
        df.repartitionByRange(*within, *order)
        .sortWithinPartitions(*within, *order)
        .withColumns(
            {
                _GLOBAL_GROUP: lit(True),
                partition_col: spark_partition_id(),
                position_col: monotonically_increasing_id(),
            }
        )
    )


def _sum_preceding_ranges(aggregate: Column, segment_key: Sequence[str]) -> Column:
    """Sum ``aggregate`` over the group's preceding segments. The window holds one row per range partition."""
    *group_cols, partition_col = segment_key
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(partition_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(aggregate).over(preceding_window), lit(0))
