"""Materialized views updated incrementally from streams of stored rows, including late and out-of-order data."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub
from pyspark.sql.streaming import StreamingQuery

from ovenlog.functions.calendar import date_literal
from ovenlog.functions.measures import defect_rate, quantity_sums
from ovenlog.operators.control_limits import THREE_SIGMA, LimitRule, check_breaches
from ovenlog.operators.distribution import aggregate_daily_flows
from ovenlog.operators.selection import DEFAULT_LOOKBACK_DAYS
from ovenlog.operators.summaries import compute_daily_yield
from ovenlog.session import materialize
from ovenlog.sources.tables import SnapshotTable
from ovenlog.streaming.lifecycle import is_new_batch, start

PERIOD_ROW_SCHEMA = "production_date date, sku string, qty_produced bigint, qty_defective bigint, period_end date"
PERIOD_SCHEMA = "sku string, period_end date, n_days bigint, qty_produced bigint, qty_defective bigint, defect_rate double"


@dataclass(frozen=True)
class LiveView:
    """A table and the stream that updates it. The table version is the id of the last micro-batch."""

    table: SnapshotTable
    changes: DataFrame
    publish: Callable[[DataFrame, int], None]

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the stream, or resume it from its checkpoint."""
        writer = self.changes.writeStream.outputMode("update").foreachBatch(
            self.publish
        )
        return start(writer, f"{self.table.path}/_checkpoint", interval)


def live_limits(
    production: DataFrame, folder: str, rule: LimitRule = THREE_SIGMA
) -> LiveView:
    """Create a view of each SKU's control limit and breach flag. The state is one row of moments per SKU."""
    return _create_upsert_view(check_breaches(production, rule), folder, ["sku"])


def live_daily_yield(production: DataFrame, folder: str) -> LiveView:
    """Create a view of good units and yield per day. Late data can update any day."""
    return _create_upsert_view(
        compute_daily_yield(production), folder, ["production_date"]
    )


def live_overdeliveries(
    production: DataFrame, deliveries: DataFrame, folder: str
) -> LiveView:
    """Create a view of days and SKUs whose deliveries exceed good units. Rows resolved by later data are deleted."""
    excess = col("qty_delivered") - col("qty_good")
    flows = (
        aggregate_daily_flows(production, deliveries)
        .drop("n_deliveries")
        .withColumn("excess_qty", excess)
    )
    return _create_upsert_view(
        flows, folder, ["log_date", "sku"], keep=col("excess_qty") > 0
    )


def live_period_summary(
    production: DataFrame, folder: str, lookback_days: int = DEFAULT_LOOKBACK_DAYS
) -> LiveView:
    """Create a view of each SKU's totals over the latest date seen and the preceding ``lookback_days``.

    The window only moves forward, so rows that fall outside it can be evicted. Rows inside the window are
    stored in a separate state table, whose size does not grow with the history.
    """
    spark = production.sparkSession
    summary_table = SnapshotTable(spark, folder, PERIOD_SCHEMA)
    state_table = SnapshotTable(spark, f"{folder}/_rows", PERIOD_ROW_SCHEMA)

    def publish(batch_df: DataFrame, batch_id: int) -> None:
        if is_new_batch(batch_id, state_table.version):
            combined = state_table.read().select(batch_df.columns).union(batch_df)
            period_end = date_literal(combined.agg(F.max("production_date")).first()[0])
            window_rows = combined.filter(
                col("production_date") >= date_sub(period_end, lookback_days)
            )
            state_table.replace(
                window_rows.withColumn("period_end", period_end), batch_id
            )
        if is_new_batch(batch_id, summary_table.version):
            totals = (
                state_table.read()
                .groupBy("sku", "period_end")
                .agg(count("*").alias("n_days"), *quantity_sums())
            )
            summary_table.replace(
                totals.withColumn("defect_rate", defect_rate()), batch_id
            )

    return LiveView(
        summary_table,
        production.select("production_date", "sku", "qty_produced", "qty_defective"),
        publish,
    )


def _create_upsert_view(
    aggregate: DataFrame,
    folder: str,
    key_columns: list[str],
    keep: Column | None = None,
) -> LiveView:
    """Create a view of a streaming aggregate by upserting the groups changed in each micro-batch."""
    table = SnapshotTable(
        aggregate.sparkSession, folder, aggregate.schema.toNullable().toDDL()
    )

    def publish(updates: DataFrame, batch_id: int) -> None:
        # State is only committed when the batch is fully consumed, so even a replayed batch is read once.
        updates = materialize(updates)
        if is_new_batch(batch_id, table.version):
            merged = table.upserted(updates, key_columns)
            table.replace(merged if keep is None else merged.filter(keep), batch_id)

    return LiveView(table, aggregate, publish)
