"""Quality monitoring: refresh control limits and publish one alert per breach."""

import logging
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenlog.operators.control_charts import build_chart_series
from ovenlog.operators.control_limits import (
    THREE_SIGMA,
    LimitRule,
    with_breach_status,
    sku_window,
    check_breaches,
    merge_moments,
    compute_rate_moments,
)
from ovenlog.operators.incidents import build_breach_alerts
from ovenlog.operators.joins import broadcast_if_small
from ovenlog.operators.selection import filter_by_skus
from ovenlog.session import materialize, run_concurrently
from ovenlog.sources.outbox import ALERT_KEY, Outbox
from ovenlog.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Maximum number of alerted SKUs to push down as a filter, which lets the scan skip row groups with no match.
MAX_LISTED_SKUS = 1000


def run_monitor(
    production: DataFrame, outbox: Outbox, rule: LimitRule = THREE_SIGMA
) -> None:
    """Check every SKU in a production log for control limit breaches and publish new alerts."""
    if stage_alerts(check_breaches(production, rule), production, outbox, rule):
        publish_staged_alerts(outbox)


def monitor_warehouse(warehouse: Warehouse, rule: LimitRule = THREE_SIGMA) -> None:
    """Publish new breach alerts for a warehouse, using its limits table to avoid a full history scan."""
    if stage_warehouse_alerts(warehouse, rule):
        publish_staged_alerts(warehouse.outbox)


def stage_warehouse_alerts(warehouse: Warehouse, rule: LimitRule = THREE_SIGMA) -> bool:
    """Refresh the warehouse's control limits and pass them to :func:`stage_alerts`."""
    status = with_breach_status(refresh_limits(warehouse, rule), rule)
    return stage_alerts(status, warehouse.production.read(), warehouse.outbox, rule)


def refresh_limits(warehouse: Warehouse, rule: LimitRule = THREE_SIGMA) -> DataFrame:
    """Incrementally merge new batches into the limits table and return it.

    Only SKUs with new rows are shuffled, and a rule change does not require rescanning the log. Moments can
    be merged but not subtracted, so the table is fully rebuilt after existing rows are corrected or withdrawn.
    """
    warehouse.finish_rewrite()
    limits = warehouse.limits
    last_merged_batch = warehouse.limits.version
    latest_batch = warehouse.journal.batch_no
    if last_merged_batch == latest_batch and limits.made_with == asdict(rule):
        return limits.read()
    if last_merged_batch is None or last_merged_batch < warehouse.last_rewrite:
        moments = compute_rate_moments(warehouse.production.read())
    else:
        delta = materialize(
            compute_rate_moments(
                warehouse.production.read(after_batch=last_merged_batch)
            )
        )
        existing = limits.read().select(delta.columns)
        changed_skus = broadcast_if_small(delta.select("sku"))
        moments = existing.join(changed_skus, "sku", "left_anti").unionByName(
            merge_moments(filter_by_skus(existing, changed_skus), delta)
        )
    limits.replace(
        with_breach_status(moments, rule), version=latest_batch, made_with=asdict(rule)
    )
    return limits.read()


def stage_alerts(
    status: DataFrame,
    production: DataFrame,
    outbox: Outbox,
    rule: LimitRule = THREE_SIGMA,
) -> bool:
    """Stage an alert and chart for each (SKU, date) breach not yet in the outbox. Return False if there are none."""
    alerts = materialize(
        build_breach_alerts(status).join(outbox.alerts.read(), ALERT_KEY, "left_anti")
    )
    skus = [sku for (sku,) in alerts.select("sku").take(MAX_LISTED_SKUS + 1)]
    if not skus:
        logger.info("No new breaches.")
        return False
    sku_history = filter_by_skus(
        production,
        (
            skus
            if len(skus) <= MAX_LISTED_SKUS
            else broadcast_if_small(alerts.select("sku"))
        ),
    )
    charts = build_chart_series(sku_history, rule).withColumn(
        "alert_date", F.max("production_date").over(sku_window())
    )
    run_concurrently(
        status.sparkSession,
        lambda: outbox.alerts.stage(alerts),
        lambda: outbox.alert_charts.stage(charts),
    )
    return True


def publish_staged_alerts(outbox: Outbox) -> None:
    """Atomically commit the staged alerts and charts."""
    outbox.journal.commit()
    logger.warning(
        "Published new control limit breaches as batch %d.", outbox.journal.batch_no
    )
