"""Plans for statistical process control (SPC) of defect rates."""

from pyspark.sql import DataFrame, SparkSession

from ovenlog.jobs import ingest, monitor
from ovenlog.operators import control_charts, control_limits, incidents, quantiles
from ovenlog.plans.rehearsal import (
    HISTORY_BATCH,
    create_temp_drop_folder,
    create_temp_outbox,
    scratch_warehouse,
)
from ovenlog.plans.uploads import read_insertable_production
from ovenlog.schemas import PRODUCTION
from ovenlog.sources.dataset import Dataset
from ovenlog.sources.tables import BATCH_COLUMN


def spc_breach_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each SKU's latest defect rate against its three-sigma upper control limit.

    Returns one row per SKU. With fewer than ten rows, the limit is null and no breach is reported. The latest
    rate is included in the limit it is tested against, so the earliest possible breach is on the
    eleventh row.
    """
    return control_limits.check_breaches(Dataset(spark, data_dir).production())


def spc_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the SKUs that have enough history for a control limit."""
    return spc_breach_check(spark, data_dir).select("sku", "n_points", "is_eligible")


def spc_control_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, sigma and upper control limit for each eligible SKU."""
    return (
        spc_breach_check(spark, data_dir)
        .filter("is_eligible")
        .select("sku", "mean_defect", "sigma", "ucl")
    )


def latest_per_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's latest production date and its defect rate on that date."""
    return spc_breach_check(spark, data_dir).select(
        "sku", "latest_date", "latest_defect"
    )


def spc_alert_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monitor twice on a new outbox and return one alert per breached SKU.

    Alerts are deduplicated by SKU and breach date, so a SKU that stays above its limit does not alert again
    until it has a newer row. The second run demonstrates this idempotency.
    """
    outbox = create_temp_outbox(spark)
    for _ in range(2):
        monitor.run_monitor(Dataset(spark, data_dir).production(), outbox)
    return outbox.alerts.read().drop(BATCH_COLUMN)


def spc_incremental_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the limits table, load the production files, refresh incrementally and return the limit changes.

    Returns one row per SKU with new rows. The refresh reads only those rows and the limits table, not the history.
    ``late_rows`` counts late-arriving rows dated before the SKU's last stored day: they affect the limit but are
    not tested against it.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = scratch_warehouse(dataset, PRODUCTION)
    old_limits = monitor.refresh_limits(warehouse)
    ingest.load_pending_files(create_temp_drop_folder(dataset), warehouse, [PRODUCTION])
    new_limits = monitor.refresh_limits(warehouse)
    return control_limits.compute_limit_shifts(
        old_limits, new_limits, warehouse.production.read(after_batch=HISTORY_BATCH)
    )


def spc_alert_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay pending files one at a time and return each alert with the file that triggered it.

    A bulk load can mask a breach that a single day's file would reveal, and a late-arriving row can cause one by
    lowering the limit. ``file_id`` is null for breaches that exist before any file is loaded.
    """
    dataset = Dataset(spark, data_dir)
    return incidents.replay_alerts(
        dataset.production(), read_insertable_production(dataset)
    )


def spc_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the breach check and return every day on which it would have alerted.

    Each day is tested against the history as of that date, which shows how noisy the monitor would have been.
    """
    return incidents.backtest_alerts(Dataset(spark, data_dir).production())


def spc_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the control chart points for each eligible SKU, with the mean line and upper limit."""
    return control_charts.build_chart_series(Dataset(spark, data_dir).production())


def spc_rolling_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each production day against limits from a rolling window of the preceding four weeks.

    Unlike the full-history limit, this excludes older outliers and the day being tested. The limit is null until
    the window contains ten rates.
    """
    return control_charts.compute_rolling_limits(Dataset(spark, data_dir).production())


def spc_p_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a p-chart of defect rates, with control limits that depend on lot size.

    Smaller lots have higher sampling variance, so their limits are wider. ``verdict`` is ``high``, ``low`` or
    ``within``. Rows with invalid defect counts, such as negative values, are excluded.
    """
    return control_charts.build_p_chart(Dataset(spark, data_dir).production())


def spc_run_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the Western Electric rules to detect sustained upward shifts that the three-sigma test alone misses.

    Returns one row per point that triggers a rule: one point beyond three sigma, two of three beyond two sigma,
    four of five beyond one sigma, or eight consecutive points above the mean.
    """
    return control_charts.apply_run_rules(Dataset(spark, data_dir).production())


def spc_ewma_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exponentially weighted moving average (EWMA) of defect rates, with control limits.

    The smoothing factor is 0.2. Increases too small to breach on any single day accumulate to trigger ``is_signal``.
    """
    return control_charts.build_ewma_chart(Dataset(spark, data_dir).production())


def spc_cusum_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cumulative sum (CUSUM) chart of each SKU's excess defect rate.

    Accumulates the excess over the mean plus half a sigma, and signals when the sum exceeds five sigma. The last
    day on which the sum was zero indicates when the shift began.
    """
    return control_charts.build_cusum_chart(Dataset(spark, data_dir).production())


def spc_robust_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median-based control limits and check the latest rate against them.

    These are robust to a single data entry error, which can inflate a mean-based limit so that it never alerts again.
    """
    return control_limits.compute_robust_limits(Dataset(spark, data_dir).production())


def spc_trimmed_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each SKU's control limits after iteratively removing out-of-limit days.

    The remaining days represent the in-control process and serve as the baseline for later days.
    """
    return control_limits.compute_trimmed_limits(Dataset(spark, data_dir).production())


def breach_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive out-of-limit days into incidents, with their length, defective units and recovery date.

    Returns one row per incident. ``recovered_on`` is null for ongoing incidents.
    """
    return incidents.find_breach_episodes(Dataset(spark, data_dir).production())


def common_cause_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank days within each category by the share of SKUs above their control limit.

    Returns one row per category and day. Top-ranked days suggest a shared cause, such as an oven, shift or
    ingredient, rather than a single recipe.
    """
    return incidents.rank_common_cause_days(Dataset(spark, data_dir).production())


def defect_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily defect rate quantiles per category and month."""
    return quantiles.compute_defect_rate_quantiles(
        Dataset(spark, data_dir).production()
    )
