"""Publish the daily report and backfill its metrics for past days."""

from datetime import date

from pyspark.sql import DataFrame

from ovenlog.operators.reports import build_daily_report, report_history
from ovenlog.session import materialize
from ovenlog.sources.outbox import Outbox


def publish_daily_report(
    production: DataFrame, outbox: Outbox, report_date: date | None = None
) -> None:
    """Write or overwrite the report for ``report_date`` (default: latest). Write nothing if that date has no rows."""
    outbox.reports.replace_partitions(build_daily_report(production, report_date))


def backfill_reports(production: DataFrame, outbox: Outbox, n_worst: int = 10) -> None:
    """Upsert one report history record per day in ``production``, leaving other days unchanged."""
    daily_reports = materialize(report_history(production, n_worst))
    outbox.report_history.replace(
        outbox.report_history.upserted(daily_reports, ["report_date"])
    )
