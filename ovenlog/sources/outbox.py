"""Alert and report tables for downstream consumers such as a mailer or dashboard."""

from pyspark.sql import SparkSession

from ovenlog.sources.tables import BatchTable, Journal, SnapshotTable, Table

ALERT_KEY = ["sku", "alert_date"]
ALERT_SCHEMA = "sku string, alert_date date, defect_rate double, ucl double, subject string, chart_name string"
ALERT_CHART_SCHEMA = (
    "sku string, alert_date date, production_date date, point_no bigint, defect_pct double, "
    "mean_defect double, ucl double, mean_label string, ucl_label string"
)
REPORT_SCHEMA = (
    "sku string, subject string, total_good bigint, yield_pct double, good_label string, yield_label string, "
    "sku_name string, qty_produced bigint, defect_rate double, produced_label string, rate_label string, "
    "worst_rank bigint, rate_rank bigint, volume_rank bigint, report_date date"
)
REPORT_HISTORY_SCHEMA = (
    "report_date date, n_skus bigint, total_produced bigint, total_defective bigint, total_good bigint, "
    "yield_pct double, worst_skus array<string>"
)


class Outbox:
    """The published tables in one folder.

    ``alerts`` is unique on SKU and date, and ``alert_charts`` holds the chart data for each alert.
    ``reports`` holds each day's current report and ``report_history`` one summary record per day.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.journal = Journal(spark, folder)
        self.alerts = BatchTable(spark, f"{folder}/alerts", ALERT_SCHEMA, self.journal)
        self.alert_charts = BatchTable(
            spark, f"{folder}/alert_charts", ALERT_CHART_SCHEMA, self.journal
        )
        self.reports = Table(spark, f"{folder}/reports", REPORT_SCHEMA, ["report_date"])
        self.report_history = SnapshotTable(
            spark, f"{folder}/report_history", REPORT_HISTORY_SCHEMA
        )
