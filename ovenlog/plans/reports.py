"""Management reports and audits of the stored logs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ovenlog.jobs import reporting
from ovenlog.operators import aliases, audits, coverage, reports
from ovenlog.plans.rehearsal import create_temp_outbox
from ovenlog.sources.dataset import Dataset

CALENDAR_START = date(2025, 6, 2)


def daily_report_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest day's report to a temporary outbox and return it.

    Returns one row per SKU produced that day, with the subject, totals, labels and ranks for the email and its
    two charts. No report is published if the production log is empty.
    """
    outbox = create_temp_outbox(spark)
    reporting.publish_daily_report(Dataset(spark, data_dir).production(), outbox)
    report_df = outbox.reports.read()
    return report_df.select("report_date", *report_df.drop("report_date").columns)


def report_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each stored day's metrics and ten worst SKUs to a temporary outbox and return them."""
    outbox = create_temp_outbox(spark)
    reporting.backfill_reports(Dataset(spark, data_dir).production(), outbox)
    return outbox.report_history.read()


def weekly_sku_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each SKU's weekly volume, defect rate and rank, with the previous week's rate and rank.

    Rank 1 is the week's highest defect rate. The previous values are null if the SKU was not produced in the
    immediately preceding week.
    """
    return reports.compute_weekly_sku_trend(Dataset(spark, data_dir).production())


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, defects and yield by category and month, with subtotals and a grand total."""
    return reports.build_category_rollup(Dataset(spark, data_dir).production())


def running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each SKU's cumulative volume, defects and defect rate as of each production date."""
    return reports.compute_running_totals(Dataset(spark, data_dir).production())


def defect_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank SKUs by defective units and flag the top ones that account for 80 percent of the total."""
    return reports.compute_defect_pareto(Dataset(spark, data_dir).production())


def plan_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's monthly volume and defects with its plan.

    The plan is per production day, so only logged days count. A day is off plan if its volume deviates by more
    than 15 percent in either direction.
    """
    data = Dataset(spark, data_dir)
    return reports.compute_plan_attainment(data.production(), data.products())


def working_calendar(
    spark: SparkSession, data_dir: str, start: date = CALENDAR_START, weeks: int = 29
) -> DataFrame:
    """Return the working days from ``start`` with each log's row count per day."""
    data = Dataset(spark, data_dir)
    return coverage.compute_calendar_coverage(
        coverage.generate_working_days(spark, start, weeks),
        data.production(),
        data.deliveries(),
    )


def production_grid(
    spark: SparkSession, data_dir: str, start: date = CALENDAR_START, weeks: int = 26
) -> DataFrame:
    """Return every combination of working day and product, flagging those present in the production log."""
    data = Dataset(spark, data_dir)
    return coverage.build_production_grid(
        data.production(), data.products(), start, weeks
    )


def production_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive working days missing from each SKU's log.

    A gap indicates a stoppage or a lost upload. Sundays and days outside a SKU's logged date range are excluded.
    """
    return coverage.find_production_gaps(Dataset(spark, data_dir).production())


def catalog_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the logs and the product and store catalogs.

    Loads accept any SKU, category and store, so this audit reports the unlisted, miscategorized and unused ones.
    """
    data = Dataset(spark, data_dir)
    return audits.find_catalog_mismatches(
        data.production(), data.deliveries(), data.products(), data.stores()
    )


def implausible_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored rows with negative or zero quantities, or with more units defective than produced."""
    data = Dataset(spark, data_dir)
    return audits.find_implausible_quantities(data.production(), data.deliveries())


def sku_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group SKU spellings from both logs that probably refer to the same product.

    A typo starts a new history that is too short for a control limit. Returns one row per spelling, with its
    group's most frequent spelling as ``main_sku``. Distinct SKUs that differ by one character are also grouped,
    so review the groups before merging.
    """
    data = Dataset(spark, data_dir)
    return aliases.group_sku_aliases(data.production(), data.deliveries())
