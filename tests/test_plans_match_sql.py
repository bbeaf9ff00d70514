"""Check that every plan expressible in SQL returns the same columns, types and rows as its DuckDB reference query."""

import pytest

from ovenlog.plans import (
    dashboard,
    dashboard_sql,
    deliveries,
    deliveries_sql,
    examples,
    loads,
    loads_sql,
    models,
    models_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
    streams,
    streams_sql,
    uploads,
    uploads_sql,
)
from tests.support import assert_same_table, run_sql

SQL_BY_QUERY = {
    loads.ingest_drop_folder: loads_sql.LEDGER,
    loads.load_production: loads_sql.LOADED_PRODUCTION,
    loads.load_deliveries: loads_sql.APPENDED_DELIVERIES,
    loads.apply_corrections: loads_sql.CORRECTED_PRODUCTION,
    loads.withdraw_uploads: loads_sql.WITHDRAWN_ROWS,
    loads.validate_rows: loads_sql.QUARANTINED_LINES,
    loads.ensure_tables: loads_sql.STORED_ROW_COUNTS,
    loads.import_history: loads_sql.MONTHLY_CONTROL_TOTALS,
    loads.export_csv: loads_sql.EXPORTED_ROWS,
    loads.daily_operations: loads_sql.SKU_STANDINGS,
    loads.daily_operations_restart: loads_sql.ROWS_AFTER_RESTART,
    uploads.route_drop_files: uploads_sql.ROUTING_FLAGS,
    uploads.scan_production_csv: uploads_sql.RAW_PRODUCTION_FIELDS,
    uploads.scan_delivery_csv: uploads_sql.RAW_DELIVERY_FIELDS,
    uploads.normalize_dates: uploads_sql.PARSED_DATES,
    uploads.truncate_to_day: uploads_sql.DATES_WITH_TIMES,
    uploads.new_production_keys: uploads_sql.NEW_PRODUCTION_ROWS,
    uploads.assign_row_ids: uploads_sql.CONSECUTIVE_IDS,
    uploads.ingest_ledger: loads_sql.LEDGER,
    uploads.ignored_corrections: uploads_sql.IGNORED_CORRECTIONS,
    uploads.repeated_uploads: uploads_sql.DUPLICATE_UPLOADS,
    uploads.upload_lateness: uploads_sql.UPLOAD_LATENESS,
    uploads.day_first_files: uploads_sql.DAY_FIRST_FILES,
    dashboard.dashboard_refresh: dashboard_sql.DASHBOARD_VIEWS,
    dashboard.scan_production: dashboard_sql.ANNOTATED_LOG,
    dashboard.good_units: dashboard_sql.GOOD_UNITS,
    dashboard.row_defect_rate: dashboard_sql.ROW_RATES,
    dashboard.chronological_order: dashboard_sql.CHRONOLOGICAL_ORDER,
    dashboard.sku_history: dashboard_sql.BUSIEST_SKU_HISTORY,
    dashboard.distinct_skus: dashboard_sql.DISTINCT_SKUS,
    dashboard.clean_sku: dashboard_sql.SKU_NAMES,
    dashboard.date_bounds: dashboard_sql.DATE_BOUNDS,
    dashboard.date_labels: dashboard_sql.DATE_LABELS,
    dashboard.number_labels: dashboard_sql.NUMBER_LABELS,
    examples.example_sku_rows: dashboard_sql.ROWS_OF_SKUS,
    examples.example_day_rows: dashboard_sql.ROWS_ON_DAY,
    examples.example_period_rows: dashboard_sql.ROWS_IN_PERIOD,
    examples.example_rows_to_date: dashboard_sql.ROWS_UP_TO_DAY,
    dashboard.latest_day_rows: dashboard_sql.ROWS_ON_LATEST_DAY,
    dashboard.latest_day_yield: dashboard_sql.LATEST_DAY_YIELD,
    examples.example_day_yield: dashboard_sql.SELECTED_DAY_YIELD,
    dashboard.worst_skus: dashboard_sql.WORST_SKUS,
    examples.example_reject_table: dashboard_sql.REJECT_TABLE,
    examples.example_day_summary: dashboard_sql.DAILY_SKU_SUMMARY,
    examples.example_period_summary: dashboard_sql.PERIOD_SKU_SUMMARY,
    examples.example_cumulative_summary: dashboard_sql.CUMULATIVE_SKU_SUMMARY,
    dashboard.volume_ranking: dashboard_sql.VOLUME_RANKING,
    dashboard.defect_rate_ranking: dashboard_sql.DEFECT_RATE_RANKING,
    dashboard.defective_units_ranking: dashboard_sql.DEFECTIVE_UNITS_RANKING,
    reports.daily_report_outbox: reports_sql.DAILY_REPORT,
    reports.report_backfill: reports_sql.REPORT_HISTORY,
    reports.weekly_sku_trend: reports_sql.WEEKLY_SKU_TREND,
    reports.category_rollup: reports_sql.CATEGORY_ROLLUP,
    reports.running_totals: reports_sql.RUNNING_TOTALS,
    reports.defect_pareto: reports_sql.DEFECT_PARETO,
    reports.plan_attainment: reports_sql.PLAN_ATTAINMENT,
    reports.working_calendar: reports_sql.CALENDAR_COVERAGE,
    reports.production_grid: reports_sql.PRODUCTION_GRID,
    reports.production_gaps: reports_sql.PRODUCTION_GAPS,
    reports.catalog_mismatches: reports_sql.CATALOG_MISMATCHES,
    reports.implausible_quantities: reports_sql.IMPLAUSIBLE_QUANTITIES,
    quality.spc_breach_check: quality_sql.BREACH_STATUS,
    quality.spc_eligibility: quality_sql.ELIGIBILITY,
    quality.spc_control_limits: quality_sql.CONTROL_LIMITS,
    quality.latest_per_sku: quality_sql.LATEST_PER_SKU,
    quality.spc_alert_outbox: quality_sql.ALERTS,
    quality.spc_incremental_limits: quality_sql.LIMIT_SHIFTS,
    quality.spc_alert_replay: quality_sql.REPLAYED_ALERTS,
    quality.spc_backtest: quality_sql.BACKTESTED_ALERTS,
    quality.spc_chart_series: quality_sql.CHART_SERIES,
    quality.spc_rolling_limits: quality_sql.ROLLING_LIMITS,
    quality.spc_p_chart: quality_sql.P_CHART,
    quality.spc_run_rules: quality_sql.RUN_RULE_FLAGS,
    quality.spc_ewma_chart: quality_sql.EWMA_CHART,
    quality.spc_cusum_chart: quality_sql.CUSUM_CHART,
    quality.spc_robust_limits: quality_sql.ROBUST_LIMITS,
    quality.spc_trimmed_limits: quality_sql.TRIMMED_LIMITS,
    quality.breach_episodes: quality_sql.BREACH_EPISODES,
    quality.common_cause_days: quality_sql.COMMON_CAUSE_DAYS,
    deliveries.allocate_to_stores: deliveries_sql.STORE_ALLOCATIONS,
    deliveries.reconcile_deliveries: deliveries_sql.RECONCILIATION,
    deliveries.duplicate_deliveries: deliveries_sql.DUPLICATE_DELIVERIES,
    deliveries.stock_balance: deliveries_sql.STOCK_BALANCE,
    deliveries.fifo_stock_age: deliveries_sql.FIFO_MATCHES,
    deliveries.delivery_lot_trace: deliveries_sql.LOT_TRACE,
    deliveries.breach_store_exposure: deliveries_sql.RECALL_LIST,
    deliveries.store_scorecard: deliveries_sql.STORE_SCORECARD,
    models.defect_trend: models_sql.DEFECT_TREND,
    models.short_history_rate_estimate: models_sql.SHORT_HISTORY_RATES,
    streams.stream_drop_folder: streams_sql.LANDED_FILES,
    streams.stream_idempotent_load: uploads_sql.NEW_PRODUCTION_ROWS,
    streams.stream_load_deliveries: streams_sql.DELIVERIES_PER_DAY_AND_STORE,
    streams.stream_run_log: streams_sql.RUN_LOG,
    streams.stream_archive_sources: streams_sql.ENTRIES_AFTER_ARCHIVING,
    streams.stream_spc_limits: streams_sql.CURRENT_LIMITS,
    streams.stream_daily_yield: streams_sql.DAILY_YIELD,
    streams.stream_period_summary: streams_sql.CURRENT_PERIOD,
    streams.stream_reconcile_deliveries: streams_sql.OVERDELIVERIES,
}


@pytest.mark.parametrize("plan", SQL_BY_QUERY, ids=lambda plan: plan.__name__)
def test_plan_matches_reference_sql(spark, any_dataset, plan):
    assert_same_table(
        plan(spark, any_dataset).toArrow(), run_sql(SQL_BY_QUERY[plan], any_dataset)
    )
