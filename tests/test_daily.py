"""Tests for the monitor and report jobs, and the daily job that runs them after ingestion."""

import pytest

from ovenlog.jobs import corrections, daily, monitor, reporting
from ovenlog.operators.control_limits import LimitRule, check_breaches
from ovenlog.sources.outbox import Outbox
from tests.plant import PlannedCrash, PlantHarness
from tests.support import (
    DELIVERY_HEADER,
    PRODUCTION_HEADER,
    assert_close,
    to_csv_lines,
    day,
    make_production_history,
    create_production_df,
    collect_sorted_tuples,
)

BREACH_ROWS = make_production_history("SKU_Rye", [2] * 10 + [50])


@pytest.fixture
def outbox(spark, tmp_path):
    return Outbox(spark, str(tmp_path / "outbox"))


def write_production_file(plant, rows, name="production.csv"):
    plant.drop(name, [PRODUCTION_HEADER, *to_csv_lines(rows)])


def run_daily_job(plant):
    daily.run_daily_operations(plant.folder, plant.warehouse)


def test_alert_is_published_once_with_chart(spark, outbox):
    for _ in range(2):
        monitor.run_monitor(
            create_production_df(
                spark, BREACH_ROWS + make_production_history("SKU_Roll", [2] * 11)
            ),
            outbox,
        )
    assert collect_sorted_tuples(outbox.alerts.read(), "subject", "chart_name") == [
        ("URGENT: SPC Control Limit Breached - SKU_Rye", "SPC_SKU_Rye_2025-10-16.png")
    ]
    assert collect_sorted_tuples(
        outbox.alert_charts.read(),
        "sku",
        "alert_date",
        "point_no",
        "mean_label",
        "ucl_label",
    ) == [
        ("SKU_Rye", day(10), point_no, "Mean (6.36%)", "UCL (3-Sigma: 49.78%)")
        for point_no in range(1, 12)
    ]


def test_report_overwrites_only_its_date_and_empty_input_is_noop(spark, outbox):
    for rates in ([1], [1, 2], [1, 5], []):
        reporting.publish_daily_report(
            create_production_df(spark, make_production_history("SKU_Rye", rates)),
            outbox,
        )
    assert collect_sorted_tuples(
        outbox.reports.read(), "report_date", "total_good"
    ) == [(day(0), 990), (day(1), 950)]


def test_backfill_overwrites_only_input_dates(spark, outbox):
    for rows in (
        make_production_history("SKU_Rye", [1, 2]),
        make_production_history("SKU_Roll", [3, 4], start=1),
    ):
        reporting.backfill_reports(create_production_df(spark, rows), outbox)
    assert collect_sorted_tuples(
        outbox.report_history.read(), "report_date", "worst_skus"
    ) == [
        (day(0), ["SKU_Rye"]),
        (day(1), ["SKU_Roll"]),
        (day(2), ["SKU_Roll"]),
    ]


def test_run_with_crash_at_every_commit_matches_clean_run(spark, tmp_path, crashes):
    baseline_plant = PlantHarness(spark, tmp_path / "steady")
    crashing_plant = PlantHarness(spark, tmp_path / "unlucky")
    for plant in (baseline_plant, crashing_plant):
        write_production_file(plant, BREACH_ROWS + BREACH_ROWS[:1])
        # The subtotal is a synthetic malformed line that should be quarantined.
        plant.drop(
            "delivery.csv",
            [DELIVERY_HEADER, "2025-10-06,SKU_Rye,Store_9,4", "Subtotal,4"],
        )
    run_daily_job(baseline_plant)
    crashes.survive(lambda: run_daily_job(crashing_plant))
    assert crashes.count >= 10
    assert crashing_plant.everything() == baseline_plant.everything()
    assert all(baseline_plant.everything()[1:])


def test_failed_stage_blocks_downstream_and_alert_is_recovered_despite_newer_files(
    plant, monkeypatch
):
    def fail(*_):
        raise PlannedCrash

    write_production_file(plant, BREACH_ROWS)
    with monkeypatch.context() as patch, pytest.raises(PlannedCrash):
        patch.setattr(daily, "stage_warehouse_alerts", fail)
        run_daily_job(plant)
    assert plant.warehouse.outbox.reports.read().isEmpty()

    write_production_file(plant, make_production_history("SKU_Rye", [2], start=11))
    run_daily_job(plant)
    assert collect_sorted_tuples(
        plant.warehouse.outbox.alerts.read(), "alert_date"
    ) == [(day(10),)]
    assert collect_sorted_tuples(
        plant.warehouse.outbox.reports.read(), "report_date"
    ) == [(day(10),), (day(11),)]


def test_archive_failure_defers_staged_alerts_to_next_run(plant, monkeypatch):
    def fail(*_):
        raise PlannedCrash

    outbox = plant.warehouse.outbox
    write_production_file(plant, BREACH_ROWS)
    with monkeypatch.context() as patch, pytest.raises(PlannedCrash):
        patch.setattr(daily, "archive_loaded_files", fail)
        run_daily_job(plant)
    assert all(
        table.read().isEmpty()
        for table in (outbox.alerts, outbox.alert_charts, outbox.reports)
    )

    run_daily_job(plant)
    assert collect_sorted_tuples(outbox.alerts.read(), "alert_date") == [(day(10),)]
    assert outbox.alert_charts.read().count() == len(BREACH_ROWS)


def test_limits_table_reflects_new_rows_and_corrections(plant):
    def assert_limits_up_to_date():
        columns = ("sku", "n_points", "ucl", "latest_defect", "is_breached")
        expected = collect_sorted_tuples(
            check_breaches(plant.warehouse.production.read()), *columns
        )
        for _ in range(2):
            assert_close(
                collect_sorted_tuples(
                    monitor.refresh_limits(plant.warehouse), *columns
                ),
                expected,
            )

    for rows in (
        BREACH_ROWS,
        make_production_history("SKU_Rye", [3], start=-400)
        + make_production_history("SKU_Roll", [1]),
    ):
        write_production_file(plant, rows)
        plant.ingest()
        assert_limits_up_to_date()
    write_production_file(plant, make_production_history("SKU_Rye", [2.5], start=10))
    corrections.apply_corrections(plant.folder, plant.warehouse)
    assert_limits_up_to_date()


def test_rule_change_updates_limits_and_alerts_without_new_rows(plant):
    write_production_file(plant, make_production_history("SKU_Rye", [1, 3] * 5 + [4]))
    for rule, n_breached in ((LimitRule(), 0), (LimitRule(sigmas=1), 1)):
        daily.run_daily_operations(plant.folder, plant.warehouse, rule=rule)
        assert plant.warehouse.limits.read().filter("is_breached").count() == n_breached
        assert plant.warehouse.outbox.alerts.read().count() == n_breached


def test_int64_boundary_quantities_do_not_block_later_runs(plant):
    lots = {"SKU_Rye": (2**63 - 1, 0), "SKU_Tart": (100, 0), "SKU_Roll": (5, -(2**63))}
    write_production_file(
        plant, [(day(0), sku, "Bread", *lot) for sku, lot in lots.items()]
    )
    run_daily_job(plant)
    write_production_file(plant, make_production_history("SKU_Rye", [2], start=1))
    run_daily_job(plant)
    reports = collect_sorted_tuples(
        plant.warehouse.outbox.reports.read().filter("sku = 'SKU_Rye'"),
        "total_good",
        "yield_pct",
    )
    assert_close(reports, [(980, 98.0), (None, 200.0)])
