"""Small synthetic test cases with expected results calculated by hand, independently of the SQL statements."""

from datetime import date, timedelta
from math import sqrt

import pytest

from ovenlog.plans import deliveries, models, quality, reports, streams, uploads
from tests.support import (
    ARRIVAL,
    assert_close,
    make_capture_tables,
    to_csv_lines,
    day,
    make_production_history,
    add_row_ids,
    collect_sorted_tuples,
    write_dataset,
)

# Ten rates of 2 and one of 13 have a mean of 3 and a variance of 11, so 13 is just above the upper control limit.
SPIKE = [2] * 10 + [13]
SPIKE_LIMIT = 3 + 3 * sqrt(11)
OCTOBER = date(2025, 10, 1)
NOVEMBER = date(2025, 11, 1)


@pytest.fixture
def run(spark, tmp_path):
    def run_plan(plan, production_rows=(), delivery_rows=(), files=(), **tables):
        """Run ``plan`` and return sorted rows. ``files`` are (name, data lines) pairs arriving a minute apart, with IDs from 1."""
        capture_tables = make_capture_tables(
            (
                file_id,
                name,
                ARRIVAL + timedelta(minutes=file_id),
                lines and ["header", *lines],
            )
            for file_id, (name, lines) in enumerate(files, 1)
        )
        fact_tables = {
            "production_metrics": add_row_ids(production_rows),
            "store_deliveries": add_row_ids(delivery_rows),
        }
        return collect_sorted_tuples(
            plan(
                spark,
                write_dataset(tmp_path, **fact_tables, **capture_tables, **tables),
            )
        )

    return run_plan


def test_run_rules_use_partial_window_at_series_start(run):
    # The mean is 2 and sigma is just above 1, so no point is a full sigma above the mean.
    flags = run(
        quality.spc_run_rules,
        make_production_history("A", [3] * 7 + [1] * 15 + [3] * 8),
    )
    assert flags == [
        ("A", day(offset), 3.0, False, False, False, True) for offset in [*range(7), 29]
    ]


def test_count_based_run_rules_require_minimum_point_count(run):
    # The mean is 1 and sigma is 3.04, so each 10 is between two and three sigmas above the mean.
    assert [
        row[3:]
        for row in run(
            quality.spc_run_rules, make_production_history("A", [10] * 4 + [0] * 36)
        )
    ] == [
        (False, False, False, True),
        (False, True, False, True),
        (False, True, False, True),
        (False, True, True, True),
    ]


def test_cusum_accumulates_deviations_above_half_sigma(run):
    sigma = sqrt(24 / 23)
    chart = run(
        quality.spc_cusum_chart,
        make_production_history("A", [1] * 12 + [None] + [3] * 12),
    )
    expected_after_shift = [(n * (1 - sigma / 2), n > 10) for n in range(1, 13)]
    assert_close([row[3:] for row in chart], [(0.0, False)] * 12 + expected_after_shift)


def test_rolling_limits_use_four_week_window_excluding_current_day(run):
    chart = run(
        quality.spc_rolling_limits,
        make_production_history("A", SPIKE)
        + make_production_history("A", [50], start=30),
    )
    assert [row[3:] for row in chart[-3:]] == [
        (9, None, False),
        (10, 2.0, True),
        (9, None, False),
    ]


def test_p_chart_limits_depend_on_lot_size(run):
    lots = [(100, 20), (100, 0), (900, 90), (10, 1), (5, 6), *[(100, 10)] * 6]
    chart = run(
        quality.spc_p_chart,
        [(day(offset), "A", "Bread", *lot) for offset, lot in enumerate(lots)],
    )
    assert len(chart) == 10
    assert_close(
        [row[4:] for row in chart[:4]],
        [
            (1.0, 19.0, "high"),
            (1.0, 19.0, "low"),
            (7.0, 13.0, "within"),
            (0.0, 10 + 90 / sqrt(10), "within"),
        ],
    )


def test_robust_limits_ignore_outlier_magnitude(run):
    limits = run(
        quality.spc_robust_limits,
        make_production_history("A", [1, 2, 3, 4, 5, 6, 7, 8, 9, 90]),
    )
    assert_close(limits, [("A", 5.5, 2.5, 16.6195, 90.0, True)])


def test_alert_replay_attributes_alert_to_triggering_late_file(run):
    files = [
        ("production.csv", to_csv_lines(make_production_history("A", [rate], start)))
        for rate, start in ((13, 10), (2, 9), (2, -1))
    ]
    alerts = run(
        quality.spc_alert_replay, make_production_history("A", [2] * 9), files=files
    )
    assert_close(alerts, [("A", day(10), 2, 11, 13.0, SPIKE_LIMIT)])


def test_incremental_limits_include_new_and_late_rows(run):
    incoming_rows = (
        make_production_history("A", [77, 13], start=9)
        + make_production_history("A", [None], start=-1)
        + make_production_history("B", [1])
    )
    limit_changes = run(
        quality.spc_incremental_limits,
        make_production_history("A", [2] * 10),
        files=[("production.csv", to_csv_lines(incoming_rows))],
    )
    assert_close(
        limit_changes,
        [
            ("A", 2, 1, 2.0, SPIKE_LIMIT, False, True),
            ("B", 1, 0, None, None, False, False),
        ],
    )


def test_streaming_limits_check_latest_date_regardless_of_row_order(run):
    limits = run(
        streams.stream_spc_limits,
        make_production_history("A", SPIKE)[::-1]
        + make_production_history("B", [None]),
    )
    assert_close(
        limits,
        [
            ("A", 11, 3.0, SPIKE_LIMIT, day(10), 13.0, True),
            ("B", 1, None, None, day(0), None, False),
        ],
    )


def test_common_cause_day_ranks_first(run):
    production_rows = (
        make_production_history("A", SPIKE)
        + make_production_history("B", SPIKE[::-1])
        + make_production_history("C", SPIKE)
        + make_production_history("D", [2] * 11)
    )
    days = run(
        quality.common_cause_days,
        production_rows + make_production_history("too new", [90]),
    )
    assert [row[2:] for row in (days[0], days[1], days[10])] == [
        (4, 1, 25.0, 2),
        (4, 0, 0.0, 3),
        (4, 2, 50.0, 1),
    ]


def test_weekly_trend_compares_only_consecutive_weeks(run):
    production_rows = (
        make_production_history("A", [1, 3, 5], start=5)
        + make_production_history("B", [4])
        + make_production_history("B", [None], start=14)
    )
    assert run(reports.weekly_sku_trend, production_rows) == [
        ("A", day(0), 2, 2000, 40, 2.0, 2, None, None),
        ("A", day(7), 1, 1000, 50, 5.0, 1, 2.0, 2),
        ("B", day(0), 1, 1000, 40, 4.0, 1, None, None),
        ("B", day(14), 1, 0, 0, None, 1, None, None),
    ]


def test_category_rollup_counts_distinct_skus_per_group(run):
    production_rows = make_production_history(
        "A", [1, 3], start=25
    ) + make_production_history("B", [None], category="Cake")
    assert run(reports.category_rollup, production_rows) == [
        ("category", "Bread", None, 1, 2000, 40, 2.0, 98.0),
        ("category", "Cake", None, 1, 0, 0, None, 0.0),
        ("category_month", "Bread", OCTOBER, 1, 1000, 10, 1.0, 99.0),
        ("category_month", "Bread", NOVEMBER, 1, 1000, 30, 3.0, 97.0),
        ("category_month", "Cake", OCTOBER, 1, 0, 0, None, 0.0),
        ("month", None, OCTOBER, 2, 1000, 10, 1.0, 99.0),
        ("month", None, NOVEMBER, 1, 1000, 30, 3.0, 97.0),
        ("total", None, None, 2, 2000, 40, 2.0, 98.0),
    ]


def test_running_totals_accumulate_in_date_order(run):
    production_rows = [
        (day(9), "A", "Bread", 200, 1),
        (day(0), "A", "Bread", 100, 4),
        (day(1), "A", "Bread", -100, 0),
    ]
    assert [row[2:] for row in run(reports.running_totals, production_rows)] == [
        (100, 4, 4.0),
        (0, 4, None),
        (200, 5, 2.5),
    ]


def test_day_is_off_plan_only_when_deviation_exceeds_fifteen_percent(run):
    production_rows = [
        (day(offset), "A", "Bread", qty_produced, 1)
        for offset, qty_produced in enumerate([84, 85, 115, 116, 0])
    ]
    products = [("A", "Bread", 100, 0.25), ("B", None, None, None)]
    assert run(
        reports.plan_attainment,
        production_rows
        + make_production_history("B", [1])
        + make_production_history("C", [1]),
        products=products,
    ) == [
        ("A", OCTOBER, 5, 400, 5, 500, 80.0, 3, 100.0),
        ("B", OCTOBER, 1, 1000, 10, None, None, None, None),
    ]


def test_all_catalog_mismatch_types_are_detected(run):
    production_rows = (
        make_production_history("A", [1])
        + make_production_history("A", [1, 1], 1, "bread")
        + make_production_history("a", [1])
        + make_production_history("B", [1])
    )
    dimension_tables = {
        "products": [
            ("A", "Bread", 1, 0.1),
            ("B", None, 1, 0.1),
            ("C", "Cake", 1, 0.1),
        ],
        "stores": [("S", 1)],
    }
    assert run(
        reports.catalog_mismatches,
        production_rows,
        [(day(3), "A ", "s", 1)] * 2,
        **dimension_tables,
    ) == [
        ("never_produced", "C", 0, None, None),
        ("never_served", "S", 0, None, None),
        ("unlisted_sku_delivered", "A ", 2, day(3), day(3)),
        ("unlisted_sku_produced", "a", 1, day(0), day(0)),
        ("unlisted_store", "s", 2, day(3), day(3)),
        ("wrong_category", "A", 2, day(1), day(2)),
    ]


def test_implausible_quantities_report_first_matching_issue(run):
    production_rows = [
        (day(n), "A", "Bread", *lot)
        for n, lot in enumerate([(-1, 5), (0, 1), (0, 0), (5, 5), (5, -1)])
    ]
    issues = run(
        reports.implausible_quantities,
        production_rows,
        [(day(0), "A", "S", units) for units in (1, 0, -1)],
    )
    assert [(row[1], row[4]) for row in issues] == [
        (1, "negative"),
        (2, "defective_above_produced"),
        (3, "zero"),
        (5, "negative"),
        (2, "zero"),
        (3, "negative"),
    ]


def test_duplicate_delivery_excess_excludes_first_occurrence(run):
    delivery_rows = [(day(0), "A", "S", units) for units in (4, -2, 4, 5, -2, 4)]
    assert [
        row[3:]
        for row in run(deliveries.duplicate_deliveries, delivery_rows=delivery_rows)
    ] == [(-2, 2, 2, 5, -2), (4, 3, 1, 6, 8)]


def test_store_scorecard_includes_inactive_and_unlisted_stores(run):
    delivery_rows = [
        (day(0), "B", "S", 30),
        (day(0), "A", "S", 40),
        (day(1), "A", "S", -10),
        (day(1), "A", "s", 20),
    ]
    assert run(
        deliveries.store_scorecard,
        delivery_rows=delivery_rows,
        stores=[("S", 1), ("T", 2)],
    ) == [
        ("S", True, 3, 2, 2, 60, 75.0, "A"),
        ("T", True, 0, 0, 0, 0, 0.0, None),
        ("s", False, 1, 1, 1, 20, 25.0, "A"),
    ]


def test_defect_trend_counts_date_gaps_as_elapsed_time(run):
    rising_history = make_production_history(
        "A", [1, 1.5, 2, 2.5, 3]
    ) + make_production_history("A", [11, 11.5, 12, 12.5, 13, None], start=20)
    trends = run(
        models.defect_trend,
        rising_history
        + make_production_history("B", [0.1] * 10)
        + make_production_history("C", [1] * 9),
    )
    assert_close(trends, [("A", 10, 0.5, 13.0, 1.0), ("B", 10, 0.0, 0.1, None)])


def test_short_history_estimate_shrinks_toward_peer_mean(run):
    # The between-SKU variance is 2 and the within-SKU variance is 10/9, so one observation has weight 2 / (2 + 10/9).
    production_rows = (
        make_production_history("A", [1, 3] * 5)
        + make_production_history("B", [3, 5] * 5)
        + make_production_history("C", [17])
        + make_production_history("D", [1], 0, "Cake")
    )
    assert_close(
        run(models.short_history_rate_estimate, production_rows),
        [
            ("C", "Bread", 1, 17.0, 3.0, 9 / 14, 12.0),
            ("D", "Cake", 1, 1.0, None, None, None),
        ],
    )


def test_upload_lateness_counts_valid_rows_by_delay(run):
    lines = ["2025-12-01,A,S,1", "2025-12-10,A,S,1", "2025-01-01,A,S,x"]
    files = [("delivery.csv", lines), ("Delivery.csv", ["12/13/25,A,S,1"])]
    assert run(uploads.upload_lateness, files=files) == [
        ("delivery", ARRIVAL.date(), 2, 3, 1, 1, 2.0, 9)
    ]


def test_day_first_file_is_detected_from_single_out_of_range_month(run):
    raw_dates = [
        "13/9/2025 8:00",
        "9/13/2025",
        "5/9/2025",
        "5/9/2025",
        "9/9/2025",
        "2025-05-09",
        "5/9/25",
    ]
    files = [
        ("delivery.csv", [f"{raw_date},A,S,1" for raw_date in file_dates])
        for file_dates in (raw_dates, raw_dates[1:])
    ]
    assert run(uploads.day_first_files, files=files) == [(1, 1, 1, 2)]


def test_ignored_corrections_include_only_rows_with_changed_values(run):
    lines = [
        "2025-10-06,A,Bread,1000.0,10",
        "10/6/25,A,Bread,1000,11",
        "2025-10-06,B,Bun,5,0",
        "2025-10-06,B,bun,5,0",
    ]
    assert run(
        uploads.ignored_corrections,
        make_production_history("A", [1]),
        files=[("production.csv", lines)],
    ) == [
        (1, 3, day(0), "A", "Bread", 1000, 11, "Bread", 1000, 10, None),
        (1, 5, day(0), "B", "bun", 5, 0, "Bun", 5, 0, 1),
    ]


ENTRIES = [
    ("delivery.csv", ["a", " ", None]),
    ("notes.CSV", ["a"]),
    ("old/delivery.csv", ["a"]),
    ("delivery.csv", []),
]


def test_all_top_level_csv_files_are_ingested(run):
    assert run(streams.stream_drop_folder, files=ENTRIES) == [
        (1, "delivery.csv", 4, 1),
        (2, "notes.CSV", 2, 1),
    ]


def test_only_routed_files_are_archived_including_trailing_empty_file(run):
    assert run(streams.stream_archive_sources, files=ENTRIES) == [
        (1, "archive", "delivery_20251210_183100.csv", 4),
        (2, "drop", "notes.CSV", 2),
        (3, "drop", "old/delivery.csv", 2),
        (4, "archive", "delivery_20251210_183400.csv", 0),
    ]
