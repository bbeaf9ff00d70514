from datetime import date

import pytest

from ovenlog.operators import coverage, reports, selection, summaries
from ovenlog.schemas import PRODUCT_SCHEMA
from tests.support import (
    assert_close,
    day,
    create_df,
    make_production_history,
    create_production_df,
    collect_sorted_tuples,
)


def march_date(day_of_month):
    return date(2024, 3, day_of_month)


@pytest.fixture
def production(spark):
    rows = [
        (march_date(2), "SKU_Rye", "Loaf", 1000, 10),
        (march_date(3), "SKU_Rye", "Loaf", 200, 20),
        (march_date(3), "SKU_Tart", "Cake", 100, 5),
        (march_date(9), "SKU_Rye", "Loaf", 800, 8),
        (march_date(9), "SKU_Roll", "Bun", 3000, 30),
        (march_date(10), "SKU_Rye", "Loaf", 1000, 20),
        (march_date(10), "SKU_Tart", "Cake", 300, 30),
    ]
    return create_production_df(spark, rows)


def test_yield_headline_summarizes_latest_day(production):
    headline_df = summaries.build_yield_headline(selection.filter_by_day(production))
    assert_close(
        collect_sorted_tuples(headline_df),
        [(march_date(10), 1300, 50, 1250, 96.153846, "1.2k", "96.2%")],
        tolerance=1e-6,
    )


def test_daily_report_ranks_latest_day_worst_first(production):
    report_df = reports.build_daily_report(production)
    assert collect_sorted_tuples(
        report_df,
        "worst_rank",
        "sku_name",
        "produced_label",
        "rate_label",
        "good_label",
    ) == [
        (1, "Tart", "300", "10.0%", "1,250"),
        (2, "Rye", "1,000", "2.0%", "1,250"),
    ]


def test_default_period_spans_eight_days_with_volume_weighted_rates(production):
    period_df = summaries.build_dashboard_views(production).filter(
        "view_name = 'period'"
    )
    assert_close(
        collect_sorted_tuples(
            period_df,
            "sku",
            "first_date",
            "qty_produced",
            "defect_rate",
            "volume_rank",
            "rate_rank",
        ),
        [
            ("SKU_Roll", march_date(3), 3000, 1.0, 3, 1),
            ("SKU_Rye", march_date(3), 2000, 2.4, 2, 2),
            ("SKU_Tart", march_date(3), 400, 8.75, 1, 3),
        ],
    )


def test_default_period_start_is_clamped_to_earliest_date(production):
    assert collect_sorted_tuples(
        selection.get_date_bounds(
            selection.filter_through_day(production, march_date(3))
        ),
        "default_start",
    ) == [(march_date(2),)]


def test_cumulative_view_ends_on_selected_day_and_start_only_period_is_one_day(
    production,
):
    views_df = summaries.build_dashboard_views(
        production,
        day=march_date(9),
        period=(march_date(10),),
        skus=["SKU_Rye", "sku_tart"],
    )
    assert collect_sorted_tuples(
        views_df,
        "view_name",
        "sku",
        "first_date",
        "last_date",
        "qty_produced",
        "yield_pct",
    ) == [
        ("cumulative", "SKU_Rye", march_date(2), march_date(9), 2000, None),
        ("day", "SKU_Rye", march_date(9), march_date(9), 800, 99.0),
        ("period", "SKU_Rye", march_date(10), march_date(10), 1000, None),
    ]


def test_default_dates_are_resolved_before_sku_filter(production):
    totals_df = summaries.aggregate_view_totals(production, skus=["SKU_Roll"])
    assert collect_sorted_tuples(totals_df, "view_name", "last_date") == [
        ("cumulative", march_date(10)),
        ("period", march_date(10)),
    ]


def test_empty_selection_returns_no_rows(production):
    assert summaries.build_yield_headline(
        selection.filter_by_day(production, march_date(5))
    ).isEmpty()
    assert summaries.build_dashboard_views(production, skus=[]).isEmpty()


def test_sku_history_requires_exact_sku_match(production):
    assert collect_sorted_tuples(selection.get_sku_history(production, "SKU_Tart")) == [
        ("SKU_Tart", march_date(3), 5.0, 1),
        ("SKU_Tart", march_date(10), 10.0, 2),
    ]
    assert selection.get_sku_history(production, "sku_tart").isEmpty()


def test_pareto_vital_few_end_at_sku_reaching_threshold(spark):
    defects = {"SKU_A": 50, "SKU_B": 30, "SKU_C": 20, "SKU_D": 0}
    pareto_df = reports.compute_defect_pareto(
        create_production_df(
            spark, [(day(0), sku, "Bun", 99, n) for sku, n in defects.items()]
        )
    )
    assert collect_sorted_tuples(pareto_df, "sku", "cumulative_pct", "is_vital") == [
        ("SKU_A", 50.0, True),
        ("SKU_B", 80.0, True),
        ("SKU_C", 100.0, False),
    ]


@pytest.mark.parametrize("start", [0, 3, 6])
def test_working_day_numbering_skips_sundays_for_any_start_date(spark, start):
    expected = [
        day(offset) for offset in range(start, start + 7 * 13) if offset % 7 != 6
    ]
    assert collect_sorted_tuples(
        coverage.generate_working_days(spark, day(start), 13), "day_no", "work_date"
    ) == list(enumerate(expected, 1))


def test_production_grid_marks_zero_quantity_day_as_logged(spark):
    products_df = create_df(spark, PRODUCT_SCHEMA, [("SKU_Rye", None, None, None)])
    production_df = create_production_df(
        spark,
        [
            *make_production_history("SKU_Rye", [None, 1], start=5),
            *make_production_history("SKU_unlisted", [1]),
        ],
    )
    grid_df = coverage.build_production_grid(
        production_df, products_df, day(0), weeks=1
    )
    assert collect_sorted_tuples(grid_df, "work_date", "is_logged") == [
        (day(offset), offset == 5) for offset in range(6)
    ]


def test_production_gaps_exclude_sundays(spark):
    production_df = create_production_df(
        spark, [(day(offset), "SKU_Rye", "Bread", 1, 0) for offset in (5, 7, 11, 15)]
    )
    assert collect_sorted_tuples(coverage.find_production_gaps(production_df)) == [
        ("SKU_Rye", day(8), day(10), 3),
        ("SKU_Rye", day(12), day(14), 2),
    ]
