import random
import statistics

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ovenlog.operators import control_charts, control_limits, incidents
from ovenlog.operators.control_limits import (
    LimitRule,
    check_breaches,
    merge_moments,
    compute_rate_moments,
)
from tests.support import (
    assert_close,
    day,
    make_production_history,
    create_production_df,
    collect_sorted_tuples,
)

# Each case holds defect rates in date order and the expected (n_points, mean, sigma, UCL, breach flag).
CASES = {
    "too short": ([2] * 8 + [50], (9, None, None, None, False)),
    "ten points cannot breach": (
        [2] * 9 + [50],
        (10, 6.8, 15.178933, 52.336798, False),
    ),
    "smallest breach": ([2] * 10 + [50], (11, 6.363636, 14.472545, 49.781270, True)),
    "old spike": ([50] + [2] * 10, (11, 6.363636, 14.472545, 49.781270, False)),
    "no lower limit": ([50] * 10 + [2], (11, 45.636364, 14.472545, 89.053997, False)),
    "no latest rate": (
        [2] * 10 + [50, None],
        (12, 6.363636, 14.472545, 49.781270, False),
    ),
    "an idle day counts as a point": (
        [None] + [2] * 8 + [50],
        (10, 7.333333, 16.0, 55.333333, False),
    ),
    "one rate": ([None] * 9 + [4], (10, 4.0, None, None, False)),
    "flat": ([0.1] * 10, (10, 0.1, 0.0, 0.1, False)),
}


def test_limits_and_breaches_of_known_histories(spark):
    production = create_production_df(
        spark,
        [
            row
            for sku, (rates, _) in CASES.items()
            for row in make_production_history(sku, rates)
        ],
    )
    actual = collect_sorted_tuples(
        check_breaches(production),
        "sku",
        "n_points",
        "mean_defect",
        "sigma",
        "ucl",
        "is_breached",
    )
    assert_close(
        actual,
        sorted((sku, *expected) for sku, (_, expected) in CASES.items()),
        tolerance=1e-6,
    )


def test_stricter_limit_rule_detects_breach(spark):
    production = create_production_df(
        spark, make_production_history("SKU_Rye", [2, 2, 2, 2, 9])
    )
    assert collect_sorted_tuples(
        check_breaches(production, LimitRule(sigmas=1.5, min_points=5)), "is_breached"
    ) == [(True,)]


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_constant_rate_equals_ucl_without_breaching(spark, as_on_a_cluster, partitions):
    rows = [
        row
        for tenths in range(500)
        for row in make_production_history(f"SKU_{tenths}", [tenths / 10] * 78)
    ]
    status = check_breaches(create_production_df(spark, rows).repartition(partitions))
    assert (
        status.filter("sigma = 0 AND ucl = latest_defect AND NOT is_breached").count()
        == 500
    )


def test_constant_rate_triggers_no_control_chart_signals(spark):
    production = create_production_df(
        spark,
        [
            row
            for n in range(200)
            for row in make_production_history(f"SKU_{n}", [n / 10] * 45)
        ],
    )
    assert incidents.backtest_alerts(production).isEmpty()
    assert incidents.find_breach_episodes(production).isEmpty()
    assert control_charts.apply_run_rules(production).isEmpty()
    assert (
        control_charts.compute_rolling_limits(production)
        .filter("is_breached")
        .isEmpty()
    )
    assert control_charts.build_ewma_chart(production).filter("is_signal").isEmpty()
    assert (
        control_charts.build_cusum_chart(production)
        .filter("is_signal OR cusum <> 0")
        .isEmpty()
    )
    assert (
        control_limits.compute_trimmed_limits(production)
        .filter("n_removed > 0 OR sigma <> 0")
        .isEmpty()
    )


@given(
    st.lists(
        st.lists(st.sampled_from([None, 0.1, 0.1, 2, 99.9]), min_size=1, max_size=25),
        min_size=10,
        max_size=20,
    ),
    st.randoms(use_true_random=True),
)
def test_merged_moments_match_single_pass_for_any_split(spark, histories, rng):
    rows = [
        row
        for i, rates in enumerate(histories)
        for row in make_production_history(f"SKU_{i}", rates)
    ]
    rng.shuffle(rows)
    split = rng.randint(0, len(rows))
    merged = merge_moments(
        *(
            compute_rate_moments(create_production_df(spark, part))
            for part in (rows[:split], rows[split:])
        )
    )
    assert_close(
        collect_sorted_tuples(merged),
        collect_sorted_tuples(compute_rate_moments(create_production_df(spark, rows))),
    )


@pytest.mark.parametrize("weight", [0.2, 0.9])
def test_ewma_is_numerically_stable_over_long_history(spark, weight):
    rates = [tenths / 10 for tenths in random.Random(2).choices(range(100), k=8000)]
    ewma, expected = statistics.fmean(rates), []
    for offset, rate in enumerate(rates):
        ewma = weight * rate + (1 - weight) * ewma
        expected.append((day(offset), ewma))
    chart = control_charts.build_ewma_chart(
        create_production_df(spark, make_production_history("SKU_Rye", rates)), weight
    )
    assert_close(collect_sorted_tuples(chart, "production_date", "ewma"), expected)


def test_outlier_trimming_iterates_until_convergence(spark):
    rates = [1, 2] * 15 + [10.0**power for power in range(1, 13)]
    trimmed = control_limits.compute_trimmed_limits(
        create_production_df(spark, make_production_history("SKU_Rye", rates))
    )
    sigma = statistics.stdev([1, 2] * 15)
    assert_close(
        collect_sorted_tuples(trimmed),
        [("SKU_Rye", 12, 30, 12, 1.5, sigma, 1.5 + 3 * sigma)],
    )


def test_backtest_has_no_lookahead_bias(spark):
    early_rates = [2] * 10 + [50]
    late_rates = [90] * 20
    before, after = (
        create_production_df(spark, make_production_history("SKU_Rye", rates))
        for rates in (early_rates, early_rates + late_rates)
    )
    alerts = collect_sorted_tuples(incidents.backtest_alerts(before))
    assert [alert[1] for alert in alerts] == [day(10)]
    assert collect_sorted_tuples(incidents.backtest_alerts(after))[:1] == alerts


def test_idle_day_does_not_end_breach_episode(spark):
    production = create_production_df(
        spark, make_production_history("SKU_Rye", [1] * 60 + [80, None, 90, 1, 85])
    )
    assert collect_sorted_tuples(incidents.find_breach_episodes(production)) == [
        ("SKU_Rye", day(60), day(62), 2, 90.0, 1700, day(63)),
        ("SKU_Rye", day(64), day(64), 1, 85.0, 850, None),
    ]
