"""Validate fitted models against brute-force results, and predictions against holdout data."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from ovenlog.models import breach_risk, clusters, defect_odds, demand, trends
from ovenlog.plans import models
from ovenlog.plans.common_sql import RATE, RATED
from ovenlog.schemas import PRODUCT_SCHEMA
from ovenlog.sources.dataset import Dataset
from tests.support import (
    assert_close,
    day,
    create_delivery_df,
    create_df,
    make_production_history,
    create_production_df,
    run_sql,
    collect_sorted_tuples,
)


def brute_force_segments(points):
    def cost(segment):
        return np.var([rate for _, rate in segment]) * len(segment)

    costs = {
        split: cost(points[:split]) + cost(points[split:])
        for split in range(10, len(points) - 9)
    }
    if (
        len({rate for _, rate in points}) == 1
        or not costs
        or min(costs.values()) >= 0.75 * cost(points)
    ):
        return [points]
    best_split = min(costs, key=costs.get)
    return brute_force_segments(points[:best_split]) + brute_force_segments(
        points[best_split:]
    )


def test_change_points_match_brute_force(spark, any_dataset):
    histories_sql = f"""
        WITH {RATED}
        SELECT sku, list(production_date ORDER BY production_date), list(rate ORDER BY production_date)
        FROM rated WHERE rate IS NOT NULL GROUP BY sku HAVING count(*) >= 10"""
    expected = [
        (
            sku,
            segment_no,
            segment[0][0],
            segment[-1][0],
            len(segment),
            float(np.mean([rate for _, rate in segment])),
        )
        for sku, days, rates in collect_sorted_tuples(
            run_sql(histories_sql, any_dataset)
        )
        for segment_no, segment in enumerate(
            brute_force_segments(list(zip(days, rates))), 1
        )
    ]
    assert_close(
        collect_sorted_tuples(models.defect_change_points(spark, any_dataset)), expected
    )


def test_change_point_tie_resolves_to_earlier_split(spark):
    production_df = create_production_df(
        spark, make_production_history("SKU_Rye", [0.1] * 10 + [0.4] + [0.7] * 10)
    )
    assert collect_sorted_tuples(
        trends.detect_change_points(production_df), "segment_no", "n_points"
    ) == [(1, 10), (2, 11)]


def test_defect_odds_are_the_maximum_likelihood_fit(spark, any_dataset):
    """Only the maximum likelihood fit is additive in the log odds and reproduces both sets of marginal totals."""
    counts_sql = """
        SELECT products.category, isodow(production_date), sum(qty_produced)::BIGINT, sum(qty_defective)::BIGINT
        FROM production_metrics JOIN products USING (sku)
        WHERE products.category IS NOT NULL AND qty_produced > 0 AND qty_defective BETWEEN 0 AND qty_produced
        GROUP BY ALL"""
    fit = models.defect_odds_model(spark, any_dataset).toArrow()
    assert [row[:4] for row in collect_sorted_tuples(fit)] == collect_sorted_tuples(
        run_sql(counts_sql, any_dataset)
    )

    cells = fit.to_pandas()
    cells["fitted"] = cells.qty_produced * cells.fitted_rate / 100
    for factor in ("category", "weekday_no"):
        totals = cells.groupby(factor)[["fitted", "qty_defective"]].sum()
        assert list(totals.fitted) == pytest.approx(
            list(totals.qty_defective), rel=1e-8, abs=1e-6
        )
    design_matrix = pd.get_dummies(
        cells[["category", "weekday_no"]].astype(str)
    ).to_numpy(float)
    log_odds = np.log(cells.fitted_rate / (100 - cells.fitted_rate)).to_numpy()
    assert design_matrix @ np.linalg.lstsq(design_matrix, log_odds)[0] == pytest.approx(
        log_odds, abs=1e-8
    )


def test_fitted_rates_converge_to_bounds_when_no_or_all_units_are_defective(spark):
    rates_by_sku = {
        "Bread": [2, 3, 0],
        "Tart": [5, 4, 0],
        "Perfect": [0, 0, 0],
        "Ruined": [100, 100],
    }
    rates_by_sku["Alone"] = [None, None, None, None, 7]
    production_df = create_production_df(
        spark,
        [
            row
            for sku, rates in rates_by_sku.items()
            for row in make_production_history(sku, rates)
        ],
    )
    products_df = create_df(
        spark, PRODUCT_SCHEMA, [(sku, sku, None, None) for sku in rates_by_sku]
    )
    fit = collect_sorted_tuples(
        defect_odds.fit_defect_odds(production_df, products_df),
        "category",
        "weekday_no",
        "fitted_rate",
    )
    fitted = {(category, weekday): rate for category, weekday, rate in fit}
    assert (
        max(
            fitted["Bread", 3],
            fitted["Tart", 3],
            fitted["Perfect", 1],
            100 - fitted["Ruined", 2],
        )
        < 1e-6
    )
    assert fitted["Bread", 1] + fitted["Bread", 2] == pytest.approx(5)
    assert fitted["Alone", 5] == pytest.approx(7)


def test_every_holdout_lot_has_pre_cutoff_control_limit_and_risk_score(
    spark, any_dataset
):
    lots_sql = f"""
        WITH {RATED},
        limits AS (
            SELECT sku, if(min(rate) = max(rate), min(rate), avg(rate) + 3 * stddev_samp(rate)) AS ucl
            FROM rated WHERE production_date < '{models.EXAMPLE_CUTOFF}' GROUP BY sku HAVING count(rate) >= 10
        )
        SELECT sku, production_date, ucl, rate > ucl FROM rated JOIN limits USING (sku)
        WHERE production_date >= '{models.EXAMPLE_CUTOFF}' AND rate IS NOT NULL"""
    scored = collect_sorted_tuples(models.breach_risk_model(spark, any_dataset))
    assert_close(
        [row[:4] for row in scored],
        collect_sorted_tuples(run_sql(lots_sql, any_dataset)),
    )
    assert all(0 <= risk <= 1 for *_, risk in scored)


def test_breach_risk_meets_minimum_auc_on_holdout_lots(spark, large_dataset):
    scored = models.breach_risk_model(spark, large_dataset).toArrow().to_pandas()
    n_positive = scored.is_above.sum()
    n_negative = (~scored.is_above).sum()
    auc = (
        scored.risk.rank()[scored.is_above].mean() - (n_positive + 1) / 2
    ) / n_negative
    assert n_positive >= 500
    assert auc >= 0.7


def test_breach_risk_does_not_leak_same_day_or_future_defects(spark, sample_dataset):
    production_df = Dataset(spark, sample_dataset).production()
    cutoff = models.EXAMPLE_CUTOFF
    change_date = cutoff + timedelta(days=10)
    altered_defects = when(
        col("production_date") >= change_date, col("qty_produced")
    ).otherwise(col("qty_defective"))
    original_df, altered_df = (
        breach_risk.score_breach_risk(df, cutoff)
        .where(col("production_date") <= change_date)
        .drop("is_above")
        for df in (
            production_df,
            production_df.withColumn("qty_defective", altered_defects),
        )
    )
    assert_close(
        collect_sorted_tuples(altered_df),
        collect_sorted_tuples(original_df),
        tolerance=1e-6,
    )


def test_every_recent_store_sku_pair_has_daily_forecasts_for_holdout_week(
    spark, any_dataset
):
    expected_sql = """
        WITH aged AS (SELECT *, max(delivery_date) OVER () AS last_date FROM store_deliveries),
        pairs AS (
            SELECT store_id, sku, last_date, sum(qty_delivered) / 28 AS baseline
            FROM aged WHERE last_date - delivery_date BETWEEN 7 AND 34 GROUP BY ALL
        )
        SELECT store_id, sku, delivery_date, coalesce(sum(qty_delivered), 0)::BIGINT, baseline
        FROM (SELECT *, last_date - unnest(range(7))::INT AS delivery_date FROM pairs)
        LEFT JOIN store_deliveries USING (store_id, sku, delivery_date) GROUP BY ALL"""
    forecasts = collect_sorted_tuples(models.store_demand_forecast(spark, any_dataset))
    assert_close(
        [row[:5] for row in forecasts],
        collect_sorted_tuples(run_sql(expected_sql, any_dataset)),
    )
    assert all(0 <= forecast < float("inf") for *_, forecast in forecasts)


@pytest.mark.parametrize("dataset", ["sample_dataset", "large_dataset"])
def test_forecast_beats_flat_baseline_on_holdout_week(spark, request, dataset):
    forecast_df = models.store_demand_forecast(spark, request.getfixturevalue(dataset))
    error_exprs = [
        F.sum(F.abs(col(name) - col("actual_qty")))
        for name in ("forecast_qty", "baseline_qty")
    ]
    forecast_error, baseline_error = forecast_df.agg(*error_exprs).first()
    assert forecast_error <= 0.7 * baseline_error


def test_forecast_follows_weekly_seasonality_regardless_of_holdout_values(spark):
    twice_weekly_rows = [
        (day(offset), "SKU_Rye", "Store_9", 40)
        for offset in range(56)
        if offset % 7 in (0, 3)
    ]
    for holdout_qty in (1, 9000):
        forecast_df = demand.backtest_demand(
            create_delivery_df(
                spark,
                [*twice_weekly_rows, (day(62), "SKU_Rye", "Store_9", holdout_qty)],
            )
        )
        assert [
            units
            for _, units in collect_sorted_tuples(
                forecast_df, "forecast_date", "forecast_qty"
            )
        ] == [40, 0, 0, 40, 0, 0, 0]


def test_forecast_reproduces_tenfold_saturday_peak(spark):
    rows = [
        (day(offset), "SKU_Rye", "Store_9", 100 if offset % 7 == 5 else 10)
        for offset in range(84)
    ]
    forecast_df = demand.backtest_demand(create_delivery_df(spark, rows))
    assert [
        units
        for _, units in collect_sorted_tuples(
            forecast_df, "forecast_date", "forecast_qty"
        )
    ] == [10, 10, 10, 10, 10, 100, 10]


def test_forecast_training_includes_year_old_deliveries(spark):
    constant_rows = [(day(offset), "SKU_Rye", "Store_9", 10) for offset in range(42)]
    last_year_rows = [
        (day(offset), "SKU_Tart", "Store_1", 50 if offset % 7 == 5 else 10)
        for offset in range(-364, -280)
    ]
    for rows, expected_saturday_qty in (
        (constant_rows, 10),
        (constant_rows + last_year_rows, 50),
    ):
        forecast_df = demand.backtest_demand(create_delivery_df(spark, rows))
        assert collect_sorted_tuples(forecast_df, "forecast_date", "forecast_qty")[
            5
        ] == (day(40), expected_saturday_qty)


def test_every_sku_with_enough_history_has_features_and_cluster(spark, any_dataset):
    features_sql = f"""
        SELECT sku, avg({RATE}), stddev_samp({RATE}), ln(avg(qty_produced))
        FROM production_metrics WHERE qty_produced > 0 GROUP BY sku HAVING count(*) >= 10"""
    clustered = collect_sorted_tuples(models.sku_quality_clusters(spark, any_dataset))
    assert_close(
        [row[:4] for row in clustered],
        collect_sorted_tuples(run_sql(features_sql, any_dataset)),
    )
    assert {cluster_no for *_, cluster_no in clustered} <= set(range(5))


@pytest.mark.parametrize("dataset", ["sample_dataset", "large_dataset"])
def test_clusters_converge_and_explain_most_variance(spark, request, dataset):
    skus = (
        models.sku_quality_clusters(spark, request.getfixturevalue(dataset))
        .toArrow()
        .to_pandas()
    )
    features = skus[clusters.FEATURES]
    scaled = (features - features.mean()) / features.std()
    centroids = scaled.groupby(skus.cluster_no).mean()
    distances = pd.DataFrame(
        {
            cluster_no: ((scaled - centroid) ** 2).sum(axis=1)
            for cluster_no, centroid in centroids.iterrows()
        }
    )
    residuals = scaled - scaled.groupby(skus.cluster_no).transform("mean")
    assert (distances.idxmin(axis=1) == skus.cluster_no).mean() >= 0.98
    assert (residuals**2).to_numpy().sum() <= 0.5 * (scaled**2).to_numpy().sum()


def test_clusters_are_ordered_by_defect_rate_and_independent_of_partitioning(
    spark, sample_dataset, configure
):
    baseline = models.sku_quality_clusters(spark, sample_dataset).toArrow()
    configure(
        {
            "spark.sql.shuffle.partitions": "17",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert_close(
        collect_sorted_tuples(models.sku_quality_clusters(spark, sample_dataset)),
        collect_sorted_tuples(baseline),
    )
    assert (
        baseline.to_pandas()
        .groupby("cluster_no")
        .mean_defect.mean()
        .is_monotonic_increasing
    )


def test_skus_with_identical_features_form_one_cluster(spark):
    production_df = create_production_df(
        spark,
        [row for sku in "abc" for row in make_production_history(sku, [0.1] * 10)],
    )
    assert (
        collect_sorted_tuples(
            clusters.cluster_skus(production_df), "sigma", "cluster_no"
        )
        == [(0.0, 0)] * 3
    )
