"""Check that results stay correct when an executor is lost mid-job."""

import pytest

from ovenlog.plans import dashboard, deliveries, loads, uploads
from tests.support import assert_same_table, before_each_action, run_sql
from tests.test_plans_match_sql import SQL_BY_QUERY


def simulate_executor_loss(spark):
    """Drop all shuffle output and cached blocks, as Spark does when it detects a lost executor."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(jsc.getPersistentRDDs()):
        spark_env.blockManager().removeRdd(rdd_id)


@pytest.mark.parametrize(
    "plan",
    [
        loads.load_production,
        uploads.assign_row_ids,
        dashboard.dashboard_refresh,
        deliveries.delivery_lot_trace,
    ],
    ids=lambda plan: plan.__name__,
)
def test_plan_recovers_from_executor_loss_before_each_action(
    spark, awkward_dataset, as_on_a_cluster, monkeypatch, plan
):
    before_each_action(spark, monkeypatch, lambda _: simulate_executor_loss(spark))
    result_df = plan(spark, awkward_dataset)
    expected = run_sql(SQL_BY_QUERY[plan], awkward_dataset)
    for _ in range(2):
        assert_same_table(result_df.toArrow(), expected)
