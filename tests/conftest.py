import os
from pathlib import Path

import hypothesis
import pytest

from ovenlog.operators import joins
from ovenlog.session import CHECKPOINT_DIR_SETTING, build_session
from tests.awkward import generate_edge_case_tables
from tests.plant import CrashInjector, PlantHarness
from tests.support import (
    before_each_action,
    get_physical_plan,
    find_unscalable_operators,
    write_dataset,
)

# Each example runs a Spark job, so use few examples with many values each.
hypothesis.settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    phases=[hypothesis.Phase.generate],
    suppress_health_check=list(hypothesis.HealthCheck),
)
hypothesis.settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.ui.explainMode": "simple",
        "spark.driver.memory": "4g",
        # Tune the JVM for thousands of tiny jobs, which generate a lot of code but retain little data.
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn512m",
        CHECKPOINT_DIR_SETTING: str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override session settings for one test."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_on_a_cluster(configure, monkeypatch):
    """Treat small inputs like large ones: spread over many partitions, too large to broadcast, and with hot keys."""
    for name, value in {
        "MAX_BROADCAST_BYTES": 0,
        "MIN_HOT_ROWS": 2,
        "SAMPLED_SHARE": 0.5,
    }.items():
        monkeypatch.setattr(joins, name, value)
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def only_scalable_plans(spark, monkeypatch):
    """Assert that every DataFrame a test materializes, writes or collects has a scalable physical plan."""

    def assert_scalable_plan(df):
        assert not find_unscalable_operators(df), get_physical_plan(df)

    before_each_action(spark, monkeypatch, assert_scalable_plan)


@pytest.fixture(scope="session")
def datasets():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1.",
            pytest.ExitCode.USAGE_ERROR,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dataset(datasets):
    return str(datasets / "sf0.01")


@pytest.fixture(scope="session")
def large_dataset(datasets):
    return str(datasets / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dataset(tmp_path_factory):
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dataset(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def any_dataset(request, only_scalable_plans):
    """Parametrize a test over the datasets, with plan checks. The edge-case dataset uses the large-data code paths."""
    if request.param == "awkward":
        request.getfixturevalue("as_on_a_cluster")
    return request.getfixturevalue(f"{request.param}_dataset")


@pytest.fixture
def plant(spark, tmp_path):
    return PlantHarness(spark, tmp_path / "north plant")


@pytest.fixture
def crashes(monkeypatch):
    return CrashInjector(monkeypatch)
