from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import current_timestamp

from ovenlog.session import (
    CHECKPOINT_DIR_SETTING,
    materialize,
    run_concurrently,
    scratch_folder,
    get_shared_folder,
)
from tests.support import collect_sorted_tuples


def session_without_shared_folder(master):
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    return session


def test_checkpoints_and_scratch_folders_use_configured_directory(spark):
    shared_dir = Path(spark.conf.get(CHECKPOINT_DIR_SETTING))
    existing_checkpoints = set(shared_dir.glob("*/rdd-*"))
    materialized_df = materialize(spark.range(5).withColumn("now", current_timestamp()))
    assert set(shared_dir.glob("*/rdd-*")) - existing_checkpoints
    assert collect_sorted_tuples(materialized_df, "id", "now") == collect_sorted_tuples(
        materialized_df, "id", "now"
    )
    assert Path(scratch_folder(spark, "test")).parent == shared_dir


def test_shared_folder_is_required_unless_session_is_local():
    assert Path(get_shared_folder(session_without_shared_folder("local[2]"))).is_dir()
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        get_shared_folder(session_without_shared_folder("yarn"))


def test_run_concurrently_waits_for_other_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
