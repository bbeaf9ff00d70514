"""Spark session setup and helpers for shared storage, caching and concurrency."""

import atexit
import os
import re
import shutil
import sys
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark import SparkConf, SparkContext, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Lets a task keep a sketch per store and week in memory instead of falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Streaming state has one row per day and SKU, which is too large for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # A daily run overflows the default codegen cache, so a stream would recompile classes in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Each open Parquet writer uses several megabytes of task memory for buffers.
MAX_OPEN_FILES = 16

_checkpoint_dir_lock = threading.Lock()
_defaults_lock = threading.Lock()
_defaults_ref_counts: Counter[tuple[SparkSession, str]] = Counter()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, using ``SESSION_DEFAULTS`` for anything not set by ``settings`` or ``spark-submit``.

    None of the defaults affect results.
    """
    submitted_conf = _get_submitted_conf()
    defaults = {
        name: value
        for name, value in SESSION_DEFAULTS.items()
        if not submitted_conf.contains(name)
    }
    builder = SparkSession.builder.appName("ovenlog").config(
        map={**defaults, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_size_setting_bytes(spark: SparkSession, name: str) -> int:
    """Return the value of a size setting, such as ``4MB``, in bytes."""
    number, unit = re.fullmatch(
        r"([0-9]+)([kmgtp]?)i?b?", spark.conf.get(name).strip().lower()
    ).groups()
    return int(number) * 1024 ** ("", *"kmgtp").index(unit)


@contextmanager
def default_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Apply a default to an unset session setting until the last overlapping context exits."""
    key = (spark, name)
    with _defaults_lock:
        if (
            uses_default := _defaults_ref_counts[key] > 0
            or spark.conf.get(name, None) is None
        ):
            spark.conf.set(name, value)
            _defaults_ref_counts[key] += 1
    try:
        yield
    finally:
        if uses_default:
            with _defaults_lock:
                _defaults_ref_counts[key] -= 1
                if not _defaults_ref_counts[key]:
                    del _defaults_ref_counts[key]
                    spark.conf.unset(name)


def unsorted_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable concurrent output writers so that partitioned writes avoid sorting and spilling.

    A task that writes more than ``MAX_OPEN_FILES`` partitions falls back to sorting its remaining rows.
    """
    return default_setting(
        spark, "spark.sql.maxConcurrentOutputFileWriters", str(MAX_OPEN_FILES)
    )


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, in which case a temporary folder is created and deleted on exit.
    """
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        folder = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
        if not folder:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share."
                )
            folder = tempfile.mkdtemp(prefix="ovenlog-")
            atexit.register(shutil.rmtree, folder, ignore_errors=True)
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(folder)
    return folder


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so that they survive executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_compressed(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but as compressed Parquet, which is far smaller for text and allows column pruning."""
    spark = rows.sparkSession
    table_path = scratch_folder(spark, "table")
    rows.write.parquet(table_path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(table_path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed from lineage.

    The cache is populated eagerly so that concurrent actions do not each start computing it.
    """
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def repartition_if_few_splits(df: DataFrame, max_factor: int = 8) -> DataFrame:
    """Repartition a scan before expensive per-row work if its input splits would leave most cores idle.

    Spark creates at least one split per core for any sizeable input, so only small inputs are shuffled.
    """
    num_splits = df.rdd.getNumPartitions()
    target_partitions = min(
        num_splits * max_factor, df.sparkSession.sparkContext.defaultParallelism
    )
    return (
        df.repartition(target_partitions) if target_partitions > 2 * num_splits else df
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, wait for all of them, and raise the first failure."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions by value so that executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def _get_submitted_conf() -> SparkConf:
    """Return the Spark configuration. Under ``spark-submit``, attach to the running JVM first to read its settings."""
    if "PYSPARK_GATEWAY_PORT" in os.environ:
        SparkContext._ensure_initialized()
    return SparkConf()
