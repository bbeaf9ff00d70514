"""Replay a stored table as a stream to run a streaming job over historical data."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import least, lit, timestamp_diff, width_bucket
from pyspark.sql.streaming import StreamingQuery

from ovenlog.session import scratch_folder, unsorted_writes
from ovenlog.sources.storage import Storage
from ovenlog.streaming.lifecycle import read_parquet_stream

PART_COLUMN = "replay_part"
DEFAULT_PARTS = 3
# A row group is read by one task, so small row groups keep all cores busy when a part has few files.
ROW_GROUP_BYTES = 2**20


def assign_replay_parts(
    df: DataFrame, position: Column, n_parts: int = DEFAULT_PARTS
) -> DataFrame:
    """Assign each row to one of ``n_parts`` equal-width buckets of a numeric ``position``."""
    position = position.cast("double")
    min_position, max_position = df.agg(F.min(position), F.max(position)).first()
    bucket = width_bucket(position, lit(min_position), lit(max_position), n_parts)
    return df.withColumn(PART_COLUMN, least(bucket, lit(n_parts)))


def arrival_position() -> Column:
    """Return the arrival time in epoch seconds, for replaying drop folder entries in arrival order."""
    return timestamp_diff(
        "SECOND", lit("1970-01-01").cast("timestamp_ntz"), "arrived_at"
    )


class Replay:
    """A copy of a DataFrame in the shared scratch folder, released to a stream one part at a time.

    A part can contain any number of files, so micro-batch parallelism scales with table size. Empty parts
    are skipped, except those numbered up to ``at_least``, which arrive as empty micro-batches.
    """

    def __init__(self, df: DataFrame, schema: str, at_least: int = 0) -> None:
        spark = df.sparkSession
        self._storage = Storage(spark)
        self._folder = scratch_folder(spark, "replay")
        with unsorted_writes(spark):
            df.write.option("parquet.block.size", ROW_GROUP_BYTES).partitionBy(
                PART_COLUMN
            ).parquet(f"{self._folder}/held")
        for part in range(1, at_least + 1):
            df.drop(PART_COLUMN).limit(0).write.parquet(
                f"{self._folder}/held/{PART_COLUMN}={part}", mode="ignore"
            )
        partition_dirs = (
            entry.name
            for entry in self._storage.list_folder(f"{self._folder}/held")
            if entry.is_directory
        )
        self._held = sorted(int(name.partition("=")[2]) for name in partition_dirs)
        self._storage.make_folder(f"{self._folder}/released")
        self.stream = read_parquet_stream(spark, f"{self._folder}/released", schema)

    @property
    def is_finished(self) -> bool:
        """True once every part has been released."""
        return not self._held

    def release_part(self) -> None:
        """Release the next part to the stream, if any remain."""
        if self._held:
            part = self._held.pop(0)
            self._storage.move(
                f"{self._folder}/held/{PART_COLUMN}={part}",
                f"{self._folder}/released/{part}",
            )


def run_replay(start_stream: Callable[[], StreamingQuery], *replays: Replay) -> None:
    """Run a stream over all parts, stopping it after each and resuming it from its checkpoint for the next."""
    while not all(replay.is_finished for replay in replays):
        for replay in replays:
            replay.release_part()
        start_stream().awaitTermination()
