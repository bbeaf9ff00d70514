"""Helpers for reading, starting and resuming streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def read_parquet_stream(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Stream the Parquet files added to a folder. Any other source with the same schema can be used instead."""
    return spark.readStream.schema(schema).parquet(folder, recursiveFileLookup=True)


def start(
    writer: DataStreamWriter, checkpoint_dir: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query, resuming from its checkpoint.

    With an ``interval`` such as ``"30 seconds"``, the query keeps running. Without one, it processes the available
    data and stops. A checkpoint is stored next to its output tables: move or delete them together.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


def is_new_batch(batch_id: int, last_written_id: int | None) -> bool:
    """Return False for a batch that Spark replays after stopping between the write and the checkpoint commit."""
    if last_written_id is not None and batch_id < last_written_id:
        raise RuntimeError(
            f"The tables hold batch {last_written_id}, but the checkpoint is back at {batch_id}."
        )
    return batch_id != last_written_id


def await_batch(query: StreamingQuery, batch_id: int) -> None:
    """Block until a running query has processed the given micro-batch, and raise if it stops first.

    ``processAllAvailable`` alone can return early if a poll of the source began just before the data arrived.
    """
    while not any(
        progress.batchId >= batch_id and "addBatch" in progress.durationMs
        for progress in query.recentProgress
    ):
        query.processAllAvailable()
        if not query.isActive:
            raise RuntimeError(f"The stream was stopped before its batch {batch_id}.")
