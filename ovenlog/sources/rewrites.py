"""Copy-on-write updates to committed rows: rewrite the affected partitions, then swap them in.

Nothing is deleted: replaced partitions are moved to ``_retired/<batch>/`` alongside the tables.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, concat_ws, lit

from ovenlog.operators.joins import broadcast_if_small
from ovenlog.sources.storage import Storage
from ovenlog.sources.tables import BatchTable, Table


class PartitionRewrite:
    """One batch's rewrite of selected partitions of a table in ``folder``."""

    def __init__(self, table: BatchTable, folder: str, batch_no: int) -> None:
        spark = table.files.spark
        staging_dir = f"{folder}/_rewrites/{batch_no}/{table.name}"
        self._table = table
        self._retired = f"{folder}/_retired/{batch_no}/{table.name}"
        self._drafts = f"{staging_dir}/drafts"
        self._replaced = Table(spark, f"{staging_dir}/partitions", "partition string")
        self.staged = Table(
            spark, f"{staging_dir}/rows", table.files.schema, table.files.partition_by
        )

    def take_over(self, df: DataFrame) -> DataFrame:
        """Mark the partitions in ``df`` for replacement and return all their rows. ``df`` must be materialized."""
        partition_cols = self._table.files.partition_by
        partitions_df = df.select(partition_cols).distinct()
        path_segments = (
            concat(lit(f"{name}="), col(name).cast("string")) for name in partition_cols
        )
        self._replaced.replace(
            partitions_df.select(concat_ws("/", *path_segments).alias("partition"))
        )
        # Dynamic partition pruning only applies if the other side of the join has a filter.
        committed_df = partitions_df.filter(col(partition_cols[0]) > 0)
        return self._table.read().join(
            broadcast_if_small(committed_df), partition_cols, "left_semi"
        )

    def stage(self, df: DataFrame, sort_cols: Sequence[str] = ()) -> None:
        """Stage the new contents of the marked partitions. Partitions left without rows are dropped on swap."""
        self.staged.replace(
            df.sortWithinPartitions(*self.staged.partition_by, *sort_cols)
        )

    def add_file(
        self, partition: str, file_no: int, df: DataFrame, sort_cols: Sequence[str] = ()
    ) -> None:
        """Write ``df`` as one file in a staged partition, using a single task. Call after :meth:`stage`."""
        storage = Storage(self.staged.spark)
        temp_dir = f"{self._drafts}/{partition}/{file_no}"
        output_df = df.drop(*self.staged.partition_by).coalesce(1)
        (
            output_df.sortWithinPartitions(*sort_cols) if sort_cols else output_df
        ).write.parquet(temp_dir, mode="overwrite")
        for name in [
            entry.name
            for entry in storage.list_folder(temp_dir)
            if entry.name.startswith("part-")
        ]:
            storage.move(f"{temp_dir}/{name}", f"{self.staged.path}/{partition}/{name}")

    def stage_without(
        self,
        deletes_df: DataFrame,
        key_cols: Sequence[str],
        sort_cols: Sequence[str] = (),
    ) -> None:
        """Mark and stage the affected partitions without the rows in ``deletes_df``, which must be materialized."""
        keys_df = broadcast_if_small(deletes_df.select(*key_cols).distinct())
        self.stage(
            self.take_over(deletes_df).join(keys_df, list(key_cols), "left_anti"),
            sort_cols,
        )

    def swap(self) -> None:
        """Move each old partition to ``_retired`` and swap in its staged copy. Resumable after an interruption."""
        storage = Storage(self.staged.spark)
        for (partition,) in self._replaced.read().toLocalIterator():
            live_path, retired_path, staged_path = (
                f"{folder}/{partition}"
                for folder in (self._table.files.path, self._retired, self.staged.path)
            )
            if not storage.exists(retired_path):
                storage.move(live_path, retired_path)
            if storage.exists(staged_path):
                storage.move(staged_path, live_path)
