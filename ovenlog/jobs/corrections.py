"""Last-write-wins upserts for files that correct existing production rows."""

from functools import partial

from pyspark.sql import DataFrame

from ovenlog.jobs.ingest import (
    validate_for_load,
    log_last_batch,
    stage_load,
    stage_stable_files,
)
from ovenlog.operators.joins import broadcast_if_small
from ovenlog.operators.loading import get_corrected_rows, last_per_key
from ovenlog.operators.validation import get_valid_rows
from ovenlog.schemas import PRODUCTION, PRODUCTION_KEY
from ovenlog.session import cached, materialize
from ovenlog.sources.drop_folder import DropFolder
from ovenlog.sources.warehouse import HighWaterMark, Warehouse, get_sort_columns


def apply_corrections(folder: DropFolder, warehouse: Warehouse) -> None:
    """Upsert the last valid row for each date and SKU from the pending production files.

    New keys are inserted as in a regular load. Existing rows whose values differ are updated and keep their
    id, and only the affected partitions are rewritten. The ledger counts updated rows as duplicates.
    """
    high_water_marks = stage_stable_files(
        folder, warehouse, partial(_stage_corrections, warehouse), [PRODUCTION]
    )
    if high_water_marks is None:
        return
    if warehouse.rewrite(warehouse.production).staged.read().isEmpty():
        warehouse.commit(high_water_marks)
    else:
        warehouse.commit(
            high_water_marks,
            [warehouse.production],
            last_rewrite=warehouse.journal.batch_no + 1,
        )
    log_last_batch(warehouse)


def _stage_corrections(
    warehouse: Warehouse, files: DataFrame, lines: DataFrame
) -> dict[str, HighWaterMark]:
    with cached(
        validate_for_load(warehouse, files, lines, [PRODUCTION])
    ) as validated_df:
        _stage_updates(warehouse, get_valid_rows(validated_df, PRODUCTION))
        return stage_load(
            warehouse, files, validated_df, [PRODUCTION], pick=last_per_key
        )


def _stage_updates(warehouse: Warehouse, valid_df: DataFrame) -> None:
    updated_df = materialize(
        get_corrected_rows(warehouse.production_near(valid_df), last_per_key(valid_df))
    )
    rewrite = warehouse.rewrite(warehouse.production)
    keys_df = broadcast_if_small(updated_df.select(PRODUCTION_KEY))
    unchanged_df = rewrite.take_over(updated_df).join(
        keys_df, PRODUCTION_KEY, "left_anti"
    )
    rewrite.stage(unchanged_df.unionByName(updated_df), get_sort_columns(PRODUCTION))
