"""Roll back files that were loaded into a warehouse by mistake."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from ovenlog.operators.joins import broadcast_if_small
from ovenlog.operators.loading import first_per_key
from ovenlog.operators.ordering import ascending, with_ranks
from ovenlog.schemas import (
    ARRIVAL_ORDER,
    DELIVERY,
    PRODUCTION,
    PRODUCTION_KEY,
    SOURCE_LINE,
    LogSpec,
)
from ovenlog.session import materialize, run_concurrently
from ovenlog.sources.tables import BatchTable
from ovenlog.sources.warehouse import HighWaterMark, Warehouse, get_sort_columns


def withdraw_files(warehouse: Warehouse, files: DataFrame) -> None:
    """Roll back the loaded files with the given ``file_id`` values in a single commit.

    Their rows are deleted from both logs, the duplicates table and the quarantine. If a deleted production row
    has duplicates from other files, the earliest is restored with a new id. Every change to the logs is recorded
    in ``withdrawals``. The files stay in the ledger, so they are never reloaded.

    Raises ``ValueError`` if a file corrected existing rows, because the overwritten values cannot be recovered.
    """
    warehouse.begin_batch()
    spark = warehouse.spark
    withdrawn_ids = broadcast_if_small(materialize(files.select("file_id").distinct()))
    tables = [
        warehouse.production,
        warehouse.deliveries,
        warehouse.duplicates,
        warehouse.quarantine,
    ]

    def find_rows_to_delete(table: BatchTable) -> DataFrame:
        return materialize(table.read().join(withdrawn_ids, "file_id", "left_semi"))

    rows_to_delete = run_concurrently(
        spark, *(partial(find_rows_to_delete, table) for table in tables)
    )
    if all(rows.isEmpty() for rows in rows_to_delete):
        return
    production, deliveries, duplicates, quarantined = rows_to_delete
    if corrected_row := production.join(duplicates, SOURCE_LINE, "left_semi").first():
        raise ValueError(
            f"File {corrected_row.file_id} corrected stored rows. Send another correction instead."
        )

    deleted_keys = broadcast_if_small(production.select(PRODUCTION_KEY))
    restore_candidates = warehouse.duplicates.read().join(
        deleted_keys, PRODUCTION_KEY, "left_semi"
    )
    restored = materialize(
        first_per_key(restore_candidates.join(withdrawn_ids, "file_id", "left_anti"))
    )
    audit_records = [
        _build_audit_records(production, PRODUCTION, "removed"),
        _build_audit_records(deliveries, DELIVERY, "removed"),
        _build_audit_records(restored, PRODUCTION, "restored"),
    ]
    run_concurrently(
        spark,
        partial(
            warehouse.rewrite(warehouse.production).stage_without,
            production,
            ["file_id"],
            get_sort_columns(PRODUCTION),
        ),
        partial(
            warehouse.rewrite(warehouse.deliveries).stage_without,
            deliveries,
            ["file_id"],
            get_sort_columns(DELIVERY),
        ),
        partial(
            warehouse.rewrite(warehouse.duplicates).stage_without,
            duplicates.unionByName(restored),
            SOURCE_LINE,
        ),
        partial(
            warehouse.rewrite(warehouse.quarantine).stage_without,
            quarantined,
            ["file_id"],
        ),
        partial(warehouse.withdrawals.stage, reduce(DataFrame.union, audit_records)),
    )
    high_water_marks = _stage_restored_rows(warehouse, restored)
    warehouse.commit(
        high_water_marks,
        tables,
        last_rewrite=warehouse.journal.batch_no + 1,
        latest_day=None,
    )


def _stage_restored_rows(
    warehouse: Warehouse, restored: DataFrame
) -> dict[str, HighWaterMark]:
    n_rows, max_date = restored.agg(count("*"), F.max("production_date")).first()
    if not n_rows:
        return {}
    last_id = warehouse.last_ids[PRODUCTION.target]
    ranked = with_ranks(restored, {"place": ascending(*ARRIVAL_ORDER)})
    warehouse.stage(PRODUCTION, ranked.withColumn("id", last_id + col("place")))
    return {PRODUCTION.target: HighWaterMark(last_id + n_rows, max_date)}


def _build_audit_records(rows: DataFrame, log: LogSpec, action: str) -> DataFrame:
    return rows.select(
        lit(log.target).alias("target"),
        *SOURCE_LINE,
        lit(action).alias("action"),
        col(log.date_column).alias("log_date"),
        "sku",
        col(log.units_column).alias("qty"),
    )
