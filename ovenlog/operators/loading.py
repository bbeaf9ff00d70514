"""Load logic: deduplication, id assignment and per-file row counts for the ledger."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    floor,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from ovenlog.functions.file_names import archive_name
from ovenlog.operators.joins import join_lookup, salted_join
from ovenlog.operators.ordering import ascending, with_running_totals
from ovenlog.operators.validation import get_valid_rows
from ovenlog.schemas import ARRIVAL_ORDER, DELIVERY, PRODUCTION, PRODUCTION_KEY
from ovenlog.session import materialize

PRODUCTION_VALUES = ["category", "qty_produced", "qty_defective"]
FILE_KEY = ["file_id", "target"]
LEDGER_COUNTS = ["rows_read", "rows_inserted", "rows_duplicate", "rows_rejected"]
LINES_PER_BLOCK = 4096

# Selects one valid production row per date and SKU.
Deduplicator = Callable[[DataFrame], DataFrame]


def first_per_key(rows: DataFrame) -> DataFrame:
    """Deduplicate valid production rows by date and SKU, keeping the first to arrive."""
    return _deduplicate_by_key(rows, F.min)


def last_per_key(rows: DataFrame) -> DataFrame:
    """Deduplicate valid production rows by date and SKU, keeping the last to arrive."""
    return _deduplicate_by_key(rows, F.max)


def get_new_production_rows(
    rows: DataFrame, existing: DataFrame, deduplicate: Deduplicator = first_per_key
) -> DataFrame:
    """Return one row to insert, by default the first, for each date and SKU not in ``existing``."""
    return deduplicate(rows).join(
        existing.select(PRODUCTION_KEY), PRODUCTION_KEY, "left_anti"
    )


def get_insertable_lines(validated: DataFrame, existing: DataFrame) -> DataFrame:
    """Return ``target`` and the arrival columns of each line to insert, given the existing production rows."""
    production = get_new_production_rows(
        get_valid_rows(validated, PRODUCTION, "target"), existing
    )
    deliveries = get_valid_rows(validated, DELIVERY, "target")
    return production.select("target", *ARRIVAL_ORDER).union(
        deliveries.select("target", *ARRIVAL_ORDER)
    )


def find_ignored_corrections(rows: DataFrame, existing: DataFrame) -> DataFrame:
    """Find valid production rows dropped as duplicates whose values differ from the existing or first row."""
    rows = materialize(rows)
    existing_values = existing.select(
        *PRODUCTION_KEY,
        struct(*PRODUCTION_VALUES, lit(None).cast("bigint").alias("file_id")).alias(
            "stored"
        ),
    )
    retained_values = (
        first_per_key(rows)
        .join(existing_values, PRODUCTION_KEY, "left")
        .select(
            *PRODUCTION_KEY,
            coalesce("stored", struct(*PRODUCTION_VALUES, "file_id")).alias("kept"),
        )
    )
    return (
        salted_join(
            rows,
            retained_values,
            PRODUCTION_KEY,
            spread_by=struct("file_id", "line_no"),
        )
        .filter(_differs_from("kept"))
        .select(
            "file_id",
            "line_no",
            *PRODUCTION_KEY,
            *PRODUCTION_VALUES,
            col("kept.category").alias("kept_category"),
            col("kept.qty_produced").alias("kept_produced"),
            col("kept.qty_defective").alias("kept_defective"),
            col("kept.file_id").alias("kept_file_id"),
        )
    )


def get_corrected_rows(existing: DataFrame, latest: DataFrame) -> DataFrame:
    """Return existing rows that differ from their match in ``latest``, updated with its values and source line.

    All other columns, including the id, are unchanged.
    """
    update_cols = [*PRODUCTION_VALUES, "file_id", "line_no"]
    return (
        existing.join(
            latest.select(*PRODUCTION_KEY, struct(*update_cols).alias("sent")),
            PRODUCTION_KEY,
        )
        .filter(_differs_from("sent"))
        .select(*existing.drop(*update_cols).columns, "sent.*")
    )


def get_max_id(rows: DataFrame) -> int | None:
    """Return the highest id in a stored log, or None if it is empty."""
    return rows.agg(F.max("id")).first()[0]


def assign_consecutive_ids(
    rows: DataFrame, last_ids: Mapping[str, int], lines_per_block: int = LINES_PER_BLOCK
) -> DataFrame:
    """Assign consecutive ids to each target's lines in arrival order, continuing after its last id.

    Sorts blocks of line numbers instead of individual lines, so a large file is split across many blocks.
    """
    blocks = rows.groupBy(
        *FILE_KEY, "arrived_at", floor(col("line_no") / lines_per_block).alias("block")
    ).agg(sort_array(collect_list("line_no")).alias("line_nos"))
    block_size = size("line_nos")
    return (
        with_running_totals(
            blocks,
            ascending("arrived_at", "file_id", "block"),
            {"n_ids": block_size},
            ["target"],
        )
        .withColumn("first_id", _last_id(last_ids) + col("n_ids") - block_size + 1)
        .select(
            "target",
            "file_id",
            "first_id",
            posexplode("line_nos").alias("place", "line_no"),
        )
        .select(
            "target", "file_id", "line_no", (col("first_id") + col("place")).alias("id")
        )
    )


def count_lines(validated: DataFrame) -> DataFrame:
    """Count the lines read and rejected per file and target, and record the first and last line numbers."""
    return validated.groupBy(FILE_KEY).agg(
        F.min("arrived_at").alias("arrived_at"),
        count("*").alias("rows_read"),
        count("reject_reason").alias("rows_rejected"),
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
    )


def reserve_ids(line_counts: DataFrame, last_ids: Mapping[str, int]) -> DataFrame:
    """Reserve ids for each file's line range from :func:`count_lines`, continuing after each target's last id.

    A line's id is its file's ``id_offset`` plus its ``line_no``, so ids increase in arrival order although
    only files are sorted, never rows. The trade-off is a gap wherever a line is not inserted.
    """
    id_counts = {"n_ids": col("last_line") - col("first_line") + 1}
    offset = _last_id(last_ids) + col("n_ids") - col("last_line")
    totals = with_running_totals(
        line_counts, ascending("arrived_at", "file_id"), id_counts, ["target"]
    )
    return totals.select(*FILE_KEY, offset.alias("id_offset"))


def with_reserved_ids(validated: DataFrame, id_offsets: DataFrame) -> DataFrame:
    """Add an ``id`` to each validated line, given the materialized result of :func:`reserve_ids`."""
    with_offsets = join_lookup(validated, id_offsets, FILE_KEY, spread_by="line_no")
    return with_offsets.withColumn("id", col("id_offset") + col("line_no")).drop(
        "id_offset"
    )


def count_inserted_rows(inserted: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute ``rows_inserted`` and any ``extra_aggs`` per file and target."""
    return inserted.groupBy(FILE_KEY).agg(
        count("*").alias("rows_inserted"), *extra_aggs
    )


def ledger_rows(files: DataFrame, read: DataFrame, inserted: DataFrame) -> DataFrame:
    """Build a ledger row for every routed file, including empty ones: read = inserted + duplicate + rejected.

    ``read`` is the output of :func:`count_lines` and ``inserted`` is the output of :func:`count_inserted_rows`.
    """
    duplicate_count = col("rows_read") - col("rows_inserted") - col("rows_rejected")
    return (
        files.unionByName(
            read.select(*FILE_KEY, "rows_read", "rows_rejected"),
            allowMissingColumns=True,
        )
        .unionByName(
            inserted.select(*FILE_KEY, "rows_inserted"), allowMissingColumns=True
        )
        .groupBy(FILE_KEY)
        .agg(
            *(
                coalesce(F.sum(name), lit(0)).alias(name)
                for name in LEDGER_COUNTS
                if name != "rows_duplicate"
            ),
            *(F.max(name).alias(name) for name in ("arrived_at", "file_path")),
        )
        .withColumns(
            {"rows_duplicate": duplicate_count, "archive_name": archive_name()}
        )
        .select(*FILE_KEY, *LEDGER_COUNTS, "archive_name", "arrived_at", "file_path")
    )


def _deduplicate_by_key(
    rows: DataFrame, agg_func: Callable[[Column], Column]
) -> DataFrame:
    """Deduplicate with an aggregate instead of a window, so partial aggregation shrinks hot keys before the shuffle."""
    value_cols = [
        name for name in rows.columns if name not in (*ARRIVAL_ORDER, *PRODUCTION_KEY)
    ]
    selected_row = agg_func(struct(*ARRIVAL_ORDER, *value_cols)).alias("picked")
    return (
        rows.groupBy(PRODUCTION_KEY)
        .agg(selected_row)
        .select(*PRODUCTION_KEY, "picked.*")
    )


def _differs_from(struct_col: str) -> Column:
    return struct(*PRODUCTION_VALUES) != struct(
        *(f"{struct_col}.{name}" for name in PRODUCTION_VALUES)
    )


def _last_id(last_ids: Mapping[str, int]) -> Column:
    """Return the last id assigned in the row's target, or 0 if there is none."""
    cases = [
        when(col("target") == target, last_id) for target, last_id in last_ids.items()
    ]
    return coalesce(*cases, lit(0)).cast("bigint")
