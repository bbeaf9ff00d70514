"""Ingestion tests using real CSV files. All content, including the malformed lines, is synthetic."""

import os
import shutil

import duckdb
import pytest

from ovenlog.jobs import corrections, history, ingest, repairs
from ovenlog.schemas import DELIVERY, LOGS, PRODUCTION
from ovenlog.sources import drop_folder
from ovenlog.sources.dataset import Dataset
from ovenlog.sources.drop_folder import open_drop_folder
from ovenlog.sources.warehouse import Warehouse
from tests.plant import PlannedCrash
from tests.support import (
    DELIVERY_HEADER,
    PRODUCTION_HEADER,
    day,
    create_delivery_df,
    create_production_df,
    collect_sorted_tuples,
)

DIRTY_FILE = [
    "Day,Item,Group,Made,Rejected",
    "2025-10-06,SKU_Rye,Loaf,100,1",
    "2025-10-06,SKU_Rye,Loaf,200,2",
    "10/6/2025,SKU_Rye,Loaf,300,3",
    "2025-10-07,SKU_Rye,Loaf,,4",
    "2025-10-07,SKU_Rye,Loaf,500,5",
    "",
    "2025-10-07,SKU_Tart,N/A,600,6",
    "junk,SKU_Roll,Bun,700,7",
    "2025-10-08,SKU_Roll,Bun,10,20",
]
DELIVERY_FILE = [
    DELIVERY_HEADER,
    "2025-10-06,SKU_Rye,Store_9,4",
    "2025-10-06,SKU_Rye,Store_9,4",
]
COUNT_COLUMNS = ("rows_read", "rows_inserted", "rows_duplicate", "rows_rejected")


def test_keeps_first_valid_row_per_key_and_deduplicates_reuploads(plant):
    for _ in range(2):
        plant.drop("production.csv", DIRTY_FILE)
        plant.ingest()

    warehouse = plant.warehouse
    assert collect_sorted_tuples(
        warehouse.production.read(), "line_no", "production_date", "qty_produced"
    ) == [
        (2, day(0), 100),
        (6, day(1), 500),
        (10, day(2), 10),
    ]
    assert collect_sorted_tuples(
        warehouse.quarantine.read(after_batch=1), "line_no", "reject_reason"
    ) == [
        (5, "missing_field"),
        (8, "missing_field"),
        (9, "bad_date"),
    ]
    assert collect_sorted_tuples(
        warehouse.ledger.read(), "archive_name", *COUNT_COLUMNS
    ) == [
        ("production_20251210_183000.csv", 8, 3, 2, 3),
        ("production_20251210_183100.csv", 8, 0, 5, 3),
    ]


def test_duplicate_deliveries_are_appended_with_increasing_ids(spark, plant):
    history.import_history(
        plant.warehouse,
        {DELIVERY: create_delivery_df(spark, [(day(0), "SKU_Rye", "Store_9", 4)] * 3)},
    )
    for name in ("z_delivery.csv", "a_delivery.csv"):
        plant.drop(name, DELIVERY_FILE)
        plant.ingest()
    plant.ingest()
    assert collect_sorted_tuples(
        plant.warehouse.deliveries.read(), "id", "batch_no", "line_no"
    ) == [
        (1, 1, None),
        (2, 1, None),
        (3, 1, None),
        (4, 2, 2),
        (5, 2, 3),
        (6, 3, 2),
        (7, 3, 3),
    ]


def test_archives_routed_files_unchanged_and_ignores_unmatched_files(plant):
    unmatched_files = [
        "deliveries.csv",
        "kitchen=north/delivery.csv",
        "notes.txt",
        "old/delivery.csv",
        "production.CSV",
    ]
    plant.drop(
        "Crème +50% [#1] Delivery.csv",
        ["﻿" + DELIVERY_HEADER, *DELIVERY_FILE[1:]],
        ending="\r\n",
    )
    plant.drop("production_empty.csv", [])
    plant.drop("production_and_delivery.csv", DELIVERY_FILE)
    for name in unmatched_files:
        plant.drop(name, DELIVERY_FILE)
    original_bytes = (plant.drop_dir / "Crème +50% [#1] Delivery.csv").read_bytes()
    plant.ingest()

    assert plant.waiting() == unmatched_files
    assert (
        plant.archived()["Crème +50% [#1] Delivery_20251210_183000.csv"]
        == original_bytes
    )
    assert len(plant.archived()) == 3
    assert collect_sorted_tuples(
        plant.warehouse.ledger.read(), "archive_name", "target", *COUNT_COLUMNS
    ) == [
        ("Crème +50% [#1] Delivery_20251210_183000.csv", "delivery", 2, 2, 0, 0),
        ("production_and_delivery_20251210_183200.csv", "delivery", 2, 2, 0, 0),
        ("production_and_delivery_20251210_183200.csv", "production", 2, 0, 0, 2),
        ("production_empty_20251210_183100.csv", "production", 0, 0, 0, 0),
    ]


def test_a_copy_with_the_same_name_time_and_size_is_archived_beside_the_original_and_not_loaded(
    plant, tmp_path
):
    plant.drop("delivery.csv", DELIVERY_FILE)
    backup = shutil.copy2(plant.drop_dir / "delivery.csv", tmp_path)
    plant.ingest()
    shutil.copy2(backup, plant.drop_dir)
    plant.ingest()
    assert plant.waiting() == []
    assert len(list(plant.archive_dir.glob("*/delivery_20251210_183000.csv"))) == 2
    assert plant.warehouse.deliveries.read().count() == 2


def test_paginated_ingest_loads_all_matching_files_after_failure(plant, monkeypatch):
    def fail(*_, **__):
        raise PlannedCrash

    monkeypatch.setattr(drop_folder, "FILES_PER_PAGE", 2)
    stems = [
        "14:30 delivery",
        "_delivery",
        ".delivery",
        "%5Fdelivery",
        "{a,b}*? 100%25 delivery\\",
        "delivery",
    ]
    for stem in stems:
        plant.drop(f"{stem}.csv", DELIVERY_FILE)
    with monkeypatch.context() as patch, pytest.raises(PlannedCrash):
        patch.setattr(ingest, "stage_lines", fail)
        plant.ingest()
    assert not plant.archived()

    plant.drop("_delivery.csv", DELIVERY_FILE)
    for n_files in (6, 7):
        plant.ingest()
        assert plant.warehouse.deliveries.read().count() == 2 * n_files
    assert plant.waiting() == []
    assert sorted(name.rpartition("_2025")[0] for name in plant.archived()) == sorted(
        [*stems, "_delivery"]
    )


def test_lines_that_are_not_utf8_are_quarantined_and_never_merged(plant):
    lines = [
        f"2025-10-06,{sku},Bread,1,0" for sku in ("SKU_Pâte", "SKU_Päte", "SKU_Rye")
    ]
    plant.drop(
        "production.csv", [PRODUCTION_HEADER, *lines], ending="\r\n", encoding="cp1252"
    )
    plant.ingest()
    repairs.reload_quarantine(plant.warehouse)
    assert collect_sorted_tuples(plant.warehouse.production.read(), "sku") == [
        ("SKU_Rye",)
    ]
    assert (
        collect_sorted_tuples(plant.warehouse.quarantine.read(), "reject_reason")
        == [("bad_encoding",)] * 2
    )
    assert all(
        "SKU_Pâte".encode("cp1252") in content for content in plant.archived().values()
    )


def write_truncated_file(plant):
    """Write a delivery file truncated mid-line; return a callback that completes it and backdates its mtime."""
    plant.drop(
        "delivery.csv",
        [f"{DELIVERY_HEADER}\n2025-10-06,A,S,5\n2025-10-06,B,S,12"],
        ending="",
    )

    def finish_write():
        with (plant.drop_dir / "delivery.csv").open("a") as file:
            file.write("00\n2025-10-06,C,S,7\n")
        os.utime(plant.drop_dir / "delivery.csv", (0, 0))

    return finish_write


def test_a_file_that_grows_during_a_load_waits_and_holds_up_no_other(
    plant, monkeypatch
):
    pending_writes = [write_truncated_file(plant)]
    stage_lines = ingest.stage_lines

    def stage_while_copying(*args, **kwargs):
        added = stage_lines(*args, **kwargs)
        while pending_writes:
            pending_writes.pop()()
        return added

    monkeypatch.setattr(ingest, "stage_lines", stage_while_copying)
    plant.drop("delivery_whole.csv", [DELIVERY_HEADER, "2025-10-06,D,S,1"])
    for expected in ([("D", 1)], [("A", 5), ("B", 1200), ("C", 7), ("D", 1)]):
        plant.ingest()
        assert (
            collect_sorted_tuples(
                plant.warehouse.deliveries.read(), "sku", "qty_delivered"
            )
            == expected
        )


def test_a_file_that_grows_between_its_load_and_its_archiving_is_set_aside(
    plant, caplog
):
    finish_write = write_truncated_file(plant)
    ingest.load_pending_files(plant.folder, plant.warehouse)
    finish_write()
    plant.ingest()
    assert plant.warehouse.deliveries.read().count() == 2
    assert len(list(plant.archive_dir.glob("changed/*/delivery.csv"))) == 1
    assert "'delivery.csv' changed after it was loaded" in caplog.text


def test_new_tables_are_empty_with_schema_readable_by_spark_and_duckdb(spark, plant):
    for _ in range(2):
        plant.warehouse.create_tables()
    for log in LOGS:
        table_df = spark.read.parquet(str(plant.table_dir / log.table))
        assert table_df.isEmpty()
        assert ", ".join(map(" ".join, table_df.dtypes)).startswith(log.schema)
        assert (
            duckdb.read_parquet(f"{plant.table_dir}/{log.table}/**/*.parquet").columns[
                1
            ]
            == log.date_column
        )


def test_line_numbers_are_preserved_across_input_splits(plant, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "9000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    for name in ("delivery_a.csv", "delivery_b.csv"):
        plant.drop(
            name,
            [
                DELIVERY_HEADER,
                *(
                    f"2025-10-06,SKU_Rye,Store_9,{line_no}"
                    for line_no in range(2, 2000)
                ),
            ],
        )
    plant.ingest()
    stored_rows = collect_sorted_tuples(
        plant.warehouse.deliveries.read(), "id", "line_no", "qty_delivered"
    )
    assert [row[1:] for row in stored_rows] == [
        (line_no, line_no) for line_no in range(2, 2000)
    ] * 2


def test_file_is_archived_only_after_all_targets_are_loaded(plant):
    plant.drop("production_and_delivery.csv", DELIVERY_FILE)
    for log, expected_pending in ((PRODUCTION, 1), (DELIVERY, 0)):
        ingest.load_pending_files(plant.folder, plant.warehouse, [log])
        ingest.archive_loaded_files(plant.folder, plant.warehouse)
        assert len(plant.waiting()) == expected_pending


def test_screening_before_load_does_not_duplicate_quarantined_rows(plant):
    plant.drop("production.csv", DIRTY_FILE)
    for _ in range(2):
        assert ingest.screen_pending_files(plant.folder, plant.warehouse).count() == 3
        assert plant.warehouse.quarantine.read().count() == 3
    plant.ingest()
    assert plant.warehouse.quarantine.read().count() == 3
    assert collect_sorted_tuples(plant.warehouse.ledger.read(), *COUNT_COLUMNS) == [
        (8, 3, 2, 3)
    ]


def test_captured_folder_is_fully_archived_and_loaded_once(
    spark, awkward_dataset, tmp_path
):
    table_dir = str(tmp_path / "tables")
    archive_dir = str(tmp_path / "archive")
    first_run, second_run = (
        collect_sorted_tuples(
            ingest.ingest_drop_folder(spark, awkward_dataset, table_dir, archive_dir)
        )
        for _ in "12"
    )
    assert first_run == second_run
    assert Warehouse(spark, table_dir).journal.batch_no == 1

    loaded_file_ids = {file_id for file_id, *_ in first_run}
    archived_df = (
        open_drop_folder(spark, awkward_dataset, archive_dir)
        .archived_lines.read()
        .drop("batch_no")
    )
    assert collect_sorted_tuples(archived_df) == [
        line
        for line in collect_sorted_tuples(Dataset(spark, awkward_dataset).lines())
        if line[0] in loaded_file_ids
    ]


def test_corrections_recover_from_crashes_and_rewrite_only_affected_partitions(
    spark, plant, crashes
):
    stored_rows = [(day(offset), "SKU_Rye", "Loaf", 100, 1) for offset in (-30, 0, 1)]
    history.import_history(
        plant.warehouse, {PRODUCTION: create_production_df(spark, stored_rows)}
    )
    september_partition = (
        plant.table_dir
        / "production_metrics"
        / "batch_no=1"
        / "production_month=2025-09-01"
    )
    original_files = sorted(september_partition.iterdir())
    lines = [
        "2025-10-06,SKU_Rye,Loaf,200,2",
        "10/6/2025,SKU_Rye,Bun,300,3",
        "2025-10-06,SKU_Rye,Loaf,x,4",
    ]
    lines += [
        "2025-09-06,SKU_Rye,Loaf,100.0,1",
        "2025-10-09,SKU_Rye,Loaf,7,0",
        "2025-10-09,SKU_Rye,Loaf,8,0",
    ]
    expected = [(1, "Loaf", 100), (2, "Bun", 300), (3, "Loaf", 100), (9, "Loaf", 8)]

    plant.drop("production.csv", [PRODUCTION_HEADER, *lines])
    crashes.survive(
        lambda: corrections.apply_corrections(plant.folder, plant.warehouse)
    )
    assert (
        collect_sorted_tuples(
            plant.warehouse.production.read(), "id", "category", "qty_produced"
        )
        == expected
    )

    plant.drop("production_again.csv", [PRODUCTION_HEADER, *lines])
    corrections.apply_corrections(plant.folder, plant.warehouse)
    assert (
        collect_sorted_tuples(
            plant.warehouse.production.read(), "id", "category", "qty_produced"
        )
        == expected
    )
    assert sorted(september_partition.iterdir()) == original_files


@pytest.mark.parametrize(
    ("second_row", "complaint"),
    [
        ((day(0), "SKU_Rye", "Bun", 2, 0), "more than one row"),
        ((day(1), "SKU_Rye", None, 2, 0), "required value"),
    ],
)
def test_invalid_history_is_rejected_atomically(spark, plant, second_row, complaint):
    production_df = create_production_df(
        spark, [(day(0), "SKU_Rye", "Loaf", 1, 0), second_row]
    )
    deliveries_df = create_delivery_df(spark, [(day(0), "SKU_Rye", "Store_9", 4)])
    with pytest.raises(history.InvalidHistoryError, match=complaint):
        history.import_history(
            plant.warehouse, {PRODUCTION: production_df, DELIVERY: deliveries_df}
        )
    assert [plant.warehouse.log(log).read().count() for log in LOGS] == [0, 0]

    history.import_history(plant.warehouse, {DELIVERY: deliveries_df})
    assert [plant.warehouse.log(log).read().count() for log in LOGS] == [0, 1]
