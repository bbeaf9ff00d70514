"""Tests for executor-side ingestion of many files. All file content, including the invalid bytes, is synthetic."""

import os

import pyarrow as pa
import pytest

from ovenlog.functions.file_names import is_routed
from ovenlog.sources import drop_folder, mounted_files
from ovenlog.sources.storage import Storage
from tests import test_ingest
from tests.support import DELIVERY_HEADER, collect_sorted_tuples

CONTENTS = {
    "delivery.csv": b"head\na\n\nb\n",
    "14:30 delivery.csv": b"head\r\nP\xe2te\r\n\r\nlast",
    "_delivery.csv": b"head\ra\r\r\nb\x0b\x0c\x1c\xc2\x85\x00c\n\n",
    "Crème 50%25 [1] delivery.csv": b"\xef\xbb\xbfhead\n\xef\xbb\xbfa\n",
    "mark_delivery.csv": b"\xef\xbb\xbf",
    "empty_delivery.csv": b"",
    "_large_delivery.csv": b"".join(
        b"line %d\r\n" % line_no for line_no in range(3000)
    ),
}


@pytest.fixture
def crowded(monkeypatch):
    monkeypatch.setattr(drop_folder, "FEW_FILES", 0)


def test_many_small_files_are_ingested_without_driver_access(plant, monkeypatch):
    for file_no in range(60):
        prefix = ("", "_", "14:30 ")[file_no % 3]
        plant.drop(
            f"{prefix}delivery_{file_no}.csv",
            [DELIVERY_HEADER, f"2025-10-06,SKU_Rye,Store_9,{file_no}"],
        )
    input_contents = sorted(path.read_bytes() for path in plant.drop_dir.iterdir())
    accessed_paths, resolve = [], Storage._resolve
    monkeypatch.setattr(
        Storage,
        "_resolve",
        lambda storage, path: accessed_paths.append(path) or resolve(storage, path),
    )
    plant.ingest()

    assert [path for path in accessed_paths if path.endswith(".csv")] == []
    assert collect_sorted_tuples(
        plant.warehouse.deliveries.read(), "id", "qty_delivered"
    ) == [(n + 1, n) for n in range(60)]
    assert plant.waiting() == [] and sorted(plant.archived().values()) == input_contents


def test_executor_side_listing_and_reading_match_spark_reader(
    plant, configure, monkeypatch
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "9000",
            "spark.sql.files.openCostInBytes": "1k",
        }
    )
    plant.drop("old/delivery.csv", [])
    for name, content in CONTENTS.items():
        (plant.drop_dir / name).write_bytes(content)
    for path in plant.drop_dir.iterdir():
        os.utime(path, ns=(0, 1_700_000_000_123_999_999))

    def read_folder(file_count_threshold):
        monkeypatch.setattr(drop_folder, "FEW_FILES", file_count_threshold)
        entries = plant.folder.entries().filter(
            f"file_path <> '{drop_folder.ESCAPED_FOLDER}'"
        )
        lines = plant.folder.lines(entries.filter(is_routed()))
        return (
            collect_sorted_tuples(entries),
            lines.dtypes,
            collect_sorted_tuples(
                lines.selectExpr("file_id", "line_no", "hex(line_text)")
            ),
        )

    executor_result = read_folder(0)
    assert (
        len(executor_result[0]) == len(CONTENTS) + 1 and len(executor_result[2]) > 3000
    )
    assert executor_result == read_folder(100) == read_folder(0)


def test_retried_archive_task_skips_reuploaded_file(plant):
    plant.drop("delivery.csv", [DELIVERY_HEADER])
    (listing,) = mounted_files.list_shares(
        str(plant.drop_dir), 1, [pa.record_batch({"id": [0]})]
    )
    to_archive = listing.append_column("file_id", pa.array([7])).append_column(
        "archive_name", pa.array(["kept.csv"])
    )
    for is_reuploaded in (False, False, True):
        if is_reuploaded:
            plant.drop("delivery.csv", [DELIVERY_HEADER])
        mounted_files.archive_files(
            str(plant.drop_dir), str(plant.archive_dir), [to_archive]
        )
    assert plant.waiting() == ["delivery.csv"] and list(plant.archived()) == [
        "kept.csv"
    ]


def test_file_modified_during_load_is_deferred(plant, crowded, monkeypatch):
    test_ingest.test_a_file_that_grows_during_a_load_waits_and_holds_up_no_other(
        plant, monkeypatch
    )


def test_file_modified_after_load_is_set_aside(plant, crowded, caplog):
    test_ingest.test_a_file_that_grows_between_its_load_and_its_archiving_is_set_aside(
        plant, caplog
    )


def test_duplicate_file_is_archived_alongside_original(plant, crowded, tmp_path):
    test_ingest.test_a_copy_with_the_same_name_time_and_size_is_archived_beside_the_original_and_not_loaded(
        plant, tmp_path
    )
