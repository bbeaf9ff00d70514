import pytest

from ovenlog.sources.storage import Storage
from ovenlog.sources.tables import BatchTable, Journal, SnapshotTable
from tests.support import create_df, collect_sorted_tuples

SCHEMA = "sku string, units bigint"


def test_journal_reads_updates_from_another_writer(spark, tmp_path):
    reader, writer = (Journal(spark, str(tmp_path)) for _ in range(2))
    assert reader.get("stage", "none") == "none"
    writer.record(stage="load", files=3)
    writer.commit(stage="report")
    for journal in (reader, Journal(spark, str(tmp_path))):
        assert (journal.get("stage"), journal.get("files"), journal.batch_no) == (
            "report",
            3,
            1,
        )


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    storage = Storage(spark)
    path = str(tmp_path / "entry")
    storage.create_text(path, "first")
    with pytest.raises(FileExistsError):
        storage.create_text(path, "second")
    assert storage.read_text(path) == "first"


def test_staged_batch_is_invisible_until_commit_and_overwritten_on_retry(
    spark, tmp_path
):
    journal = Journal(spark, str(tmp_path))
    table = BatchTable(spark, str(tmp_path / "rows"), SCHEMA, journal)
    for sku in ("SKU_Rye", "SKU_Tart"):
        committed_rows = collect_sorted_tuples(table.read())
        for units in (1, 2):
            table.stage(create_df(spark, SCHEMA, [(sku, units)]))
        assert collect_sorted_tuples(table.read()) == committed_rows
        journal.commit()
    assert collect_sorted_tuples(table.read()) == [
        ("SKU_Rye", 2, 1),
        ("SKU_Tart", 2, 2),
    ]
    assert collect_sorted_tuples(table.read(after_batch=1)) == [("SKU_Tart", 2, 2)]


def test_snapshot_applies_upserts_and_is_unchanged_by_failed_write(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), SCHEMA)
    for changes in (
        [("SKU_Rye", 1), ("SKU_Tart", 1)],
        [("SKU_Rye", 2)],
        [("SKU_Roll", 3)],
    ):
        table.replace(table.upserted(create_df(spark, SCHEMA, changes), ["sku"]))
    with pytest.raises(Exception, match="planned failure"):
        table.replace(
            table.read().filter("assert_true(units < 3, 'planned failure') IS NULL")
        )
    assert table.version == 3
    assert collect_sorted_tuples(table.read()) == [
        ("SKU_Roll", 3),
        ("SKU_Rye", 2),
        ("SKU_Tart", 1),
    ]
