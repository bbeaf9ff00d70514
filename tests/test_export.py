import csv
from datetime import date

import pytest

from ovenlog.jobs.history import export_history
from ovenlog.schemas import DELIVERY, LOGS, PRODUCTION
from ovenlog.sources.csv_export import export_log, read_export
from ovenlog.sources.dataset import Dataset
from tests.support import (
    PRODUCTION_HEADER,
    day,
    create_delivery_df,
    create_production_df,
    collect_sorted_tuples,
)

# Synthetic values that a naive CSV writer would corrupt.
CSV_EDGE_CASES = [
    "a,b",
    'a"b',
    '"',
    '""',
    " padded ",
    "\ttab\t",
    "two\nlines",
    "a\r\nb",
    "a\rb",
    "back\\",
    '\\"',
    "#1",
    "",
    "NULL",
    "Crème \U0001f950",
    "﻿marked",
]


def test_edge_case_values_round_trip_through_spark_and_csv_reader(spark, tmp_path):
    rows = [
        (date(1500, 3, 1), text, text, -(2**63), 2**63 - 1) for text in CSV_EDGE_CASES
    ]
    export_log(create_production_df(spark, rows).coalesce(1), PRODUCTION, str(tmp_path))
    assert collect_sorted_tuples(
        read_export(spark, PRODUCTION, str(tmp_path))
    ) == sorted(rows)

    (csv_path,) = tmp_path.glob("production_log/*.csv")
    with csv_path.open(encoding="utf-8", newline="") as csv_file:
        assert list(csv.reader(csv_file)) == [
            PRODUCTION_HEADER.split(","),
            *(list(map(str, row)) for row in rows),
        ]


def test_export_overwrites_previous_export(spark, tmp_path):
    for units in (1, 2):
        export_log(
            create_delivery_df(spark, [(day(0), "SKU_Rye", "Store_9", units)] * 2),
            DELIVERY,
            str(tmp_path),
        )
    assert collect_sorted_tuples(
        read_export(spark, DELIVERY, str(tmp_path)), "qty_delivered"
    ) == [(2,), (2,)]


def test_export_does_not_overwrite_unrelated_directory(spark, tmp_path):
    notes_path = tmp_path / "delivery_log" / "notes.txt"
    notes_path.parent.mkdir()
    notes_path.write_text("keep")
    with pytest.raises(FileExistsError):
        export_log(create_delivery_df(spark, []), DELIVERY, str(tmp_path))
    assert notes_path.read_text() == "keep"


def test_ingesting_export_rebuilds_both_logs(spark, sample_dataset, plant, tmp_path):
    original = Dataset(spark, sample_dataset)
    export_history(
        spark, {log: original.log(log) for log in LOGS}, str(tmp_path / "export")
    )
    for csv_path in tmp_path.glob("export/*/*.csv"):
        csv_path.rename(plant.drop_dir / csv_path.name)
    plant.ingest()
    for log in LOGS:
        assert collect_sorted_tuples(
            plant.warehouse.log(log).read(), *log.columns
        ) == collect_sorted_tuples(original.log(log), *log.columns)
