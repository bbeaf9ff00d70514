"""Tests for file routing, CSV parsing and line validation. The malformed lines are synthetic."""

import csv
import io
from datetime import datetime

from hypothesis import given
from hypothesis import strategies as st

from ovenlog.functions.fields import (
    MISSING_VALUE_MARKERS,
    parse_csv_line,
    parse_quantity,
)
from ovenlog.functions.file_names import archive_name
from ovenlog.operators.validation import compute_routing_flags, get_valid_rows
from ovenlog.schemas import ENTRY_SCHEMA, PRODUCTION
from tests.support import (
    ARRIVAL,
    validate_file_lines,
    day,
    evaluate,
    create_df,
    collect_sorted_tuples,
)


def test_file_name_determines_routing_and_watcher_trigger(spark):
    expected = [
        ("production_a.csv", True, False, True),
        ("My Production.csv", True, False, True),
        ("StoreDelivery.csv", False, True, True),
        ("delivery_of_production.csv", True, True, True),
        ("PRODUCTION.csv", False, False, True),
        ("production.CSV", False, False, True),
        ("deliveries.csv", False, False, True),
        ("production.csv ", False, False, False),
        ("production.csv.tmp", False, False, False),
        ("sub/production_z.csv", False, False, False),
        ("production_folder.csv", False, False, False),
    ]
    entries = [
        (file_id, path, "folder" in path, ARRIVAL)
        for file_id, (path, *_) in enumerate(expected)
    ]
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            compute_routing_flags(create_df(spark, ENTRY_SCHEMA, entries))
        )
    ] == expected


def test_archive_name_preserves_timestamp_in_dst_gap(spark, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    entry_df = create_df(
        spark,
        ENTRY_SCHEMA,
        [(1, "production.csv.csv", False, datetime(2025, 3, 9, 2, 30, 0, 999_999))],
    )
    assert collect_sorted_tuples(entry_df.select(archive_name())) == [
        ("production.csv_20250309_023000.csv",)
    ]


@given(
    st.lists(
        st.lists(st.text(' \t,";\\#aé﻿\U0001f950', max_size=6), min_size=1, max_size=5),
        min_size=50,
    )
)
def test_parse_csv_line_round_trips_csv_writer_output(spark, records):
    def to_csv_line(fields):
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(fields)
        return buffer.getvalue()

    parsed_records = evaluate(
        spark,
        lambda line: parse_csv_line(line, ["a", "b", "c"]),
        "string",
        map(to_csv_line, records),
    )
    for fields, record in zip(records, parsed_records, strict=True):
        assert (record.misfit is None) == (len(fields) == 3)
        assert record.misfit or [record[name] or "" for name in "abc"] == fields


def test_parse_quantity_accepts_only_64_bit_integers(spark):
    valid_cases = {
        "5": 5,
        " +7 ": 7,
        "-3": -3,
        "007": 7,
        "5.000": 5,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    invalid_inputs = [
        "2.5",
        "1,200",
        "12 pcs",
        "5.",
        ".0",
        "1e3",
        "0x10",
        "٣",
        "\t5",
        "5\n",
        "- 5",
        " ",
        str(2**63),
    ]
    assert evaluate(
        spark, parse_quantity, "string", [*valid_cases, *invalid_inputs]
    ) == [*valid_cases.values(), *[None] * len(invalid_inputs)]


def test_first_failed_check_determines_reject_reason(spark):
    expected_reasons = {
        "junk,,Bread,x": "bad_width",
        "2025-10-06,SKU_Rye,Bread,1,0,": "bad_width",
        "2025-10-06;SKU_Rye;Bread;1;0": "bad_width",
        "," * 30_000: "bad_width",
        "junk,,Bread,x,0": "missing_field",
        "junk,SKU_Rye,Bread,x,0": "bad_date",
        "date,sku,category,qty_produced,qty_defective": "bad_date",
        "2025-10-06,SKU_Rye,Bread,1,0.5": "bad_quantity",
    }
    assert (
        dict(
            collect_sorted_tuples(
                validate_file_lines(spark, "production.csv", expected_reasons),
                "line_text",
                "reject_reason",
            )
        )
        == expected_reasons
    )


def test_unescaped_quote_handling_is_independent_of_line_length(spark):
    reason_by_sku = {
        'SKU_12" Pie': None,
        '"SKU_12" Pie': "bad_width",
        '"SKU_12 Pie': "bad_width",
    }
    lines = [
        f"2025-12-01,{sku},{'x' * length},10,1"
        for length in (100, 100_000)
        for sku in reason_by_sku
    ]
    results = collect_sorted_tuples(
        validate_file_lines(spark, "production.csv", lines),
        "line_no",
        "sku",
        "reject_reason",
    )
    assert [row[1:] for row in results] == [
        (None if reason else sku, reason) for sku, reason in reason_by_sku.items()
    ] * 2


def test_missing_value_markers_require_exact_match(spark):
    lines = [
        f'2025-10-06,"{sku}",Bread,1,0'
        for sku in [*MISSING_VALUE_MARKERS, " NA", "Null", " "]
    ]
    assert collect_sorted_tuples(
        get_valid_rows(validate_file_lines(spark, "production.csv", lines), PRODUCTION),
        "sku",
    ) == [
        (" ",),
        (" NA",),
        ("Null",),
    ]


def test_blank_lines_are_skipped_and_implausible_quantities_are_valid(spark):
    validated_df = validate_file_lines(
        spark, "production.csv", [None, "", "  ", "2025-10-06,SKU_Rye,Bread,-1,20"]
    )
    assert validated_df.count() == 1
    assert collect_sorted_tuples(
        get_valid_rows(validated_df, PRODUCTION), "line_no", *PRODUCTION.columns
    ) == [(5, day(0), "SKU_Rye", "Bread", -1, 20)]


def test_file_matching_both_targets_is_validated_once_per_target(spark):
    validated_df = validate_file_lines(
        spark, "production_delivery.csv", ["2025-10-06,SKU_Rye,Store_9,4"]
    )
    assert collect_sorted_tuples(validated_df, "target", "reject_reason") == [
        ("delivery", None),
        ("production", "bad_width"),
    ]
