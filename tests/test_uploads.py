"""Tests for upload-level data quality issues, using synthetic files."""

from datetime import date, timedelta

from hypothesis import given
from hypothesis import strategies as st

from ovenlog.operators.loading import assign_consecutive_ids
from ovenlog.operators.uploads import repair_dates, find_duplicate_uploads
from ovenlog.plans import loads_sql, uploads
from ovenlog.schemas import ENTRY_SCHEMA, LINE_SCHEMA
from tests.support import (
    ARRIVAL,
    make_capture_tables,
    validate_file_lines,
    create_df,
    run_sql,
    collect_sorted_tuples,
)


def collect_repaired_dates(spark, raw_dates, *columns):
    validated_df = validate_file_lines(
        spark,
        "delivery.csv",
        [f'"{raw_date}",SKU_Rye,Store_9,4' for raw_date in raw_dates],
    )
    return collect_sorted_tuples(
        repair_dates(validated_df), "date_raw", "repaired_date", *columns
    )


def test_free_form_dates_are_repaired(spark):
    raw_dates = [
        "9th Dec 2025",
        "Tuesday, the 9th of December 2025",
        "Dec. 9 2025",
        "9DEC2025",
        "2025.12.09",
        "9 dec 25",
        "2025-Dec-09",
        "Tue, 09 Dec 2025 14:30:00 GMT",
        "20251209T143000Z",
        "December 9th, 2025 at 5 pm",
        "46000",
    ]
    assert dict(collect_repaired_dates(spark, raw_dates)) == dict.fromkeys(
        raw_dates, date(2025, 12, 9)
    )


@given(
    st.lists(st.dates(date(2000, 1, 1), date(2099, 12, 31)), min_size=20, max_size=40)
)
def test_date_repair_round_trips_free_form_formats(spark, dates):
    formats = [
        "%A, %d %B %Y",
        "%d %b %Y",
        "%Y.%m.%d",
        "%a %b %d %Y",
        "%d/%b/%y",
        "%B %d %Y %H:%M",
    ]
    expected = {value.strftime(fmt): value for value in dates for fmt in formats}
    assert dict(collect_repaired_dates(spark, expected)) == expected


def test_ambiguous_date_resolves_to_candidate_closest_to_arrival(spark):
    assert collect_repaired_dates(
        spark, ["01.12.2025", "12.01.2025", "16.12.2025"], "other_reading"
    ) == [
        ("01.12.2025", date(2025, 12, 1), date(2025, 1, 12)),
        ("12.01.2025", date(2025, 12, 1), date(2025, 1, 12)),
        ("16.12.2025", date(2025, 12, 16), None),
    ]


def test_incomplete_or_invalid_dates_are_not_repaired(spark):
    assert (
        collect_repaired_dates(
            spark,
            [
                "12/2025",
                "Dec-25",
                "same day",
                "#VALUE!",
                "11/31/2025",
                "00/00/0000",
                "12345",
            ],
        )
        == []
    )


def test_line_with_another_validation_error_is_not_repaired(spark):
    assert repair_dates(
        validate_file_lines(spark, "delivery.csv", ["9th Dec 2025,SKU_Rye,Store_9,2.5"])
    ).isEmpty()


def test_only_lines_quarantined_for_bad_date_are_repaired(spark, any_dataset):
    quarantined = run_sql(
        f"FROM ({loads_sql.QUARANTINED_LINES}) WHERE reject_reason = 'bad_date'",
        any_dataset,
    )
    key_columns = ("file_id", "line_no", "target")
    repaired_keys = collect_sorted_tuples(
        uploads.repair_free_form_dates(spark, any_dataset), *key_columns
    )
    assert set(repaired_keys) <= set(collect_sorted_tuples(quarantined, *key_columns))
    assert len(set(repaired_keys)) == len(repaired_keys)
    assert bool(repaired_keys) == bool(quarantined)


def test_duplicate_uploads_match_on_content_and_line_order_across_blocks(spark):
    data_lines = [f"line {number}" for number in range(10)]
    lines_by_file_id = {
        5: ["header", *data_lines],
        4: ["other header", "", *data_lines[:4], None, None, *data_lines[4:]],
        3: ["header", *data_lines[1:], data_lines[0]],
        2: ["header", *data_lines, "twice", "twice"],
        1: ["header", *data_lines, "again", "again"],
    }
    tables = make_capture_tables(
        (file_id, "delivery.csv", ARRIVAL - timedelta(hours=file_id), lines)
        for file_id, lines in lines_by_file_id.items()
    )
    entries_df = create_df(spark, ENTRY_SCHEMA, tables["drop_files"])
    lines_df = create_df(spark, LINE_SCHEMA, tables["drop_lines"])
    assert collect_sorted_tuples(
        find_duplicate_uploads(entries_df, lines_df, lines_per_block=3)
    ) == [(4, "delivery.csv", 5, 10)]


def test_ids_are_consecutive_across_blocks_and_files(spark, as_on_a_cluster):
    ordered_lines = [
        (ARRIVAL, 7, 2),
        (ARRIVAL, 7, 5),
        (ARRIVAL, 7, 6),
        (ARRIVAL, 8, 3),
        (ARRIVAL + timedelta(1), 1, 2),
    ]
    lines = [("delivery", *line) for line in reversed(ordered_lines)] + [
        ("production", ARRIVAL, 7, 9)
    ]
    lines_df = create_df(
        spark,
        "target string, arrived_at timestamp_ntz, file_id bigint, line_no bigint",
        lines,
    )
    numbered_df = assign_consecutive_ids(lines_df, {"delivery": 40}, lines_per_block=3)
    assert collect_sorted_tuples(numbered_df, "id", "file_id", "line_no") == [
        (1, 7, 9),
        (41, 7, 2),
        (42, 7, 5),
        (43, 7, 6),
        (44, 8, 3),
        (45, 1, 2),
    ]
