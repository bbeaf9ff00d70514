from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from ovenlog.functions import calendar
from ovenlog.functions.dates import parse_date, spreadsheet_date, strip_time
from tests.support import day, evaluate

MARCH_9 = date(2024, 3, 9)
APRIL_18 = date(2024, 4, 18)


def parse_date_strings(spark, texts):
    texts = list(texts)
    return dict(
        zip(
            texts,
            evaluate(spark, lambda text: parse_date(strip_time(text)), "string", texts),
        )
    )


def test_parses_all_supported_date_formats(spark):
    date_strings = [
        "2024-04-18",
        "2024-4-18",
        "4/18/2024",
        "18/4/2024",
        "4/18/24",
        "2024/04/18",
        "4-18-2024",
        "18-Apr-2024",
        "18-APR-24",
        "Apr 18, 2024",
        "april 18, 2024",
        "20240418",
        "  2024-04-18 ",
    ]
    assert parse_date_strings(spark, date_strings) == dict.fromkeys(
        date_strings, APRIL_18
    )


def test_ambiguous_dates_are_parsed_month_first(spark):
    expected = {
        "3/9/2024": MARCH_9,
        "03/09/2024": MARCH_9,
        "13/9/2024": date(2024, 9, 13),
        "13/9/24": None,
    }
    assert parse_date_strings(spark, expected) == expected


def test_two_digit_year_maps_to_2000s(spark):
    assert parse_date_strings(spark, ["3/9/99"]) == {"3/9/99": date(2099, 3, 9)}


def test_time_and_time_zone_do_not_shift_date(spark, configure):
    configure({"spark.sql.session.timeZone": "Pacific/Kiritimati"})
    timestamps = [
        "2024-03-09T23:59:59-12:00",
        "2024-03-09 00:00:00",
        "3/9/2024 2:30 PM",
        "Mar 9, 2024 0:01 whenever",
    ]
    assert parse_date_strings(spark, timestamps) == dict.fromkeys(timestamps, MARCH_9)


def test_invalid_dates_return_null_without_raising(spark):
    invalid_dates = [
        "2/30/2024",
        "2023-02-29",
        "0000-01-01",
        "45400",
        "junk",
        "",
        None,
        "2024-04-18x",
        "2024-04-18\n",
        "+2024-04-18",
        "12024-04-18",
        "2024-004-18",
        "Sept 3, 2024",
        "٢٠٢٤-04-18",
        "2024-04-18 14",
    ]
    assert parse_date_strings(spark, invalid_dates) == dict.fromkeys(invalid_dates)


@given(
    st.lists(st.dates(date(2000, 1, 1), date(2099, 12, 31)), min_size=20, max_size=40)
)
def test_formatted_dates_round_trip(spark, dates):
    formats = [
        "%Y-%m-%d",
        "%m/%d/%Y",
        "%m/%d/%y",
        "%m-%d-%Y",
        "%d-%b-%y",
        "%b %d, %Y",
        "%B %d, %Y",
        "%Y%m%d",
    ]
    expected = {value.strftime(fmt): value for value in dates for fmt in formats}
    assert parse_date_strings(spark, expected) == expected


def test_custom_date_patterns_are_applied_and_validated(spark):
    parsed = evaluate(
        spark,
        lambda text: parse_date(text, ["d.M.yyyy"]),
        "string",
        ["9.3.2024", "9x3x2024"],
    )
    assert parsed == [MARCH_9, None]
    with pytest.raises(ValueError, match="unsupported"):
        parse_date(col("text"), ["EEE d"])


def test_parses_spreadsheet_serial_dates(spark):
    parsed = evaluate(
        spark, spreadsheet_date, "string", ["45400", " 45400.75 ", "454", "20240418"]
    )
    assert parsed == [APRIL_18, APRIL_18, None, None]


def test_weeks_start_on_monday_and_only_sunday_is_non_working(spark):
    week = [day(offset) for offset in range(7)]
    assert evaluate(spark, calendar.week_start, "date", week) == [day(0)] * 7
    assert evaluate(spark, calendar.is_working_day, "date", week) == [True] * 6 + [
        False
    ]
    assert evaluate(spark, calendar.next_working_day, "date", week[4:]) == [
        day(5),
        day(7),
        day(7),
    ]
    assert evaluate(
        spark, calendar.previous_working_day, "date", [day(6), day(7), day(8)]
    ) == [day(5), day(5), day(7)]
