"""Check that large-batch load optimizations apply without changing results. All input lines are synthetic."""

from itertools import product

import pytest
from pyspark.sql.functions import col, lit, sha2, spark_partition_id, try_to_date

from ovenlog.functions.dates import parse_date
from ovenlog.jobs.history import import_history
from ovenlog.operators import joins, validation
from ovenlog.schemas import DELIVERY, LOGS, PRODUCTION, PRODUCTION_KEY
from ovenlog.streaming import arrivals
from ovenlog.streaming.lifecycle import start
from ovenlog.streaming.replay import PART_COLUMN, Replay
from tests.support import (
    ARRIVAL,
    before_each_action,
    day,
    create_df,
    make_production_history,
    get_physical_plan,
    create_production_df,
    collect_sorted_tuples,
)
from tests.test_streaming import ParquetStreamSource

LINE_NUMBERS = [*range(2, 131), 2**40 + 2]


def make_delivery_lines(file_id, line_numbers):
    return [
        (
            file_id,
            "delivery.csv",
            False,
            ARRIVAL,
            line_no,
            f"{day(0)},SKU_Rye,Store_9,4",
        )
        for line_no in line_numbers
    ]


def load_as_one_batch(plant, base_dir, *line_groups):
    source = ParquetStreamSource(
        plant.spark, base_dir / "lines", arrivals.ARRIVAL_SCHEMA
    )
    for lines in line_groups:
        source.send(lines)
    arrivals.load_arrivals(
        source.stream, plant.warehouse, [DELIVERY]
    ).awaitTermination()
    return collect_sorted_tuples(
        plant.warehouse.deliveries.read(), "file_id", "line_no"
    )


def test_batch_without_duplicates_does_not_materialize_raw_lines(
    spark, plant, tmp_path, monkeypatch
):
    materialized_columns = []
    before_each_action(
        spark, monkeypatch, lambda df: materialized_columns.append(df.columns)
    )
    assert load_as_one_batch(
        plant, tmp_path, make_delivery_lines(1, LINE_NUMBERS)
    ) == list(product([1], LINE_NUMBERS))
    assert all(
        "reject_reason" in columns
        for columns in materialized_columns
        if "line_text" in columns
    )


@pytest.mark.parametrize("max_broadcast_bytes", [0, joins.MAX_BROADCAST_BYTES])
def test_deduplicates_lines_within_batch(
    plant, tmp_path, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    files = [make_delivery_lines(file_id, LINE_NUMBERS) for file_id in (1, 2, 3)]
    duplicates = make_delivery_lines(1, [63]) + make_delivery_lines(
        2, LINE_NUMBERS[-1:]
    )
    assert load_as_one_batch(plant, tmp_path, *files, duplicates) == list(
        product([1, 2, 3], LINE_NUMBERS)
    )


def test_single_file_replay_part_is_split_across_tasks(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "2m"})
    df = spark.range(100_000, numPartitions=1).select(
        sha2(col("id").cast("string"), 256).alias("text")
    )
    replay = Replay(df.withColumn(PART_COLUMN, lit(1)), "text string")
    partition_sizes = []
    replay.release_part()
    writer = replay.stream.writeStream.foreachBatch(
        lambda batch_df, _: partition_sizes.extend(
            n for _, n in batch_df.groupBy(spark_partition_id()).count().collect()
        )
    )
    start(writer, str(tmp_path / "checkpoint"), None).awaitTermination()
    assert sum(partition_sizes) == 100_000 and max(partition_sizes) < 60_000


def test_late_rows_in_large_load_are_looked_up_by_key_not_by_date(
    spark, plant, monkeypatch
):
    stored_rows = make_production_history(
        "SKU_Rye", [1] * 70
    ) + make_production_history("SKU_Roll", [1] * 70)
    import_history(
        plant.warehouse, {PRODUCTION: create_production_df(spark, stored_rows)}
    )
    late_rows = make_production_history("SKU_Roll", [1] * 30)
    current_rows = [
        row
        for sku_no in range(100)
        for row in make_production_history(f"SKU_{sku_no}", [1], start=69)
    ]
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 2000)
    candidates_df = plant.warehouse.production_near(
        create_production_df(spark, late_rows + current_rows)
    )
    assert collect_sorted_tuples(candidates_df, *PRODUCTION_KEY) == [
        *(row[:2] for row in late_rows),
        (day(69), "SKU_Roll"),
        (day(69), "SKU_Rye"),
    ]


def test_comma_split_fast_path_matches_csv_parser(spark, monkeypatch):
    values = [
        "",
        " ",
        " é ",
        "#",
        "\\",
        "\t",
        "\ufeff",
        "NA",
        "'",
        '"a,b"',
        'a"',
        "\0",
        "a\nb",
        "a\r",
        "\x85",
        "😀",
    ]
    lines = [
        ",".join([a, *[b] * n, c])
        for a, b, c in product(values, repeat=3)
        for n in range(1, 5)
    ]
    rows = product([*(log.target for log in LOGS), "unknown"], [*lines, *values, None])
    lines_df = create_df(spark, "target string, line_text string", rows)
    fast_path_result = validation.split_fields(lines_df).toArrow()
    monkeypatch.setattr(
        validation, "plain_fields", lambda line: lit(None).cast("array<string>")
    )
    assert collect_sorted_tuples(fast_path_result) == collect_sorted_tuples(
        validation.split_fields(lines_df)
    )


@pytest.mark.parametrize(
    "pattern", ["yyyy-M-d", "M/d/yyyy", "d/M/yyyy", "M/d/yy", "yyyy/M/d"]
)
def test_numeric_dates_use_fast_path_and_match_spark_parser(spark, pattern):
    years = (
        ["0001", "1582", "1900", "2000", "2024", "2025", "9999"]
        if "yyyy" in pattern
        else ["00", "25", "69", "99"]
    )
    months = [*map(str, range(1, 13)), "02", "09"]
    days = [*map(str, range(33)), "00", "07", "99"]
    template = (
        pattern.replace("yyyy", "yy")
        .replace("yy", "{0}")
        .replace("M", "{1}")
        .replace("d", "{2}")
    )
    raw_df = create_df(
        spark,
        "text string",
        [(template.format(*parts),) for parts in product(years, months, days)],
    )
    parsed_df = raw_df.repartition(2).withColumn(
        "day", parse_date(col("text"), [pattern])
    )
    assert collect_sorted_tuples(parsed_df) == collect_sorted_tuples(
        raw_df.withColumn("day", try_to_date("text", pattern))
    )
    assert "gettimestamp" not in get_physical_plan(parsed_df)
