import time
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from ovenlog.jobs import ingest
from ovenlog.operators.loading import LEDGER_COUNTS
from ovenlog.plans import loads_sql, streams
from ovenlog.schemas import DELIVERY, DELIVERY_SCHEMA, PRODUCTION_SCHEMA
from ovenlog.sources.drop_folder import CsvDropFolder
from ovenlog.streaming import arrivals, live_views
from ovenlog.streaming.lifecycle import is_new_batch, read_parquet_stream
from tests.plant import PlannedCrash
from tests.support import (
    ARRIVAL,
    PRODUCTION_HEADER,
    create_arrow_table,
    assert_same_table,
    to_csv_lines,
    day,
    make_production_history,
    add_row_ids,
    run_sql,
    collect_sorted_tuples,
)


class ParquetStreamSource:
    """A Parquet file stream source that tests append to one micro-batch at a time."""

    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self._folder = folder
        self._schema = schema
        self._sent = 0
        self.stream = read_parquet_stream(spark, str(folder), schema)

    def send(self, rows):
        self._sent += 1
        pq.write_table(
            create_arrow_table(self._schema, rows),
            self._folder / f"{self._sent}.parquet",
        )


@pytest.fixture
def lines_feed(spark, tmp_path):
    return ParquetStreamSource(spark, tmp_path / "lines", arrivals.ARRIVAL_SCHEMA)


@pytest.fixture
def production_feed(spark, tmp_path):
    return ParquetStreamSource(spark, tmp_path / "production", PRODUCTION_SCHEMA)


def make_arrival_rows(file_id, file_name, rows, first_line_no=2):
    return [
        (file_id, file_name, False, ARRIVAL, *line)
        for line in enumerate(to_csv_lines(rows), first_line_no)
    ]


def wait_until(query, is_done, timeout_seconds=180):
    deadline = time.monotonic() + timeout_seconds
    while not is_done():
        assert not query.awaitTermination(1) and time.monotonic() < deadline


def test_streaming_operations_match_daily_batch_results(spark, any_dataset):
    actual = streams.stream_daily_operations(spark, any_dataset).toArrow()
    expected = run_sql(loads_sql.SKU_STANDINGS, any_dataset).drop_columns(
        ["rows_added", "report_date", "yield_pct"]
    )
    assert_same_table(actual.drop_columns("n_alerts"), expected)
    assert all(
        n_alerts >= is_breached
        for is_breached, n_alerts in collect_sorted_tuples(
            actual, "is_breached", "n_alerts"
        )
    )


def test_skips_existing_key_and_loads_late_row_without_duplicate_alert(
    plant, lines_feed
):
    steps = [
        (make_production_history("SKU_Rye", [2] * 10), 10, 0),
        (make_production_history("SKU_Rye", [50], start=10), 11, 1),
        (
            make_production_history("SKU_Rye", [3], start=10)
            + make_production_history("SKU_Rye", [2], start=-365),
            12,
            1,
        ),
    ]
    for file_id, (rows, n_stored, n_alerts) in enumerate(steps):
        lines_feed.send(make_arrival_rows(file_id, "production.csv", rows))
        arrivals.operate_on_arrivals(
            lines_feed.stream, plant.warehouse
        ).awaitTermination()
        assert plant.warehouse.production.read().count() == n_stored
        assert plant.warehouse.outbox.alerts.read().count() == n_alerts
    assert collect_sorted_tuples(
        plant.warehouse.outbox.reports.read(), "report_date", "total_good"
    ) == [(day(9), 980), (day(10), 500)]


def test_file_split_across_retried_batches_is_appended_exactly_once(
    plant, lines_feed, crashes
):
    plant.warehouse.create_tables()
    for first_line_no in (2, 4):
        lines_feed.send(
            make_arrival_rows(
                1,
                "delivery.csv",
                [(day(0), "SKU_Rye", "Store_9", 4)] * 2,
                first_line_no,
            )
        )
        crashes.survive(
            lambda: arrivals.load_arrivals(
                lines_feed.stream, plant.warehouse, [DELIVERY]
            ).awaitTermination()
        )
    assert crashes.count == 4
    assert collect_sorted_tuples(
        plant.warehouse.deliveries.read(), "id", "line_no"
    ) == [(1, 2), (2, 3), (3, 4), (4, 5)]


def test_replayed_lines_are_deduplicated_with_one_ledger_row_per_file(
    plant, lines_feed
):
    delivery_lines = make_arrival_rows(
        1,
        "delivery.csv",
        [(day(0), "SKU_Rye", "Store_9", 4), ("made-up stray line",)] * 2,
    )
    production_lines = make_arrival_rows(
        2, "production.csv", make_production_history("SKU_Rye", [1]) * 3
    )
    for lines in (
        delivery_lines[:2] + production_lines[:2],
        delivery_lines + delivery_lines + production_lines,
    ):
        lines_feed.send(lines)
        arrivals.load_arrivals(lines_feed.stream, plant.warehouse).awaitTermination()
    warehouse = plant.warehouse
    assert collect_sorted_tuples(warehouse.deliveries.read(), "line_no") == [(2,), (4,)]
    assert collect_sorted_tuples(warehouse.quarantine.read(), "line_no") == [(3,), (5,)]
    assert collect_sorted_tuples(
        warehouse.ledger.read(), "file_id", *LEDGER_COUNTS
    ) == [(1, 4, 2, 0, 2), (2, 3, 1, 2, 0)]


def test_stale_checkpoint_is_rejected():
    assert [is_new_batch(0, None), is_new_batch(3, 2), is_new_batch(3, 3)] == [
        True,
        True,
        False,
    ]
    with pytest.raises(RuntimeError, match="checkpoint"):
        is_new_batch(0, 3)


def test_late_row_updates_daily_yield_exactly_once_across_retries(
    production_feed, tmp_path, crashes
):
    view = live_views.live_daily_yield(production_feed.stream, str(tmp_path / "view"))
    for rows in (
        make_production_history("SKU_Rye", [1])
        + make_production_history("SKU_Rye", [2], start=900),
        make_production_history("SKU_Roll", [3]),
    ):
        production_feed.send(add_row_ids(rows))
        crashes.survive(lambda: view.start().awaitTermination())
    assert collect_sorted_tuples(
        view.table.read(), "production_date", "n_skus", "qty_good"
    ) == [(day(0), 2, 1960), (day(900), 1, 980)]


def test_period_view_evicts_skus_as_window_advances(production_feed, tmp_path, crashes):
    view = live_views.live_period_summary(
        production_feed.stream, str(tmp_path / "view")
    )
    steps = [
        (
            make_production_history("SKU_Rye", [1, 1])
            + make_production_history("SKU_Tart", [1]),
            [("SKU_Rye", 2), ("SKU_Tart", 1)],
        ),
        (
            make_production_history("SKU_Roll", [1], start=8),
            [("SKU_Roll", 1), ("SKU_Rye", 1)],
        ),
        (
            make_production_history("SKU_late", [1, 1, 1]),
            [("SKU_Roll", 1), ("SKU_Rye", 1), ("SKU_late", 2)],
        ),
    ]
    for rows, expected in steps:
        production_feed.send(add_row_ids(rows))
        crashes.survive(lambda: view.start().awaitTermination())
        assert collect_sorted_tuples(view.table.read(), "sku", "n_days") == expected


def test_overdelivery_is_resolved_by_production_or_return(
    spark, production_feed, tmp_path
):
    delivery_feed = ParquetStreamSource(spark, tmp_path / "deliveries", DELIVERY_SCHEMA)
    view = live_views.live_overdeliveries(
        production_feed.stream, delivery_feed.stream, str(tmp_path / "view")
    )
    steps = [
        (delivery_feed, (day(0), "SKU_Rye", "Store_9", 8), [(False, 8)]),
        (production_feed, (day(0), "SKU_Rye", "Bread", 10, 2), []),
        (delivery_feed, (day(0), "SKU_Rye", "Store_10", 3), [(True, 3)]),
        (delivery_feed, (day(0), "SKU_Rye", "Store_10", -3), []),
    ]
    for feed, row, expected in steps:
        feed.send(add_row_ids([row]))
        view.start().awaitTermination()
        assert (
            collect_sorted_tuples(view.table.read(), "has_production", "excess_qty")
            == expected
        )


def test_watcher_loads_reused_file_name_and_skips_partially_copied_file(plant):
    (plant.drop_dir / "production_half_copied.csv").write_text(PRODUCTION_HEADER)
    folder = CsvDropFolder(
        plant.spark,
        str(plant.drop_dir),
        str(plant.archive_dir),
        settling_time=timedelta(hours=1),
    )
    watcher = arrivals.watch_drop_folder(folder, plant.warehouse, interval="1 second")
    try:
        for batch_no in (1, 2):
            plant.drop(
                "production.csv",
                [
                    PRODUCTION_HEADER,
                    *to_csv_lines(
                        make_production_history("SKU_Rye", [2], start=batch_no)
                    ),
                ],
            )
            wait_until(
                watcher,
                lambda: plant.warehouse.journal.get("published_batch") == batch_no,
            )
    finally:
        watcher.stop()
    assert collect_sorted_tuples(
        plant.warehouse.outbox.reports.read(), "report_date"
    ) == [(day(1),), (day(2),)]
    assert plant.waiting() == ["production_half_copied.csv"]


def test_watcher_logs_failed_run_and_loads_file_on_retry(plant, monkeypatch):
    original_stage_lines = ingest.stage_lines

    def fail_once(*_, **__):
        monkeypatch.setattr(ingest, "stage_lines", original_stage_lines)
        raise PlannedCrash("disk full")

    monkeypatch.setattr(ingest, "stage_lines", fail_once)
    plant.drop(
        "production.csv",
        [PRODUCTION_HEADER, *to_csv_lines(make_production_history("SKU_Rye", [2]))],
    )
    watcher = arrivals.watch_drop_folder(
        plant.folder, plant.warehouse, interval="1 second"
    )
    try:
        wait_until(watcher, lambda: len(watcher.recentProgress) >= 3)
    finally:
        watcher.stop()
    assert collect_sorted_tuples(
        plant.warehouse.run_log.read(),
        "batch_no",
        "file_path",
        "status",
        "production_added",
        "error",
    ) == [
        (1, "production.csv", "failed", 0, "PlannedCrash: disk full"),
        (2, "production.csv", "loaded", 1, None),
    ]
