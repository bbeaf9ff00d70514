from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ovenlog.operators import distribution, joins, traceability
from ovenlog.schemas import STORE_SCHEMA
from tests.support import (
    day,
    create_delivery_df,
    create_df,
    make_production_history,
    create_production_df,
    collect_sorted_tuples,
)

STORES = [("Store_10", 10), ("Store_9", 9), ("Store_100", 100)]


def create_good_units_df(spark, good_units_by_day):
    return create_production_df(
        spark,
        [
            (day(offset), "SKU_Rye", "Bread", good_units + 2, 2)
            for offset, good_units in good_units_by_day
        ],
    )


def create_delivered_units_df(spark, units_by_day):
    return create_delivery_df(
        spark,
        [(day(offset), "SKU_Rye", "Store_9", units) for offset, units in units_by_day],
    )


@pytest.mark.parametrize("max_broadcast_bytes", [0, joins.MAX_BROADCAST_BYTES])
def test_remainder_is_allocated_to_lowest_store_numbers(
    spark, as_on_a_cluster, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    allocations = distribution.allocate_to_stores(
        create_good_units_df(spark, enumerate([10, 2, 0, -1])),
        create_df(spark, STORE_SCHEMA, STORES),
    )
    assert collect_sorted_tuples(
        allocations, "delivery_date", "store_id", "qty_delivered"
    ) == [
        (day(0), "Store_10", 3),
        (day(0), "Store_100", 3),
        (day(0), "Store_9", 4),
        (day(1), "Store_10", 1),
        (day(1), "Store_9", 1),
    ]


def test_allocation_preserves_total_beyond_double_precision(spark):
    good_units = 2**60 + 1
    allocations = distribution.allocate_to_stores(
        create_good_units_df(spark, [(0, good_units)]),
        create_df(spark, STORE_SCHEMA, STORES),
    )
    assert (
        sum(units for (units,) in collect_sorted_tuples(allocations, "qty_delivered"))
        == good_units
    )


def test_each_day_is_reconciled_independently(spark):
    production = create_good_units_df(spark, enumerate([10, 10, 10]))
    deliveries = create_delivered_units_df(
        spark, [(0, 12), (0, -2), (1, 7), (2, 12), (3, 1)]
    )
    assert collect_sorted_tuples(
        distribution.reconcile_deliveries(production, deliveries),
        "log_date",
        "balance",
        "status",
    ) == [
        (day(0), 0, "balanced"),
        (day(1), 3, "under"),
        (day(2), -2, "over"),
        (day(3), -1, "over"),
    ]


def test_short_since_is_start_of_current_shortage(spark):
    stock = distribution.compute_stock_balance(
        create_good_units_df(spark, [(4, 5)]),
        create_delivered_units_df(spark, [(0, 2), (2, 3), (9, 1)]),
    )
    assert collect_sorted_tuples(stock, "log_date", "closing_stock", "short_since") == [
        (day(0), -2, day(0)),
        (day(2), -5, day(0)),
        (day(4), 0, None),
        (day(9), -1, day(9)),
    ]


@given(
    st.dictionaries(st.integers(0, 15), st.integers(-2, 6), min_size=5),
    st.lists(
        st.tuples(st.integers(0, 15), st.integers(-2, 6)), min_size=5, max_size=25
    ),
)
def test_fifo_matches_unit_by_unit_reference(
    spark, good_units_by_day, delivered_units_by_day
):
    def expand_to_unit_dates(counts):
        return [day(offset) for offset, units in sorted(counts) for _ in range(units)]

    pair_counts = Counter(
        zip(
            expand_to_unit_dates(good_units_by_day.items()),
            expand_to_unit_dates(delivered_units_by_day),
        )
    )
    matches = distribution.compute_fifo_stock_age(
        create_good_units_df(spark, good_units_by_day.items()),
        create_delivered_units_df(spark, delivered_units_by_day),
    )
    expected = sorted((*dates, units) for dates, units in pair_counts.items())
    assert (
        collect_sorted_tuples(
            matches, "production_date", "delivery_date", "qty_matched"
        )
        == expected
    )


def test_delivery_traces_to_latest_lot_with_good_units(spark):
    deliveries = create_delivered_units_df(spark, [(0, 1), (3, 1), (4, -1), (99, 1)])
    traced = traceability.trace_lots(
        create_good_units_df(spark, [(1, 5), (2, 0), (4, 5)]), deliveries
    )
    assert collect_sorted_tuples(traced, "delivery_id", "lot_date", "age_days") == [
        (1, None, None),
        (2, day(1), 2),
        (3, day(4), 0),
        (4, day(4), 95),
    ]


def test_recall_window_ends_at_next_lot_and_is_unbounded_for_last_lot(spark):
    rows = [
        *make_production_history("SKU_Rye", [1] * 60 + [80, 100]),
        *make_production_history("SKU_Rye", [1, 90], start=63),
    ]
    deliveries = create_delivered_units_df(
        spark, [(59, 1), (60, 2), (62, 4), (62, -8), (63, 16), (5000, 32)]
    )
    recalled = traceability.build_recall_list(
        create_production_df(spark, rows), deliveries
    )
    assert collect_sorted_tuples(
        recalled, "lot_date", "qty_delivered", "last_delivery"
    ) == [
        (day(60), 6, day(62)),
        (day(64), 32, day(5000)),
    ]
