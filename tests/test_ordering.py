import random
from itertools import accumulate

import pytest

from ovenlog.operators.ordering import (
    ascending,
    descending,
    with_ranks,
    with_running_totals,
)
from tests.support import create_df, collect_sorted_tuples

SCHEMA = "name bigint, shelf string, score double, units bigint"


@pytest.fixture
def rows(as_on_a_cluster):
    """Generate rows skewed toward one shelf and one score, so both span several range partitions."""
    rng = random.Random(3)
    scores = [1.5] * 6 + [None, 0.0, -0.0, -2.0, 7.0]
    return [
        (name, rng.choice("aaaaabc"), rng.choice(scores), rng.randint(-5, 9))
        for name in range(3000)
    ]


def group_and_sort_by_shelf(rows, key):
    return [
        sorted((row for row in rows if row[1] == shelf), key=key) for shelf in "abc"
    ]


def highest_score_first(row):
    name, _, score, _ = row
    return score is None, -(score or 0), name


def fewest_units_first(row):
    return row[3], row[0]


def test_ranks_for_multiple_orderings_match_per_group_sort(spark, rows):
    orderings = {
        "by_score": descending("score", "name"),
        "by_units": ascending("units", "name"),
    }
    ranked = with_ranks(
        create_df(spark, SCHEMA, rows), orderings, within=["shelf"]
    ).toArrow()
    for rank_col, key in {
        "by_score": highest_score_first,
        "by_units": fewest_units_first,
    }.items():
        expected = [
            (row[0], rank)
            for group in group_and_sort_by_shelf(rows, key)
            for rank, row in enumerate(group, 1)
        ]
        assert collect_sorted_tuples(ranked, "name", rank_col) == sorted(expected)


def test_ungrouped_rank_matches_global_sort(spark, rows):
    ranked_df = with_ranks(
        create_df(spark, SCHEMA, rows), {"place": ascending("units", "name")}
    )
    expected = [
        (rank, row[0])
        for rank, row in enumerate(sorted(rows, key=fewest_units_first), 1)
    ]
    assert collect_sorted_tuples(ranked_df, "place", "name") == expected


def test_running_totals_accumulate_across_range_partitions(spark, rows):
    df = create_df(spark, SCHEMA, rows)
    totals_df = with_running_totals(
        df, descending("score", "name"), {"so_far": df["units"]}, within=["shelf"]
    )
    expected = [
        (row[0], total)
        for group in group_and_sort_by_shelf(rows, highest_score_first)
        for row, total in zip(group, accumulate(row[3] for row in group))
    ]
    assert collect_sorted_tuples(totals_df, "name", "so_far") == sorted(expected)
