import random
import string
from collections import Counter
from itertools import combinations

from pyspark.sql.functions import count

from ovenlog.operators.aliases import group_sku_aliases
from ovenlog.operators.components import find_connected_components
from ovenlog.plans import reports
from tests.support import (
    day,
    create_delivery_df,
    create_df,
    create_production_df,
    run_sql,
    collect_sorted_tuples,
)


def are_one_edit_apart(first, second):
    short, long = sorted((first, second), key=len)
    if len(short) == len(long):
        return sum(a != b for a, b in zip(short, long)) <= 1
    return len(long) == len(short) + 1 and any(
        long[:i] + long[i + 1 :] == short for i in range(len(long))
    )


def brute_force_alias_groups(skus):
    row_counts = Counter(skus)
    translation_table = str.maketrans(
        " " + string.ascii_uppercase, "_" + string.ascii_lowercase
    )
    normalized = {
        sku: sku.strip(" ").translate(translation_table) for sku in row_counts
    }
    groups = {sku: {sku} for sku in row_counts}
    for first, second in combinations(row_counts, 2):
        if are_one_edit_apart(normalized[first], normalized[second]):
            merged = groups[first] | groups[second]
            groups.update(dict.fromkeys(merged, merged))
    return sorted(
        (
            sku,
            row_counts[sku],
            min(groups[sku], key=lambda alias: (-row_counts[alias], alias)),
            len(groups[sku]),
        )
        for sku in row_counts
    )


def test_alias_groups_match_brute_force(spark, any_dataset):
    sku_table = run_sql(
        "SELECT sku FROM production_metrics UNION ALL SELECT sku FROM store_deliveries",
        any_dataset,
    )
    assert collect_sorted_tuples(
        reports.sku_alias_groups(spark, any_dataset)
    ) == brute_force_alias_groups(sku_table["sku"].to_pylist())


def test_similar_skus_are_grouped_by_single_edits_not_transpositions(spark):
    rng = random.Random(11)
    skus = [
        "".join(rng.choices("aAbÉé \U0001f950", k=rng.randint(4, 7)))
        for _ in range(400)
    ]
    skus += ["", " ", "z", "swap_xy", "swap_yx", "shift_pq", "hift_pqr"]
    production = create_production_df(
        spark, [(day(n), sku, "Bread", 1, 0) for n, sku in enumerate(skus[:200])]
    )
    deliveries = create_delivery_df(
        spark, [(day(0), sku, "Store_9", 1) for sku in skus[150:]]
    )
    assert collect_sorted_tuples(
        group_sku_aliases(production, deliveries)
    ) == brute_force_alias_groups(skus[:200] + skus[150:])


def test_long_chain_forms_one_connected_component(spark):
    nodes = random.Random(5).sample(range(600), 600)
    edges = create_df(
        spark, "a bigint, b bigint", [*zip(nodes, nodes[1:]), (900, 901), (950, 950)]
    )
    sizes = find_connected_components(edges).groupBy("root").agg(count("*"))
    assert collect_sorted_tuples(sizes) == [(0, 599), (900, 1)]
