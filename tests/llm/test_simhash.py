import random

import pytest
from pyspark.sql.functions import format_string, xxhash64

from ovenlog.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    compute_fingerprints,
    group_near_duplicates,
)
from tests.llm.brute_force import connected_components, simhash
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    create_documents_df,
    generate_prose,
)
from tests.support import create_df, get_physical_plan


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def generate_near_duplicate_chain(n_docs):
    """Generate documents that each shift the previous text by one word, so the first and last are far apart."""
    words = generate_prose(0, 1500).split()
    return [
        (100 + n, " ".join(words[n:] + generate_prose(1, 200).split()[:n]))
        for n in range(n_docs)
    ]


def expected_groups(rows):
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    fingerprints = {
        index: simhash(text or "") for index, (_, text) in enumerate(sorted_rows)
    }
    components = connected_components(fingerprints, 2)
    return [
        (sorted_rows[index], fingerprints[index], sorted_rows[components[index]])
        for index in fingerprints
    ]


def test_fingerprints_and_groups_match_brute_force(
    spark, as_on_a_cluster, only_scalable_plans
):
    rows = (
        EDGE_CASE_DOCUMENTS
        + generate_near_duplicate_chain(40)
        + [(1000 + n, "The same in a third of all rows") for n in range(30)]
    )
    expected = expected_groups(rows)
    assert any(
        (bits ^ simhash(canonical[1])).bit_count() > 2
        for _, bits, canonical in expected
    )
    assert to_multiset(
        group_near_duplicates(create_documents_df(spark, rows))
    ) == to_multiset(
        (row[0], to_signed_int64(bits), canonical[0])
        for row, bits, canonical in expected
    )


def test_keeps_exactly_one_row_per_group(spark):
    rows = EDGE_CASE_DOCUMENTS + generate_near_duplicate_chain(4)
    docs = create_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_multiset(deduplicated_df, "doc_id") == to_multiset(
        canonical[:1]
        for canonical in {canonical for *_, canonical in expected_groups(rows)}
    )


def test_single_shingle_fingerprint_matches_xxhash64_without_shuffle(spark):
    docs = (
        spark.range(50)
        .select("id", format_string(" A\x0b%d\r\nÉ\x1c", "id"))
        .toDF("doc_id", "text")
    )
    fingerprints_df = compute_fingerprints(docs)
    expected_df = docs.select("doc_id", xxhash64(format_string("a %d É\x1c", "doc_id")))
    assert to_multiset(fingerprints_df, "key.doc_id", "fingerprint") == to_multiset(
        expected_df
    )
    assert "Exchange" not in get_physical_plan(fingerprints_df)


def test_empty_input_produces_no_groups(spark):
    assert group_near_duplicates(create_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4])
def test_edges_are_within_hamming_radius_and_preserve_components(spark, radius):
    rng, fingerprints = random.Random(radius), [0, 2**64 - 1]
    while len(fingerprints) < 150:
        perturbed = rng.choice(fingerprints) ^ sum(
            1 << bit for bit in rng.sample(range(48, 64), rng.randint(1, radius + 2))
        )
        fingerprints += [perturbed] * (perturbed not in fingerprints)
    fingerprints_df = create_df(
        spark, "fingerprint bigint", [(to_signed_int64(bits),) for bits in fingerprints]
    )
    components = {bits: bits for bits in fingerprints}
    for a, b in (
        (a % 2**64, b % 2**64)
        for a, b in build_fingerprint_edges(fingerprints_df, radius).collect()
    ):
        assert (a ^ b).bit_count() <= radius
        merged_roots = {components[a], components[b]}
        components = {
            bits: min(merged_roots) if root in merged_roots else root
            for bits, root in components.items()
        }
    assert components == connected_components(
        {bits: bits for bits in fingerprints}, radius
    )
