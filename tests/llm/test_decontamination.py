"""The benchmark items and paraphrases in these tests are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ovenlog.llm import latent_space
from ovenlog.llm.decontamination import (
    LeakRule,
    lcs_length,
    drop_contaminated,
    find_leaks,
    mark_contaminated,
    score_overlap,
)
from ovenlog.llm.passages import NO_TERM, hash_words
from tests.llm import brute_force
from tests.llm.support import (
    ITEM_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    create_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import create_df

BENCHMARK_ITEM = generate_prose(500, 40)


def replace_words(text, positions):
    return " ".join(
        f"other{index}" if index in positions else word
        for index, word in enumerate(text.split())
    )


def surround_with_prose(seed, text, n_before=37):
    return (
        f"{generate_prose(seed, n_before)} {text} {generate_prose(-seed - 10**6, 25)}"
    )


def test_detects_each_leak_type_without_false_positives(spark, only_scalable_plans):
    expected_evidence = {
        (20, BENCHMARK_ITEM): "copy",
        (
            21,
            surround_with_prose(
                21, BENCHMARK_ITEM.upper().replace(" ", ",\u00a0"), n_before=20_000
            ),
        ): "copy",
        (
            22,
            surround_with_prose(22, replace_words(BENCHMARK_ITEM, range(0, 40, 5))),
        ): "copy",
        (
            23,
            surround_with_prose(23, replace_words(BENCHMARK_ITEM, range(0, 30, 2))),
        ): "paraphrase",
        (
            24,
            surround_with_prose(24, replace_words(BENCHMARK_ITEM, range(11, 40, 2))),
        ): None,
        (25, surround_with_prose(25, " ".join(BENCHMARK_ITEM.split()[:18]))): "excerpt",
        (26, surround_with_prose(26, " ".join(reversed(BENCHMARK_ITEM.split())))): None,
        (None, surround_with_prose(27, BENCHMARK_ITEM)): "copy",
        (7, BENCHMARK_ITEM): "copy",
    }
    rows = [*EDGE_CASE_DOCUMENTS, *expected_evidence, (20, BENCHMARK_ITEM)]
    items = [
        (1, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (2, BENCHMARK_ITEM),
        (3, None),
        (4, ""),
        (5, "One"),
        (None, generate_prose(501, 20)),
    ]
    docs = create_documents_df(spark, rows)
    benchmark = with_conflicting_columns(create_df(spark, ITEM_SCHEMA, items))
    assert to_multiset(
        mark_contaminated(docs, benchmark),
        "doc_id",
        "contaminated",
        "item_id",
        "evidence",
    ) == to_multiset(
        (
            row[0],
            bool(expected_evidence.get(row)),
            expected_evidence.get(row) and 1,
            expected_evidence.get(row),
        )
        for row in rows
    )
    assert to_multiset(drop_contaminated(docs, benchmark)) == to_multiset(
        create_documents_df(spark, [r for r in rows if not expected_evidence.get(r)])
    )


def test_loose_paraphrase_requires_matching_answer(spark):
    paraphrase = replace_words(BENCHMARK_ITEM, range(0, 30, 2))
    docs = create_documents_df(
        spark,
        [
            (1, surround_with_prose(1, f"{paraphrase} Answer: forty two.")),
            (2, surround_with_prose(2, f"{paraphrase} Answer: seven.")),
        ],
    )
    benchmark = create_df(
        spark, f"{ITEM_SCHEMA}, answer string", [(9, BENCHMARK_ITEM, "Forty-two")]
    )
    assert to_multiset(
        find_leaks(docs, benchmark), "key.doc_id", "item_id", "evidence"
    ) == to_multiset([(1, 9, "paraphrase")])


@pytest.mark.parametrize(
    ("rows", "items"),
    [
        ([], [(1, BENCHMARK_ITEM)]),
        ([(1, BENCHMARK_ITEM)], []),
        ([(1, None)], [(1, None)]),
    ],
)
def test_no_leaks_when_corpus_or_benchmark_is_empty(spark, rows, items):
    marked_df = mark_contaminated(
        create_documents_df(spark, rows), create_df(spark, ITEM_SCHEMA, items)
    )
    assert to_multiset(marked_df, "doc_id", "contaminated") == to_multiset(
        (doc_id, False) for doc_id, _ in rows
    )


def test_retrieval_recall_is_high_when_benchmark_size_far_exceeds_svd_rank(spark):
    rng = random.Random(0)
    items = [generate_prose(1000 + n, 15 + n % 45) for n in range(1500)]
    perturbed_items = [
        replace_words(item, rng.sample(range(item.count(" ")), item.count(" ") // 6))
        for item in items[:200]
    ]
    rows = [
        (n, surround_with_prose(5000 + n, text, n))
        for n, text in enumerate(perturbed_items)
    ] + [(-1, generate_prose(99, 9000))]
    tokenized_pairs = [
        [brute_force.plain_words(text).split() for text in (item, row[1])]
        for item, row in zip(items, rows[:-1])
    ]
    expected = {
        (n, n)
        for n, (item, text) in enumerate(tokenized_pairs)
        if score_overlap(item, [], text, LeakRule())[1]
    }

    leaks = find_leaks(
        create_documents_df(spark, rows),
        create_df(spark, ITEM_SCHEMA, enumerate(items)),
        block_bytes=150_000,
    )
    actual = set(to_multiset(leaks, "key.doc_id", "item_id"))
    assert actual <= expected
    assert len(actual) >= 0.95 * len(expected) == 190


def test_svd_is_exact_for_low_rank_matrix(spark, monkeypatch):
    monkeypatch.setattr(latent_space, "SUMS_PER_GROUP", 2)
    texts = [generate_prose(n % 9, 36) for n in range(60)]
    space_settings = latent_space.SpaceSettings(n_terms=1024, rank=10, oversampling=14)
    passages = space_settings.passages(hash_words(pa.array(texts)))
    term_counts = np.array(
        [np.bincount(half, minlength=1024) for half in passages.halves]
    )[:, NO_TERM + 1 :]
    idf = np.log1p(len(term_counts) / np.maximum(term_counts.sum(axis=0), 1))
    matrix = (
        (term_counts[passages.first_half] + term_counts[passages.first_half + 1])
        * idf
        / np.sqrt(len(term_counts))
    )
    space = latent_space.fit_latent_space(
        [create_documents_df(spark, enumerate(texts))], space_settings
    )
    assert space.singular_values == pytest.approx(
        np.linalg.svd(matrix, compute_uv=False)[:10], rel=1e-4
    )


def test_word_hashes_match_iff_normalized_words_match():
    texts = [
        "",
        "Ab, ab—ÉTÉ été",
        "?",
        "abcdefgh abcdefghi abcdefghj 漢字",
        "字 abcdefghi",
    ]
    words = hash_words(pa.array(["skipped", *texts])[1:])
    assert words.offsets.tolist() == [0, 0, 4, 4, 9, 11]
    assert [words.hashes.tolist().index(word_hash) for word_hash in words.hashes] == [
        0,
        0,
        2,
        2,
        4,
        5,
        6,
        7,
        8,
        8,
        5,
    ]


@settings(max_examples=200)
@given(
    st.lists(st.integers(0, 4), max_size=80), st.lists(st.integers(0, 5), max_size=80)
)
def test_bit_parallel_lcs_matches_brute_force(first, second):
    assert lcs_length(first, second) == brute_force.common_subsequence(first, second)
