"""All names, addresses, numbers, passwords and keys in these tests are synthetic."""

import random

import numpy as np
import pytest

from ovenlog.llm.pii import (
    PII_PRIOR,
    estimate_reliabilities,
    detect_pii,
    fit_span_model,
)
from tests.llm.brute_force import find_base_pii_spans
from tests.llm.support import EDGE_CASE_DOCUMENTS, to_multiset, create_documents_df
from tests.support import get_physical_plan

FRAGMENTS = [*"ab@.-+ ()\n_é\U0001f950", "1", "25", "256", "007"]
FRAGMENTS += ["a@b.c", "1.2.3.4", "4111 1111 1111 1111", "+44 20 7946"]
ADDITIONAL_PII_CASES = {
    "Yesterday Maria Schmidt came.": [("name", "Maria Schmidt")],
    "Ask Dr. Zoltan Kovacs or John Paul Jones.": [
        ("name", "Zoltan Kovacs"),
        ("name", "John Paul Jones"),
    ],
    "\U0001f950 Call me on (212) 555-0147 today.": [("local_phone", "(212) 555-0147")],
    "Her SSN is 219-09-9999.": [("national_id", "219-09-9999")],
    "Write to jo.doe [at] example [dot] org!": [
        ("spelled_email", "jo.doe [at] example [dot] org")
    ],
    "He lives at 12 Green Oak Lane now.": [("address", "12 Green Oak Lane")],
    'Set password=n0t4real1 and TOKEN = "abc123def456"': [
        ("secret", "n0t4real1"),
        ("secret", "abc123def456"),
    ],
    "Call +1 (212) 555-0147.": [],
    "The General Public License, version 2.10.3, of 2024-03-09.": [],
    "Order number 212-555-0147, part 000-12-3456, for 10 000 000 or 12.50.": [],
    "password: ******** and token: expired": [],
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(
        create_documents_df(
            spark, [*EDGE_CASE_DOCUMENTS, *enumerate(ADDITIONAL_PII_CASES)]
        )
    )


def collect_pii_spans(spark, rows, model):
    spans_df = detect_pii(create_documents_df(spark, rows), model)
    assert "Exchange" not in get_physical_plan(
        spans_df
    ) and "Python" not in get_physical_plan(spans_df)
    return spans_df.collect()


def test_base_spans_are_leftmost_valid_matches(spark, model):
    rng = random.Random(0)
    rows = EDGE_CASE_DOCUMENTS + [
        (100 + n, "".join(rng.choices(FRAGMENTS, k=n % 20))) for n in range(2000)
    ]
    rows += [
        (-1, "1 " * 30_000),
        (-2, "a@b" + ".c" * 30_000),
        (-3, "é a@b.c" * 5000),
        (-4, "a@b.c_d@e.f"),
    ]
    actual = collect_pii_spans(spark, rows, model)
    assert to_multiset(
        (doc_id, *(span[:3] for span in spans if span.is_base))
        for doc_id, spans in actual
    ) == to_multiset((doc_id, *find_base_pii_spans(text)) for doc_id, text in rows)


def test_classifier_detects_additional_pii_without_false_positives(spark, model):
    texts = [*ADDITIONAL_PII_CASES, "a" * 500_000 + " @ " + "1" * 500_000]
    for doc_id, spans in collect_pii_spans(spark, enumerate(texts), model):
        additional_pii = [
            (span.kind, texts[doc_id][span.start : span.end])
            for span in spans
            if not span.is_base
        ]
        assert additional_pii == ADDITIONAL_PII_CASES.get(texts[doc_id], [])


def test_falls_back_to_prior_reliabilities_without_candidates(spark):
    untrained_model = fit_span_model(create_documents_df(spark, []))
    assert set(untrained_model.reliabilities.values()) == {0.85}
    assert untrained_model.weights["context_cue", True] > 0 > untrained_model.intercept
    assert collect_pii_spans(spark, [], untrained_model) == []


def test_reliabilities_are_recovered_from_votes_alone():
    rng = np.random.default_rng(0)
    reliabilities = np.array([0.95, 0.85, 0.75, 0.6, 0.5])
    true_labels = np.where(rng.random((30_000, 1)) < PII_PRIOR, 1, -1)
    is_correct, has_vote = (
        rng.random((2, 30_000, 5)) < np.array([reliabilities, [0.7] * 5])[:, None]
    )
    votes = true_labels * np.where(is_correct, 1, -1) * has_vote
    estimated, posteriors = estimate_reliabilities(votes, np.ones(30_000))
    assert estimated == pytest.approx(reliabilities, abs=0.02)
    assert (
        np.mean((posteriors > 0.5) == (true_labels[:, 0] > 0))
        > np.mean((votes.sum(axis=1) > 0) == (true_labels[:, 0] > 0)) + 0.03
    )
