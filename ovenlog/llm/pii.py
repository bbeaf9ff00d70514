"""Detect PII with weak supervision (Ratner et al., 2016), using only DataFrame functions.

Patterns generate candidate spans, and regex, gazetteer and context labelers vote on each. No labels are
needed: expectation-maximisation estimates each labeler's reliability from their agreement across the
corpus, and the resulting probabilities train a logistic span classifier.

Fitting only needs the count of each combination of votes and shapes, so the training table is bounded
by the number of labelers rather than the corpus size. Detection runs per row and requires no shuffle.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    col,
    concat,
    explode_outer,
    greatest,
    least,
    length,
    lit,
    log2,
    regexp_extract_all,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from ovenlog.llm.documents import null_to_empty
from ovenlog.llm.logistic import fit_logistic, predict_probability, sigmoid
from ovenlog.llm.pii_labelers import PII_KINDS, LABELERS, PiiKind

CONTEXT_CHARS = 40
# Probability that a candidate is PII when all labelers abstain. Set below 0.5 so that a span requires evidence.
PII_PRIOR = 0.3
# Prior on each labeler's reliability: the assumed accuracy and its weight in pseudo-votes.
PRIOR_RELIABILITY = 0.85
PRIOR_VOTES = 20
MAX_EM_STEPS = 500
# Shape features of the span text, used by the classifier in addition to the votes.
SHAPE_PATTERNS = {
    "has_digit": "[0-9]",
    "has_space": " ",
    "has_bracket": r"[(\[]",
    "is_long": "^.{13}",
}

# An indicator feature: a (name, value) pair that is active when that field of a candidate's traits has the value.
Feature = tuple[str, str | bool]
FEATURES: tuple[Feature, ...] = (
    *((labeler, vote) for labeler in LABELERS for vote in (True, False)),
    *(("kind", kind.name) for kind in PII_KINDS),
    *((shape, True) for shape in SHAPE_PATTERNS),
)


@dataclass(frozen=True)
class SpanModel:
    """Estimated labeler reliabilities, plus the classifier's intercept and feature weights in log odds."""

    reliabilities: Mapping[str, float]
    intercept: float
    weights: Mapping[Feature, float]

    def score(self, traits: Column) -> Column:
        """Return the probability that a candidate with these traits is PII."""
        terms = (
            (traits[name] == value, weight)
            for (name, value), weight in self.weights.items()
            if weight
        )
        return predict_probability(self.intercept, terms)


def fit_span_model(docs: DataFrame) -> SpanModel:
    """Fit the span model on all candidates in the corpus, falling back to the priors if there are none.

    The classifier is regularised towards the weights implied by the reliabilities, so a labeler that rarely
    votes in this corpus still contributes when scoring another.
    """
    candidates = _with_candidates(docs).select(
        explode_outer("candidates").alias("candidate")
    )
    traits = candidates.select("candidate.traits.*")
    combinations = (
        traits.groupBy(*traits.columns)
        .count()
        .filter(col("kind").isNotNull())
        .collect()
    )
    combinations.sort(key=str)
    counts = np.array([row["count"] for row in combinations], float)
    features = np.array(
        [[row[name] == value for name, value in FEATURES] for row in combinations],
        float,
    )
    features = features.reshape(len(counts), len(FEATURES))
    votes = (
        features[:, 0 : 2 * len(LABELERS) : 2] - features[:, 1 : 2 * len(LABELERS) : 2]
    )

    reliabilities, posteriors = estimate_reliabilities(votes, counts)
    prior_weights = np.zeros(1 + len(FEATURES))
    prior_weights[: 1 + 2 * len(LABELERS)] = [
        _log_odds(PII_PRIOR),
        *np.outer(_log_odds(reliabilities), [1, -1]).ravel(),
    ]
    intercept, weights = fit_logistic(
        features, posteriors, counts, l2=1.0, centre=prior_weights
    )
    return SpanModel(
        dict(zip(LABELERS, reliabilities.tolist())),
        intercept,
        dict(zip(FEATURES, weights.tolist())),
    )


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy and each row's posterior probability of being PII.

    ``votes`` has one column per labeler with values 1, -1 or 0 (abstain), and ``counts`` is the number of
    candidates each row represents. Labeler errors are assumed to be independent.
    """
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    for _ in range(MAX_EM_STEPS):
        posteriors = sigmoid(_log_odds(PII_PRIOR) + votes @ _log_odds(reliabilities))
        expected_correct = (counts * posteriors) @ (votes > 0) + (
            counts * (1 - posteriors)
        ) @ (votes < 0)
        updated = (expected_correct + PRIOR_RELIABILITY * PRIOR_VOTES) / (
            counts @ (votes != 0) + PRIOR_VOTES
        )
        if np.allclose(updated, reliabilities, rtol=0, atol=1e-8):
            break
        reliabilities = updated
    return reliabilities, posteriors


def detect_pii(docs: DataFrame, model: SpanModel, min_score: float = 0.5) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for every row, including duplicates and null ids. Null text has no spans.

    A span has ``kind``, ``start`` and ``end`` (zero-based code points, end exclusive), ``is_base`` and ``score``.
    Spans are sorted by start, then by kind in ``PII_KINDS`` order. Base spans (well-formed e-mail addresses,
    IP addresses, card numbers and international phone numbers) are always reported. The classifier
    adds candidates of the other kinds that score at least ``min_score`` and do not overlap a base span.
    Long texts are not truncated. Other columns are ignored, and empty input returns no rows.
    """

    def score_candidate(candidate: Column) -> Column:
        fields = [
            candidate[name].alias(name)
            for name in ("start", "kind_no", "end", "is_base")
        ]
        traits = candidate["traits"]
        return struct(
            *fields, traits["kind"].alias("kind"), model.score(traits).alias("score")
        )

    def is_accepted(span: Column) -> Column:
        is_non_base_kind = span["kind"].isin(
            [kind.name for kind in PII_KINDS if not kind.is_base]
        )
        return span["is_base"] | (is_non_base_kind & (span["score"] >= min_score))

    def select_output_fields(span: Column) -> Column:
        return struct(
            *(
                span[name].alias(name)
                for name in ("kind", "start", "end", "is_base", "score")
            )
        )

    accepted = sort_array(
        F.filter(transform("candidates", score_candidate), is_accepted)
    )
    spans = transform(
        _let(accepted, _drop_spans_overlapping_base), select_output_fields
    )
    return _with_candidates(docs).select("doc_id", spans.alias("spans"))


def _drop_spans_overlapping_base(spans: Column) -> Column:
    """Drop non-base spans that overlap a base span. ``spans`` must be sorted by start."""
    base_ends = transform(
        spans, lambda span: when(span["is_base"], span["end"]).otherwise(0)
    )
    base_starts = transform(
        spans, lambda span: when(span["is_base"], span["start"]).otherwise(2**31 - 1)
    )
    spans_with_bounds = arrays_zip(
        spans.alias("span"),
        _prefix_scan(base_ends, greatest).alias("earlier_end"),
        reverse(_prefix_scan(reverse(base_starts), least)).alias("later_start"),
    )

    def should_keep(entry: Column) -> Column:
        span = entry["span"]
        return span["is_base"] | (
            (span["start"] >= entry["earlier_end"])
            & (span["end"] <= entry["later_start"])
        )

    return F.filter(spans_with_bounds, should_keep)["span"]


def _with_candidates(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and a ``candidates`` array covering all PII kinds."""
    hint_cols = {
        pattern: f"hint_{i}"
        for i, pattern in enumerate(dict.fromkeys(kind.needs for kind in PII_KINDS))
    }
    text = col("text")
    texts = docs.select("doc_id", null_to_empty().alias("text"))
    texts_with_hints = texts.withColumns(
        {name: text.rlike(pattern) for pattern, name in hint_cols.items()}
    )
    candidate_arrays = (
        when(col(hint_cols[kind.needs]), _candidates(text, kind)).otherwise(F.array())
        for kind in PII_KINDS
    )
    return texts_with_hints.select(
        "doc_id", concat(*candidate_arrays).alias("candidates")
    )


def _candidates(text: Column, kind: PiiKind) -> Column:
    """Return the leftmost non-overlapping matches of a kind's pattern, with their offsets, votes and shapes."""

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def attach_context(end: Column, i: Column) -> Column:
            return struct(
                matches[i].alias("found"),
                substring(gaps[i], -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"),
                substring(gaps[i + 1], 1, CONTEXT_CHARS).alias("after"),
                end.alias("end"),
            )

        offset_deltas = transform(
            matches, lambda found, i: length(gaps[i]) + length(found)
        )
        return transform(
            _prefix_scan(offset_deltas, lambda left, right: left + right),
            attach_context,
        )

    def label_candidate(candidate: Column) -> Column:
        found = candidate["found"]
        votes = {
            name: lit(labeler(kind, candidate)).cast("boolean")
            for name, labeler in LABELERS.items()
        }
        traits = {
            "kind": lit(kind.name),
            **votes,
            **{name: found.rlike(pattern) for name, pattern in SHAPE_PATTERNS.items()},
        }
        return struct(
            (candidate["end"] - length(found)).alias("start"),
            lit(PII_KINDS.index(kind)).alias("kind_no"),
            candidate["end"].alias("end"),
            (kind.is_well_formed(found) if kind.is_base else lit(False)).alias(
                "is_base"
            ),
            struct(*(value.alias(name) for name, value in traits.items())).alias(
                "traits"
            ),
        )

    matches_and_gaps = F.array(
        regexp_extract_all(text, lit(kind.pattern), 0), split(text, kind.pattern)
    )
    return transform(
        _let(matches_and_gaps, lambda pair: locate_matches(pair[0], pair[1])),
        label_candidate,
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array. Doubling the stride makes it O(n log n) instead of O(n^2)."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(lit(2), exponent).cast("int")
        return transform(
            acc,
            lambda value, i: when(i < stride, value).otherwise(
                combine(acc[i - stride], value)
            ),
        )

    def scan(array: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(array) + 1).cast("int")), array, scan_step
        )

    return _let(values, scan)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark does not eliminate common subexpressions in lambdas."""
    return transform(F.array(value), body)[0]


def _log_odds(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))
