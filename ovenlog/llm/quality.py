"""A document quality classifier built from a few weighted rules over full-text statistics.

Scores depend only on the text. Scoring is a single pass of column expressions without a shuffle, and
printing the model shows why a document was rejected.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_count,
    size,
    split,
    struct,
    xxhash64,
)

from ovenlog.llm.documents import (
    WHITE_SPACE,
    null_to_empty,
    row_struct,
    split_on_whitespace,
)
from ovenlog.llm.rule_ensemble import EnsembleSettings, RuleEnsemble, fit_rule_ensemble
from ovenlog.llm.stop_words import STOP_WORDS
from ovenlog.session import materialize

MAX_TRAINING_ROWS = 20_000
SPARE_ROWS = 100
MIN_QUALITY_SCORE = 0.3


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    settings: EnsembleSettings = EnsembleSettings(),
) -> RuleEnsemble:
    """Fit the quality classifier on ``labels`` (``doc_id``, ``quality``: 1 for good, 0 for bad).

    At most ``max_training_rows`` labelled documents are sampled by id hash, and only their statistics are
    collected to the driver. Null labels and labels with no matching document are ignored. Labels are
    deduplicated by id, keeping the lowest on conflict. With no labels, every text scores 0.5.
    """
    sort_keys = [xxhash64("doc_id"), "doc_id"]
    valid_labels = materialize(
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    # A limit sends each partition's top rows to a single task, so first filter out rows far beyond the cutoff.
    fraction = (2 * max_training_rows + SPARE_ROWS) / max(valid_labels.count(), 1)
    sampled_labels = (
        valid_labels.filter(xxhash64("doc_id") / 2.0**64 + 0.5 <= fraction)
        .orderBy(*sort_keys)
        .limit(max_training_rows)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    stats_df, stat_cols = _with_text_statistics(
        labelled_docs, col("doc_id"), col("label")
    )
    sample = stats_df.orderBy(*sort_keys, *stat_cols).limit(max_training_rows).toArrow()
    features = {name: sample[name].to_numpy() for name in stat_cols}
    return fit_rule_ensemble(
        features, sample["label"].to_numpy().astype(np.float64), settings
    )


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Return ``doc_id`` and ``score`` (0 to 1, higher is better) for every row, including duplicates and null ids.

    Null or empty text is scored normally, with all statistics equal to 0. Long texts are not
    truncated. Other columns are ignored, and empty input returns no rows.
    """
    stats_df, stat_cols = _with_text_statistics(docs, col("doc_id"))
    return stats_df.select("doc_id", model.score(stat_cols).alias("score"))


def drop_low_quality(
    docs: DataFrame, model: RuleEnsemble, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Keep rows that score at least ``min_score`` in :func:`score_quality`, preserving all columns and duplicates."""
    stats_df, stat_cols = _with_text_statistics(docs, row_struct())
    return stats_df.filter(model.score(stat_cols) >= min_score).select("row.*")


def _with_text_statistics(
    docs: DataFrame, *passthrough_cols: Column
) -> tuple[DataFrame, dict[str, Column]]:
    """Return a DataFrame of ``passthrough_cols`` plus text statistics, and the statistic columns keyed by name."""
    passthrough_names = docs.select(*passthrough_cols).columns
    text = null_to_empty()
    split_df = docs.select(
        *passthrough_cols,
        text.alias("text"),
        split_on_whitespace(text).alias("words"),
        split(text, "\n").alias("lines"),
    )
    stat_exprs = _text_statistics(
        split_df["text"], split_df["words"], split_df["lines"]
    )
    stats_struct = struct(
        *(value.cast("double").alias(name) for name, value in stat_exprs.items())
    )
    # The generator ensures the statistics are computed once. Otherwise a filter would inline them into every rule.
    return split_df.select(*passthrough_names, inline(array(stats_struct))), {
        name: col(name) for name in stat_exprs
    }


def _text_statistics(text: Column, words: Column, lines: Column) -> dict[str, Column]:
    def per_word(count: Column) -> Column:
        return count / greatest(size(words), lit(1))

    def matches_per_word(pattern: str) -> Column:
        return per_word(regexp_count(text, lit(pattern)))

    return {
        "words": size(words),
        "words_per_line": size(words) / size(lines),
        "chars_per_word": per_word(length(text)),
        "capitals_per_word": matches_per_word(r"\p{Lu}"),
        "digits_per_word": matches_per_word("[0-9]"),
        "sentence_ends_per_word": matches_per_word("[.!?]"),
        "symbols_per_word": matches_per_word(rf"[^a-z{WHITE_SPACE}.,\p{{L}}\p{{N}}]"),
        "stop_word_share": per_word(
            size(F.filter(words, lambda word: word.isin(sorted(STOP_WORDS))))
        ),
        "distinct_word_share": per_word(size(array_distinct(words))),
        "stuttered_word_share": per_word(
            size(F.filter(words, lambda word, i: word == get(words, i + 1)))
        ),
        "repeated_line_share": 1 - size(array_distinct(lines)) / size(lines),
    }
