import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, when

from ovenlog.llm import queries
from ovenlog.llm.logistic import fit_logistic, sigmoid
from ovenlog.llm.quality import drop_low_quality, fit_quality_model, score_quality
from ovenlog.llm.rule_ensemble import EnsembleSettings, fit_rule_ensemble, evaluate_rule
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    create_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import create_df, get_physical_plan

LABEL_SCHEMA = "doc_id bigint, quality bigint"


def generate_document_text(doc_id):
    """Return prose for even IDs and low-quality text (all caps, one repeated word or menu-like) for odd IDs."""
    words = generate_prose(doc_id, 20 + doc_id % 50).split()
    low_quality_texts = [
        "!! ".join(words).upper(),
        " ".join(words[:1] * len(words)),
        " | ".join(words),
    ]
    return low_quality_texts[doc_id % 3] if doc_id % 2 else " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(120)] + [
        (0, 1),
        (1, 1),
        (2, None),
        (None, 0),
        (999, 0),
    ]
    docs = create_documents_df(
        spark,
        [(doc_id, generate_document_text(doc_id)) for doc_id in [0, *range(120)]]
        + [(None, None)],
    )
    return fit_quality_model(
        docs, with_conflicting_columns(create_df(spark, LABEL_SCHEMA, labels))
    )


def test_drops_unseen_low_quality_documents_and_preserves_columns(spark, model):
    docs = create_documents_df(
        spark, [(doc_id, generate_document_text(doc_id)) for doc_id in range(200, 260)]
    )
    assert to_multiset(drop_low_quality(docs, model)) == to_multiset(
        docs.filter("doc_id % 2 = 0")
    )
    assert 0 < len(model.weights) < 30
    assert " if " in str(model)


def test_scores_every_edge_case_row_by_text_only(spark, model):
    scores = score_quality(create_documents_df(spark, EDGE_CASE_DOCUMENTS), model)
    scores_by_id = dict(scores.collect())
    assert to_multiset(scores, "doc_id") == to_multiset(
        row[:1] for row in EDGE_CASE_DOCUMENTS
    )
    assert all(0 <= score <= 1 for score in scores_by_id.values())
    assert scores_by_id[1] == scores_by_id[2]
    assert score_quality(create_documents_df(spark, []), model).isEmpty()


def test_filter_splits_each_text_once_without_shuffle(spark, model, sample_dataset):
    plan = get_physical_plan(
        drop_low_quality(queries.read_table(spark, sample_dataset, "documents"), model)
    )
    assert plan.count("split(") == 1
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    ("labels", "expected"), [([], 0.5), ([(1, 1), (2, 1)], 1), ([(1, 0), (1, 1)], 0)]
)
def test_scores_are_constant_with_fewer_than_two_classes(spark, labels, expected):
    docs = create_documents_df(spark, [(1, None), (2, generate_prose(2, 9))])
    scores = score_quality(
        docs, fit_quality_model(docs, create_df(spark, LABEL_SCHEMA, labels))
    )
    assert [score for _, score in scores.collect()] == pytest.approx(
        [expected] * 2, abs=0.01
    )


def test_ensemble_learns_conjunction_and_spark_scores_match_numpy(spark):
    features = dict(zip("abc", np.random.default_rng(1).random((3, 600))))
    labels = ((features["a"] > 0.5) & (features["b"] <= 0.4)).astype(float)
    ensemble = fit_rule_ensemble(features, labels, EnsembleSettings())
    scores = sigmoid(
        ensemble.intercept
        + sum(
            weight * evaluate_rule(rule, features)
            for rule, weight in ensemble.weights.items()
        )
    )
    top_rule = max(ensemble.weights, key=lambda rule: abs(ensemble.weights[rule]))
    assert {(name, is_above) for name, is_above, _ in top_rule} == {
        ("a", True),
        ("b", False),
    }
    assert ((scores > 0.5) == labels).all()

    features_df = create_df(
        spark,
        "a double, b double, c double",
        zip(*(values.tolist() for values in features.values())),
    )
    scores_df = features_df.select(
        ensemble.score({name: col(name) for name in features})
    )
    assert [score for (score,) in scores_df.collect()] == pytest.approx(scores)


def test_lasso_satisfies_kkt_conditions():
    rng = np.random.default_rng(2)
    features = (rng.random((400, 12)) < 0.4).astype(float)
    targets = (
        rng.random(400) < sigmoid(3 * features[:, 0] - 2 * features[:, 1])
    ).astype(float)
    intercept, weights = fit_logistic(features, targets, np.ones(400), l1=8.0)
    gradient = features.T @ (sigmoid(intercept + features @ weights) - targets)
    assert gradient[weights != 0] == pytest.approx(
        -8 * np.sign(weights[weights != 0]), abs=0.05
    )
    assert (np.abs(gradient[weights == 0]) <= 8).all()
    assert np.count_nonzero(weights) <= 4


def test_held_out_labels_are_predicted(spark, large_dataset):
    labels = queries.read_table(spark, large_dataset, "labels")
    held_out_df = queries.quality_scores(spark, large_dataset).filter("held_out")
    confusion_matrix = to_multiset(
        held_out_df.join(labels, "doc_id"), "quality", "predicted"
    )
    assert confusion_matrix[1, 0] <= 0.01 * confusion_matrix[1, 1]
    assert confusion_matrix[0, 1] <= 0.05 * confusion_matrix[0, 0] != 0


def test_held_out_labels_do_not_leak_into_training(spark, sample_dataset, tmp_path):
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    flipped_label = when(is_held_out, 1 - col("quality")).otherwise(col("quality"))
    labels = queries.read_table(spark, sample_dataset, "labels").withColumn(
        "quality", flipped_label
    )
    labels.repartition(3).write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dataset}/documents.parquet")
    assert queries.quality_model(spark, str(tmp_path)) == queries.quality_model(
        spark, sample_dataset
    )
