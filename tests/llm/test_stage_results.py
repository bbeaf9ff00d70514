import pytest
from pyspark.sql.functions import assert_true, col

import corpus_pipeline
from ovenlog.llm.stage_results import StageResults
from tests.llm.support import EDGE_CASE_DOCUMENTS, to_multiset, create_documents_df


@pytest.fixture
def results(spark, tmp_path):
    return StageResults(spark, str(tmp_path / "today's work"), str(tmp_path / "corpus"))


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
def test_result_round_trips_and_rejects_overwrite(spark, results, rows):
    docs = create_documents_df(spark, rows)
    assert not results.has("kept")
    results.write("kept", docs)
    with pytest.raises(FileExistsError):
        results.write("kept", spark.range(1))
    assert results.read("kept").dtypes == docs.dtypes
    assert to_multiset(results.read("kept")) == to_multiset(docs)


def test_rejects_results_from_different_corpus(spark, results):
    results.write("kept", spark.range(1))
    assert StageResults(spark, results.folder, f"file://{results.corpus}/").has("kept")
    with pytest.raises(ValueError, match="holds results of"):
        StageResults(spark, results.folder, f"{results.corpus}-2").has("kept")


def test_pipeline_resumes_from_failed_stage(spark, results, monkeypatch):
    started_stages = []

    def run_pipeline(**conditions):
        def make_filter_stage(name):
            def stage(spark, docs, corpus):
                started_stages.append(name)
                return docs.filter(conditions[name])

            return name, stage

        monkeypatch.setattr(
            corpus_pipeline, "STAGES", [make_filter_stage(name) for name in conditions]
        )
        return corpus_pipeline.run(spark, results.corpus, results.folder)

    create_documents_df(
        spark, [(doc_id, "text") for doc_id in range(10)]
    ).write.parquet(f"{results.corpus}/documents.parquet")
    fails_while_writing = assert_true(col("doc_id") != 8, "made-up failure").isNull()
    with pytest.raises(Exception, match="made-up failure"):
        run_pipeline(even="doc_id % 2 = 0", large=fails_while_writing)
    assert results.has("even") and not results.has("large")

    for _ in range(2):
        assert to_multiset(
            run_pipeline(even="doc_id % 2 = 0", large="doc_id > 4"), "doc_id"
        ) == to_multiset([(6,), (8,)])
    assert started_stages == ["even", "large", "large"]
