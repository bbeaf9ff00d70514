"""Test the built-in reports and the pipeline against SQL and brute-force reference implementations."""

import hashlib
import math

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from ovenlog.llm import queries, queries_sql
from ovenlog.session import materialize_compressed
from tests.llm import brute_force
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    ITEM_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    create_documents_df,
    generate_prose,
)
from tests.llm.test_packing import sequence_lengths
from tests.llm.test_quality import LABEL_SCHEMA, generate_document_text
from tests.support import create_arrow_table, assert_same_table, before_each_action
from tests.test_executor_loss import simulate_executor_loss

pytestmark = pytest.mark.usefixtures("only_scalable_plans")

SQL_BY_QUERY = {
    queries.warc_round_trip: queries_sql.WARC_RECORDS,
    queries.exact_copies: queries_sql.EXACT_DUPLICATES,
    queries.url_verdicts: queries_sql.URL_VERDICTS,
}


def read_column_by_id(data_dir, table_name, column):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))


@pytest.fixture(scope="module")
def texts(sample_dataset):
    return read_column_by_id(sample_dataset, "documents", "text")


def write_corpus(corpus_dir, docs=(), labels=(), benchmark=()):
    pq.write_table(
        create_arrow_table(DOCUMENT_SCHEMA, docs), corpus_dir / "documents.parquet"
    )
    pq.write_table(
        create_arrow_table(LABEL_SCHEMA, labels), corpus_dir / "labels.parquet"
    )
    pq.write_table(
        create_arrow_table(ITEM_SCHEMA, benchmark), corpus_dir / "benchmark.parquet"
    )
    return str(corpus_dir)


@pytest.mark.parametrize("report", SQL_BY_QUERY, ids=lambda report: report.__name__)
def test_report_matches_reference_sql(spark, sample_dataset, report):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.read_parquet(f"{sample_dataset}/{name}.parquet").create_view(
                name
            )
        expected = connection.sql(SQL_BY_QUERY[report]).to_arrow_table()
    assert_same_table(report(spark, sample_dataset).toArrow(), expected)


def test_token_counts(spark, sample_dataset, texts):
    counts = {
        doc_id: len(brute_force.tokenize(queries.COUNTING_TOKENIZER, text))
        for doc_id, text in texts.items()
    }
    assert to_multiset(queries.token_counts(spark, sample_dataset)) == to_multiset(
        (doc_id, len(texts[doc_id].encode()), count, count > 512)
        for doc_id, count in counts.items()
    )


def test_simhash_groups(spark, sample_dataset, texts):
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in texts.items()}
    assert to_multiset(queries.simhash_groups(spark, sample_dataset)) == to_multiset(
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in brute_force.connected_components(
            fingerprints, 2
        ).items()
    )


def test_benchmark_leaks(spark, sample_dataset, texts):
    contaminated_ids = brute_force.find_verbatim_leaks(
        texts.items(), read_column_by_id(sample_dataset, "benchmark", "text").values()
    )
    actual = to_multiset(
        queries.benchmark_leaks(spark, sample_dataset), "doc_id", "contaminated"
    )
    assert contaminated_ids and actual == to_multiset(
        (doc_id, doc_id in contaminated_ids) for doc_id in texts
    )


def test_packed_sequences(spark, sample_dataset, texts):
    packed_df = queries.packed_sequences(spark, sample_dataset)
    lengths = sequence_lengths(packed_df)
    pieces = brute_force.pieces(queries.PACKING_TOKENIZER, texts.items(), 2048)
    assert to_multiset(packed_df.drop("sequence_id", "offset")) == to_multiset(pieces)
    assert max(lengths) <= 2048
    assert len(lengths) <= math.ceil(sum(lengths) / 2048) + 1


def test_page_texts(spark, sample_dataset):
    articles = {
        page_id: brute_force.extract_article(page)
        for page_id, page in read_column_by_id(sample_dataset, "pages", "html").items()
    }
    actual = to_multiset(
        queries.page_texts(spark, sample_dataset), "page_id", "text", "n_chars"
    )
    assert actual == to_multiset(
        (page_id, text, len(text)) for page_id, text in articles.items()
    )


def test_pii_spans(spark, sample_dataset, texts):
    actual = queries.pii_spans(spark, sample_dataset).collect()
    assert sorted(row.doc_id for row in actual) == sorted(texts)
    for doc_id, *counts, digest, spans in actual:
        base_spans = [
            ":".join(map(str, span))
            for span in brute_force.find_base_pii_spans(texts[doc_id])
        ]
        assert counts == [
            sum(span.startswith(kind) for span in base_spans)
            for kind in brute_force.BASE_PATTERNS
        ]
        assert digest == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span and not span.startswith("secret")
        ] == base_spans


def test_each_stage_drops_expected_rows_despite_executor_loss(
    spark, tmp_path, monkeypatch
):
    item = generate_prose(900, 30)
    long_text = generate_prose(901, 4000)
    training_rows = [(doc_id, generate_document_text(doc_id)) for doc_id in range(120)]
    corpus_dir = write_corpus(
        tmp_path,
        training_rows,
        [(doc_id, 1 - doc_id % 2) for doc_id in range(120)],
        [(1, item)],
    )
    expected_drops = {
        "quality": (21, generate_document_text(201)),
        "exact_dedup": (22, long_text.replace(" ", "", 1)),
        "simhash_dedup": (24, long_text + " More."),
        "decontamination": (25, f"{generate_prose(902, 50)} {item}"),
    }
    before_each_action(spark, monkeypatch, lambda _: simulate_executor_loss(spark))
    docs = create_documents_df(
        spark,
        [
            *EDGE_CASE_DOCUMENTS,
            *expected_drops.values(),
            (23, long_text),
            (26, generate_prose(903, 60)),
        ],
    )
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        input_rows, docs = to_multiset(docs), materialize_compressed(
            stage(spark, docs, corpus_dir)
        )
        assert not to_multiset(docs) - input_rows
        assert [
            row[:2] for row in input_rows - to_multiset(docs) if (row[0] or 0) > 20
        ] == [expected_drops[name]]
    pieces = brute_force.pieces(
        queries.PACKING_TOKENIZER, to_multiset(docs, "doc_id", "text").elements(), 2048
    )
    assert max(to_multiset(docs).values()) == 1
    assert to_multiset(
        pack(spark, docs, corpus_dir).drop("sequence_id", "offset")
    ) == to_multiset(pieces)


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()
