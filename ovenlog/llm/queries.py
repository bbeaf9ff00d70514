"""Predefined reports over a corpus directory. Each applies one operator, with standard settings, to a whole table.

The directory contains ``documents`` (doc_id, text, ...), ``labels`` (doc_id, quality), ``benchmark`` (item_id,
text) and ``pages`` (page_id, url, html), each as ``NAME.parquet``. A report only requires the tables it reads.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    format_string,
    length,
    sha2,
    size,
    transform,
)

from ovenlog.llm.content_archive import ContentArchive
from ovenlog.llm.decontamination import mark_contaminated
from ovenlog.llm.exact_dedup import mark_exact_duplicates
from ovenlog.llm.main_text import extract_main_text
from ovenlog.llm.packing import chunk_documents, pack_pieces
from ovenlog.llm.pii import detect_pii, fit_span_model
from ovenlog.llm.pii_labelers import PII_KINDS
from ovenlog.llm.quality import MIN_QUALITY_SCORE, fit_quality_model, score_quality
from ovenlog.llm.rule_ensemble import RuleEnsemble
from ovenlog.llm.simhash import group_near_duplicates
from ovenlog.llm.token_counts import count_tokens
from ovenlog.llm.url_filter import build_rule_index, classify_urls
from ovenlog.llm.vocabularies import tokenizer_path
from ovenlog.llm.warc import extract_page_id, extract_warc_field
from ovenlog.session import scratch_folder

FOLDS = 5
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
PACKING_TOKENIZER = "word_bpe_49k.json"
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_model(spark: SparkSession, data_dir: str) -> RuleEnsemble:
    """Fit the quality classifier on the labelled documents outside the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return fit_quality_model(read_table(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, its predicted label and whether it is in the 20% holdout set."""
    scores = score_quality(
        read_table(spark, data_dir, "documents"), quality_model(spark, data_dir)
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scores.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 512 tokens."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document is contaminated by a benchmark item, with the supporting evidence."""
    return mark_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page as a WARC record, then read the records back and return their metadata."""
    archive = ContentArchive(spark, scratch_folder(spark, "archive"))
    archive.write_pages(read_table(spark, data_dir, "pages"))
    record = col("record")
    return archive.records().select(
        extract_page_id(extract_warc_field(record, "WARC-Record-ID")).alias("page_id"),
        length("payload").cast("bigint").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
        extract_warc_field(record, "WARC-Type").alias("record_type"),
        extract_page_id(extract_warc_field(record, "WARC-Refers-To")).alias(
            "refers_to"
        ),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace."""
    return mark_exact_duplicates(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path and longest matching rule in ``URL_RULES``. Unmatched pages are allowed."""
    rules = spark.createDataFrame(URL_RULES, "verdict string, host string, path string")
    return classify_urls(read_table(spark, data_dir, "pages"), build_rule_index(rules))


def packing_plan(docs: DataFrame) -> DataFrame:
    """Return each document chunk's position in the packed 2,048-token sequences, with a checksum of its token ids."""
    chunks = chunk_documents(docs, tokenizer_path(PACKING_TOKENIZER))
    return pack_pieces(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packing plan for all documents."""
    return packing_plan(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest of the base spans."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    docs = read_table(spark, data_dir, "documents")
    return detect_pii(docs, fit_span_model(docs)).select(
        "doc_id",
        *(count_spans(kind.name) for kind in PII_KINDS if kind.is_base),
        sha2(format_spans(F.filter("spans", lambda span: span.is_base)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def _is_held_out() -> Column:
    """Return true for the 20% of ids in the holdout set. Null ids return false."""
    return (crc32(col("doc_id").cast("string")) % FOLDS).eqNullSafe(0)
