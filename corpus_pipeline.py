"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. Every stage except
the last only filters rows. Intermediate results are checkpointed as Parquet on shared storage, so losing
an executor requires recomputing at most the current stage.

All stages treat null text as empty, sort null ids last, never truncate text, allow extra columns with any
name, and return empty output for empty input. Both deduplication stages keep one copy of identical rows.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Pass ``--work FOLDER`` to persist stage outputs there. Rerunning the command then resumes an interrupted run.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from ovenlog.llm.decontamination import drop_contaminated
from ovenlog.llm.exact_dedup import drop_exact_duplicates
from ovenlog.llm.quality import drop_low_quality
from ovenlog.llm.queries import packing_plan, quality_model, read_table
from ovenlog.llm.simhash import drop_near_duplicates
from ovenlog.llm.stage_results import StageResults
from ovenlog.session import build_session, scratch_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a quality score below 0.3. Null text is scored as an empty string."""
    return drop_low_quality(docs, quality_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ at most in whitespace, keeping the longest and breaking ties by smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each SimHash cluster (3-word shingles, linked at Hamming distance <= 2)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated by a benchmark item. Documents with null or empty text are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return one row per document segment."""
    return packing_plan(docs)


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. An empty corpus produces an empty result.

    Stage outputs are stored in ``work_dir``, which defaults to a new directory on shared storage. Stages
    already completed there are skipped, so use a fresh directory whenever the corpus or a stage changes.
    """
    results = StageResults(spark, work_dir or scratch_folder(spark, "pipeline"), sf_dir)
    df = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not results.has(name):
            results.write(name, stage(spark, df, sf_dir))
        df = results.read(name)
    return df


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and pack a corpus."
    )
    parser.add_argument(
        "corpus",
        help="the folder that holds documents, labels and benchmark as NAME.parquet",
    )
    parser.add_argument("output", help="a new folder for the packing plan")
    parser.add_argument(
        "--work",
        help="a shared folder that keeps each stage's result, so that a rerun carries on",
    )
    args = parser.parse_args()
    run(build_session(), args.corpus, args.work).write.parquet(args.output)


if __name__ == "__main__":
    main()
