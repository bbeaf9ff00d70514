"""A content-addressed archive of WARC records that deduplicates payloads and stores headers verbatim.

``payloads/`` is bucketed by SHA-256, so joining it with ``headers/`` shuffles only the headers, unless a
digest is skewed enough to need salting. Digests are computed from the payload bytes on write and
verified on every read. ``manifest.json`` is written last and marks the archive as complete.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    first,
    lit,
    raise_error,
    sha2,
    when,
    xxhash64,
)

from ovenlog.llm.warc import (
    BLANK_LINE,
    MIN_REVISIT_BYTES,
    UNKNOWN_TIME,
    build_page_headers,
    encode_page_payloads,
)
from ovenlog.operators.joins import salted_join
from ovenlog.sources.storage import Storage

HEADER_SCHEMA = "header binary, digest string, is_revisit boolean"
PAYLOAD_SCHEMA = "digest string, payload binary"


@dataclass(frozen=True)
class ContentArchive:
    """A write-once archive stored in ``folder``. Writing fails if the path already exists."""

    spark: SparkSession
    folder: str

    def write_pages(
        self,
        pages: DataFrame,
        fetched_at: datetime = UNKNOWN_TIME,
        min_revisit_bytes: int = MIN_REVISIT_BYTES,
    ) -> None:
        """Write a response or revisit record for every page, as described in :func:`build_page_headers`."""
        self._write(
            build_page_headers(pages, fetched_at, min_revisit_bytes),
            encode_page_payloads(pages),
        )

    def write_records(self, records: DataFrame) -> None:
        """Write existing (``header``, ``payload``) records as is, including duplicates. Nulls become empty bytes."""
        normalized = records.select(
            *(coalesce(name, lit(b"")).alias(name) for name in ("header", "payload"))
        )
        headers = normalized.select(
            "header",
            sha2("payload", 256).alias("digest"),
            lit(False).alias("is_revisit"),
        )
        self._write(headers, normalized.select("payload"))

    def headers(self) -> DataFrame:
        """Return one row per record. ``is_revisit`` marks records that reference a payload without containing it."""
        return self.spark.read.schema(HEADER_SCHEMA).parquet(f"{self.folder}/headers")

    def payloads(self) -> DataFrame:
        """Return one row per distinct payload, keyed by its lowercase hex ``digest``."""
        storage = Storage(self.spark)
        n_buckets = int(
            json.loads(storage.read_text(f"{self.folder}/manifest.json"))["buckets"]
        )
        location = (
            storage.qualified(f"{self.folder}/payloads")
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        with self._passing_table() as table:
            self.spark.sql(
                f"CREATE TABLE {table} ({PAYLOAD_SCHEMA}) USING parquet "
                f"CLUSTERED BY (digest) INTO {n_buckets} BUCKETS LOCATION '{location}'"
            )
            return self.spark.table(table)

    def records(self) -> DataFrame:
        """Reconstruct each ``record`` byte for byte, with its ``header`` and full ``payload``, even for revisits.

        Reading fails if a payload is missing or no longer matches its digest.
        """
        joined = salted_join(
            self.headers(), self.payloads(), ["digest"], spread_by="header", how="left"
        )
        integrity_error = raise_error(
            concat(lit(f"{self.folder} has no intact payload for digest "), "digest")
        )
        payload = when(sha2("payload", 256) == col("digest"), col("payload")).otherwise(
            integrity_error
        )
        body = when(col("is_revisit"), lit(b"")).otherwise(col("payload"))
        record = concat("header", body, lit(BLANK_LINE))
        return joined.withColumn("payload", payload).select(
            record.alias("record"), "header", "payload"
        )

    def _write(self, headers: DataFrame, payloads: DataFrame) -> None:
        storage = Storage(self.spark)
        if storage.exists(self.folder):
            raise FileExistsError(self.folder)
        n_buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        headers.write.parquet(f"{self.folder}/headers", compression="zstd")
        with self._passing_table() as table:
            writer = _deduplicate_payloads(payloads).write.bucketBy(n_buckets, "digest")
            writer.saveAsTable(
                table,
                "parquet",
                path=storage.qualified(f"{self.folder}/payloads"),
                compression="zstd",
            )
        storage.create_text(
            f"{self.folder}/manifest.json", json.dumps({"buckets": n_buckets})
        )

    @contextmanager
    def _passing_table(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark stores bucketing metadata only in its catalog. Dropping an external table leaves its files intact.
        """
        table = f"archive_payloads_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")


def _deduplicate_payloads(payloads: DataFrame) -> DataFrame:
    """Deduplicate payloads by SHA-256, failing if a second, independent hash reveals a collision.

    Partial aggregation means each task shuffles only one copy of a payload.
    """
    secondary_hash = xxhash64("payload")
    deduplicated = payloads.groupBy(sha2("payload", 256).alias("digest")).agg(
        first("payload").alias("payload"),
        (F.min(secondary_hash) == F.max(secondary_hash)).alias("are_equal"),
    )
    collision_error = raise_error(
        concat(lit("Different payloads have the digest "), "digest")
    )
    return deduplicated.select(
        "digest",
        when(col("are_equal"), col("payload"))
        .otherwise(collision_error)
        .alias("payload"),
    )
