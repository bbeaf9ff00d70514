"""Build, read and write WARC 1.1 records and files.

In this module, a record's *header* is everything before its payload: the WARC fields and, for an HTTP
message, its start line and headers. A record is exactly its header, its payload and two CRLFs.
"""

import gzip
import io
import re
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    get,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    replace,
    sha2,
    struct,
    substring_index,
    when,
)

from ovenlog.llm.documents import null_to_empty
from ovenlog.operators.joins import salted_join
from ovenlog.session import materialize
from ovenlog.sources.storage import Storage

LINE_END = "\r\n"
BLANK_LINE = b"\r\n\r\n"
MIN_REVISIT_BYTES = 100
UNKNOWN_TIME = datetime(1970, 1, 1, tzinfo=UTC)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS_PER_FILE = 10_000
BYTES_PER_BATCH = 16 * 2**20
GZIP_LEVEL = 6
# A gzip member ends with its uncompressed size as four little-endian bytes. Up to this size, the last byte is zero.
MAX_MEMBER_BYTES = 2**24 - 1

_GZIP_MAGIC = b"\x1f\x8b"
_CONTENT_LENGTH = re.compile(
    rb"^content-length:[ \t]*([0-9]+)", re.IGNORECASE | re.MULTILINE
)
_IS_HTTP = re.compile(
    rb"^content-type:[ \t]*application/http", re.IGNORECASE | re.MULTILINE
)


def encode_page_payloads(pages: DataFrame) -> DataFrame:
    """Encode each page's ``html`` as a UTF-8 ``payload``, which is empty if ``html`` is null."""
    return pages.select(_payload().alias("payload"))


def build_page_headers(
    pages: DataFrame,
    fetched_at: datetime = UNKNOWN_TIME,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Return ``header``, payload ``digest`` and ``is_revisit`` for every page (``page_id``, ``url``, ``html``).

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the smallest id
    (nulls last) is a response record and the rest are revisit records that refer to it. Smaller payloads
    are always responses. Duplicate rows produce identical records. A null URL becomes ``about:blank``, and
    line breaks in URLs are escaped. Null HTML is treated as empty, and no page is truncated. Other columns
    are ignored, and empty input returns no rows.
    """
    payload = _payload()
    metadata_cols = [sha2(payload, 256).alias("digest"), length(payload).alias("size")]
    captures = materialize(
        pages.select("page_id", col("url").cast("string"), *metadata_cols)
    )
    originals = (
        captures.filter(col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original_id"), count("*").alias("n_pages"))
        .filter(col("n_pages") > 1)
    )
    is_revisit = col("original_id").isNotNull() & ~col("original_id").eqNullSafe(
        col("page_id")
    )
    return (
        salted_join(
            captures,
            originals,
            ["digest"],
            spread_by=struct("page_id", "url"),
            how="left",
        )
        .withColumn("is_revisit", is_revisit)
        .select(
            _header(fetched_at).cast("binary").alias("header"), "digest", "is_revisit"
        )
    )


def extract_warc_field(record: Column, name: str) -> Column:
    """Extract a WARC field's value from a record or header, or null if the field is missing."""
    fields = substring_index(record.cast("string"), 2 * LINE_END, 1)
    return get(
        regexp_extract_all(
            fields, lit(rf"\r\n(?i:{re.escape(name)}):[ \t]*([^\r\n]*)")
        ),
        0,
    )


def extract_page_id(record_id: Column) -> Column:
    """Extract the integer page id from a :func:`build_page_headers` record id, or null if there is none."""
    return regexp_extract(record_id, "^<urn:page:([^:]*):", 1).try_cast("bigint")


def write_warc_files(
    records: DataFrame, output_dir: str, records_per_file: int = RECORDS_PER_FILE
) -> None:
    """Write the ``record`` column as ``*.warc.gz`` files in a new directory, skipping null and empty values.

    Each record starts a new gzip member, as the standard recommends, so readers can seek to its offset.
    """
    members = arrow_udf(_compress_gzip_members, "binary")("record").cast("string")
    writer = (
        records.filter(length("record") > 0)
        .select(members)
        .write.option("maxRecordsPerFile", records_per_file)
    )
    writer.text(output_dir, compression="none", lineSep="\0")
    storage = Storage(records.sparkSession)
    for name in (
        entry.name
        for entry in storage.list_folder(output_dir)
        if entry.name.endswith(".txt")
    ):
        storage.move(
            f"{output_dir}/{name}", f"{output_dir}/{name.removesuffix('.txt')}.warc.gz"
        )


def read_warc_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ``header`` and ``payload`` of every record in a directory's ``*.warc`` and ``*.warc.gz`` files.

    A task loads a file's raw bytes into memory, so files must be under 2 GB. A corrupt file raises an error.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(input_dir)
    )
    return files.select("path", "content").mapInArrow(
        _parse_warc_batches, "header binary, payload binary"
    )


def _payload() -> Column:
    return null_to_empty("html").cast("binary")


def _header(fetched_at: datetime) -> Column:
    def field(name: str, value: Column | str) -> Column:
        return concat(lit(f"{name}: "), lit(value).cast("string"), lit(LINE_END))

    def build_record_id(id_col: str) -> Column:
        return concat(
            lit("<urn:page:"),
            null_to_empty(col(id_col).cast("string")),
            lit(":"),
            "digest",
            lit(">"),
        )

    def build_header_block(start_line: str, *fields: Column) -> Column:
        return concat_ws("", lit(start_line + LINE_END), *fields, lit(LINE_END))

    is_revisit = col("is_revisit")
    url = replace(replace("url", lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))
    http_header = build_header_block(
        "HTTP/1.1 200 OK",
        field("Content-Type", "text/html; charset=utf-8"),
        field("Content-Length", col("size")),
    )
    warc_header = build_header_block(
        "WARC/1.1",
        field("WARC-Type", when(is_revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", build_record_id("page_id")),
        field("WARC-Date", f"{fetched_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        field("WARC-Target-URI", coalesce(url, lit("about:blank"))),
        field("WARC-Payload-Digest", concat(lit("sha256:"), "digest")),
        field("WARC-Profile", when(is_revisit, REVISIT_PROFILE)),
        field("WARC-Refers-To", when(is_revisit, build_record_id("original_id"))),
        field("Content-Type", "application/http; msgtype=response"),
        field(
            "Content-Length",
            octet_length(http_header) + when(is_revisit, 0).otherwise(col("size")),
        ),
    )
    return concat(warc_header, http_header)


def _compress_gzip_members(records: pa.Array) -> pa.Array:
    """Gzip each record separately and drop the final zero byte, which Spark's text writer restores as ``lineSep``."""

    def compress(record: bytes) -> bytes:
        chunks = (
            record[start : start + MAX_MEMBER_BYTES]
            for start in range(0, len(record), MAX_MEMBER_BYTES)
        )
        return b"".join(gzip.compress(chunk, GZIP_LEVEL, mtime=0) for chunk in chunks)[
            :-1
        ]

    return pa.array(
        (compress(record.as_py()) for record in records), pa.binary(), size=len(records)
    )


def _parse_warc_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"header": pa.binary(), "payload": pa.binary()})
    records, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(
            batch["path"].to_pylist(), (content.as_py() for content in batch["content"])
        ):
            stream = (
                gzip.open(io.BytesIO(content))
                if content.startswith(_GZIP_MAGIC)
                else io.BytesIO(content)
            )
            for header, payload in _parse_warc_records(stream, path):
                records.append({"header": header, "payload": payload})
                buffered_bytes += len(header) + len(payload)
                if buffered_bytes >= BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(records, schema)
                    records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, schema)


def _parse_warc_records(stream: BinaryIO, path: str) -> Iterator[tuple[bytes, bytes]]:
    """Yield (header, payload) pairs, delimited only by Content-Length since a payload may itself look like records."""
    while lines := list(_read_header_lines(stream)):
        fields = b"".join(lines)
        length_match = _CONTENT_LENGTH.search(fields)
        if not fields.startswith(b"WARC/") or not length_match:
            raise ValueError(
                f"{path} has no WARC record where one should start: {fields[:60]!r}"
            )
        block = stream.read(int(length_match[1]))
        if stream.read(len(BLANK_LINE)) != BLANK_LINE:
            raise ValueError(
                f"{path} has a record that does not end where its length says: {fields[:200]!r}"
            )
        http_header, separator, payload = (
            block.partition(BLANK_LINE)
            if _IS_HTTP.search(fields)
            else (b"", b"", block)
        )
        yield fields + http_header + separator, payload


def _read_header_lines(stream: BinaryIO) -> Iterator[bytes]:
    while line := stream.readline():
        yield line
        if line == LINE_END.encode():
            return
