"""All pages and records in these tests, including the corrupted ones, are synthetic."""

import gzip
import hashlib
import zlib
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from ovenlog.llm.content_archive import ContentArchive
from ovenlog.llm.warc import (
    MAX_MEMBER_BYTES,
    extract_page_id,
    read_warc_files,
    extract_warc_field,
    write_warc_files,
)
from tests.llm.support import to_multiset, create_pages_df, generate_prose
from tests.support import get_physical_plan

HUNDRED_BYTES = "é" * 50
WARC_LIKE_PAYLOAD = "x\r\n\r\nWARC/1.1\r\nWARC-Refers-To: <urn:page:1:>\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
# (page, expected WARC-Type, expected page ID in WARC-Refers-To)
PAGES = [
    ((10, "http://a.example/", HUNDRED_BYTES), "revisit", 9),
    ((9, "http://b.example/", HUNDRED_BYTES), "response", None),
    ((9, "http://b.example/", HUNDRED_BYTES), "response", None),
    ((None, None, HUNDRED_BYTES), "revisit", 9),
    ((1, "http://c.example/", "x" * 99), "response", None),
    ((2, "http://c.example/", "x" * 99), "response", None),
    ((3, "http://d.example/\r\nWARC-Refers-To: <urn:page:1:>", None), "response", None),
    ((-4, "", ""), "response", None),
    ((5, "http://e.example/ü", WARC_LIKE_PAYLOAD), "response", None),
    ((6, "http://f.example/", generate_prose(6, 100_000)), "response", None),
    *(((100 + n, "http://g.example/", HUNDRED_BYTES), "revisit", 9) for n in range(20)),
]


@pytest.fixture
def archive(spark, tmp_path):
    return ContentArchive(spark, str(tmp_path / "today's archive"))


def test_deduplicates_payloads_and_revisits_refer_to_smallest_id(
    spark, archive, as_on_a_cluster
):
    archive.write_pages(create_pages_df(spark, [page for page, *_ in PAGES]))
    record = col("record")
    parsed_df = archive.records().select(
        extract_page_id(extract_warc_field(record, "WARC-Record-ID")),
        "payload",
        extract_warc_field(record, "WARC-Type"),
        extract_page_id(extract_warc_field(record, "WARC-Refers-To")),
    )
    assert to_multiset(parsed_df) == to_multiset(
        (page[0], (page[2] or "").encode(), record_type, refers_to)
        for page, record_type, refers_to in PAGES
    )
    payloads = {(page[2] or "").encode() for page, *_ in PAGES}
    assert to_multiset(archive.payloads()) == to_multiset(
        (hashlib.sha256(payload).hexdigest(), payload) for payload in payloads
    )


def test_record_matches_warc_spec_and_read_does_not_shuffle_payloads(
    spark, archive, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    archive.write_pages(
        create_pages_df(spark, [(7, "http://a.example/", "<p>é")]),
        datetime(2025, 1, 2, 3, 4, 5, tzinfo=UTC),
    )
    digest = hashlib.sha256("<p>é".encode()).hexdigest()
    block = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: 5\r\n\r\n<p>é"
    assert bytes(archive.records().first().record).decode() == (
        f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:7:{digest}>\r\n"
        "WARC-Date: 2025-01-02T03:04:05Z\r\nWARC-Target-URI: http://a.example/\r\n"
        f"WARC-Payload-Digest: sha256:{digest}\r\nContent-Type: application/http; msgtype=response\r\n"
        f"Content-Length: {len(block.encode())}\r\n\r\n{block}\r\n\r\n"
    )
    assert get_physical_plan(archive.records()).count("Exchange") == 1


def test_records_round_trip_through_warc_files_byte_for_byte(spark, archive, tmp_path):
    archive.write_pages(create_pages_df(spark, [page for page, *_ in PAGES]))
    write_warc_files(archive.records(), str(tmp_path / "files"), records_per_file=7)
    file_contents = [
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("files/*.warc.gz")
    ]
    assert (
        sum(map(len, file_contents))
        == archive.records().agg(F.sum(length("record"))).first()[0]
    )
    external_record = b"WARC/1.0\r\nwarc-type:  resource\r\ncontent-length:3\r\n\r\n\xff\x00\xfe\r\n\r\n"
    (tmp_path / "files" / "foreign.warc").write_bytes(external_record * 2)

    archive_copy = ContentArchive(spark, str(tmp_path / "copy"))
    archive_copy.write_records(read_warc_files(spark, str(tmp_path / "files")))
    assert to_multiset(archive_copy.records(), "record") == to_multiset(
        archive.records(), "record"
    ) + to_multiset([(external_record,)] * 2)


def test_writes_each_record_as_separate_gzip_member(spark, archive, tmp_path):
    archive.write_pages(create_pages_df(spark, [page for page, *_ in PAGES]))
    write_warc_files(archive.records(), str(tmp_path / "files"))
    members = []
    for remaining in (path.read_bytes() for path in tmp_path.glob("files/*.warc.gz")):
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            members.append((decompressor.decompress(remaining),))
            remaining = decompressor.unused_data
    assert to_multiset(members) == to_multiset(archive.records(), "record")


def test_record_exceeding_gzip_member_limit_is_not_truncated(spark, tmp_path):
    payload = b"x" * (MAX_MEMBER_BYTES + 9)
    header = b"WARC/1.1\r\nContent-Length: %d\r\n\r\n" % len(payload)
    records = spark.createDataFrame(
        pa.table({"record": [header + payload + b"\r\n\r\n", None, b""]})
    )
    write_warc_files(records, str(tmp_path / "files"))
    assert to_multiset(read_warc_files(spark, str(tmp_path / "files"))) == to_multiset(
        [(header, payload)]
    )


def test_rejects_truncated_file(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        b"WARC/1.1\r\nContent-Length: 30\r\n\r\nonly this"
    )
    with pytest.raises(Exception, match="does not end where its length says"):
        read_warc_files(spark, str(tmp_path)).collect()


def test_rejects_tampered_payload(spark, archive, tmp_path):
    archive.write_pages(create_pages_df(spark, [(1, "http://a.example/", "original")]))
    for path in tmp_path.glob("*/payloads/*.parquet"):
        stored = pq.read_table(path)
        tampered = stored.set_column(
            1, "payload", pa.array([b"tampered"] * len(stored), pa.binary())
        )
        pq.write_table(tampered, path.rename(path.with_name(f"x{path.name}")))
    with pytest.raises(Exception, match="no intact payload"):
        archive.records().collect()


def test_empty_archive_round_trips_and_rejects_overwrite(spark, archive):
    archive.write_pages(create_pages_df(spark, []))
    assert archive.records().isEmpty()
    with pytest.raises(FileExistsError):
        archive.write_pages(create_pages_df(spark, []))
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]
