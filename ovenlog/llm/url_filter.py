"""URL allowlists and blocklists, stored as sorted hash arrays that executors memory-map.

A rule consists of a host and a path prefix. It matches URLs on that host or any subdomain whose path starts
with the prefix. Spark sorts the rules by 64-bit xxhash into shard files of bounded size, which each executor
fetches once. Its tasks share the mapped pages, probe them by binary search and compare the stored text, so
hash collisions never affect the result. The URLs are not shuffled.
"""

import math
import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    lit,
    octet_length,
    pmod,
    raise_error,
    regexp_extract,
    split,
    when,
)
from xxhash import xxh64_intdigest

from ovenlog.llm.documents import lower_ascii, null_to_empty
from ovenlog.session import materialize, scratch_folder
from ovenlog.sources.storage import Storage

SHARD_BYTES = 128 * 2**20
# Every executor keeps a copy of the index on local disk.
MAX_INDEX_BYTES = 16 * 2**30
ENTRY_OVERHEAD_BYTES = 13

# Index lookup codes. Every host with rules has its own entry, so path lookups can be skipped for other hosts.
ABSENT, HAS_RULES, ALLOW, BLOCK = range(4)


@dataclass(frozen=True)
class RuleIndex:
    """The shard files of a rule list, and the host depths and path lengths to probe."""

    n_shards: int
    file_names: Mapping[int, str]
    host_depths: Sequence[int]
    path_lengths: Sequence[int]


def build_rule_index(
    rules: DataFrame,
    shard_bytes: int = SHARD_BYTES,
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> RuleIndex:
    """Index ``rules`` (``verdict``: allow or block, ``host``, ``path``) for this application's executors.

    A null or empty path matches every path. Other paths get a leading slash if it is missing. Rules
    without a host or a verdict are ignored, and an unknown verdict raises an error. If a rule is listed
    with both verdicts, block takes precedence.
    """
    entries = materialize(_build_index_entries(rules))
    size, host_depths, path_lengths = entries.agg(
        coalesce(F.sum(octet_length("text") + ENTRY_OVERHEAD_BYTES), lit(0)),
        collect_set(F.size(split("host", r"\."))),
        collect_set(F.length("text") - F.length("host")),
    ).first()
    if size > max_index_bytes:
        raise ValueError(
            f"The index would take {size} bytes on every executor; max_index_bytes is {max_index_bytes}."
        )
    n_shards = max(math.ceil(size / shard_bytes), 1)

    spark = rules.sparkSession
    index_dir = scratch_folder(spark, "url-rules")
    keyed = entries.select(
        arrow_udf(_hash_column, "bigint")("text").alias("key"), "text", "code"
    )
    shards = keyed.withColumn("shard", pmod("key", lit(n_shards))).groupBy("shard")
    files = shards.applyInArrow(_serialize_shard, "shard bigint, content binary")
    files.withColumn("content", col("content").cast("string")).write.partitionBy(
        "shard"
    ).text(index_dir, "none")

    storage, file_names = Storage(spark), {}
    for shard_id in range(n_shards):
        if part_file := storage.last_match(f"{index_dir}/shard={shard_id}", "part-*"):
            file_names[shard_id] = f"url-rules-{uuid.uuid4().hex}.arrows"
            storage.move(part_file, f"{index_dir}/{file_names[shard_id]}")
            spark.sparkContext.addFile(f"{index_dir}/{file_names[shard_id]}")
    return RuleIndex(n_shards, file_names, sorted(host_depths), sorted(path_lengths))


def classify_urls(
    pages: DataFrame, index: RuleIndex, default_verdict: str = "allow"
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every page (``page_id``, ``url``).

    The longest matching rule applies, with ties broken by the longer host. If no rule matches, ``rule`` is
    null and ``default_verdict`` is used. Duplicate rows, null ids and long URLs are classified normally.
    A null URL matches no rule. Other columns are ignored, and empty input returns no rows.
    """

    def match_rules(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        return _find_longest_matches(index, hosts.to_pylist(), paths.to_pylist())

    host, path = extract_host_and_path(col("url"))
    longest_match = arrow_udf(match_rules, "struct<rule: string, code: tinyint>")(
        "host", "path"
    )
    classified = pages.select(
        "page_id", host.alias("host"), path.alias("path")
    ).withColumn("found", longest_match)
    code = col("found.code")
    verdict = (
        when(code == ALLOW, "allow")
        .when(code == BLOCK, "block")
        .otherwise(default_verdict)
    )
    return classified.select(
        "page_id", "host", "path", "found.rule", verdict.alias("verdict")
    )


def extract_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract a URL's host, with ASCII letters lowercased, and its path.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``. Both values are empty if the URL
    is null or has no ``://``.
    """
    host, path = (
        regexp_extract(null_to_empty(url), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return lower_ascii(host), path


def hash_texts(texts: Sequence[str]) -> np.ndarray:
    """Return the 64-bit xxhash of each text."""
    return np.fromiter(
        (xxh64_intdigest(text.encode()) for text in texts), np.uint64, len(texts)
    ).view(np.int64)


def search_shard(
    shard: pa.RecordBatch, keys: np.ndarray, texts: pa.Array
) -> np.ndarray:
    """Look up each text's code in a shard sorted by key. Hash collisions are resolved by a linear scan."""
    stored_keys = shard["key"].to_numpy()
    codes = np.full(len(keys), ABSENT, np.int8)
    pending = np.arange(len(keys))
    positions = np.searchsorted(stored_keys, keys)
    while len(pending):
        key_matches = (positions < len(stored_keys)) & (
            stored_keys.take(positions, mode="clip") == keys[pending]
        )
        pending = pending[key_matches]
        positions = positions[key_matches]
        text_matches = pc.equal(
            shard["text"].take(positions), texts.take(pending)
        ).to_numpy(zero_copy_only=False)
        codes[pending[text_matches]] = shard["code"].to_numpy()[positions[text_matches]]
        pending = pending[~text_matches]
        positions = positions[~text_matches] + 1
    return codes


def _build_index_entries(rules: DataFrame) -> DataFrame:
    verdict = col("verdict")
    path = null_to_empty("path")
    verdict_error = raise_error(
        concat(lit("A verdict must be allow or block, not "), verdict)
    )
    normalized = rules.filter(
        (null_to_empty("host") != "") & verdict.isNotNull()
    ).select(
        lower_ascii(col("host")).alias("host"),
        when((path == "") | path.startswith("/"), path)
        .otherwise(concat(lit("/"), path))
        .alias("path"),
        when(verdict == "allow", ALLOW)
        .when(verdict == "block", BLOCK)
        .otherwise(verdict_error)
        .alias("code"),
    )
    return (
        normalized.union(normalized.select("host", lit(""), lit(HAS_RULES)))
        .groupBy("host", concat("host", "path").alias("text"))
        .agg(F.max("code").cast("tinyint").alias("code"))
    )


def _hash_column(texts: pa.Array) -> pa.Array:
    return pa.array(hash_texts(texts.to_pylist()))


def _serialize_shard(entries: pa.Table) -> pa.Table:
    """Serialize a shard as an Arrow IPC stream, which allows zero-copy reads from a memory-mapped file."""
    table = entries.drop_columns("shard").sort_by("key").combine_chunks()
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return pa.table(
        {"shard": entries["shard"][:1], "content": [sink.getvalue().to_pybytes()]}
    )


def _find_longest_matches(
    index: RuleIndex, hosts: Sequence[str], paths: Sequence[str]
) -> pa.StructArray:
    rules: list[str | None] = [None] * len(hosts)
    codes = np.full(len(hosts), ABSENT, np.int8)
    for row, rule, code in _find_matching_rules(index, hosts, paths):
        if len(rule) >= len(rules[row] or ""):
            rules[row], codes[row] = rule, code
    return pa.StructArray.from_arrays(
        [pa.array(rules, pa.string()), pa.array(codes)], ["rule", "code"]
    )


def _find_matching_rules(
    index: RuleIndex, hosts: Sequence[str], paths: Sequence[str]
) -> Iterator[tuple[int, str, int]]:
    """Yield (row index, rule, code) for every match, starting with the rules that have the shortest hosts."""
    shards = {
        shard_id: pa.ipc.open_stream(
            pa.memory_map(SparkFiles.get(name))
        ).read_next_batch()
        for shard_id, name in index.file_names.items()
    }

    def lookup_codes(texts: list[str]) -> np.ndarray:
        keys = hash_texts(texts)
        text_array = pa.array(texts, pa.string())
        codes = np.full(len(texts), ABSENT, np.int8)
        for shard_id, shard in shards.items():
            indices = np.flatnonzero(keys % index.n_shards == shard_id)
            codes[indices] = search_shard(
                shard, keys[indices], text_array.take(indices)
            )
        return codes

    labels = [host.rsplit(".", max(index.host_depths, default=0)) for host in hosts]
    for depth in index.host_depths:
        domains = [
            (row, ".".join(parts[-depth:]))
            for row, parts in enumerate(labels)
            if len(parts) >= depth
        ]
        host_hits = [
            domains[i]
            for i in np.flatnonzero(lookup_codes([domain for _, domain in domains]))
        ]
        for length in index.path_lengths:
            candidates = [
                (row, domain + paths[row][:length])
                for row, domain in host_hits
                if len(paths[row]) >= length
            ]
            codes = lookup_codes([text for _, text in candidates])
            yield from (
                (*candidates[i], codes[i]) for i in np.flatnonzero(codes > HAS_RULES)
            )
