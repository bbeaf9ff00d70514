"""Pack documents into fixed-length training sequences, splitting only those that are too long to fit.

:func:`chunk_documents` tokenizes and chunks the text, :func:`pack_pieces` assigns each chunk a sequence
and offset, and :func:`assemble_sequences` concatenates the token ids. Packing needs only lengths, so drop
``ids`` first to compute just the packing plan. Chunks are hash-partitioned evenly into groups of bounded
size, regardless of source or content, and each group is packed by bin completion.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from ovenlog.llm.batches import (
    sizes_to_offsets,
    sizes_to_positions,
    split_by_text_bytes,
)
from ovenlog.llm.bin_completion import complete_bins
from ovenlog.llm.documents import null_to_empty, row_struct
from ovenlog.llm.vocabularies import BatchEncoder, read_definition
from ovenlog.session import materialize

SEQUENCE_LENGTH = 2048
GROUP_PIECES = 4096
# Use more tasks than groups so that few groups hash to the same partition.
TASKS_PER_GROUP = 4
STEPS_PER_PIECE = 20
STEPS_PER_SEQUENCE = 200
TEXT_BYTES_PER_SLICE = 32 * 2**20
ID_TYPE = np.dtype("<u4")


def chunk_documents(
    docs: DataFrame,
    tokenizer_file: str,
    max_length: int = SEQUENCE_LENGTH,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into chunks of ``max_length`` (the last may be shorter).

    Output columns are ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset), ``length`` and
    ``ids`` (little-endian uint32). Null or empty text yields only ``end_id``. Duplicate rows and null ids
    are processed normally. Other columns are ignored, and empty input yields no chunks.
    """
    texts = docs.select("doc_id", null_to_empty().alias("text"))
    chunk_schema = StructType.fromDDL(
        "piece int, start bigint, length bigint, ids binary"
    )
    chunk_partition = partial(
        _chunk_batches, read_definition(tokenizer_file), max_length, end_id
    )
    return texts.mapInArrow(
        chunk_partition, StructType([texts.schema["doc_id"], *chunk_schema])
    )


def pack_pieces(
    chunks: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    group_pieces: int = GROUP_PIECES,
    steps_per_piece: int = STEPS_PER_PIECE,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and ``offset`` (contiguous from 0), overwriting those columns if present.

    Raises an error if ``length`` is null or not between 1 and ``capacity``. Groups hold about ``group_pieces``
    chunks. ``steps_per_piece`` limits the search for a better packing than best fit; every chunk is always packed.
    Chunks of equal length are assigned in row order. Sequence ids are unique but not consecutive.
    """
    length = col("length").cast("bigint")
    validated_length = when(length.between(1, capacity), length).otherwise(
        raise_error(lit(f"The length of a piece must be from 1 to {capacity}."))
    )
    row_id = monotonically_increasing_id().alias("no")
    indexed = materialize(
        chunks.select(row_struct(), validated_length.alias("size"), row_id)
    )
    is_full = col("size") == capacity
    full_chunks = indexed.filter(is_full).selectExpr(
        "row", "no AS sequence_id", "0L AS offset"
    )
    partial_chunks = indexed.filter(~is_full)
    n_groups = max(math.ceil(partial_chunks.count() / group_pieces), 1)
    # The search is CPU-heavy relative to its input size, so set the task count instead of relying on AQE.
    n_tasks = min(
        TASKS_PER_GROUP * n_groups,
        int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )

    def pack_group(group: pa.Table) -> pa.Table:
        return _pack_group(group.sort_by("no"), capacity, steps_per_piece)

    partitioned = partial_chunks.withColumn(
        "group", pmod(xxhash64("no"), lit(n_groups))
    ).repartition(n_tasks, "group")
    packed = (
        partitioned.groupBy("group")
        .applyInArrow(pack_group, full_chunks.schema)
        .union(full_chunks)
    )
    passthrough_cols = [
        name for name in chunks.columns if name.lower() not in ("sequence_id", "offset")
    ]
    return packed.select(
        *(packed["row"][name].alias(name) for name in passthrough_cols),
        "sequence_id",
        "offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed chunks into one row per sequence, with ``sequence_id``, ``ids`` and ``piece_lengths``."""
    chunks = array_sort(collect_list(struct("offset", "length", "ids"))).alias("pieces")
    token_ids = aggregate(
        "pieces", lit(b""), lambda acc, chunk: concat(acc, chunk["ids"])
    )
    sequences = packed.groupBy("sequence_id").agg(chunks)
    return sequences.select(
        "sequence_id",
        token_ids.alias("ids"),
        col("pieces.length").alias("piece_lengths"),
    )


def _chunk_batches(
    definition: str, max_length: int, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = BatchEncoder(definition)
    for batch in split_by_text_bytes(batches, TEXT_BYTES_PER_SLICE):
        row_offset = 0
        for token_ids, offsets in encoder.encode(batch["text"]):
            ids_with_eos = np.insert(token_ids, offsets[1:], end_id).astype(
                ID_TYPE, copy=False
            )
            n_tokens = np.diff(offsets) + 1
            rows, chunk_idx = sizes_to_positions(-(-n_tokens // max_length))
            lengths = np.minimum(n_tokens[rows] - chunk_idx * max_length, max_length)
            byte_offsets = (sizes_to_offsets(lengths) * ID_TYPE.itemsize).astype(
                np.int32
            )
            chunks = pa.Array.from_buffers(
                pa.binary(),
                len(lengths),
                [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids_with_eos)],
            )
            columns = [
                batch["doc_id"].take(row_offset + rows),
                chunk_idx.astype(np.int32),
                chunk_idx * max_length,
                lengths,
                chunks,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "piece", "start", "length", "ids"]
            )
            row_offset += len(n_tokens)


def _pack_group(group: pa.Table, capacity: int, steps_per_piece: int) -> pa.Table:
    """Bin-pack one group of chunks. Each sequence uses its first chunk's unique row id as its id."""
    sizes = group["size"].to_pylist()
    row_ids = group["no"].to_numpy()
    unassigned_by_size = defaultdict(list)
    for row in reversed(range(len(sizes))):
        unassigned_by_size[sizes[row]].append(row)
    sequence_ids, offsets = np.zeros((2, len(sizes)), np.int64)
    for packed_bin in complete_bins(
        sizes, capacity, steps_per_piece * len(sizes), STEPS_PER_SEQUENCE
    ):
        sequence_id = row_ids[unassigned_by_size[packed_bin[0]][-1]]
        offset = 0
        for size in packed_bin:
            row = unassigned_by_size[size].pop()
            sequence_ids[row], offsets[row] = sequence_id, offset
            offset += size
    return pa.table(
        {"row": group["row"], "sequence_id": sequence_ids, "offset": offsets}
    )
