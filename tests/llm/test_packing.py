import random
from itertools import accumulate, groupby

import numpy as np
import pytest
from pyspark.sql.functions import crc32, lit

from ovenlog.llm.bin_completion import best_fit_decreasing, complete_bins
from ovenlog.llm.packing import assemble_sequences, chunk_documents, pack_pieces
from ovenlog.llm.vocabularies import tokenizer_path
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    create_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.llm.test_token_counts import BYTE_LEVEL, FRAGMENTS, WORD_LEVEL
from tests.support import create_df, collect_sorted_tuples

NO_LIMIT = 10**9


def sequence_lengths(packed_df):
    """Return the length of each sequence, asserting that its pieces are contiguous from offset 0."""
    lengths = []
    for _, pieces in groupby(
        collect_sorted_tuples(packed_df, "sequence_id", "offset", "length"),
        lambda piece: piece[0],
    ):
        _, offsets, sizes = zip(*pieces)
        assert list(offsets) == [0, *accumulate(sizes[:-1])]
        lengths.append(sum(sizes))
    return lengths


@pytest.mark.parametrize("name", [WORD_LEVEL, BYTE_LEVEL])
def test_chunking_preserves_all_token_ids(spark, name):
    rng = random.Random(0)
    rows = EDGE_CASE_DOCUMENTS + [
        (100 + n, "".join(rng.choices(FRAGMENTS, k=n % 14))) for n in range(2000)
    ]
    rows += [(-n, " a" * n) for n in (62, 63, 64, 127)]
    pieces = chunk_documents(
        create_documents_df(spark, rows), tokenizer_path(name), max_length=64
    )
    assert to_multiset(pieces.withColumn("ids", crc32("ids"))) == to_multiset(
        brute_force.pieces(name, rows, 64)
    )


def test_packs_each_piece_once_with_near_optimal_sequence_count(
    spark, only_scalable_plans
):
    rng = random.Random(1)
    rows = (
        [(n, rng.randint(1, 70)) for n in range(2000)]
        + [(None, 33)] * 1000
        + [(-1, 100)] * 9
    )
    pieces = with_conflicting_columns(
        create_df(spark, "doc_id bigint, length bigint", rows)
    )
    packed_df = pack_pieces(
        pieces.withColumn("offset", lit("old")), capacity=100, group_pieces=500
    )
    lengths = sequence_lengths(packed_df)
    assert to_multiset(packed_df.drop("sequence_id", "offset")) == to_multiset(pieces)
    assert max(lengths) == 100
    assert len(lengths) <= sum(lengths) / 100 + 6


def test_assembled_sequences_contain_each_piece_at_its_offset(spark):
    docs = create_documents_df(spark, [(n, generate_prose(n, n)) for n in range(30)])
    packed_df = pack_pieces(chunk_documents(docs, tokenizer_path(WORD_LEVEL), 32), 32)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    for row in packed_df.collect():
        token_ids = [
            *brute_force.tokenize(WORD_LEVEL, generate_prose(row.doc_id, row.doc_id)),
            0,
        ]
        assert (
            sequences[row.sequence_id][row.offset :][: row.length].tolist()
            == token_ids[row.start :][: row.length]
        )


def test_empty_input_produces_no_sequences(spark):
    assert pack_pieces(
        chunk_documents(create_documents_df(spark, []), tokenizer_path(WORD_LEVEL))
    ).isEmpty()


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(Exception, match="from 1 to 10"):
        pack_pieces(create_df(spark, "length bigint", [(length,)]), capacity=10)


def test_exhaustive_search_is_optimal_and_can_beat_best_fit():
    rng, n_improved = random.Random(2), 0
    for _ in range(900):
        capacity = rng.randint(10, 40)
        sizes = [
            rng.randint(capacity // 6, capacity * 3 // 5)
            for _ in range(rng.randint(0, 10))
        ]
        bins = complete_bins(sizes, capacity, NO_LIMIT, NO_LIMIT)
        assert sorted(size for bin_items in bins for size in bin_items) == sorted(sizes)
        assert all(sum(bin_items) <= capacity for bin_items in bins)
        assert len(bins) == brute_force.min_bin_count(sizes, capacity)
        n_improved += len(bins) < len(best_fit_decreasing(sizes, capacity))
    assert n_improved >= 10


@pytest.mark.parametrize("max_steps", [0, 50, 20_000])
def test_step_limited_search_packs_all_items_no_worse_than_best_fit(max_steps):
    rng = random.Random(3)
    sizes = [rng.randint(400, 900) for _ in range(1000)]
    bins = complete_bins(sizes, 2048, max_steps, 200)
    assert sorted(size for bin_items in bins for size in bin_items) == sorted(sizes)
    assert all(sum(bin_items) <= 2048 for bin_items in bins)
    assert len(bins) <= len(best_fit_decreasing(sizes, 2048)) - (max_steps > 50)
