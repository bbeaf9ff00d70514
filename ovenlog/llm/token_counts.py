"""Per-document token counts, computed without materializing token ids.

A tokenizer first splits a text into *pre-tokens* (roughly words), then splits each one into subword pieces
independently. Pieces are therefore counted once per distinct pre-token in the corpus, and a document's
token count is the sum of those counts weighted by its pre-token frequencies.

The most frequent pre-tokens, up to a fixed limit, are broadcast and joined map-side. This keeps all hot
keys and most rows out of the shuffle join that handles the rest.
"""

import json
import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode_outer,
    flatten,
    floor,
    inline,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    split,
    transform,
    when,
)
from pyspark.sql.types import StructType

from ovenlog.llm import sentence_pieces
from ovenlog.llm.batches import sizes_to_offsets, split_batch
from ovenlog.llm.documents import null_to_empty, split_on_whitespace
from ovenlog.llm.vocabularies import (
    encodings,
    load_tokenizer,
    marks_word_ends,
    read_definition,
)
from ovenlog.operators.joins import salted_join
from ovenlog.session import materialize_compressed

MAX_COMMON_PRE_TOKENS = 2**18
MAX_COMMON_BYTES = 64
LEVELS_PER_DOUBLING = 16
PRE_TOKENS_PER_SLICE = 2**20

_SPACE = r"\p{IsWhite_Space}"
_SPACES = rf"{_SPACE}+(?![^{_SPACE}])|{_SPACE}+"
# The byte-level BPE split pattern, and a coarser one that applies only its whitespace splits.
BYTE_LEVEL_PATTERN = rf" ?\p{{L}}+|'(?:s|t|re|ve|m|ll|d)| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+|{_SPACES}"
COARSE_PATTERN = rf" ?[^{_SPACE}]+|{_SPACES}"

_SUMMARY_SCHEMA = (
    "common_tokens bigint, rare array<struct<pre_token: string, frequency: bigint>>"
)


def count_tokens(
    docs: DataFrame, tokenizer_file: str, max_common: int = MAX_COMMON_PRE_TOKENS
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for every row, including duplicates and null ids.

    Counts match ``sentencepiece`` for a ``.model`` file and ``tokenizers`` otherwise, with no special tokens
    added. Only the latter recognizes special token strings inside a text, and its tokenizer must be
    byte-level or use an end-of-word suffix. Null and empty texts have 0 tokens, and no text is truncated.
    ``max_common`` limits the broadcast size and does not affect results. Other columns are ignored, and
    empty input returns no rows.
    """
    text = null_to_empty()
    if tokenizer_file.endswith(".model"):
        model = sentence_pieces.read_model(tokenizer_file)
        pre_tokens_col = sentence_pieces.pre_tokenize(text)
        count_pieces = partial(sentence_pieces.count_pieces, model)
    else:
        definition = read_definition(tokenizer_file)
        pre_tokens_col = pre_tokens(text, definition)
        count_pieces = partial(_count_pieces, definition)
    n_bytes = octet_length(text).cast("bigint").alias("n_bytes")
    pre_tokenized = docs.select("doc_id", n_bytes, pre_tokens_col.alias("pre_tokens"))

    counts = (
        pre_tokenized.select(explode_outer("pre_tokens").alias("pre_token"))
        .groupBy("pre_token")
        .count()
        .dropna()
    )
    vocabulary = materialize_compressed(
        counts.mapInArrow(count_pieces, "pre_token string, count bigint, pieces bigint")
    )
    common = _collect_common_pre_tokens(vocabulary, max_common)

    schema = StructType(
        [*pre_tokenized.drop("pre_tokens").schema, *StructType.fromDDL(_SUMMARY_SCHEMA)]
    )
    summaries = pre_tokenized.mapInArrow(partial(_join_common, common), schema)
    summaries = materialize_compressed(
        summaries.withColumn("row_no", monotonically_increasing_id())
    )
    rare = summaries.select("row_no", inline("rare"))
    rare_token_counts = (
        salted_join(rare, vocabulary.drop("count"), ["pre_token"], spread_by="row_no")
        .groupBy("row_no")
        .agg(F.sum(col("frequency") * col("pieces")).alias("rare_tokens"))
    )
    n_tokens = col("common_tokens") + coalesce("rare_tokens", lit(0))
    return summaries.join(rare_token_counts, "row_no", "left").select(
        "doc_id", "n_bytes", n_tokens.alias("n_tokens")
    )


def pre_tokens(text: Column, definition: str) -> Column:
    """Split a text into pre-tokens that encode the same in isolation as in context. Order is not preserved."""
    if marks_word_ends(definition):
        return split_on_whitespace(text)
    special_tokens = _byte_level_special_tokens(json.loads(definition))
    if not special_tokens:
        return _pre_tokenize_byte_level(text)
    special_pattern = "|".join(
        map(re.escape, sorted(special_tokens, key=len, reverse=True))
    )
    regular_pre_tokens = flatten(
        transform(split(text, special_pattern), _pre_tokenize_byte_level)
    )
    return concat(regular_pre_tokens, regexp_extract_all(text, lit(special_pattern), 0))


def _byte_level_special_tokens(config: dict) -> list[str]:
    """The strings that a plain byte-level tokenizer takes out of a text before it cuts the rest."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    is_plain = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    is_context_sensitive = any(
        token["lstrip"] or token["rstrip"] or token["single_word"]
        for token in added_tokens
    )
    if (
        not is_plain
        or pre_tokenizer["add_prefix_space"]
        or config["normalizer"]
        or is_context_sensitive
    ):
        raise ValueError(
            "Pre-tokens are known only for plain byte-level tokenizers and those that mark word ends."
        )
    return [token["content"] for token in added_tokens]


def _pre_tokenize_byte_level(text: Column) -> Column:
    """Split a text with the byte-level pattern, or only at whitespace if it has unassigned code points.

    The tokenizer may support a newer Unicode version than Java, so finer splits of such texts are left to it.
    """
    coarse, fine = (
        regexp_extract_all(text, lit(pattern), 0)
        for pattern in (COARSE_PATTERN, BYTE_LEVEL_PATTERN)
    )
    return when(text.rlike(r"\p{Cn}"), coarse).otherwise(fine)


def _collect_common_pre_tokens(vocabulary: DataFrame, max_common: int) -> pa.Table:
    """Collect up to ``max_common`` of the most frequent short pre-tokens with their piece counts.

    The cutoff comes from a histogram of counts, since a sort with a limit sends every task's top rows to one task.
    """
    bucket_col = floor(log2("count") * LEVELS_PER_DOUBLING)
    candidates = vocabulary.filter(octet_length("pre_token") <= MAX_COMMON_BYTES)
    histogram = sorted(candidates.groupBy(bucket_col).count().collect(), reverse=True)
    running_totals = accumulate(size for _, size in histogram)
    cutoff_bucket = next(
        (
            bucket
            for (bucket, _), total in zip(histogram, running_totals)
            if total > max_common
        ),
        -1,
    )
    return (
        candidates.filter(bucket_col > cutoff_bucket)
        .drop("count")
        .toArrow()
        .combine_chunks()
    )


def _count_pieces(
    definition: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokenizer = load_tokenizer(definition)
    for batch in batches:
        piece_counts = np.fromiter(
            map(len, encodings(tokenizer, batch["pre_token"].to_pylist())), np.int64
        )
        yield batch.append_column("pieces", pa.array(piece_counts))


def _join_common(
    common: pa.Table, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in split_batch(
            batch, batch["pre_tokens"].value_lengths().to_numpy(), PRE_TOKENS_PER_SLICE
        ):
            common_token_counts, rare = _summarise_pre_tokens(
                chunk["pre_tokens"], common
            )
            passthrough = chunk.drop_columns("pre_tokens")
            yield passthrough.append_column(
                "common_tokens", common_token_counts
            ).append_column("rare", rare)


def _summarise_pre_tokens(
    documents: pa.ListArray, common: pa.Table
) -> tuple[pa.Array, pa.ListArray]:
    """Return each document's token count from common pre-tokens and the frequencies of its rare pre-tokens."""
    encoded = documents.flatten().dictionary_encode()
    n_codes = max(len(encoded.dictionary), 1)
    doc_indices = np.repeat(
        np.arange(len(documents)), documents.value_lengths().to_numpy()
    )
    pair_keys, frequencies = np.unique(
        doc_indices * n_codes + encoded.indices.to_numpy(), return_counts=True
    )
    doc_indices, codes = np.divmod(pair_keys, n_codes)

    n_pieces = (
        common["pieces"]
        .take(pc.index_in(encoded.dictionary, common["pre_token"]))
        .fill_null(-1)
        .to_numpy()[codes]
    )
    is_rare = n_pieces < 0
    token_counts = np.bincount(
        doc_indices, frequencies * np.maximum(n_pieces, 0), len(documents)
    ).astype(np.int64)
    rare = pa.StructArray.from_arrays(
        [encoded.dictionary.take(codes[is_rare]), pa.array(frequencies[is_rare])],
        ["pre_token", "frequency"],
    )
    offsets = sizes_to_offsets(
        np.bincount(doc_indices[is_rare], minlength=len(documents))
    )
    return pa.array(token_counts), pa.ListArray.from_arrays(
        offsets.astype(np.int32), rare
    )
