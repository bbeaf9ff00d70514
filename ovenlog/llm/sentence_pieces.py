"""Pre-tokens of SentencePiece models.

Such a model encodes a text as a whole, with a space put in front. If none of its pieces has a space
after another character, no piece reaches across the start of a run of spaces, and the text can be cut there.
"""

from collections.abc import Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array, concat, lit, regexp_extract_all, replace, when
from sentencepiece import SentencePieceProcessor

# How pieces spell a space. The model reads it as one in a text too.
SPACE_MARK = "▁"
# Repeated and outer spaces, a capital, a ligature, a tab and a combining accent: what normalisers change.
_PROBE_TEXT = "  A  ﬁ\té "


def read_model(path: str) -> bytes:
    """The content of a model file, to be sent along with the tasks. A model whose texts cannot be cut is refused."""
    content = Path(path).read_bytes()
    model = SentencePieceProcessor(model_proto=content)
    pieces = model.id_to_piece(list(range(model.get_piece_size())))
    keeps_text = model.normalize(_PROBE_TEXT) == f" {_PROBE_TEXT}".replace(
        " ", SPACE_MARK
    )
    spans_words = any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in pieces)
    if not keeps_text or spans_words or SPACE_MARK not in pieces:
        raise ValueError(
            f"{path} must put a space in front, normalise nothing and have no piece that spans words."
        )
    return content


def pre_tokenize(text: Column) -> Column:
    """Every run of spaces, the one put in front included, with the word after it. An empty text has none."""
    spaced = concat(lit(" "), replace(text, lit(SPACE_MARK), lit(" ")))
    return when(text != "", regexp_extract_all(spaced, lit(" +[^ ]*"), 0)).otherwise(
        array()
    )


def count_pieces(
    content: bytes, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add ``pieces`` to batches with a ``pre_token``. The model puts back its first space, which alone is one piece."""
    model = SentencePieceProcessor(model_proto=content)
    for batch in batches:
        encoded = model.encode(
            [pre_token[1:] for pre_token in batch["pre_token"].to_pylist()],
            num_threads=1,
        )
        yield batch.append_column(
            "pieces", pa.array([max(len(ids), 1) for ids in encoded], pa.int64())
        )
