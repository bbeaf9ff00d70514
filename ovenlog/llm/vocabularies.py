"""Tokenizer files of the ``tokenizers`` library, and their use inside tasks."""

import json
import os
from collections.abc import Iterator, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Encoding, Tokenizer

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
TEXTS_PER_CALL = 64
WORDS_PER_TEXT = 200


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Where a tokenizer file lies: in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise RuntimeError(
            f"Set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}."
        )
    return os.path.join(folder, name)


def read_definition(path: str) -> str:
    """The content of a tokenizer file. It is sent along with the tasks, so executors need no copy."""
    return Path(path).read_text(encoding="utf-8")


def load_tokenizer(definition: str) -> Tokenizer:
    """For use in a task: a tokenizer that keeps to one core and neither truncates nor pads."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def marks_word_ends(definition: str) -> bool:
    """True if the vocabulary marks where words end in place of keeping the white space between them."""
    return bool(json.loads(definition)["model"].get("end_of_word_suffix"))


def encodings(tokenizer: Tokenizer, texts: Sequence[str]) -> Iterator[Encoding]:
    """Encode without adding special tokens, a few texts at a time: an encoding is far larger than its ids."""
    for first in range(0, len(texts), TEXTS_PER_CALL):
        yield from tokenizer.encode_batch_fast(
            texts[first : first + TEXTS_PER_CALL], add_special_tokens=False
        )


class BatchEncoder:
    """Gives the ids of whole texts. If white space has no ids, it encodes each distinct word of a batch once."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = load_tokenizer(definition)
        self._by_word = marks_word_ends(definition)
        if self._by_word:
            # No word holds a line feed, so as a token it shows where each of many joined words ends.
            self._tokenizer.add_special_tokens([AddedToken("\n", normalized=False)])

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For a few texts at a time: their ids in a row, and the offsets where each starts and the last ends."""
        firsts = range(0, len(texts), TEXTS_PER_CALL)
        if not self._by_word:
            for first in firsts:
                some = encodings(
                    self._tokenizer, texts.slice(first, TEXTS_PER_CALL).to_pylist()
                )
                ids = pa.array(
                    [encoding.ids for encoding in some], pa.large_list(pa.uint32())
                )
                yield ids.values.to_numpy(), ids.offsets.to_numpy()
            return
        words = pc.ascii_split_whitespace(texts)
        bounds = words.offsets.to_numpy()
        words = words.flatten().dictionary_encode()
        ids_of_words = self._ids_of_words(words.dictionary)
        for first in firsts:
            starts = bounds[first : first + TEXTS_PER_CALL + 1]
            ids = ids_of_words.take(words.indices[starts[0] : starts[-1]])
            yield ids.values.to_numpy(), ids.offsets.to_numpy()[starts - starts[0]]

    def _ids_of_words(self, words: pa.Array) -> pa.LargeListArray:
        firsts = range(0, len(words), WORDS_PER_TEXT)
        joined = [
            "\n".join(words.slice(first, WORDS_PER_TEXT).to_pylist()) + "\n"
            for first in firsts
        ]
        encoded = (encoding.ids for encoding in encodings(self._tokenizer, joined))
        ids = np.fromiter(chain.from_iterable(encoded), np.uint32)
        ends = np.flatnonzero(ids == self._tokenizer.token_to_id("\n"))
        return pa.LargeListArray.from_arrays(
            np.append(0, ends - np.arange(len(ends))), np.delete(ids, ends)
        )
