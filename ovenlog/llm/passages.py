"""Cutting a batch of texts into words and overlapping passages, inside a task.

Words are lower-cased runs of letters and digits; a Chinese or Japanese character is a word by itself.
A text is cut into *halves* of a fixed number of words, and every two neighbouring halves are a passage.
"""

from string import ascii_lowercase, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ovenlog.llm.batches import sizes_to_offsets, sizes_to_positions

# Term 0 fills the places of a half that hold no word, or a term for the second time.
NO_TERM = 0

_NON_ASCII_PATTERN = r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\p{L}\p{M}\p{N}\x00-\x7f]"
_IS_WORD_BYTE = bytes(
    byte > 127 or chr(byte) in ascii_lowercase + digits for byte in range(256)
)
_PREFIX_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class HashedWords(NamedTuple):
    """The 64-bit hashes of the words of some texts in a row, and where each text's start."""

    hashes: np.ndarray
    offsets: np.ndarray

    def of_text(self, text: int) -> np.ndarray:
        """The hashes of one text."""
        return self.hashes[self.offsets[text] : self.offsets[text + 1]]


class Passages(NamedTuple):
    """The terms of each half, and for each passage its first half, its text and its first word there."""

    halves: np.ndarray
    first_half: np.ndarray
    text: np.ndarray
    start: np.ndarray

    def terms(self, chosen: np.ndarray | slice) -> np.ndarray:
        """A row with the terms of both halves for each chosen passage."""
        firsts = self.first_half[chosen]
        return np.hstack(
            [self.halves.take(firsts, axis=0), self.halves.take(firsts + 1, axis=0)]
        )


def mask_duplicate_terms(terms: np.ndarray) -> np.ndarray:
    """Each row of terms with ``NO_TERM`` in place of those that it has already."""
    ordered = np.sort(terms, axis=1)
    ordered[:, 1:] *= ordered[:, 1:] != ordered[:, :-1]
    return ordered


def mix64(values: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit numbers, with the finaliser of SplitMix64."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_words(texts: pa.Array) -> HashedWords:
    """Hash all words of some texts, eight bytes at a time, without making a string of any."""
    spaced = pc.replace_substring_regex(
        pc.utf8_lower(texts.cast(pa.string())), _NON_ASCII_PATTERN, r" \1 "
    )
    ended = pc.binary_join_element_wise(spaced, "", " ")
    text_bounds = sizes_to_offsets(pc.binary_length(ended).to_numpy())
    content = bytes(ended.buffers()[2] or b"")[: text_bounds[-1]] + bytes(8)
    edges = np.flatnonzero(
        np.diff(np.frombuffer(content.translate(_IS_WORD_BYTE), bool), prepend=False)
    )
    starts, ends = edges[0::2], edges[1::2]

    eight_from = np.ndarray(len(content) - 7, "<u8", content, strides=(1,))
    hashes = np.zeros(len(starts), np.uint64)
    unfinished = np.arange(len(starts))
    places = starts
    left = ends - starts
    while len(unfinished):
        hashes[unfinished] = mix64(
            hashes[unfinished]
            + (eight_from[places] & _PREFIX_BYTE_MASKS[np.minimum(left, 8)])
        )
        longer = np.flatnonzero(left > 8)
        unfinished = unfinished[longer]
        places = places[longer] + 8
        left = left[longer] - 8
    return HashedWords(hashes, np.searchsorted(starts, text_bounds))


def split_passages(words: HashedWords, half_words: int, n_terms: int) -> Passages:
    """Cover every word with passages. Words are hashed to terms below ``n_terms``, which count once in a half."""
    n_words = np.diff(words.offsets)
    n_halves = np.where(n_words > 0, np.maximum(-(-n_words // half_words), 2), 0)
    half_bounds = sizes_to_offsets(n_halves)
    halves = np.full((half_bounds[-1], half_words), NO_TERM, np.int32)
    places = np.arange(len(words.hashes)) + np.repeat(
        half_bounds[:-1] * half_words - words.offsets[:-1], n_words
    )
    halves.ravel()[places] = 1 + words.hashes.astype(np.uint32) % np.uint32(n_terms - 1)
    text, number = sizes_to_positions(np.maximum(n_halves - 1, 0))
    return Passages(
        mask_duplicate_terms(halves),
        half_bounds[text] + number,
        text,
        number * half_words,
    )
