"""Small helpers for Arrow batches inside tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def split_by_text_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose ``text`` column exceeds ``max_bytes`` by at most one text."""
    for batch in batches:
        yield from split_batch(
            batch, pc.binary_length(batch["text"]).to_numpy(), max_bytes
        )


def split_batch(
    batch: pa.RecordBatch, sizes: np.ndarray, max_size: int
) -> Iterator[pa.RecordBatch]:
    """Cut a batch between rows into parts whose ``sizes`` exceed ``max_size`` by at most one row."""
    firsts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // max_size, prepend=-1)
    )
    for first, end in pairwise([*firsts, len(sizes)]):
        yield batch.slice(first, end - first)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these sizes start, and last where the final one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_positions(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element of consecutive runs of these sizes: which run it is in, and its place there from 0."""
    runs = np.repeat(np.arange(len(sizes)), sizes)
    return runs, np.arange(len(runs)) - sizes_to_offsets(sizes)[runs]
