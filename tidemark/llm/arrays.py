"""Ragged arrays inside tasks: flat values, and `bounds` such that item i is `bounds[i:i + 2]`."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class WordBatch(NamedTuple):
    """The words of a batch of texts, so that work is done once per distinct word."""

    distinct: pa.Array
    # For every word of every text, its place in `distinct`.
    indices: np.ndarray
    # Where each text begins and ends in `indices`.
    bounds: np.ndarray


def split_words(texts: pa.Array) -> WordBatch:
    """Split non-null texts at ASCII white space."""
    lists = pc.ascii_split_whitespace(texts)
    encoded = lists.flatten().dictionary_encode()
    bounds = lengths_to_offsets(lists.value_lengths().to_numpy())
    words = WordBatch(encoded.dictionary, encoded.indices.to_numpy(), bounds)
    return filter_words(
        words, (pc.binary_length(words.distinct).to_numpy() > 0)[words.indices]
    )


def filter_words(words: WordBatch, keep: np.ndarray) -> WordBatch:
    """The occurrences that `keep` marks."""
    dropped_before = np.searchsorted(np.flatnonzero(~keep), words.bounds)
    return WordBatch(words.distinct, words.indices[keep], words.bounds - dropped_before)


def join_words(words: WordBatch) -> pa.Array:
    """The texts that consist of `words`, with single spaces."""
    return pc.binary_join(
        list_array(words.distinct.take(words.indices), words.bounds), " "
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The bounds of consecutive items of the given lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """For each value, the number of its item."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def positions_within_items(bounds: np.ndarray) -> np.ndarray:
    """For each value, how many values of its item come before it."""
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds))


def run_offsets(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The bounds of the runs of equal values. No run reaches from one item into the next."""
    is_edge = np.ones(len(values) + 1, bool)
    is_edge[1:-1] = values[1:] != values[:-1]
    is_edge[bounds] = True
    return np.flatnonzero(is_edge)


def list_array(values: pa.Array | np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One list per item."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value per item, which shares the memory of `values`."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def flat_values(items: pa.Array, dtype: str = "u1") -> tuple[np.ndarray, np.ndarray]:
    """The bytes of string or binary items as numbers of `dtype`, and their bounds."""
    items = items.cast(pa.binary())
    _, offsets, data = items.buffers()
    if not len(items) or data is None:
        return np.empty(0, dtype), np.zeros(len(items) + 1, np.int64)
    bounds = np.frombuffer(offsets, np.int32, len(items) + 1, 4 * items.offset).astype(
        np.int64
    )
    values = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, (bounds - bounds[0]) // values.itemsize


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of non-null texts, and their bounds."""
    whole = str(flat_values(texts)[0].data, "utf-8")
    bounds = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
    return np.frombuffer(whole.encode("utf-32-le"), "<u4"), bounds


def slice_by_bytes(items: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Cut string or binary items into stretches of at most `max_bytes` plus one item."""
    starts = flat_values(items)[1][:-1]
    edges = run_offsets(starts // max_bytes, np.array([0, len(items)]))
    return (slice(start, end) for start, end in pairwise(edges.tolist()))
