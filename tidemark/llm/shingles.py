"""Sets of hashed word n-grams."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tidemark.llm.arrays import positions_within_items, run_offsets, split_words

# The remaining high bits are reserved for ordering shingles by frequency.
SHINGLE_BITS = 57

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def compute_shingle_sets(
    texts: pa.Array, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each non-null text, and per-text offsets.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    `ngram_size` words yields one shingle, and a text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    distinct_words = words.distinct.view(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64)[
        words.indices
    ]
    lengths = np.diff(words.bounds)
    positions = positions_within_items(words.bounds)
    remaining = np.repeat(lengths, lengths) - positions

    hashes = np.zeros(len(word_hashes), np.uint64)
    for shift in range(ngram_size):
        hashes ^= hashes >> np.uint64(29)
        hashes += np.roll(word_hashes, -shift) * (remaining > shift)
        hashes *= _HASH_MULTIPLIER
    starts = np.flatnonzero((remaining >= ngram_size) | (positions == 0))
    shingles = (hashes[starts] >> np.uint64(64 - SHINGLE_BITS)).view(np.int64)
    text_offsets = np.searchsorted(starts, words.bounds)
    for text_shingles in np.split(shingles, text_offsets[1:-1]):
        text_shingles.sort()
    distinct_offsets = run_offsets(shingles, text_offsets)
    return shingles[distinct_offsets[:-1]], np.searchsorted(
        distinct_offsets, text_offsets
    )
