"""Deobfuscate words (`1d10t`, `s t u p i d`, `id iot`, `looooser`) with a noisy channel model.

Each character in a segment can be kept, replaced by a similar-looking letter, treated as a word
boundary or deleted. The Viterbi algorithm finds the lowest-cost path through this lattice under the
channel model and a character language model trained on the corpus. All costs are in nats. The
distinct segments in a batch are decoded together, one position at a time.
"""

import unicodedata
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tidemark.llm.arrays import (
    WordBatch,
    binary_array,
    lengths_to_offsets,
    code_points,
    join_words,
    filter_words,
    list_array,
    positions_within_items,
    run_offsets,
    slice_by_bytes,
    split_words,
)
from tidemark.llm.corpus import sum_counters, sanitize_text

# Maps digits, symbols, and Cyrillic and Greek homoglyphs to the letters they may represent.
HOMOGLYPHS = {
    **{
        "0": "o",
        "1": "il",
        "2": "z",
        "3": "e",
        "4": "a",
        "5": "s",
        "6": "gb",
        "7": "t",
    },
    **{
        "8": "b",
        "9": "g",
        "@": "a",
        "$": "s",
        "!": "il",
        "|": "li",
        "+": "t",
        "(": "c",
    },
    **{"€": "e", "*": "aeiou"},
    **{
        "а": "a",
        "е": "e",
        "о": "o",
        "р": "p",
        "с": "c",
        "у": "y",
        "х": "x",
        "ѕ": "s",
        "і": "i",
    },
    **{"α": "a", "ι": "i", "ο": "o"},
}

_SUBSTITUTION_COST = 3.0
# Unlike punctuation, these are rarely attached to a word in normal text and are not filler.
_LETTER_LIKE_SYMBOLS = "0123456789@$€"
_NOISE_SYMBOL_COST = 6.0
# Must exceed the cost of emitting a letter, or legitimate double letters would be collapsed.
_DOUBLED_COST = 6.0
_STRETCHED_COST = 1.0
_JOINED_COST = 4.0
# Relative to a word boundary: a separator between two single letters is more likely filler.
_SPACED_OUT_COST = -3.0
# Lower-cost spaces between longer words, as in `may be`, count as intentional and skip the lattice.
_AMBIGUOUS_GAP_COST = 10.0
# Leading and trailing punctuation that is never part of an obfuscation.
_TRIM_CHARS = ".,;:?\"')[]{}"
# Chunk length in characters for longer segments. Affects performance only, never the result.
_LATTICE_LENGTH = 128
# Batch size in characters. Each character uses up to 200 bytes while its paths are in memory.
_DECODED_AT_ONCE = 1 << 18

# The model has 32 symbols: a word boundary, a to z, and five buckets for all other letters.
_SYMBOL_BITS = 5
_NGRAM_ORDER = 4
_STATE_BITS = _SYMBOL_BITS * (_NGRAM_ORDER - 1)
_GAP, _NOTHING = ord(" "), 0


def fit_character_model(documents: DataFrame) -> np.ndarray:
    """Fit a within-word character 4-gram model and return its conditional cost table (4 MB).

    Uses Witten-Bell interpolation. An empty corpus yields uniform symbol costs.
    """

    def count_ngrams(batch: pa.RecordBatch, counters: np.ndarray) -> None:
        words = split_words(batch["text"])
        ngrams, offsets = _char_ngrams(words.distinct)
        word_counts = np.bincount(words.indices, minlength=len(words.distinct))
        counters += np.bincount(
            ngrams, np.repeat(word_counts, np.diff(offsets)), len(counters)
        )

    texts = documents.select(sanitize_text().alias("text"))
    counts = sum_counters(texts, 1 << (_SYMBOL_BITS * _NGRAM_ORDER), count_ngrams)
    # Consecutive word boundaries are not counted and have zero cost.
    counts[0] = 0
    counts = counts.reshape([1 << _SYMBOL_BITS] * _NGRAM_ORDER)
    probabilities = 1 / (1 << _SYMBOL_BITS)
    for order in range(1, _NGRAM_ORDER + 1):
        ngram_counts = counts.sum(axis=tuple(range(_NGRAM_ORDER - order)))
        num_types = np.maximum(
            np.count_nonzero(ngram_counts, axis=-1, keepdims=True), 1
        )
        probabilities = (ngram_counts + num_types * probabilities) / (
            ngram_counts.sum(axis=-1, keepdims=True) + num_types
        )
    costs = -np.log(probabilities).astype(np.float32).ravel()
    costs[0] = 0
    return costs


def deobfuscate_texts(texts: pa.Array, character_costs: np.ndarray) -> pa.Array:
    """Decode each non-null text to its most likely words, lowercased and joined by single spaces."""
    segments = _split_segments(texts, character_costs)
    codes, offsets = code_points(segments.distinct)
    decoded = np.insert(
        _decode(codes, offsets, character_costs), offsets[1:], ord("\n")
    )
    lines = decoded[decoded != _NOTHING].tobytes().decode("utf-32-le").split("\n")
    restored = join_words(split_words(pa.array(lines[:-1], pa.string())))
    has_words = pc.binary_length(restored).to_numpy() > 0
    return join_words(
        filter_words(segments._replace(distinct=restored), has_words[segments.indices])
    )


def _char_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams ending at each character and trailing word boundary, plus word offsets."""
    codes, offsets = code_points(pc.utf8_lower(words))
    alphabet, indices = _build_alphabet(codes)
    symbols = np.array([_symbol_id(character) for character in alphabet], np.int32)[
        indices
    ]
    symbols = np.insert(symbols, offsets[1:], 0)
    ngrams = symbols.copy()
    in_word = np.ones(len(symbols), bool)
    for lag in range(1, _NGRAM_ORDER):
        prev_symbols = np.roll(symbols, lag)
        in_word &= prev_symbols > 0
        ngrams += (prev_symbols * in_word) << (_SYMBOL_BITS * lag)
    return ngrams, offsets + np.arange(len(offsets))


def _gap_costs(words: WordBatch, character_costs: np.ndarray) -> np.ndarray:
    """Return the extra cost of keeping each word separate versus joining it to the previous word."""
    ngrams, offsets = _char_ngrams(words.distinct)
    word_ends = offsets[1:] - 1

    def compute_prefix_cost(
        state: np.ndarray | int, word_indices: np.ndarray | slice
    ) -> np.ndarray:
        cost = 0
        for pos in range(_NGRAM_ORDER - 1):
            symbol = (
                ngrams[np.minimum(offsets[:-1] + pos, word_ends)] % (1 << _SYMBOL_BITS)
            )[word_indices]
            ngram = state << _SYMBOL_BITS | symbol
            cost = cost + character_costs[ngram]
            state = ngram % (1 << _STATE_BITS) * (symbol > 0)
        return cost

    prev_end_ngrams = np.roll(ngrams[word_ends][words.indices], 1)
    split_costs = (
        character_costs[prev_end_ngrams]
        + compute_prefix_cost(0, slice(None))[words.indices]
    )
    return split_costs - compute_prefix_cost(
        prev_end_ngrams >> _SYMBOL_BITS, words.indices
    )


def _split_segments(texts: pa.Array, character_costs: np.ndarray) -> WordBatch:
    """Split texts into words, merging possible fragments of one word into a space-joined segment.

    Fragments are runs of single characters, or alphabetic words separated by an unlikely boundary.
    """
    words = split_words(texts)
    normalized = pc.utf8_lower(
        pc.utf8_trim(words.distinct, _TRIM_CHARS)
    ).dictionary_encode()
    distinct, indices = (
        normalized.dictionary,
        normalized.indices.to_numpy()[words.indices],
    )
    is_single_char, is_alpha = (
        pc.match_substring_regex(distinct, pattern).to_numpy(zero_copy_only=False)[
            indices
        ]
        for pattern in ("^.!*$", r"^\pL+!*$")
    )
    is_ambiguous = _gap_costs(words, character_costs) > _AMBIGUOUS_GAP_COST
    is_split = is_ambiguous & is_alpha & np.roll(is_alpha, 1)
    is_continuation = is_split | (is_single_char & np.roll(is_single_char, 1))
    segment_offsets = run_offsets(np.cumsum(~is_continuation), words.bounds)
    lengths = np.diff(segment_offsets)
    is_run = lengths > 1
    in_run = np.repeat(is_run, lengths)
    runs = list_array(
        distinct.take(indices[in_run]), lengths_to_offsets(lengths[is_run])
    )
    run_starts = segment_offsets[:-1][is_run]
    indices[run_starts], in_run[run_starts] = (
        len(distinct) + np.arange(len(runs)),
        False,
    )
    distinct = pa.concat_arrays([distinct, pc.binary_join(runs, " ")])
    return filter_words(WordBatch(distinct, indices, words.bounds), ~in_run)


def _decode(
    codes: np.ndarray, offsets: np.ndarray, character_costs: np.ndarray
) -> np.ndarray:
    """Return each character's decoded code point on the lowest-cost path through its segment."""
    decoded = np.empty_like(codes)
    offsets = offsets[np.append(True, np.diff(offsets) > 0)]
    for batch in slice_by_bytes(
        binary_array(codes, offsets), _DECODED_AT_ONCE * codes.itemsize
    ):
        start = offsets[batch.start]
        end = offsets[batch.stop]
        batch_offsets = offsets[batch.start : batch.stop + 1] - start
        decoded[start:end] = _viterbi(codes[start:end], batch_offsets, character_costs)
    return decoded


def _viterbi(
    codes: np.ndarray, offsets: np.ndarray, character_costs: np.ndarray
) -> np.ndarray:
    alphabet, indices = _build_alphabet(codes)
    output_codes, symbols, costs = _build_channel_arcs(alphabet)
    is_letter_like = (symbols[:, 1] > 0) | (costs[:, 1] > 0)
    deletion_costs = _deletion_costs(codes, offsets, is_letter_like[indices])
    has_alternatives = np.isfinite(deletion_costs) | np.isfinite(costs[indices, 2])
    # Segments with no letters, such as numbers, are not treated as obfuscated words.
    is_candidate = np.logical_or.reduceat(
        [has_alternatives, symbols[indices, 1] > 0], offsets[:-1], 1
    ).all(0)

    def run_forward_pass(pos: np.ndarray, state: np.ndarray, cost: np.ndarray) -> tuple:
        """Extend paths through their chunks; return the steps and the paths entering the next chunk."""
        # One entry per path: next position, segment end, n-gram state and cumulative cost.
        end = offsets[np.searchsorted(offsets, pos, "right")]
        active, steps = np.arange(len(pos)), []
        while len(pos) and len(steps) < _LATTICE_LENGTH:
            arc_costs = costs[indices[pos]]
            arc_costs[:, 0] = deletion_costs[pos]
            path, arc = np.nonzero(np.isfinite(arc_costs))
            pos, end, state = pos[path], end[path], state[path]
            symbol = symbols[indices[pos], arc]
            ngram = state << _SYMBOL_BITS | symbol
            cost = (
                cost[path] + arc_costs[path, arc] + character_costs[ngram] * (arc > 0)
            )
            state = np.where(arc > 0, ngram % (1 << _STATE_BITS) * (symbol > 0), state)
            is_last = pos + 1 == end
            cost += character_costs[state << _SYMBOL_BITS] * is_last
            best = _argmin_by_key(pos << _STATE_BITS | state * ~is_last, cost)
            steps.append(
                (
                    pos[best],
                    arc[best],
                    active[path[best]],
                    np.flatnonzero(is_last[best]),
                )
            )
            active = np.flatnonzero(~is_last[best])
            pos, end, state, cost = (
                values[best[active]] for values in (pos + 1, end, state, cost)
            )
        return steps, active, pos, state, cost

    segment_pos = positions_within_items(offsets)
    starts = np.flatnonzero(
        (segment_pos % _LATTICE_LENGTH == 0) & np.repeat(is_candidate, np.diff(offsets))
    )
    incoming = _compute_incoming_paths(
        starts, segment_pos[starts] > 0, run_forward_pass, character_costs
    )

    # Backtrack from the end, since a chunk's entry state selects the path in the previous chunk.
    best_arcs = np.ones(len(codes), np.int8)
    entry_states = np.zeros(len(codes), np.int32)
    batch_offsets = run_offsets(incoming[0] // _DECODED_AT_ONCE, np.array([0]))
    for batch_start, batch_end in reversed(list(pairwise(batch_offsets))):
        pos, initial_state, cost = (
            values[batch_start:batch_end] for values in incoming
        )
        steps, *outgoing, _ = run_forward_pass(pos, initial_state, cost)
        for step_index, (pos, _, backpointers, finished) in enumerate(steps):
            initial_state = initial_state[backpointers]
            entry_states[pos[finished] - step_index] = initial_state[finished]
        continuing_paths = []
        for path, boundary, state in zip(
            *(values[::-1].tolist() for values in outgoing)
        ):
            if entry_states[boundary] == state:
                entry_states[boundary - _LATTICE_LENGTH] = initial_state[path]
                continuing_paths.append(path)
        best_paths = np.array(continuing_paths, np.int64)
        for pos, arc, backpointers, finished in reversed(steps):
            best_paths = np.concatenate([best_paths, finished])
            best_arcs[pos[best_paths]] = arc[best_paths]
            best_paths = backpointers[best_paths]
    return output_codes[indices, best_arcs]


def _compute_incoming_paths(
    starts: np.ndarray,
    is_continuation: np.ndarray,
    run_forward_pass: Callable,
    character_costs: np.ndarray,
) -> list[np.ndarray]:
    """Return the position, state and cost of the paths reaching each chunk from its segment start.

    Uses fixed-point iteration. Every chunk first runs as if it began a segment, then passes its
    paths to the next chunk, which reruns if its incoming paths changed. The result is exact, and
    convergence is fast because states have limited history.
    """
    initial_paths = [(0, 0.0)]
    incoming = dict.fromkeys(starts[is_continuation].tolist(), initial_paths)
    # A state only affects the next few symbols, so paths outside this beam can never be optimal.
    beam_threshold = (_NGRAM_ORDER - 1) * float(character_costs.max())

    def get_incoming_paths(chunks: list[int]) -> list[np.ndarray]:
        paths = [
            (start, *path)
            for start in chunks
            for path in incoming.get(start, initial_paths)
        ]
        table = np.array(paths, "i8, i8, f8")
        return [table[name] for name in table.dtype.names]

    pending = [boundary - _LATTICE_LENGTH for boundary in incoming]
    batch_size = _DECODED_AT_ONCE // _LATTICE_LENGTH
    for batch_start in range(0, len(pending), batch_size):
        chunks = pending[batch_start : batch_start + batch_size]
        batch_chunks = set(chunks)
        while chunks:
            *_, pos, state, cost = run_forward_pass(*get_incoming_paths(chunks))
            chunks = []
            for start, end in pairwise(run_offsets(pos, np.array([0]))):
                boundary, relative_costs = (
                    int(pos[start]),
                    cost[start:end] - cost[start:end].min(),
                )
                candidates = zip(state[start:end].tolist(), relative_costs.tolist())
                paths = [path for path in candidates if path[1] <= beam_threshold]
                if paths != incoming[boundary] and boundary in batch_chunks:
                    chunks.append(boundary)
                incoming[boundary] = paths

    segment_starts = starts[~is_continuation]
    start_paths = (
        segment_starts,
        np.zeros_like(segment_starts),
        np.zeros(len(segment_starts)),
    )
    columns = [
        np.concatenate(pair)
        for pair in zip(start_paths, get_incoming_paths(list(incoming)))
    ]
    order = np.argsort(columns[0], kind="stable")
    return [column[order] for column in columns]


def _argmin_by_key(keys: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Return the index of the first minimum-cost entry for each distinct key."""
    order = np.argsort(keys, kind="stable")
    group_offsets = run_offsets(keys[order], np.array([0]))
    costs = costs[order]
    min_costs = np.repeat(
        np.minimum.reduceat(costs, group_offsets[:-1]), np.diff(group_offsets)
    )
    min_indices = np.flatnonzero(costs == min_costs)
    return order[min_indices[np.searchsorted(min_indices, group_offsets[:-1])]]


def _build_channel_arcs(
    alphabet: list[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build the output code point, symbol and channel cost tables, indexed by character and arc.

    Arc 0 deletes the character, arc 1 reads it literally and the rest are homoglyph substitutions.
    """
    shape = len(alphabet), 2 + max(map(len, HOMOGLYPHS.values()))
    output_codes = np.full(shape, _NOTHING)
    symbols = np.zeros(shape, np.int64)
    costs = np.full(shape, np.inf, np.float32)
    for row, character in enumerate(alphabet):
        literal = character if _symbol_id(character) else chr(_GAP)
        for arc, output_char in enumerate(literal + HOMOGLYPHS.get(character, ""), 1):
            output_codes[row, arc], symbols[row, arc] = ord(output_char), _symbol_id(
                output_char
            )
            costs[row, arc] = _SUBSTITUTION_COST
        costs[row, 1] = _NOISE_SYMBOL_COST * (character in _LETTER_LIKE_SYMBOLS)
    return output_codes, symbols, costs


def _deletion_costs(
    codes: np.ndarray, offsets: np.ndarray, is_letter: np.ndarray
) -> np.ndarray:
    """Return the cost of deleting each character, either as a repeat or as filler inside a word."""
    type_run_offsets = run_offsets(is_letter, offsets)
    run_lengths = np.diff(type_run_offsets)
    is_boundary = np.zeros(len(codes) + 1, bool)
    is_boundary[offsets] = True
    is_spaced_out = (
        (np.roll(run_lengths, 1) == 1)
        & (run_lengths == 1)
        & (np.roll(run_lengths, -1) == 1)
    )
    filler_costs = np.repeat(
        np.where(is_spaced_out, _SPACED_OUT_COST, _JOINED_COST), run_lengths
    )
    is_filler = ~is_letter & ~is_boundary[:-1] & ~is_boundary[1:]

    repeat_offsets = run_offsets(codes, offsets)
    run_lengths = np.diff(repeat_offsets)
    repeat_costs = np.repeat(
        np.where(run_lengths > 2, _STRETCHED_COST, _DOUBLED_COST), run_lengths
    )
    repeat_costs[repeat_offsets[:-1]] = np.inf
    return np.minimum(np.where(is_filler, filler_costs, np.inf), repeat_costs)


def _build_alphabet(codes: np.ndarray) -> tuple[list[str], np.ndarray]:
    """Dictionary-encode code points, returning the distinct characters and indices into them."""
    is_used = np.bincount(codes) > 0
    return [chr(code) for code in np.flatnonzero(is_used)], (np.cumsum(is_used) - 1)[
        codes
    ]


def _symbol_id(character: str) -> int:
    if "a" <= character <= "z":
        return ord(character) - ord("a") + 1
    return 27 + ord(character) % 5 if unicodedata.category(character)[0] in "LM" else 0
