"""Byte-pair encoding of one word in linear time, without replaying the merges.

A token sequence is the encoding of its text if and only if every adjacent pair is *compatible*:
encoding the pair's text on its own yields the same two tokens. The encoder therefore picks the
longest matching token that is compatible with the previous one, and backtracks if there is none.
Only one valid sequence reaches each position, so it never backtracks from a position twice. See
Berglund and van der Merwe, "Formalizing BPE Tokenization" (2023), and van Antwerpen and Neubeck,
"So many tokens, so little time" (2024).
"""

from collections.abc import Callable, Hashable, Mapping, Sequence

import ahocorasick

from tidemark.llm.vocabulary import build_byte_alphabet

# Tokens are matched as strings with one character per byte. In vocabularies with an end-of-word
# marker, this offset is added to the last byte of a word.
_WORD_END = 0x100
_NO_TOKEN = -1
_PAIR_CACHE_SIZE = 200_000


class BoundedCache(dict):
    """A cache that computes missing entries and is cleared when it would exceed `capacity`."""

    def __init__(self, compute: Callable, capacity: int):
        self._compute, self._capacity = compute, capacity

    def __missing__(self, key: Hashable):
        if len(self) >= self._capacity:
            self.clear()
        value = self[key] = self._compute(key)
        return value


class BacktrackingEncoder:
    """Encodes words using a byte-level vocabulary and its merges, given in priority order.

    Internally, tokens are identified by rank: byte tokens first, then merged tokens in merge order.
    """

    def __init__(
        self,
        ids: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        word_end: str = "",
    ):
        self._marks_word_ends = bool(word_end)
        alphabet = build_byte_alphabet()
        if word_end:
            alphabet += [symbol + word_end for symbol in alphabet]
        ranks = {symbol: rank for rank, symbol in enumerate(alphabet)}
        patterns = [chr(rank) for rank in range(len(alphabet))]
        self._halves: list[tuple[int, int] | None] = [None] * len(alphabet)
        self._merged: dict[tuple[int, int], int] = {}
        for left, right in merges:
            pair = ranks.get(left), ranks.get(right)
            # A merge is unreachable if its two tokens are incompatible.
            if None not in pair and self._stay_apart(pair):
                ranks[left + right] = self._merged[pair] = len(patterns)
                patterns.append(patterns[pair[0]] + patterns[pair[1]])
                self._halves.append(pair)

        self._ids = [ids[symbol] for symbol in ranks]
        self._sizes = [len(pattern) for pattern in patterns]
        self._compatible = BoundedCache(self._stay_apart, _PAIR_CACHE_SIZE)
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for rank, pattern in enumerate(patterns):
            self._automaton.add_word(pattern, rank)
        self._automaton.make_automaton()
        self._shorter = [self._longest_prefix(pattern) for pattern in patterns]

    def encode(self, word: bytes) -> list[int]:
        """Return the token IDs that applying the merges to a non-empty word would produce."""
        text = word.decode("latin-1")
        if self._marks_word_ends:
            text = text[:-1] + chr(_WORD_END + word[-1])
        sizes = self._sizes
        next_prefix = self._shorter
        compatible = self._compatible
        longest_match = [_NO_TOKEN] * (len(word) + 1)
        # Matches are ordered by end index, so the last match for a start index is the longest.
        for end_index, token in self._automaton.iter(text):
            longest_match[end_index + 1 - sizes[token]] = token

        tokens, dead_ends, position, token = [], set(), 0, longest_match[0]
        while position < len(word):
            if token == _NO_TOKEN:
                dead_ends.add(position)
                position -= sizes[tokens[-1]]
                token = next_prefix[tokens.pop()]
            elif position + sizes[token] in dead_ends:
                token = next_prefix[token]
            elif not tokens or compatible[tokens[-1], token]:
                tokens.append(token)
                position += sizes[token]
                token = longest_match[position]
            else:
                token = next_prefix[token]
        return [self._ids[token] for token in tokens]

    def _stay_apart(self, pair: tuple[int, int]) -> bool:
        """Return whether two adjacent tokens are compatible.

        Undoes the merges at their boundary, latest first, and checks that no merge across the
        boundary would take priority.
        """
        left, right = pair
        rank_limit = len(self._halves)
        while self._merged.get((left, right), rank_limit) >= rank_limit:
            if self._halves[max(left, right)] is None:
                return True
            if left > right:
                rank_limit, left = left, self._halves[left][1]
            else:
                # On equal ranks the leftmost merge applies first: here, the one across the boundary.
                rank_limit = right + 1
                right = self._halves[right][0]
        return False

    def _longest_prefix(self, pattern: str) -> int:
        prefixes = (pattern[:size] for size in range(len(pattern) - 1, 0, -1))
        return next(
            (self._automaton.get(p) for p in prefixes if p in self._automaton),
            _NO_TOKEN,
        )
