"""Language identification that labels the spans of mixed-language text.

A word is a run of letters in one script, including combining marks. The script narrows the
candidate languages, character n-grams score the candidates, and Viterbi decoding labels all words
of a text jointly, with a penalty for each language switch. The best known language may still be a
poor fit, so it is also compared against a character unigram background model.
"""

import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.errors import ConfigurationError
from tidemark.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    code_points,
    flat_values,
    list_array,
    parent_indices,
    positions_within_items,
    run_offsets,
)
from tidemark.llm.corpus import (
    BATCH_BYTES,
    annotate,
    is_held_out,
    cache_per_worker,
    read_table,
    sum_counters,
    sanitize_text,
)

UNDETERMINED = "und"
# A model takes about 0.5 MB per language, so this limits the broadcast size.
MAX_LANGUAGES = 256

# Unicode ranges per script. Letters outside these ranges share a single fallback script.
SCRIPT_RANGES = {
    "Latin": [(0x41, 0x2FF), (0x1E00, 0x1EFF), (0xFB00, 0xFB06), (0xFF21, 0xFF5A)],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [(0x600, 0x6FF), (0x750, 0x77F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x900, 0x97F)],
    "Bengali": [(0x980, 0x9FF)],
    "Tamil": [(0xB80, 0xBFF)],
    "Telugu": [(0xC00, 0xC7F)],
    "Thai": [(0xE00, 0xE7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

_OTHER_SCRIPT = len(SCRIPT_RANGES) + 1
_COMBINING_MARK = _OTHER_SCRIPT + 1
_NGRAM_ORDERS = 4
_BUCKET_BITS = 17
_BUCKETS = 1 << _BUCKET_BITS
_COUNTERS_PER_LANGUAGE = _BUCKETS + _OTHER_SCRIPT + 1
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# A language is a candidate for a script if at least this fraction of its words use that script.
_MIN_SCRIPT_SHARE = 0.01
# Weight of the cross-language mean when smoothing each language's n-gram probabilities.
_SMOOTHING = 0.01
# Cap, in nats, on how much a single name or loanword can count against a candidate.
_MAX_WORD_EVIDENCE = 10.0
_NON_CANDIDATE_SCORE = -1e4
# Weights of the unigram, bigram and trigram probabilities.
_INTERPOLATION_WEIGHTS = (0.1, 0.3, 0.6)
# Prior log-odds of a known language, in nats. Keeps one outlier word from deciding the result.
_KNOWN_LANGUAGE_ODDS = 5.0
# Long texts are chunked to decode in fewer steps. These affect performance only, not the result.
_STRETCH_WORDS = 256
_MAX_CHUNKS = 64


class LanguageModel(NamedTuple):
    """Parameters from `fit_language_model`. Each array's last axis is aligned with `languages`."""

    # Sorted by descending word count.
    languages: list[str]
    ngram_log_probabilities: np.ndarray
    writes_script: np.ndarray


def fit_language_model(documents: DataFrame) -> LanguageModel:
    """Fit a model from script and hashed character n-gram counts of texts labelled with `lang`.

    Rows with a null `lang` or no letters are ignored. Duplicate rows are counted each time.
    """
    labelled_df = documents.select(
        F.col("lang").cast("string"), sanitize_text().alias("text")
    ).dropna()
    languages_df = (
        labelled_df.select("lang").distinct().orderBy("lang").limit(MAX_LANGUAGES + 1)
    )
    languages = [row.lang for row in languages_df.collect()]
    if len(languages) > MAX_LANGUAGES:
        raise ConfigurationError(
            f"`lang` has more than {MAX_LANGUAGES} distinct values."
        )

    def update_counters(batch: pa.RecordBatch, counters: np.ndarray) -> None:
        words = _WordBatch(batch["text"])
        labels = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
        word_labels = np.repeat(labels, np.diff(words.bounds))
        buckets_by_order = list(words.ngram_buckets())
        for label in np.unique(labels):
            lang_counters = counters.reshape(len(languages), -1)[label]
            word_counts = np.bincount(
                words.indices[word_labels == label], minlength=len(words.scripts)
            )
            weights = np.repeat(word_counts.astype(float), np.diff(words.ngram_bounds))
            lang_counters[:_BUCKETS] += sum(
                np.bincount(buckets, weights, _BUCKETS) for buckets in buckets_by_order
            )
            lang_counters[_BUCKETS:] += np.bincount(
                words.scripts, word_counts, _OTHER_SCRIPT + 1
            )

    counters = sum_counters(
        labelled_df, len(languages) * _COUNTERS_PER_LANGUAGE, update_counters
    )
    return _estimate_model(
        languages, counters.reshape(len(languages), _COUNTERS_PER_LANGUAGE)
    )


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    switch_penalty: float = 15.0,
    prefix: str = "",
) -> DataFrame:
    """Add `lang_pred`, `score` and `spans` (`start`, `end`, `lang`; in code points) to each row.

    `lang_pred` is the language covering the most letters. `score` is the fraction of letters in
    that language, weighted by span confidence and goodness of fit, so gibberish and unknown
    languages score near 0. Ties resolve to the more common language. Text in a script that no
    language uses gets the most common language with score 0. Null text, text without letters and
    all texts under an empty model get `und`, with score 0 and no spans.

    Texts are not truncated and no rows are dropped. Output column names start with `prefix` and
    overwrite existing columns of the same name.
    """
    get_model = cache_per_worker(documents.sparkSession, LanguageModel, *model)
    return annotate(
        documents,
        [sanitize_text()],
        lambda texts: _identify_batch(texts, get_model(), switch_penalty),
        f"{prefix}lang_pred string, {prefix}score double,"
        f" {prefix}spans array<struct<start: bigint, end: bigint, lang: string>>",
        # Task memory scales with words times languages, so larger models need smaller batches.
        batch_bytes=BATCH_BYTES * 8 // max(8, len(model.languages)),
    )


def viterbi_decode(
    scores: np.ndarray, indices: np.ndarray, offsets: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Return the labels maximising each text's total `scores[indices, label]` minus penalties.

    A word takes the next word's label if that label scores within `switch_penalty` of its best
    one, and its best label otherwise. Only words with a close runner-up need backtracking.
    """
    path_scores = _compute_path_scores(scores, indices, offsets, switch_penalty)
    labels = path_scores.argmax(axis=1).astype(np.uint8)
    within_penalty = path_scores >= -switch_penalty
    is_ambiguous = within_penalty.sum(axis=1) > 1
    is_ambiguous[offsets[offsets > 0] - 1] = False
    positions = np.flatnonzero(is_ambiguous[:-1] & ~is_ambiguous[1:])
    while len(positions):
        next_labels = labels[positions + 1]
        labels[positions] = np.where(
            within_penalty[positions, next_labels], next_labels, labels[positions]
        )
        positions = positions[is_ambiguous[positions - 1]] - 1
    return labels


def predict_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained without the `held_out` third."""
    documents = read_table(spark, folder, "documents")
    predictions_df = identify_languages(
        documents, fit_language_model(documents.filter(~is_held_out()))
    )
    n_spans = F.size("spans").alias("n_spans")
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", n_spans
    )


def _compute_path_scores(
    scores: np.ndarray, indices: np.ndarray, offsets: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Compute the best path score ending at each word and label, relative to the word's maximum.

    Texts are split into chunks that are processed in lockstep, each as if it started a text. Each
    pass then continues into the next chunk and overwrites its scores until they converge. The
    result is exact, and convergence is fast because the penalty bounds the effect of earlier words.
    """
    lengths = np.diff(offsets)
    n_chunks = np.minimum(-(-lengths // _STRETCH_WORDS), _MAX_CHUNKS)
    text_idx = parent_indices(lengths_to_offsets(n_chunks))
    chunk_idx = positions_within_items(lengths_to_offsets(n_chunks))
    positions = offsets[text_idx] + lengths[text_idx] * chunk_idx // n_chunks[text_idx]
    ends = offsets[text_idx + 1]
    path_scores = np.full((len(indices), scores.shape[1]), np.nan, scores.dtype)
    current = np.zeros((len(positions), scores.shape[1]), scores.dtype)
    while len(positions):
        current = np.maximum(current, -switch_penalty) + scores.take(
            indices[positions], axis=0
        )
        current -= current.max(axis=1, keepdims=True)
        is_active = (path_scores.take(positions, axis=0) != current).any(axis=1) & (
            positions + 1 < ends
        )
        path_scores[positions] = current
        positions = positions[is_active] + 1
        ends = ends[is_active]
        current = current.compress(is_active, axis=0)
    return path_scores


class _WordBatch:
    """A tokenised batch of texts, with the script and n-grams of each distinct word."""

    def __init__(self, texts: pa.Array):
        codepoints, text_offsets = code_points(texts)
        script_table = _build_script_table(codepoints)
        scripts = script_table[codepoints]
        _inherit_combining_mark_scripts(scripts, text_offsets)
        script_offsets = run_offsets(scripts, text_offsets)
        is_word = scripts[script_offsets[:-1]] > 0
        starts = script_offsets[:-1][is_word]
        self.lengths = np.diff(script_offsets)[is_word]
        self.bounds = np.searchsorted(starts, text_offsets)
        self.starts = starts - np.repeat(text_offsets[:-1], np.diff(self.bounds))

        encoded = binary_array(
            codepoints[scripts > 0], lengths_to_offsets(self.lengths)
        ).dictionary_encode()
        letters, word_offsets = flat_values(encoded.dictionary, "<u4")
        self.indices = encoded.indices.to_numpy()
        self.scripts = script_table[letters[word_offsets[:-1]]]
        self.ngram_bounds = lengths_to_offsets(np.diff(word_offsets) + 1)
        self._symbols = np.insert(_lower_case(letters), word_offsets[1:], 0)

    def ngram_buckets(self) -> Iterator[np.ndarray]:
        """Yield, per order, the hash bucket of the n-gram ending at each letter and word end."""
        positions = positions_within_items(self.ngram_bounds)
        hashes = np.ones(len(positions), np.uint64)
        for lag in range(_NGRAM_ORDERS):
            lagged_symbols = np.roll(self._symbols, lag) * (positions >= lag)
            hashes = (hashes + lagged_symbols) * _HASH_MULTIPLIER
            yield (hashes >> np.uint64(64 - _BUCKET_BITS)).view(np.int64)


def _build_script_table(codepoints: np.ndarray) -> np.ndarray:
    """Map code points to script ids. Marks map to `_COMBINING_MARK` and other non-letters to 0."""
    counts = np.bincount(codepoints)
    table = np.zeros(len(counts), np.uint8)
    observed = np.flatnonzero(counts)
    scripts = np.full(len(observed), _OTHER_SCRIPT)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), 1):
        for first, last in ranges:
            scripts[(first <= observed) & (observed <= last)] = script_id
    categories = np.array(
        [unicodedata.category(chr(codepoint))[0] for codepoint in observed], str
    )
    table[observed] = np.select(
        [categories == "L", categories == "M"], [scripts, _COMBINING_MARK]
    )
    return table


def _inherit_combining_mark_scripts(
    scripts: np.ndarray, text_offsets: np.ndarray
) -> None:
    """Assign each combining mark the script of its base character in the same text, in place."""
    marks = np.flatnonzero(scripts == _COMBINING_MARK)
    scripts[np.intersect1d(marks, text_offsets)] = 0
    marks = marks[scripts[marks] > 0]
    bases = np.where(scripts[marks - 1] == _COMBINING_MARK, 0, marks - 1)
    scripts[marks] = scripts[np.maximum.accumulate(bases)]


def _lower_case(letters: np.ndarray) -> np.ndarray:
    table = np.bincount(letters).astype(np.uint32)
    observed = np.flatnonzero(table)
    table[observed] = [ord(chr(letter).lower()[0]) for letter in observed]
    return table[letters]


def _estimate_model(languages: list[str], counters: np.ndarray) -> LanguageModel:
    word_counts = counters[:, _BUCKETS:].sum(axis=1)
    observed_labels = [
        label for label in np.argsort(-word_counts, kind="stable") if word_counts[label]
    ]
    ngram_counts = counters[observed_labels, :_BUCKETS].T
    script_counts = counters[observed_labels, _BUCKETS:].T
    probs = (ngram_counts / ngram_counts.sum(axis=0)).astype(np.float32, order="C")
    mean_probs = probs.sum(axis=1, keepdims=True) / max(len(observed_labels), 1)
    return LanguageModel(
        [languages[label] for label in observed_labels],
        np.log(probs + _SMOOTHING * (mean_probs + 1 / _BUCKETS)),
        script_counts >= _MIN_SCRIPT_SHARE * word_counts[observed_labels],
    )


def _score_words(words: _WordBatch, model: LanguageModel) -> np.ndarray:
    """Return log-likelihoods per distinct word and language, relative to the best candidate."""
    letter_scores = sum(
        model.ngram_log_probabilities.take(b, axis=0) for b in words.ngram_buckets()
    )
    # Average across n-gram orders, since they all cover the same letters.
    scores = np.add.reduceat(letter_scores, words.ngram_bounds[:-1]) / _NGRAM_ORDERS
    is_candidate = model.writes_script[words.scripts]
    scores -= scores.max(
        axis=1, keepdims=True, where=is_candidate, initial=scores.min()
    )
    scores = np.where(
        is_candidate, np.maximum(scores, -_MAX_WORD_EVIDENCE), _NON_CANDIDATE_SCORE
    )
    return scores * is_candidate.any(axis=1, keepdims=True)


def _score_words_against_background(
    words: _WordBatch, model: LanguageModel
) -> np.ndarray:
    """Return log-likelihood ratios against the background, per distinct word and language.

    Each language uses an interpolated character n-gram model. The background is a unigram model
    averaged over all languages.
    """
    floor = np.float32(_SMOOTHING / _BUCKETS)
    probs_by_order = (
        np.maximum(
            np.exp(model.ngram_log_probabilities.take(buckets, axis=0)) - floor, 0
        )
        * _NGRAM_ORDERS
        for buckets in words.ngram_buckets()
    )
    probs = next(probs_by_order)
    background_probs = probs.mean(axis=1, keepdims=True) + 1 / _BUCKETS
    interpolated_probs = _INTERPOLATION_WEIGHTS[0] * probs + floor
    word_starts = words.ngram_bounds[:-1]
    boundary_probs = probs[-1]
    for weight, higher_order_probs in zip(_INTERPOLATION_WEIGHTS[1:], probs_by_order):
        context_probs = np.roll(probs, 1, axis=0)
        context_probs[word_starts] = boundary_probs
        # Limit the effect of hash collisions: an n-gram cannot be more frequent than its parts.
        probs = np.minimum(higher_order_probs, np.minimum(probs, context_probs))
        interpolated_probs += weight * probs / (context_probs + floor)
    log_ratios = np.add.reduceat(
        np.log(interpolated_probs / background_probs), word_starts
    )
    return np.maximum(log_ratios, -_MAX_WORD_EVIDENCE)


def _compute_label_confidence(
    words: _WordBatch, labels: np.ndarray, model: LanguageModel, switch_penalty: float
) -> np.ndarray:
    """Return, per word, the probability that its segment is as labelled rather than background."""
    log_ratios = _score_words_against_background(words, model).ravel()
    indices = words.indices.astype(np.int64) * len(model.languages) + labels
    state_scores = np.column_stack([log_ratios, np.zeros_like(log_ratios)])
    segment_offsets = run_offsets(
        viterbi_decode(state_scores, indices, words.bounds, switch_penalty),
        words.bounds,
    )
    log_odds = (
        np.add.reduceat(log_ratios[indices], segment_offsets[:-1], dtype=float)
        + _KNOWN_LANGUAGE_ODDS
    )
    return np.repeat((1 + np.tanh(log_odds / 2)) / 2, np.diff(segment_offsets))


def _identify_batch(
    texts: pa.Array, model: LanguageModel, switch_penalty: float
) -> tuple:
    words = _WordBatch(texts)
    if not model.languages or not len(words.indices):
        return [UNDETERMINED] * len(texts), [0.0] * len(texts), [[]] * len(texts)
    scores = _score_words(words, model)
    labels = viterbi_decode(scores, words.indices, words.bounds, switch_penalty)

    label_offsets = run_offsets(labels, words.bounds)
    first_words = label_offsets[:-1]
    last_words = label_offsets[1:] - 1
    span_offsets = np.searchsorted(label_offsets, words.bounds)
    span_labels = labels[first_words]
    span_text_idx = parent_indices(span_offsets)
    span_scores = np.add.reduceat(
        scores.take(words.indices, axis=0), first_words
    ).astype(float)
    odds = np.exp(span_scores - span_scores.max(axis=1, keepdims=True))
    confidence = odds[np.arange(len(first_words)), span_labels] / odds.sum(axis=1)
    has_known_script = model.writes_script.any(axis=1)[words.scripts][words.indices]
    known_letter_counts = words.lengths * has_known_script
    weighted_letter_counts = known_letter_counts * _compute_label_confidence(
        words, labels, model, switch_penalty
    )

    def sum_votes(weights: np.ndarray) -> np.ndarray:
        totals = np.zeros((len(texts), len(model.languages)))
        np.add.at(
            totals,
            (span_text_idx, span_labels),
            confidence * np.add.reduceat(weights, first_words),
        )
        return totals

    predicted_labels = sum_votes(known_letter_counts).argmax(axis=1)
    predicted_votes = sum_votes(weighted_letter_counts)[
        np.arange(len(texts)), predicted_labels
    ]
    total_letters = np.bincount(
        span_text_idx, np.add.reduceat(words.lengths, first_words), len(texts)
    )
    languages = pa.array([*model.languages, UNDETERMINED])
    spans = pa.StructArray.from_arrays(
        [
            words.starts[first_words],
            words.starts[last_words] + words.lengths[last_words],
            languages.take(span_labels),
        ],
        ["start", "end", "lang"],
    )
    return (
        languages.take(
            np.where(total_letters > 0, predicted_labels, len(model.languages))
        ),
        np.minimum(predicted_votes / np.maximum(total_letters, 1), 1.0),
        list_array(spans, span_offsets),
    )
