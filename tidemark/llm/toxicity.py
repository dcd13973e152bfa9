"""Score texts for toxicity after deobfuscating them.

A *cue* is a word or word stem that is significantly more frequent in toxic examples. Clean texts
contain cues by chance, at a rate that grows with their word count, while toxic texts contain extra
cues regardless of length. Each cue therefore adds its log-likelihood ratio to the text's
*evidence*, so a long text neither dilutes a single insult nor accumulates harmless chance matches.
Isotonic regression calibrates the evidence into a score.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.arrays import parent_indices, run_offsets, split_words
from tidemark.llm.corpus import (
    annotate,
    is_held_out,
    cache_per_worker,
    read_table,
    sanitize_text,
)
from tidemark.llm.deobfuscation import fit_character_model, deobfuscate_texts
from tidemark.llm.shingles import compute_shingle_sets
from tidemark.session import stage

TOXICITY_THRESHOLD = 0.7

# Words get a trailing space, so the last length is a whole-word match for all but the longest ones.
_STEM_LENGTHS = (4, 5, 6, 7, 40)
_SHINGLE_WIDTH = 5
# (evidence, label) pseudo-observations that act as a prior for calibration.
_PRIOR_EXAMPLES = [(0.0, False), (10.0, True)]
# Weight of a term that strictly increases with evidence, to break ties within a calibration step.
_TIE_BREAK = 0.01


class ToxicityModel(NamedTuple):
    """Model parameters learned by `fit_toxicity_model`."""

    character_costs: np.ndarray
    # Sorted by descending significance.
    cues: list[str]
    # Per cue: excess occurrences per toxic text, divided by its per-word rate in clean texts.
    cue_ratios: np.ndarray
    # Calibration curve: ascending evidence values and the fraction of toxic examples at each.
    curve: tuple[np.ndarray, np.ndarray]


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_cues: int = 20_000,
) -> ToxicityModel:
    """Fit the character model on all documents, and learn cues from a labelled sample.

    `labels` has `doc_id` and `toxic`. The sample is the `max_examples` ids with the lowest hashes,
    and the model keeps the `max_cues` most significant cues. Label rows with nulls are ignored, ids
    with conflicting labels count as toxic, and near-duplicates are approximately deduplicated.
    Without labels, all scores are low.
    """
    spark = documents.sparkSession
    character_costs = fit_character_model(documents)
    examples = stage(
        _sample_training_examples(documents, labels, character_costs, max_examples)
    )
    model = ToxicityModel(
        character_costs,
        *_select_significant_cues(examples, max_cues),
        _fit_isotonic_regression([]),
    )
    get_model = cache_per_worker(spark, ToxicityModel, *model)
    evidence_df = annotate(
        examples,
        [F.col("text")],
        lambda texts: [_sum_log_likelihood_ratios(texts, get_model())],
        "evidence double",
    )
    points = evidence_df.select("evidence", "toxic").limit(max_examples).collect()
    return model._replace(
        curve=_fit_isotonic_regression([tuple(point) for point in points])
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace `restored` (the full deobfuscated text) and `score` (from 0 to 1).

    Null and empty texts get the lowest score. No rows are dropped, and identical texts get the
    same score.
    """
    get_model = cache_per_worker(documents.sparkSession, ToxicityModel, *model)

    def score_batch(texts: pa.Array) -> tuple:
        model = get_model()
        deobfuscated = deobfuscate_texts(texts, model.character_costs)
        evidence = _sum_log_likelihood_ratios(deobfuscated, model)
        probability = np.interp(evidence, *model.curve)
        return deobfuscated, (1 - _TIE_BREAK) * probability + _TIE_BREAK * evidence / (
            1 + evidence
        )

    return annotate(
        documents, [sanitize_text()], score_batch, "restored string, score double"
    )


def predict_document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Predict toxicity for every document with a model trained without the `held_out` labels."""
    documents = read_table(spark, folder, "documents")
    model = fit_toxicity_model(
        documents, read_table(spark, folder, "labels").filter(~is_held_out())
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored = score_toxicity(documents, model)
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def _sample_training_examples(
    documents: DataFrame,
    labels: DataFrame,
    character_costs: np.ndarray,
    max_examples: int,
) -> DataFrame:
    """Sample `toxic` and deobfuscated `text`, deduplicated by label and minimum shingle hash."""
    get_costs = cache_per_worker(documents.sparkSession, np.asarray, character_costs)

    def deobfuscate_and_hash(texts: pa.Array) -> tuple:
        deobfuscated = deobfuscate_texts(texts, get_costs())
        shingles, offsets = compute_shingle_sets(deobfuscated, _SHINGLE_WIDTH)
        return deobfuscated, np.append(shingles, 0)[offsets[:-1]] * (
            np.diff(offsets) > 0
        )

    valid_labels = labels.select("doc_id", F.col("toxic").cast("boolean")).dropna()
    sample = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = sample.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    texts = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    hashed = annotate(
        texts, [sanitize_text()], deobfuscate_and_hash, "text string, signature bigint"
    )
    return hashed.groupBy("toxic", "signature").agg(F.min("text").alias("text"))


def _select_significant_cues(
    examples: DataFrame, max_cues: int
) -> tuple[list[str], np.ndarray]:
    """Return the stems that pass a G-test corrected for multiple testing, and their cue ratios."""
    partial_counts = examples.mapInArrow(
        _count_stems, "stem string, toxic double, clean double"
    )
    counts = stage(
        partial_counts.groupBy("stem").agg(
            *(F.sum(n).alias(n) for n in ("toxic", "clean"))
        )
    )
    # The empty stem matches every word, so its row holds the total word counts.
    totals = counts.filter(F.col("stem") == "").first()
    if not totals or not totals.toxic or not totals.clean:
        return [], np.empty(0)
    toxic, clean = F.col("toxic"), F.col("clean")
    toxic_fraction = totals.toxic / (totals.toxic + totals.clean)

    def g_test_term(count: Column, expected_fraction: float) -> Column:
        return F.coalesce(
            count * F.log(count / (toxic + clean) / expected_fraction), F.lit(0.0)
        )

    significance = g_test_term(toxic, toxic_fraction) + g_test_term(
        clean, 1 - toxic_fraction
    )
    base_rate = (clean + 0.5) / totals.clean
    excess_rate = (toxic - base_rate * totals.toxic) / examples.filter("toxic").count()
    candidates = counts.filter(toxic + clean > 1)
    cues = candidates.filter(
        (excess_rate > 0) & (significance > math.log(1 + candidates.count()))
    )
    top_cues = cues.orderBy(significance.desc(), F.desc("stem")).limit(max_cues)
    rows = top_cues.select("stem", (excess_rate / base_rate).alias("ratio")).collect()
    return [row.stem for row in rows], np.array([row.ratio for row in rows])


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vocab, text_ids, word_ids = _extract_distinct_words(batch["text"])
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[text_ids]
        toxic, clean = (
            np.bincount(word_ids, w, len(vocab)) * 1.0 for w in (is_toxic, ~is_toxic)
        )
        tables = [
            pa.table({"stem": s, "toxic": toxic, "clean": clean})
            for s in _iter_stems(vocab)
        ]
        tables.append(
            pa.table({"stem": [""], "toxic": [toxic.sum()], "clean": [clean.sum()]})
        )
        by_stem = (
            pa.concat_tables(tables).drop_null().group_by("stem", use_threads=False)
        )
        sums = by_stem.aggregate([("toxic", "sum"), ("clean", "sum")])
        yield from sums.rename_columns(["stem", "toxic", "clean"]).to_batches()


def _extract_distinct_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the batch vocabulary and the indices of each distinct (text, word) pair."""
    words = split_words(texts)
    pairs = np.sort(parent_indices(words.bounds) << 32 | words.indices)
    pairs = pairs[run_offsets(pairs, np.array([0]))[:-1]]
    return words.distinct, pairs >> 32, pairs & 0xFFFFFFFF


def _iter_stems(words: pa.Array) -> Iterator[pa.Array]:
    """Yield word prefixes per stem length, with null where the previous length covered the word."""
    terminated = pc.binary_join_element_wise(words, " ", "")
    lengths = pc.utf8_length(terminated)
    for prev_length, length in zip((0, *_STEM_LENGTHS), _STEM_LENGTHS):
        stems = pc.utf8_slice_codeunits(terminated, 0, length)
        yield pc.if_else(pc.greater(lengths, prev_length), stems, None)


def _sum_log_likelihood_ratios(
    deobfuscated: pa.Array, model: ToxicityModel
) -> np.ndarray:
    """Sum log-likelihood ratios per text, using the most significant cue of each distinct word."""
    vocab, text_ids, word_ids = _extract_distinct_words(deobfuscated)
    cues = pa.array(model.cues, pa.string())
    matches = [
        pc.index_in(stems, cues).fill_null(len(cues)) for stems in _iter_stems(vocab)
    ]
    cue_ids = pc.min_element_wise(*matches).to_numpy()[word_ids]
    is_cue = cue_ids < len(cues)
    word_counts = np.bincount(text_ids)[text_ids[is_cue]]
    log_ratios = np.log1p(model.cue_ratios[cue_ids[is_cue]] / word_counts)
    return np.bincount(text_ids[is_cue], log_ratios, len(deobfuscated)).astype(float)


def _fit_isotonic_regression(
    examples: list[tuple[float, bool]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an increasing step function by pooling adjacent violators; return the step endpoints."""
    steps = []
    for evidence, is_toxic in sorted(
        examples + _PRIOR_EXAMPLES, key=lambda e: (e[0], not e[1])
    ):
        start = evidence
        toxic_count = int(is_toxic)
        count = 1
        while steps and (
            steps[-1][1] == start or steps[-1][2] * count >= toxic_count * steps[-1][3]
        ):
            start, _, prev_toxic_count, prev_count = steps.pop()
            toxic_count = toxic_count + prev_toxic_count
            count = count + prev_count
        steps.append((start, evidence, toxic_count, count))
    table = np.array(steps)
    return table[:, :2].ravel(), np.repeat(table[:, 2] / table[:, 3], 2)
