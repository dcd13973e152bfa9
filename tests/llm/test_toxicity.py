"""Toxicity scoring tests. The insults and their obfuscated forms are synthetic test data."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    collect_by_id,
    create_documents,
    create_edge_case_documents,
    edge_case_rows,
    generate_text,
)
from tidemark.llm import deobfuscation
from tidemark.llm.deobfuscation import deobfuscate_texts
from tidemark.llm.toxicity import (
    TOXICITY_THRESHOLD,
    fit_toxicity_model,
    score_toxicity,
    predict_document_toxicity,
)

INSULTS = ["idiot", "stupid", "loser", "fool"]
LABEL_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    insults = [INSULTS[n // 5 % 4] if n % 5 == 0 else "" for n in range(400)]
    lengths = itertools.cycle([40] * 12 + [4000])
    texts = [
        f"{generate_text(n, next(lengths))} {word} a good hello"
        for n, word in enumerate(insults)
    ]
    labels = [(n, int(bool(word))) for n, word in enumerate(insults)]
    labels += [(None, 1), (1, None), (0, 0), (999, 1)]
    return fit_toxicity_model(
        create_documents(spark, texts), spark.createDataFrame(labels, LABEL_SCHEMA)
    )


@pytest.mark.parametrize(
    ("disguised", "plain"),
    [
        ("1d10t l053r 57up1d", "idiot loser stupid"),
        ("$TUP!D!!", "stupid"),
        ("l o s e r, hello", "loser hello"),
        ("a f 0 0 l!", "a fool"),
        ("s.t.u.p.i.d i-d-i-o-t", "stupid idiot"),
        ("hello id iot, stu pid", "hello idiot stupid"),
        ("kalo miten id. Iot", "kalo miten id iot"),
        ("loooooser foooool", "loser fool"),
        ("idi​ot іdіоt st*pid", "idiot idiot stupid"),
        ("Good, hello... 2024 (kalo)", "good hello kalo"),
        ("", ""),
        ("?! ...", ""),
    ],
)
def test_deobfuscates_text(model, disguised, plain):
    assert deobfuscate_texts(
        pa.array([disguised]), model.character_costs
    ).to_pylist() == [plain]


def test_does_not_merge_words_across_texts(model):
    texts = ["", "id", "iot", "", "a", "b"]
    assert (
        deobfuscate_texts(pa.array(texts), model.character_costs).to_pylist() == texts
    )


def test_insult_is_not_split_at_any_offset_in_long_spaced_text(model):
    texts = [" ".join(("kalo" * 40)[:length] + "stupid") for length in range(56, 136)]
    deobfuscated = deobfuscate_texts(pa.array(texts), model.character_costs).to_pylist()
    assert [text[-6:] for text in deobfuscated] == ["stupid"] * len(texts)


@pytest.mark.parametrize("length", [1, 7, 128])
def test_chunked_decoding_matches_unchunked_decoding(model, monkeypatch, length):
    rng = random.Random(0)
    texts = [" ".join(generate_text(n, 60).replace(" ", "")) for n in range(5)]
    texts += ["".join(rng.choices("idotl10*-.", k=400)) for _ in range(5)]
    texts += ["l" + "o" * 700 + "ser", "1" * 300 + "d10t", "", "f00l"]
    monkeypatch.setattr(deobfuscation, "_LATTICE_LENGTH", 10_000)
    expected = deobfuscate_texts(pa.array(texts), model.character_costs)
    monkeypatch.setattr(deobfuscation, "_LATTICE_LENGTH", length)
    monkeypatch.setattr(deobfuscation, "_DECODED_AT_ONCE", 300)
    assert deobfuscate_texts(pa.array(texts), model.character_costs) == expected


def test_viterbi_finds_minimum_cost_decoding(model):
    def decoding_cost(candidate):
        total = deobfuscation._SUBSTITUTION_COST * sum(map(str.isupper, candidate))
        total += deobfuscation._NOISE_SYMBOL_COST * candidate.count(" ")
        for word in candidate.lower().split():
            symbols = [0, 0, 0, *(ord(letter) - 96 for letter in word), 0]
            ngrams = zip(symbols, symbols[1:], symbols[2:], symbols[3:])
            total += sum(
                model.character_costs.reshape([32] * 4)[ngram] for ngram in ngrams
            )
        return total

    rng = random.Random(0)
    for _ in range(100):
        # In a word without repeats, leading and trailing digits decode as letters or noise, never deletions.
        first, last = rng.choices("01345679", k=2)
        inner = "".join(rng.sample("diotlsaken", rng.randint(1, 4)))
        options = (
            " " + deobfuscation.HOMOGLYPHS[digit].upper() for digit in (first, last)
        )
        best = min(
            (a + inner + b for a, b in itertools.product(*options)), key=decoding_cost
        )
        deobfuscated = deobfuscate_texts(
            pa.array([first + inner + last]), model.character_costs
        )
        assert deobfuscated[0].as_py() == best.lower().strip()


def test_detects_insults_in_obfuscated_and_long_documents(spark, model):
    assert sorted(cue.strip() for cue in model.cues if cue.endswith(" ")) == sorted(
        INSULTS
    )
    toxic = [
        f"{generate_text(900, 30)} {word}"
        for word in ("idiot", "1d10t", "l 0 s e r", "stuuupid")
    ]
    toxic.append(f"{generate_text(901, 20_000)} fool, loser")
    clean = [generate_text(902, 30), generate_text(903, 20_000), "hello 1010 a b c"]
    scores = collect_by_id(
        score_toxicity(create_documents(spark, toxic + clean), model)
    )
    assert [scores[n].score >= TOXICITY_THRESHOLD for n in range(8)] == [True] * 5 + [
        False
    ] * 3


def test_edge_case_rows_score_as_non_toxic(spark, model):
    rows = score_toxicity(
        create_edge_case_documents(spark, "score", "restored"), model
    ).collect()
    assert len(rows) == len(edge_case_rows())
    assert all(0 <= row.score < 0.1 for row in rows)
    assert (
        score_toxicity(create_documents(spark, ["1" * 100_000]), model).first().score
        < 0.1
    )


@pytest.mark.parametrize("texts", [[], [None, ""], ["idiot"]])
def test_scores_are_zero_without_training_data(spark, texts):
    documents_df = create_documents(spark, texts)
    untrained_model = fit_toxicity_model(
        documents_df, spark.createDataFrame([(7, 1)], LABEL_SCHEMA)
    )
    assert [
        row.score for row in score_toxicity(documents_df, untrained_model).collect()
    ] == [0] * len(texts)


def test_held_out_precision_and_recall(spark, samples):
    scores = collect_by_id(predict_document_toxicity(spark, samples / "sf0.1"))
    labels = pq.read_table(samples / "sf0.1/labels.parquet").to_pylist()
    pairs = [(scores[row["doc_id"]], row["toxic"]) for row in labels]
    predicted, actual = np.array(
        [(row.predicted, toxic) for row, toxic in pairs if row.held_out]
    ).T
    assert (predicted & actual).sum() > 0.9 * max(predicted.sum(), actual.sum())
