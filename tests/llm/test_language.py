import itertools
import random
import string
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from corpus_pipeline import keep_known_languages
from tests.llm.corpora import (
    collect_by_id,
    create_documents,
    create_edge_case_documents,
    edge_case_rows,
    generate_text,
)
from tidemark.llm import language
from tidemark.llm.arrays import lengths_to_offsets
from tidemark.llm.language import (
    viterbi_decode,
    fit_language_model,
    identify_languages,
    predict_document_languages,
)

# Syllables for each synthetic language.
SYLLABLES = {
    "aa": ("ka", "lo", "mi", "ten", "ur", "sa", "vor", "ne", "di", "pu"),
    "bb": ("sch", "ein", "ung", "keit", "ber", "ö", "zu", "ge"),
    "cc": ("да", "ло", "ми", "ств", "ен", "ий"),
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(n, 200, SYLLABLES[lang]), lang)
        for lang in SYLLABLES
        for n in range(8)
    ]
    rows += [
        (generate_text(9, 900), "aa"),
        (None, "dd"),
        ("123", "ee"),
        ("words", None),
    ]
    return fit_language_model(spark.createDataFrame(rows, "text string, lang string"))


@pytest.mark.parametrize("stretch_words", [1, 2, 256])
def test_viterbi_matches_brute_force(monkeypatch, stretch_words):
    monkeypatch.setattr(language, "_STRETCH_WORDS", stretch_words)
    rng = np.random.default_rng(0)
    offsets = lengths_to_offsets(rng.integers(0, 7, 40))
    scores = rng.normal(size=(20, 3))
    indices = rng.integers(0, 20, offsets[-1])

    def score_path(words, labels):
        switches = sum(a != b for a, b in itertools.pairwise(labels))
        return (
            sum(scores[word, label] for word, label in zip(words, labels))
            - 0.7 * switches
        )

    labels = viterbi_decode(scores, indices, offsets, 0.7)
    for start, end in itertools.pairwise(offsets):
        words = indices[start:end]
        best_score = max(
            score_path(words, path)
            for path in itertools.product(range(3), repeat=len(words))
        )
        assert score_path(words, labels[start:end]) == pytest.approx(best_score)


@pytest.mark.parametrize("place", [0, 1500, 2999])
def test_single_informative_word_determines_label_across_chunks(place):
    indices = np.zeros(3001, np.int64)
    indices[place] = 1
    labels = viterbi_decode(
        np.array([[0.0, 0.0], [-1.0, 0.0]]), indices, lengths_to_offsets([3000, 1]), 15
    )
    assert labels.tolist() == [1] * 3000 + [0]


def test_model_skips_languages_whose_texts_have_no_letters(model):
    assert model.languages == ["aa", "bb", "cc"]


def test_splits_mixed_language_text_into_spans(spark, model):
    parts = [
        generate_text(50, n, SYLLABLES[lang]).rstrip(".")
        for lang, n in [("aa", 20), ("bb", 60)]
    ]
    text = f"😀 {parts[0]} {parts[1]} дало"
    (row,) = identify_languages(create_documents(spark, [text]), model).collect()
    spans = [(span.lang, text[span.start : span.end]) for span in row.spans]
    assert spans == [("aa", parts[0]), ("bb", parts[1]), ("cc", "дало")]
    assert row.lang_pred == "bb" and 0.6 < row.score < 0.9


def test_combining_marks_attach_to_preceding_letter(spark, model):
    texts = [
        "kalo\u0301\u0323",
        "\u0301\u0301",
        "\u0301 \u0301да\u0301",
        "1\u20e3",
        "नमस्ते!",
    ]
    rows = collect_by_id(
        identify_languages(
            create_documents(spark, texts).coalesce(1).sort("doc_id"), model
        )
    )
    spans = [[span[:2] for span in rows[doc_id].spans] for doc_id in range(len(texts))]
    assert spans == [[(0, 6)], [], [(3, 6)], [], [(0, 6)]]
    assert rows[1].lang_pred == rows[3].lang_pred == "und"


def test_loanword_switches_language_only_without_penalty(spark, model):
    docs = create_documents(
        spark, [f"{generate_text(1, 20)} scheinung {generate_text(2, 20)}"]
    )
    assert len(identify_languages(docs, model).first().spans) == 1
    assert len(identify_languages(docs, model, switch_penalty=0).first().spans) == 3


def test_unknown_script_falls_back_to_most_common_language_with_zero_score(
    spark, model
):
    (row,) = identify_languages(create_documents(spark, ["αβγ 漢字"]), model).collect()
    assert (row.lang_pred, row.score) == ("aa", 0.0)


@pytest.mark.parametrize("known", [["aa"], ["aa", "bb"]])
def test_drops_gibberish_and_unknown_languages_in_known_script(spark, known):
    # Both the gibberish and the unknown language are synthetic.
    rng = random.Random(0)
    gibberish = " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(40)
    )
    shuffled = " ".join(
        "".join(rng.sample(word, len(word))) for word in generate_text(60, 80).split()
    )
    unknown = generate_text(61, 60, ("wy", "cz", "prze", "nie", "go", "dla", "ski"))
    texts = [
        gibberish,
        shuffled,
        unknown,
        generate_text(62, 40),
        "kalo",
        f"{generate_text(63, 60)} {gibberish}",
    ]
    rows = [
        (-1, generate_text(n, 200, SYLLABLES[lang]), lang)
        for lang in known
        for n in range(8)
    ]
    rows += [(doc_id, text, None) for doc_id, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    assert sorted(collect_by_id(keep_known_languages(spark, docs, ""))) == [-1, 3, 4, 5]


def test_handles_edge_case_rows(spark, model):
    result = identify_languages(
        create_edge_case_documents(spark, "score", "spans"), model
    ).collect()
    assert len(result) == len(edge_case_rows())
    for row in result:
        has_letters = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred, round(row.score)) == (
            ("aa", 1) if has_letters else ("und", 0)
        )
        assert row["odd.name"] == "extra"


def test_handles_empty_input_and_empty_training_data(spark, model):
    empty_df = spark.createDataFrame([], "doc_id bigint, text string, lang string")
    assert identify_languages(empty_df, model).collect() == []
    predictions_df = identify_languages(
        create_documents(spark, ["kalo"]), fit_language_model(empty_df)
    )
    assert predictions_df.first().lang_pred == "und"


def test_held_out_accuracy(spark, samples):
    predictions = collect_by_id(predict_document_languages(spark, samples / "sf0.01"))
    ground_truth = pq.read_table(samples / "sf0.01/documents.parquet").to_pylist()
    held_out = [
        row for row in ground_truth if zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1
    ]
    assert {row["doc_id"] for row in held_out} == {
        doc_id for doc_id, pred in predictions.items() if pred.held_out
    }
    assert (
        np.mean(
            [predictions[row["doc_id"]].lang_pred == row["lang"] for row in held_out]
        )
        > 0.97
    )
