from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    collect_by_id,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

SCHEMA = "doc_id bigint, text string, lang string"


def create_corpus_df(spark, rows, lang="aa"):
    docs = spark.createDataFrame([(*row, row[0] and lang) for row in rows], SCHEMA)
    return with_conflicting_columns(
        docs.selectExpr("*", "length(text) n_chars"), "score", "spans"
    )


def run(spark, data_dir, rows):
    docs = create_corpus_df(spark, rows)
    docs.write.parquet(str(data_dir / "documents.parquet"))
    corpus_pipeline.run(spark, str(data_dir), str(data_dir / "work"))
    outputs = {
        name: spark.read.parquet(str(data_dir / "work" / name))
        for name, _ in corpus_pipeline.STAGES
    }
    for output_df in list(outputs.values())[:-1]:
        assert output_df.dtypes == docs.dtypes
        assert output_df.filter("n_chars != length(text)").isEmpty()
    return outputs


def test_pipeline_applies_every_stage(spark, tmp_path):
    article = generate_text(1, 300)
    footer = generate_text(2, 12)
    texts = [
        f"{article}\n{footer}",
        "1234 !!",
        "совсем другое письмо",
        f"{article}\n{footer}",
        f"kalo {article}",
        # The email address is synthetic.
        f"{generate_text(3, 50)} ann@example.com\n{footer}",
    ]
    outputs = run(spark, tmp_path, list(enumerate(texts, 1)))
    ids_by_stage = {
        name: sorted(collect_by_id(output_df)) for name, output_df in outputs.items()
    }
    assert list(ids_by_stage.values()) == [
        [1, 4, 5, 6],
        [1, 5, 6],
        [1, 6],
        [1, 6],
        [1, 6],
    ]
    redacted_texts = {
        doc_id: row.text for doc_id, row in collect_by_id(outputs["pii"]).items()
    }
    # Seven of the ten words before the email address occur nowhere else, so they are revealing terms.
    unchanged_prefix = generate_text(3, 40)
    redacted_context = "ten* lour. sap* sad*. lom* . ka sami kap* dik*"
    assert redacted_texts == {
        1: texts[0],
        6: f"{unchanged_prefix} {redacted_context} [EMAIL]",
    }


def test_handles_edge_case_rows(spark, tmp_path):
    first_pieces_df = (
        run(spark, tmp_path, edge_case_rows())["packing"]
        .filter("start = 0")
        .orderBy("doc_id")
    )
    assert [row.doc_id for row in first_pieces_df.collect()] == [
        None,
        4,
        5,
        5,
        2**63 - 1,
    ]


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("language_id", [1, 2, 3, None, -(2**63)]),
        ("line_dedup", []),
        ("near_duplicates", [4]),
        ("pii", []),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, name, dropped):
    docs = create_corpus_df(spark, edge_case_rows(long_words=3000))
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, "")
    input_counts = Counter(docs.collect())
    output_counts = Counter(result_df.collect())
    assert output_counts <= input_counts
    assert Counter(
        row.doc_id for row in (input_counts - output_counts).elements()
    ) == Counter(dropped)


def test_unlabelled_corpus_retains_texts_with_letters(spark):
    docs = create_corpus_df(
        spark, [(1, "kalo"), (2, "да"), (3, "12 !"), (4, None)], lang=None
    )
    assert sorted(
        collect_by_id(corpus_pipeline.keep_known_languages(spark, docs, ""))
    ) == [1, 2]


def test_handles_empty_input(spark, tmp_path):
    assert run(spark, tmp_path, [])["packing"].count() == 0
