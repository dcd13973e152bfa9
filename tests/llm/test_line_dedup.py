import random
import re
from collections import Counter
from os.path import commonprefix

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.llm.corpora import create_documents, create_edge_case_documents
from tidemark.llm.line_dedup import deduplicate_document_lines, remove_repeated_lines
from tidemark.llm.suffix_array import (
    compute_longest_previous_factors,
    build_suffix_array,
)
from tidemark.session import stage


def reference_factors(sequences):
    """Compute the longest previous factor (longest earlier match) at each position by brute force."""
    suffixes_by_symbol, factors = {}, {}
    for doc_id, sequence in enumerate(sequences):
        for line, symbol in enumerate(sequence):
            suffix, candidates = sequence[line:], suffixes_by_symbol.setdefault(
                symbol, []
            )
            if candidates:
                factors[doc_id, line] = max(
                    len(commonprefix([suffix, candidate])) for candidate in candidates
                )
            candidates.append(suffix)
    return factors


def reference_dedup(texts, min_chars):
    sequences, removed = [text.split("\n") for text in texts], set()
    doc_frequency = Counter(content for lines in sequences for content in set(lines))
    for (doc_id, line), length in reference_factors(sequences).items():
        run = sequences[doc_id][line : line + length]
        if (
            sum(map(len, run)) >= min_chars
            or "\n".join(run).strip() == texts[doc_id].strip() != ""
        ):
            removed |= {(doc_id, position) for position in range(line, line + length)}
        if doc_frequency[run[0]] >= 3 and re.search(r"[^\W_].*\s.*[^\W_]", run[0]):
            removed.add((doc_id, line))
    return [
        "\n".join(
            content
            for line, content in enumerate(lines)
            if (doc_id, line) not in removed
        )
        for doc_id, lines in enumerate(sequences)
    ]


def collect_texts(df):
    return [row.text for row in df.orderBy("doc_id").collect()]


def test_suffix_array_and_factors_match_reference(spark, like_a_cluster):
    rng = random.Random(3)
    sequences = [
        rng.choices(range(3), [6, 3, 1], k=rng.randint(1, 14)) for _ in range(60)
    ]
    rows = [
        ((n, 0), line, s)
        for n, sequence in enumerate(sequences)
        for line, s in enumerate(sequence)
    ]
    schema = "doc struct<id: bigint, hash: bigint>, line int, symbol bigint"
    suffixes_df = stage(build_suffix_array(spark.createDataFrame(rows, schema)))

    suffix_rows = suffixes_df.orderBy("index").collect()
    suffixes = [sequences[row.doc.id][row.line :] for row in suffix_rows]
    assert [row["index"] for row in suffix_rows] == list(range(1, len(rows) + 1))
    assert suffixes == sorted(suffixes)
    adjacent_pairs = zip([[], *suffixes], suffixes)
    assert [row.lcp for row in suffix_rows] == [
        len(commonprefix(pair)) for pair in adjacent_pairs
    ]

    factors = compute_longest_previous_factors(suffixes_df, block_size=7).collect()
    assert {(row.doc.id, row.line): row.length for row in factors} == reference_factors(
        sequences
    )


def test_removes_short_lines_only_within_long_duplicate_runs(spark):
    texts = [
        "ab\ncd\nef",
        "ab\nnew\nef",
        "x\nab\ncd\nef",
        "a longer line\na longer line",
        "cd\nab",
    ]
    result_df = remove_repeated_lines(
        create_documents(spark, texts), min_chars=5
    ).orderBy("doc_id")
    assert [row[1:] for row in result_df.collect()] == [
        ("ab\ncd\nef", 0),
        ("ab\nnew\nef", 0),
        ("x", 3),
        ("a longer line", 1),
        ("cd\nab", 0),
    ]


def test_removes_short_duplicate_texts_and_boilerplate(spark, like_a_cluster):
    notice = "All rights reserved."
    long_line = "x" * 30
    cases = [
        (f"{long_line}\n{notice}\nAnd.", f"{long_line}\n{notice}\nAnd."),
        (f"{notice}\none\nAnd.\nby chance", "one\nAnd.\nby chance"),
        (f"by chance\nAnd.\ntwo\n{notice}", "by chance\nAnd.\ntwo"),
        (f"{long_line}\n{notice}\nAnd.\nthree", "three"),
        ("Hello.\n", "Hello.\n"),
        ("Hello.\n", ""),
        (" \n", " \n"),
        (" \n", " \n"),
    ]
    texts, expected = map(list, zip(*cases))
    assert (
        collect_texts(remove_repeated_lines(create_documents(spark, texts))) == expected
    )


def test_edge_case_rows_are_unchanged(spark):
    docs = create_edge_case_documents(
        spark, "doc", "line", "content", "n_removed_lines"
    )
    expected_df = docs.withColumn("n_removed_lines", F.lit(0))
    assert Counter(remove_repeated_lines(docs).collect()) == Counter(
        expected_df.collect()
    )
    assert remove_repeated_lines(create_documents(spark, [])).collect() == []


def test_sample_corpus_matches_reference(spark, samples):
    table = pq.read_table(samples / "sf0.01/documents.parquet").sort_by("doc_id")
    expected = reference_dedup(table["text"].to_pylist(), 30)
    assert (
        collect_texts(deduplicate_document_lines(spark, samples / "sf0.01")) == expected
    )
