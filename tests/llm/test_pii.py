"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import hashlib
import math
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    collect_by_id,
    create_documents,
    create_edge_case_documents,
    edge_case_rows,
    generate_text,
)
from tidemark.llm import pii
from tidemark.llm.identifiers import find_identifiers
from tidemark.llm.pii import (
    DisclosurePolicy,
    build_pii_report,
    find_revealing_terms,
    sanitise,
)

CARD = "4111 1111 1111 1111"
POLICY = DisclosurePolicy(max_disclosure=0.9, window=2)


def reference_identifiers(text):
    def extract_digits(value):
        return [int(char) for char in value if char.isdigit()]

    def is_valid_card(value):
        weighted = (
            d * (1 + i % 2) for i, d in enumerate(reversed(extract_digits(value)))
        )
        return (
            16 <= len(extract_digits(value)) <= 19
            and sum(d - 9 * (d > 9) for d in weighted) % 10 == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def corpus(spark):
    mention = "Zorblat ann@example.com Kalomixx"
    mentions = [
        f"{generate_text(n, 9)} {mention} w{n} {generate_text(n, 9)}" for n in range(9)
    ]
    duplicates = ["quux bob@example.com frobnitz"] * 9
    background_texts = [
        "Ask Zorblat, or KALOMIXX.",
        *(generate_text(n, 200) for n in range(20)),
    ]
    return create_documents(spark, mentions + duplicates + background_texts)


@settings(max_examples=1000, deadline=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from([*"@.-_+ (aé", "1.", "255", "0256", "0001", "a@b.c", CARD])
    )
)
def test_identifiers_match_reference_regexes(parts):
    assert find_identifiers("".join(parts)) == reference_identifiers("".join(parts))


def test_scans_long_character_runs_in_linear_time():
    text = "a" * 10**6 + "@ " + "1" * 10**6 + " and " + "0" * 10**4 + ".2.3.4"
    assert [span.kind for span in find_identifiers(text)] == ["ip"]


def test_disclosure_is_mutual_information_over_information_content(corpus):
    terms = collect_by_id(
        find_revealing_terms(corpus, POLICY).filter("entity IS NULL"), "term"
    )
    corpus_text = " ".join(row.text for row in corpus.collect())
    word_count = len(re.findall(r"\w+", re.sub(r"\S+@\S+", "", corpus_text)))
    prior = 9 * 4 / word_count
    assert terms["zorblat"].disclosure == pytest.approx(
        math.log(0.9 / prior) / -math.log(prior)
    )
    # Duplicates do not count as evidence. The prefix "kal" is common, but "zor" is unique to "zorblat".
    replacements = {term: row.replacement for term, row in terms.items()}
    assert replacements == {"zorblat": "", "zor*": "", "kalomixx": "kal*"}


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_redacts_revealing_terms_across_corpus(corpus, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(pii, "MAX_BROADCAST_BYTES", broadcast_bytes)
    result = collect_by_id(sanitise(corpus, find_revealing_terms(corpus, POLICY)))
    assert (
        result[0].text == f"{generate_text(0, 9)}  [EMAIL] kal*  {generate_text(0, 9)}"
    )
    assert result[9].text == " [EMAIL] "
    assert result[18][1:] == ("Ask , or kal*.", [("term", 4, 11), ("term", 16, 24)])
    assert all(result[19 + n][1:] == (generate_text(n, 200), []) for n in range(20))


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_redacts_rare_entity_terms_only_where_entity_occurs(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(pii, "MAX_BROADCAST_BYTES", broadcast_bytes)
    texts = [
        "ka Quilby cy@example.com lo mi",
        "ka Wexford +1 555 010 9999 lo mi ten Wexford",
        "ka Jorvik 10.0.0.1 lo mi",
        "Jorvik ka lo 10.0.0.2 lo mi",
        "Jorvik",
    ]
    docs = create_documents(spark, [*texts, generate_text(0, 4000)])
    terms_df = find_revealing_terms(
        docs, DisclosurePolicy(max_disclosure=0.8, window=2)
    )
    result = collect_by_id(sanitise(docs, terms_df))
    expected = ["ka  [EMAIL] lo mi", "ka  [PHONE] lo mi ten ", "ka  [IP] lo mi"]
    assert [result[n].text for n in range(5)] == [
        *expected,
        "Jorvik ka lo [IP] lo mi",
        "Jorvik",
    ]


def test_rare_entity_scores_are_smoothed_by_entity_type(spark):
    texts = [
        "Quilby a@example.com b@example.com",
        "c@example.com Quilby ka",
        "Quilby 10.0.0.1",
    ]
    docs = create_documents(spark, [*texts, generate_text(0, 996)])
    terms_df = find_revealing_terms(docs, DisclosurePolicy(max_disclosure=0)).filter(
        "term = 'quilby'"
    )
    terms_by_entity = collect_by_id(terms_df, "entity")
    assert len(terms_by_entity) == 4
    for entity, pooled_rate in [("email:a@example.com", 2 / 3), ("ip:10.0.0.1", 1 / 3)]:
        smoothed_rate = (1 + pooled_rate) / (3 + 1)
        assert terms_by_entity[entity].disclosure == pytest.approx(
            math.log(smoothed_rate * 1000, 1000)
        )


def test_fully_redacts_overlapping_identifiers(spark):
    docs = create_documents(
        spark, [f"😀 x@10.0.0.1 +1 (555) 010-9999@example.com, {CARD}!"]
    )
    (row,) = sanitise(docs, find_revealing_terms(docs)).collect()
    assert row.text == "😀 [EMAIL] [PHONE][EMAIL], [CARD]!"
    assert row.spans[0] == ("email", 2, 12)


def test_handles_edge_case_rows(spark):
    docs = create_edge_case_documents(spark, "spans", "term", "key")
    result = sanitise(docs, find_revealing_terms(docs)).collect()
    assert Counter(row[:2] for row in result) == Counter(edge_case_rows())
    assert all(row.spans == [] and row.term == "extra" for row in result)
    empty_df = create_documents(spark, [])
    assert sanitise(empty_df, find_revealing_terms(empty_df)).collect() == []


def test_sample_corpus_report_matches_reference(spark, samples):
    result = collect_by_id(build_pii_report(spark, samples / "sf0.01"))
    for row in pq.read_table(samples / "sf0.01/documents.parquet").to_pylist():
        spans, actual = reference_identifiers(row["text"]), result[row["doc_id"]]
        formatted_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = Counter(kind for kind, _, _ in spans)
        assert actual[1:5] == (
            counts["email"],
            counts["ip"],
            counts["card"],
            counts["phone"],
        )
        assert (
            actual.base_sha256 == hashlib.sha256(formatted_spans.encode()).hexdigest()
        )
        assert actual.spans.startswith(formatted_spans) and bool(actual.spans) == bool(
            spans
        )
