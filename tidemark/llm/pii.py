"""Redact personal identifiers from text, along with terms that could re-identify them.

Every identifier in the corpus is a protected entity. Let P(c) be the fraction of all word positions
near entity c, and P(c|t) that fraction among the occurrences of term t. The pointwise mutual
information log(P(c|t) / P(c)) measures how much t reveals about c. Dividing it by the information
content -log P(c) gives the term's *disclosure*. See Sánchez and Batet, "C-sanitized: a privacy
model for document redaction and sanitization" (2016).
"""

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.corpus import (
    annotate,
    document_key,
    cache_per_worker,
    read_table,
    temp_column_name,
    sanitize_text,
)
from tidemark.llm.identifiers import KINDS, Span, canonicalize, find_identifiers
from tidemark.session import register_pickle_by_value, stage

TERM = "term"
# Maximum in-memory size for broadcasting the revealing terms table. Larger tables are joined.
MAX_BROADCAST_BYTES = 32 << 20

_BYTES_PER_ENTRY = 400
_TERM_PATTERN = re.compile(r"[^\W_]+")
_COUNTS_PER_TASK = 500_000
_OBSERVATION_SCHEMA = pa.schema(
    {
        "entity": pa.string(),
        "kind": pa.string(),
        "context": pa.int64(),
        "term": pa.string(),
        "uses": pa.int64(),
    }
)


def first_letters(term: Column) -> Column:
    """Generalise to a prefix, as is usual for surnames and postal codes: `90210` becomes `902*`."""
    return F.when(F.length(term) > 3, F.concat(F.substring(term, 1, 3), F.lit("*")))


@dataclass(frozen=True)
class DisclosurePolicy:
    """Settings for detecting and replacing terms that reveal an entity."""

    # Disclosure is 0 for a term independent of the entity and 1 for one that only occurs near it.
    max_disclosure: float = 0.95
    # Number of terms on each side of a mention that count as near it.
    window: int = 10
    # Distinct contexts required to redact a term from all documents. Rare words co-occur by chance,
    # so below this threshold a term is redacted only from documents that contain the entity.
    min_contexts: int = 3
    # Maps a lowercase term to its generalised form, or null if there is none.
    generalise: Callable[[Column], Column] = first_letters


def find_revealing_terms(
    documents: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return each `term` whose corpus-wide `disclosure` of an entity exceeds the policy limit.

    Co-occurrences count once per context, so duplicate texts do not link their rare words to an
    entity. Every entity-term pair is scored. A pair with fewer than `min_contexts` contexts is
    smoothed with one pseudo-observation at the term's co-occurrence rate with all identifiers of
    that kind, and its row sets `entity`. A null `entity` means the term is revealing everywhere.
    `replacement` is the term's generalised form if that is itself safe, and otherwise empty.
    """
    register_pickle_by_value()
    texts = documents.select(sanitize_text().alias("text"))
    schema = "entity string, kind string, context bigint, term string, uses bigint"
    window = policy.window
    observations = stage(
        texts.mapInArrow(lambda batches: _count_cooccurrences(batches, window), schema)
    )
    total_uses = F.sum("uses")
    generalised_term = policy.generalise(F.col("term"))
    forms = observations.withColumn(
        "form", F.explode(F.array_distinct(F.array("term", generalised_term)))
    )
    has_entity = F.isnotnull("entity")

    def aggregate_counts(group_col: str) -> DataFrame:
        grouped = forms.dropna(subset=[group_col, "form"]).groupBy(group_col, "form")
        context_count = F.count_distinct("context").alias("contexts")
        return stage(grouped.agg(total_uses.alias("together"), context_count))

    entity_counts = aggregate_counts("entity")
    kind_counts = aggregate_counts("kind")
    word_count = observations.filter(~has_entity).agg(total_uses).first()[0] or 1
    candidates = forms.filter(~has_entity).join(
        kind_counts.select("form").distinct(), "form", "semi"
    )
    form_totals = stage(candidates.groupBy("form").agg(total_uses.alias("anywhere")))
    priors = (
        observations.filter(has_entity)
        .groupBy("entity")
        .agg((total_uses / word_count).alias("prior"))
    )

    context_count = F.col("contexts")
    trials = F.expr("contexts + anywhere - together")
    pooled_rates = kind_counts.join(form_totals, "form").withColumn(
        "pooled", context_count / trials
    )
    has_low_support = context_count < policy.min_contexts
    smoothed_rate = (context_count + F.col("pooled")) / (trials + 1)
    posterior = F.when(has_low_support, smoothed_rate).otherwise(context_count / trials)
    unsafe_terms = stage(
        entity_counts.withColumn("kind", F.substring_index("entity", ":", 1))
        .join(
            stage(pooled_rates.select("kind", "form", "anywhere", "pooled")),
            ["kind", "form"],
        )
        .join(stage(priors), "entity")
        .withColumn(
            "disclosure",
            F.try_divide(F.log(posterior / F.col("prior")), -F.log("prior")),
        )
        .filter(F.col("disclosure") > policy.max_disclosure)
        .groupBy(
            F.col("form").alias("term"),
            F.when(has_low_support, F.col("entity")).alias("entity"),
        )
        .agg(F.max("disclosure").alias("disclosure"))
    )
    unsafe_forms = stage(
        unsafe_terms.selectExpr("term AS broader", "true AS is_unsafe").distinct()
    )
    flagged_df = unsafe_terms.withColumn("broader", generalised_term).join(
        unsafe_forms, "broader", "left"
    )
    replacement = F.coalesce(F.when(F.isnull("is_unsafe"), F.col("broader")), F.lit(""))
    return flagged_df.select(
        "term", "entity", "disclosure", replacement.alias("replacement")
    )


def sanitise(
    documents: DataFrame, terms: DataFrame, spans_col: str = "spans"
) -> DataFrame:
    """Redact identifiers and revealing terms from the `text` column.

    Identifiers become a placeholder for their kind, such as `[EMAIL]`, and overlapping ones are
    replaced together. Terms from `find_revealing_terms` become their `replacement`. A term with an
    `entity` is replaced only in texts that contain that identifier, in any spelling.

    The `spans_col` column is added or overwritten. It lists `kind`, `start` and `end` in the
    original text, sorted by kind (`term` last) and then by start. Null, empty and clean texts are
    unchanged and have no spans. Texts are scanned in full, and all rows and other columns are kept.
    """
    redacted_col = temp_column_name()
    key_col = temp_column_name()
    entries_col = temp_column_name()
    schema = f"{redacted_col} string, {spans_col} array<struct<kind: string, start: bigint, end: bigint>>"
    terms = stage(terms.select("term", "entity", "replacement"))
    estimated_bytes = F.sum(
        F.octet_length(F.concat_ws("", *terms.columns)) + _BYTES_PER_ENTRY
    )
    if (terms.agg(estimated_bytes).first()[0] or 0) <= MAX_BROADCAST_BYTES:
        get_lookup = cache_per_worker(
            documents.sparkSession,
            _index_replacements_by_term,
            list(map(tuple, terms.collect())),
        )

        def redact_with_broadcast_terms(texts: pa.Array) -> list:
            return list(
                zip(*(_sanitise_text(text, get_lookup()) for text in texts.to_pylist()))
            )

        result = annotate(
            documents, [sanitize_text()], redact_with_broadcast_terms, schema
        )
    else:

        def redact_with_joined_terms(texts: pa.Array, entries: pa.Array) -> list:
            pairs = zip(texts.to_pylist(), entries.to_pylist())
            return list(
                zip(
                    *(
                        _sanitise_text(
                            text, _index_replacements_by_term(doc_entries or ())
                        )
                        for text, doc_entries in pairs
                    )
                )
            )

        keyed_df = documents.withColumn(key_col, document_key())
        joined_df = keyed_df.join(
            _collect_terms_by_document(documents, terms).toDF(key_col, entries_col),
            key_col,
            "left",
        )
        result = annotate(
            joined_df,
            [sanitize_text(), F.col(entries_col)],
            redact_with_joined_terms,
            schema,
        )
    return result.withColumn("text", F.coalesce(redacted_col, "text")).drop(
        redacted_col, key_col, entries_col
    )


def build_pii_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's identifier counts by kind, identifier span hash and spans to redact."""
    documents = read_table(spark, folder, "documents")

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return sanitise(documents, find_revealing_terms(documents)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in KINDS
        ),
        F.sha2(format_spans(filter_spans(*KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def _count_cooccurrences(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Count term-entity co-occurrences by context. Rows with a null entity count all occurrences."""
    term_counts, cooccurrences = Counter(), Counter()

    def flush_counts() -> pa.RecordBatch:
        nulls = [None] * len(term_counts)
        entities, kinds, contexts, terms = (
            zip(*cooccurrences) if cooccurrences else ((), (), (), ())
        )
        terms = [*terms, *map(str.lower, term_counts)]
        counts = [*cooccurrences.values(), *term_counts.values()]
        term_counts.clear()
        cooccurrences.clear()
        columns = [
            [*entities, *nulls],
            [*kinds, *nulls],
            [*contexts, *nulls],
            terms,
            counts,
        ]
        return pa.record_batch(columns, _OBSERVATION_SCHEMA)

    for batch in batches:
        for text in batch["text"].to_pylist():
            identifiers = find_identifiers(text)
            term_counts.update(_TERM_PATTERN.findall(_mask_spans(text, identifiers)))
            cooccurrences.update(
                _iter_context_terms(text, identifiers, window) if identifiers else ()
            )
            if len(term_counts) + len(cooccurrences) > _COUNTS_PER_TASK:
                yield flush_counts()
    yield flush_counts()


def _iter_context_terms(
    text: str, identifiers: list[Span], window: int
) -> Iterator[tuple]:
    """Yield (entity, kind, context hash, term) for each word near an entity.

    Each word position is yielded once per entity, even if it is near several mentions. The kind is
    None if the position was already yielded for another entity of that kind.
    """
    words = list(_TERM_PATTERN.finditer(_mask_spans(text, identifiers)))
    counted_until = defaultdict(int)
    for kind, start, end in identifiers:
        entity = canonicalize(kind, text[start:end])
        mention_index = bisect_left(words, start, key=lambda word: word.start())
        window_start = max(mention_index - window, 0)
        terms = [
            word[0].lower() for word in words[window_start : mention_index + window]
        ]
        context_hash = xxhash.xxh32_intdigest(" ".join(terms).encode())
        for position, term in enumerate(terms, window_start):
            if position >= counted_until[entity]:
                yield entity, (
                    kind if position >= counted_until[kind] else None
                ), context_hash, term
        counted_until[entity] = counted_until[kind] = mention_index + window


def _collect_terms_by_document(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """Collect the matching (term, entity, replacement) entries for each document key."""

    def extract_distinct_terms(texts: pa.Array) -> list:
        return [
            [
                list(set(map(str.lower, _TERM_PATTERN.findall(text))))
                for text in texts.to_pylist()
            ]
        ]

    texts = documents.select(document_key().alias("key"), "text")
    doc_terms = annotate(
        texts, [sanitize_text()], extract_distinct_terms, "terms array<string>"
    )
    matched_terms = doc_terms.select("key", F.explode("terms").alias("term")).join(
        terms, "term"
    )
    entries = F.collect_set(F.array("term", "entity", "replacement")).alias("entries")
    return stage(matched_terms.groupBy("key").agg(entries))


def _index_replacements_by_term(
    entries: Iterable[Sequence],
) -> dict[str, dict[str | None, str]]:
    """Build a lookup table of replacements, keyed by term and then by entity."""
    table = {}
    for term, entity, replacement in entries:
        table.setdefault(term, {})[entity] = replacement
    return table


def _sanitise_text(
    text: str, table: dict[str, dict[str | None, str]]
) -> tuple[str | None, list[Span]]:
    """Return the redacted text (None if there is nothing to redact) and the redacted spans."""
    spans = find_identifiers(text)
    masked_text = _mask_spans(text, spans)
    entities = {
        None,
        *(canonicalize(kind, text[start:end]) for kind, start, end in spans),
    }
    matched_terms = (
        table.keys() & map(str.lower, _TERM_PATTERN.findall(masked_text))
        if table
        else ()
    )
    replacements = {
        term: table[term][entity]
        for term in matched_terms
        for entity in table[term].keys() & entities
    }
    if replacements:
        words = _TERM_PATTERN.finditer(masked_text)
        spans += [
            Span(TERM, *word.span())
            for word in words
            if word[0].lower() in replacements
        ]

    def get_replacement(kind: str, original: str) -> str:
        return replacements[original.lower()] if kind == TERM else f"[{kind.upper()}]"

    return _replace_spans(text, spans, get_replacement) if spans else None, spans


def _mask_spans(text: str, spans: list[Span]) -> str:
    return _replace_spans(text, spans, lambda kind, original: " " * len(original))


def _replace_spans(
    text: str, spans: list[Span], get_replacement: Callable[[str, str], str]
) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if end > cursor:
            parts += [
                text[cursor:start],
                get_replacement(kind, text[max(start, cursor) : end]),
            ]
            cursor = end
    return "".join(parts) + text[cursor:]
