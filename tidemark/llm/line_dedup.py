"""Deduplicate runs of lines across a corpus using a suffix array over line ids.

Texts are split on line feeds and lines are matched exactly by a 128-bit hash. The corpus is ordered
by `doc_id`, nulls first, with ties broken by a hash of the text. The suffix array holds only ids;
the texts are read once for hashing and once for rewriting.
"""

from itertools import accumulate, compress

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.corpus import (
    annotate,
    document_key,
    read_table,
    temp_column_name,
    sanitize_text,
)
from tidemark.llm.suffix_array import (
    compute_longest_previous_factors,
    build_suffix_array,
)
from tidemark.session import stage

# Matches two words separated by whitespace and optional punctuation or symbols.
_PHRASE_PATTERN = r"[\p{L}\p{N}][^\p{L}\p{N}\h]*+\h[^\p{L}\p{N}]*+[\p{L}\p{N}]"


def find_repeated_runs(documents: DataFrame) -> DataFrame:
    """Find the maximal runs of lines that also occur starting at an earlier line of the corpus.

    Returns `doc` (a `document_key`) and the zero-based line range `start` to `end` (exclusive).
    Runs that duplicate different sources may overlap.
    """
    return _find_maximal_runs(_hash_lines(documents))


def remove_repeated_lines(
    documents: DataFrame,
    min_chars: int = 30,
    counter: str = "n_removed_lines",
    min_documents: int = 3,
) -> DataFrame:
    """Remove duplicate line runs from `text` and count the removed lines.

    To ignore coincidental matches, a run from `find_repeated_runs` is removed only if it has at
    least `min_chars` characters or covers all of a document's non-blank lines. Duplicate
    multi-word lines found in at least `min_documents` documents are removed regardless of length.

    Blank lines are removed only as part of a longer run, and the first occurrence of a line is
    always kept. All rows and other columns are preserved; a later duplicate of a document ends up
    with empty text. Null and empty texts are unchanged. Rows with the same id and text are treated
    as one document and get the same result. The count is written to the column named by `counter`,
    overwriting it if it exists.
    """
    key_col = temp_column_name()
    runs_col = temp_column_name()
    deduped_col = temp_column_name()
    lines = _hash_lines(documents, min_chars)
    maximal_runs_df = _find_maximal_runs(lines).withColumn(
        "min_chars", F.lit(min_chars)
    )
    boilerplate_df = _find_boilerplate_phrases(lines, min_documents).withColumn(
        "min_chars", F.lit(0)
    )
    runs_by_doc = maximal_runs_df.unionByName(boilerplate_df).groupBy(
        F.col("doc").alias(key_col)
    )
    runs_by_doc = stage(
        runs_by_doc.agg(
            F.collect_list(F.array("start", "end", "min_chars")).alias(runs_col)
        )
    )
    joined_df = documents.withColumn(key_col, document_key()).join(
        runs_by_doc, key_col, "left"
    )

    def deduplicate_batch(texts: pa.Array, runs_per_text: pa.Array) -> list:
        pairs = zip(texts.to_pylist(), runs_per_text.to_pylist())
        return list(zip(*(_delete_runs(text, runs or []) for text, runs in pairs)))

    affected_text = F.when(F.isnotnull(runs_col), sanitize_text()).otherwise("")
    deduped_df = annotate(
        joined_df,
        [affected_text, F.col(runs_col)],
        deduplicate_batch,
        f"{deduped_col} string, {counter} bigint",
    )
    return deduped_df.withColumn("text", F.coalesce(deduped_col, "text")).drop(
        key_col, runs_col, deduped_col
    )


def deduplicate_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's deduplicated text and the number of lines removed."""
    documents = read_table(spark, folder, "documents")
    return remove_repeated_lines(documents.select("doc_id", "text"))


def _hash_lines(documents: DataFrame, min_chars: int = 0) -> DataFrame:
    """Return each line's `doc`, `line` number and hash, flagging phrases under `min_chars`."""
    exploded_lines = F.posexplode(F.split(sanitize_text(), "\n")).alias(
        "line", "content"
    )
    hash_cols = [
        F.xxhash64(F.lit(half), "content").alias(half) for half in ("high", "low")
    ]
    is_short_phrase = (F.length("content") < min_chars) & F.col("content").rlike(
        _PHRASE_PATTERN
    )
    lines = documents.select(document_key().alias("doc"), exploded_lines)
    return stage(
        lines.select(
            "doc", "line", *hash_cols, is_short_phrase.alias("is_short_phrase")
        )
    )


def _find_maximal_runs(lines: DataFrame) -> DataFrame:
    factors_df = compute_longest_previous_factors(
        build_suffix_array(_find_repeated_lines(lines))
    )
    end = (F.col("line") + F.col("length")).alias("end")
    return factors_df.groupBy("doc", end).agg(F.min("line").alias("start"))


def _find_boilerplate_phrases(lines: DataFrame, min_documents: int) -> DataFrame:
    """Find short phrases that occur in at least `min_documents` documents.

    Returns every occurrence after the first as a single-line run.
    """
    phrases_df = lines.filter("is_short_phrase")
    position = F.struct("doc", "line")
    phrase_counts_df = phrases_df.groupBy("high", "low").agg(
        F.count_distinct("doc").alias("documents"), F.min(position).alias("first")
    )
    frequent_df = stage(phrase_counts_df.filter(F.col("documents") >= min_documents))
    duplicates_df = phrases_df.join(frequent_df, ["high", "low"]).filter(
        position != F.col("first")
    )
    return duplicates_df.selectExpr("doc", "line AS start", "line + 1 AS end")


def _find_repeated_lines(lines: DataFrame) -> DataFrame:
    """Return the `doc`, `line` number and id (`symbol`) of each line that occurs more than once."""
    duplicate_hashes_df = (
        lines.groupBy("high", "low").count().filter(F.col("count") > 1)
    )
    ids_df = stage(
        duplicate_hashes_df.withColumn("symbol", F.monotonically_increasing_id())
    )
    symbols_df = lines.join(ids_df, ["high", "low"]).select("doc", "line", "symbol")
    return symbols_df.repartition("doc").distinct()


def _delete_runs(text: str, runs: list[list[int]]) -> tuple[str | None, int]:
    """Return the remaining text (None if unchanged) and the number of deleted lines."""
    lines = text.split("\n")
    char_offsets = [0, *accumulate(map(len, lines))]
    keep_mask, prev_end = [True] * len(lines), 0
    non_blank_indices = [i for i, line in enumerate(lines) if line.strip()]
    for start, end, min_chars in sorted(runs):
        covers_document = (
            bool(non_blank_indices)
            and start <= non_blank_indices[0]
            and non_blank_indices[-1] < end
        )
        if end > prev_end and (
            covers_document or char_offsets[end] - char_offsets[start] >= min_chars
        ):
            start, prev_end = max(start, prev_end), end
            keep_mask[start:end] = [False] * (end - start)
    n_removed = keep_mask.count(False)
    return "\n".join(compress(lines, keep_mask)) if n_removed else None, n_removed
