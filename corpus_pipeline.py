"""Preprocess raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. Every stage
except the last preserves its input columns, regardless of their names. Texts are never truncated,
and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.corpus import configure_for_corpus, read_table, temp_column_name
from tidemark.llm.jaccard_join import drop_near_duplicates
from tidemark.llm.language import fit_language_model, identify_languages
from tidemark.llm.line_dedup import remove_repeated_lines
from tidemark.llm.packing import pack_with_checksums
from tidemark.llm.pii import find_revealing_terms, sanitise
from tidemark.session import STARTUP_SETTINGS, stage

# Set below 0.5 so that documents mixing two known languages are retained.
MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches no language in `lang`.

    Filtering depends only on the text, so rows with a null `lang` can pass and duplicate rows get
    the same result. If no row has a language label to train on, keep all texts containing letters.
    """
    configure_for_corpus(spark)
    prefix = temp_column_name()
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    scored_df = identify_languages(docs, model, prefix=prefix)
    filtered_df = scored_df.filter(F.col(f"{prefix}score") >= MIN_LANGUAGE_SCORE)
    return filtered_df.drop(
        *(name for name in filtered_df.columns if name.startswith(prefix))
    )


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate line sequences, keeping the first occurrence, and drop documents left blank.

    Null, empty and unmodified blank texts are retained. Rows with the same ID and text count as one
    document and are not deduplicated against each other.
    """
    configure_for_corpus(spark)
    removed_count_col = temp_column_name()
    deduped_df = remove_repeated_lines(docs, counter=removed_count_col)
    filtered_df = deduped_df.filter(
        (F.col(removed_count_col) == 0) | F.col("text").rlike(r"\S")
    )
    return _update_n_chars(filtered_df.drop(removed_count_col))


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster.

    Null IDs sort last, ties are broken by text hash, and duplicate rows are reduced to one. Null,
    empty and blank texts never count as duplicates and are always retained.
    """
    configure_for_corpus(spark)
    return drop_near_duplicates(docs)


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact personal identifiers and the terms that reveal them.

    All rows are retained, including duplicates. Null, empty and PII-free texts are unchanged.
    """
    configure_for_corpus(spark)
    spans_col = temp_column_name()
    return _update_n_chars(
        sanitise(docs, find_revealing_terms(docs), spans_col).drop(spans_col)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences, returning one row per piece with its token IDs.

    A null or empty text yields only the end-of-text token. Null document IDs sort first, ties are
    broken by text hash, and duplicate rows are each packed.
    """
    configure_for_corpus(spark)
    return pack_with_checksums(docs)


def _update_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute the `n_chars` column from `text`, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", delete_repeated_lines),
    ("near_duplicates", keep_one_of_each_class),
    ("pii", remove_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table, each reading the previous stage's Parquet output.

    Output is written to `<work_dir>/<stage name>`, or to the shared directory if `work_dir` is unset.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), work_dir and f"{work_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder with documents.parquet")
    parser.add_argument("work_dir", help="new folder for the result of each stage")
    arguments = parser.parse_args()
    builder = SparkSession.builder.appName("corpus pipeline").config(
        map=STARTUP_SETTINGS
    )
    run(builder.getOrCreate(), arguments.data_dir, arguments.work_dir)
