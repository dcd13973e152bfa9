"""Small test corpora. All texts are synthetic."""

import random

import duckdb

from tidemark.statements import load_statement

DOCUMENT_SCHEMA = "doc_id bigint, text string"


def create_documents(spark, texts):
    """Create a three-partition DataFrame of documents with sequential IDs starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), DOCUMENT_SCHEMA).repartition(3)


def with_conflicting_columns(df, *names):
    """Add columns whose names could collide with an operator's internal columns."""
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in (*names, "odd.name"))
    )


def generate_text(
    seed,
    num_words,
    syllables=("ka", "lo", "mi", "ten", "ur", "sa", "vor", "ne", "di", "pu"),
):
    """Generate sentences of synthetic words built from random syllables."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        + rng.choice([""] * 9 + ["."])
        for _ in range(num_words)
    )


def edge_case_rows(long_words=30_000):
    """Return rows covering nulls, empty, blank and long texts, a duplicate row and an ID collision."""
    return [
        (1, None),
        (2, ""),
        (3, " \n\t"),
        (None, generate_text(1, 30)),
        (None, None),
        (4, generate_text(2, 30)),
        (4, generate_text(2, 30)),
        (5, generate_text(3, 30)),
        (5, generate_text(4, 30)),
        (-(2**63), "\x00 😀"),
        (2**63 - 1, generate_text(5, long_words)),
    ]


def create_edge_case_documents(spark, *extra_columns):
    """Create a DataFrame from `edge_case_rows` with extra, potentially conflicting columns."""
    return with_conflicting_columns(
        spark.createDataFrame(edge_case_rows(), DOCUMENT_SCHEMA), *extra_columns
    )


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def run_reference_sql(job_name, data_dir, table):
    """Run a job's reference SQL in DuckDB against one table in `data_dir` and return the rows."""
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return conn.sql(load_statement(job_name)).fetchall()


def reference_components(num_nodes, edges):
    """Map each node to the lowest node ID in its connected component."""
    labels = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return dict(enumerate(labels))
