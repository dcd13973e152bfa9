"""Validate run records and look up the prior run that each refresh resumes from."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.rules import first_matching_rule
from tidemark.functions.text import is_full_match
from tidemark.operators.latest import get_max_row_per_key
from tidemark.resources import WATERMARKED_NAMES
from tidemark.sources.tables import DataDir, open_tables
from tidemark.storage.formats import CODECS, FORMATS

# Each account has one table and one run history per resource and format.
TABLE_KEY = ("account_id", "resource", "output_format")
RUN_MODES = ("full_refresh", "incremental")
REQUIRED_COLUMNS = (
    "run_id",
    *TABLE_KEY,
    "engine_version",
    "run_mode",
    "run_started_utc",
    "run_completed_utc",
    "record_count",
    "filters_hash",
)


def validation_rules() -> dict[str, Column]:
    """Return the conditions that make a run record invalid, keyed by rule name."""
    count = F.col("record_count")
    watermark = F.col("most_recent_record_utc")
    return {
        "missing_value": F.greatest(*map(F.isnull, REQUIRED_COLUMNS)),
        "bad_label": (
            ~F.col("run_mode").isin(*RUN_MODES)
            | ~F.col("output_format").isin(*FORMATS)
            | ~F.col("compression").isin(*CODECS)
        ),
        "ends_before_start": F.col("run_completed_utc") < F.col("run_started_utc"),
        "negative_count": count < 0,
        "watermark_without_rows": (count == 0) & watermark.isNotNull(),
        "bad_hash": ~is_full_match(F.col("filters_hash"), "[0-9a-f]{64}"),
    }


def is_valid_run_record() -> Column:
    """Check whether a run record violates none of the `validation_rules`."""
    return first_matching_rule(validation_rules()).isNull()


def is_missing_watermark() -> Column:
    """Check whether a run has rows but no watermark to resume from. It may still be valid."""
    return (
        F.col("resource").isin(*WATERMARKED_NAMES)
        & (F.col("record_count") > 0)
        & F.col("most_recent_record_utc").isNull()
    )


def get_latest_run_records(run_log: DataFrame) -> DataFrame:
    """Return the latest run record for each table, whether or not it is valid.

    For a warehouse run log, commit order takes precedence over the recorded timestamps, so that
    clock skew cannot cause a stale record to be selected.
    """
    if "commit_number" not in run_log.columns:
        null_bigint = F.lit(None).cast("bigint")
        run_log = run_log.withColumns(
            {"commit_number": null_bigint, "pull_id": null_bigint}
        )
    return get_max_row_per_key(
        run_log, TABLE_KEY, ("commit_number", "run_completed_utc", "run_id")
    )


def get_prior_runs(run_log: DataFrame) -> DataFrame:
    """Return the latest run record for each table, with non-key columns aliased to `prior_*`."""
    return get_latest_run_records(run_log).select(
        *TABLE_KEY,
        F.col("run_id").alias("prior_run_id"),
        is_valid_run_record().alias("prior_sound"),
        F.col("record_count").alias("prior_count"),
        F.col("most_recent_record_utc").alias("prior_watermark"),
        F.col("filters_hash").alias("prior_hash"),
        F.col("pull_id").alias("prior_pull_id"),
    )


def find_first_free_run_id(run_log: DataFrame, count: int) -> int:
    """Return the first of `count` consecutive unused IDs, after the highest ID that leaves room."""
    upper_bound = 2**63
    while True:
        max_id = (
            run_log.filter(F.col("run_id") <= upper_bound - 1)
            .agg(F.max("run_id"))
            .first()[0]
            or 0
        )
        if upper_bound - max_id > count:
            return max_id + 1
        upper_bound = max_id


def prior_run(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the run record that each table's next refresh would resume from."""
    return get_prior_runs(open_tables(spark, data_dir).run_log).drop("prior_pull_id")
