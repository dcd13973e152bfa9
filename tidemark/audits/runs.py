"""Reports that validate the run log and reconcile it with the stored tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.rules import all_matching_rules, first_matching_rule
from tidemark.functions.time import whole_seconds_between
from tidemark.operators.merge import watermark_column
from tidemark.operators.ordering import with_window_columns
from tidemark.plans.run_records import (
    TABLE_KEY,
    is_valid_run_record,
    is_missing_watermark,
    validation_rules,
)
from tidemark.plans.windows import build_plan
from tidemark.resources import ALL_RESOURCES
from tidemark.schema import Resource
from tidemark.sources.tables import DataDir, open_tables
from tidemark.storage.formats import PARQUET


def run_log_checks(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return one row per validation rule violation in the run log."""
    rules = {**validation_rules(), "rows_without_watermark": is_missing_watermark()}
    failed = F.explode(all_matching_rules(rules)).alias("rule")
    return open_tables(spark, data_dir).run_log.select(
        "run_id", failed, "account_id", "resource"
    )


def run_history_changes(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare each valid run with the previous one for the same table.

    Helps detect drops in record count, watermark regressions and long idle times.
    """
    runs = open_tables(spark, data_dir).run_log.filter(is_valid_run_record())
    watermark = F.col("most_recent_record_utc")
    run_cols = ("run_id", "run_completed_utc", "record_count", "most_recent_record_utc")
    runs_with_previous = with_window_columns(
        runs.select(*TABLE_KEY, "run_started_utc", *run_cols),
        TABLE_KEY,
        ["run_completed_utc", "run_id"],
        before={"previous": F.struct(*run_cols)},
        after={"next_run_id": F.col("run_id")},
    )
    previous_watermark = F.col("previous.most_recent_record_utc")
    idle_seconds = whole_seconds_between(
        "previous.run_completed_utc", "run_started_utc"
    )
    direction_rules = {
        "forward": watermark > previous_watermark,
        "backward": watermark < previous_watermark,
        "same": watermark == previous_watermark,
    }
    return runs_with_previous.select(
        "run_id",
        *TABLE_KEY,
        F.col("previous.run_id").alias("previous_run_id"),
        (F.col("record_count") - F.col("previous.record_count")).alias("count_change"),
        idle_seconds.alias("idle_seconds"),
        first_matching_rule(direction_rules).alias("watermark_move"),
        F.isnull("next_run_id").alias("is_latest"),
    )


def state_reconciliation(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Reconcile each Parquet feed's actual row count and watermark with its latest run record."""
    tables = open_tables(spark, data_dir)

    def compute_stats(resource: Resource) -> DataFrame:
        per_account = tables.stored(resource).groupBy("account_id")
        return per_account.agg(
            F.lit(resource.name).alias("resource"),
            F.count("*").alias("stored_count"),
            F.max(watermark_column(resource)).alias("stored_watermark"),
        )

    stored_stats = reduce(DataFrame.union, map(compute_stats, ALL_RESOURCES))
    no_run = F.isnull("prior_run_id")
    no_rows = F.col("stored_count") == 0
    same_count = F.col("stored_count") == F.col("prior_count")
    same_watermark = F.col("stored_watermark").eqNullSafe(F.col("prior_watermark"))
    state_rules = {
        "new": no_run & no_rows,
        "unrecorded": no_run,
        "data_missing": no_rows,
        "consistent": same_count & same_watermark,
    }
    return (
        build_plan(tables)
        .filter(F.col("output_format") == PARQUET)
        .join(stored_stats, ["account_id", "resource"], "left")
        .fillna(0, "stored_count")
        .select(
            *stored_stats.columns,
            F.col("prior_run_id").alias("run_id"),
            F.col("prior_count").alias("logged_count"),
            F.col("prior_watermark").alias("logged_watermark"),
            first_matching_rule(state_rules, "mismatch").alias("state"),
        )
    )
