"""Build the refresh plan: each feed's mode, its window and whether it is blocked."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.rules import first_matching_rule
from tidemark.functions.time import format_cursor, days_before, truncate_to_millis
from tidemark.plans.fingerprint import canonical_filters, conflict_message, fingerprint
from tidemark.plans.run_records import TABLE_KEY, get_prior_runs
from tidemark.plans.settings import configured_feeds, account_feeds_window
from tidemark.reporting import log_findings
from tidemark.schema import Resource
from tidemark.session import checkpoint
from tidemark.sources.tables import DataDir, Tables, open_tables

logger = logging.getLogger(__name__)

FULL_REFRESH = "full_refresh"
BOOTSTRAP = "bootstrap"
STEADY = "steady"


def plan_feeds(feeds: DataFrame, run_log: DataFrame) -> DataFrame:
    """Join feeds to their prior runs and resolve their windows; see `resolve_windows`."""
    fingerprinted = feeds.withColumn("filters_hash", fingerprint())
    return resolve_windows(
        fingerprinted.join(get_prior_runs(run_log), list(TABLE_KEY), "left")
    )


def resolve_windows(feeds: DataFrame) -> DataFrame:
    """Derive each feed's mode and window from its settings and its `prior_*` columns.

    * `mode`: `full_refresh` for non-incremental feeds. Incremental feeds use `bootstrap` until a
      prior run exists, then `steady`. Only a steady run retains stored rows.
    * `blocked`: the reason a steady feed must not run.
    * `anchor`: the prior watermark minus the lookback. Using the watermark instead of wall-clock
      time means that missed runs leave no gaps.
    * `window_start`: the latest of cursor, floor and anchor. It is truncated once, here, to the
      source cursor's millisecond precision so that the pull and the merge use the same boundary.
    * `pull_start`: the earliest change date to include from the pull, in any mode.
    """
    mode = first_matching_rule(
        {
            FULL_REFRESH: ~F.col("incremental"),
            BOOTSTRAP: F.col("prior_run_id").isNull(),
        },
        STEADY,
    )
    blocked_reason = first_matching_rule(
        {
            "bad_run_record": ~F.col("prior_sound"),
            "filter_changed": F.col("prior_hash") != F.col("filters_hash"),
            "no_watermark": F.col("prior_watermark").isNull(),
        }
    )
    is_steady = mode == STEADY
    with_anchor = feeds.withColumns(
        {
            "mode": mode,
            "run_mode": F.when(F.col("incremental"), "incremental").otherwise(
                FULL_REFRESH
            ),
            "blocked": F.when(is_steady, blocked_reason),
            "anchor": F.when(
                is_steady, days_before("prior_watermark", "lookback_days")
            ),
        }
    )
    lower_bound = truncate_to_millis(F.greatest("cursor_date", "floor_utc", "anchor"))
    window_start = F.when(F.col("incremental") & F.col("blocked").isNull(), lower_bound)
    configured_cursor = truncate_to_millis("cursor_date")
    pull_start = F.when(F.col("incremental"), window_start).otherwise(configured_cursor)
    return with_anchor.withColumns(
        {"window_start": window_start, "pull_start": pull_start}
    )


def build_plan(tables: Tables) -> DataFrame:
    """Build the refresh plan for all feeds in a data directory."""
    return plan_feeds(
        configured_feeds(tables.accounts, tables.resource_configs), tables.run_log
    )


def is_feed_of(resource: Resource, output_format: str | None = None) -> Column:
    """Check whether a feed matches the given resource and, optionally, output format."""
    predicate = F.col("resource") == resource.name
    return (
        predicate & (F.col("output_format") == output_format)
        if output_format
        else predicate
    )


def in_mode(mode: str) -> Column:
    """Check whether a planned feed runs in the given mode."""
    return F.col("mode") == mode


def can_merge() -> Column:
    """Check whether a planned feed is in steady mode and not blocked."""
    return in_mode(STEADY) & F.col("blocked").isNull()


def has_lookback_gap() -> Column:
    """Check whether a planned feed's floor limits its lookback, whichever input sets the window."""
    return F.coalesce(
        can_merge() & (F.col("floor_utc") > F.col("anchor")), F.lit(False)
    )


def refresh_plan(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each feed's mode, window and the inputs behind them, without running a refresh."""
    return build_plan(open_tables(spark, data_dir)).select(
        "account_id",
        "resource",
        "mode",
        "blocked",
        "cursor_date",
        "floor_utc",
        "lookback_days",
        F.when(in_mode(STEADY), F.col("prior_watermark")).alias("prior_watermark"),
        "anchor",
        "window_start",
        format_cursor("pull_start").alias("request_cursor"),
    )


def gap_report(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List the feeds whose floor date shortens the lookback or skips changes not yet pulled."""
    gaps = build_plan(open_tables(spark, data_dir)).filter(has_lookback_gap())
    return gaps.select(
        "account_id",
        "resource",
        "floor_utc",
        "anchor",
        F.col("prior_watermark").alias("gap_start"),
        F.col("window_start").alias("gap_end"),
        (F.col("window_start") > F.col("prior_watermark")).alias("skips_new_changes"),
    )


def filter_change_guard(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare each feed's fingerprint with its prior run's; any conflict rejects the account."""
    tables = open_tables(spark, data_dir)
    plan = checkpoint(build_plan(tables))
    has_conflict = F.col("blocked").eqNullSafe("filter_changed")
    message = conflict_message(tables.stored_location()).alias("message")
    log_findings(
        logger,
        "Filter conflict",
        plan.filter(has_conflict).select("account_id", message),
    )
    return plan.select(
        "account_id",
        "resource",
        canonical_filters().alias("canonical_filters"),
        F.col("filters_hash").alias("new_hash"),
        F.col("prior_hash").alias("stored_hash"),
        has_conflict.alias("conflict"),
        F.bool_or(has_conflict).over(account_feeds_window()).alias("account_refused"),
    )
