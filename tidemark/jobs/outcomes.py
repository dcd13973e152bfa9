"""Build and log the refresh report, which gives each feed's outcome and the reason for it."""

import logging
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.rules import first_matching_rule
from tidemark.plans.fingerprint import conflict_message
from tidemark.plans.settings import validate_accounts, account_feeds_window
from tidemark.plans.windows import has_lookback_gap
from tidemark.reporting import log_findings

logger = logging.getLogger(__name__)

PUBLISHED = "published"
# These columns describe the new table, so they are null unless it is published.
_RESULT_COLUMNS = ("run_mode", "record_count", "most_recent_record_utc")


def is_published() -> Column:
    """Return a predicate matching the feeds in a report whose new table was published."""
    return F.col("outcome") == PUBLISHED


def with_outcomes(feeds: DataFrame, location: str) -> DataFrame:
    """Derive each drafted feed's `outcome` from its `failure`, for tables stored at `location`.

    A blocked feed blocks its entire account. Otherwise, an account's feeds are evaluated in config
    order, and those after the first failure are skipped.
    """
    failed_feed = F.when(F.isnotnull("failure"), F.struct("config_id", "resource"))
    is_after_failure = F.col("config_id") > F.col("first_failed.config_id")
    outcome_override = first_matching_rule(
        {"blocked": F.col("refused"), "skipped": is_after_failure}
    )
    result_columns = {
        name: F.when(is_published(), F.col(name)) for name in _RESULT_COLUMNS
    }
    return (
        feeds.withColumn(
            "first_failed", F.min(failed_feed).over(account_feeds_window())
        )
        .withColumn(
            "outcome", F.coalesce(outcome_override, "failure", F.lit(PUBLISHED))
        )
        .withColumns(
            {
                "reason": _failure_reason(location),
                "has_gap": has_lookback_gap(),
                **result_columns,
            }
        )
        .drop("first_failed", "failure")
    )


def invalid_outcomes(accounts: DataFrame, resource_configs: DataFrame) -> DataFrame:
    """Return report rows for the resource configs whose account is unknown or invalid."""
    broken_rules = F.array_join("broken_rules", ", ").alias("reason")
    reasons = validate_accounts(accounts, resource_configs).select(
        "account_id", broken_rules
    )
    return (
        resource_configs.select("config_id", "account_id", "resource")
        .join(reasons, "account_id", "left")
        .fillna("unknown_account", "reason")
        .filter(F.col("reason") != "")
        .withColumn("outcome", F.lit("invalid_config"))
    )


def log_report(
    report: DataFrame,
    report_path: str,
    timings: Mapping[str, Sequence[datetime]],
    started_at: datetime,
) -> None:
    """Log totals, resource timings, failures and lookback gaps for the report at `report_path`."""
    if logger.isEnabledFor(logging.INFO):
        sum_aggs = (
            F.sum(name) for name in ("input_rows", "output_rows", "record_count")
        )
        totals = (
            report.groupBy("resource", "outcome").agg(F.count("*"), *sum_aggs).fillna(0)
        )
        message = "%s, %s: %d feeds; %d rows pulled, %d after removing repeats, %d in new tables"
        for row in sorted(totals.filter(F.col("resource").isin(*timings)).collect()):
            logger.info(message, *row)
        for name, (start, end) in timings.items():
            logger.info("%s took %.1f s", name, (end - start).total_seconds())
        logger.info(
            "The run took %.1f s", (datetime.now(UTC) - started_at).total_seconds()
        )
    feed_key = ("account_id", "resource")
    failures = report.filter(~is_published()).select(*feed_key, "outcome", "reason")
    log_findings(logger, "Feed not refreshed", failures, report_path)
    gaps = report.filter("has_gap").select(
        *feed_key, "floor_utc", "prior_watermark", "window_start"
    )
    log_findings(logger, "The floor cuts into the lookback", gaps, report_path)


def _failure_reason(location: str) -> Column:
    """Build a message explaining why a feed was not published and how to fix it."""
    outcome = F.col("outcome")
    block_reason = F.col("blocked")
    cannot_resume_message = F.format_string(
        "Run %d cannot be resumed: %s.", "prior_run_id", block_reason
    )
    rejected_pull_message = F.format_string(
        "Pull %d breaks at page %d: %s.", "pull_id", "end_page", "end_reason"
    )
    corrupt_file_message = F.format_string(
        "The stored CSV file is corrupt (%s). Restore it, or bootstrap the feed again.",
        "fault",
    )
    return (
        F.when(block_reason == "filter_changed", conflict_message(F.lit(location)))
        .when(block_reason.isNotNull(), cannot_resume_message)
        .when(outcome == "blocked", "Another feed of the account is blocked.")
        .when(
            outcome == "skipped",
            F.format_string("%s failed first.", "first_failed.resource"),
        )
        .when(F.isnull("pull_id"), "No pull has landed.")
        .when(outcome == "pull_failed", rejected_pull_message)
        .when(F.isnotnull("fault"), corrupt_file_message)
        .when(
            outcome == "bad_state",
            "The prior run's table is gone. Bootstrap the feed again.",
        )
        .when(outcome == "empty", "The new table would have no rows or no change date.")
        .when(
            outcome == "unsupported_codec",
            F.format_string("Cannot write %s.", "compression"),
        )
    )
