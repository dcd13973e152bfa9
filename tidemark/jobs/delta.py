"""Incremental append using a change-number cursor, for resources that cannot be pulled by date."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.errors import ConfigurationError
from tidemark.jobs.scheduled import plan_selected
from tidemark.layout import compact
from tidemark.plans.filters import in_scope
from tidemark.plans.windows import is_feed_of
from tidemark.reporting import log_findings
from tidemark.resources import ODOMETER
from tidemark.schema import Resource
from tidemark.session import checkpoint, stage
from tidemark.sources.pulls import read_pulls
from tidemark.sources.tables import DataDir, filter_by_resources, open_tables
from tidemark.storage.consumed import unconsumed
from tidemark.storage.formats import PARQUET
from tidemark.storage.segments import prepare_append, locate_merged_segments
from tidemark.storage.warehouse import (
    FORMAT_COLUMNS,
    Run,
    Warehouse,
    get_distinct_formats,
    filter_writable_feeds,
)

logger = logging.getLogger(__name__)

CHANGE_NUMBER = "last_change_record_id"


def append_changes(
    plan: DataFrame, resource: Resource, responses: DataFrame, run: Run
) -> DataFrame:
    """Append the distinct records from all accepted pulls that are newer than the feed's cursor.

    A feed's `cursor_id` is the maximum change number in its table, so it advances in the same
    commit as the rows and reruns are idempotent. Only pulls with unconsumed responses are parsed.
    Returns the new rows with the cursor used to select them.
    """
    if (
        not resource.is_snapshot
        or not plan.filter(F.isnotnull("cursor_date")).isEmpty()
    ):
        raise ConfigurationError(
            f"{resource.name} has a date cursor, which cannot be combined with a change number."
        )
    settings = plan.select("account_id", "scope", "compression")
    feed_responses = filter_by_resources(responses, [resource]).join(
        settings, "account_id"
    )
    ledger_path = f"{run.warehouse.versions.folder}/appended_{resource.name}_pulls"
    with unconsumed(
        feed_responses, ledger_path, "scope", "compression"
    ) as pending_responses:
        pulls = read_pulls(pending_responses, resource)
        log_findings(logger, "Pull rejected", pulls.rejected())
        pulled_feeds = stage(plan.join(pulls.ends, "account_id", "left_semi"))
        feeds = _with_cursors(pulled_feeds, resource, run)
        change_number = F.col(CHANGE_NUMBER)
        cursor = F.col("cursor_id")
        cursors = feeds.select("account_id", "scope", "cursor_id")
        records = pulls.records(resource).join(cursors, "account_id")
        new_records = records.filter(
            in_scope(resource)
            & F.coalesce(change_number > cursor, change_number.isNotNull())
        )
        changes = checkpoint(
            new_records.select("account_id", "cursor_id", *resource.columns).distinct()
        )
        _append(changes.drop("cursor_id"), feeds, resource, run)
    return changes


def record_id_delta(
    spark: SparkSession, data_dir: DataDir, work_dir: str | None = None
) -> DataFrame:
    """Append and return the odometer readings with a change number above the stored maximum."""
    tables = open_tables(spark, data_dir)
    warehouse = Warehouse.on_top_of(tables, work_dir)
    run = warehouse.begin()
    plan = plan_selected(tables, warehouse, is_feed_of(ODOMETER, PARQUET))
    changes = append_changes(plan, ODOMETER, tables.responses, run)
    return compact(changes, ODOMETER, "account_id", "cursor_id")


def _with_cursors(feeds: DataFrame, resource: Resource, run: Run) -> DataFrame:
    rows_by_account = run.warehouse.read_feeds(resource, feeds).groupBy("account_id")
    stored_stats = rows_by_account.agg(
        F.max(CHANGE_NUMBER).alias("cursor_id"),
        F.count("*").alias("old_rows"),
        F.max("row_id").alias("last_old_id"),
    )
    return stage(
        feeds.join(stored_stats, "account_id", "left").fillna(
            0, ["old_rows", "last_old_id"]
        )
    )


def _append(changes: DataFrame, feeds: DataFrame, resource: Resource, run: Run) -> None:
    added_counts = changes.groupBy("account_id").agg(F.count("*").alias("added_rows"))
    null_timestamp = F.lit(None).cast("timestamp")
    updated_feeds = stage(
        prepare_append(
            filter_writable_feeds(feeds).join(added_counts, "account_id"),
            before=null_timestamp,
        )
    )
    formats = get_distinct_formats(updated_feeds)
    if not formats:
        return
    passthrough_columns = (*FORMAT_COLUMNS, "first_row_id")
    new_rows = (
        changes.withColumn("row_id", F.monotonically_increasing_id())
        .join(
            updated_feeds.select("account_id", "last_old_id", *passthrough_columns),
            "account_id",
        )
        .withColumn("row_id", F.try_add("last_old_id", F.col("row_id") + 1))
        .drop("last_old_id")
    )
    stored_rows = run.warehouse.read_feeds(
        resource, locate_merged_segments(updated_feeds), *passthrough_columns
    )
    run.write(resource, stored_rows.unionByName(new_rows), formats)
    run_record_columns = {
        "run_mode": F.lit("incremental"),
        "record_count": F.col("old_rows") + F.col("added_rows"),
        "most_recent_record_utc": null_timestamp,
        "pull_id": F.col("prior_pull_id"),
    }
    run.commit(run.written(updated_feeds.withColumns(run_record_columns)))
