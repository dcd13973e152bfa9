"""Backfill after an outage: apply all pending pulls in order, writing each table only once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.jobs.refresh import compute_stored_stats, write_tables
from tidemark.jobs.scheduled import plan_selected
from tidemark.operators.dedup import deduplicate_records
from tidemark.operators.replay import replay_windows
from tidemark.plans.filters import filter_records_by_plan
from tidemark.plans.windows import can_merge, is_feed_of
from tidemark.resources import PO_LINES
from tidemark.schema import Resource
from tidemark.session import checkpoint, stage
from tidemark.sources.pulls import filter_unapplied_pulls, read_pulls
from tidemark.sources.tables import DataDir, open_tables
from tidemark.storage.formats import PARQUET
from tidemark.storage.segments import prepare_append
from tidemark.storage.warehouse import (
    Run,
    Warehouse,
    get_distinct_formats,
    filter_writable_feeds,
)


def replay_backlog(
    plan: DataFrame, resource: Resource, responses: DataFrame, run: Run
) -> DataFrame:
    """Apply pending pulls for the planned feeds that are mergeable and have valid stored data.

    Each applied pull gets a run record with its `pull_id`. The records are committed together with
    the final tables, so a restarted job never applies a pull twice. Returns one row per pending
    pull with its window, its outcome, and the resulting row count and watermark.
    """
    mergeable_feeds = filter_writable_feeds(plan.filter(can_merge()))
    valid_stats = compute_stored_stats(
        mergeable_feeds, [resource], run.warehouse
    ).filter(F.isnull("fault"))
    feeds = stage(
        mergeable_feeds.join(valid_stats, "account_id", "left_semi").drop(
            "window_start"
        )
    )
    stored_rows = run.warehouse.read_feeds(resource, feeds)

    pulls = read_pulls(filter_unapplied_pulls(responses, feeds), resource)
    unbounded_plan = feeds.withColumn("pull_start", F.lit(None).cast("timestamp"))
    dated_records = pulls.records(resource).filter(F.isnotnull(resource.watermark))
    filtered_records = filter_records_by_plan(dated_records, resource, unbounded_plan)
    records = checkpoint(
        deduplicate_records(filtered_records, resource, ["account_id", "pull_id"])
    )

    change_date = F.col(resource.watermark).alias("date")
    change_dates = records.select("account_id", "pull_id", change_date).unionByName(
        stored_rows.select("account_id", change_date), allowMissingColumns=True
    )
    earliest_start = F.greatest("cursor_date", "floor_utc").alias("earliest_start")
    window_inputs = feeds.select(
        "account_id", "prior_watermark", "lookback_days", earliest_start
    )
    pending_pulls = pulls.ends.select("account_id", "pull_id", "accepted").join(
        window_inputs, "account_id"
    )
    replay_steps = run.save_report(replay_windows(pending_pulls, change_dates))
    _publish(
        replay_steps.filter(F.col("outcome") == "applied"),
        feeds,
        records,
        resource,
        run,
    )
    return replay_steps.drop("replaced_from")


def refresh_backlog_replay(
    spark: SparkSession, data_dir: DataDir, work_dir: str | None = None
) -> DataFrame:
    """Replay all pending purchase-order pulls, deriving each window from the previous result."""
    tables = open_tables(spark, data_dir)
    warehouse = Warehouse.on_top_of(tables, work_dir)
    run = warehouse.begin()
    plan = plan_selected(tables, warehouse, is_feed_of(PO_LINES, PARQUET))
    return replay_backlog(plan, PO_LINES, tables.responses, run)


def _publish(
    applied_pulls: DataFrame,
    feeds: DataFrame,
    records: DataFrame,
    resource: Resource,
    run: Run,
) -> None:
    """Publish all applied pulls as a single overwrite from the earliest window start onward."""
    change_date = F.col(resource.watermark)
    replaced_from = F.col("replaced_from")
    pull_ranges = applied_pulls.select(
        "account_id", "pull_id", "window_start", "replaced_from"
    )
    retained_records = records.join(pull_ranges, ["account_id", "pull_id"]).filter(
        (change_date >= F.col("window_start"))
        & (replaced_from.isNull() | (change_date < replaced_from))
    )
    new_rows = retained_records.selectExpr(
        "first_seen AS row_id", "account_id", *resource.columns
    )
    windows = applied_pulls.groupBy("account_id").agg(
        F.min("window_start").alias("window_start")
    )
    updated_feeds = stage(
        prepare_append(feeds.join(windows, "account_id"), F.col("window_start"))
    )
    write_tables(
        resource, updated_feeds, new_rows, get_distinct_formats(updated_feeds), run
    )

    watermark = F.col("watermark").alias("most_recent_record_utc")
    pull_stats = applied_pulls.select(
        "account_id", "pull_id", "record_count", watermark
    )
    run.commit(
        run.written(updated_feeds.join(pull_stats, "account_id")).sort(
            "account_id", "pull_id"
        )
    )
