"""Refresh tables as pages arrive, applying a pull only once it is complete.

Decoded pages are appended to one table, and a second stores a summary of each pull. After each
batch, the affected pulls are re-evaluated using only the page metadata of the batches since their
first page, and each account's latest usable pull is applied. A table therefore depends only on
which pages have arrived, not on arrival order or batch boundaries.
"""

import hashlib
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.functions.records import packed_field
from tidemark.jobs.convert import republish
from tidemark.jobs.refresh import (
    build_refresh_report,
    draft_tables,
    row_origin,
    plan_run,
    publish,
)
from tidemark.layout import compact
from tidemark.operators.latest import get_max_row_per_key, get_min_row_per_key
from tidemark.operators.merge import watermark_column
from tidemark.plans.filters import FILTER_COLUMNS, matches_feed_filters
from tidemark.plans.run_records import TABLE_KEY, get_prior_runs
from tidemark.plans.settings import configured_feeds
from tidemark.plans.windows import can_merge, is_feed_of
from tidemark.resources import ENGINE_HOURS, PO_LINES
from tidemark.schema import Resource
from tidemark.session import stage
from tidemark.sources.pulls import (
    PAGE_KEY,
    PULL_KEY,
    Pulls,
    chosen_pages,
    filter_unapplied_pulls,
    response_priority_order,
    find_pull_ends,
)
from tidemark.sources.tables import DataDir, Tables, open_tables
from tidemark.storage.batches import AppendTable, KeyedTable
from tidemark.storage.formats import PARQUET
from tidemark.storage.segments import prepare_append
from tidemark.storage.versions import Versions
from tidemark.storage.warehouse import Run, Warehouse, filter_writable_feeds
from tidemark.streaming.runner import StreamJob

# The key includes `batch_id` because a response redelivered in a later batch is stored again.
_STORED_PAGE_KEY = ["response_id", "batch_id"]
_FEED_KEY = ["account_id", "resource"]
# `last_batch` is the last batch to add a page the pull uses; like `usable`, null unless accepted.
_SUMMARY_SCHEMA = """
    account_id bigint, resource string, pull_id bigint, usable boolean, first_batch bigint,
    last_batch bigint
"""


class StreamingRefresh:
    """Keeps one resource's Parquet tables in sync with a stream of landed responses.

    For a snapshot resource, all its `feeds` are covered; otherwise only unblocked steady-state
    feeds with stored rows. The plan is persisted when the job first starts, so every pull is
    applied with the same window to the same original table. Use a new job folder to replan.
    """

    def __init__(
        self, feeds: DataFrame, resource: Resource, warehouse: Warehouse, job: StreamJob
    ):
        self.resource = resource
        self.warehouse = warehouse
        self.job = job
        spark = warehouse.spark
        plans = Versions(spark, job.path(f"{resource.name}/plan"))
        if not plans.committed():
            version = plans.begin()
            self._new_plan(feeds).write.parquet(plans.path(version))
            plans.commit(version)
        self.plan = spark.read.parquet(plans.path(plans.committed()[0]))
        self._summaries = KeyedTable(
            spark,
            job.path(f"{resource.name}/pulls"),
            StructType.fromDDL(_SUMMARY_SCHEMA),
            list(PULL_KEY),
            F.col("account_id"),
        )

    def run(self, responses: DataFrame) -> None:
        """Run the streaming query, applying responses as they arrive."""
        self.job.run(self.resource.name, responses, self.apply_batch)

    def apply_batch(self, responses: DataFrame, batch_id: int) -> None:
        """Store a batch's pages and publish the affected tables in a single commit."""
        job_hash = hashlib.sha256(
            self.job.path(self.resource.name).encode()
        ).hexdigest()[:8]
        label = f"-stream-{job_hash}-batch-{batch_id}"
        if self.warehouse.has_run(label):
            return
        run = self.warehouse.begin(label)
        pages = self._store_pages(responses, batch_id)
        accounts = self._summarise(pages, batch_id).select("account_id")
        usable_pulls = self._summaries.lookup(accounts).filter("usable")
        latest_pulls = stage(get_max_row_per_key(usable_pulls, _FEED_KEY, ["pull_id"]))

        feeds = self._with_applied_pull(
            self.plan.join(accounts, "account_id", "left_semi")
        )
        feeds = feeds.join(
            latest_pulls.select(*PULL_KEY, "last_batch"), _FEED_KEY, "left"
        )
        pull_changed = ~F.col("pull_id").eqNullSafe(F.col("applied_pull_id"))
        stale_feeds = stage(
            feeds.filter(pull_changed | (F.col("last_batch") == batch_id))
        )
        if not stale_feeds.isEmpty():
            stored, resolved = _resolve_stored_pulls(
                pages, latest_pulls.join(stale_feeds, list(PULL_KEY), "left_semi")
            )
            selected_pages = stored.join(resolved.pages, _STORED_PAGE_KEY, "left_semi")
            self._publish(stale_feeds, Pulls(selected_pages, resolved.ends), run)

    def read(self) -> DataFrame:
        """Read the covered feeds' rows, with each row's `origin` and the applied `pull_id`."""
        located = self._with_applied_pull(self.warehouse.locate(self.plan))
        feeds = stage(located.withColumnRenamed("applied_pull_id", "pull_id"))
        rows = self.warehouse.read_feeds(
            self.resource, feeds, "pull_id", "mode", "window_start"
        )
        return rows.withColumn(
            "origin", row_origin(self.resource, refreshed=F.isnotnull("pull_id"))
        )

    def _new_plan(self, feeds: DataFrame) -> DataFrame:
        """Plan the covered feeds, adding each original table's row count and watermark.

        `keeps_dated_rows` is true if even an empty pull would leave the feed with a usable table.
        """
        resource = self.resource
        watermark = watermark_column(self.resource)
        is_covered = is_feed_of(resource, PARQUET) & (
            can_merge() | resource.is_snapshot
        )
        plan = filter_writable_feeds(plan_run(feeds, self.warehouse, is_covered))
        if not resource.is_snapshot:
            # Republish once up front the rows that every pull would otherwise have to rewrite.
            prepared = prepare_append(plan, F.col("window_start"))
            feeds_to_rewrite = prepared.filter(
                ~F.array_size("merged_segments").eqNullSafe(0)
            )
            republish(feeds_to_rewrite, resource, self.warehouse, renumbered=True)
            plan = stage(self.warehouse.locate(plan))
        stored = self.warehouse.read_feeds(resource, plan, "window_start")
        original_stats = stored.groupBy("account_id").agg(
            F.count("*").alias("original_count"),
            F.max(watermark).alias("original_watermark"),
            F.bool_or(watermark < F.col("window_start")).alias("keeps_dated_rows"),
        )
        return plan.join(
            original_stats, "account_id", "left" if resource.is_snapshot else "inner"
        )

    def _store_pages(self, responses: DataFrame, batch_id: int) -> AppendTable:
        """Append a batch's decoded pages to the page table, marked `usable` if they yield rows."""

        def matches_filters(item: Column) -> Column:
            return matches_feed_filters(
                self.resource, partial(packed_field, item, self.resource)
            )

        decoded = chosen_pages(
            filter_unapplied_pulls(responses, self.plan), self.resource
        )
        filters = self.plan.select("account_id", "keeps_dated_rows", *FILTER_COLUMNS)
        pages = decoded.join(filters, "account_id").select(
            *decoded.columns,
            (F.col("keeps_dated_rows") | F.exists("items", matches_filters)).alias(
                "usable"
            ),
            F.lit(batch_id).cast("bigint").alias("batch_id"),
        )
        folder = self.job.path(f"{self.resource.name}/pages")
        table = AppendTable(self.warehouse.spark, folder, pages.schema)
        table.write(pages, batch_id)
        return table

    def _summarise(self, pages: AppendTable, batch_id: int) -> DataFrame:
        """Upsert the summaries of the pulls in a batch and return those pulls."""
        incoming = stage(pages.read_from(batch_id).select(*PULL_KEY).distinct())
        existing = self._summaries.lookup(incoming, before=batch_id).select(
            *PULL_KEY, "first_batch"
        )
        affected = stage(
            incoming.join(existing, list(PULL_KEY), "left").fillna(
                batch_id, "first_batch"
            )
        )
        per_pull = (
            _resolve_stored_pulls(pages, affected)[1].walked_pages().groupBy(*PULL_KEY)
        )
        stats = per_pull.agg(
            F.expr("bool_or(usable) usable"), F.expr("max(batch_id) last_batch")
        )
        self._summaries.upsert(affected.join(stats, list(PULL_KEY), "left"), batch_id)
        return affected

    def _with_applied_pull(self, feeds: DataFrame) -> DataFrame:
        """Add `applied_pull_id`, which is null while a feed has its original table."""
        latest_runs = get_prior_runs(
            self.warehouse.run_log().filter(F.isnotnull("commit_number"))
        )
        applied = latest_runs.select(
            *TABLE_KEY, F.col("prior_pull_id").alias("applied_pull_id")
        )
        joined = feeds.join(applied, list(TABLE_KEY), "left")
        return joined.withColumn(
            "applied_pull_id", F.nullif("applied_pull_id", "prior_pull_id")
        )

    def _publish(self, stale_feeds: DataFrame, pulls: Pulls, run: Run) -> None:
        """Apply each stale feed's pull, or roll back to its original table if it has none.

        A rollback happens when a late first attempt invalidates a pull applied from its retry.
        """
        plan = stale_feeds.filter(F.isnotnull("pull_id")).drop("pull_id")
        original_values = {
            "record_count": F.coalesce("original_count", F.lit(0)),
            "most_recent_record_utc": F.col("original_watermark"),
            "pull_id": F.col("prior_pull_id"),
        }
        restored = stale_feeds.filter(F.isnull("pull_id")).withColumns(original_values)
        drafts = draft_tables(plan, [self.resource], pulls, self.warehouse)
        publish(drafts, build_refresh_report(drafts, self.warehouse), run, restored)


def stream_refresh(
    spark: SparkSession, data_dir: DataDir, job: StreamJob | None = None
) -> DataFrame:
    """Replace the purchase-order lines in the refresh window whenever a newer pull completes."""
    rows = _run_streaming_refresh(
        open_tables(spark, data_dir), PO_LINES, job or StreamJob.trial(spark)
    )
    return compact(rows, PO_LINES, "account_id", "origin")


def stream_snapshot_refresh(
    spark: SparkSession, data_dir: DataDir, job: StreamJob | None = None
) -> DataFrame:
    """Replace an account's engine hours snapshot whenever a newer non-empty pull completes."""
    rows = _run_streaming_refresh(
        open_tables(spark, data_dir), ENGINE_HOURS, job or StreamJob.trial(spark)
    )
    return compact(rows, ENGINE_HOURS, "account_id", "pull_id")


def _run_streaming_refresh(
    tables: Tables, resource: Resource, job: StreamJob
) -> DataFrame:
    feeds = configured_feeds(tables.accounts, tables.resource_configs)
    warehouse = Warehouse.on_top_of(tables, job.path("warehouse"))
    refresh = StreamingRefresh(feeds, resource, warehouse, job)
    refresh.run(tables.response_stream(job.files_per_batch))
    return refresh.read()


def _resolve_stored_pulls(
    pages: AppendTable, pulls: DataFrame
) -> tuple[DataFrame, Pulls]:
    """Return the pages since the earliest `first_batch`, and `pulls` resolved without `items`."""
    first_batch = pulls.agg(F.min("first_batch")).first()[0]
    stored = pages.read([]) if first_batch is None else pages.read_from(first_batch)
    page_metadata = stored.drop("items").join(pulls, list(PULL_KEY), "left_semi")
    selected_pages = stage(
        get_min_row_per_key(
            page_metadata, PAGE_KEY, [*response_priority_order(), "batch_id"]
        )
    )
    return stored, Pulls(selected_pages, stage(find_pull_ends(selected_pages)))
