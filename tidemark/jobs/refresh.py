"""Refresh job: plan all feeds, draft their new tables, assign outcomes, and publish in one commit.

All accounts are refreshed together. Modes, windows, filters and outcomes are columns of a feeds
DataFrame, so the number of Spark jobs does not depend on the number of accounts.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.rules import first_matching_rule
from tidemark.jobs.outcomes import (
    invalid_outcomes,
    is_published,
    log_report,
    with_outcomes,
)
from tidemark.operators.dedup import (
    deduplicate_records,
    dedup_counts,
    with_duplicate_rate,
)
from tidemark.operators.merge import is_outside_window, replace_window, watermark_column
from tidemark.plans.filters import filter_records_by_plan
from tidemark.plans.run_records import TABLE_KEY
from tidemark.plans.settings import configured_feeds, account_feeds_window
from tidemark.plans.windows import STEADY, can_merge, in_mode, is_feed_of, plan_feeds
from tidemark.resources import ALL_RESOURCES, SNAPSHOT_NAMES
from tidemark.schema import Resource
from tidemark.session import checkpoint, run_concurrently, create_empty_df, stage
from tidemark.sources.pulls import Pulls, filter_latest_pulls, read_pulls
from tidemark.storage.formats import FileFormat
from tidemark.storage.segments import (
    prepare_append,
    is_published_parquet,
    locate_merged_segments,
)
from tidemark.storage.warehouse import (
    FORMAT_COLUMNS,
    Run,
    Warehouse,
    has_writable_codec,
)

_FEED_KEY = ["account_id", "resource"]
_STATS_SCHEMA = """
    account_id bigint, resource string, kept_rows bigint, kept_watermark timestamp, fault string
"""


@dataclass(frozen=True)
class RefreshDraft:
    """The unpublished refresh results for one resource.

    `feeds` is the plan with each feed's pull, the expected row count and watermark of its new
    table, and `failure` if it cannot be published. `fresh` holds the pulled records after filtering
    and deduplication.
    """

    resource: Resource
    feeds: DataFrame
    fresh: DataFrame
    started: datetime


def refresh_all(
    accounts: DataFrame,
    resource_configs: DataFrame,
    responses: DataFrame,
    warehouse: Warehouse,
) -> DataFrame:
    """Refresh every configured resource of every account from its latest landed pull.

    Returns the report from `build_refresh_report`, plus an `invalid_config` outcome for each config
    entry of an account with invalid settings. Accounts never affect each other.
    """
    run = warehouse.begin()
    plan = plan_run(configured_feeds(accounts, resource_configs), warehouse)
    planned_names = {
        row.resource for row in plan.select("resource").distinct().collect()
    }
    resources = [
        resource for resource in ALL_RESOURCES if resource.name in planned_names
    ]
    drafts = draft_all(plan, resources or ALL_RESOURCES, responses, warehouse)
    invalid = invalid_outcomes(accounts, resource_configs)
    report = build_refresh_report(drafts, warehouse).unionByName(
        invalid, allowMissingColumns=True
    )
    return publish(drafts, report, run)


def plan_run(
    feeds: DataFrame, warehouse: Warehouse, predicate: Column | None = None
) -> DataFrame:
    """Plan feeds from the warehouse state, optionally filtered by `predicate`.

    In addition to the columns from `plan_feeds`, the plan has the `segments` of each feed's table
    and a `refused` flag, set if any feed of the same account is blocked.
    """
    plan = plan_feeds(feeds, warehouse.run_log())
    located = warehouse.locate(plan if predicate is None else plan.filter(predicate))
    is_refused = F.bool_or(F.isnotnull("blocked")).over(account_feeds_window())
    return stage(located.withColumn("refused", is_refused))


def refresh(
    plan: DataFrame, resources: Sequence[Resource], responses: DataFrame, run: Run
) -> DataFrame:
    """Refresh the planned feeds of `resources` from their latest pulls and return the report."""
    drafts = draft_all(plan, resources, responses, run.warehouse)
    return publish(drafts, build_refresh_report(drafts, run.warehouse), run)


def draft_all(
    plan: DataFrame,
    resources: Sequence[Resource],
    responses: DataFrame,
    warehouse: Warehouse,
) -> list[RefreshDraft]:
    """Build a draft for each resource from the latest pulls of its planned feeds."""
    # Filter out refused accounts first so that their pages are never parsed.
    latest_responses = filter_latest_pulls(
        responses, resources, plan.filter(~F.col("refused"))
    )
    return draft_tables(
        plan, resources, read_pulls(latest_responses, *resources), warehouse
    )


def draft_tables(
    plan: DataFrame, resources: Sequence[Resource], pulls: Pulls, warehouse: Warehouse
) -> list[RefreshDraft]:
    """Build a draft for each resource from `pulls`, which must have at most one pull per feed.

    Only the record schemas differ by resource, so counts are aggregated once for all resources.
    """

    def prepare_records(resource: Resource) -> tuple[Resource, DataFrame, datetime]:
        started = datetime.now(UTC)
        filtered = filter_records_by_plan(
            pulls.records(resource), resource, plan.filter(is_feed_of(resource))
        )
        return (
            resource,
            checkpoint(deduplicate_records(filtered, resource, ["account_id"])),
            started,
        )

    prepared = run_concurrently(plan.sparkSession, prepare_records, resources)
    dates = reduce(
        DataFrame.union,
        (_select_common_columns(df, res, "copies") for res, df, _ in prepared),
    )
    counts = dates.groupBy(*_FEED_KEY).agg(
        *dedup_counts(), F.max("date").alias("fresh_watermark")
    )
    feeds = plan.join(pulls.ends, _FEED_KEY, "left").join(counts, _FEED_KEY, "left")
    if warehouse.versions.committed():
        feeds = stage(feeds)
        stats = _compute_window_stats(feeds, resources, warehouse)
    else:
        stats = compute_stored_stats(plan, resources, warehouse)
    feeds = checkpoint(_with_results(feeds.join(stats, _FEED_KEY, "left")))
    return [
        RefreshDraft(res, feeds.filter(is_feed_of(res)), *rest)
        for res, *rest in prepared
    ]


def _with_results(feeds: DataFrame) -> DataFrame:
    record_count = F.col("output_rows") + F.coalesce("kept_rows", F.lit(0))
    watermark = F.greatest("kept_watermark", "fresh_watermark")
    is_snapshot = F.col("resource").isin(*SNAPSHOT_NAMES)
    failure = first_matching_rule(
        {
            "pull_failed": ~F.col("accepted").eqNullSafe(True),
            "bad_state": in_mode(STEADY)
            & (F.isnull("kept_rows") | F.isnotnull("fault")),
            "empty": F.when(is_snapshot, record_count == 0).otherwise(
                watermark.isNull()
            ),
            "unsupported_codec": ~has_writable_codec(),
        }
    )
    result_columns = {
        "record_count": record_count,
        "most_recent_record_utc": watermark,
        "failure": failure,
    }
    prepared = prepare_append(
        with_duplicate_rate(feeds), F.col("window_start"), keeps_rows=in_mode(STEADY)
    )
    return prepared.withColumns(result_columns)


def compute_stored_stats(
    plan: DataFrame, resources: Sequence[Resource], warehouse: Warehouse
) -> DataFrame:
    """Compute the count and watermark of retained rows for each mergeable feed with stored data.

    `fault` is set if the table is corrupt. For Parquet, only two narrow columns are read. A
    malformed CSV value inside the window is ignored because its row is about to be replaced; a row
    with an unparseable date would be retained forever.
    """

    def inspect_resource(resource: Resource) -> DataFrame:
        mergeable_feeds = plan.filter(can_merge() & is_feed_of(resource))
        rows = warehouse.inspect_feeds(
            resource, mergeable_feeds, "window_start", "stored_rows"
        )
        return _select_common_columns(
            rows, resource, "window_start", "stored_rows", "fault"
        )

    dfs = run_concurrently(
        plan.sparkSession, inspect_resource, _non_snapshot_resources(resources)
    )
    if not dfs:
        return create_empty_df(plan.sparkSession, _STATS_SCHEMA)
    is_retained = is_outside_window(F.col("date"), F.col("window_start"))
    # Group by `fault` first: Spark sorts all rows to aggregate a string, but not to group by one.
    partial_stats = (
        reduce(DataFrame.union, dfs)
        .groupBy(*_FEED_KEY, "stored_rows", "fault", is_retained.alias("stays"))
        .agg(F.count("*").alias("rows"), F.max("date").alias("date"))
    )
    is_retained = F.col("stays")
    return partial_stats.groupBy(*_FEED_KEY).agg(
        F.sum(F.when(is_retained, F.col("rows")).otherwise(0)).alias("kept_rows"),
        F.max(F.when(is_retained, F.col("date"))).alias("kept_watermark"),
        table_error(is_retained, F.sum("rows")).alias("fault"),
    )


def table_error(predicate: Column, row_count: Column | None = None) -> Column:
    """Aggregate inspected rows to the fault of a row matching `predicate`, or a row count mismatch.

    For pre-aggregated rows, pass the aggregate expression for the total count as `row_count`.
    """
    actual = F.count("*") if row_count is None else row_count
    expected = F.max("stored_rows")
    message = F.format_string("%d rows instead of %d", actual, expected)
    return F.coalesce(
        F.min(F.when(predicate, F.col("fault"))), F.when(actual != expected, message)
    )


def _compute_window_stats(
    feeds: DataFrame, resources: Sequence[Resource], warehouse: Warehouse
) -> DataFrame:
    """Like `compute_stored_stats` for feeds joined to their pulls, but skip old Parquet rows.

    A published table's retained count is its recorded row count minus the rows in the window. Older
    rows are needed only if an accepted pull has no fresh rows, as they then supply the watermark.
    """
    needs_watermark = F.col("accepted").eqNullSafe(True) & F.isnull("fresh_watermark")
    can_skip_full_scan = can_merge() & is_published_parquet() & ~needs_watermark
    window_feeds = feeds.filter(can_skip_full_scan)

    def get_count_deltas(resource: Resource) -> DataFrame:
        rows = warehouse.read_windows(
            resource, window_feeds.filter(is_feed_of(resource))
        )
        return rows.select("account_id", F.lit(resource.name), F.lit(-1))

    deltas = run_concurrently(
        feeds.sparkSession, get_count_deltas, _non_snapshot_resources(resources)
    )
    counts = reduce(
        DataFrame.union, deltas, window_feeds.select(*_FEED_KEY, "stored_rows")
    )
    window_stats = counts.groupBy(*_FEED_KEY).agg(
        F.sum("stored_rows").alias("kept_rows")
    )
    full_scan_stats = compute_stored_stats(
        feeds.filter(~can_skip_full_scan), resources, warehouse
    )
    return full_scan_stats.unionByName(window_stats, allowMissingColumns=True)


def _non_snapshot_resources(resources: Sequence[Resource]) -> list[Resource]:
    return [resource for resource in resources if not resource.is_snapshot]


def _select_common_columns(
    df: DataFrame, resource: Resource, *columns: str
) -> DataFrame:
    """Project a resource's rows to a schema shared by all resources."""
    name = F.lit(resource.name).alias("resource")
    date = watermark_column(resource).alias("date")
    return df.select("account_id", name, date, *columns)


def build_refresh_report(
    drafts: Sequence[RefreshDraft], warehouse: Warehouse
) -> DataFrame:
    """Build the report for `drafts`, with one row per feed.

    Each row has the feed's `outcome` and `reason`, its window and the inputs used to compute it,
    `has_gap`, and the row counts before and after deduplication.
    """
    feeds = reduce(DataFrame.unionByName, (draft.feeds for draft in drafts))
    return with_outcomes(feeds, warehouse.versions.folder)


def publish(
    drafts: Sequence[RefreshDraft],
    report: DataFrame,
    run: Run,
    restored: DataFrame | None = None,
) -> DataFrame:
    """Write the tables that the report marks as published, then their run records, and commit.

    Returns the report, which is also logged and saved with the run. `restored` tables, which are
    rolled back to earlier segments, are part of the same commit.
    """
    report = run.save_report(report)
    published = report.filter(is_published())
    resource_formats = (
        published.select("resource", *FORMAT_COLUMNS).distinct().collect()
    )

    def write_draft(draft: RefreshDraft) -> tuple[str, tuple[datetime, datetime]]:
        name = draft.resource.name
        resource_feeds = published.filter(is_feed_of(draft.resource))
        formats = [
            FileFormat(*row[1:]) for row in resource_formats if row.resource == name
        ]
        fresh = draft.fresh.withColumnRenamed("first_seen", "row_id").drop("copies")
        write_tables(draft.resource, resource_feeds, fresh, formats, run)
        return name, (draft.started, max(draft.started, datetime.now(UTC)))

    timings = dict(run_concurrently(report.sparkSession, write_draft, drafts))
    map_args = (
        F.lit(value)
        for name, timing in timings.items()
        for value in (name, list(timing))
    )
    timing = F.create_map(*map_args)[F.col("resource")]
    timestamp_columns = {"run_started_utc": timing[0], "run_completed_utc": timing[1]}
    tables = run.written(published).withColumns(timestamp_columns)
    if restored is not None:
        tables = tables.unionByName(restored, allowMissingColumns=True)
    run.commit(tables)
    log_report(report, run.report_path, timings, run.started)
    return report


def write_tables(
    resource: Resource,
    feeds: DataFrame,
    fresh: DataFrame,
    formats: Sequence[FileFormat],
    run: Run,
) -> None:
    """Write the fresh rows of prepared feeds together with the rows of their merged segments.

    `fresh` has the stored schema; its `row_id` can be any value that serves as a sort tiebreaker.
    """
    feed_columns = (*FORMAT_COLUMNS, "first_row_id")
    rows = fresh.join(feeds.select("account_id", *feed_columns), "account_id")
    if formats and not resource.is_snapshot:
        merged_segments = locate_merged_segments(feeds)
        stored = run.warehouse.read_feeds(
            resource, merged_segments, *feed_columns, "window_start"
        )
        rows = replace_window(stored, rows, resource.watermark, "window_start")
    run.write(resource, rows, formats)


def read_current_rows(
    report: DataFrame, resource: Resource, warehouse: Warehouse
) -> DataFrame:
    """Read the current rows of the feeds in `report`, with an `origin` column."""
    feed_columns = ("outcome", "mode", "window_start")
    feeds = stage(warehouse.locate(report.select(*TABLE_KEY, *feed_columns)))
    rows = warehouse.read_feeds(resource, feeds, *feed_columns)
    return rows.withColumn("origin", row_origin(resource, refreshed=is_published()))


def row_origin(resource: Resource, refreshed: Column) -> Column:
    """Label a row `fresh` if it came from its planned feed's pull, or `stored` if retained."""
    is_retained = in_mode(STEADY) & is_outside_window(
        watermark_column(resource), F.col("window_start")
    )
    return F.when(refreshed & ~is_retained, "fresh").otherwise("stored")
