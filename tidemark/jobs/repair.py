"""Repair jobs: re-bootstrap stuck feeds and backfill history."""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.rules import first_matching_rule
from tidemark.jobs.convert import get_inherited_run_metadata, compute_table_stats
from tidemark.jobs.outcomes import is_published
from tidemark.jobs.refresh import refresh, refresh_all, read_current_rows, table_error
from tidemark.jobs.scheduled import plan_selected
from tidemark.layout import compact
from tidemark.operators.dedup import deduplicate_records
from tidemark.operators.merge import is_outside_window, replace_window
from tidemark.operators.ordering import number_sorted_rows
from tidemark.plans.run_records import TABLE_KEY
from tidemark.plans.windows import STEADY, in_mode, is_feed_of, resolve_windows
from tidemark.reporting import log_findings
from tidemark.resources import PO_LINES, RESOURCES_BY_NAME, VEHICLES, get_resource
from tidemark.schema import Resource
from tidemark.session import checkpoint, run_concurrently, create_empty_df, stage
from tidemark.sources.pulls import filter_latest_pulls, read_pulls
from tidemark.sources.tables import DataDir, open_tables
from tidemark.storage.formats import DEFAULT_CODEC, PARQUET
from tidemark.storage.segments import prepare_overwrite
from tidemark.storage.warehouse import (
    FORMAT_COLUMNS,
    Run,
    Warehouse,
    get_distinct_formats,
)

logger = logging.getLogger(__name__)

_FEED_KEY = ["account_id", "resource"]


def rebootstrap(
    plan: DataFrame, resource: Resource, responses: DataFrame, run: Run
) -> DataFrame:
    """Refresh planned feeds as if they had never run, and return the report.

    The new run records have the current fingerprints, so the next run is not blocked. Nothing is
    deleted: old records remain in the log, and the segments in `plan` still point to the old tables.
    """
    resets = {"prior_run_id": F.lit(None).cast("bigint"), "refused": F.lit(False)}
    return refresh(
        resolve_windows(plan.withColumns(resets)), [resource], responses, run
    )


def rebootstrap_after_filter_change(
    spark: SparkSession,
    data_dir: DataDir,
    work_dir: str | None = None,
    resource: str = VEHICLES.name,
) -> DataFrame:
    """Reload Parquet feeds whose filters changed, and return their `archived` and `live` rows."""
    tables = open_tables(spark, data_dir)
    selected = get_resource(resource)
    warehouse = Warehouse.on_top_of(tables, work_dir)
    run = warehouse.begin()
    filter_changed = is_feed_of(selected, PARQUET) & (
        F.col("blocked") == "filter_changed"
    )
    plan = plan_selected(tables, warehouse, filter_changed)
    report = rebootstrap(plan, selected, tables.responses, run)
    archived = warehouse.read_feeds(selected, plan)
    live = read_current_rows(report.filter(is_published()), selected, warehouse)
    return compact(
        archived, selected, "account_id", "'archived' AS location"
    ).unionByName(compact(live, selected, "account_id", "'live' AS location"))


def find_stuck_feeds(
    plan: DataFrame, resources: Sequence[Resource], warehouse: Warehouse
) -> DataFrame:
    """Return the planned steady-state feeds that are blocked or have missing or corrupt data.

    A new pull cannot recover these feeds. The result includes `reason` and `archived_rows`.
    """

    def inspect_resource(resource: Resource) -> DataFrame:
        feed_columns = ("resource", "window_start", "stored_rows")
        rows = warehouse.inspect_feeds(
            resource, plan.filter(is_feed_of(resource)), *feed_columns
        )
        is_retained = is_outside_window(
            F.col(resource.watermark), F.col("window_start")
        )
        return rows.groupBy(*_FEED_KEY).agg(F.count("*"), table_error(is_retained))

    spark = plan.sparkSession
    stats = run_concurrently(
        spark, inspect_resource, (res for res in resources if not res.is_snapshot)
    )
    schema = "account_id bigint, resource string, archived_rows bigint, fault string"
    feeds = plan.join(
        reduce(DataFrame.union, stats, create_empty_df(spark, schema)),
        _FEED_KEY,
        "left",
    )
    error_rules = {
        "data_missing": F.isnull("archived_rows"),
        "corrupt_file": F.isnotnull("fault"),
    }
    reason = F.coalesce("blocked", first_matching_rule(error_rules))
    return feeds.withColumn("reason", reason).filter(F.isnotnull("reason"))


def recover_stuck_feeds(
    spark: SparkSession,
    data_dir: DataDir,
    work_dir: str | None = None,
    resources: Sequence[str] = tuple(RESOURCES_BY_NAME),
) -> DataFrame:
    """Archive the state of blocked, missing or corrupt feeds, then refresh their accounts.

    The stuck feeds bootstrap immediately or as soon as a valid pull lands. Archived state remains
    readable through `Warehouse.archived_tables` and `Warehouse.archived_runs`. Returns a row for
    each feed of those accounts, with the mode of its next run.
    """
    tables = open_tables(spark, data_dir)
    selected = [get_resource(name) for name in resources]
    warehouse = Warehouse.on_top_of(tables, work_dir)
    run = warehouse.begin()
    plan = plan_selected(
        tables, warehouse, in_mode(STEADY) & F.col("resource").isin(*resources)
    )
    run_counts = (
        warehouse.run_log().groupBy(*TABLE_KEY).agg(F.count("*").alias("archived_runs"))
    )
    stuck = stage(
        find_stuck_feeds(plan, selected, warehouse).join(run_counts, list(TABLE_KEY))
    )
    if not stuck.isEmpty():
        warehouse.set_aside(stuck, run)

    accounts, resource_configs = (
        settings.join(stuck, "account_id", "left_semi")
        for settings in (tables.accounts, tables.resource_configs)
    )
    report = refresh_all(accounts, resource_configs, tables.responses, warehouse)
    count_columns = ["archived_rows", "archived_runs"]
    result_columns = ["record_count", "most_recent_record_utc"]
    next_modes = plan_selected(tables, warehouse, F.lit(True)).selectExpr(
        *_FEED_KEY, "mode AS next_mode"
    )
    recovered = stage(
        stuck.select(*_FEED_KEY, "reason", *count_columns)
        .join(report.select(*_FEED_KEY, "outcome", *result_columns), _FEED_KEY, "right")
        .join(next_modes, _FEED_KEY)
        .fillna(0, count_columns)
    )
    outcomes = recovered.filter(F.isnotnull("reason")).select(
        *_FEED_KEY, "reason", "outcome"
    )
    log_findings(logger, "Stuck feed set aside", outcomes)
    return recovered


def backfill(
    resource: Resource, responses: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Replace all Parquet history that each account's latest pull covers, and publish the tables.

    The window starts at the pull's earliest change. Tables are fully rewritten in stable watermark
    order with their existing codec. A changed table with a valid run record gets a new one so that
    its refreshes can continue. Returns the rows with their `origin` and `position` in the account.
    """
    run = warehouse.begin()
    date = F.col(resource.watermark)
    pulls = read_pulls(filter_latest_pulls(responses, [resource]), resource)
    dated_records = pulls.records(resource).filter(date.isNotNull())
    deduplicated = deduplicate_records(dated_records, resource, ["account_id"])
    fresh = checkpoint(
        deduplicated.withColumnRenamed("first_seen", "row_id").drop("copies")
    )
    windows = stage(fresh.groupBy("account_id").agg(F.min(date).alias("window_start")))
    stored = warehouse.read(resource)

    def merge_rows(metadata: DataFrame, *extra_columns: str) -> DataFrame:
        """Merge fresh and stored rows. Stored rows are joined once, as each join may shuffle them."""
        lookup = metadata.select("account_id", "window_start", *extra_columns)
        incoming = (
            fresh.join(lookup.drop("window_start"), "account_id")
            if extra_columns
            else fresh
        )
        stored_with_window = stored.join(lookup, "account_id", "left")
        return replace_window(
            stored_with_window, incoming, resource.watermark, "window_start"
        )

    parquet_runs = get_inherited_run_metadata(resource, warehouse, PARQUET).filter(
        F.col("prior_format") == PARQUET
    )
    key_columns = {"resource": F.lit(resource.name), "output_format": F.lit(PARQUET)}
    tables = warehouse.locate(
        compute_table_stats(merge_rows(windows), resource).withColumns(key_columns)
    )
    codec = F.coalesce(F.get("segments", 0)["codec"], F.lit(DEFAULT_CODEC))
    changed_tables = windows.join(parquet_runs, "account_id", "left")
    tables = tables.withColumn("compression", codec).join(
        changed_tables, "account_id", "left"
    )
    tables = stage(run.written(prepare_overwrite(tables)))
    merged = merge_rows(tables, *FORMAT_COLUMNS)
    run.write(
        resource,
        merged.withColumn("first_row_id", F.lit(1)),
        get_distinct_formats(tables),
    )
    run.commit(tables)

    origin = F.when(date >= F.col("window_start"), "fresh").otherwise("stored")
    rows = warehouse.read_feeds(resource, tables, "window_start")
    annotated = rows.withColumns({"origin": origin, "sequence": F.col("row_id") - 1})
    return number_sorted_rows(annotated, ["account_id"])


def replace_window_sorted(
    spark: SparkSession, data_dir: DataDir, work_dir: str | None = None
) -> DataFrame:
    """Replace all purchase-order history that the latest pulls cover, regardless of settings."""
    tables = open_tables(spark, data_dir)
    rows = backfill(PO_LINES, tables.responses, Warehouse.on_top_of(tables, work_dir))
    return compact(rows, PO_LINES, "account_id", "position", "origin")
