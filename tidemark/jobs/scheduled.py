"""Scheduled refresh jobs over a data directory.

Each job takes a `work_dir`, the warehouse to publish to and resume from. Without one, the job is a
dry run: it publishes to a new scratch directory and so always starts from the data directory's state.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.jobs.outcomes import is_published
from tidemark.jobs.refresh import plan_run, refresh, refresh_all, read_current_rows
from tidemark.layout import compact
from tidemark.plans.settings import configured_feeds
from tidemark.plans.windows import BOOTSTRAP, FULL_REFRESH, STEADY, in_mode, is_feed_of
from tidemark.resources import CONTACTS, ENGINE_HOURS, ODOMETER, PO_LINES, VEHICLES
from tidemark.schema import Resource
from tidemark.sources.tables import DataDir, Tables, open_tables
from tidemark.storage.formats import CSV, PARQUET
from tidemark.storage.warehouse import Warehouse


def plan_selected(tables: Tables, warehouse: Warehouse, predicate: Column) -> DataFrame:
    """Plan the feeds of a data directory and filter the plan by `predicate`."""
    return plan_run(
        configured_feeds(tables.accounts, tables.resource_configs), warehouse, predicate
    )


def refresh_selected(
    tables: Tables,
    warehouse: Warehouse,
    resource: Resource,
    output_format: str | None,
    mode: str,
) -> DataFrame:
    """Refresh feeds matching a resource, mode and format (any if None), and return the report."""
    run = warehouse.begin()
    plan = plan_selected(
        tables, warehouse, is_feed_of(resource, output_format) & in_mode(mode)
    )
    return refresh(plan, [resource], tables.responses, run)


def refresh_all_resources(
    spark: SparkSession, data_dir: DataDir, work_dir: str | None = None
) -> DataFrame:
    """Refresh every resource of every account and return the outcome of each config entry."""
    tables = open_tables(spark, data_dir)
    warehouse = Warehouse.on_top_of(tables, work_dir)
    report = refresh_all(
        tables.accounts, tables.resource_configs, tables.responses, warehouse
    )
    return report.select(
        "config_id",
        "account_id",
        "resource",
        "outcome",
        "run_mode",
        "record_count",
        "most_recent_record_utc",
    )


def refresh_run_records(
    spark: SparkSession, data_dir: DataDir, work_dir: str | None = None
) -> DataFrame:
    """Refresh all feeds and return the newly added run records."""
    tables = open_tables(spark, data_dir)
    warehouse = Warehouse.on_top_of(tables, work_dir)
    refresh_all(tables.accounts, tables.resource_configs, tables.responses, warehouse)
    is_new = F.col("commit_number") == warehouse.versions.committed()[-1].number
    details = "* EXCEPT (account_id, resource, pull_id, commit_number)"
    return (
        warehouse.run_log().filter(is_new).selectExpr("account_id", "resource", details)
    )


def po_lines_incremental_refresh(
    spark: SparkSession, data_dir: DataDir, work_dir: str | None = None
) -> DataFrame:
    """Replace the lookback window of the purchase-order lines and return the current rows."""
    return _refresh_parquet(open_tables(spark, data_dir), work_dir, PO_LINES, STEADY)


def vehicles_incremental_refresh(
    spark: SparkSession, data_dir: DataDir, work_dir: str | None = None
) -> DataFrame:
    """Replace the lookback window of the vehicle master, applying each feed's status filter."""
    return _refresh_parquet(open_tables(spark, data_dir), work_dir, VEHICLES, STEADY)


def contacts_incremental_refresh(
    spark: SparkSession, data_dir: DataDir, work_dir: str | None = None
) -> DataFrame:
    """Replace the lookback window of the contacts, whose pulls contain many duplicates."""
    return _refresh_parquet(open_tables(spark, data_dir), work_dir, CONTACTS, STEADY)


def vehicles_full_refresh(
    spark: SparkSession, data_dir: DataDir, work_dir: str | None = None
) -> DataFrame:
    """Rebuild the vehicle master for non-incremental feeds, applying each feed's filters."""
    return _refresh_parquet(
        open_tables(spark, data_dir), work_dir, VEHICLES, FULL_REFRESH
    )


def odometer_snapshot_refresh(
    spark: SparkSession, data_dir: DataDir, work_dir: str | None = None
) -> DataFrame:
    """Overwrite each account's odometer snapshot unless its latest pull is rejected or empty."""
    return _refresh_parquet(
        open_tables(spark, data_dir), work_dir, ODOMETER, FULL_REFRESH
    )


def engine_hours_snapshot_refresh(
    spark: SparkSession, data_dir: DataDir, work_dir: str | None = None
) -> DataFrame:
    """Overwrite each account's engine-hours snapshot unless its latest pull is rejected or empty."""
    return _refresh_parquet(
        open_tables(spark, data_dir), work_dir, ENGINE_HOURS, FULL_REFRESH
    )


def po_lines_bootstrap(
    spark: SparkSession, data_dir: DataDir, work_dir: str | None = None
) -> DataFrame:
    """Bootstrap incremental purchase-order feeds in either format and return the new tables."""
    rows = _published_rows(open_tables(spark, data_dir), work_dir, None, BOOTSTRAP)
    return compact(rows, PO_LINES, "account_id")


def csv_incremental_refresh(
    spark: SparkSession, data_dir: DataDir, work_dir: str | None = None
) -> DataFrame:
    """Replace the window of purchase-order lines stored as CSV and return the new files' rows.

    A feed whose stored file is corrupt is reported and left unchanged.
    """
    rows = _published_rows(open_tables(spark, data_dir), work_dir, CSV, STEADY)
    return compact(rows, PO_LINES, "account_id", "origin")


def _refresh_parquet(
    tables: Tables, work_dir: str | None, resource: Resource, mode: str
) -> DataFrame:
    warehouse = Warehouse.on_top_of(tables, work_dir)
    report = refresh_selected(tables, warehouse, resource, PARQUET, mode)
    return compact(
        read_current_rows(report, resource, warehouse), resource, "account_id", "origin"
    )


def _published_rows(
    tables: Tables, work_dir: str | None, output_format: str | None, mode: str
) -> DataFrame:
    warehouse = Warehouse.on_top_of(tables, work_dir)
    report = refresh_selected(tables, warehouse, PO_LINES, output_format, mode)
    return read_current_rows(report.filter(is_published()), PO_LINES, warehouse)
