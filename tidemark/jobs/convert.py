"""Jobs that change a table's file format, compression or layout without changing its data."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.errors import MissingTableError
from tidemark.layout import compact
from tidemark.operators.latest import get_max_row_per_key
from tidemark.operators.merge import conform_to_schema, watermark_column
from tidemark.plans.run_records import get_prior_runs
from tidemark.plans.settings import configured_feeds
from tidemark.plans.windows import FULL_REFRESH, is_feed_of
from tidemark.reporting import log_findings
from tidemark.resources import ALL_RESOURCES, PO_LINES, VEHICLES
from tidemark.schema import Resource
from tidemark.session import create_empty_df, stage
from tidemark.sources.tables import DataDir, Tables, open_tables
from tidemark.storage.formats import CSV, DEFAULT_CODEC, NO_CODEC, PARQUET, FileFormat
from tidemark.storage.segments import prepare_overwrite
from tidemark.storage.versions import VersionedTable, resolve_table_folder
from tidemark.storage.warehouse import (
    FORMAT_COLUMNS,
    Warehouse,
    get_distinct_formats,
    filter_writable_feeds,
)

logger = logging.getLogger(__name__)


def republish(
    feeds: DataFrame, resource: Resource, warehouse: Warehouse, renumbered: bool = False
) -> DataFrame:
    """Fully rewrite each feed's table in watermark order, using its configured codec.

    This applies compression changes and compacts tables fragmented by many appends. No run record
    is added because nothing was pulled. Row IDs are preserved unless `renumbered` is set. Returns
    the republished feeds with their storage locations.
    """
    run = warehouse.begin()
    located_feeds = filter_writable_feeds(
        stage(warehouse.locate(feeds.filter(is_feed_of(resource))))
    )
    rows = warehouse.read_feeds(resource, located_feeds, *FORMAT_COLUMNS)
    feeds_with_stats = located_feeds.drop("last_row_id").join(
        compute_table_stats(rows, resource), "account_id"
    )
    republished_feeds = stage(
        run.written(prepare_overwrite(feeds_with_stats), renumbered)
    )
    if formats := get_distinct_formats(republished_feeds):
        row_id_columns = {"first_row_id": F.lit(1)} if renumbered else {}
        run.write(resource, rows.withColumns(row_id_columns), formats)
        run.commit(republished_feeds.drop("run_mode"))
    return republished_feeds


def compute_table_stats(
    rows: DataFrame, resource: Resource, *extra_aggs: Column
) -> DataFrame:
    """Compute each account's row count, watermark and maximum row ID for a full table rewrite."""
    return rows.groupBy("account_id").agg(
        F.count("*").alias("record_count"),
        F.max(watermark_column(resource)).alias("most_recent_record_utc"),
        F.max("row_id").alias("last_row_id"),
        *extra_aggs,
    )


def get_inherited_run_metadata(
    resource: Resource, warehouse: Warehouse, preferred_format: str
) -> DataFrame:
    """Return the run metadata that a rewritten table inherits from its account's last valid run."""
    valid_runs = get_prior_runs(warehouse.run_log()).filter(
        is_feed_of(resource) & F.col("prior_sound")
    )
    is_preferred = F.col("output_format") == preferred_format
    return get_max_row_per_key(valid_runs, ["account_id"], [is_preferred]).select(
        "account_id",
        F.col("output_format").alias("prior_format"),
        F.lit(FULL_REFRESH if resource.is_snapshot else "incremental").alias(
            "run_mode"
        ),
        F.col("prior_hash").alias("filters_hash"),
        F.when(is_preferred, F.col("prior_pull_id")).alias("pull_id"),
    )


def export_csv(
    stored_rows: DataFrame, resource: Resource, folder: str, codec: str = NO_CODEC
) -> DataFrame:
    """Publish a stored table to `folder` as CSV and return the rows read back from the files."""
    schema = resource.stored_schema
    table = VersionedTable(
        stored_rows.sparkSession, folder, schema, FileFormat(CSV, codec)
    )
    table.publish(conform_to_schema(stored_rows, schema))
    return table.read()


def export_state(warehouse: Warehouse, folder: str) -> None:
    """Write the current Parquet tables and run log to `folder`, as plain files for other tools."""
    target = Tables(warehouse.spark, folder)
    for resource in ALL_RESOURCES:
        try:
            rows = warehouse.read(resource)
        except MissingTableError:
            rows = create_empty_df(warehouse.spark, resource.stored_schema)
        FileFormat().write(rows, target.path(resource.table))
    FileFormat().write(warehouse.run_log(), target.path("run_log"))


def migrate_to_parquet(
    resource: Resource, warehouse: Warehouse, codec: str = DEFAULT_CODEC
) -> DataFrame:
    """Migrate each account's valid CSV table for a resource to Parquet.

    The new run record inherits the fingerprint of the account's last valid run, so incremental
    loads can continue after the format switch. If there is no such run, no record is added. An
    existing Parquet table stays current: the account's CSV rows are still converted, and the
    conflict is reported. The CSV state is not modified. Returns the converted tables with their
    storage locations.
    """
    run = warehouse.begin()
    target_format = FileFormat(PARQUET, codec)
    format_columns = {
        "output_format": F.lit(target_format.name),
        "compression": F.lit(target_format.codec),
    }
    rows = warehouse.inspect(resource, CSV)
    conflict_reason = F.lit(
        f"it has a Parquet table, which stays; the CSV rows are in {run.folder}"
    )
    csv_tables = stage(
        compute_table_stats(rows, resource, F.min("fault").alias("fault"))
        .join(
            get_inherited_run_metadata(resource, warehouse, CSV), "account_id", "left"
        )
        .join(
            warehouse.holders(resource, PARQUET).withColumn("clash", conflict_reason),
            "account_id",
            "left",
        )
        .withColumns(
            {"resource": F.lit(resource.name), "reason": F.coalesce("fault", "clash")}
        )
        .withColumns(format_columns)
    )
    rejected_tables = csv_tables.filter(F.isnotnull("reason")).select(
        "account_id", "resource", "reason"
    )
    log_findings(
        logger,
        "CSV file not migrated",
        run.save_report(rejected_tables),
        run.report_path,
    )

    converted_tables = run.written(
        prepare_overwrite(csv_tables.filter(F.isnull("fault"))), renumbered=False
    )
    converted_rows = rows.join(converted_tables, "account_id", "left_semi").withColumns(
        format_columns
    )
    run.write(resource, converted_rows, get_distinct_formats(converted_tables))
    run.commit(converted_tables.filter(F.isnull("clash")))
    return converted_tables


def parquet_republish(
    spark: SparkSession, data_dir: DataDir, work_dir: str | None = None
) -> DataFrame:
    """Rewrite purchase-order lines with each account's codec and return the rows read back."""
    tables = open_tables(spark, data_dir)
    warehouse = Warehouse.on_top_of(tables, work_dir)
    feeds = configured_feeds(tables.accounts, tables.resource_configs)
    republished_feeds = republish(
        feeds.filter(is_feed_of(PO_LINES, PARQUET)), PO_LINES, warehouse
    )
    rows = warehouse.read_feeds(PO_LINES, republished_feeds, "compression")
    return compact(rows, PO_LINES, "row_id", "account_id", "compression")


def csv_export(
    spark: SparkSession, data_dir: DataDir, work_dir: str | None = None
) -> DataFrame:
    """Export the vehicle table as CSV and return the rows read back from the files."""
    stored_rows = open_tables(spark, data_dir).stored(VEHICLES)
    if stored_rows.isEmpty():
        logger.warning("There are no vehicles, so no CSV table is published")
        return compact(stored_rows, VEHICLES, "row_id", "account_id")
    rows = export_csv(
        stored_rows, VEHICLES, resolve_table_folder(spark, work_dir, "vehicles_csv")
    )
    return compact(rows, VEHICLES, "row_id", "account_id")


def csv_to_parquet_migration(
    spark: SparkSession, data_dir: DataDir, work_dir: str | None = None
) -> DataFrame:
    """Migrate purchase-order history from CSV to typed Parquet and return the Parquet rows."""
    tables = open_tables(spark, data_dir)
    warehouse = Warehouse.on_top_of(tables, work_dir)
    migrated_tables = migrate_to_parquet(PO_LINES, warehouse)
    return compact(
        warehouse.read_feeds(PO_LINES, migrated_tables),
        PO_LINES,
        "row_id",
        "account_id",
    )
