"""Preview the changes a refresh would make or miss, without modifying stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.rules import first_matching_rule
from tidemark.functions.time import ceil_days_between
from tidemark.jobs.refresh import draft_all
from tidemark.jobs.scheduled import plan_selected
from tidemark.layout import compact
from tidemark.operators.dedup import diff_rows
from tidemark.plans.filters import in_scope, filter_records_by_scope
from tidemark.plans.settings import configured_feeds
from tidemark.plans.windows import can_merge, is_feed_of, build_plan
from tidemark.resources import ODOMETER, PO_LINES
from tidemark.schema import Resource
from tidemark.session import checkpoint, stage
from tidemark.sources.pulls import filter_latest_pulls, read_pulls
from tidemark.sources.tables import DataDir, open_tables
from tidemark.storage.formats import PARQUET
from tidemark.storage.versions import VersionedTable, resolve_table_folder
from tidemark.storage.warehouse import Warehouse


def diff_by_key(
    old_rows: DataFrame, new_rows: DataFrame, resource: Resource
) -> DataFrame:
    """Return the distinct rows found in only one input, labeled with a `change_type`.

    If a business key has changed rows in both inputs, they are `update_before` and `update_after`;
    otherwise `delete` or `insert`. Rows are not matched one-to-one, so keys need not be unique.
    """
    key_columns = ["account_id", resource.key]
    row_diff = diff_rows(old_rows, new_rows, ["account_id", *resource.columns])
    changed_rows = checkpoint(row_diff.filter(F.col("in_old") != F.col("in_new")))
    changed_keys = changed_rows.groupBy(*key_columns).agg(
        (F.bool_or("in_old") & F.bool_or("in_new")).alias("updated")
    )
    in_old = F.col("in_old")
    is_update = F.col("updated")
    change_type = first_matching_rule(
        {
            "update_before": is_update & in_old,
            "update_after": is_update,
            "delete": in_old,
        },
        "insert",
    )
    flagged_rows = changed_rows.join(
        stage(changed_keys.filter(is_update)), key_columns, "left"
    )
    return flagged_rows.withColumn("change_type", change_type).drop(
        "in_old", "in_new", "updated"
    )


def refresh_change_feed(
    spark: SparkSession, data_dir: DataDir, work_dir: str | None = None
) -> DataFrame:
    """Publish the inserts, updates and deletes that the next purchase-order refresh would make."""
    tables = open_tables(spark, data_dir)
    warehouse = Warehouse.on_top_of(tables, work_dir)
    plan = plan_selected(tables, warehouse, is_feed_of(PO_LINES, PARQUET) & can_merge())
    (draft,) = draft_all(plan, [PO_LINES], tables.responses, warehouse)
    feeds = stage(draft.feeds.filter(F.isnull("failure")))
    replaced_rows = warehouse.read_windows(PO_LINES, feeds)
    changes = diff_by_key(
        replaced_rows, draft.fresh.join(feeds, "account_id", "left_semi"), PO_LINES
    )
    table = VersionedTable(
        spark, resolve_table_folder(spark, work_dir, "change_feed"), changes.schema
    )
    table.publish(changes, allow_empty=True)
    return compact(table.read(), PO_LINES, "account_id", "change_type")


def lookback_misses(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count pulled purchase-order lines that predate the window and are not in the stored table.

    These rows arrived late or were corrected without a new change date. `lookback_needed_days` is
    the lookback that would have captured all of them.
    """
    tables = open_tables(spark, data_dir)
    plan = stage(build_plan(tables).filter(is_feed_of(PO_LINES, PARQUET) & can_merge()))
    pulls = read_pulls(
        filter_latest_pulls(tables.responses, [PO_LINES], plan), PO_LINES
    )

    earliest_date = F.greatest("cursor_date", "floor_utc").alias("earliest")
    bounds = plan.select("account_id", "scope", "window_start", earliest_date)
    change_date = F.col(PO_LINES.watermark)
    is_before_window = (change_date < F.col("window_start")) & (
        F.isnull("earliest") | (change_date >= F.col("earliest"))
    )
    pre_window_records = (
        pulls.records(PO_LINES)
        .join(bounds, "account_id")
        .filter(is_before_window & in_scope(PO_LINES))
    )
    pulled_rows = checkpoint(
        pre_window_records.selectExpr("account_id", *PO_LINES.columns)
    )
    # Matching rows share a change date, so only the date range of the pulled rows is compared.
    date_ranges = pulled_rows.groupBy("account_id").agg(
        F.min(change_date).alias("since"), F.max(change_date).alias("until")
    )
    stored_rows = tables.stored(PO_LINES).join(stage(date_ranges), "account_id")
    stored_in_range = stored_rows.filter(
        change_date.between(F.col("since"), F.col("until"))
    )

    is_missed = ~F.col("in_old")
    counts = (
        diff_rows(stored_in_range, pulled_rows, pulled_rows.columns)
        .groupBy("account_id")
        .agg(
            F.count_if("in_new").alias("older_rows"),
            F.count_if(is_missed).alias("missed_rows"),
            F.min(F.when(is_missed, change_date)).alias("oldest_missed"),
        )
    )
    return (
        plan.join(pulls.ends.filter("accepted"), "account_id", "left_semi")
        .join(counts, "account_id", "left")
        .fillna(0, ["older_rows", "missed_rows"])
        .select(
            "account_id",
            "lookback_days",
            "older_rows",
            "missed_rows",
            "oldest_missed",
            ceil_days_between("oldest_missed", "prior_watermark").alias(
                "lookback_needed_days"
            ),
        )
    )


def snapshot_diff(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List the vehicles that loading the latest odometer snapshot would add, remove or change."""
    tables = open_tables(spark, data_dir)
    feeds = configured_feeds(tables.accounts, tables.resource_configs)
    feeds = stage(feeds.filter(is_feed_of(ODOMETER, PARQUET)))
    pulls = read_pulls(
        filter_latest_pulls(tables.responses, [ODOMETER], feeds), ODOMETER
    )
    pulled_rows = filter_records_by_scope(pulls.records(ODOMETER), ODOMETER, feeds)
    pulled_accounts = stage(pulled_rows.select("account_id").distinct())
    stored_rows = tables.stored(ODOMETER).join(
        pulled_accounts, "account_id", "left_semi"
    )

    in_old, in_new = F.col("in_old"), F.col("in_new")
    change_type = first_matching_rule(
        {"added": ~F.bool_or(in_old), "removed": ~F.bool_or(in_new)}, "changed"
    )
    return (
        diff_rows(stored_rows, pulled_rows, ["account_id", *ODOMETER.columns])
        .groupBy("account_id", "vehicle_number")
        .agg(
            change_type.alias("change_type"),
            F.count_if(~in_old).alias("rows_added"),
            F.count_if(~in_new).alias("rows_removed"),
        )
        .filter(F.col("rows_added") + F.col("rows_removed") > 0)
    )
