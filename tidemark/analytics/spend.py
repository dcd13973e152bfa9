"""Maintenance spend by order, period, repair system and vendor."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.analytics.inputs import current_lines, repair_system
from tidemark.functions.money import is_finite, total
from tidemark.functions.rules import first_matching_rule
from tidemark.resources import PO_LINES
from tidemark.session import checkpoint
from tidemark.sources.tables import DataDir, open_tables

LABOUR = "L"
TOP_VENDORS = 5
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# HyperLogLog sketches with 2^13 buckets have a standard error of about 1.1%.
REACH_SKETCH_BITS = 13


def po_rollup(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Aggregate the latest version of each PO line into one row per purchase order."""
    columns = (
        "po_number",
        "type_",
        "vehicle_number",
        "repair_date",
        "last_change_date",
    )
    lines = current_lines(open_tables(spark, data_dir), *columns).filter(
        F.isnotnull("po_number")
    )
    return lines.groupBy("account_id", "po_number").agg(
        F.count("*").alias("line_count"),
        total("amount").alias("total_amount"),
        total(F.when(F.col("type_") == LABOUR, F.col("amount"))).alias("labour_amount"),
        F.count_distinct("vehicle_number").alias("vehicle_count"),
        F.min("repair_date").alias("first_repair_date"),
        F.max("last_change_date").alias("last_change_date"),
    )


def maintenance_spend_subtotals(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Roll up spend by account, month and repair system, with subtotals and a grand total."""
    lines = current_lines(
        open_tables(spark, data_dir), "repair_date", "ata_code", "po_number"
    )
    lines_with_dimensions = lines.withColumns(
        {
            "repair_month": F.trunc("repair_date", "month"),
            "repair_system": repair_system(),
            "order_account": F.col("account_id"),
        }
    )
    rollup_cols = {
        "total": "account_id",
        "account": "repair_month",
        "month": "repair_system",
    }
    level_rules = {
        level: F.grouping(column) == 1 for level, column in rollup_cols.items()
    }
    totals = lines_with_dimensions.rollup(*rollup_cols.values()).agg(
        first_matching_rule(level_rules, "system").alias("level"),
        F.count("*").alias("line_count"),
        F.count_distinct("order_account", "po_number").alias("order_count"),
        total("amount").alias("total_amount"),
    )
    return totals.select(
        "level", *rollup_cols.values(), "line_count", "order_count", "total_amount"
    )


def top_vendors(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each account's top five vendors by spend, with their share of its vendor spend."""
    columns = ("vendor_id", "vendor_name", "po_number", "row_id")
    lines = current_lines(open_tables(spark, data_dir), *columns).filter(
        F.isnotnull("vendor_id")
    )
    row_id_if_named = F.when(F.isnotnull("vendor_name"), F.col("row_id"))
    vendor_totals = checkpoint(
        lines.groupBy("account_id", "vendor_id").agg(
            F.max_by("vendor_name", row_id_if_named).alias("vendor_name"),
            F.count_distinct("po_number").alias("order_count"),
            F.sum("amount").alias("spend"),
        )
    )
    account_totals = vendor_totals.groupBy("account_id").agg(
        total("spend").alias("account_spend")
    )
    # Spark applies the rank limit in each task before the shuffle, so window partitions stay small.
    spend_window = Window.partitionBy("account_id").orderBy(
        F.desc("spend"), "vendor_id"
    )
    ranked_vendors = vendor_totals.withColumn(
        "spend_rank", F.row_number().over(spend_window)
    )
    spend = F.col("spend").cast("double")
    account_spend = F.col("account_spend")
    return (
        ranked_vendors.filter(F.col("spend_rank") <= TOP_VENDORS)
        .join(account_totals, "account_id")
        .select(
            "account_id",
            "spend_rank",
            "vendor_id",
            "vendor_name",
            "order_count",
            spend.alias("total_amount"),
            F.when(account_spend > 0, spend / account_spend).alias("spend_share"),
        )
    )


def approx_cost_quantiles(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate unit cost quantiles per repair system and line type, across all accounts."""
    lines = current_lines(open_tables(spark, data_dir), "ata_code", "type_", "cost")
    quantiles = F.percentile_approx("cost", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        lines.filter(is_finite("cost"))
        .groupBy(repair_system().alias("repair_system"), "type_")
        .agg(
            F.count("*").alias("line_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def approx_vendor_reach(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate distinct vehicles per vendor and quarter; a null quarter marks the all-time row."""
    lines = open_tables(spark, data_dir).stored(PO_LINES)
    vehicle_sketch = F.hll_sketch_agg(
        F.xxhash64("account_id", "vehicle_number"), REACH_SKETCH_BITS
    )
    quarterly_sketches = (
        lines.dropna(subset=["vendor_id", "vehicle_number", "repair_date"])
        .groupBy("vendor_id", F.trunc("repair_date", "quarter").alias("quarter"))
        .agg(F.count("*").alias("rows"), vehicle_sketch.alias("sketch"))
    )
    # Merge the quarterly sketches for the all-time estimate to avoid rescanning the PO lines.
    periods = quarterly_sketches.withColumn(
        "quarter_start", F.explode(F.array("quarter", F.lit(None)))
    )
    return periods.groupBy("vendor_id", "quarter_start").agg(
        F.sum("rows").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_vehicles"),
    )
