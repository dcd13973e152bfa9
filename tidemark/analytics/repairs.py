"""Flag PO lines for review: repeat repairs, duplicate invoices and price outliers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.analytics.inputs import VEHICLE_KEY, current_lines
from tidemark.functions.money import is_finite, total
from tidemark.functions.time import MICROS_PER_DAY, micros_between
from tidemark.operators.median import compute_exact_medians
from tidemark.operators.ordering import with_streak_id
from tidemark.session import checkpoint, stage
from tidemark.sources.tables import DataDir, open_tables

# Sentinel value that repair shops enter when the vehicle is unknown.
PLACEHOLDER_VEHICLE_NUMBER = "00000000"
REPEAT_WITHIN_DAYS = 30
OUTLIER_FACTOR = 3
MIN_PEERS = 5


def repeat_repairs(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find streaks of the same repair on a vehicle, with at most 30 days between repairs."""
    required_cols = ["vehicle_number", "ata_code", "po_number", "repair_date"]
    lines = current_lines(
        open_tables(spark, data_dir), *required_cols, "vendor_id"
    ).dropna(subset=required_cols)
    key_cols = [*VEHICLE_KEY, "ata_code"]
    order_cols = ["repair_date", "po_details_id"]
    valid_lines = lines.filter(F.col("vehicle_number") != PLACEHOLDER_VEHICLE_NUMBER)

    def exceeds_max_gap(previous_date: Column, repair_date: Column) -> Column:
        return (
            micros_between(previous_date, repair_date)
            > REPEAT_WITHIN_DAYS * MICROS_PER_DAY
        )

    streaks = (
        with_streak_id(
            valid_lines,
            key_cols,
            order_cols,
            F.col("repair_date"),
            breaks=exceeds_max_gap,
        )
        .groupBy(*key_cols, "streak")
        .agg(
            F.min("repair_date").alias("first_repair_date"),
            F.max("repair_date").alias("last_repair_date"),
            F.count_distinct("po_number").alias("order_count"),
            F.count_distinct("vendor_id").alias("vendor_count"),
            total("amount").alias("total_amount"),
        )
    )
    has_multiple_dates = F.col("first_repair_date") < F.col("last_repair_date")
    return streaks.filter(has_multiple_dates & (F.col("order_count") > 1)).drop(
        "streak"
    )


def duplicate_invoices(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find vendor invoice numbers used on multiple orders, ignoring case and punctuation."""
    required_cols = ["vendor_id", "po_number", "invoice_number"]
    lines = current_lines(open_tables(spark, data_dir), *required_cols).dropna(
        subset=required_cols
    )
    key_cols = ("account_id", "vendor_id", "invoice_key")
    invoice_key = F.upper(F.regexp_replace("invoice_number", "[^A-Za-z0-9]", ""))
    orders = (
        lines.withColumn("invoice_key", invoice_key)
        .filter(F.col("invoice_key") != "")
        .groupBy(*key_cols, "po_number")
        .agg(F.sum("amount").alias("amount"))
    )
    repeated_amount = F.sum("amount") - F.min_by("amount", "po_number")
    invoices = orders.groupBy(*key_cols).agg(
        F.count("*").alias("order_count"),
        F.min("po_number").alias("first_po_number"),
        total("amount").alias("total_amount"),
        repeated_amount.cast("double").alias("repeated_amount"),
    )
    return invoices.filter(F.col("order_count") > 1)


def line_price_outliers(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find lines whose unit cost exceeds 3x the cross-account median for that ATA code and type."""
    key_cols = ["ata_code", "type_"]
    lines = current_lines(
        open_tables(spark, data_dir), "vendor_id", *key_cols, "cost"
    ).drop("amount")
    valid_lines = checkpoint(
        lines.dropna(subset=key_cols).filter(is_finite("cost") & (F.col("cost") > 0))
    )
    medians = compute_exact_medians(valid_lines, key_cols, "cost").filter(
        F.col("size") >= MIN_PEERS
    )
    return (
        valid_lines.join(stage(medians), key_cols)
        .filter(F.col("cost") > OUTLIER_FACTOR * F.col("median"))
        .select(*valid_lines.columns, "size", "median")
        .withColumnsRenamed({"size": "peer_count", "median": "median_cost"})
    )
