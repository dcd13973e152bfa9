"""Monthly fact table of vehicle usage and maintenance spend."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.analytics.inputs import (
    VEHICLE_KEY,
    current_lines,
    current_vehicles,
    get_valid_readings,
)
from tidemark.analytics.readings import MAX_MILES_PER_DAY
from tidemark.functions.money import total
from tidemark.functions.time import micros_between, ceil_days_between
from tidemark.operators.ordering import with_window_columns
from tidemark.resources import ENGINE_HOURS, ODOMETER
from tidemark.schema import Resource
from tidemark.session import stage
from tidemark.sources.tables import DataDir, Tables, open_tables
from tidemark.storage.versions import VersionedTable, resolve_table_folder

MAX_HOURS_PER_DAY = 24


def vehicle_monthly_usage(
    spark: SparkSession, data_dir: DataDir, work_dir: str | None = None
) -> DataFrame:
    """Publish each vehicle's monthly miles, engine hours and spend, filling in missing months.

    The delta between consecutive readings is prorated over the time between them. Negative or
    implausibly large deltas are ignored, and a month with no valid delta has null miles or hours.
    """
    tables = open_tables(spark, data_dir)
    lines = current_lines(tables, "vehicle_number", "repair_date").dropna(
        subset="repair_date"
    )
    metric_dfs = [
        _prorate_usage_by_month(tables, ODOMETER, "odometer", MAX_MILES_PER_DAY),
        _prorate_usage_by_month(tables, ENGINE_HOURS, "hour_meter", MAX_HOURS_PER_DAY),
        lines.select(
            *VEHICLE_KEY,
            _truncate_to_month("repair_date").alias("month_start"),
            "amount",
        ),
    ]
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
    )
    facts = stage(
        combined_df.groupBy(*VEHICLE_KEY, "month_start").agg(
            F.sum("odometer").alias("miles"),
            F.sum("hour_meter").alias("hours"),
            F.count("amount").alias("line_count"),
            total("amount").alias("total_amount"),
        )
    )
    month_ranges = facts.groupBy(*VEHICLE_KEY).agg(
        F.min("month_start").alias("first"), F.max("month_start").alias("last")
    )
    usage = (
        month_ranges.join(current_vehicles(tables, "asset_type"), VEHICLE_KEY)
        .select(
            *VEHICLE_KEY,
            _explode_months("first", "last").alias("month_start"),
            "asset_type",
        )
        .join(facts, [*VEHICLE_KEY, "month_start"], "left")
        .fillna(0, ["line_count", "total_amount"])
    )
    table = VersionedTable(
        spark, resolve_table_folder(spark, work_dir, "monthly_usage"), usage.schema
    )
    table.publish(usage, allow_empty=True)
    return table.read()


def _prorate_usage_by_month(
    tables: Tables, resource: Resource, meter_col: str, max_per_day: int
) -> DataFrame:
    """Prorate the delta between consecutive meter readings across the months they span."""
    readings = get_valid_readings(tables, resource, meter_col)
    end = F.col(f"{meter_col}_date")
    month = F.col("month_start")
    intervals = with_window_columns(
        readings, VEHICLE_KEY, [end], before={"start": end, "was": F.col(meter_col)}
    )
    delta = F.col(meter_col).cast("decimal(20)") - F.col("was")
    overlap_micros = micros_between(
        F.greatest("start", month.cast("timestamp")),
        F.least(end, F.add_months(month, 1).cast("timestamp")),
    )
    is_valid = delta.between(0, max_per_day * ceil_days_between("start", end)) & (
        overlap_micros > 0
    )
    prorated_delta = (
        delta.cast("double") * overlap_micros / micros_between("start", end)
    )
    monthly_intervals = intervals.withColumn(
        "month_start", _explode_months(F.coalesce("start", end), end)
    )
    return monthly_intervals.select(
        *VEHICLE_KEY, month, F.when(is_valid, prorated_delta).alias(meter_col)
    )


def _truncate_to_month(timestamp: Column | str) -> Column:
    return F.trunc(timestamp, "month")


def _explode_months(start: Column | str, end: Column | str) -> Column:
    return F.explode(
        F.sequence(
            _truncate_to_month(start),
            _truncate_to_month(end),
            F.expr("INTERVAL 1 MONTH"),
        )
    )
