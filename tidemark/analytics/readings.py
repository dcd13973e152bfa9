"""Odometer and engine-hour analytics: latest readings, anomalies, repair mileage, cost per mile."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.analytics.inputs import (
    VEHICLE_KEY,
    current_lines,
    current_vehicles,
    get_valid_odometer_readings,
)
from tidemark.functions.money import total
from tidemark.functions.rules import first_matching_rule
from tidemark.functions.time import micros_between, ceil_days_between
from tidemark.operators.asof import join_as_of
from tidemark.operators.latest import get_max_row_per_key
from tidemark.operators.ordering import with_window_columns
from tidemark.resources import ENGINE_HOURS, ODOMETER
from tidemark.schema import Resource
from tidemark.session import stage
from tidemark.sources.tables import DataDir, open_tables

MAX_MILES_PER_DAY = 1500


def latest_readings(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return one row per vehicle with its latest odometer and engine-hour readings."""
    tables = open_tables(spark, data_dir)

    def get_latest_per_vehicle(resource: Resource, meter_col: str) -> DataFrame:
        date_col = f"{meter_col}_date"
        tiebreakers = [f"{meter_col}_history_id", "row_id"]
        required_cols = [*VEHICLE_KEY, meter_col, date_col]
        readings = tables.stored(resource).select(
            *required_cols, f"{meter_col}_source", *tiebreakers
        )
        complete_readings = readings.dropna(subset=required_cols)
        return get_max_row_per_key(
            complete_readings, VEHICLE_KEY, [date_col, *tiebreakers]
        ).drop(*tiebreakers)

    miles_df = get_latest_per_vehicle(ODOMETER, "odometer")
    hours_df = get_latest_per_vehicle(ENGINE_HOURS, "hour_meter")
    return miles_df.join(hours_df, VEHICLE_KEY, "full")


def odometer_anomalies(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find readings below the previous reading (`rollback`) or too far above it (`jump`)."""
    lagged_readings = with_window_columns(
        get_valid_odometer_readings(open_tables(spark, data_dir)),
        VEHICLE_KEY,
        ["odometer_date"],
        before={
            "previous_date": F.col("odometer_date"),
            "previous_odometer": F.col("odometer"),
        },
    )
    miles = F.col("odometer").cast("decimal(20)") - F.col("previous_odometer")
    max_miles = MAX_MILES_PER_DAY * ceil_days_between("previous_date", "odometer_date")
    anomaly = first_matching_rule({"rollback": miles < 0, "jump": miles > max_miles})
    return lagged_readings.filter(anomaly.isNotNull()).select(
        "row_id",
        *VEHICLE_KEY,
        "odometer_date",
        "odometer",
        "previous_date",
        "previous_odometer",
        anomaly.alias("anomaly"),
    )


def repair_odometer_estimate(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Interpolate the mileage at each repair that lies between two readings of its vehicle."""
    tables = open_tables(spark, data_dir)
    lines = current_lines(tables, "vehicle_number", "repair_date", "odometer").drop(
        "amount"
    )
    lines_with_readings = join_as_of(
        lines.dropna(subset=["vehicle_number", "repair_date"]),
        get_valid_odometer_readings(tables).drop("row_id"),
        VEHICLE_KEY,
        event_id="po_details_id",
        event_time="repair_date",
        observed_time="odometer_date",
        look_ahead=True,
    ).dropna(subset=["before", "after"])
    start = F.col("before.odometer_date")
    end = F.col("after.odometer_date")
    start_miles = F.col("before.odometer").cast("double")
    end_miles = F.col("after.odometer").cast("double")
    fraction = F.try_divide(
        micros_between(start, "repair_date"), micros_between(start, end)
    )
    return lines_with_readings.select(
        "account_id",
        "po_details_id",
        "vehicle_number",
        "repair_date",
        start.alias("before_date"),
        end.alias("after_date"),
        F.coalesce(
            start_miles + (end_miles - start_miles) * fraction, start_miles
        ).alias("estimated_odometer"),
        F.col("odometer").alias("reported_odometer"),
    )


def vehicle_cost_per_mile(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute each vehicle's maintenance cost per mile between its first and last readings."""
    tables = open_tables(spark, data_dir)
    first_odometer = F.min_by("odometer", "odometer_date")
    last_odometer = F.max_by("odometer", "odometer_date")
    readings_by_vehicle = get_valid_odometer_readings(tables).groupBy(*VEHICLE_KEY)
    periods = stage(
        readings_by_vehicle.agg(
            F.min("odometer_date").alias("first_date"),
            F.max("odometer_date").alias("last_date"),
            F.try_subtract(last_odometer, first_odometer).alias("miles"),
        ).filter(F.col("first_date") < F.col("last_date"))
    )
    repair_date = F.col("repair_date")
    spend = (
        current_lines(tables, "vehicle_number", "repair_date")
        .join(periods, VEHICLE_KEY)
        .filter(
            (repair_date > F.col("first_date")) & (repair_date <= F.col("last_date"))
        )
        .groupBy(*VEHICLE_KEY)
        .agg(total("amount").alias("total_amount"))
    )
    miles = F.col("miles")
    return (
        periods.join(spend, VEHICLE_KEY, "left")
        .join(current_vehicles(tables, "asset_type"), VEHICLE_KEY, "left")
        .fillna(0.0, "total_amount")
        .select(
            *VEHICLE_KEY,
            "asset_type",
            "first_date",
            "last_date",
            "miles",
            "total_amount",
        )
        .withColumn("cost_per_mile", F.when(miles > 0, F.col("total_amount") / miles))
    )
