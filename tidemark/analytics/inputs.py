"""Cleaned views of the stored tables, shared by the analytics jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.money import amount
from tidemark.operators.latest import get_current_rows, get_max_row_per_key
from tidemark.resources import CONTACTS, ODOMETER, PO_LINES, VEHICLES
from tidemark.schema import Resource
from tidemark.sources.tables import Tables

VEHICLE_KEY = ["account_id", "vehicle_number"]


def current_lines(tables: Tables, *columns: str) -> DataFrame:
    """Return the latest version of each PO line, with the given columns and its exact `amount`."""
    cost_col = "po_total_line_cost"
    lines = get_current_rows(tables.stored(PO_LINES), PO_LINES, *columns, cost_col)
    return lines.withColumn("amount", amount(F.col(cost_col))).drop(cost_col)


def current_vehicles(tables: Tables, *columns: str) -> DataFrame:
    """Return the latest version of each vehicle, with the given columns."""
    return get_current_rows(tables.stored(VEHICLES), VEHICLES, *columns)


def get_latest_contacts(tables: Tables, *columns: str) -> DataFrame:
    """Return the latest version of each contact, with the given columns."""
    return get_current_rows(tables.stored(CONTACTS), CONTACTS, *columns)


def get_valid_readings(tables: Tables, resource: Resource, meter_col: str) -> DataFrame:
    """Drop incomplete meter readings and keep the last recorded per vehicle and timestamp."""
    key_cols = [*VEHICLE_KEY, f"{meter_col}_date"]
    order_cols = [f"{meter_col}_history_id", "row_id"]
    readings = tables.stored(resource).select(*key_cols, meter_col, *order_cols)
    complete_readings = readings.dropna(subset=[*key_cols, meter_col])
    return get_max_row_per_key(complete_readings, key_cols, order_cols).drop(
        f"{meter_col}_history_id"
    )


def get_valid_odometer_readings(tables: Tables) -> DataFrame:
    """Return complete, deduplicated odometer readings (see `get_valid_readings`)."""
    return get_valid_readings(tables, ODOMETER, "odometer")


def repair_system() -> Column:
    """Return the vehicle system of a PO line: the first two characters of its ATA repair code."""
    return F.substring("ata_code", 1, 2)
