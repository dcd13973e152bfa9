"""Vehicle master data: history, joins to PO lines, and entity resolution across accounts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.analytics.inputs import VEHICLE_KEY, current_lines, current_vehicles
from tidemark.functions.text import blank_to_null
from tidemark.operators.asof import join_as_of
from tidemark.operators.graphs import connected_components
from tidemark.operators.latest import VERSION_ORDER, get_max_row_per_key
from tidemark.operators.ordering import with_streak_id
from tidemark.resources import PO_LINES, VEHICLES
from tidemark.session import stage
from tidemark.sources.tables import DataDir, Tables, open_tables

VIN_LENGTH = 17


def po_lines_with_vehicle(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Left join stored PO lines to the latest vehicle master data and add a `matched` flag."""
    tables = open_tables(spark, data_dir)
    vehicle_cols = (
        "vin",
        "asset_type",
        "make_vin",
        "model_vin",
        "model_year",
        "status_code",
    )
    vehicles = current_vehicles(tables, *vehicle_cols).withColumn(
        "matched", F.lit(True)
    )
    joined = (
        tables.stored(PO_LINES).drop("vin").join(stage(vehicles), VEHICLE_KEY, "left")
    )
    return joined.select(
        "row_id",
        "account_id",
        "po_number",
        "po_line_number",
        "vehicle_number",
        "repair_date",
        "po_total_line_cost",
        F.isnotnull("matched").alias("matched"),
        *vehicle_cols,
    )


def po_lines_vehicle_as_of(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Join each current PO line to its vehicle's lessee, status and email as of the repair date."""
    tables = open_tables(spark, data_dir)
    joined = join_as_of(
        current_lines(tables, "vehicle_number", "repair_date"),
        _get_vehicle_versions(tables),
        VEHICLE_KEY,
        event_id="po_details_id",
        event_time="repair_date",
        observed_time="version_date",
    )
    return joined.select(
        "account_id",
        "po_details_id",
        "vehicle_number",
        "repair_date",
        F.col("amount").cast("double"),
        "before.*",
    )


def vehicle_status_history(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Build an SCD Type 2 history of each vehicle's status, lessee and email."""
    state = F.struct(
        "status_code", "lessee_code", F.lower("email").alias("driver_email")
    )
    versions = _get_vehicle_versions(open_tables(spark, data_dir))
    streaks = with_streak_id(
        versions.select(*VEHICLE_KEY, "version_date", state.alias("state")),
        VEHICLE_KEY,
        ["version_date"],
        F.col("state"),
        breaks=lambda previous, current: previous != current,
        after={"next_date": F.col("version_date")},
    )
    periods = streaks.groupBy(*VEHICLE_KEY, "streak", "state").agg(
        F.min("version_date").alias("valid_from"),
        F.max_by("next_date", "version_date").alias("valid_to"),
        F.count("*").alias("version_count"),
    )
    return periods.select(
        *VEHICLE_KEY, "valid_from", "valid_to", "state.*", "version_count"
    )


def vehicle_identity_groups(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Group vehicles across accounts that are transitively linked by a shared VIN or plate.

    Each group is one asset, identified by its member with the lowest account and vehicle number.
    """
    versions = (
        open_tables(spark, data_dir)
        .stored(VEHICLES)
        .filter(F.isnotnull("vehicle_number"))
    )
    node = F.struct(*VEHICLE_KEY).alias("node")
    ids = stage(
        versions.select(
            node, F.explode(_vehicle_identifiers()).alias("mark")
        ).distinct()
    )
    # Link each vehicle to the lowest node with the same identifier to avoid generating all pairs.
    id_groups = ids.groupBy("mark").agg(
        F.min("node").alias("b"), F.count("*").alias("bearers")
    )
    edges = ids.join(stage(id_groups.filter(F.col("bearers") > 1)), "mark")
    components = connected_components(edges.select(F.col("node").alias("a"), "b"))
    group_sizes = components.groupBy("root").agg((F.count("*") + 1).alias("group_size"))
    return (
        versions.select(node)
        .distinct()
        .join(components, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
        .join(stage(group_sizes), "root", "left")
        .select(
            "node.*",
            F.col("root.account_id").alias("group_account_id"),
            F.col("root.vehicle_number").alias("group_vehicle_number"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )


def _get_vehicle_versions(tables: Tables) -> DataFrame:
    """Return one row per vehicle and `version_date`, with its lessee, status and email."""
    attrs = ("lessee_code", "status_code", "email")
    version_key = [*VEHICLE_KEY, "last_change_date"]
    stored = tables.stored(VEHICLES).select(*VEHICLE_KEY, *VERSION_ORDER, *attrs)
    versions = get_max_row_per_key(
        stored.dropna(subset=version_key), version_key, VERSION_ORDER
    )
    return versions.select(
        *VEHICLE_KEY, F.col("last_change_date").alias("version_date"), *attrs
    )


def _vehicle_identifiers() -> Column:
    """Return a version's match keys: its VIN, and its plate and state if both are present.

    VINs that have the wrong length or consist of one repeated character are excluded.
    """
    vin, plate, state = (
        F.upper(blank_to_null(name))
        for name in ("vin", "license_plate", "tag_state_province")
    )
    is_valid_vin = (F.length(vin) == VIN_LENGTH) & ~vin.rlike(r"(?s)\A(.)\1*\z")
    is_valid_plate = plate.isNotNull() & state.isNotNull()
    return F.array_compact(
        F.array(
            F.when(is_valid_vin, F.array(vin)),
            F.when(is_valid_plate, F.array(plate, state)),
        )
    )
