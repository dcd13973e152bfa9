"""Join contacts to their vehicles and supervisors by email."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.analytics.inputs import VEHICLE_KEY, get_latest_contacts, current_vehicles
from tidemark.functions.text import normalize_email
from tidemark.operators.graphs import resolve_roots
from tidemark.plans.settings import ACTIVE
from tidemark.session import checkpoint, stage
from tidemark.sources.tables import DataDir, open_tables


def vehicle_driver_contacts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Join each active vehicle to the latest contact with its email and flag former employees."""
    tables = open_tables(spark, data_dir)
    detail_cols = ("employee_id", "cell_phone", "cell_accepts_text")
    end_date_cols = ("termination_date", "deactivation_date")
    order_cols = ("last_change_date", "row_id")
    email = normalize_email("email").alias("driver_email")
    contact = F.struct(
        *detail_cols, F.coalesce(*end_date_cols).isNotNull().alias("driver_left")
    )
    latest_contact = F.max_by(contact, F.struct(*order_cols))
    contacts = (
        get_latest_contacts(tables, "email", *detail_cols, *end_date_cols, *order_cols)
        .groupBy("account_id", email)
        .agg(F.count("*").alias("match_count"), latest_contact.alias("newest"))
    )
    active_vehicles = current_vehicles(tables, "status_code", "email").filter(
        F.col("status_code") == ACTIVE
    )
    return (
        active_vehicles.select(*VEHICLE_KEY, email)
        .join(stage(contacts), ["account_id", "driver_email"], "left")
        .fillna(0, "match_count")
        .select(*VEHICLE_KEY, "driver_email", "match_count", "newest.*")
    )


def supervisor_chains(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Resolve each contact's top-level supervisor and flag chains that lead to a cycle."""
    contacts = checkpoint(
        get_latest_contacts(open_tables(spark, data_dir), "email", "supervisor_email")
    )
    email_lookup = contacts.groupBy(
        "account_id", normalize_email("email").alias("address")
    ).agg(F.min("employee_id").alias("owner_id"))
    supervisor = F.struct("account_id", F.col("owner_id").alias("employee_id"))
    edges = stage(
        contacts.withColumn("address", normalize_email("supervisor_email"))
        .join(stage(email_lookup), ["account_id", "address"], "left")
        .select(
            F.struct("account_id", "employee_id").alias("node"),
            F.when(F.col("owner_id") != F.col("employee_id"), supervisor).alias(
                "parent"
            ),
        )
    )
    return edges.join(resolve_roots(edges), "node", "left").select(
        "node.*",
        F.col("parent.employee_id").alias("supervisor_id"),
        F.col("root.employee_id").alias("top_employee_id"),
        F.col("depth").cast("int"),
        F.isnull("root").alias("reaches_loop"),
    )
