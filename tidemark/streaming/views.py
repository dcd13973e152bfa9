"""Small materialized views of the landing stream that keep all late data and ignore duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.records import unpack_exprs
from tidemark.operators.dedup import deduplicate_stream
from tidemark.operators.latest import get_max_row_per_key
from tidemark.resources import CONTACTS, ODOMETER
from tidemark.schema import Resource
from tidemark.session import checkpoint
from tidemark.sources.pages import (
    decode_pages,
    is_valid_page,
    is_success,
    explode_page_records,
    deduplicate_responses,
)
from tidemark.sources.tables import (
    RESPONSE_SCHEMA,
    DataDir,
    Tables,
    filter_by_resources,
    open_tables,
)
from tidemark.sources.transport import TOO_MANY_REQUESTS
from tidemark.storage.batches import AppendTable, KeyedTable
from tidemark.streaming.runner import StreamJob

_QUARANTINE_SCHEMA = f"{RESPONSE_SCHEMA}, verdict string"


def stream_contacts_dedup(
    spark: SparkSession, data_dir: DataDir, job: StreamJob | None = None
) -> DataFrame:
    """Archive every distinct contact version found in a valid page, and return the archive.

    Invalid 2xx responses are quarantined in full in the job's `set_aside` table.
    """
    job = job or StreamJob.trial(spark)
    tables = open_tables(spark, data_dir)
    pages = _read_successful_responses(tables, CONTACTS, job)
    # Records and rejected response ids share one stream so that each body is parsed only once.
    classified = pages.select(
        "account_id",
        F.when(is_valid_page(), F.col("items")).alias("record"),
        F.when(~is_valid_page(), F.struct("response_id", "pull_id", "verdict")).alias(
            "refused"
        ),
    )
    exploded = classified.withColumn("record", F.explode_outer("record"))
    deduplicated = deduplicate_stream(exploded, ["account_id", "record", "refused"])

    def extract_records(df: DataFrame) -> DataFrame:
        records = df.filter(F.isnotnull("record"))
        return records.selectExpr("account_id", *unpack_exprs("record", CONTACTS))

    def get_rejected_responses(df: DataFrame) -> DataFrame:
        """Look up rejected responses in the landed files to keep bodies out of the state store."""
        rejected_ids = df.filter(F.isnotnull("refused")).select("refused.*")
        pull_filter = F.col("pull_id") >= rejected_ids.agg(F.min("pull_id")).first()[0]
        responses = Tables(spark, tables.folder).responses.filter(pull_filter)
        return deduplicate_responses(
            responses.join(rejected_ids, ["response_id", "pull_id"])
        )

    archive = AppendTable(
        spark, job.path("archive"), extract_records(deduplicated).schema
    )
    quarantine = AppendTable(spark, job.path("set_aside"), _QUARANTINE_SCHEMA)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        df = checkpoint(batch)
        archive.write(extract_records(df), batch_id)
        quarantine.write(get_rejected_responses(df), batch_id)

    job.run("contacts_archive", deduplicated, write_batch)
    return archive.read()


def stream_latest_odometer(
    spark: SparkSession, data_dir: DataDir, job: StreamJob | None = None
) -> DataFrame:
    """Upsert each vehicle's latest odometer reading from all valid pages, and return the table."""
    job = job or StreamJob.trial(spark)
    pages = _read_successful_responses(
        open_tables(spark, data_dir), ODOMETER, job
    ).filter(is_valid_page())
    vehicle_key = ["account_id", "vehicle_number"]
    arrival_cols = ["response_id", "item_index"]
    recency_cols = ["odometer_date", "odometer_history_id"]
    readings = (
        explode_page_records(pages, ODOMETER, "account_id", "response_id")
        .dropna(subset=["vehicle_number", "odometer", "odometer_date"])
        .select(
            *vehicle_key, "odometer", *recency_cols, "odometer_source", *arrival_cols
        )
    )
    latest = get_max_row_per_key(
        readings, vehicle_key, [*recency_cols, *arrival_cols]
    ).drop(*arrival_cols)
    account_id = F.col("account_id")
    table = KeyedTable(
        spark, job.path("latest_odometer"), latest.schema, vehicle_key, account_id
    )
    job.run("latest_odometer", latest, table.upsert)
    return table.read()


def stream_fetch_health(
    spark: SparkSession, data_dir: DataDir, job: StreamJob | None = None
) -> DataFrame:
    """Count the source's responses, retries, rate limits and errors per resource and hour."""
    job = job or StreamJob.trial(spark)
    status = F.col("http_status")
    outcomes = {
        "succeeded": is_success(status),
        "rate_limited": status.eqNullSafe(TOO_MANY_REQUESTS),
        "transient_errors": status.isNull() | status.between(500, 599),
    }
    outcomes["fatal_errors"] = ~F.greatest(*outcomes.values())
    key = ["resource", "hour_start"]
    metrics = {"responses": F.lit(True), "retries": F.col("attempt") > 1, **outcomes}
    responses = open_tables(spark, data_dir).response_stream(job.files_per_batch)
    increments = responses.select(
        "response_id",
        "resource",
        F.date_trunc("hour", "fetched_at").alias("hour_start"),
        *(condition.cast("bigint").alias(name) for name, condition in metrics.items()),
    )
    deduplicated = deduplicate_stream(increments, ["response_id"]).drop("response_id")
    hour = F.unix_seconds("hour_start")
    hourly_counts = KeyedTable(
        spark, job.path("fetch_health"), deduplicated.schema, key, hour
    )
    job.run("fetch_health", deduplicated, hourly_counts.add)
    return hourly_counts.read()


def _read_successful_responses(
    tables: Tables, resource: Resource, job: StreamJob
) -> DataFrame:
    """Decode a resource's 2xx responses, repartitioned so even a one-file batch uses all cores."""
    responses = filter_by_resources(
        tables.response_stream(job.files_per_batch), [resource]
    )
    successful = responses.filter(is_success(F.col("http_status")))
    num_partitions = int(tables.spark.conf.get("spark.sql.shuffle.partitions"))
    return decode_pages(successful.repartition(num_partitions), resource)
