"""Read a data folder's settings, landed pages and stored state, each from `<name>.parquet`."""

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.resources import ALL_RESOURCES
from tidemark.schema import Resource
from tidemark.session import configure_session
from tidemark.storage.formats import CSV

ACCOUNT_SCHEMA = """
    account_id bigint, organization_id string, lessee_codes array<string>, output_format string,
    compression string, lookback_days int, earliest_date date, page_size int
"""
RESOURCE_CONFIG_SCHEMA = """
    config_id bigint, account_id bigint, resource string, incremental boolean,
    cursor_date timestamp, status_codes array<int>
"""
RUN_LOG_SCHEMA = """
    run_id bigint, account_id bigint, resource string, engine_version string, run_mode string,
    run_started_utc timestamp, run_completed_utc timestamp, most_recent_record_utc timestamp,
    record_count bigint, output_format string, compression string, filters_hash string
"""
RESPONSE_SCHEMA = """
    response_id bigint, account_id bigint, resource string, pull_id bigint, page_number int,
    attempt int, http_status int, fetched_at timestamp, body string
"""
CSV_ROW_SCHEMA = """
    row_id bigint, account_id bigint, resource string, header_line string, record_line string
"""


class Tables:
    """The tables of one data folder. Each is a file or a folder of files, listed on first use."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure_session(spark)
        self.folder = str(folder).rstrip("/")
        self._stored: dict[str, DataFrame] = {}

    @cached_property
    def accounts(self) -> DataFrame:
        """One row per account, with its raw user-entered settings."""
        return self._read("accounts", ACCOUNT_SCHEMA)

    @cached_property
    def resource_configs(self) -> DataFrame:
        """One row per resource configured for an account, with its filters."""
        return self._read("resource_configs", RESOURCE_CONFIG_SCHEMA)

    @cached_property
    def run_log(self) -> DataFrame:
        """One row per run record."""
        return self._read("run_log", RUN_LOG_SCHEMA)

    @cached_property
    def responses(self) -> DataFrame:
        """One row per landed HTTP response for a known resource."""
        return filter_by_resources(self._read("api_pages", RESPONSE_SCHEMA))

    @cached_property
    def csv_rows(self) -> DataFrame:
        """One row per stored CSV record for a known resource, with its file's header."""
        return filter_by_resources(self._read("csv_rows", CSV_ROW_SCHEMA))

    def stored(self, resource: Resource) -> DataFrame:
        """Read a resource's stored Parquet table using the files' schema, to expose schema drift."""
        if resource.table not in self._stored:
            self._stored[resource.table] = self.spark.read.parquet(
                self.path(resource.table)
            )
        return self._stored[resource.table]

    def response_stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Read `responses` as a file stream."""
        return filter_by_resources(
            self._stream("api_pages", RESPONSE_SCHEMA, files_per_batch)
        )

    def stored_stream(
        self, resource: Resource, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read a resource's stored table as a file stream."""
        return self._stream(resource.table, resource.stored_schema, files_per_batch)

    def path(self, table: str) -> str:
        """Return the path of the given table."""
        return f"{self.folder}/{table}.parquet"

    def stored_location(self) -> Column:
        """Return a feed's storage path based on its `resource` and `output_format`."""
        location = F.when(F.col("output_format") == CSV, self.path("csv_rows"))
        for resource in ALL_RESOURCES:
            location = location.when(
                F.col("resource") == resource.name, self.path(resource.table)
            )
        return location

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table))

    def _stream(
        self, table: str, schema: StructType | str, files_per_batch: int | None
    ) -> DataFrame:
        reader = self.spark.readStream.schema(schema)
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The streaming file source only accepts a single file if its path is a glob pattern.
        return reader.parquet(self.path(f"{{{table}}}"))


# A job's input: a data folder path or an existing `Tables` instance.
type DataDir = str | Tables


def open_tables(spark: SparkSession, data_dir: DataDir) -> Tables:
    """Return the `Tables` for a data folder, reusing the instance if one is given."""
    return data_dir if isinstance(data_dir, Tables) else Tables(spark, data_dir)


def filter_by_resources(
    df: DataFrame, resources: Iterable[Resource] = ALL_RESOURCES
) -> DataFrame:
    """Return the rows whose `resource` column matches one of `resources`."""
    return df.filter(F.col("resource").isin([resource.name for resource in resources]))
