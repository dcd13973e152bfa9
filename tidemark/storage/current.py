"""Expose a warehouse's current state as a data folder, for jobs that read stored state."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.errors import ConfigurationError, MissingTableError
from tidemark.schema import Resource
from tidemark.sources.tables import Tables
from tidemark.storage.warehouse import Warehouse


class CurrentTables(Tables):
    """Settings and pages from `folder`, with the Parquet tables and run log from `work_dir`.

    Pass an instance to a job instead of the folder path.
    """

    def __init__(self, spark: SparkSession, folder: str, work_dir: str):
        super().__init__(spark, folder)
        self.warehouse = Warehouse(spark, work_dir, Tables(spark, folder))
        if not self.warehouse.versions.committed():
            raise MissingTableError(f"No run has published to {work_dir}.")

    @cached_property
    def run_log(self) -> DataFrame:
        return self.warehouse.run_log().drop("commit_number", "pull_id")

    @property
    def csv_rows(self) -> DataFrame:
        raise ConfigurationError(
            "Read a warehouse's CSV tables with Warehouse.read or .inspect."
        )

    def stored(self, resource: Resource) -> DataFrame:
        return self.warehouse.read(resource)

    def stored_location(self) -> Column:
        return F.lit(self.warehouse.versions.folder)
