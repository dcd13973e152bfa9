"""A keyed table with one current row per record, for consumers who do not need version history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.layout import compact
from tidemark.operators.latest import get_current_rows, get_max_row_per_key
from tidemark.resources import VEHICLES
from tidemark.schema import Resource
from tidemark.session import stage
from tidemark.sources.pulls import read_pulls
from tidemark.sources.tables import DataDir, filter_by_resources, open_tables
from tidemark.storage.batches import KeyedTable
from tidemark.storage.consumed import unconsumed
from tidemark.storage.versions import resolve_table_folder

# A row's source pull and position. Null for rows seeded from stored versions, so those lose ties.
_LINEAGE_COLUMNS = {"pull_id": "bigint", "page_number": "int", "item_index": "int"}


class CurrentTable:
    """A resource's current row for each account and business key, published in `folder`."""

    def __init__(self, spark: SparkSession, folder: str, resource: Resource):
        self.resource = resource
        fields = {field.name: field.type for field in resource.fields}
        columns = {"account_id": "bigint", **fields, **_LINEAGE_COLUMNS}
        ddl = ", ".join(f"{name} {type_name}" for name, type_name in columns.items())
        self.key = ["account_id", resource.key]
        schema = StructType.fromDDL(ddl)
        self.table = KeyedTable(
            spark, folder, schema, self.key, bucket=F.col("account_id")
        )

    def start_from(self, stored: DataFrame) -> None:
        """Seed the table from stored versions, unless it has already been published."""
        if self.table.next_batch_id() == 1:
            current = get_current_rows(stored, self.resource, *self.resource.columns)
            null_lineage = {
                name: F.lit(None).cast(type_name)
                for name, type_name in _LINEAGE_COLUMNS.items()
            }
            self.table.upsert(current.withColumns(null_lineage), 1)

    def upsert(self, records: DataFrame) -> None:
        """Upsert only new or newer records. Safe for replayed and late-arriving pulls."""
        batch_id = self.table.next_batch_id()
        order_by = ("last_change_date", "last_change_record_id", *_LINEAGE_COLUMNS)
        incoming = stage(
            get_max_row_per_key(records.dropna(subset=self.key), self.key, order_by)
        )
        existing = self.table.lookup(incoming).select(
            *self.key, F.struct(*order_by).alias("known")
        )
        is_newer = F.isnull("known") | (F.struct(*order_by) > F.col("known"))
        if not incoming.isEmpty():
            self.table.upsert(
                incoming.join(existing, self.key, "left").filter(is_newer), batch_id
            )

    def read(self) -> DataFrame:
        """Read the table, with `origin` set to `fresh` for pulled rows and `stored` otherwise."""
        origin = F.when(F.isnull("pull_id"), "stored").otherwise("fresh")
        return self.table.read().withColumn("origin", origin)


def vehicles_current_upsert(
    spark: SparkSession, data_dir: DataDir, work_dir: str | None = None
) -> DataFrame:
    """Maintain one current row per vehicle from the stored versions and all accepted pulls."""
    tables = open_tables(spark, data_dir)
    folder = resolve_table_folder(spark, work_dir, "current_vehicles")
    vehicles = CurrentTable(spark, f"{folder}/rows", VEHICLES)
    vehicles.start_from(tables.stored(VEHICLES))
    with unconsumed(
        filter_by_resources(tables.responses, [VEHICLES]), f"{folder}/pulls"
    ) as responses:
        vehicles.upsert(read_pulls(responses, VEHICLES).records(VEHICLES))
    return compact(vehicles.read(), VEHICLES, "account_id", "origin")
