"""Tables that apply each batch exactly once by batch id and write only its changes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidemark.operators.latest import get_max_row_per_key
from tidemark.session import create_empty_df, stage
from tidemark.storage.versions import Version, Versions

# Small recent versions are compacted once a keyed table has this many live versions.
COMPACTION_THRESHOLD = 16
# Maximum number of buckets a lookup pushes down as a filter. Larger lookups scan all buckets.
MAX_NAMED_BUCKETS = 10_000

_MERGED_FROM_SEPARATOR = "-from-"


class AppendTable:
    """An append-only table with one version per batch."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType | str):
        self.versions = Versions(spark, folder)
        self.schema = schema

    def write(self, df: DataFrame, batch_id: int, label: str = "") -> None:
        """Append a batch unless an earlier attempt already committed it."""
        if any(version.number == batch_id for version in self.versions.committed()):
            # A stateful stream saves its state only if the batch is computed.
            df.write.format("noop").mode("append").save()
            return
        version = self.versions.begin(batch_id, label)
        df.write.parquet(self.versions.path(version))
        self.versions.commit(version)

    def read(self, versions: list[Version] | None = None) -> DataFrame:
        """Read the given versions, or all committed versions by default."""
        selected = self.versions.committed() if versions is None else versions
        spark = self.versions.spark
        paths = [self.versions.path(version) for version in selected]
        if not paths:
            return create_empty_df(spark, self.schema)
        return spark.read.schema(self.schema).parquet(*paths)

    def read_from(self, batch_id: int) -> DataFrame:
        """Read the given batch and all later ones."""
        return self.read([v for v in self.versions.committed() if v.number >= batch_id])


class KeyedTable:
    """A merge-on-read table with one row per key, where later versions override earlier ones.

    Files are sorted by `bucket`, an integer derived from the keys. If keys that change together
    have nearby buckets, Parquet statistics let a lookup skip most of the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        keys: list[str],
        bucket: Column,
    ):
        metadata_fields = (
            StructField(name, LongType()) for name in ("bucket", "batch_id")
        )
        self.changes = AppendTable(
            spark, folder, StructType([*schema, *metadata_fields])
        )
        self.schema, self.keys = schema, keys
        self._bucket = F.coalesce(bucket.cast("bigint"), F.lit(0))

    def next_batch_id(self) -> int:
        """Return the next batch id for a non-streaming write, starting at 1."""
        return self.changes.versions.begin().number

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch, which must have at most one row per key."""
        metadata_columns = {
            "bucket": self._bucket,
            "batch_id": F.lit(batch_id).cast("bigint"),
        }
        df = df.select(*self.schema.names).withColumns(metadata_columns)
        label = ""
        if to_compact := self._due_for_merging(self._live_versions(batch_id)):
            df = self._latest(df.unionByName(self.changes.read(to_compact)))
            label = f"{_MERGED_FROM_SEPARATOR}{_get_first_batch_id(to_compact[0])}"
        self.changes.write(df.sortWithinPartitions("bucket"), batch_id, label)

    def add(self, increments: DataFrame, batch_id: int) -> None:
        """Sum a batch's increments by key and add them to the stored totals."""
        deltas = stage(self._sums(increments))
        self.upsert(
            self._sums(self.lookup(deltas, batch_id).unionByName(deltas)), batch_id
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the one before a batch. Only later versions are shuffled."""
        versions = self._live_versions(before)
        updates = self.changes.read(versions[1:])
        unchanged = _null_safe_join(
            self.changes.read(versions[:1]), updates, self.keys, "left_anti"
        )
        return unchanged.unionByName(self._latest(updates)).select(*self.schema.names)

    def lookup(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Like `read`, for the keys in `keys_df`. Key columns the bucket ignores are optional."""
        df = self.changes.read(self._live_versions(before))
        buckets = keys_df.select(self._bucket).distinct().take(MAX_NAMED_BUCKETS + 1)
        if len(buckets) <= MAX_NAMED_BUCKETS:
            df = df.filter(
                f"bucket IN ({', '.join(str(row[0]) for row in buckets) or 'NULL'})"
            )
        join_keys = [name for name in self.keys if name in keys_df.columns]
        return self._latest(
            _null_safe_join(df, keys_df, join_keys, "left_semi")
        ).select(*self.schema.names)

    def _sums(self, df: DataFrame) -> DataFrame:
        value_fields = (field for field in self.schema if field.name not in self.keys)
        sums = (
            F.sum(field.name).cast(field.dataType).alias(field.name)
            for field in value_fields
        )
        return df.groupBy(*self.keys).agg(*sums)

    def _latest(self, df: DataFrame) -> DataFrame:
        return get_max_row_per_key(df, self.keys, ["batch_id"])

    def _live_versions(self, before: int | None) -> list[Version]:
        versions = []
        for version in reversed(self.changes.versions.committed()):
            if before is None or version.number < before:
                versions.insert(0, version)
                before = _get_first_batch_id(version)
        return versions

    def _due_for_merging(self, versions: list[Version]) -> list[Version]:
        """Return the versions to compact once `COMPACTION_THRESHOLD` is reached.

        Compaction starts at the first version that is no larger than all later ones combined,
        and always includes the last two.
        """
        if len(versions) < COMPACTION_THRESHOLD:
            return []
        sizes = [self.changes.versions.size(version) for version in versions]
        start_indices = (
            i for i in range(len(versions) - 2) if sizes[i] <= sum(sizes[i + 1 :])
        )
        return versions[next(start_indices, len(versions) - 2) :]


def _get_first_batch_id(version: Version) -> int:
    """Return the id of the earliest batch included in a version."""
    return int(version.token.partition(_MERGED_FROM_SEPARATOR)[2] or version.number)


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a semi or anti join that treats null keys as equal."""
    key = F.struct(*keys).alias("whole_key")
    return (
        left.select("*", key)
        .join(right.select(key), "whole_key", how)
        .drop("whole_key")
    )
