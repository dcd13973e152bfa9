"""Spark session configuration and shared scratch storage that survives executor loss."""

import atexit
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import urlparse

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemark.errors import ConfigurationError

# Always applied, because the jobs depend on them.
REQUIRED_SETTINGS = {
    # Days, months and timestamps without a time zone are all interpreted as UTC.
    "spark.sql.session.timeZone": "UTC",
    # The default, INT96, has no column statistics, which prevents file skipping by change date.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # JSON allows duplicate keys; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # AQE skew join handling spreads a hot key in a shuffle join across multiple tasks.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

# Applied only if not already set on the session.
DEFAULT_SETTINGS = {
    # One account may hold a large share of a table. Split its skewed join partitions aggressively,
    # even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    # A page can be several megabytes, so the default batch of 4096 would not fit in memory.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    # Pages compress so well that the default minimum of 1 MB takes about a second to parse.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128KB",
    # For wider rows, whole-stage codegen produces a method so large that it runs many times
    # slower until it is JIT-compiled, which takes about as long as the stage itself.
    "spark.sql.codegen.maxFields": "50",
    # CSV tables have one directory per account; avoid launching a listing task for each.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # The streams accept arbitrarily late data, so their state is never evicted. Keep it off-heap
    # and checkpoint only the changes in each batch.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Recommended settings that can only be set at session creation.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Let Spark clean up checkpoints that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A refresh generates more classes than the default cache size of 100, causing recompilation.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Capturing the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the required and default settings to a caller-owned session and return it."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    for key, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_shared_folder(spark: SparkSession) -> str:
    """The scratch folder that all executors can reach, named by `spark.checkpoint.dir`.

    Only a local session may go without the setting; it gets a folder until Python exits.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and urlparse(configured_dir).path.rstrip("/") not in (
        current_dir or ""
    ):
        sc.setCheckpointDir(configured_dir)
    elif not configured_dir and not current_dir:
        if sc.master.partition("[")[0] != "local":
            raise ConfigurationError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="tidemark-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        sc.setCheckpointDir(temp_dir.name)
    return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the shared directory."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared directory. This is the cheapest way to reuse wide rows."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, path: str | None = None, by: str | None = None) -> DataFrame:
    """Write `rows` as Parquet, to the shared directory by default, and read them back.

    Intended for the lookup side of a join, so that Spark plans with its actual size. Below the
    broadcast threshold the large side is not shuffled at all; above it Spark uses a regular
    shuffle join, whose skewed partitions AQE can split. If `by` is given, the output is
    partitioned by that column.
    """
    spark = rows.sparkSession
    path = path or new_scratch_path(spark, "stage")
    rows.write.parquet(path, partitionBy=by)
    return spark.read.schema(rows.schema).parquet(path)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame with `schema` that the optimizer prunes from joins and unions."""
    ddl = schema if isinstance(schema, str) else schema.toDDL()
    return spark.sql(f"SELECT inline(CAST(array() AS array<struct<{ddl}>>)) LIMIT 0")


def register_pickle_by_value() -> None:
    """Pickle this package's task functions by value, so executors don't need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])


def run_concurrently[T, R](
    spark: SparkSession, func: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run `func` on each item concurrently, so that small Spark jobs share the cluster."""
    items = list(items)
    if len(items) < 2:
        return [func(item) for item in items]
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
