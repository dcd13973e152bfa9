"""Shared helpers for corpus operators: table reads, document keys and Arrow batch processing."""

import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tidemark.llm.arrays import slice_by_bytes
from tidemark.session import configure_session, register_pickle_by_value, stage

# Bytes of text per batch. A task's working arrays use roughly 20 times this much memory.
BATCH_BYTES = 6 << 20

# Defaults, applied only when the session does not already set a value.
CORPUS_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES),
    # Each step is staged as a table in shared storage, so its shuffle files can be cleaned up.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

# At this size, a lookup table with a few numeric columns uses about 50 MB of executor memory.
MAX_BROADCAST_ROWS = 500_000


def configure_for_corpus(spark: SparkSession) -> SparkSession:
    """Apply the library settings and `CORPUS_SETTINGS` to the session and return it."""
    for key, value in CORPUS_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return configure_session(spark)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Configure the session for long texts and read `<name>.parquet` from `data_dir`."""
    return configure_for_corpus(spark).read.parquet(
        f"{str(data_dir).rstrip('/')}/{name}.parquet"
    )


def sanitize_text(column_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column_name).cast("string")), F.lit(""))


def document_key() -> Column:
    """Build a key that sorts by `doc_id`, nulls first, with a text hash as the tiebreaker."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("id"), F.xxhash64("text").alias("hash")
    )


def is_held_out() -> Column:
    """Flag the third of rows held out from training. Rows with a null `doc_id` are not held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def temp_column_name() -> str:
    """Generate a temporary column name that cannot collide with the caller's columns."""
    return f"helper_{uuid.uuid4().hex}"


def stage_lookup(df: DataFrame) -> DataFrame:
    """Stage a fixed-width lookup table for a join with documents, which are expensive to shuffle.

    Tables of up to `MAX_BROADCAST_ROWS` rows are broadcast; larger ones use a shuffle join.
    """
    staged = stage(df)
    return F.broadcast(staged) if staged.count() <= MAX_BROADCAST_ROWS else staged


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[..., T], *args: object
) -> Callable[[], T]:
    """Return a getter that caches `factory(*args)` per worker. `args` must be plain, bounded data.

    The result is stored in the broadcast value, which workers retain between tasks.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> T:
        if "built" not in broadcast.value:
            broadcast.value["built"] = factory(*broadcast.value["arguments"])
        return broadcast.value["built"]

    return get_or_create


def annotate(
    df: DataFrame,
    input_columns: Sequence[Column],
    batch_fn: Callable[..., Sequence],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns in `schema` to `df` with an Arrow UDF, overwriting any with the same names.

    `batch_fn` takes one Arrow array per input column, with about `batch_bytes` in the first, and
    returns one array or list per output column. All other columns stay in the JVM.
    """
    register_pickle_by_value()
    output_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_type))

    def compute_slice(arrays: Sequence[pa.Array], row_slice: slice) -> pa.Array:
        columns = batch_fn(*(array[row_slice] for array in arrays))
        typed_arrays = [
            pa.array(column, f.type) for column, f in zip(columns, fields, strict=True)
        ]
        return pa.StructArray.from_arrays(typed_arrays, fields=fields)

    def compute_batch(*arrays: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute_slice(arrays, s) for s in slice_by_bytes(arrays[0], batch_bytes)]
        )

    # Mark as nondeterministic so the optimizer does not copy the UDF into each filter on its result.
    batch_udf = F.arrow_udf(compute_batch, output_type).asNondeterministic()
    temp_col = temp_column_name()
    result_df = df.withColumn(temp_col, batch_udf(*input_columns))
    return result_df.withColumns(
        {field: F.col(temp_col)[field] for field in output_type.names}
    ).drop(temp_col)


def sum_counters(
    df: DataFrame,
    num_counters: int,
    update_fn: Callable[[pa.RecordBatch, np.ndarray], None],
) -> np.ndarray:
    """Sum the counters that `update_fn(batch, counters)` increments over all batches of `df`.

    Requires a non-null `text` column. Each partition is pre-aggregated, so at most `num_counters`
    values are shuffled per task, and at most that many are collected to the driver.
    """
    register_pickle_by_value()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(num_counters)
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], BATCH_BYTES):
                update_fn(batch[row_slice], counters)
        nonzero_indices = np.flatnonzero(counters)
        yield pa.record_batch(
            {"counter": nonzero_indices, "value": counters[nonzero_indices]}
        )

    partial_sums = df.mapInArrow(count_partition, "counter bigint, value double")
    sums = partial_sums.groupBy("counter").agg(F.sum("value").alias("value")).toArrow()
    totals = np.zeros(num_counters)
    totals[sums["counter"].to_numpy()] = sums["value"].to_numpy()
    return totals
