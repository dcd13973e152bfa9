"""Exact deduplication. All fields are compared after type casting, using null-safe equality."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.schema import Resource


def deduplicate_records(
    records: DataFrame, resource: Resource, group_cols: Sequence[str]
) -> DataFrame:
    """Return one row per distinct record within each `group_cols` group.

    `copies` is the record's occurrence count, and `first_seen` orders the records of an extract by
    the page and item of their first occurrence. Duplicates are pre-aggregated before the shuffle.
    """
    position = F.shiftleft(F.col("page_number").cast("bigint"), 32) + F.col(
        "item_index"
    )
    return records.groupBy(*group_cols, *resource.columns).agg(
        F.count("*").alias("copies"), F.min(position).alias("first_seen")
    )


def dedup_counts() -> list[Column]:
    """Return aggregates over `deduplicate_records` that count its input and output rows."""
    return [F.sum("copies").alias("input_rows"), F.count("*").alias("output_rows")]


def with_duplicate_rate(counts: DataFrame) -> DataFrame:
    """Add `removed_rows` and `duplicate_rate` (percent) to `dedup_counts`, treating nulls as 0."""
    removed = F.col("input_rows") - F.col("output_rows")
    rate = F.coalesce(F.try_divide(removed * 100.0, "input_rows"), F.lit(0.0))
    filled = counts.fillna(0, ["input_rows", "output_rows"])
    return filled.withColumns({"removed_rows": removed, "duplicate_rate": rate})


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """In update mode, emit one row per key, in the micro-batch where the key first appears.

    Unlike streaming `dropDuplicates`, this pre-aggregates duplicates before the shuffle. All rows
    in a batch share the same `current_timestamp`, even on replay, so a key is new as long as it has
    only one distinct batch timestamp.
    """
    value_aggs = (
        F.any_value(name).alias(name) for name in stream.columns if name not in keys
    )
    is_new = (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    timestamped = stream.withColumn("batch_time", F.current_timestamp())
    return (
        timestamped.groupBy(*keys)
        .agg(is_new, *value_aggs)
        .filter("is_new")
        .drop("is_new")
    )


def diff_rows(
    old_df: DataFrame, new_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the distinct rows of both inputs over `columns`, with `in_old` and `in_new` flags."""
    unioned = old_df.selectExpr(*columns, "false AS is_new").unionByName(
        new_df.selectExpr(*columns, "true AS is_new")
    )
    is_new = F.col("is_new")
    return unioned.groupBy(*columns).agg(
        F.bool_or(~is_new).alias("in_old"), F.bool_or(is_new).alias("in_new")
    )
