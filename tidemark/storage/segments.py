"""Segment metadata that maps an account's table to its data files.

A refresh changes a few days of a table that may hold years, so the rest need not be rewritten. A
table is a short list of *segments*, `struct<version, codec, before, runs>`. Each selects the
account's rows in that version's files whose watermark is null or earlier than `before`. Replacing a
window lowers `before` on the existing segments and appends one for the new rows, so segments cover
consecutive time ranges and only the first has rows with a null watermark. A null segment list
denotes the initial table, and an empty list a table whose stored data is no longer used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.merge import is_outside_window, watermark_column
from tidemark.schema import Resource
from tidemark.storage.formats import PARQUET
from tidemark.storage.versions import Version

SEGMENTS_TYPE = (
    "array<struct<version: string, codec: string, before: timestamp, runs: int>>"
)
# Recent segments are compacted once a table has this many, which bounds read amplification.
MAX_SEGMENTS = 8
# Each run assigns row IDs from a range of this size, starting after those of the kept segments.
ROW_IDS_PER_RUN = 1 << 52

_MAX_ROW_ID = (1 << 63) - 1


def is_live(resource: Resource) -> Column:
    """Return whether a row, joined to its segment, is still part of the table."""
    return F.isnull("before") | is_outside_window(
        watermark_column(resource), F.col("before")
    )


def is_published_parquet() -> Column:
    """Return whether a located feed's table is stored in Parquet files written by a run."""
    return (F.col("output_format") == PARQUET) & (
        F.array_size("segments") > 0
    ).eqNullSafe(True)


def empty_segments() -> Column:
    """Return an empty segment array."""
    return F.array().cast(SEGMENTS_TYPE)


def segments_overlapping_window(start: Column) -> Column:
    """Return the segments of a located feed that may contain rows dated at or after `start`."""
    return F.filter(
        "segments", lambda segment: ~(segment["before"] <= start).eqNullSafe(True)
    )


def prepare_overwrite(feeds: DataFrame) -> DataFrame:
    """Prepare feeds for a run that fully overwrites their tables."""
    empty_segment_columns = dict.fromkeys(
        ["kept_segments", "merged_segments"], empty_segments()
    )
    return feeds.withColumns({**empty_segment_columns, "first_row_id": F.lit(1)})


def prepare_append(
    feeds: DataFrame, before: Column, keeps_rows: Column | None = None
) -> DataFrame:
    """Prepare located feeds for an append, truncating their tables at `before` unless it is null.

    Rows in `kept_segments` stay in place, while rows in `merged_segments` are rewritten with the
    new rows. The whole table is rewritten if it is the initial table, uses a codec other than the
    feed's `compression`, has run out of row IDs, or is CSV, which users open as plain files.
    Both lists are empty where `keeps_rows` is false. New row IDs start at `first_row_id`.
    """
    can_keep_segments = (
        is_published_parquet()
        & (F.col("last_row_id") <= _MAX_ROW_ID - ROW_IDS_PER_RUN)
        & F.forall("segments", lambda segment: segment["codec"] == F.col("compression"))
    )
    remaining = F.col("remaining")
    num_kept = F.col("staying")
    should_keep_rows = F.lit(True) if keeps_rows is None else keeps_rows
    return (
        feeds.withColumn(
            "remaining",
            F.when(should_keep_rows, _truncate_segments(before)).otherwise(
                empty_segments()
            ),
        )
        .withColumn(
            "staying",
            F.when(can_keep_segments, _count_unmerged_segments("remaining")).otherwise(
                0
            ),
        )
        .withColumn(
            "kept_segments",
            F.coalesce(F.slice(remaining, 1, num_kept), empty_segments()),
        )
        .withColumn(
            "merged_segments", F.slice(remaining, num_kept + 1, F.size(remaining))
        )
        .withColumn(
            "first_row_id", F.when(num_kept > 0, F.col("last_row_id") + 1).otherwise(1)
        )
        .drop("remaining", "staying")
    )


def locate_merged_segments(feeds: DataFrame) -> DataFrame:
    """Point prepared feeds at their `merged_segments`, so reads return only the rows to rewrite."""
    return feeds.withColumn("segments", F.col("merged_segments"))


def segments_after_write(version: Version) -> Column:
    """Return a prepared feed's `kept_segments` followed by the segment written in `version`."""
    new_segment = F.struct(
        F.lit(str(version)).alias("version"),
        F.col("compression").alias("codec"),
        F.lit(None).cast("timestamp").alias("before"),
        F.expr(f"1 + coalesce({_total_runs_sql('merged_segments')}, 0)").alias("runs"),
    )
    return F.concat("kept_segments", F.array(new_segment))


def _truncate_segments(before: Column) -> Column:
    """Cap each segment's upper bound at `before`, dropping segments that start at or after it."""

    def starts_before_cutoff(_: Column, index: Column) -> Column:
        return ~(F.get("segments", index - 1)["before"] >= before).eqNullSafe(True)

    return F.transform(
        F.filter("segments", starts_before_cutoff),
        lambda segment: segment.withField("before", F.least(segment["before"], before)),
    )


def _count_unmerged_segments(segments: str) -> Column:
    """Count the leading segments to exclude from compaction.

    Below `MAX_SEGMENTS`, all are kept. Otherwise the first is kept, and subsequent ones as long as
    each holds more runs than all later segments combined and the limit allows. The bulk of a table
    is therefore never rewritten, and a recent row only a logarithmic number of times.
    """
    later_runs = _total_runs_sql(f"slice({segments}, place + 2, size({segments}))")
    is_merged = (
        f"place > 0 AND (place >= {MAX_SEGMENTS - 2} OR segment.runs <= {later_runs})"
    )
    first_merged = (
        f"array_position(transform({segments}, (segment, place) -> {is_merged}), true)"
    )
    count = F.size(segments)
    return F.when(count < MAX_SEGMENTS, count).otherwise(
        F.expr(first_merged).cast("int") - 1
    )


def _total_runs_sql(segments: str) -> str:
    return f"aggregate({segments}, 0, (total, each) -> total + each.runs)"
