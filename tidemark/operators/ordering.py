"""Row numbers, running sums and lag/lead values over ordered groups of any size.

A standard window function sends a whole group to one task. Here rows are range-partitioned by group
and sort order, which splits a large group into *slices*. Each slice is processed independently, and
a summary with one row per group and slice supplies the values from preceding and following slices.

In all functions, `order_by` is ascending with nulls first and must be unique within a group.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidemark.session import checkpoint, stage

type Order = Sequence[Column | str]
type Values = Mapping[str, Column]

# `monotonically_increasing_id` stores the partition id above this many low-order bits.
_ROW_BITS = 33


def watermark_order(watermark: str) -> list[Column | str]:
    """Return the sort order of stored tables: by watermark, with nulls last."""
    return [F.isnull(watermark), watermark]


def sort_with_sequence(df: DataFrame, order_by: Order) -> DataFrame:
    """Sort rows globally and add `sequence`, which is increasing but not consecutive.

    The values depend on range partition sampling, so materialize the result before reusing it.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return sorted_df.selectExpr("*", "monotonically_increasing_id() AS sequence")


def sort_and_checkpoint(df: DataFrame, order_by: Order) -> DataFrame:
    """Apply `sort_with_sequence` and checkpoint, so downstream tasks see a stable `sequence`."""
    return checkpoint(sort_with_sequence(df, order_by))


def number_sorted_rows(sorted_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace `sequence` with a consecutive `position` within each group.

    The input's sort order must begin with `keys`.
    """
    sliced = _with_slices(sorted_df, keys)
    slice_stats = sliced.groupBy("group", "slice").agg(
        F.count("*").alias("size"), F.max("sequence").alias("last_sequence")
    )
    last_position = F.sum("size").over(Window.partitionBy("group").orderBy("slice"))
    offset = (last_position - F.col("last_sequence")).alias("shift")
    joined = sliced.join(
        stage(slice_stats.select("group", "slice", offset)), ["group", "slice"]
    )
    numbered = joined.selectExpr("*", "sequence + shift AS position")
    return numbered.drop("group", "slice", "sequence", "shift")


def with_row_number(df: DataFrame) -> tuple[DataFrame, int]:
    """Add a zero-based `row_number` in the current row order, and also return the row count."""
    checkpointed = checkpoint(
        df.selectExpr("*", "monotonically_increasing_id() AS row_number")
    )
    partition = F.shiftright("row_number", _ROW_BITS)
    offset_entries, row_count = ["-1L, 0L"], 0
    for partition_id, size in sorted(checkpointed.groupBy(partition).count().collect()):
        offset_entries.append(
            f"{partition_id}L, {row_count - (partition_id << _ROW_BITS)}L"
        )
        row_count += size
    offset = F.expr(f"map({', '.join(offset_entries)})")[partition]
    return (
        checkpointed.withColumn("row_number", F.col("row_number") + offset),
        row_count,
    )


def with_position(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Add `position`, the one-based row number within each group."""
    return number_sorted_rows(sort_and_checkpoint(df, [*keys, *order_by]), keys)


def with_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    *,
    running: Values | None = None,
    before: Values | None = None,
    after: Values | None = None,
) -> DataFrame:
    """Add window columns over each ordered group. Mappings are from column name to expression.

    * `running`: the cumulative sum up to and including the current row.
    * `before`: the nearest non-null value in a preceding row.
    * `after`: the nearest non-null value in a following row.
    """
    sliced = _with_slices(sort_and_checkpoint(df, [*keys, *order_by]), keys)
    windowed = _apply_windows_by_slice(sliced, running or {}, before or {}, after or {})
    return windowed.drop("group", "slice", "sequence")


def with_streak_id(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    value: Column,
    breaks: Callable[[Column, Column], Column],
    after: Values | None = None,
) -> DataFrame:
    """Add `streak`, an id that increments within a group whenever `breaks(previous, value)` holds.

    `previous` is the nearest preceding non-null `value`. See `with_window_columns` for `after`.
    """
    sliced = _with_slices(sort_and_checkpoint(df, [*keys, *order_by]), keys)
    lagged = checkpoint(
        _apply_windows_by_slice(sliced, {}, {"previous": value}, after or {})
    )
    is_break = breaks(F.col("previous"), value).cast("int")
    numbered = _apply_windows_by_slice(lagged, {"streak": is_break}, {}, {})
    return numbered.drop("group", "slice", "sequence", "previous")


def _with_slices(sorted_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `slice` and `group`, a struct of the keys that serves as a null-safe join key."""
    slice_id = F.shiftright("sequence", _ROW_BITS)
    # Without keys, all rows form one group. A literal would trigger Spark's unpartitioned window
    # warning, even though that window only processes one row per slice.
    group = F.struct(*keys) if keys else F.col("sequence") >= 0
    return sorted_df.withColumns({"group": group, "slice": slice_id})


def _apply_windows_by_slice(
    sliced: DataFrame, running: Values, before: Values, after: Values
) -> DataFrame:
    def build_window_exprs(
        partition_by: Sequence[str], order_col: str
    ) -> dict[str, Column]:
        """Build a window expression per value, over strictly preceding or following rows."""
        preceding = _preceding_rows_window(partition_by, F.asc(order_col))
        following = _preceding_rows_window(partition_by, F.desc(order_col))
        return {
            **{name: F.sum(name).over(preceding) for name in running},
            **{name: F.last(name, ignorenulls=True).over(preceding) for name in before},
            **{name: F.last(name, ignorenulls=True).over(following) for name in after},
        }

    def sequence_if_not_null(name: str) -> Column:
        return F.when(F.isnotnull(name), F.col("sequence"))

    df = sliced.withColumns({**running, **before, **after})
    slice_stats = df.groupBy("group", "slice").agg(
        *(F.sum(name).alias(name) for name in running),
        *(F.max_by(name, sequence_if_not_null(name)).alias(name) for name in before),
        *(F.min_by(name, sequence_if_not_null(name)).alias(name) for name in after),
    )
    cross_slice = F.struct(
        *(
            value.alias(name)
            for name, value in build_window_exprs(["group"], "slice").items()
        )
    )
    is_split = F.count("*").over(Window.partitionBy("group")) > 1
    boundary_values = slice_stats.select(
        "group", "slice", F.when(is_split, cross_slice).alias("outside")
    )
    # Safe to broadcast: only the first and last group in a slice can span other slices, so this
    # table has at most two rows per shuffle partition, regardless of data size.
    split_groups = F.broadcast(boundary_values.filter(F.isnotnull("outside")))

    in_slice = build_window_exprs(["slice", "group"], "sequence")
    combined = {
        name: F.coalesce(in_slice[name], f"outside.{name}")
        for name in (*before, *after)
    }
    for name in running:
        terms = (F.col(name), in_slice[name], F.col(f"outside.{name}"))
        combined[name] = sum(F.coalesce(term, F.lit(0)) for term in terms)
    return (
        df.join(split_groups, ["group", "slice"], "left")
        .withColumns(combined)
        .drop("outside")
    )


def _preceding_rows_window(partition_by: Sequence[str], order_by: Column) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
