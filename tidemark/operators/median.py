"""Exact medians for groups of any size. Spark's `median` buffers a group's values in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ordering import with_window_columns
from tidemark.session import checkpoint, stage


def compute_exact_medians(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return each group's `size` and the exact `median` of a double column.

    `keys` and `column` must be non-null. Distinct values are ranked across the cluster, and only
    the middle values reach the final aggregation.
    """
    counts = checkpoint(df.groupBy(*keys, column).count())
    group_sizes = stage(counts.groupBy(*keys).agg(F.sum("count").alias("size")))
    ranked = with_window_columns(
        counts, keys, [column], running={"at_or_below": F.col("count")}
    )
    cumulative_count = F.col("at_or_below")
    size = F.col("size")
    is_middle = (2 * cumulative_count >= size) & (
        2 * (cumulative_count - F.col("count")) <= size
    )
    middle_values = ranked.join(group_sizes, list(keys)).filter(is_middle)
    median = F.min(column) / 2 + F.max(column) / 2
    return middle_values.groupBy(*keys, "size").agg(median.alias("median"))
