"""Select one row per key.

These operators use aggregations rather than window functions: each input partition is reduced to
one row per key before the shuffle, so a skewed key costs no more than any other.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.schema import Resource

# Sort columns that order the stored versions of a record from oldest to newest.
VERSION_ORDER = ("last_change_date", "last_change_record_id", "row_id")


def get_max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the maximum `order_by` value for each key. Nulls sort lowest."""
    return _select_row_per_key(F.max_by, df, keys, order_by)


def get_min_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the minimum `order_by` value for each key. Nulls sort lowest."""
    return _select_row_per_key(F.min_by, df, keys, order_by)


def get_current_rows(stored: DataFrame, resource: Resource, *columns: str) -> DataFrame:
    """Return `account_id`, the business key and `columns` for the latest version of each record.

    A refresh does not upsert by key, so old and new versions can coexist. Rows with a null business
    key are dropped.
    """
    keys = ["account_id", resource.key]
    versions = stored.filter(F.col(resource.key).isNotNull())
    projected = versions.select(*dict.fromkeys([*keys, *columns, *VERSION_ORDER]))
    return get_max_row_per_key(projected, keys, VERSION_ORDER).select(
        *dict.fromkeys([*keys, *columns])
    )


def _select_row_per_key(
    agg_func: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    value_cols_sql = ", ".join(f"`{name}`" for name in df.columns if name not in keys)
    selected_row = agg_func(
        F.expr(f"struct({value_cols_sql})"), F.struct(*order_by)
    ).alias("picked")
    return df.groupBy(*keys).agg(selected_row).select(*keys, "picked.*")
