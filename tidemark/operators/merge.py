"""Window replacement: the fresh extract is the source of truth from the window start onward.

Stored rows inside the window are replaced by fresh rows, so source updates and deletes propagate
without a merge key. This takes only a filter and a union; the stored side is not shuffled.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.errors import ConfigurationError, SchemaMismatchError
from tidemark.schema import Resource


def watermark_column(resource: Resource) -> Column:
    """Return the resource's watermark column, or a null timestamp for snapshot resources."""
    return (
        F.lit(None).cast("timestamp")
        if resource.is_snapshot
        else F.col(resource.watermark)
    )


def is_outside_window(watermark: Column, window_start: Column) -> Column:
    """Return a predicate matching the stored rows to retain.

    Rows with a null watermark are retained because no window can extract them again.
    """
    return watermark.isNull() | (watermark < window_start)


def replace_window(
    stored: DataFrame, fresh: DataFrame, watermark: str, window_start: datetime | str
) -> DataFrame:
    """Union the stored rows outside the window with all fresh rows, tagged by `origin`.

    `window_start` is either a UTC timestamp or the name of an extra column in `stored` holding the
    window start of each row's table; rows where it is null are retained. The stored side is cast
    to the schema of the fresh side. Duplicates are not removed.
    """
    for side, df in (("stored", stored), ("fresh", fresh)):
        if watermark not in df.columns:
            raise SchemaMismatchError(
                f"The {side} rows lack the watermark column {watermark!r}."
            )
    if isinstance(window_start, datetime):
        if window_start.utcoffset() != timedelta(0):
            raise ConfigurationError(
                f"The window start {window_start} is not an instant in UTC."
            )
        stored = stored.withColumn("_start", F.lit(window_start))
        window_start = "_start"
    conformed = conform_to_schema(
        stored, StructType([*fresh.schema, stored.schema[window_start]])
    )
    is_retained = F.isnull(window_start) | is_outside_window(
        F.col(watermark), F.col(window_start)
    )
    retained = conformed.filter(is_retained).drop(window_start)
    return retained.selectExpr("*", "'stored' AS origin").unionByName(
        fresh.selectExpr("*", "'fresh' AS origin")
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast the columns of stored rows to match `schema`.

    Missing or extra columns raise `SchemaMismatchError` immediately. A value that cannot be cast
    fails the job instead of becoming null, whether or not the session is in ANSI mode.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    missing = set(schema.names) - set(actual_types)
    extra = set(actual_types) - set(schema.names)
    if missing or extra:
        raise SchemaMismatchError(
            f"The stored rows lack the columns {sorted(missing)} "
            f"and have the extra columns {sorted(extra)}."
        )
    casts = {
        field.name: _strict_cast(field.name, field.dataType.simpleString())
        for field in schema
        if actual_types[field.name] != field.dataType
    }
    cast_df = df.withColumns(casts) if casts else df
    if list(actual_types) == schema.names:
        return cast_df
    return cast_df.selectExpr(*(f"`{name}`" for name in schema.names))


def _strict_cast(name: str, type_name: str) -> Column:
    value = F.col(name)
    message = F.concat(
        F.lit(f"Stored {name} is no {type_name}: "), value.cast("string")
    )
    return F.when(
        value.isNotNull(), F.coalesce(value.try_cast(type_name), F.raise_error(message))
    )
