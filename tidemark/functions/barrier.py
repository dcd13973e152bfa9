"""Keep the optimizer from repeating costly expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def projection_barrier(columns: Mapping[str, Column]) -> Column:
    """A `select` argument that yields the named columns from a generator of one row.

    A later filter or field access would be pushed through a plain projection, and would then
    compute the whole expression again for every mention. It cannot be pushed through a generator.
    """
    return F.inline(
        F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
    )
