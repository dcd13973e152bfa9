"""Evaluate named conditions and return the names of those that match each row."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_matching_rule(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the name of the first true condition. Null conditions are treated as false."""
    (name, condition), *rest = conditions.items()
    result = F.when(condition, name)
    for name, condition in rest:
        result = result.when(condition, name)
    return result.otherwise(otherwise)


def all_matching_rules(conditions: Mapping[str, Column]) -> Column:
    """Return the names of all true conditions as an array."""
    return F.array_compact(
        F.array(*(F.when(cond, name) for name, cond in conditions.items()))
    )
