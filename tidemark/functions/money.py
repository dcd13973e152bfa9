"""Monetary expressions. Source doubles are summed as decimals so totals are order-independent."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Costs of this magnitude or greater are treated as data entry errors.
IMPLAUSIBLE_COST = 1e12


def amount(cost: Column) -> Column:
    """Cast a cost to a decimal, rounded half up to cents; 0 if it is null, NaN or implausible."""
    return (
        F.when(F.abs(cost) < IMPLAUSIBLE_COST, cost)
        .otherwise(0.0)
        .cast("decimal(15,2)")
    )


def total(amounts: Column | str) -> Column:
    """Sum decimal amounts exactly and cast the result to double; 0 if there are none."""
    return F.coalesce(F.sum(amounts), F.lit(0)).cast("double")


def is_finite(number: Column | str) -> Column:
    """Check that a number is neither NaN nor infinite. Returns null for null input."""
    return F.abs(number) < float("inf")
