"""Apply feed filters to pulled records, since landed pulls may contain more than was requested."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.schema import Resource

FILTER_COLUMNS = ("scope", "pull_start", "status_codes")


def in_scope(resource: Resource, get_field: Callable[[str], Column] = F.col) -> Column:
    """Check whether a record's lessee code is in `scope`. True for resources without that field."""
    if "lessee_code" not in resource.columns:
        return F.lit(True)
    return F.array_contains("scope", get_field("lessee_code"))


def matches_feed_filters(
    resource: Resource, get_field: Callable[[str], Column] = F.col
) -> Column:
    """Check whether a record matches the `FILTER_COLUMNS` of its planned feed.

    An unset filter matches everything; a set filter never matches null. `get_field` maps a field
    name to the record's value and defaults to the column of that name.
    """
    start = F.col("pull_start")
    predicate = in_scope(resource, get_field)
    if not resource.is_snapshot:
        predicate &= start.isNull() | (get_field(resource.watermark) >= start)
    if "status_code" in resource.columns:
        no_status_filter = F.coalesce(F.array_size("status_codes"), F.lit(0)) == 0
        predicate &= no_status_filter | F.array_contains(
            "status_codes", get_field("status_code")
        )
    return predicate


def filter_records_by_plan(
    records: DataFrame, resource: Resource, plan: DataFrame
) -> DataFrame:
    """Keep records matching their feed's filters. `plan` must only contain feeds of `resource`."""
    filters = plan.select("account_id", *FILTER_COLUMNS)
    return (
        records.join(filters, "account_id")
        .filter(matches_feed_filters(resource))
        .drop(*FILTER_COLUMNS)
    )


def filter_records_by_scope(
    records: DataFrame, resource: Resource, accounts: DataFrame
) -> DataFrame:
    """Keep records that belong to one of `accounts` and are within that account's scope."""
    scopes = accounts.select("account_id", "scope")
    return records.join(scopes, "account_id").filter(in_scope(resource)).drop("scope")
