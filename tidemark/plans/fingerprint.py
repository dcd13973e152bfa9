"""Filter fingerprints, which prevent mixing rows pulled with different filters in one table.

Only user-defined filters are hashed. Scope, floor and lookback may change between runs.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.time import format_iso_timestamp
from tidemark.plans.settings import SOLD
from tidemark.resources import SNAPSHOT_NAMES, VEHICLES

# The source requires a sale period when requesting sold vehicles; this code means "any time".
SOLD_AT_ANY_TIME = 5
DISPLAY_HASH_DIGITS = 8


def sold_date_code(status_codes: Column | str) -> Column:
    """Return the sale period code if `status_codes` includes `SOLD`, otherwise null."""
    return F.when(F.array_contains(status_codes, SOLD), SOLD_AT_ANY_TIME)


def canonical_filters() -> Column:
    """Serialise a feed's filters as JSON with sorted keys, explicit nulls and no whitespace."""
    cursor = format_iso_timestamp("cursor_date").alias("last_change_date")
    sale_period = sold_date_code("status_codes").alias("sold_date_code")

    def to_json(*cols: Column | str) -> Column:
        return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})

    return (
        F.when(F.col("resource").isin(*SNAPSHOT_NAMES), "{}")
        .when(
            F.col("resource") == VEHICLES.name,
            to_json(cursor, sale_period, "status_codes"),
        )
        .otherwise(to_json(cursor))
    )


def fingerprint() -> Column:
    """Return the SHA-256 hash of `canonical_filters` as lowercase hex."""
    return F.sha2(canonical_filters(), 256)


def conflict_message(location: Column) -> Column:
    """Build the error message for a planned feed whose filters changed since its prior run."""
    return F.format_string(
        "The filters of %s changed from %s to %s, so new rows would not match the table at %s. "
        "Restore the old filters, or bootstrap the feed again with recover_stuck_feeds.",
        "resource",
        F.substring("prior_hash", 1, DISPLAY_HASH_DIGITS),
        F.substring("filters_hash", 1, DISPLAY_HASH_DIGITS),
        location,
    )
