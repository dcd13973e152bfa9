"""Account settings: defaults, validation rules and the feeds configured for valid accounts."""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tidemark.functions.rules import all_matching_rules
from tidemark.functions.text import blank_to_null, strip
from tidemark.resources import RESOURCES_BY_NAME, SNAPSHOT_NAMES, VEHICLES
from tidemark.session import configure_session
from tidemark.sources.tables import DataDir, open_tables
from tidemark.storage.formats import (
    CODECS,
    CSV,
    DEFAULT_CODEC,
    FORMATS,
    NO_CODEC,
    PARQUET,
)

DEFAULT_LOOKBACK_DAYS = 7
DEFAULT_PAGE_SIZE = 200
MAX_PAGE_SIZE = 1000
SCOPE_CODE_LENGTH = 4
# Vehicle status codes.
ORDERED, ACTIVE, OUT_OF_SERVICE, SOLD = 0, 1, 2, 3


def resolve_account_settings(accounts: DataFrame) -> DataFrame:
    """Fill in defaults and derive each account's `scope` and `floor_utc`.

    The scope contains the lessee codes and parent code, trimmed, uppercased, deduplicated and
    sorted. A null lessee code is preserved so that validation can detect it.
    """
    configure_session(accounts.sparkSession)
    parent_code = F.array_compact(F.array(blank_to_null("organization_id")))
    codes = F.concat(parent_code, F.coalesce("lessee_codes", F.array()))
    scope = F.array_distinct(F.transform(codes, lambda code: F.upper(strip(code))))
    output_format = F.coalesce("output_format", F.lit(PARQUET))
    default_codec = F.when(output_format == CSV, NO_CODEC).otherwise(DEFAULT_CODEC)
    return accounts.select(
        "account_id",
        F.sort_array(scope).alias("scope"),
        output_format.alias("output_format"),
        F.coalesce("compression", default_codec).alias("compression"),
        F.coalesce("lookback_days", F.lit(DEFAULT_LOOKBACK_DAYS)).alias(
            "lookback_days"
        ),
        F.col("earliest_date").cast("timestamp").alias("floor_utc"),
        F.coalesce("page_size", F.lit(DEFAULT_PAGE_SIZE)).alias("page_size"),
    )


def validate_accounts(accounts: DataFrame, resource_configs: DataFrame) -> DataFrame:
    """Resolve account settings and add `broken_rules`, the names of any violated rules."""
    rules = {
        "no_codes": F.array_size("scope") == 0,
        "bad_code": F.exists(
            "scope", lambda code: ~F.length(code).eqNullSafe(SCOPE_CODE_LENGTH)
        ),
        "bad_format": ~F.col("output_format").isin(*FORMATS),
        "bad_compression": ~F.col("compression").isin(NO_CODEC, *CODECS),
        "csv_compression": (F.col("output_format") == CSV)
        & (F.col("compression") != NO_CODEC),
        "bad_lookback": F.col("lookback_days") < 1,
        "bad_page_size": ~F.col("page_size").between(1, MAX_PAGE_SIZE),
    }
    config_violations = F.coalesce("entry_rules", F.array(F.lit("no_resources")))
    return (
        resolve_account_settings(accounts)
        .join(_find_config_violations(resource_configs), "account_id", "left")
        .withColumn(
            "broken_rules", F.concat(all_matching_rules(rules), config_violations)
        )
        .drop("entry_rules")
    )


def valid_accounts(accounts: DataFrame, resource_configs: DataFrame) -> DataFrame:
    """Return the resolved settings of the accounts that pass validation."""
    validated = validate_accounts(accounts, resource_configs)
    return validated.filter(F.array_size("broken_rules") == 0).drop("broken_rules")


def configured_feeds(accounts: DataFrame, resource_configs: DataFrame) -> DataFrame:
    """Return one row per feed (a valid account's resource config) with the account's settings."""
    configs = resource_configs.withColumn(
        "incremental", F.coalesce("incremental", F.lit(False))
    )
    return configs.join(valid_accounts(accounts, resource_configs), "account_id")


def account_feeds_window() -> WindowSpec:
    """Return a window over an account's feeds. A valid account has one row per resource."""
    return Window.partitionBy("account_id")


def config_checks(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List the rule violations in each account's settings so they can be fixed before a run."""
    tables = open_tables(spark, data_dir)
    validated = validate_accounts(tables.accounts, tables.resource_configs)
    return validated.select("account_id", F.explode("broken_rules").alias("rule"))


def _find_config_violations(resource_configs: DataFrame) -> DataFrame:
    resource = F.col("resource")
    status_codes = F.col("status_codes")
    is_known = resource.isin(*RESOURCES_BY_NAME)
    is_snapshot = resource.isin(*SNAPSHOT_NAMES)
    is_vehicles = resource == VEHICLES.name
    has_unsupported_cursor = is_snapshot & F.col("cursor_date").isNotNull()
    has_unsupported_status_filter = is_known & ~is_vehicles & status_codes.isNotNull()
    has_invalid_code = F.exists(
        status_codes, lambda code: code.isNull() | ~code.between(ORDERED, SOLD)
    )
    rules = {
        "unknown_resource": F.bool_or(resource.isNull() | ~is_known),
        "repeated_resource": F.count(resource) > F.count_distinct(resource),
        "snapshot_incremental": F.bool_or(is_snapshot & F.col("incremental")),
        "filter_not_allowed": F.bool_or(
            has_unsupported_cursor | has_unsupported_status_filter
        ),
        "bad_status_code": F.bool_or(is_vehicles & has_invalid_code),
    }
    return resource_configs.groupBy("account_id").agg(
        all_matching_rules(rules).alias("entry_rules")
    )
