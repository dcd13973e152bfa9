"""Data quality reports for landed pages. Each covers all resources in one scan."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.records import case_by_resource, field_names
from tidemark.functions.rules import first_matching_rule
from tidemark.functions.text import strip
from tidemark.operators.dedup import dedup_counts, with_duplicate_rate
from tidemark.resources import ALL_RESOURCES, RESOURCES_BY_NAME
from tidemark.schema import Resource
from tidemark.session import checkpoint, stage
from tidemark.sources.pages import (
    validate_pages,
    is_valid_page,
    items_as_maps,
    open_envelopes,
    untyped_items,
    deduplicate_responses,
)
from tidemark.sources.pulls import (
    PAGE_KEY,
    PULL_KEY,
    select_response_per_page,
    read_pulls,
    find_pull_ends,
)
from tidemark.sources.tables import DataDir, open_tables
from tidemark.storage.versions import VersionedTable, resolve_table_folder


def page_envelope_scan(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Validate each landed response and return its verdict and, if well-formed, envelope fields."""
    return _load_checked_responses(spark, data_dir).select(
        "response_id",
        *PAGE_KEY,
        "verdict",
        "status_code",
        "total_count",
        "message",
        "item_count",
        "page_size",
        "total_pages",
        "last_change_record_id",
    )


def pull_completeness(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report where and why each pull's pagination ended, with received and expected counts."""
    responses = select_response_per_page(open_tables(spark, data_dir).responses)
    pages = checkpoint(
        validate_pages(responses, *ALL_RESOURCES).drop("body", "document", "items")
    )
    pull_ends = stage(find_pull_ends(pages))
    page = F.col("page_number")
    end = F.col("end_page")
    accepted = F.col("accepted")
    per_pull = pages.join(pull_ends, list(PULL_KEY)).groupBy(*pull_ends.columns)
    return per_pull.agg(
        F.sum(F.when(accepted & page.between(1, end), F.col("item_count"))).alias(
            "record_count"
        ),
        F.max(F.when(accepted & (page == 1), F.col("total_count"))).alias(
            "announced_count"
        ),
        F.count_if(page > end).alias("ignored_pages"),
    )


def dedup_report(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count the exact duplicate records in each accepted pull."""
    pulls = read_pulls(open_tables(spark, data_dir).responses, *ALL_RESOURCES)
    records = pulls.walked_pages().select(*PULL_KEY, F.explode("items").alias("record"))
    distinct_records = records.groupBy(*PULL_KEY, "record").agg(
        F.count("*").alias("copies")
    )
    counts = distinct_records.groupBy(*PULL_KEY).agg(*dedup_counts())
    accepted_pulls = pulls.ends.filter("accepted").select(*PULL_KEY)
    return with_duplicate_rate(accepted_pulls.join(counts, list(PULL_KEY), "left"))


def bad_value_quarantine(
    spark: SparkSession, data_dir: DataDir, work_dir: str | None = None
) -> DataFrame:
    """Quarantine the full JSON of items with invalid values and return one row per such value."""
    item_key = ("response_id", "item_index")
    source_cols = ("account_id", "resource", "pull_id")
    json_items = F.from_json("body", "items array<string>")["items"].alias("item_json")
    items = F.arrays_zip(json_items, F.col("items.bad_fields").alias("bad_fields"))
    invalid_items = (
        _load_checked_responses(spark, data_dir)
        .filter(F.col("verdict") == "bad_value")
        .select(
            "response_id", *source_cols, F.posexplode(items).alias("item_index", "item")
        )
        .select(*item_key, *source_cols, "item.*")
        .filter(F.array_size("bad_fields") > 0)
    )
    table = VersionedTable(
        spark, resolve_table_folder(spark, work_dir, "quarantine"), invalid_items.schema
    )
    table.publish(invalid_items, allow_empty=True)

    field = F.col("field")
    item_map = F.from_json("item_json", "map<string, string>")
    field_index = F.array_position(field_names(ALL_RESOURCES), field) - 1
    invalid_values = table.read().withColumn("field", F.explode("bad_fields"))
    return invalid_values.select(
        *item_key,
        field,
        *source_cols,
        _declared_types()[field_index].alias("declared_type"),
        F.coalesce(item_map[_wire_names()[field_index]], item_map[field]).alias(
            "raw_value"
        ),
    )


def wire_schema_drift(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count item keys to detect schema drift: unknown keys that get dropped, and unsent fields."""
    pages = open_envelopes(
        deduplicate_responses(open_tables(spark, data_dir).responses)
    )
    key_sets = F.explode(F.transform(items_as_maps(), F.map_keys)).alias("key_names")
    # Most items have the same keys, so pre-aggregate by key set before exploding.
    observed = (
        pages.select("resource", "account_id", "fetched_at", key_sets)
        .groupBy("resource", "account_id", "key_names")
        .agg(
            F.count("*").alias("item_count"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
    resources = spark.tvf.explode(F.lit(list(RESOURCES_BY_NAME))).toDF("resource")
    expected = resources.withColumns(
        {"key_names": _wire_names(), "item_count": F.lit(0)}
    )
    key_name = F.col("key_name")
    kind_rules = {
        "wire": F.array_contains(_wire_names(), key_name),
        "declared": F.array_contains(field_names(ALL_RESOURCES), key_name),
    }
    return (
        observed.unionByName(expected, allowMissingColumns=True)
        .withColumn("key_name", F.explode("key_names"))
        .groupBy("resource", "key_name")
        .agg(
            first_matching_rule(kind_rules, "unknown").alias("kind"),
            F.sum("item_count").alias("item_count"),
            F.count_distinct("account_id").alias("account_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def text_cleanup_report(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count missing, blank, padded and clean values per string field in valid pages."""
    pages = _load_checked_responses(spark, data_dir).filter(is_valid_page())
    string_values = untyped_items(ALL_RESOURCES)["strings"].cast("array<array<string>>")
    lengths = (
        pages.select("resource", F.explode(string_values).alias("texts"))
        .select("resource", F.posexplode("texts").alias("place", "text"))
        .withColumns({"raw": F.length("text"), "kept": F.length(strip("text"))})
    )
    raw_length = F.col("raw")
    trimmed_length = F.col("kept")
    report = lengths.groupBy("resource", "place").agg(
        field_names(ALL_RESOURCES, "strings")[F.col("place")].alias("field"),
        F.count_if(raw_length.isNull()).alias("missing_count"),
        F.count_if(trimmed_length == 0).alias("blank_count"),
        F.count_if((trimmed_length > 0) & (trimmed_length < raw_length)).alias(
            "padded_count"
        ),
        F.count_if((trimmed_length > 0) & (trimmed_length == raw_length)).alias(
            "clean_count"
        ),
        F.nullif(F.max(trimmed_length), F.lit(0)).alias("max_length"),
    )
    return report.drop("place")


def _load_checked_responses(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return validate_pages(
        deduplicate_responses(open_tables(spark, data_dir).responses), *ALL_RESOURCES
    )


def _wire_names() -> Column:
    def build_names_sql(resource: Resource) -> str:
        return f"array({', '.join(repr(resource.wire_name(name)) for name in resource.columns)})"

    return case_by_resource(ALL_RESOURCES, build_names_sql)


def _declared_types() -> Column:
    def build_types_sql(resource: Resource) -> str:
        return f"array({', '.join(repr(field.type) for field in resource.fields)})"

    return case_by_resource(ALL_RESOURCES, build_types_sql)
