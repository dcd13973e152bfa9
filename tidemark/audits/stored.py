"""Data quality reports for the stored tables and CSV files."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.records import field_names
from tidemark.plans.settings import valid_accounts
from tidemark.resources import ALL_RESOURCES, ENGINE_HOURS, ODOMETER, PO_LINES, VEHICLES
from tidemark.schema import Resource
from tidemark.session import stage
from tidemark.sources.csv_state import validate_csv_rows
from tidemark.sources.tables import DataDir, open_tables

# HyperLogLog sketches with 2^12 buckets have a standard error of about 1.6%.
PROFILE_SKETCH_BITS = 12


def csv_state_check(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report errors from manual edits in each stored CSV file, and whether the file is `clean`."""
    rows = validate_csv_rows(open_tables(spark, data_dir).csv_rows, *ALL_RESOURCES)
    declared_cols = field_names(ALL_RESOURCES)
    bad_fields = F.col("record.bad_fields")
    error_conditions = {
        "wrong_column_rows": F.col("damage") == "wrong_columns",
        "ragged_rows": F.col("damage") == "ragged",
        "bad_watermark_rows": F.array_contains(bad_fields, "last_change_date"),
        "bad_value_rows": F.exists(bad_fields, lambda name: name != "last_change_date"),
    }

    def collect_distinct_names(names: Column) -> Column:
        """Collect sorted, distinct names, buffering one array per distinct header, not per row."""
        return F.sort_array(F.array_distinct(F.flatten(F.collect_set(names))))

    file_stats = rows.groupBy("account_id", "resource").agg(
        F.count("*").alias("row_count"),
        collect_distinct_names(F.array_except(declared_cols, "header")).alias(
            "missing_columns"
        ),
        collect_distinct_names(F.array_except("header", declared_cols)).alias(
            "extra_columns"
        ),
        *(
            F.count_if(condition).alias(name)
            for name, condition in error_conditions.items()
        ),
    )
    return file_stats.withColumn("clean", F.greatest(*error_conditions) == 0)


def scope_coverage(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare each valid account's scope with the lessee codes in its vehicles and PO lines."""
    tables = open_tables(spark, data_dir)
    accounts = stage(valid_accounts(tables.accounts, tables.resource_configs))
    scope_codes = accounts.select(
        "account_id", F.posexplode("scope").alias("place", "lessee_code")
    )

    def select_lessee_codes(resource: Resource) -> DataFrame:
        table_name = F.lit(resource.table).alias("table_name")
        return tables.stored(resource).select("account_id", "lessee_code", table_name)

    return (
        select_lessee_codes(VEHICLES)
        .union(select_lessee_codes(PO_LINES))
        .unionByName(scope_codes, allowMissingColumns=True)
        .groupBy("account_id", "lessee_code")
        .agg(
            F.max("place").isNotNull().alias("in_scope"),
            (F.max("place") + 1).alias("scope_position"),
            F.count_if(F.col("table_name") == VEHICLES.table).alias("vehicle_rows"),
            F.count_if(F.col("table_name") == PO_LINES.table).alias("line_rows"),
        )
        .join(accounts, "account_id", "left_semi")
    )


def orphan_report(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count PO lines and readings with no matching stored vehicle, per table and account."""
    tables = open_tables(spark, data_dir)
    join_key = ["account_id", "vehicle_number"]
    vehicle_refs = (
        tables.stored(resource).select(
            F.lit(resource.table).alias("table_name"), *join_key
        )
        for resource in (PO_LINES, ODOMETER, ENGINE_HOURS)
    )
    ref_counts = (
        reduce(DataFrame.union, vehicle_refs).groupBy("table_name", *join_key).count()
    )
    vehicles = (
        tables.stored(VEHICLES).select(*join_key, F.lit(True).alias("known")).distinct()
    )
    has_null_key = F.isnull("vehicle_number")
    is_orphan = ~has_null_key & F.isnull("known")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        ref_counts.join(vehicles, join_key, "left")
        .groupBy("table_name", "account_id")
        .agg(
            F.sum("count").alias("row_count"),
            count_rows_where(has_null_key).alias("unnumbered_rows"),
            count_rows_where(is_orphan).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_vehicles"),
        )
    )


def stored_field_profile(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count nulls and estimate distinct values of every stored field, in one scan per table."""
    tables = open_tables(spark, data_dir)

    def build_profile_sql(name: str) -> str:
        sketch = f"hll_sketch_agg(nvl2({name}, xxhash64({name}), NULL), {PROFILE_SKETCH_BITS})"
        return f"struct('{name}' AS field, count({name}) AS filled, {sketch} AS sketch)"

    def profile_table(resource: Resource) -> DataFrame:
        fields_sql = (
            f"array({', '.join(map(build_profile_sql, resource.columns))}) AS fields"
        )
        summary = tables.stored(resource).selectExpr(
            "count(*) AS row_count", fields_sql
        )
        return summary.select("row_count", F.inline("fields")).select(
            F.lit(resource.table).alias("table_name"),
            "field",
            "row_count",
            (F.col("row_count") - F.col("filled")).alias("null_count"),
            F.hll_sketch_estimate("sketch").alias("approx_distinct"),
        )

    return reduce(DataFrame.union, map(profile_table, ALL_RESOURCES))
