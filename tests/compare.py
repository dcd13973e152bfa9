"""Helpers for order-insensitive result comparison that accounts for duplicate rows."""

import tomllib
import uuid
from collections import Counter
from pathlib import Path

from tidemark.resources import PO_LINES, VEHICLES

# Floating-point division can differ in the last digits between two correct implementations.
INEXACT_COLUMNS = {
    "cost_per_mile",
    "duplicate_rate",
    "estimated_odometer",
    "hours",
    "median_cost",
    "miles",
    "spend_share",
}


def declared_columns(job_name):
    """Return the output column names and types that a job's consumers depend on."""
    schemas = tomllib.loads(Path(__file__).with_name("result_columns.toml").read_text())
    schema_ddl = schemas["results"][job_name].format(**schemas["records"])
    return [tuple(column.split()) for column in schema_ddl.split(",")]


def collect_rows(df):
    """Collect a DataFrame as a list of dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def count_scanned_rows(df):
    """Return the number of rows output by the Parquet scans of an already collected DataFrame."""

    def sum_scan_rows(node):
        if node.nodeName().startswith("Scan parquet"):
            return node.metrics().apply("numOutputRows").value()
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_scan_rows(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_scan_rows(node.plan())
        return sum(
            sum_scan_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    return sum_scan_rows(df._jdf.queryExecution().executedPlan())


def count_tasks(spark, action):
    """Run `action()` and return the total task count of the Spark jobs it triggers."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
    stages = map(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    return sum(stage.numTasks for stage in stages if stage)


def assert_same_rows(actual_df, expected, ignore=()):
    """Assert that rows match in any order. Each `expected` dict must cover the compared columns."""
    columns = [name for name in actual_df.columns if name not in ignore]
    if "other_text" in columns:
        resource = PO_LINES if "po_number" in columns else VEHICLES
        other_columns = [name for name in resource.columns if name not in columns]
        expected = (
            dict(row, other_text=[row[name] for name in other_columns])
            for row in expected
        )
    actual_counts, expected_counts = (
        Counter(
            tuple(_normalize_value(name, row[name]) for name in columns) for row in rows
        )
        for rows in (collect_rows(actual_df), expected)
    )
    unexpected = actual_counts - expected_counts
    missing = expected_counts - actual_counts
    assert not (unexpected or missing), (
        f"columns {columns}\n"
        f"{unexpected.total()} unexpected rows, such as {list(unexpected)[:2]}\n"
        f"{missing.total()} missing rows, such as {list(missing)[:2]}"
    )
    return actual_counts.total()


def _normalize_value(name, value):
    if isinstance(value, float):
        return f"{value:.11g}" if name in INEXACT_COLUMNS else repr(value + 0.0)
    return (
        tuple(_normalize_value(name, item) for item in value)
        if isinstance(value, list)
        else value
    )
