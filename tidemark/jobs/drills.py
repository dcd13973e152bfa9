"""Crash-recovery and idempotency drills for scheduled refreshes, run in a temporary warehouse."""

from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.jobs.outcomes import is_published
from tidemark.jobs.refresh import refresh, read_current_rows
from tidemark.jobs.scheduled import plan_selected, refresh_selected
from tidemark.plans.windows import STEADY, in_mode, is_feed_of
from tidemark.resources import CONTACTS, PO_LINES
from tidemark.schema import Resource
from tidemark.session import checkpoint
from tidemark.sources.tables import DataDir, open_tables
from tidemark.storage.formats import PARQUET, FileFormat
from tidemark.storage.warehouse import Run, Warehouse


class SimulatedCrash(Exception):
    """Raised to simulate an application crash during a drill."""


class CrashDuringWriteRun(Run):
    """A run that crashes after writing new rows but before writing the retained stored rows."""

    def write(
        self, resource: Resource, rows: DataFrame, formats: Sequence[FileFormat]
    ) -> None:
        if formats:
            super().write(
                resource, rows.filter(F.col("origin") == "fresh"), formats[:1]
            )
        raise SimulatedCrash


class CrashBeforeCommitRun(Run):
    """A run that crashes after writing all data but before committing any run records."""

    def commit(self, tables: DataFrame) -> None:
        raise SimulatedCrash


def refresh_restart_after_stop(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Crash a purchase-order refresh twice, rerun it to completion, and report warehouse stats.

    Returns, per feed, the row count visible after the first crash, the final row count and
    watermark, and the number of run records added. Attempts share only on-disk state.
    """
    tables = open_tables(spark, data_dir)
    warehouse = Warehouse.on_top_of(tables)

    def attempt_refresh(run_class: type[Run]) -> DataFrame:
        run = run_class(warehouse, warehouse.versions.begin())
        plan = plan_selected(
            tables, warehouse, is_feed_of(PO_LINES, PARQUET) & in_mode(STEADY)
        )
        with suppress(SimulatedCrash):
            refresh(plan, [PO_LINES], tables.responses, run)
        return plan.select("account_id")

    def compute_account_stats() -> DataFrame:
        rows_by_account = warehouse.read(PO_LINES).groupBy("account_id")
        return rows_by_account.agg(
            F.count("*").alias("record_count"),
            F.max(PO_LINES.watermark).alias("most_recent_record_utc"),
        )

    feeds = attempt_refresh(CrashDuringWriteRun)
    counts_after_crash = checkpoint(
        compute_account_stats().select(
            "account_id", F.col("record_count").alias("rows_after_first_stop")
        )
    )
    attempt_refresh(CrashBeforeCommitRun)
    attempt_refresh(Run)
    new_run_records = warehouse.run_log().filter(F.isnotnull("commit_number"))
    run_record_counts = new_run_records.groupBy("account_id").agg(
        F.count("*").alias("new_run_records")
    )
    return (
        feeds.join(counts_after_crash, "account_id", "left")
        .join(compute_account_stats(), "account_id", "left")
        .join(run_record_counts, "account_id", "left")
        .fillna(0, ["rows_after_first_stop", "record_count", "new_run_records"])
    )


def refresh_twice(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Refresh contacts twice from the same pages and count the rows changed by the second run.

    No rows change unless deletions moved the watermark back, making the window start earlier.
    """
    tables = open_tables(spark, data_dir)
    warehouse = Warehouse.on_top_of(tables)

    def run_once(run_label: str) -> tuple[DataFrame, DataFrame]:
        report = refresh_selected(tables, warehouse, CONTACTS, PARQUET, STEADY)
        rows = read_current_rows(report, CONTACTS, warehouse)
        return (
            report.withColumnRenamed("window_start", f"{run_label}_window_start"),
            rows.selectExpr("account_id", *CONTACTS.columns, f"'{run_label}' AS run"),
        )

    first_report, first_rows = run_once("first")
    second_report, second_rows = run_once("second")
    occurrence_counts = (
        first_rows.unionByName(second_rows)
        .groupBy("account_id", *CONTACTS.columns)
        .agg(
            *(
                F.count_if(F.col("run") == run_label).alias(run_label)
                for run_label in ("first", "second")
            )
        )
    )
    count_aggs = {
        "first_count": F.sum("first"),
        "second_count": F.sum("second"),
        "rows_changed": F.sum(F.abs(F.col("first") - F.col("second"))),
    }
    change_counts = occurrence_counts.groupBy("account_id").agg(
        *(expr.alias(name) for name, expr in count_aggs.items())
    )
    return (
        first_report.filter(is_published())
        .join(second_report.select("account_id", "second_window_start"), "account_id")
        .join(change_counts, "account_id")
        .select("account_id", "first_window_start", "second_window_start", *count_aggs)
    )
