"""Test the state a refresh writes to disk and how subsequent runs resume from it."""

import inspect
import re
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import collect_rows
from tests.folders import day, empty_filter_hash
from tests.model.state import max_change_date
from tidemark import (
    CurrentTables,
    MissingTableError,
    SchemaMismatchError,
    StreamJob,
    Tables,
    Warehouse,
    export_state,
    refresh_all,
)
from tidemark.audits.runs import state_reconciliation
from tidemark.catalog import JOBS
from tidemark.jobs.convert import csv_to_parquet_migration, parquet_republish
from tidemark.jobs.repair import (
    rebootstrap_after_filter_change,
    recover_stuck_feeds,
    replace_window_sorted,
)
from tidemark.jobs.scheduled import plan_selected, refresh_run_records
from tidemark.plans.run_records import is_valid_run_record
from tidemark.resources import CONTACTS, ODOMETER, PO_LINES, VEHICLES
from tidemark.storage import segments


def make_change_record(vin, day_number):
    return {"vin": vin, "last_change_date": day_number and day(day_number)}


class Deployment:
    """A data folder and a warehouse layered on top of it, reopened for each step."""

    def __init__(self, spark, folder, work_dir):
        self.spark = spark
        self.folder = folder
        self.work_dir = str(work_dir)

    def warehouse(self):
        return Warehouse.on_top_of(
            Tables(self.spark, self.folder.write()), self.work_dir
        )

    def refresh(self):
        warehouse = self.warehouse()
        tables = warehouse.initial
        report = refresh_all(
            tables.accounts, tables.resource_configs, tables.responses, warehouse
        )
        return collect_rows(report.sort("config_id"))

    def run(self, job):
        return job(self.spark, self.folder.write(), self.work_dir)

    def vins(self, resource, output_format="parquet"):
        return sorted(
            row.vin for row in self.warehouse().read(resource, output_format).collect()
        )

    def new_records(self):
        committed_runs = self.warehouse().run_log().filter(F.isnotnull("commit_number"))
        return collect_rows(
            committed_runs.withColumn("sound", is_valid_run_record()).sort(
                "commit_number", "resource"
            )
        )

    def written(self, version, resource):
        """Return the rows in the Parquet files written by one run, in file order."""
        pattern = f"version={version:08d}-*/resource={resource.name}/*/part-*"
        files = sorted(Path(self.work_dir).glob(pattern))
        return [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]


@pytest.fixture
def deployment(spark, folder, tmp_path):
    return Deployment(spark, folder, tmp_path / "warehouse")


def test_refresh_writes_sorted_tables_and_run_records(folder, deployment):
    folder.account(1, compression="zstd")
    stored = [
        make_change_record("undated", None),
        make_change_record("b", 5),
        make_change_record("deleted", 20),
        make_change_record("c", 5),
    ]
    folder.steady_feed(1, VEHICLES, [*stored, make_change_record("a", 1)])
    incoming = [
        make_change_record("f", 30),
        make_change_record("e", 13),
        make_change_record("d", 13),
        make_change_record("e", 13),
    ]
    folder.page(1, VEHICLES, 9, incoming)
    folder.entry(1, ODOMETER.name)
    folder.page(1, ODOMETER, 4, [make_change_record("reading", 3)])

    vehicles, _ = deployment.refresh()

    assert (vehicles["input_rows"], vehicles["output_rows"]) == (4, 3)
    assert vehicles["duplicate_rate"] == 25
    rows = deployment.written(1, VEHICLES)
    assert [row["vin"] for row in rows] == ["a", "b", "c", "e", "d", "f", "undated"]
    assert [row["row_id"] for row in rows] == sorted({row["row_id"] for row in rows})
    assert list(
        Path(deployment.work_dir).glob("*/*=vehicles/files=parquet-zstd/*.zstd.parquet")
    )
    columns = (
        "run_mode",
        "record_count",
        "most_recent_record_utc",
        "pull_id",
        "filters_hash",
    )
    records = deployment.new_records()
    assert all(record["sound"] for record in records)
    assert [[record[name] for name in columns] for record in records] == [
        ["full_refresh", 1, None, 4, empty_filter_hash(ODOMETER)],
        ["incremental", 7, day(30), 9, empty_filter_hash(VEHICLES)],
    ]


def test_incremental_runs_write_only_their_window_and_compact_only_recent_segments(
    folder, deployment, monkeypatch
):
    monkeypatch.setattr(segments, "MAX_SEGMENTS", 3)
    folder.account(1)
    folder.steady_feed(
        1,
        VEHICLES,
        [
            make_change_record("undated", None),
            make_change_record("a", 1),
            make_change_record("x", 10),
        ],
    )
    # Each step is (incoming records, VINs written, VINs in the table, superseded version count).
    steps = [
        (
            [make_change_record("b", 10), make_change_record("x", 20)],
            "a b x undated",
            "a b undated x",
            0,
        ),
        (
            [make_change_record("c", 15), make_change_record("x", 30)],
            "c x",
            "a b c undated x",
            0,
        ),
        (
            [make_change_record("d", 25), make_change_record("x", 40)],
            "d x",
            "a b c d undated x",
            0,
        ),
        ([make_change_record("e", 35)], "c d e", "a b c d e undated", 2),
        ([], "", "a b c d undated", 2),
        ([], "", "a b c undated", 3),
        ([make_change_record("f", 9)], "f", "a f undated", 5),
    ]
    for run_number, (incoming, written_vins, table_vins, superseded_count) in enumerate(
        steps, 1
    ):
        folder.page(1, VEHICLES, run_number, incoming)
        (feed,) = deployment.refresh()
        assert [
            row["vin"] for row in deployment.written(run_number, VEHICLES)
        ] == written_vins.split()
        rows = collect_rows(deployment.warehouse().read(VEHICLES))
        assert sorted(row["vin"] for row in rows) == table_vins.split()
        assert len({row["row_id"] for row in rows}) == len(rows) == feed["record_count"]
        assert feed["most_recent_record_utc"] == max_change_date(rows)
        assert (
            len(deployment.warehouse().superseded_folders(VEHICLES)) == superseded_count
        )


def test_incremental_run_pushes_down_window_filter_and_skips_old_segments(
    folder, deployment, capsys
):
    folder.account(1)
    folder.steady_feed(
        1, VEHICLES, [make_change_record("a", 1), make_change_record("x", 10)]
    )
    for day_number in (20, 30):
        folder.page(1, VEHICLES, day_number, [make_change_record("x", day_number)])
        deployment.refresh()
    warehouse = deployment.warehouse()
    plan = plan_selected(warehouse.initial, warehouse, F.lit(True))
    warehouse.read_windows(VEHICLES, plan).explain("formatted")
    assert "GreaterThanOrEqual(last_change_date,2025-01-2" in capsys.readouterr().out

    # Deliberately corrupt the oldest segment so that any read of the history would fail.
    for file in Path(deployment.work_dir).glob(
        "version=00000001-*/resource=vehicles/*/part-*"
    ):
        file.write_bytes(b"unreadable")
    (feed,) = deployment.refresh()
    assert (feed["outcome"], feed["record_count"]) == ("published", 2)


def test_account_stops_at_first_failure_without_affecting_others(
    folder, deployment, caplog
):
    for account_id in (1, 2):
        folder.account(account_id)
        for resource in (VEHICLES, CONTACTS, ODOMETER):
            folder.entry(account_id, resource.name)
            folder.store(
                account_id, resource, [make_change_record(f"old {account_id}", 1)]
            )
            folder.page(
                account_id, resource, 1, [make_change_record(f"new {account_id}", 2)]
            )
    folder.page(1, CONTACTS, 2, [{"cell_accepts_text": "y"}])

    report = deployment.refresh()

    assert [feed["outcome"] for feed in report[:3]] == [
        "published",
        "pull_failed",
        "skipped",
    ]
    assert deployment.vins(VEHICLES) == ["new 1", "new 2"]
    assert deployment.vins(ODOMETER) == ["new 2", "old 1"]
    assert "Pull 2 breaks at page 1: bad_value" in caplog.text
    assert "contacts failed first" in caplog.text
    assert deployment.warehouse().last_report().count() == len(report)

    current = CurrentTables(deployment.spark, folder.path, deployment.work_dir)
    state_counts = (
        state_reconciliation(deployment.spark, current).groupBy("state").count()
    )
    assert dict(state_counts.collect()) == {"consistent": 4, "unrecorded": 2}

    exported = Tables(deployment.spark, f"{deployment.work_dir}-export")
    export_state(deployment.warehouse(), exported.folder)
    assert sorted(row.vin for row in exported.stored(ODOMETER).collect()) == [
        "new 2",
        "old 1",
    ]
    assert exported.run_log.count() == 4


def test_report_includes_failure_reasons(folder, deployment):
    folder.account(1, lookback_days=0)
    folder.account(2, compression="brotli")
    folder.account(3, output_format="csv")
    for account_id in (1, 2, 3, 4):
        folder.entry(account_id, VEHICLES.name, incremental=True)
        folder.page(account_id, VEHICLES, 1, [make_change_record("new", 9)])
    folder.run(3, VEHICLES, day(9), output_format="csv")
    # Simulate a manual edit.
    folder.store_csv(3, VEHICLES, [{"last_change_date": "last week"}])

    assert [(feed["outcome"], feed["reason"]) for feed in deployment.refresh()] == [
        ("invalid_config", "bad_lookback"),
        ("unsupported_codec", "Cannot write brotli."),
        (
            "bad_state",
            "The stored CSV file is corrupt (bad value in last_change_date). "
            "Restore it, or bootstrap the feed again.",
        ),
        ("invalid_config", "unknown_account"),
    ]
    assert deployment.new_records() == []
    with pytest.raises(Exception, match="corrupt: bad value in last_change_date"):
        deployment.vins(VEHICLES, "csv")


def test_csv_feed_resumes_from_its_own_output(folder, deployment):
    folder.account(1, output_format="csv")
    folder.entry(1, PO_LINES.name, incremental=True)
    folder.run(1, PO_LINES, day(20), output_format="csv")
    # The synthetic bad value is in a row that the refresh window overwrites.
    folder.store_csv(
        1,
        PO_LINES,
        [make_change_record("007", 1), make_change_record("x", 20) | {"cost": "#REF!"}],
    )
    folder.page(
        1,
        PO_LINES,
        1,
        [make_change_record('NULL,\n"', 15), make_change_record("x", 30)],
    )
    deployment.refresh()
    folder.page(1, PO_LINES, 2, [make_change_record("z", 31)])
    deployment.refresh()
    assert deployment.vins(PO_LINES, "csv") == ["007", 'NULL,\n"', "z"]


def test_edits_to_published_csv_fail_only_affected_feeds(folder, deployment):
    # Simulated manual edits by account ID, each with its expected fault.
    edits = {
        1: (
            lambda text: text.replace("2025-01-01", "1/1/25"),
            "bad value in last_change_date",
        ),
        3: (lambda text: text.replace("vin2", "vin,2"), "ragged"),
        5: (lambda text: text.replace("vin20", 'vin"20'), "ragged"),
        7: (lambda text: text.replace("\n", "\n8,8,", 1), "ragged"),
        9: (lambda text: text.replace("ata_code", "code"), "wrong_columns"),
        11: (lambda text: re.sub(r".*vin2\n", "", text), "3 rows instead of 4"),
    }
    for account_id in range(1, 14):
        folder.account(account_id, output_format="csv")
        folder.entry(account_id, PO_LINES.name, incremental=True)
        folder.page(
            account_id,
            PO_LINES,
            1,
            [make_change_record(f"vin{n}", n) for n in (1, 2, 3, 20)],
        )
    deployment.refresh()
    for account_id, (edit, _) in (edits | {13: edits[11]}).items():
        (file,) = Path(deployment.work_dir).rglob(f"account_id={account_id}/part-*.csv")
        file.write_text(edit(file.read_text()))
        # Keep the last account's .crc file so the local file system's checksum detects the edit.
        if account_id in edits:
            file.with_name(f".{file.name}.crc").unlink()
    (unedited_file,) = Path(deployment.work_dir).rglob("account_id=2/part-*.csv")
    unedited_file.with_suffix(".bak").write_text("an editor's backup")

    *report, unreadable_feed = deployment.refresh()
    assert unreadable_feed["outcome"] == "bad_state"
    assert [
        (feed["outcome"], feed["fault"] or feed["record_count"]) for feed in report
    ] == [
        ("bad_state", edits[n][1]) if n in edits else ("published", 4)
        for n in range(1, 13)
    ]


def test_run_records_have_per_resource_timings_and_consecutive_ids(
    folder, deployment, like_a_cluster, caplog
):
    caplog.set_level("INFO", "tidemark")
    folder.run(99, VEHICLES, day(1), run_id=2**62 + 5)
    for account_id in range(6):
        folder.account(account_id, compression="none")
        for resource in (VEHICLES, ODOMETER):
            folder.entry(account_id, resource.name)
            folder.page(account_id, resource, 1, [make_change_record("new", 2)])
    started_at = datetime.now(UTC)
    records = collect_rows(
        deployment.run(refresh_run_records).withColumn("sound", is_valid_run_record())
    )

    assert sorted(record["run_id"] - 2**62 for record in records) == list(range(6, 18))
    assert all(record["sound"] for record in records)
    intervals = {
        (record["run_started_utc"], record["run_completed_utc"]) for record in records
    }
    assert len(intervals) == 2 and all(
        started_at < start < end for start, end in intervals
    )
    assert "odometer took" in caplog.text and "The run took" in caplog.text


def test_stored_table_with_schema_mismatch_is_rejected(spark, folder, deployment):
    folder.account(1)
    folder.steady_feed(1, VEHICLES, [make_change_record("a", 1)])
    (file,) = Path(folder.write(), "vehicles.parquet").iterdir()
    pq.write_table(pq.read_table(file).rename_columns({"vin": "chassis"}), file)
    with pytest.raises(SchemaMismatchError, match=r"\['vin'\].*\['chassis'\]"):
        deployment.refresh()
    with pytest.raises(MissingTableError):
        Warehouse(spark, deployment.work_dir).read(VEHICLES)


def test_rebootstrap_unblocks_feed_after_filter_change(folder, deployment):
    folder.account(1)
    folder.entry(1, VEHICLES.name, incremental=True, status_codes=[1])
    folder.store(1, VEHICLES, [make_change_record("unfiltered", 1)])
    folder.run(1, VEHICLES, day(1), run_id=2**63 - 1, run_completed_utc=day(99_999))
    folder.page(
        1,
        VEHICLES,
        1,
        [
            make_change_record("active", 2) | {"status_code": 1},
            make_change_record("unknown", 2),
        ],
    )
    deployment.run(rebootstrap_after_filter_change)
    (feed,) = deployment.refresh()
    assert (feed["mode"], feed["outcome"]) == ("steady", "published")
    assert deployment.vins(VEHICLES) == ["active"]


def test_archived_data_stays_readable_and_is_never_merged(folder, deployment):
    folder.account(1)
    folder.steady_feed(1, VEHICLES, [make_change_record("old", 1)])
    folder.run(1, VEHICLES, watermark=None)
    folder.run(1, VEHICLES, day(1), output_format="csv")
    (feed,) = deployment.run(recover_stuck_feeds).collect()
    assert feed[2:] == ("no_watermark", 1, 2, "pull_failed", None, None, "bootstrap")
    assert deployment.vins(VEHICLES) == []

    folder.page(1, VEHICLES, 1, [make_change_record("new", 50)])
    assert [deployment.refresh()[0]["mode"] for _ in range(2)] == [
        "bootstrap",
        "steady",
    ]
    assert deployment.vins(VEHICLES) == ["new"]
    warehouse = deployment.warehouse()
    assert (
        warehouse.read_feeds(VEHICLES, warehouse.archived_tables()).first().vin == "old"
    )
    assert (warehouse.archived_runs().count(), warehouse.run_log().count()) == (2, 3)


def test_backfill_updates_warehouse_and_refresh_resumes_from_it(folder, deployment):
    folder.account(1, compression="zstd")
    folder.steady_feed(
        1,
        PO_LINES,
        [
            make_change_record("kept", 1),
            make_change_record("wrong", 5),
            make_change_record("x", 40),
        ],
    )
    folder.page(
        1,
        PO_LINES,
        1,
        [make_change_record("corrected", 5), make_change_record("y", 41)],
    )
    deployment.run(replace_window_sorted)
    assert deployment.vins(PO_LINES) == ["corrected", "kept", "y"]
    (feed,) = deployment.refresh()
    assert (feed["prior_watermark"], feed["record_count"]) == (day(41), 3)


def test_migration_preserves_existing_parquet_rows(folder, deployment, caplog):
    folder.store(1, PO_LINES, [make_change_record("live", 30)])
    folder.store_csv(1, PO_LINES, [make_change_record("stale", 1)])
    assert [row.vin for row in deployment.run(csv_to_parquet_migration).collect()] == [
        "stale"
    ]
    assert deployment.vins(PO_LINES) == ["live"]
    assert "has a Parquet table" in caplog.text


def test_all_write_jobs_can_share_one_work_dir(spark, folder, deployment):
    folder.account(1)
    record = {"vehicle_number": "1", "last_change_record_id": 1}
    for resource in (PO_LINES, VEHICLES):
        folder.steady_feed(
            1, resource, [make_change_record("history", 1), make_change_record("x", 20)]
        )
    folder.entry(1, ODOMETER.name)
    folder.store_csv(1, PO_LINES, [make_change_record("stale", 1)])
    for resource in (PO_LINES, VEHICLES, ODOMETER):
        folder.page(1, resource, 1, [make_change_record("new", 21) | record])
    for job in JOBS.values():
        parameters = inspect.signature(job).parameters
        if "work_dir" in parameters:
            deployment.run(job).collect()
        elif "job" in parameters:
            job(spark, folder.path, StreamJob(deployment.work_dir)).collect()
    assert [feed["outcome"] for feed in deployment.refresh()] == ["published"] * 3
    assert deployment.vins(PO_LINES) == deployment.vins(VEHICLES) == ["history", "new"]


def test_migrated_table_refreshes_without_rebootstrap(folder, deployment, caplog):
    folder.account(1)
    folder.entry(1, PO_LINES.name, incremental=True)
    folder.run(1, PO_LINES, day(20), output_format="csv")
    folder.store_csv(
        1, PO_LINES, [make_change_record("history", 1), make_change_record("x", 20)]
    )
    folder.store_csv(2, PO_LINES, [{}], header=["vin"])
    folder.page(1, PO_LINES, 1, [make_change_record("new", 21)])
    deployment.run(csv_to_parquet_migration)
    assert "account_id=2" in caplog.text
    assert "wrong_columns" in caplog.text
    deployment.refresh()
    assert deployment.run(csv_to_parquet_migration).count() == 2
    assert deployment.vins(PO_LINES) == ["history", "new"]


def test_republish_adds_no_run_record_and_logs_unsupported_codecs(
    folder, deployment, caplog
):
    stored = [
        make_change_record("c", None),
        make_change_record("b", 2),
        make_change_record("a", 1),
    ]
    for account_id, codec in enumerate(["gzip", "brotli"]):
        folder.account(account_id, compression=codec)
        folder.steady_feed(account_id, PO_LINES, stored)
    assert {row.compression for row in deployment.run(parquet_republish).collect()} == {
        "gzip"
    }
    assert [row["vin"] for row in deployment.written(1, PO_LINES)] == ["a", "b", "c"]
    assert deployment.new_records() == []
    assert "compression=brotli" in caplog.text
