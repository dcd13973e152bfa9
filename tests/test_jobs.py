"""Tests for the invariants and side effects of batch jobs other than the standard refresh."""

import random
from bisect import bisect_left
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_rows
from tests.folders import day
from tests.model import results
from tests.model.state import ReferenceState, max_timestamp
from tidemark import (
    ConfigurationError,
    Tables,
    Warehouse,
    load_landing_folder,
    load_latest,
    valid_accounts,
)
from tidemark.analytics.repairs import repeat_repairs
from tidemark.jobs.backlog import refresh_backlog_replay
from tidemark.jobs.delta import append_changes, record_id_delta
from tidemark.jobs.load import one_shot_load
from tidemark.jobs.repair import replace_window_sorted
from tidemark.jobs.scheduled import plan_selected
from tidemark.jobs.upsert import vehicles_current_upsert
from tidemark.operators import replay
from tidemark.resources import ALL_RESOURCES, ODOMETER, PO_LINES, VEHICLES
from tidemark.session import get_shared_folder
from tidemark.sources.landing import land_responses
from tidemark.sources.pulls import chosen_pages


def load(spark, folder, resource_name):
    tables = Tables(spark, folder.write())
    accounts_df = valid_accounts(tables.accounts, tables.resource_configs)
    return load_latest(tables.responses, resource_name, accounts_df)


@pytest.mark.parametrize("resource", ALL_RESOURCES, ids=lambda resource: resource.name)
def test_empty_load_preserves_schema(spark, folder, resource):
    records_df = load(spark, folder, resource.name).records
    assert records_df.dtypes[1:] == [
        (field.name, field.type) for field in resource.fields
    ]
    assert records_df.isEmpty()


def test_load_rejects_unknown_resource(spark, folder):
    with pytest.raises(ConfigurationError, match="'Vehicles'"):
        load(spark, folder, "Vehicles")


def test_load_writes_no_files_and_reads_new_pages(spark, folder):
    folder.account(1)
    folder.entry(1, VEHICLES.name)
    folder.page(1, ODOMETER, 1, [{"vin": "a"}, {"vin": " a "}, {"lessee_code": "ELSE"}])
    scratch_dir = Path(get_shared_folder(spark))
    files_before = set(scratch_dir.rglob("*"))
    assert [
        row.vin for row in load(spark, folder, ODOMETER.name).records.collect()
    ] == ["a"]
    assert set(scratch_dir.rglob("*")) <= files_before

    folder.page(1, ODOMETER, 2, [{"vin": "b"}], total_pages=2)
    result = load(spark, folder, ODOMETER.name)
    assert result.records.isEmpty()
    assert result.rejected.collect() == [(1, ODOMETER.name, 2, 2, "missing_page")]


def test_loads_pulls_from_landing_folder(spark, odd_state, tmp_path):
    land_responses(Tables(spark, odd_state.folder).responses, str(tmp_path))
    result = load_landing_folder(spark, str(tmp_path), ODOMETER.name)
    assert_same_rows(result.records, results.landing_folder_load(odd_state))
    pulls = (pull for pull in odd_state.pulls if pull.resource == ODOMETER.name)
    assert assert_same_rows(
        result.rejected, [vars(pull) for pull in pulls if not pull.accepted]
    )


def test_load_logs_every_rejected_pull(spark, folder, tmp_path, caplog):
    for account_id in range(30):
        folder.account(account_id)
        folder.entry(account_id, PO_LINES.name)
        folder.page(account_id, PO_LINES, 1, [{}], total_pages=2)
    one_shot_load(spark, folder.write())
    assert len(set(caplog.messages)) == 30
    land_responses(Tables(spark, folder.path).responses, str(tmp_path / "landing"))
    load_landing_folder(spark, str(tmp_path / "landing"), PO_LINES.name)
    assert caplog.text.count("Pull rejected") == 60


def test_release_unpersists_cached_dataframes(spark, folder):
    result = load(spark, folder, ODOMETER.name)
    assert all(df.storageLevel.useMemory for df in result.cached)
    result.release()
    assert not any(df.storageLevel.useMemory for df in result.cached)


@pytest.mark.parametrize(
    ("job", "resource"),
    [(record_id_delta, ODOMETER), (vehicles_current_upsert, VEHICLES)],
)
def test_pulls_are_reparsed_only_when_late_pages_arrive(
    spark, folder, tmp_path, monkeypatch, job, resource
):
    def run_job():
        parsed_pull_ids.clear()
        return (
            job(spark, folder.write(), str(tmp_path / "work"))
            .select("vehicle_number")
            .collect()
        )

    def spy_chosen_pages(responses_df, *resources):
        parsed_pull_ids.extend(sorted(row.pull_id for row in responses_df.collect()))
        return chosen_pages(responses_df, *resources)

    def make_record(number):
        return {"vehicle_number": str(number), "last_change_record_id": number}

    parsed_pull_ids = []
    monkeypatch.setattr("tidemark.sources.pulls.chosen_pages", spy_chosen_pages)
    folder.account(1)
    folder.entry(1, resource.name)
    folder.page(1, resource, 3, [make_record(2)], number=1, total_pages=2)
    folder.page(1, resource, 5, [make_record(1)])
    assert (run_job(), parsed_pull_ids) == ([("1",)], [3, 5])
    assert ("2",) not in run_job() and parsed_pull_ids == []
    folder.page(1, resource, 3, [make_record(3)], number=2, total_pages=2)
    assert {("2",), ("3",)} <= set(run_job()) and parsed_pull_ids == [3, 3]


def test_upsert_writes_only_changed_vehicles(spark, folder, tmp_path):
    def make_vehicle(number, change_day):
        return {"vehicle_number": str(number), "last_change_date": day(change_day)}

    folder.store(1, VEHICLES, [make_vehicle(number, 5) for number in range(50)])
    folder.page(
        1, VEHICLES, 1, [make_vehicle(1, 4), make_vehicle(2, 6), make_vehicle(99, 1)]
    )
    assert vehicles_current_upsert(spark, folder.write(), str(tmp_path)).count() == 51
    versions = sorted(tmp_path.glob("current_vehicles/rows/version=*"))
    assert [pq.read_table(version).num_rows for version in versions] == [50, 2]


def test_changes_are_appended_exactly_once(spark, folder, tmp_path):
    def make_reading(record_id):
        return {"last_change_record_id": record_id}

    def run_delta_load():
        changes_df = record_id_delta(spark, folder.write(), str(tmp_path / "work"))
        return sorted(changes_df.select("cursor_id", "last_change_record_id").collect())

    folder.account(1)
    folder.entry(1, ODOMETER.name)
    folder.store(1, ODOMETER, [make_reading(5), make_reading(None)])
    folder.page(1, ODOMETER, 1, [make_reading(5), make_reading(6), make_reading(None)])
    assert run_delta_load() == [(5, 6)]
    assert run_delta_load() == []
    folder.page(1, ODOMETER, 2, [make_reading(6), make_reading(7)])
    assert run_delta_load() == [(6, 7)]
    stored_df = Warehouse(spark, tmp_path / "work").read(ODOMETER).sort("row_id")
    assert [row.last_change_record_id for row in stored_df.collect()] == [5, None, 6, 7]


def test_append_changes_rejects_date_cursor(spark, folder):
    folder.account(1)
    folder.entry(1, ODOMETER.name)
    tables = Tables(spark, folder.write())
    warehouse = Warehouse.on_top_of(tables)
    plan_df = plan_selected(tables, warehouse, F.lit(True)).withColumn(
        "cursor_date", F.lit(day(1))
    )
    with pytest.raises(ConfigurationError, match="date cursor"):
        append_changes(plan_df, ODOMETER, tables.responses, warehouse.begin())


def test_upsert_is_idempotent(spark, odd_state, tmp_path):
    first_run = collect_rows(
        vehicles_current_upsert(spark, odd_state.folder, str(tmp_path))
    )
    second_run = collect_rows(
        vehicles_current_upsert(spark, odd_state.folder, str(tmp_path))
    )
    assert sorted(map(str, first_run)) == sorted(map(str, second_run))


def test_backfill_writes_rows_in_sorted_order(
    spark, odd_state, tmp_path, like_a_cluster
):
    result_df = replace_window_sorted(spark, odd_state.folder, str(tmp_path))
    columns = ["account_id", "last_change_date", "po_details_id", "vin"]
    files = sorted(tmp_path.glob(f"*/resource={PO_LINES.name}/*/part-*"))
    stored_rows = [
        row for file in files for row in pq.ParquetFile(file).read(columns).to_pylist()
    ]
    assert len(files) > 1
    assert stored_rows == collect_rows(
        result_df.sort("account_id", "position").select(*columns)
    )


def test_large_backlog_with_regressing_watermarks_is_applied_once(
    spark, folder, tmp_path
):
    rng = random.Random(4)

    def make_po_lines(count, first_day, num_days):
        dates = (
            day(first_day, hours=rng.randrange(24 * num_days)) for _ in range(count)
        )
        return [
            {"last_change_date": date, "po_details_id": next(folder.ids)}
            for date in dates
        ]

    folder.account(1, lookback_days=2)
    folder.steady_feed(
        1, PO_LINES, [*make_po_lines(300, 1, 40), {"last_change_date": None}]
    )
    for pull_id in range(200):
        first_day = 35 + pull_id // 4 + rng.randrange(-3, 3)
        folder.page(
            1,
            PO_LINES,
            pull_id,
            make_po_lines(rng.choice([0] + [3, 20] * 6), first_day, 5),
        )
    expected_steps = list(
        results.refresh_backlog_replay(ReferenceState(folder.write()))
    )
    work_dir = str(tmp_path / "work")

    assert_same_rows(
        refresh_backlog_replay(spark, folder.path, work_dir), expected_steps
    )
    assert refresh_backlog_replay(spark, folder.path, work_dir).isEmpty()

    warehouse = Warehouse(spark, work_dir)
    assert_same_rows(
        warehouse.read(PO_LINES).drop("row_id"), expected_steps[-1]["table"]
    )
    run_records = (
        warehouse.run_log().sort("run_id").select("pull_id", "record_count").collect()
    )
    assert run_records == [
        (step["pull_id"], step["record_count"]) for step in expected_steps
    ]


@pytest.mark.parametrize("rows_per_day", [4, 300])
def test_replay_of_many_empty_pulls_converges_in_few_passes(
    spark, monkeypatch, rows_per_day
):
    rng = random.Random(0)
    passes = []
    original_replay = replay._replay
    timestamps = sorted(day(rng.uniform(0, 400)) for _ in range(400 * rows_per_day))
    dates_df = spark.createDataFrame(pa.table({"date": timestamps}))
    dates_df = dates_df.selectExpr(
        "1L AS account_id", "bigint(NULL) AS pull_id", "date"
    )
    pulls_df = spark.range(200).selectExpr(
        "1L AS account_id",
        "id AS pull_id",
        "true AS accepted",
        f"TIMESTAMP '{timestamps[-1]}' AS prior_watermark",
        "1 AS lookback_days",
        "timestamp(NULL) AS earliest_start",
    )
    monkeypatch.setattr(
        replay, "_replay", lambda *args: passes.append(1) or original_replay(*args)
    )
    for step in collect_rows(replay.replay_windows(pulls_df, dates_df).sort("pull_id")):
        del timestamps[
            bisect_left(timestamps, max_timestamp(timestamps[-1] - timedelta(days=1))) :
        ]
        assert (step["record_count"], step["watermark"]) == (
            len(timestamps),
            timestamps[-1],
        )
    assert len(passes) <= 4


def test_every_replay_pass_reads_dates_from_parquet_column(spark, monkeypatch):
    def spy_replay(pulls_df, segments_df):
        files = segments_df.select("account_id", "date").inputFiles()
        passes.append(any("date" in spark.read.parquet(file).columns for file in files))
        return original_replay(pulls_df, segments_df)

    passes, original_replay = [], replay._replay
    timestamps = [day(1, hours=hours) for hours in (1, 23, 36)]
    dates_df = spark.createDataFrame(pa.table({"date": timestamps}))
    dates_df = dates_df.selectExpr(
        "1L AS account_id", "bigint(NULL) AS pull_id", "date"
    )
    pulls_df = spark.sql(
        f"SELECT 1L account_id, 1L pull_id, true accepted, TIMESTAMP '{timestamps[-1]}' prior_watermark,"
        " 1 lookback_days, timestamp(NULL) earliest_start"
    )
    monkeypatch.setattr(replay, "_replay", spy_replay)
    (step,) = collect_rows(replay.replay_windows(pulls_df, dates_df))
    assert (step["record_count"], step["watermark"]) == (1, timestamps[0])
    assert passes == [True, True]


def test_repair_episode_ends_when_gap_exceeds_thirty_days(spark, folder):
    dates = [
        day(1),
        day(31),
        day(61, microseconds=1),
        day(61, microseconds=1),
        day(200),
        day(201),
    ]
    po_numbers = [1, 2, 3, 4, 5, 5]
    repair = {"vehicle_number": "1", "ata_code": "01", "po_total_line_cost": 1.005}
    for line_id, (date, po_number) in enumerate(zip(dates, po_numbers, strict=True)):
        record = dict(
            repair, po_details_id=line_id, po_number=po_number, repair_date=date
        )
        folder.store(1, PO_LINES, [record])
    (episode,) = collect_rows(repeat_repairs(spark, folder.write()))
    assert (episode["first_repair_date"], episode["last_repair_date"]) == (
        day(1),
        day(31),
    )
    assert (episode["order_count"], episode["vendor_count"]) == (2, 0)
    assert episode["total_amount"] == 2.02
