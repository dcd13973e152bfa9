"""Test the physical plan properties that determine how the jobs scale."""

import re

import pytest
from pyspark.sql import functions as F

from tests.folders import day
from tidemark import CONTACTS, PO_LINES, Tables, Warehouse
from tidemark.analytics.spend import top_vendors
from tidemark.analytics.vehicles import po_lines_with_vehicle
from tidemark.jobs.refresh import compute_stored_stats
from tidemark.jobs.repair import replace_window_sorted
from tidemark.jobs.scheduled import plan_selected
from tidemark.plans.windows import is_feed_of
from tidemark.session import stage
from tidemark.sources.pulls import (
    chosen_pages,
    filter_latest_pulls,
    read_pulls,
    find_pull_ends,
)
from tidemark.storage.warehouse import Run


@pytest.fixture
def executed_plan(capsys):
    def execute_and_explain(df):
        df.toArrow()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return execute_and_explain


@pytest.fixture
def tables(spark, samples):
    return Tables(spark, samples / "sf0.01")


def test_pages_are_shuffled_once_and_parsed_in_jvm(tables, executed_plan):
    plan = executed_plan(chosen_pages(tables.responses, PO_LINES))
    assert plan.count("Exchange") == 1
    assert "partial_min_by" in plan
    assert "Python" not in plan


def test_large_pull_is_parsed_across_partitions(spark, folder, like_a_cluster):
    for page_number in range(1, 101):
        folder.page(1, PO_LINES, 1, [{}], page_number, total_pages=100)
    latest_pulls = filter_latest_pulls(
        Tables(spark, folder.write()).responses, [PO_LINES]
    )
    partition_sizes = (
        chosen_pages(latest_pulls, PO_LINES).groupBy(F.spark_partition_id()).count()
    )
    assert partition_sizes.agg(F.max("count")).first()[0] < 30


def test_decoded_pages_use_column_and_partition_pruning(tables, executed_plan):
    pulls = read_pulls(tables.responses, PO_LINES, CONTACTS)
    assert "items" not in executed_plan(find_pull_ends(pulls.pages))
    assert re.search(
        r"PartitionFilters: [^\]]*= contacts", executed_plan(pulls.records(CONTACTS))
    )


def test_stored_stats_scan_two_columns_and_use_broadcast_join(tables, executed_plan):
    warehouse = Warehouse.on_top_of(tables)
    feeds = plan_selected(tables, warehouse, is_feed_of(PO_LINES, "parquet"))
    plan = executed_plan(compute_stored_stats(feeds, [PO_LINES], warehouse))
    assert "struct<account_id:bigint,last_change_date:timestamp>" in plan
    assert "BroadcastHashJoin" in plan


def test_stored_stats_use_hash_aggregate_before_sorting(tables, executed_plan):
    warehouse = Warehouse.on_top_of(tables)
    feeds = plan_selected(tables, warehouse, is_feed_of(PO_LINES, "parquet"))
    plan = executed_plan(compute_stored_stats(feeds, [PO_LINES], warehouse))
    assert re.findall(r"\w+Aggregate", plan.split("Join")[0])[-1] == "HashAggregate"


def test_whole_stage_codegen_applies_only_to_narrow_rows(tables, executed_plan):
    df = tables.stored(PO_LINES).filter("cost > 0")
    assert "*(1) Filter" not in executed_plan(df)
    assert "*(1) Filter" in executed_plan(df.select("account_id", "cost"))


def test_backfill_has_no_join_after_merge(
    spark, folder, monkeypatch, like_a_cluster, executed_plan
):
    def write_spy(run, resource, df, formats):
        plans.append(executed_plan(df))
        original_write(run, resource, df, formats)

    plans, original_write = [], Run.write
    monkeypatch.setattr(Run, "write", write_spy)
    folder.store(
        1, PO_LINES, [{"vin": f"old{n}", "last_change_date": day(n)} for n in (1, 3)]
    )
    folder.page(1, PO_LINES, 1, [{"vin": "new", "last_change_date": day(2)}])
    rows = (
        replace_window_sorted(spark, folder.write()).select("position", "vin").collect()
    )
    assert sorted(rows) == [(1, "old1"), (2, "new")]
    assert "Union" in plans[0] and "Join" not in plans[0].split("Union")[0]


def test_join_with_small_vehicle_table_does_not_shuffle_po_lines(
    spark, tables, executed_plan
):
    plan = executed_plan(po_lines_with_vehicle(spark, tables.folder))
    assert "hashpartitioning" not in plan


def test_skew_join_splits_hot_key_when_lookup_is_too_large_to_broadcast(
    spark, settings, like_a_cluster, executed_plan
):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
        }
    )
    skewed_df = spark.range(90_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    joined = skewed_df.join(stage(skewed_df.groupBy("key").count()), "key")
    assert "skew=true" in executed_plan(joined.groupBy("key", "id").agg(F.max("count")))


def test_top_vendors_applies_window_group_limit_before_shuffle(
    spark, tables, executed_plan
):
    plan = executed_plan(top_vendors(spark, tables.folder))
    assert re.search("WindowGroupLimit .* Partial", plan)
