from datetime import datetime, timedelta, timezone

import hypothesis
import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from tests.folders import day
from tidemark import ConfigurationError, SchemaMismatchError, replace_window

SCHEMA = "id bigint, changed timestamp"
DAYS = st.lists(st.none() | st.integers(1, 6), max_size=6)


def table(spark, days, schema=SCHEMA):
    return spark.createDataFrame(
        [(day_num, day_num and day(day_num)) for day_num in days], schema
    )


@hypothesis.settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(stored=DAYS, fresh=DAYS, start=st.integers(1, 6))
@example(stored=[None, 1, 1, 3, 4], fresh=[], start=3)
@example(stored=[], fresh=[3, 3], start=3)
def test_replaces_rows_in_window_and_preserves_others(spark, stored, fresh, start):
    merged_df = replace_window(
        table(spark, stored), table(spark, fresh), "changed", day(start)
    )
    expected = [
        (day_num, "stored") for day_num in stored if day_num is None or day_num < start
    ]
    expected += [(day_num, "fresh") for day_num in fresh]
    actual = map(tuple, merged_df.select("id", "origin").collect())
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_supports_per_row_window_start(spark):
    rows = [(1, day(5), day(5)), (2, day(5), day(6)), (3, day(5), None)]
    stored_df = spark.createDataFrame(rows, f"{SCHEMA}, start timestamp")
    merged_df = replace_window(stored_df, table(spark, []), "changed", "start")
    assert merged_df.columns == ["id", "changed", "origin"]
    assert sorted(row.id for row in merged_df.collect()) == [2, 3]


def test_aligns_stored_rows_to_fresh_schema(spark):
    rows = [("2025-01-01 00:00:00+00:00", "7"), (None, None)]
    stored_df = spark.createDataFrame(rows, "changed string, id string")
    merged_df = replace_window(stored_df, table(spark, [3]), "changed", day(2)).drop(
        "origin"
    )
    assert merged_df.dtypes == table(spark, []).dtypes
    assert {row.id for row in merged_df.collect()} == {7, None, 3}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_invalid_cast_raises_regardless_of_ansi_mode(spark, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    stored_df = spark.createDataFrame(
        [("seven", day(1))], "id string, changed timestamp"
    )
    with pytest.raises(Exception, match="Stored id is no bigint: seven"):
        replace_window(stored_df, table(spark, []), "changed", day(2)).collect()


@pytest.mark.parametrize("side", ["stored", "fresh"])
def test_missing_watermark_column_error_identifies_input(spark, side):
    input_dfs = {"stored": table(spark, []), "fresh": table(spark, [])}
    input_dfs[side] = input_dfs[side].drop("changed")
    with pytest.raises(SchemaMismatchError, match=f"{side} .* 'changed'"):
        replace_window(**input_dfs, watermark="changed", window_start=day(1))


def test_schema_mismatch_error_lists_differing_columns(spark):
    stored_df = table(spark, [], "number bigint, changed timestamp")
    with pytest.raises(SchemaMismatchError, match=r"\['id'\].*\['number'\]"):
        replace_window(stored_df, table(spark, []), "changed", day(1))


@pytest.mark.parametrize("zone", [None, timezone(timedelta(hours=2))])
def test_rejects_non_utc_window_start(spark, zone):
    empty_df = table(spark, [])
    with pytest.raises(ConfigurationError, match="UTC"):
        replace_window(empty_df, empty_df, "changed", datetime(2025, 1, 1, tzinfo=zone))
