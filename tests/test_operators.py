"""Test the skew-tolerant operators against plain Python, using groups that span many partitions."""

import random
import statistics
from itertools import accumulate, groupby, pairwise

import pytest
from pyspark.sql import functions as F

from tidemark.operators.asof import join_as_of
from tidemark.operators.graphs import connected_components, resolve_roots
from tidemark.operators.median import compute_exact_medians
from tidemark.operators.ordering import (
    with_window_columns,
    sort_and_checkpoint,
    with_position,
    with_streak_id,
)

pytestmark = pytest.mark.usefixtures("like_a_cluster")

SCHEMA = "key string, step int, value int"


@pytest.fixture(scope="module")
def rows():
    """Return two large groups (one with a null key and mostly null values) and a few small ones."""
    choice = random.Random(1).choice
    keys = ["hot"] * 300 + [None] * 200 + list("abbcccz")
    values_by_key = {None: [None] * 80 + [5]}
    return [
        (key, step, choice(values_by_key.get(key, [None, 1, 2, 9])))
        for step, key in enumerate(keys)
    ]


def group_by_key(rows):
    return [list(group) for _, group in groupby(rows, key=lambda row: row[0])]


def test_large_group_is_spread_across_partitions(spark, rows):
    sorted_df = sort_and_checkpoint(
        spark.createDataFrame(rows, SCHEMA), ["key", "step"]
    )
    partition_sizes = sorted_df.groupBy(F.spark_partition_id()).count()
    assert partition_sizes.agg(F.max("count")).first()[0] < len(rows) / 4


def test_with_position_numbers_rows_within_each_group(spark, rows):
    result = with_position(spark.createDataFrame(rows[::-1], SCHEMA), ["key"], ["step"])
    expected = [
        position
        for group in group_by_key(rows)
        for position in range(1, len(group) + 1)
    ]
    assert [row.position for row in result.sort("step").collect()] == expected


def test_running_sum_and_previous_and_next_non_null_values(spark, rows):
    value = F.col("value")
    result = with_window_columns(
        spark.createDataFrame(rows, SCHEMA),
        ["key"],
        ["step"],
        running={"sum": value},
        before={"before": value},
        after={"after": value},
    )
    expected = []
    for values in ([row[2] for row in group] for group in group_by_key(rows)):
        for index in range(len(values)):
            preceding = filter(None, values[:index][::-1])
            following = filter(None, values[index + 1 :])
            total = sum(filter(None, values[: index + 1]))
            expected.append((total, next(preceding, None), next(following, None)))
    assert result.sort("step").select("sum", "before", "after").collect() == expected


def test_streak_id_increments_at_each_break(spark, rows):
    non_null_rows = [row for row in rows if row[2] is not None]
    result = with_streak_id(
        spark.createDataFrame(non_null_rows, SCHEMA),
        ["key"],
        ["step"],
        F.col("value"),
        breaks=lambda previous, value: value < previous,
    )
    expected = []
    for group in group_by_key(non_null_rows):
        expected += accumulate(
            (next_row[2] < row[2] for row, next_row in pairwise(group)), initial=0
        )
    assert [row.streak for row in result.sort("step").collect()] == expected


def test_exact_medians(spark):
    rng = random.Random(2)
    groups = {
        f"size {n}": [float(rng.randrange(n * 2)) for _ in range(n)]
        for n in (1, 2, 5, 400)
    }
    groups |= {
        "ties": [1.0, 1.0, 2.0, 2.0],
        "constant": [3.0] * 6,
        "huge": [1e308, 1e308],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    medians = compute_exact_medians(
        spark.createDataFrame(rows, "key string, x double"), ["key"], "x"
    )
    expected = {key: statistics.median(values) for key, values in groups.items()} | {
        "huge": 1e308
    }
    assert {row.key: row.median for row in medians.collect()} == expected


def test_as_of_join(spark):
    observed_times = [20, 21, 150]
    events = [("k", time, time) for time in range(200)]
    unmatched = [("k", 200, None), ("other", 201, 30), (None, 202, 30)]
    joined = join_as_of(
        spark.createDataFrame(events + unmatched, "key string, id int, time int"),
        spark.createDataFrame(
            [("k", time) for time in observed_times], "key string, seen int"
        ),
        ["key"],
        event_id="id",
        event_time="time",
        observed_time="seen",
        look_ahead=True,
    )
    expected = [
        (
            max(
                (observed for observed in observed_times if observed <= time),
                default=None,
            ),
            min(
                (observed for observed in observed_times if observed >= time),
                default=None,
            ),
        )
        for _, _, time in events
    ]
    actual = joined.sort("id").select("before.seen", "after.seen").collect()
    assert actual == expected + [(None, None)] * len(unmatched)


def test_resolve_roots_follows_deep_chains_and_excludes_cycles(spark):
    chain = [(0, None)] + [(node, node - 1) for node in range(1, 34)]
    cycle_with_tail = [(100, 101), (101, 102), (102, 100), (103, 100)]
    links = spark.createDataFrame(
        [*chain, *cycle_with_tail, (200, None)], "node int, parent int"
    )
    expected = [(node, 0, node) for node, _ in chain] + [(200, 200, 0)]
    assert resolve_roots(links).sort("node").collect() == expected


def test_connected_components_of_long_path_and_large_star(spark):
    path = random.Random(3).sample(range(40), 40)
    star = [(999, node) for node in range(100, 300)]
    edges = spark.createDataFrame(
        [*pairwise(path), *star, star[0], (500, 500)], "a int, b int"
    )
    expected = dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 300), 999], 100
    )
    assert connected_components(edges).sort("node").collect() == list(expected.items())
