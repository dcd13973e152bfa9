"""Compute the windows for a series of refreshes without materialising intermediate tables.

Each window depends on the previous refresh's watermark, which forms a recurrence per account.
Running one Spark job per pull would take hundreds of passes. Instead, Spark aggregates the change
dates into *spans* (first date, last date, row count) per source and day, and the recurrence runs
over those. The result is exact unless a window starts inside a span. Affected accounts are
re-bucketed, with finer buckets closer to the estimated window starts, and replayed again.

A pull with no new rows leaves an estimated watermark, so the next window start is off by roughly
the gap between two rows. Spans are narrower than that gap for a few hundred gaps around each
start, so one pass can resolve that many consecutive such pulls regardless of row density.

Each account's task therefore reads a bounded number of rows per pull and day at any data volume.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tidemark.functions.time import EARLIEST_MICROS, MICROS_PER_DAY, MICROS_PER_MILLI
from tidemark.session import checkpoint, register_pickle_by_value, stage

_RESOLUTION = 512
# Timestamps in this schema are epoch microseconds.
_STEP_SCHEMA = pa.schema(
    {
        "account_id": pa.int64(),
        "pull_id": pa.int64(),
        "window_start": pa.int64(),
        "outcome": pa.string(),
        "record_count": pa.int64(),
        "watermark": pa.int64(),
        "replaced_from": pa.int64(),
        "exact": pa.bool_(),
    }
)


class DateSpan(NamedTuple):
    """Summary of a bucket of rows from one source, with change dates from `first` to `last`."""

    first: int
    last: int
    rows: int


def replay_windows(pulls: DataFrame, dates: DataFrame) -> DataFrame:
    """Replay each account's pulls in `pull_id` order and return the table state after each.

    `pulls` has `account_id`, `pull_id`, `accepted` and the feed's `prior_watermark`,
    `lookback_days` and `earliest_start`. `dates` has `account_id`, `pull_id` and `date` for every
    stored row (with a null `pull_id`) and for every distinct dated record of an accepted pull.

    The result has one row per pull with `window_start`, `outcome`, `record_count`, `watermark` and
    `replaced_from`, the earliest window start among the pulls applied after it.
    """
    register_pickle_by_value()
    timestamp_cols = ("prior_watermark", "earliest_start")
    pulls = pulls.withColumns({name: F.unix_micros(name) for name in timestamp_cols})
    day = F.to_date("date").alias("day")
    date = F.unix_micros("date").alias("date")
    # Stage as Parquet: checkpoints serialise row by row, costing several times more on narrow rows.
    dates = stage(dates.select("account_id", "pull_id", day, date))
    bucketed_dates = dates.withColumn("piece", F.lit(0))
    exact_steps = []
    while True:
        steps = stage(_replay(pulls, bucketed_dates))
        exact_steps.append(steps.where("exact"))
        inexact_steps = steps.where(~F.col("exact"))
        if inexact_steps.isEmpty():
            return reduce(DataFrame.union, exact_steps).drop("exact")
        pulls = checkpoint(pulls.join(inexact_steps, "account_id", "left_semi"))
        dates = stage(dates.join(pulls, "account_id", "left_semi"))
        bucketed_dates = _bucket_dates_by_window_start(dates, inexact_steps)


def _bucket_dates_by_window_start(dates: DataFrame, steps: DataFrame) -> DataFrame:
    """Assign each date an intraday bucket (`piece`). A day has at most one window start per pull.

    Buckets are no wider than `1 / _RESOLUTION` of a day, or of their distance to the nearest start.
    """
    window_starts = steps.groupBy(
        "account_id", F.to_date("window_start").alias("day")
    ).agg(F.collect_set(F.unix_micros("window_start")).alias("cuts"))
    date = F.col("date")
    distance = F.array_min(F.transform("cuts", lambda start: F.abs(date - start)))
    bucket = F.struct(
        F.array_size(F.filter("cuts", lambda start: start <= date)),
        F.floor(F.log1p(distance) * _RESOLUTION),
        F.floor(date / (MICROS_PER_DAY // _RESOLUTION)),
    )
    return dates.join(stage(window_starts), ["account_id", "day"], "left").withColumn(
        "piece", bucket
    )


def _replay(pulls: DataFrame, pieces: DataFrame) -> DataFrame:
    spans = pieces.groupBy("account_id", "pull_id", "day", "piece").agg(
        F.min("date").alias("first"),
        F.max("date").alias("last"),
        F.count("*").alias("rows"),
    )
    rows = spans.drop("day", "piece").unionByName(pulls, allowMissingColumns=True)
    ordered = rows.repartition("account_id").sortWithinPartitions(
        "account_id", "pull_id", "first"
    )
    steps = ordered.mapInArrow(_replay_accounts, from_arrow_schema(_STEP_SCHEMA))
    timestamp_cols = ("window_start", "watermark", "replaced_from")
    return steps.withColumns(
        {name: F.timestamp_micros(name) for name in timestamp_cols}
    )


def _replay_accounts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    accounts = groupby(rows, key=itemgetter("account_id"))
    steps = (
        step for _, account_rows in accounts for step in _replay_account(account_rows)
    )
    for step_batch in batched(steps, 10_000):
        yield pa.RecordBatch.from_pylist(list(step_batch), _STEP_SCHEMA)


def _replay_account(rows: Iterator[dict]) -> list[dict]:
    """Run the watermark recurrence over one account's pulls and spans, which must be sorted."""
    steps = []
    spans_by_pull = defaultdict(list)
    count = 0
    for row in rows:
        if row["rows"] is None:
            steps.append(row)
        elif row["pull_id"] is None:
            count += row["rows"]
        if row["first"] is not None:
            spans_by_pull[row["pull_id"]].append(
                DateSpan(row["first"], row["last"], row["rows"])
            )

    table, is_exact = spans_by_pull[None], True
    watermark = steps[0]["prior_watermark"] if steps else None
    for step in steps:
        start = _window_start(watermark, step["lookback_days"], step["earliest_start"])
        new_spans = [
            span for span in spans_by_pull[step["pull_id"]] if span.last >= start
        ]
        if not step["accepted"]:
            outcome = "rejected"
        elif not new_spans and not (table and table[0].first < start):
            outcome = "empty"
        else:
            row_delta, is_aligned = _replace_spans_from(start, table, new_spans)
            outcome, watermark = "applied", table[-1].last
            count = count + row_delta
            is_exact = is_exact and is_aligned
        step.update(
            window_start=start, outcome=outcome, record_count=count, watermark=watermark
        )

    min_start = None
    for step in reversed(steps):
        step.update(replaced_from=min_start, exact=is_exact)
        if step["outcome"] == "applied" and (
            min_start is None or step["window_start"] < min_start
        ):
            min_start = step["window_start"]
    return steps


def _window_start(
    watermark: int, lookback_days: int, earliest_start: int | None
) -> int:
    anchor = max(watermark - lookback_days * MICROS_PER_DAY, EARLIEST_MICROS)
    start = anchor if earliest_start is None else max(anchor, earliest_start)
    return start - start % MICROS_PER_MILLI


def _replace_spans_from(
    start: int, table: list[DateSpan], fresh: list[DateSpan]
) -> tuple[int, bool]:
    """Replace the spans in `table` from `start` onward with `fresh`, in place.

    Return the row count delta and whether no span had to be split. A split span is truncated at
    `start` but keeps its full row count. This approximation is only used to continue the replay
    and estimate later window starts.
    """
    row_delta = sum(span.rows for span in fresh)
    is_aligned = True
    while table and table[-1].first >= start:
        row_delta -= table.pop().rows
    if table and table[-1].last >= start:
        table[-1], is_aligned = table[-1]._replace(last=start - 1), False
    if fresh and fresh[0].first < start:
        fresh[0], is_aligned = fresh[0]._replace(first=start), False
    table.extend(fresh)
    return row_delta, is_aligned
