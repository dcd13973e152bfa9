from datetime import UTC, datetime

from tests.compare import collect_rows
from tests.folders import day
from tidemark import Tables, valid_accounts
from tidemark.plans.windows import filter_change_guard, gap_report, refresh_plan
from tidemark.resources import CONTACTS, VEHICLES

# Each case is (floor day, cursor day, anchor day, expected window start day, gap expected).
# An anchor of None means there is no prior run.
WINDOW_CASES = [
    (None, None, None, None, False),
    (20, None, None, 20, False),
    (None, 20, None, 20, False),
    (20, 10, None, 20, False),
    (20, 30, None, 30, False),
    (None, None, 20, 20, False),
    (None, 10, 20, 20, False),
    (None, 30, 20, 30, False),
    (10, None, 20, 20, False),
    (10, 30, 20, 30, False),
    (20, None, 20, 20, False),
    (21, None, 20, 21, True),
    (60, None, 20, 60, True),
    (30, 10, 20, 30, True),
    (30, 25, 20, 30, True),
    (30, 40, 20, 40, True),
]


def test_window_starts_at_latest_of_floor_cursor_and_anchor(spark, folder):
    for account_id, (floor, cursor, anchor, _, _) in enumerate(WINDOW_CASES):
        folder.account(account_id, earliest_date=floor and day(floor).date())
        folder.entry(
            account_id, "contacts", incremental=True, cursor_date=cursor and day(cursor)
        )
    guard = filter_change_guard(spark, folder.write())
    for account_id, filters_hash in guard.select("account_id", "new_hash").collect():
        if anchor := WINDOW_CASES[account_id][2]:
            folder.run(account_id, CONTACTS, day(anchor + 7), filters_hash=filters_hash)

    plan = collect_rows(refresh_plan(spark, folder.write()).sort("account_id"))
    accounts_with_gaps = {
        row.account_id for row in gap_report(spark, folder.path).collect()
    }
    assert [
        (feed["window_start"], feed["account_id"] in accounts_with_gaps)
        for feed in plan
    ] == [(start and day(start), has_gap) for *_, start, has_gap in WINDOW_CASES]


def test_window_and_cursor_are_truncated_to_same_millisecond(spark, folder):
    folder.account(1, lookback_days=1)
    folder.steady_feed(
        1, CONTACTS, [{"last_change_date": day(2, microseconds=120_999)}]
    )
    (feed,) = collect_rows(refresh_plan(spark, folder.write()))
    assert feed["window_start"] == day(1, milliseconds=120)
    assert feed["request_cursor"] == "2025-01-01T00:00:00.120Z"


def test_run_record_for_other_output_format_is_ignored(spark, folder):
    folder.account(1, output_format="csv")
    folder.steady_feed(1, CONTACTS, [{"last_change_date": day(2)}])
    assert refresh_plan(spark, folder.write()).first().mode == "bootstrap"


def test_extreme_lookback_clamps_anchor_to_min_timestamp(spark, folder):
    folder.account(1, lookback_days=2**31 - 1, earliest_date=day(1).date())
    folder.steady_feed(1, CONTACTS, [{"last_change_date": day(2)}])
    assert collect_rows(
        refresh_plan(spark, folder.write()).select("anchor", "window_start")
    ) == [{"anchor": datetime.min.replace(tzinfo=UTC), "window_start": day(1)}]


def test_scope_codes_are_normalised(spark, folder):
    folder.account(1, organization_id=" 0042", lessee_codes=["wxyz\t", "ABCD", "WXYZ"])
    folder.entry(1, "odometer")
    tables = Tables(spark, folder.write())
    account = valid_accounts(tables.accounts, tables.resource_configs).first()
    assert account.scope == ["0042", "ABCD", "WXYZ"]


def test_filter_change_rejects_account_and_logs_recovery_steps(spark, folder, caplog):
    folder.account(1)
    folder.entry(1, "odometer")
    cursor = day(1, microseconds=10)
    folder.entry(
        1, "vehicles", incremental=True, cursor_date=cursor, status_codes=[3, 1]
    )
    folder.run(1, VEHICLES, day(9), filters_hash="f" * 64)

    snapshot, vehicles = (
        filter_change_guard(spark, folder.write()).sort("resource").collect()
    )

    assert (
        snapshot.new_hash
        == "44136fa355b3678a1146ad16f7e8649e94fb4fc21fe77e8310c060f61caaff8a"
    )
    assert (snapshot.conflict, snapshot.account_refused, vehicles.conflict) == (
        False,
        True,
        True,
    )
    assert vehicles.canonical_filters == (
        '{"last_change_date":"2025-01-01T00:00:00.000010Z","sold_date_code":5,"status_codes":[3,1]}'
    )
    (message,) = caplog.messages
    for part in ("vehicles.parquet", "ffffffff", vehicles.new_hash[:8], "bootstrap"):
        assert part in message
