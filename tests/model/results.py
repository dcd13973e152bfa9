"""Expected results for jobs that cannot be expressed in SQL. Each function is named after its job."""

import math
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta

from tests.model.parsing import INVALID, group_rows, raw_value
from tests.model.state import (
    DATE,
    rows_before,
    distinct,
    max_timestamp,
    with_columns,
    max_change_date,
    rows_since,
    values,
)
from tidemark.resources import RESOURCES_BY_NAME
from tidemark.statements import load_statement

LINES = "maintenance_purchase_orders"
TABLE_KEY = ("account_id", "resource", "output_format")
EPOCH = datetime.fromtimestamp(0, UTC)
MICROSECOND = timedelta(microseconds=1)


def nulls_first_key(*parts):
    return [(part is not None, part or 0) for part in parts]


def refresh_all_resources(state, planned_feeds=None):
    feeds = group_rows(planned_feeds or state.feeds(), "account_id")
    stopped_accounts = set()
    for config in state.query("SELECT * FROM resource_configs ORDER BY config_id"):
        row = dict(
            config, run_mode=None, record_count=None, most_recent_record_utc=None
        )
        account_feeds = {
            feed["resource"]: feed for feed in feeds[config["account_id"],]
        }
        if not account_feeds:
            yield dict(row, outcome="invalid_config")
        elif any(feed["blocked"] for feed in account_feeds.values()):
            yield dict(row, outcome="blocked")
        elif config["account_id"] in stopped_accounts:
            yield dict(row, outcome="skipped")
        else:
            outcome, table = state.refresh(account_feeds[config["resource"]])
            if table is None:
                stopped_accounts.add(config["account_id"])
            else:
                row["run_mode"] = (
                    "incremental" if config["incremental"] else "full_refresh"
                )
                row["record_count"] = len(table)
                if not RESOURCES_BY_NAME[config["resource"]].is_snapshot:
                    row["most_recent_record_utc"] = max_change_date(table)
            yield dict(row, outcome=outcome, table=table)


def _refreshed_feeds(state, planned_feeds):
    """Yield each planned feed merged with its refresh report row and compression codec."""
    report = group_rows(
        refresh_all_resources(state, planned_feeds), "account_id", "resource"
    )
    codecs = {
        row["account_id"]: row["compression"] for row in state.query("FROM accounts")
    }
    for feed in planned_feeds:
        default_codec = "none" if feed["output_format"] == "csv" else "snappy"
        (row,) = report[feed["account_id"], feed["resource"]]
        yield dict(feed | row, compression=codecs[feed["account_id"]] or default_codec)


def _read_stored_rows(state, feed):
    if feed["output_format"] == "parquet":
        return state.stored(feed)
    return state.files.get((feed["account_id"], feed["resource"]), [])


def refresh_run_records(state):
    hashes = group_rows(
        state.query(load_statement("filter_change_guard")), "account_id", "resource"
    )
    for feed in _refreshed_feeds(state, state.feeds()):
        if feed["outcome"] == "published":
            (hash_row,) = hashes[feed["account_id"], feed["resource"]]
            codec = None if feed["compression"] == "none" else feed["compression"]
            yield dict(feed, compression=codec, filters_hash=hash_row["new_hash"])


def recover_stuck_feeds(state):
    runs = group_rows(state.query("FROM run_log"), *TABLE_KEY)
    feeds = with_columns(state.feeds(), reason=None, archived_rows=0, archived_runs=0)
    for feed in (feed for feed in feeds if feed["mode"] == "steady"):
        rows = _read_stored_rows(state, feed)
        if feed["blocked"] or state.kept(feed) is None:
            feed.update(
                reason=feed["blocked"] or ("corrupt_file" if rows else "data_missing"),
                archived_rows=len(rows),
                archived_runs=len(runs[tuple(feed[name] for name in TABLE_KEY)]),
                blocked=None,
                mode="bootstrap",
                window_start=max_timestamp(feed["cursor_date"], feed["floor_utc"]),
            )
    account_ids = {feed["account_id"] for feed in feeds if feed["reason"]}
    for feed in _refreshed_feeds(
        state, [feed for feed in feeds if feed["account_id"] in account_ids]
    ):
        is_bootstrapped = feed["incremental"] and feed["outcome"] == "published"
        yield dict(feed, next_mode="steady" if is_bootstrapped else feed["mode"])


def account_table_handover(state):
    for feed in _refreshed_feeds(state, state.feeds()):
        rows = feed.get("table") or _read_stored_rows(state, feed)
        if feed["compression"] == "brotli" or any(
            r.get("damage") or r.get("bad") for r in rows
        ):
            continue
        for row in rows:
            record, by_type = row.get("record", row), defaultdict(list)
            for field in RESOURCES_BY_NAME[feed["resource"]].fields:
                by_type[field.type].append(record[field.name])
            yield dict(
                feed,
                text_values=by_type["string"],
                integer_values=by_type["bigint"],
                double_values=by_type["double"],
                time_values=[
                    t and (t - EPOCH) // MICROSECOND for t in by_type["timestamp"]
                ],
                cell_accepts_text=record.get("cell_accepts_text"),
            )


def working_folder_import(state):
    runs = group_rows(state.query(load_statement("prior_run")), *TABLE_KEY)
    table_keys = {
        key
        for key in runs
        if key[1] in RESOURCES_BY_NAME and key[2] in ("parquet", "csv")
    }
    table_keys |= {(*key, "csv") for key in state.files}
    table_keys |= {
        (row["account_id"], r, "parquet")
        for r in RESOURCES_BY_NAME
        for row in state.table(r)
    }
    metadata_columns = [
        "row_count",
        "latest_change",
        "most_recent_record_utc",
        "filters_hash",
    ]
    for key in table_keys:
        table = dict(zip(TABLE_KEY, key))
        rows, (run,) = _read_stored_rows(state, table), runs[key] or [None]
        metadata = dict.fromkeys(metadata_columns)
        if not rows or any(row.get("damage") or row.get("bad") for row in rows):
            outcome = "corrupt" if rows else "no_data"
        elif not run or not run["prior_sound"]:
            outcome = "bad_record" if run else "no_record"
        else:
            latest_change = max_change_date(row.get("record", row) for row in rows)
            outcome = "imported"
            metadata = dict(
                zip(
                    metadata_columns,
                    [
                        len(rows),
                        latest_change,
                        run["prior_watermark"],
                        run["prior_hash"],
                    ],
                )
            )
        yield dict(table | metadata, outcome=outcome)


def _rows_after_refresh(state, resource, mode):
    for feed in state.feeds(resource=resource, mode=mode, output_format="parquet"):
        yield from state.refresh(feed)[1] or with_columns(
            state.stored(feed), origin="stored"
        )


def po_lines_incremental_refresh(state):
    return _rows_after_refresh(state, LINES, "steady")


def vehicles_incremental_refresh(state):
    return _rows_after_refresh(state, "vehicles", "steady")


def contacts_incremental_refresh(state):
    return _rows_after_refresh(state, "contacts", "steady")


def vehicles_full_refresh(state):
    return _rows_after_refresh(state, "vehicles", "full_refresh")


def odometer_snapshot_refresh(state):
    return _rows_after_refresh(state, "odometer", "full_refresh")


def engine_hours_snapshot_refresh(state):
    return _rows_after_refresh(state, "engine_hours", "full_refresh")


def po_lines_bootstrap(state):
    for feed in state.feeds(resource=LINES, mode="bootstrap"):
        yield from state.refresh(feed)[1] or []


def csv_incremental_refresh(state):
    for feed in state.feeds(resource=LINES, mode="steady", output_format="csv"):
        yield from state.refresh(feed)[1] or []


def one_shot_load(state):
    for account_id in {feed["account_id"] for feed in state.feeds()}:
        if pull := state.latest_accepted({"account_id": account_id, "resource": LINES}):
            yield from with_columns(state.in_scope(pull), account_id=account_id)


def refresh_restart_after_stop(state):
    for feed in state.feeds(resource=LINES, mode="steady", output_format="parquet"):
        stored = state.stored(feed)
        table = state.refresh(feed)[1]
        yield dict(
            feed,
            rows_after_first_stop=len(stored),
            record_count=len(table or stored),
            most_recent_record_utc=max_change_date(table or stored),
            new_run_records=1 if table else 0,
        )


def _next_window_start(feed, watermark):
    lookback_start = watermark - timedelta(days=feed["lookback_days"])
    return max_timestamp(feed["cursor_date"], feed["floor_utc"], lookback_start)


def refresh_twice(state):
    for feed in state.feeds(
        resource="contacts", mode="steady", output_format="parquet"
    ):
        if first_table := state.refresh(feed)[1]:
            start = _next_window_start(feed, max_change_date(first_table))
            second_table = (
                state.refresh(dict(feed, window_start=start), first_table)[1]
                or first_table
            )
            old_counts = Counter(values(row, "contacts") for row in first_table)
            new_counts = Counter(values(row, "contacts") for row in second_table)
            yield dict(
                feed,
                first_window_start=feed["window_start"],
                second_window_start=start,
                first_count=len(first_table),
                second_count=len(second_table),
                rows_changed=(old_counts - new_counts).total()
                + (new_counts - old_counts).total(),
            )


def rebootstrap_after_filter_change(state):
    for feed in state.feeds(
        resource="vehicles", output_format="parquet", blocked="filter_changed"
    ):
        start = max_timestamp(feed["cursor_date"], feed["floor_utc"])
        table = state.refresh(
            dict(feed, blocked=None, mode="bootstrap", window_start=start)
        )[1]
        yield from with_columns(state.stored(feed), location="archived")
        yield from with_columns(table or [], location="live")


def replace_window_sorted(state):
    account_ids = {row["account_id"] for row in state.table(LINES) + state.responses}
    for feed in (
        {"account_id": account_id, "resource": LINES} for account_id in account_ids
    ):
        pull = state.latest_accepted(feed)
        incoming = [
            row for row in distinct(pull.records if pull else [], LINES) if row[DATE]
        ]
        retained = state.stored(feed)
        if incoming:
            retained = rows_before(retained, min(row[DATE] for row in incoming))
        table = with_columns(retained, origin="stored") + with_columns(
            incoming, origin="fresh", **feed
        )
        table.sort(key=lambda row: (row[DATE] is None, row[DATE] or 0))
        yield from (
            dict(row, position=position) for position, row in enumerate(table, 1)
        )


def record_id_delta(state):
    id_column = "last_change_record_id"
    for feed in state.feeds(resource="odometer", output_format="parquet"):
        stored_ids = [
            row[id_column] for row in state.stored(feed) if row[id_column] is not None
        ]
        incoming = [
            row for pull in state.pulls_of(feed) for row in state.in_scope(pull)
        ]
        for row in distinct(incoming, "odometer"):
            if row[id_column] is not None and row[id_column] > max(
                stored_ids, default=-math.inf
            ):
                yield dict(
                    row,
                    account_id=feed["account_id"],
                    cursor_id=max(stored_ids, default=None),
                )


def parquet_republish(state):
    codecs = {
        row["account_id"]: row["compression"] for row in state.query("FROM accounts")
    }
    for feed in state.feeds(resource=LINES, output_format="parquet"):
        codec = codecs[feed["account_id"]] or "snappy"
        if codec != "brotli":
            yield from with_columns(state.stored(feed), compression=codec)


def csv_export(state):
    for row in state.table("vehicles"):
        yield {name: None if value == "" else value for name, value in row.items()}


def csv_state_check(state):
    for (account_id, resource), rows in state.files.items():
        expected_columns = set(RESOURCES_BY_NAME[resource].columns)
        error_counts = {
            "wrong_column_rows": sum(row["damage"] == "wrong_columns" for row in rows),
            "ragged_rows": sum(row["damage"] == "ragged" for row in rows),
            "bad_watermark_rows": sum(DATE in row["bad"] for row in rows),
            "bad_value_rows": sum(bool(set(row["bad"]) - {DATE}) for row in rows),
        }
        yield dict(
            error_counts,
            account_id=account_id,
            resource=resource,
            row_count=len(rows),
            missing_columns=sorted(
                {name for row in rows for name in expected_columns - set(row["header"])}
            ),
            extra_columns=sorted(
                {name for row in rows for name in set(row["header"]) - expected_columns}
            ),
            clean=not any(error_counts.values()),
        )


def csv_to_parquet_migration(state):
    for (_, resource), rows in state.files.items():
        if resource == LINES and not any(row["damage"] or row["bad"] for row in rows):
            yield from (row | row["record"] for row in rows)


def landing_folder_load(state):
    for pull in state.pulls:
        if pull.accepted and pull.resource == "odometer":
            rows = (
                dict(page | record, item_index=index)
                for page in pull.pages
                for index, record in enumerate(page["records"])
            )
            yield from (
                dict(row, position=position) for position, row in enumerate(rows, 1)
            )


def page_envelope_scan(state):
    for page in state.responses:
        envelope = page["envelope"] or {}
        page_info = envelope.get("pageInfo") or {}
        yield dict(
            page,
            status_code=envelope.get("statusCode"),
            total_count=envelope.get("totalCount"),
            message=(envelope.get("message") or "").strip() or None,
            item_count=len(page["items"]) if envelope else None,
            page_size=page_info.get("pageSize"),
            total_pages=page_info.get("totalPages"),
            last_change_record_id=page_info.get("lastChangeRecordId"),
        )


def pull_completeness(state):
    for pull in state.pulls:
        page_numbers = {page["page_number"] for page in pull.responses}
        yield dict(
            vars(pull),
            record_count=len(pull.records) if pull.accepted else None,
            announced_count=(
                pull.pages[0]["envelope"]["totalCount"] if pull.accepted else None
            ),
            ignored_pages=sum(
                page_number > pull.end_page for page_number in page_numbers
            ),
        )


def bad_value_quarantine(state):
    for page in state.responses:
        for index, record in enumerate(page["records"]):
            for field in RESOURCES_BY_NAME[page["resource"]].fields:
                if record[field.name] is INVALID:
                    yield dict(
                        page,
                        item_index=index,
                        field=field.name,
                        declared_type=field.type,
                    )


def wire_schema_drift(state):
    for name, resource in RESOURCES_BY_NAME.items():
        kinds = dict.fromkeys(resource.columns, "declared")
        kinds |= dict.fromkeys(map(resource.wire_name, resource.columns), "wire")
        occurrences = {key: [] for key, kind in kinds.items() if kind == "wire"}
        for page in group_rows(state.responses, "resource")[name,]:
            for key in (key for item in page["items"] for key in item):
                occurrences.setdefault(key, []).append(page)
        for key, pages in occurrences.items():
            yield {
                "resource": name,
                "key_name": key,
                "kind": kinds.get(key, "unknown"),
                "item_count": len(pages),
                "account_count": len({page["account_id"] for page in pages}),
                "first_seen": min((page["fetched_at"] for page in pages), default=None),
                "last_seen": max((page["fetched_at"] for page in pages), default=None),
            }


def _valid_pages(state, resource):
    return group_rows(state.responses, "resource", "verdict")[resource, "good"]


def text_cleanup_report(state):
    for name, resource in RESOURCES_BY_NAME.items():
        items = [item for page in _valid_pages(state, name) for item in page["items"]]
        for field in (
            field for field in resource.fields if items and field.type == "string"
        ):
            texts = [raw_value(item, resource, field.name) for item in items]
            non_blank = [text for text in texts if text and text.strip()]
            yield {
                "resource": name,
                "field": field.name,
                "missing_count": texts.count(None),
                "blank_count": len(texts) - texts.count(None) - len(non_blank),
                "padded_count": sum(text != text.strip() for text in non_blank),
                "clean_count": sum(text == text.strip() for text in non_blank),
                "max_length": max(
                    (len(text.strip()) for text in non_blank), default=None
                ),
            }


def dedup_report(state):
    for pull in (pull for pull in state.pulls if pull.accepted):
        input_count = len(pull.records)
        output_count = len(distinct(pull.records, pull.resource))
        yield dict(
            vars(pull),
            input_rows=input_count,
            output_rows=output_count,
            removed_rows=input_count - output_count,
            duplicate_rate=(
                100 * (input_count - output_count) / input_count if input_count else 0.0
            ),
        )


def contacts_dedup_in_order(state):
    for pull in (pull for pull in state.pulls if pull.resource == "contacts"):
        row_counts = Counter(values(row, "contacts") for row in pull.records)
        for position, row in enumerate(distinct(pull.records, "contacts"), 1):
            yield dict(
                vars(pull) | row,
                position=position,
                copies=row_counts[values(row, "contacts")],
            )


def _incremental_po_line_feeds(state):
    return state.feeds(
        resource=LINES, mode="steady", output_format="parquet", blocked=None
    )


def _subtract_rows(rows, other_rows, resource):
    excluded_values = {values(row, resource) for row in other_rows}
    return [
        row
        for row in distinct(rows, resource)
        if values(row, resource) not in excluded_values
    ]


def refresh_change_feed(state):
    for feed in _incremental_po_line_feeds(state):
        if table := state.refresh(feed)[1]:
            old, new = (
                rows_since(rows, feed["window_start"])
                for rows in (state.stored(feed), table)
            )
            removed, added = _subtract_rows(old, new, LINES), _subtract_rows(
                new, old, LINES
            )
            removed_ids, added_ids = (
                {row["po_details_id"] for row in rows} for rows in (removed, added)
            )
            updated_ids = removed_ids & added_ids - {None}
            for row in removed:
                is_update = row["po_details_id"] in updated_ids
                yield dict(row, change_type="update_before" if is_update else "delete")
            for row in added:
                is_update = row["po_details_id"] in updated_ids
                yield dict(row, change_type="update_after" if is_update else "insert")


def lookback_misses(state):
    for feed in _incremental_po_line_feeds(state):
        if pull := state.latest_accepted(feed):
            eligible_rows = rows_since(
                rows_since(state.in_scope(pull), feed["cursor_date"]), feed["floor_utc"]
            )
            older_rows = [
                row
                for row in rows_before(eligible_rows, feed["window_start"])
                if row[DATE]
            ]
            missed_rows = _subtract_rows(older_rows, state.stored(feed), LINES)
            oldest_missed = min((row[DATE] for row in missed_rows), default=None)
            yield dict(
                feed,
                older_rows=len(older_rows),
                missed_rows=len(missed_rows),
                oldest_missed=oldest_missed,
                lookback_needed_days=oldest_missed
                and -((oldest_missed - feed["prior_watermark"]).days),
            )


def snapshot_diff(state):
    for feed in state.feeds(resource="odometer", output_format="parquet"):
        pull = state.latest_accepted(feed)
        new = group_rows(state.in_scope(pull) if pull else [], "vehicle_number")
        old = group_rows(state.stored(feed) if new else [], "vehicle_number")
        for key in {*old, *new}:
            added_count = len(_subtract_rows(new[key], old[key], "odometer"))
            removed_count = len(_subtract_rows(old[key], new[key], "odometer"))
            change_type = (
                "added" if not old[key] else "changed" if new[key] else "removed"
            )
            if added_count or removed_count:
                counts = {"rows_added": added_count, "rows_removed": removed_count}
                yield dict(
                    feed, vehicle_number=key[0], change_type=change_type, **counts
                )


def vehicles_current_upsert(state):
    candidates = with_columns(state.table("vehicles"), origin="stored")
    for pull in (pull for pull in state.pulls if pull.resource == "vehicles"):
        candidates += with_columns(
            pull.records, origin="fresh", account_id=pull.account_id
        )
    for (_, vehicle_number), rows in group_rows(
        candidates, "account_id", "vehicle_number"
    ).items():
        if vehicle_number is not None:
            yield sorted(
                rows, key=lambda r: nulls_first_key(r[DATE], r["last_change_record_id"])
            )[-1]


def refresh_backlog_replay(state):
    for feed in filter(state.stored, _incremental_po_line_feeds(state)):
        table = state.stored(feed)
        watermark = feed["prior_watermark"]
        for pull in state.pulls_of(feed):
            start = _next_window_start(feed, watermark)
            incoming = with_columns(
                rows_since(state.in_scope(pull), start), account_id=pull.account_id
            )
            candidate = rows_before(table, start) + incoming
            outcome = "empty" if pull.accepted else "rejected"
            if pull.accepted and max_change_date(candidate):
                outcome = "applied"
                table = candidate
                watermark = max_change_date(candidate)
            table_state = {
                "record_count": len(table),
                "watermark": watermark,
                "table": table,
            }
            yield dict(vars(pull), window_start=start, outcome=outcome, **table_state)


def stream_refresh(state):
    for feed in filter(state.stored, _incremental_po_line_feeds(state)):
        current_rows = stored = with_columns(state.stored(feed), origin="stored")
        for pull in state.pulls_of(feed):
            incoming = with_columns(
                state.in_scope(pull), origin="fresh", account_id=pull.account_id
            )
            table = rows_before(stored, feed["window_start"]) + rows_since(
                incoming, feed["window_start"]
            )
            current_rows = (
                table if pull.accepted and max_change_date(table) else current_rows
            )
        yield from current_rows


def stream_snapshot_refresh(state):
    for feed in state.feeds(resource="engine_hours", output_format="parquet"):
        current_rows = with_columns(state.stored(feed), pull_id=None)
        for pull in state.pulls_of(feed):
            current_rows = (
                with_columns(state.in_scope(pull), **vars(pull)) or current_rows
            )
        yield from current_rows


def stream_contacts_dedup(state):
    for (account_id,), pages in group_rows(
        _valid_pages(state, "contacts"), "account_id"
    ).items():
        records = [record for page in pages for record in page["records"]]
        yield from with_columns(distinct(records, "contacts"), account_id=account_id)


def stream_latest_odometer(state):
    readings = defaultdict(list)
    for page in sorted(
        _valid_pages(state, "odometer"), key=lambda page: page["response_id"]
    ):
        for row in with_columns(page["records"], account_id=page["account_id"]):
            if None not in (
                row["vehicle_number"],
                row["odometer"],
                row["odometer_date"],
            ):
                readings[row["account_id"], row["vehicle_number"]].append(row)
    for rows in readings.values():
        rows.sort(
            key=lambda row: nulls_first_key(
                row["odometer_date"], row["odometer_history_id"]
            )
        )
        yield rows[-1]
