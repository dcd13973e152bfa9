"""In-memory model of a data directory, with reference logic for refreshing a single feed."""

from functools import cache, cached_property

import duckdb

from tests.model.parsing import Pull, validate_csv_row, decode_response, group_rows
from tidemark.resources import ALL_RESOURCES, RESOURCES_BY_NAME
from tidemark.statements import load_statement

DATE = "last_change_date"
TABLE_NAMES = ["accounts", "resource_configs", "run_log", "api_pages", "csv_rows"] + [
    resource.table for resource in ALL_RESOURCES
]


def values(record, resource_name):
    """Return a record's field values as a comparison key in which NaNs compare equal."""
    field_values = (record[name] for name in RESOURCES_BY_NAME[resource_name].columns)
    return tuple(value if value == value else "NaN" for value in field_values)


def distinct(records, resource_name):
    first_by_key = {}
    for record in records:
        first_by_key.setdefault(values(record, resource_name), record)
    return list(first_by_key.values())


def max_change_date(rows):
    return max((row[DATE] for row in rows if row[DATE]), default=None)


def rows_before(rows, start):
    return [row for row in rows if row[DATE] is None or row[DATE] < start]


def rows_since(rows, start):
    return [row for row in rows if start is None or (row[DATE] and row[DATE] >= start)]


def max_timestamp(*timestamps):
    """Return the latest non-null timestamp, truncated to milliseconds."""
    latest = max(filter(None, timestamps), default=None)
    return latest and latest.replace(microsecond=latest.microsecond // 1000 * 1000)


def with_columns(rows, **columns):
    return [dict(row, **columns) for row in rows]


class ReferenceState:
    def __init__(self, data_dir):
        self.folder = str(data_dir)
        self.database = duckdb.connect()
        self.database.execute("SET TimeZone = 'UTC'")
        for name in TABLE_NAMES:
            self.database.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)

    def query(self, sql):
        return self.database.sql(sql).to_arrow_table().to_pylist()

    @cache
    def table(self, resource_name):
        return self.query(
            f"SELECT * FROM {RESOURCES_BY_NAME[resource_name].table} ORDER BY row_id"
        )

    @cached_property
    def responses(self):
        raw_responses = self.query(
            "SELECT DISTINCT * FROM api_pages ORDER BY pull_id, response_id"
        )
        return [
            decode_response(row)
            for row in raw_responses
            if row["resource"] in RESOURCES_BY_NAME
        ]

    @cached_property
    def pulls(self):
        groups = group_rows(self.responses, "account_id", "resource", "pull_id")
        return [Pull(*key, responses) for key, responses in groups.items()]

    @cached_property
    def files(self):
        rows = self.query("SELECT * FROM csv_rows ORDER BY row_id")
        validated_rows = [
            validate_csv_row(row)
            for row in rows
            if row["resource"] in RESOURCES_BY_NAME
        ]
        return dict(group_rows(validated_rows, "account_id", "resource"))

    @cached_property
    def scopes(self):
        codes = group_rows(self.query(load_statement("scope_codes")), "account_id")
        return {
            account_id: {row["code"] for row in rows}
            for (account_id,), rows in codes.items()
        }

    def feeds(self, **filters):
        planned_feeds = self.query(load_statement("planned_feeds"))
        return [feed for feed in planned_feeds if filters.items() <= feed.items()]

    def pulls_of(self, feed):
        key = feed["account_id"], feed["resource"]
        return [pull for pull in self.pulls if (pull.account_id, pull.resource) == key]

    def latest_accepted(self, feed):
        pulls = self.pulls_of(feed)
        return pulls[-1] if pulls and pulls[-1].accepted else None

    def stored(self, feed):
        return self._by_account(feed["resource"])[feed["account_id"],]

    def in_scope(self, pull):
        """Return the pull's deduplicated records, filtered to its account's scope."""
        scope = self.scopes[pull.account_id]
        records = distinct(pull.records, pull.resource)
        return [
            row
            for row in records
            if "lessee_code" not in row or row["lessee_code"] in scope
        ]

    def refresh(self, feed, stored=None):
        """Return the feed's refresh outcome and new table. The table is None unless published."""
        if feed["blocked"]:
            return "blocked", None
        pull = self.latest_accepted(feed)
        if pull is None:
            return "pull_failed", None
        retained = self.kept(feed, stored) if feed["mode"] == "steady" else []
        if retained is None:
            return "bad_state", None
        start = (
            feed["window_start"]
            if feed["incremental"]
            else max_timestamp(feed["cursor_date"])
        )
        incoming = rows_since(self.in_scope(pull), start)
        if feed["status_codes"]:
            incoming = [
                row for row in incoming if row["status_code"] in feed["status_codes"]
            ]
        table = with_columns(retained, origin="stored") + with_columns(
            incoming, origin="fresh"
        )
        if not (
            table
            if RESOURCES_BY_NAME[feed["resource"]].is_snapshot
            else max_change_date(table)
        ):
            return "empty", None
        return "published", with_columns(table, account_id=feed["account_id"])

    def kept(self, feed, stored=None):
        """Return the rows a steady-mode refresh retains, or None if the feed's state is missing or corrupt."""
        if feed["output_format"] == "parquet":
            stored = stored or self.stored(feed)
            return rows_before(stored, feed["window_start"]) if stored else None
        rows = self.files.get((feed["account_id"], feed["resource"]))
        if not rows or any(row["damage"] or DATE in row["bad"] for row in rows):
            return None
        retained = rows_before(
            [dict(row["record"], bad=row["bad"]) for row in rows], feed["window_start"]
        )
        return None if any(row["bad"] for row in retained) else retained

    @cache
    def _by_account(self, resource_name):
        return group_rows(self.table(resource_name), "account_id")
