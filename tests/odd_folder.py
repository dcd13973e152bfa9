"""Builds a small, randomized data folder dominated by edge cases.

All data is synthetic, including the deliberately malformed response bodies and CSV lines.
"""

import json
import random
from datetime import timedelta, timezone

from tests.folders import SCOPE_CODE, DataFolderBuilder, day, page_body
from tidemark.resources import ALL_RESOURCES, PO_LINES, VEHICLES

TEXTS = [
    "05",
    "NULL",
    "NA",
    'a "b", c',
    "x\ny",
    "x\r\ny",
    "x\ry",
    "back\\",
    '\\"',
    "é😀",
    "#1",
    '"',
]
EMAILS = [f"{name}@example.com" for name in ("a", "A", "b", "c", "d", "e", "f")]
COSTS = [
    0.0,
    1.005,
    -2.675,
    0.125,
    10.0,
    12.0,
    11.5,
    99.99,
    1e-7,
    1e12,
    999999999999.999,
]
VALUES_BY_TYPE = {
    "string": TEXTS,
    "bigint": [-1, 0, 1, 2, 3],
    "double": COSTS,
    "boolean": [True, False],
}
VALUES_BY_FIELD = {
    "lessee_code": [SCOPE_CODE] * 8 + ["WXYZ", "abcd", "0042"],
    "vehicle_number": ["00000000", "01", "1", "2", "3", "é", "😀", "Ａ"],
    "employee_id": ["1", "10", "2", "3", "4", "5", "6"],
    "email": EMAILS,
    "supervisor_email": EMAILS,
    "ata_code": ["01001", "01002", "0", "13"],
    "type_": ["L", "P"],
    "vendor_id": list("abcdefgH"),
    "invoice_number": ["a-1", "A 1", "01", "--", "é"],
    "vin": [
        "0" * 17,
        "SHORT",
        *(f"{prefix}{n:016d}" for prefix in "vV" for n in range(150)),
    ],
    "license_plate": [f"{prefix}{number}" for prefix in "pP" for number in range(100)],
    "tag_state_province": ["NJ", "nj", "PA"],
    "status_code": [0, 1, 1, 2, 3],
    "po_details_id": list(range(25)),
    "odometer": [0, 100, 1600, 1601, 50_000, 2**62],
}
MALFORMED_BODIES = [
    None,
    "",
    "[]",
    "null",
    "<html>Sign in</html>",
    page_body([{}])[:-9],
    page_body([]) + " trailing",
    page_body([]) + "]",
    page_body([]) + "," + page_body([]),
    page_body([None]),
    page_body([[]]),
    page_body([], statusCode="200"),
    page_body([], totalCount=-1),
    page_body([], totalCount=1.0),
    page_body([], message=5),
    page_body([], pageInfo={}),
    page_body([], pageInfo=[]),
    page_body([], total_pages=-1),
    page_body([], unknown=float("nan")),
    '{"statusCode": 200, "totalCount": 0, "items": null}',
    '{"statusCode": 200, "totalCount": 0, "items": {}}',
    '{"statuscode": 200, "totalCount": 0}',
]
VALID_EDGE_CASE_BODIES = [
    '\n{"statusCode": 1, "statusCode": 200,\r\n "totalCount": 0, "message": "\\u00a0none "}\n',
    page_body([{}], pageInfo=None, message=" "),
    page_body([{}], total_pages=0),
    page_body([], total_pages=9),
]
BAD_VALUES = {
    "string": [5, True, [], {"a": 1}],
    "bigint": [1.0, 1e22, True, "1.0", "1_000", "١", 2**63, str(2**63), "1 2"],
    "double": [True, "NaN", "1.5d", "$1", "Infinity", "0x10", [1]],
    "boolean": ["y", "true", 1, "Yes"],
    "timestamp": [
        "",
        "2025-02-30",
        "2025",
        20250101,
        "2025-01-01T24:00:00",
        "2025-1-1",
        "now",
    ],
}
INVALID_SETTINGS = [
    {"lessee_codes": None},
    {"lessee_codes": [], "organization_id": "\u2003"},
    {"lessee_codes": [SCOPE_CODE, None]},
    {"lessee_codes": [""], "page_size": 1001},
    {"organization_id": "TOOLONG", "lookback_days": 0},
    {"output_format": "CSV", "compression": "zip"},
    {"output_format": "csv", "compression": "gzip"},
]
INVALID_ENTRIES = [
    [],
    [(None, {}), (None, {})],
    [("trips", {"status_codes": [9]}), ("trips", {})],
    [("odometer", {"incremental": True, "cursor_date": day(1)})],
    [("contacts", {"status_codes": []}), ("vehicles", {"status_codes": [1, None]})],
]
INVALID_RUNS = [
    {"engine_version": None},
    {"run_completed_utc": None},
    {"run_completed_utc": day(149)},
    {"run_mode": "Incremental", "compression": "none"},
    {"record_count": -1},
    {"record_count": 0},
    {"filters_hash": "a" * 64 + "\n"},
    {"most_recent_record_utc": None},
]


class EdgeCaseFolderBuilder(DataFolderBuilder):
    def __init__(self, path, seed):
        super().__init__(path)
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.account(1)
        for resource in ALL_RESOURCES:
            self._feed(
                1, resource, "parquet", size=60, pulls=25 if resource is PO_LINES else 3
            )
        for account_id in range(2, 60):
            self._valid_account(account_id)
        self._invalid_accounts(first_id=100)
        self.response(1, "trips", 1, 1, page_body([{}]))
        self.csv_row(1, "trips", "a", "b")
        self.rows["api_pages"] += self.random.sample(self.rows["api_pages"], 50)
        for rows in self.rows.values():
            self.random.shuffle(rows)

    def chance(self, probability):
        return self.random.random() < probability

    def _valid_account(self, account_id):
        output_format = self.pick([None, "parquet", "parquet", "csv"])
        codecs = [None, "none"] + ["gzip", "zstd", "lz4", "snappy"] * (
            output_format != "csv"
        )
        self.account(
            account_id,
            lessee_codes=self.pick([[" abcd\x1f", SCOPE_CODE], ["wxyz", SCOPE_CODE]]),
            organization_id=self.pick([None, " ", "0042"]),
            output_format=output_format,
            compression=self.pick(codecs),
            lookback_days=self.pick([None, 1, 30]),
            earliest_date=self.pick([None, None, day(20).date(), day(45).date()]),
        )
        for resource in self.random.sample(ALL_RESOURCES, self.pick([2, 4, 5])):
            size = self.pick([0, 2, 8, 12, 20])
            pulls = self.pick([0, 1, 1, 2, 2, 3])
            self._feed(account_id, resource, output_format or "parquet", size, pulls)

    def _invalid_accounts(self, first_id):
        cases = [(settings, [("vehicles", {})]) for settings in INVALID_SETTINGS]
        cases += [({}, entries) for entries in INVALID_ENTRIES]
        for account_id, (settings, entries) in enumerate(cases, first_id + 1):
            self.account(account_id, **settings)
            for name, options in entries:
                self.entry(account_id, name, **options)
        self._feed(first_id, PO_LINES, "parquet", size=5, pulls=1)

    def _feed(self, account_id, resource, output_format, size, pulls):
        is_baseline = account_id == 1
        options = {
            "incremental": not resource.is_snapshot
            and (is_baseline or self.chance(0.75))
        }
        if not is_baseline and not resource.is_snapshot and self.chance(0.2):
            options["cursor_date"] = self._instant()
        if not is_baseline and resource is VEHICLES and self.chance(0.4):
            options["status_codes"] = self.pick([[], [1], [3, 1, 1]])
        self.entry(account_id, resource.name, **options)
        for _ in range(1 if is_baseline else self.pick([0, 1, 1, 1, 3])):
            overrides = (
                self.pick(INVALID_RUNS) if not is_baseline and self.chance(0.08) else {}
            )
            started_at = day(150, microseconds=self.pick([0, 1_500_000]))
            run_metadata = {
                "output_format": output_format,
                "run_started_utc": started_at,
            }
            self.run(account_id, resource, self._instant(), **run_metadata, **overrides)

        records = [self._record(resource) for _ in range(size + 4)]
        stored_records = self.random.choices(records, k=size)
        if output_format == "csv":
            self._csv_file(account_id, resource, stored_records)
        else:
            self.store(account_id, resource, map(self._as_stored, stored_records))
        for pull_id in range(2**53, 2**53 + pulls):
            pulled_records = self.random.choices(
                records, k=self.pick([0, 1, 4, 12, 12])
            )
            self._pull(account_id, resource, pull_id, pulled_records)

    def _instant(self):
        offset = self.pick([0, 0, 400, 900, 1000, 43_200_000_000, 86_399_999_999])
        return day(
            self.pick([1, 8, 15, 22, 29, 30, 36, 37, 43, 44, 45, 75]),
            microseconds=offset,
        )

    def _record(self, resource):
        def generate_value(field):
            if self.chance(
                0.1 if field.name in VALUES_BY_FIELD or field.type != "string" else 0.7
            ):
                return None
            if field.type == "timestamp":
                return self._instant()
            return self.pick(
                VALUES_BY_FIELD.get(field.name, VALUES_BY_TYPE[field.type])
            )

        return {field.name: generate_value(field) for field in resource.fields}

    def _as_stored(self, record):
        if not self.chance(0.15):
            return record
        non_finite = self.pick([float("nan"), float("inf"), -float("inf")])
        overrides = dict.fromkeys(
            ("cost", "po_total_line_cost", "cap_cost", "sold_amount"), non_finite
        )
        return (
            record
            | overrides
            | {"email": "\ta@example.com ", "vin": " ", "division": ""}
        )

    def _csv_file(self, account_id, resource, records):
        columns = resource.columns
        self.store_csv(
            account_id, resource, records, self.pick([columns, columns[::-1]])
        )
        if not self.chance(0.45):
            return
        empty_row = "," * (len(columns) - 1)
        extra_records = [self._record(resource)]
        corruption_type = self.pick(["header", "line", "cell", "cell"])
        if corruption_type == "header":
            header = self.pick([columns[1:], [*columns, "a,b"], [*columns, columns[0]]])
            self.store_csv(account_id, resource, extra_records, header)
        elif corruption_type == "line":
            line = self.pick(
                [
                    "",
                    *(prefix + empty_row for prefix in (",", '"', 'a"b', '"a"b', "\n")),
                ]
            )
            self.csv_row(account_id, resource.name, ",".join(columns), line)
        else:
            field = self.pick(["last_change_date", *["last_change_record_id"] * 2])
            self.store_csv(account_id, resource, [extra_records[0] | {field: "#REF!"}])

    def _pull(self, account_id, resource, pull_id, records):
        pages = [records[start : start + 4] for start in range(0, len(records) or 1, 4)]
        numbered_pages = list(enumerate(pages, 1))
        if self.chance(0.2):
            numbered_pages.append(
                (self.pick([-1, 0, 1, len(pages) + 2, 2**31 - 1]), records[:1])
            )
        for page_number, page in numbered_pages:
            items = [self._item(resource, record) for record in page]
            if items and self.chance(0.04):
                field = self.pick(resource.fields)
                items[-1][resource.wire_name(field.name)] = self.pick(
                    BAD_VALUES[field.type]
                )
            body = page_body(items, page_number, len(pages))
            if self.chance(0.06):
                body = self.pick(MALFORMED_BODIES + VALID_EDGE_CASE_BODIES * 4)
            statuses = self.pick(
                [[200]] * 40 + [[429, 299], [None, 503, 200], [300], [404], []]
            )
            for attempt, status in enumerate(statuses, 1):
                metadata = {
                    "attempt": attempt,
                    "http_status": status,
                    "fetched_at": self._instant(),
                }
                self.response(
                    account_id, resource.name, pull_id, page_number, body, **metadata
                )

    def _item(self, resource, record):
        """Encode a record as an API item, choosing among forms that parse to the same values."""
        item = {"Vin": 1, "sync": {"vin": 2}} if self.chance(0.2) else {}
        for field in resource.fields:
            value = record[field.name]
            if value is None and self.chance(0.5):
                continue
            if self.chance(0.9):
                item |= {field.name: "ignored"} if self.chance(0.02) else {}
                item[resource.wire_name(field.name)] = self._spelling(field, value)
            else:
                item[field.name] = self._spelling(field, value)
        return item

    def _spelling(self, field, value):
        if value is None:
            return self.pick([None, "", " \u3000"]) if field.blank_is_null else None
        if field.type == "timestamp":
            local_time = value.astimezone(timezone(-timedelta(hours=5, minutes=30)))
            variants = [
                local_time.isoformat(),
                f"{value:%Y-%m-%d %H:%M:%S.%f}",
                f"{value:%FT%T.%f}999Z",
            ]
            return self.pick(variants)
        text_by_type = {"boolean": "Y" if value else "N", "string": value}
        text = text_by_type.get(field.type, json.dumps(value))
        return self.pick([value, text, f"\xa0\t{text}\x1c\r\n"])
