"""Reference parsing and type casting for JSON items and CSV records, plus pagination of API pulls."""

import csv
import io
import json
import re
from collections import defaultdict
from dataclasses import dataclass, field
from datetime import UTC, datetime
from itertools import count

from tidemark.resources import RESOURCES_BY_NAME

INVALID = object()


def group_rows(rows, *key_columns):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[name] for name in key_columns)].append(row)
    return groups


def parse_text_value(text, type_name):
    try:
        if not text.isascii():
            return INVALID
        if type_name == "bigint" and re.fullmatch(r"[-+]?[0-9]+", text):
            return int(text) if -(2**63) <= int(text) < 2**63 else INVALID
        if type_name == "double" and re.fullmatch(r"[-+.eE0-9]+", text):
            return float(text)
        if type_name == "timestamp" and re.fullmatch(
            r"\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[-+]\d{2}:\d{2})?)?",
            text,
        ):
            timestamp = datetime.fromisoformat(text)
            return (
                timestamp.astimezone(UTC)
                if timestamp.tzinfo
                else timestamp.replace(tzinfo=UTC)
            )
    except ValueError:
        pass
    return INVALID


def parse_json_value(value, field_spec):
    if value is None:
        return None
    if isinstance(value, str):
        text = value.strip()
        if field_spec.type == "string" or (field_spec.quoted and not text):
            return text or None
        if field_spec.type == "boolean":
            return {"Y": True, "N": False}.get(text, INVALID)
        return parse_text_value(text, field_spec.type)
    if isinstance(value, bool):
        return value if field_spec.type == "boolean" else INVALID
    if field_spec.type == "bigint" and isinstance(value, int):
        return parse_text_value(str(value), "bigint")
    return (
        float(value)
        if field_spec.type == "double" and isinstance(value, int | float)
        else INVALID
    )


def raw_value(item, resource, name):
    return item.get(resource.wire_name(name), item.get(name))


def parse_envelope(body):
    """Parse a JSON response body, returning None if it is malformed."""

    def reject_constant(constant):
        raise ValueError(constant)

    def is_valid_int(value, min_value=-(2**63)):
        return type(value) is int and value >= min_value

    try:
        envelope = json.loads(body, parse_constant=reject_constant)
        page_info = envelope.get("pageInfo")
        items = envelope.get("items", [])
        checks = [
            is_valid_int(envelope["statusCode"]),
            is_valid_int(envelope["totalCount"], 0),
            isinstance(envelope.get("message"), str | None),
            isinstance(items, list) and all(isinstance(item, dict) for item in items),
        ]
        if page_info is not None:
            checks += [
                is_valid_int(page_info["pageNumber"], 1),
                is_valid_int(page_info["pageSize"], 1),
            ]
            checks += [is_valid_int(page_info["totalPages"], 0)]
            checks += [
                page_info.get("lastChangeRecordId") is None
                or is_valid_int(page_info["lastChangeRecordId"])
            ]
    except (ValueError, TypeError, KeyError, AttributeError):
        return None
    return envelope if all(checks) else None


def decode_response(response):
    """Return the response with `verdict`, `envelope`, raw `items` and typed `records` added."""
    resource = RESOURCES_BY_NAME[response["resource"]]
    page = dict(response, envelope=None, items=[], records=[])
    if not 200 <= (response["http_status"] or 0) <= 299:
        return dict(page, verdict="http_error")
    envelope = parse_envelope(response["body"])
    if envelope is None:
        return dict(page, verdict="malformed")
    items = envelope.get("items", [])
    records = [
        {
            f.name: parse_json_value(raw_value(item, resource, f.name), f)
            for f in resource.fields
        }
        for item in items
    ]
    verdict = (
        "bad_value" if any(INVALID in record.values() for record in records) else "good"
    )
    return dict(page, verdict=verdict, envelope=envelope, items=items, records=records)


@dataclass
class Pull:
    account_id: int
    resource: str
    pull_id: int
    responses: list
    accepted: bool = False
    end_page: int = 0
    end_reason: str | None = None
    pages: list = field(default_factory=list)

    def __post_init__(self):
        responses_by_page = group_rows(self.responses, "page_number")
        for self.end_page in count(1):
            self.end_reason = self._visit(responses_by_page[self.end_page,])
            if self.end_reason:
                break
        self.accepted = self.end_reason in ("empty_page", "no_page_info", "last_page")

    @property
    def records(self):
        return [
            record for page in self.pages for record in page["records"] if self.accepted
        ]

    def _visit(self, attempts):
        http_successes = [page for page in attempts if page["verdict"] != "http_error"]
        if not http_successes:
            return "http_error" if attempts else "missing_page"
        page = min(http_successes, key=lambda page: page["response_id"])
        self.pages.append(page)
        if page["verdict"] != "good":
            return page["verdict"]
        if not page["items"]:
            return "empty_page"
        page_info = page["envelope"].get("pageInfo")
        if page_info is None:
            return "no_page_info"
        return "last_page" if self.end_page >= page_info["totalPages"] else None


def parse_csv_line(line):
    """Split a line into cells, returning None unless it is exactly one valid CSV record."""
    unquoted_text = re.sub(r'(?:^|(?<=,))"(?:[^"]|"")*"(?=,|\Z)', "", line)
    if re.search(r'["\r\n]', unquoted_text):
        return None
    return next(csv.reader(io.StringIO(line, newline="")), [""])


def parse_csv_value(text, field_spec):
    if field_spec.type == "string" or not text:
        return text or None
    if field_spec.type == "boolean":
        return {"True": True, "False": False}.get(text, INVALID)
    return parse_text_value(text, field_spec.type)


def validate_csv_row(row):
    """Return the row with its `header`, structural error (`damage`), typed `record` and invalid fields (`bad`)."""
    resource = RESOURCES_BY_NAME[row["resource"]]
    header = parse_csv_line(row["header_line"]) or row["header_line"].split(",")
    cells = parse_csv_line(row["record_line"])
    result = dict(row, header=header, damage=None, record=None, bad=[])
    if sorted(header) != sorted(resource.columns):
        return dict(result, damage="wrong_columns")
    if cells is None or len(cells) != len(header):
        return dict(result, damage="ragged")
    record = {
        f.name: parse_csv_value(cells[header.index(f.name)], f) for f in resource.fields
    }
    return dict(
        result, record=record, bad=[name for name in record if record[name] is INVALID]
    )
