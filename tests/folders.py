"""Build small data directories for tests. All names, codes and addresses are synthetic."""

import csv
import hashlib
import io
import json
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.resources import ALL_RESOURCES, VEHICLES
from tidemark.sources import tables

SCOPE_CODE = "ABCD"
_SCHEMAS = {
    "accounts": tables.ACCOUNT_SCHEMA,
    "resource_configs": tables.RESOURCE_CONFIG_SCHEMA,
    "run_log": tables.RUN_LOG_SCHEMA,
    "api_pages": tables.RESPONSE_SCHEMA,
    "csv_rows": tables.CSV_ROW_SCHEMA,
    **{
        resource.table: resource.stored_schema.simpleString()
        for resource in ALL_RESOURCES
    },
}


def day(number, **timedelta_kwargs):
    """Return midnight UTC on the given day plus an optional offset. Day 1 is 2025-01-01."""
    return datetime(2024, 12, 31, tzinfo=UTC) + timedelta(
        days=number, **timedelta_kwargs
    )


def empty_filter_hash(resource):
    filters = {} if resource.is_snapshot else {"last_change_date": None}
    if resource is VEHICLES:
        filters |= {"sold_date_code": None, "status_codes": None}
    return hashlib.sha256(
        json.dumps(filters, separators=(",", ":")).encode()
    ).hexdigest()


def page_body(items, number=1, total_pages=1, **overrides):
    page_info = {
        "pageNumber": max(number, 1),
        "pageSize": 200,
        "totalPages": total_pages,
    }
    body = {
        "statusCode": 200,
        "totalCount": len(items),
        "pageInfo": page_info,
        "items": items,
    }
    return json.dumps(body | overrides, default=datetime.isoformat)


def csv_line(values):
    buffer = io.StringIO()
    csv.writer(buffer).writerow(values)
    return buffer.getvalue().removesuffix("\r\n")


class DataFolderBuilder:
    """Buffer test rows. Each `write` flushes them to one new Parquet file per table."""

    def __init__(self, path):
        self.path = str(path)
        self.rows = {name: [] for name in _SCHEMAS}
        self.ids = count(1)

    def account(self, account_id, **settings):
        row = {"account_id": account_id, "lessee_codes": [SCOPE_CODE]}
        self.rows["accounts"].append(row | settings)

    def entry(self, account_id, resource_name, **options):
        row = {
            "config_id": next(self.ids),
            "account_id": account_id,
            "resource": resource_name,
        }
        self.rows["resource_configs"].append(row | options)

    def run(self, account_id, resource, watermark, **overrides):
        record = {
            "run_id": next(self.ids),
            "account_id": account_id,
            "resource": resource.name,
            "engine_version": "0.0.1",
            "run_mode": "incremental",
            "run_started_utc": day(150),
            "run_completed_utc": day(150, minutes=1),
            "most_recent_record_utc": watermark,
            "record_count": 1,
            "output_format": "parquet",
            "filters_hash": empty_filter_hash(resource),
        }
        self.rows["run_log"].append(record | overrides)

    def steady_feed(self, account_id, resource, records):
        """Add an incremental resource config, its stored records and a matching run log entry."""
        self.entry(account_id, resource.name, incremental=True)
        self.store(account_id, resource, records)
        watermark = max(
            filter(None, (record["last_change_date"] for record in records))
        )
        self.run(account_id, resource, watermark, record_count=len(records))

    def store(self, account_id, resource, records):
        for record in records:
            ids = {"row_id": next(self.ids), "account_id": account_id}
            self.rows[resource.table].append({"lessee_code": SCOPE_CODE} | record | ids)

    def store_csv(self, account_id, resource, records, header=None):
        header = header or resource.columns
        for record in records:
            values = map(record.get, header)
            self.csv_row(account_id, resource.name, csv_line(header), csv_line(values))

    def csv_row(self, account_id, resource_name, header_line, record_line):
        row = {
            "row_id": next(self.ids),
            "account_id": account_id,
            "resource": resource_name,
        }
        self.rows["csv_rows"].append(
            row | {"header_line": header_line, "record_line": record_line}
        )

    def response(
        self, account_id, resource_name, pull_id, page_number, body, **overrides
    ):
        row = {
            "response_id": next(self.ids),
            "account_id": account_id,
            "resource": resource_name,
            "pull_id": pull_id,
            "page_number": page_number,
            "attempt": 1,
            "http_status": 200,
            "fetched_at": day(160),
            "body": body,
        }
        self.rows["api_pages"].append(row | overrides)

    def page(
        self,
        account_id,
        resource,
        pull_id,
        records,
        number=1,
        total_pages=1,
        **overrides,
    ):
        scoped = ({"lessee_code": SCOPE_CODE} | record for record in records)
        items = [
            {resource.wire_name(name): record[name] for name in record}
            for record in scoped
        ]
        body = page_body(items, number, total_pages)
        self.response(account_id, resource.name, pull_id, number, body, **overrides)

    def write(self):
        for name, rows in self.rows.items():
            table_dir = Path(self.path, f"{name}.parquet")
            if rows or not table_dir.exists():
                table_dir.mkdir(parents=True, exist_ok=True)
                schema = to_arrow_schema(StructType.fromDDL(_SCHEMAS[name]))
                file_path = table_dir / f"{next(self.ids)}.parquet"
                pq.write_table(pa.Table.from_pylist(rows, schema), file_path)
            rows.clear()
        return self.path
