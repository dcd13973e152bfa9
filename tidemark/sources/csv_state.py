"""Parse stored CSV records against the declared schema and detect corruption from manual edits.

Types are never inferred, so codes keep their leading zeros. Spark's CSV parser silently repairs
stray quotes, so records are validated and split using the RFC 4180 grammar instead.
"""

from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.barrier import projection_barrier
from tidemark.functions.records import (
    case_by_resource,
    field_names,
    pack_csv_record,
    unpack_exprs,
)
from tidemark.functions.rules import first_matching_rule
from tidemark.functions.text import is_full_match
from tidemark.schema import Resource
from tidemark.sources.tables import filter_by_resources

# Prevents an unclosed quote from pulling the rest of a large file into one value.
MAX_RECORD_CHARS = 1 << 26

_PART_FILE_PATTERN = r"/part-(\d+)-[^/]*c(\d+)\.csv\z"
# Matches a quoted cell (with embedded quotes doubled) or an unquoted one, without backtracking.
_CELL_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+)'


def split_record(line: Column) -> Column:
    """Split a CSV record into unquoted cells, or return null if it is not one valid record."""

    def unquote(cell: Column) -> Column:
        unescaped = F.replace(
            F.substr(cell, F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(cell.startswith('"'), unescaped).otherwise(cell)

    terminated = F.concat(line, F.lit(","))
    cells = F.transform(
        F.regexp_extract_all(terminated, F.lit(f"({_CELL_PATTERN}),"), 1), unquote
    )
    return F.when(is_full_match(terminated, f"(?:{_CELL_PATTERN},)++"), cells)


def parse_header(header_line: Column) -> Column:
    """Parse a header into column names, falling back to a comma split if quoting is malformed."""
    return F.coalesce(split_record(header_line), F.split(header_line, ","))


def validate_csv_rows(csv_rows: DataFrame, *resources: Resource) -> DataFrame:
    """Validate the resources' rows, replacing `record_line` with `damage` and a packed `record`.

    `damage` is `wrong_columns` unless the header has exactly the declared fields, in any order, and
    `ragged` unless the line is one valid record with that many cells. Invalid rows have a null
    record. `header` holds the column names, or null if the header matches the declared one exactly.
    """
    expected = field_names(resources)
    header = F.col("header")
    cells = F.col("cells")
    expected_line = case_by_resource(
        resources, lambda resource: f"'{','.join(resource.columns)}'"
    )
    header_line = F.col("header_line")
    parsed_columns = {
        "header": F.when(header_line != expected_line, parse_header(header_line)),
        "cells": split_record(F.col("record_line")),
    }
    error = first_matching_rule(
        {
            "wrong_columns": F.sort_array(header) != F.sort_array(expected),
            "ragged": ~F.array_size(cells).eqNullSafe(F.array_size(expected)),
        }
    )
    reordered = F.transform(
        expected, lambda name: cells[F.array_position(header, name) - 1]
    )
    raw_values = F.when(
        error.isNull(), F.when(header.isNull(), cells).otherwise(reordered)
    )
    id_columns = ("row_id", "account_id", "resource")
    # Rebalance first, because parsing a line costs far more than shuffling it.
    return (
        filter_by_resources(csv_rows, resources)
        .hint("rebalance")
        .select(*id_columns, projection_barrier(parsed_columns))
        .select(
            *id_columns,
            "header",
            projection_barrier({"damage": error, "texts": raw_values}),
        )
        .select(*id_columns, "header", "damage", _record(resources))
    )


def parse_csv_rows(csv_rows: DataFrame, resource: Resource) -> DataFrame:
    """Parse a resource's rows into the stored schema, with any error message in `fault`.

    Unparseable values become null, so callers must check `fault` before using a row.
    """
    error = "coalesce(damage, 'bad value in ' || get(record.bad_fields, 0)) AS fault"
    validated = validate_csv_rows(csv_rows, resource)
    return validated.selectExpr(
        "row_id", "account_id", *unpack_exprs("record", resource), error
    )


def with_file_position(lines: DataFrame) -> DataFrame:
    """Add the source path (`file`) and position (`place`) to LF-delimited text source rows."""
    position = F.struct("_metadata.file_block_start", F.monotonically_increasing_id())
    return lines.select(
        "*", F.col("_metadata.file_path").alias("file"), position.alias("place")
    )


def assemble_csv_records(lines: DataFrame) -> DataFrame:
    """Build `csv_rows` from `with_file_position` output that has `account_id` and `resource`.

    Each file is processed independently with its own header, so corruption is isolated to that
    file. A record spans lines while a quote is open, but is ragged if the quote stays open for
    `MAX_RECORD_CHARS`.
    """
    window = (
        Window.partitionBy("file")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    char_count = F.length("value")
    quote_count = char_count - F.length(F.replace("value", F.lit('"')))
    scanned = lines.withColumns(
        {
            "starts": (F.sum(quote_count).over(window) - quote_count) % 2 == 0,
            "offset": F.sum(char_count).over(window) - char_count,
        }
    )
    record_offset = F.max(F.when(F.col("starts"), F.col("offset"))).over(window)
    numbered = scanned.withColumns(
        {
            "number": F.count_if("starts").over(window),
            "offset": F.col("offset") - record_offset,
        }
    )
    text = F.array_join(
        F.sort_array(F.collect_list(F.struct("place", "value")))["value"], "\n"
    )
    records = (
        numbered.filter(F.col("offset") <= MAX_RECORD_CHARS)
        .groupBy("file", "account_id", "resource", "number")
        .agg(text.alias("text"))
        .withColumn("header", F.first("text").over(window.orderBy("number")))
    )

    def strip_line_ending(column_name: str) -> Column:
        stripped = F.regexp_replace(column_name, r"\r\z", "")
        return F.when(F.col("header").endswith("\r"), stripped).otherwise(
            F.col(column_name)
        )

    return records.filter(F.col("number") > 1).select(
        (_first_row_id(F.col("file")) + F.col("number")).alias("row_id"),
        "account_id",
        "resource",
        strip_line_ending("header").alias("header_line"),
        strip_line_ending("text").alias("record_line"),
    )


def _first_row_id(path: Column) -> Column:
    """Return a base row id that orders Spark part files by their task and file numbers."""
    task_id, file_index = (
        F.coalesce(
            F.regexp_extract(path, _PART_FILE_PATTERN, group).try_cast("bigint"),
            F.lit(0),
        )
        for group in (1, 2)
    )
    return F.shiftleft(task_id, 40) + F.shiftleft(file_index, 24)


@cache
def _record(resources: tuple[Resource, ...]) -> Column:
    record = F.when(F.isnull("damage"), pack_csv_record("texts", resources))
    return projection_barrier({"record": record})
