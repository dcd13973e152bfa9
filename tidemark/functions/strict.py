"""Strict parsing of individual values from JSON pages and CSV files.

Spark's built-in casts are lenient (`'1.5d'` is a double, `'2025'` a timestamp), and on invalid
input they either fail the job or silently return null. Here a value is *invalid* if it is present
but parses to null. An invalid value rejects only its pull or file; other accounts are unaffected.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.text import WHITE_SPACE, blank_to_null, strip
from tidemark.schema import Field

# Accepted string formats for numbers and timestamps. A timestamp without a zone is in UTC.
TEXT_PATTERNS = {
    "bigint": r"[+-]?\d++",
    "double": r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?",
    "timestamp": r"(?!0000)\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d++)?(?:Z|[+-]\d\d:\d\d)?)?",
}

# The usual JSON input type for each typing rule. Rules not listed here have several input types.
PLAIN_TYPES = {"strings": "string", "timestamps": "string", "bigints": "bigint"}


class ValueParser(NamedTuple):
    """Format-specific functions to parse a field's raw value and check whether it is present."""

    value: Callable[[Column, Field], Column]
    is_given: Callable[[Column, Field], Column]


def parse_text(text: Column, type_name: str, padding: str = "") -> Column:
    """Parse `text` as a number or timestamp, returning null if its format or value is invalid."""
    padding_pattern = f"[{padding}]*+" if padding else ""
    pattern = rf"\A{padding_pattern}({TEXT_PATTERNS[type_name]}){padding_pattern}\z"
    matched = F.regexp_extract(text, pattern, 1)
    value = matched.try_cast(type_name)
    return (
        F.coalesce(value, _parse_large_offset_timestamp(matched))
        if type_name == "timestamp"
        else value
    )


def _parse_large_offset_timestamp(text: Column) -> Column:
    """Parse a timestamp with a UTC offset of 18 to 24 hours, which Spark's cast rejects."""
    offset_pattern = r"[+-](?:1[89]|2[0-3]):[0-5]\d\z"
    local_time = F.regexp_replace(text, offset_pattern, "").try_cast("timestamp")
    offset = F.regexp_extract(text, offset_pattern, 0).try_cast(
        "interval hour to minute"
    )
    return F.when(text.rlike(offset_pattern), local_time - offset)


def _parse_json_value(raw: Column, field: Field) -> Column:
    raw_type = F.schema_of_variant(raw)
    text = raw.cast("string")
    match field.type:
        case "string":
            return F.when(raw_type == "STRING", blank_to_null(text))
        case "boolean":
            return F.when(raw_type == "BOOLEAN", text == "true").otherwise(
                _parse_boolean(strip(text), "Y", "N")
            )
        case "bigint":
            # The JSON number 12.0 casts to "12", so check the variant type to reject it.
            from_string = F.when(
                raw_type == "STRING", parse_text(text, "bigint", WHITE_SPACE)
            )
            return F.when(raw_type == "BIGINT", raw.cast("bigint")).otherwise(
                from_string
            )
        case "double":
            is_number = raw_type.isin("BIGINT", "DOUBLE") | raw_type.startswith(
                "DECIMAL"
            )
            from_string = F.when(
                raw_type == "STRING", parse_text(text, "double", WHITE_SPACE)
            )
            return F.when(is_number, raw.cast("double")).otherwise(from_string)
        case _:
            return parse_text(text, field.type, WHITE_SPACE)


def _parse_json_for_validation(raw: Column, field: Field) -> Column:
    if field.type == "string":
        return F.when(F.schema_of_variant(raw) == "STRING", "")
    return _parse_json_value(raw, field)


def _json_is_present(raw: Column, field: Field) -> Column:
    is_not_null = raw.isNotNull() & ~F.is_variant_null(raw)
    return (
        is_not_null & (strip(raw.cast("string")) != "")
        if field.blank_is_null
        else is_not_null
    )


def pad_json_strings(json_col: str) -> str:
    """Return SQL that prefixes JSON string values with a space to tell them from other types.

    A quote after a colon is never escaped. It either opens a value, which is stripped during
    parsing, or closes a string, in which case the added whitespace is insignificant.
    """
    return rf"""regexp_replace({json_col}, r':\s*+"', '$0 ')"""


def _parse_plain_value(raw: Column, field: Field) -> Column:
    match field.rule:
        case "strings":
            # Fast path: most strings start with a visible ASCII character, so cannot be blank.
            trimmed = F.when(
                raw.between(" !", " ~"), F.rtrim(F.ltrim(raw), F.lit(WHITE_SPACE))
            )
            return trimmed.when(raw.startswith(" "), blank_to_null(raw))
        case "timestamps":
            return F.when(raw.isNotNull(), parse_text(raw, field.type, WHITE_SPACE))
        case "bigints":
            return raw
        case _:
            return _parse_json_value(raw, field)


def _plain_is_present(raw: Column, field: Field) -> Column:
    if field.rule not in PLAIN_TYPES:
        return _json_is_present(raw, field)
    return ~raw.startswith(" ") if field.type == "string" else raw.isNotNull()


def _parse_csv_value(text: Column, field: Field) -> Column:
    match field.type:
        case "string":
            return F.when(text != "", text)
        case "boolean":
            return _parse_boolean(text, "True", "False")
        case _:
            return parse_text(text, field.type)


def _parse_boolean(text: Column, true_value: str, false_value: str) -> Column:
    return F.when(text == true_value, True).when(text == false_value, False)


# Raw values are variants, or null for an absent key. Strings are stripped before parsing.
JSON_PARSER = ValueParser(_parse_json_value, _json_is_present)
# Detects the same invalid values, but leaves strings empty to avoid the cost of extracting them.
JSON_VALIDATION_PARSER = ValueParser(_parse_json_for_validation, _json_is_present)
# Like `JSON_PARSER`, but for `pad_json_strings` output. Raw values use `PLAIN_TYPES` where defined.
PLAIN_PARSER = ValueParser(_parse_plain_value, _plain_is_present)
# Raw values are CSV cells. Empty cells become null, and strings are not stripped.
CSV_PARSER = ValueParser(_parse_csv_value, lambda text, _: text != "")
