"""Decode landed responses: validate the envelope, then parse items against the declared schema.

Bodies are parsed as variants, which unlike `from_json` distinguish quoted from unquoted values and
missing keys from nulls. Extracting individual values from a variant is slow, so items are first
parsed from the text, falling back to the variant only for unusual or invalid input.
Decoding is a stateless projection, so it works in both batch and streaming jobs.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.barrier import projection_barrier
from tidemark.functions.records import (
    Resources,
    pack,
    extract_plain_items,
    extract_variant_items,
    unpack_exprs,
)
from tidemark.functions.rules import first_matching_rule
from tidemark.functions.strict import (
    JSON_VALIDATION_PARSER,
    JSON_PARSER,
    PLAIN_PARSER,
    ValueParser,
)
from tidemark.functions.text import blank_to_null
from tidemark.schema import Resource
from tidemark.sources.tables import filter_by_resources

# The parser ignores anything after the first JSON value, so a body is parsed as
# `[body, hash of body]`. Trailing text either invalidates that array or drops its last element.
_ENVELOPE_PATH = "$[0]"
# The fast parser rejects strings of this length, so longer bodies use a parser with a
# configurable limit.
_LONG_BODY_CHARS = 20_000_000
_LONG_BODY_OPTIONS = {
    "maxStringLen": 2**31 - 1,
    "allowSingleQuotes": False,
    "allowNonNumericNumbers": False,
}
# A parsed page is limited to 128 MB. A body half that size may already exceed it once parsed.
_HUGE_BODY_BYTES = 64 << 20


def is_success(http_status: Column) -> Column:
    """Return whether a response has a 2xx status. Timed-out requests have a null status."""
    return http_status.isNotNull() & http_status.between(200, 299)


def is_valid_page() -> Column:
    """Return whether a decoded page is a well-formed 2xx response with no invalid values."""
    return F.col("verdict") == "good"


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate landed responses by `response_id`."""
    return responses.dropDuplicates(["response_id"])


def open_envelopes(responses: DataFrame) -> DataFrame:
    """Add the parsed `document`, the envelope fields and a `verdict` to each response.

    The verdict is `http_error`, `too_large`, `malformed` or `good`, based on the envelope alone.
    The other new columns are null unless it is `good`.
    """
    succeeded = is_success(F.col("http_status"))
    parsed = (
        responses.withColumn("document", F.when(succeeded, _parse_body()))
        .withColumn("objects", _envelope_field("items", "array<struct<>>"))
        .withColumn(
            "well_formed", F.coalesce(_is_well_formed(F.col("objects")), F.lit(False))
        )
    )
    well_formed = F.col("well_formed")
    envelope_fields = {
        "status_code": _envelope_field("statusCode", "bigint"),
        "total_count": _envelope_field("totalCount", "bigint"),
        "message": blank_to_null(_envelope_field("message", "string")),
        "item_count": F.coalesce(F.array_size("objects"), F.lit(0)).cast("bigint"),
        "page_size": _envelope_field("pageInfo.pageSize", "bigint"),
        "total_pages": _envelope_field("pageInfo.totalPages", "bigint"),
        "last_change_record_id": _envelope_field(
            "pageInfo.lastChangeRecordId", "bigint"
        ),
        "document": F.col("document"),
    }
    too_large = F.isnull("document") & (F.octet_length("body") >= _HUGE_BODY_BYTES)
    error_rules = {
        "http_error": ~succeeded,
        "too_large": too_large,
        "malformed": ~well_formed,
    }
    verdict = first_matching_rule(error_rules, "good")
    columns = {
        name: F.when(well_formed, value) for name, value in envelope_fields.items()
    }
    return parsed.select(
        *responses.columns, projection_barrier({"verdict": verdict, **columns})
    )


def decode_pages(responses: DataFrame, *resources: Resource) -> DataFrame:
    """Parse the given resources' response envelopes and add their packed records as `items`.

    A page with an invalid value in any item gets the verdict `bad_value`.
    """
    return _with_items(responses, resources, JSON_PARSER)


def validate_pages(responses: DataFrame, *resources: Resource) -> DataFrame:
    """Validate pages. Faster than `decode_pages` when only verdicts and `bad_fields` are needed."""
    return _with_items(responses, resources, JSON_VALIDATION_PARSER)


def untyped_items(resources: Resources) -> Column:
    """Apply `extract_variant_items` to a parsed envelope's `document`."""
    return extract_variant_items("document", f"{_ENVELOPE_PATH}.items", resources)


def items_as_maps() -> Column:
    """Return the items in a parsed envelope's `document` as maps from key to variant."""
    return _envelope_field("items", "array<map<string, variant>>")


def explode_page_records(
    pages: DataFrame, resource: Resource, *keep_columns: str
) -> DataFrame:
    """Explode a resource's decoded pages into rows of `keep_columns`, `item_index` and fields."""
    resource_pages = filter_by_resources(pages, [resource])
    items = resource_pages.select(
        *keep_columns, F.posexplode("items").alias("item_index", "item")
    )
    return items.selectExpr(
        *keep_columns, "item_index", *unpack_exprs("item", resource)
    )


def _with_items(
    responses: DataFrame, resources: tuple[Resource, ...], typing: ValueParser
) -> DataFrame:
    pages = open_envelopes(filter_by_resources(responses, resources))
    verdict = F.when(_has_bad_value(F.col("items")), "bad_value").otherwise(
        F.col("verdict")
    )
    return pages.select("*", _build_items_column(resources, typing)).withColumn(
        "verdict", verdict
    )


@cache
def _build_items_column(resources: tuple[Resource, ...], typing: ValueParser) -> Column:
    """Build `items`, the query plan's largest expression. Cached for reuse across micro-batches."""
    fast_items = F.when(
        is_valid_page(),
        pack(extract_plain_items("body", resources), resources, PLAIN_PARSER),
    )
    valid_items = F.get(
        F.filter(F.array(fast_items), lambda items: ~_has_bad_value(items)), 0
    )
    fallback_items = pack(untyped_items(resources), resources, typing)
    return projection_barrier({"items": F.coalesce(valid_items, fallback_items)})


def _has_bad_value(items: Column) -> Column:
    return F.exists(items, lambda item: F.array_size(item["bad_fields"]) > 0)


def _parse_body() -> Column:
    json_array = F.expr("'[' || body || ',' || xxhash64(body) || ']'")
    json_object = F.concat(F.lit('{"document":'), json_array, F.lit("}"))
    long_document = F.from_json(json_object, "document variant", _LONG_BODY_OPTIONS)[
        "document"
    ]
    is_short = F.octet_length("body") < _LONG_BODY_CHARS
    return F.when(is_short, F.try_parse_json(json_array)).otherwise(long_document)


def _is_well_formed(objects: Column) -> Column:
    """Return whether the envelope has the expected structure and types.

    `objects` is `items` cast to an array of structs. It is null if `items` is not an array, and
    has a null for each element that is not a JSON object.
    """
    has_valid_page_info = (
        _is_integer("pageInfo.pageNumber", at_least=1)
        & _is_integer("pageInfo.pageSize", at_least=1)
        & _is_integer("pageInfo.totalPages", at_least=0)
        & _envelope_field_type("pageInfo.lastChangeRecordId").isin("BIGINT", "VOID")
    )
    return (
        (F.try_variant_get("document", "$[1]", "bigint") == F.xxhash64("body"))
        & (_envelope_field_type("statusCode") == "BIGINT")
        & _is_integer("totalCount", at_least=0)
        & _envelope_field_type("message").isin("STRING", "VOID")
        & (has_valid_page_info | (_envelope_field_type("pageInfo") == "VOID"))
        & F.coalesce(
            F.forall(objects, F.isnotnull), _envelope_field("items", "variant").isNull()
        )
    )


def _envelope_field(key: str, type_name: str) -> Column:
    return F.try_variant_get("document", f"{_ENVELOPE_PATH}.{key}", type_name)


def _envelope_field_type(key: str) -> Column:
    """Return the JSON type of an envelope field, or `VOID` if it is null or missing."""
    return F.coalesce(
        F.schema_of_variant(_envelope_field(key, "variant")), F.lit("VOID")
    )


def _is_integer(key: str, at_least: int) -> Column:
    return (_envelope_field_type(key) == "BIGINT") & (
        _envelope_field(key, "bigint") >= at_least
    )
