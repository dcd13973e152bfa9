"""Test strict type parsing and pagination. The malformed bodies and bad values are synthetic."""

import json
import sys
from datetime import UTC, datetime
from itertools import product

from pyspark.sql import functions as F

from tests.compare import collect_rows
from tests.folders import page_body
from tests.odd_folder import BAD_VALUES, MALFORMED_BODIES, VALID_EDGE_CASE_BODIES
from tidemark import Tables
from tidemark.audits.landing import (
    bad_value_quarantine,
    page_envelope_scan,
    pull_completeness,
)
from tidemark.functions.records import pack
from tidemark.functions.strict import JSON_PARSER
from tidemark.functions.text import WHITE_SPACE
from tidemark.resources import ODOMETER, PO_LINES
from tidemark.schema import Field, Resource
from tidemark.sources.pages import (
    decode_pages,
    open_envelopes,
    explode_page_records,
    untyped_items,
)

TEST_RESOURCE = Resource(
    "things",
    "things",
    (
        *(Field(f"a_{name}", name) for name in BAD_VALUES),
        Field("quoted_bigint", "bigint", quoted=True),
    ),
)
VALID_ITEMS = [
    ({"aString": "\t 0 5\xa0\x1f"}, {"a_string": "0 5"}),
    ({"aString": " \n"}, {}),
    ({"a_string": "by declared name"}, {"a_string": "by declared name"}),
    ({"aString": None, "a_string": "the wire name wins"}, {}),
    ({"astring": 1, "AString": 2, "nested": {"aString": 3}}, {}),
    ({"aBigint": " +000012 "}, {"a_bigint": 12}),
    ({"aBigint": -(2**63)}, {"a_bigint": -(2**63)}),
    ({"quotedBigint": "000000"}, {"quoted_bigint": 0}),
    ({"quotedBigint": "  "}, {}),
    ({"aDouble": 0}, {"a_double": 0.0}),
    ({"aDouble": "106171.2"}, {"a_double": 106171.2}),
    ({"aDouble": 0.1 + 0.2}, {"a_double": 0.1 + 0.2}),
    ({"aDouble": 1.5e300}, {"a_double": 1.5e300}),
    ({"aBoolean": " Y"}, {"a_boolean": True}),
    ({"aBoolean": False}, {"a_boolean": False}),
    ({"aTimestamp": "2024-02-29"}, {"a_timestamp": datetime(2024, 2, 29, tzinfo=UTC)}),
    (
        {"aTimestamp": "2025-03-09 02:30:00"},
        {"a_timestamp": datetime(2025, 3, 9, 2, 30, tzinfo=UTC)},
    ),
    (
        {"aTimestamp": "2025-01-01T05:30:00.9999999+05:30"},
        {"a_timestamp": datetime(2025, 1, 1, microsecond=999_999, tzinfo=UTC)},
    ),
]


def decode(spark, bodies):
    rows = [(index, TEST_RESOURCE.name, 200, body) for index, body in enumerate(bodies)]
    responses = spark.createDataFrame(
        rows, "id int, resource string, http_status int, body string"
    )
    return decode_pages(responses, TEST_RESOURCE)


def test_whitespace_matches_python_isspace():
    assert set(WHITE_SPACE) == set(filter(str.isspace, map(chr, range(sys.maxunicode))))


def test_valid_values_are_parsed_to_declared_types(spark):
    pages = decode(spark, [page_body([item for item, _ in VALID_ITEMS])])
    assert pages.first().verdict == "good"
    records = collect_rows(
        explode_page_records(pages, TEST_RESOURCE).sort("item_index").drop("item_index")
    )
    assert records == [
        dict.fromkeys(TEST_RESOURCE.columns) | expected for _, expected in VALID_ITEMS
    ]


def test_bad_value_invalidates_page_and_reports_field(spark):
    cases = [
        (f"a_{name}", value) for name, values in BAD_VALUES.items() for value in values
    ]
    cases.append(("a_bigint", " "))
    pages = decode(spark, [page_body([{}, {field: value}]) for field, value in cases])
    actual = pages.sort("id").select("verdict", "items.bad_fields").collect()
    assert actual == [("bad_value", [[], [field]]) for field, _ in cases]


def test_typical_page_is_parsed_without_variant_extraction(spark, monkeypatch):
    def open_with_empty_document(responses):
        return open_envelopes(responses).withColumn(
            "document", F.parse_json(F.lit("[]"))
        )

    monkeypatch.setattr(
        "tidemark.sources.pages.open_envelopes", open_with_empty_document
    )
    item = {
        "aString": " 007 ",
        "aBigint": 7,
        "aDouble": "1.5",
        "aTimestamp": "2024-02-29",
    }
    (record,) = collect_rows(
        explode_page_records(decode(spark, [page_body([item])]), TEST_RESOURCE)
    )
    actual = [
        record[f"a_{name}"] for name in ("string", "bigint", "double", "timestamp")
    ]
    assert actual == ["007", 7, 1.5, datetime(2024, 2, 29, tzinfo=UTC)]


def test_text_and_variant_parsing_produce_same_items(spark):
    strings = ["".join(chars) for chars in product(':"\\ ~5\xa0', repeat=3)]
    edge_cases = [value for values in BAD_VALUES.values() for value in values]
    edge_cases += [value for item, _ in VALID_ITEMS for value in item.values()]
    literals = [
        *map(json.dumps, edge_cases),
        "-0",
        "-0.0",
        "-0e0",
        "1e400",
        "1.10",
        r'"\ud800"',
        '"é"',
    ]
    keys = [
        *TEST_RESOURCE.columns,
        *map(TEST_RESOURCE.wire_name, TEST_RESOURCE.columns),
        r"\u0061String",
        "a:",
    ]
    members = [f'"{key}":\n{value}' for key, value in product(keys, literals)]
    members += [f'"aString":{json.dumps(text)},"aBigint":1' for text in strings]
    duplicate_key_cases = product(keys, *[["null", "5", '"5"']] * 2)
    members += [
        f'"{key}":{first},"{key}" : {last}' for key, first, last in duplicate_key_cases
    ]
    pages = decode(
        spark, [page_body(["@"]).replace('"@"', f"{{{member}}}") for member in members]
    )
    from_variant = pack(untyped_items([TEST_RESOURCE]), [TEST_RESOURCE], JSON_PARSER)
    for body, *outputs in pages.select(
        "body", F.to_json("items"), F.to_json(from_variant)
    ).collect():
        assert outputs[0] is not None and outputs[0] == outputs[1], body


def test_envelope_validation(spark):
    pages = decode(spark, MALFORMED_BODIES + VALID_EDGE_CASE_BODIES).sort("id")
    verdicts = [row.verdict for row in pages.select("verdict").collect()]
    assert verdicts == ["malformed"] * len(MALFORMED_BODIES) + ["good"] * len(
        VALID_EDGE_CASE_BODIES
    )


def test_long_strings_are_not_truncated(spark):
    text = "a" + " " * 2_000_000 + "b"
    pages = decode(spark, [page_body([{"aString": f" {text} "}])])
    assert explode_page_records(pages, TEST_RESOURCE).first().a_string == text


def test_size_alone_never_makes_a_page_malformed(spark):
    head, tail = page_body([{"aString": "@"}]).split("@")
    cases = [
        (21_000_000, tail),
        (21_000_000, tail[:-1]),
        (21_000_000, f"{tail},1] junk"),
    ]
    cases_df = spark.createDataFrame(
        [*cases, (140_000_000, tail)], "size int, tail string"
    )
    body = F.concat(F.lit(head), F.repeat(F.lit("x"), "size"), "tail").alias("body")
    responses = cases_df.select(
        body, F.expr("200 http_status"), F.lit(TEST_RESOURCE.name).alias("resource")
    )
    pages = decode_pages(responses, TEST_RESOURCE).selectExpr(
        "verdict", "length(items[0].strings[0])"
    )
    rejected = [(verdict, None) for verdict in ("malformed", "malformed", "too_large")]
    assert pages.collect() == [("good", 21_000_000), *rejected]


def test_trailing_text_after_envelope_is_malformed(spark):
    bodies = [
        page_body([]) + suffix for suffix in (',"end"] junk', ",0] junk", ",null]")
    ]
    assert {page.verdict for page in decode(spark, bodies).collect()} == {"malformed"}


def test_double_overflow_parses_as_infinity(spark):
    pages = decode(spark, [page_body([{"aDouble": "@"}]).replace('"@"', "-1e400")])
    assert explode_page_records(pages, TEST_RESOURCE).first().a_double == -float("inf")


def test_filtering_on_verdict_does_not_reparse_json(spark, folder, capsys):
    page_envelope_scan(spark, folder.write()).filter(
        "verdict = 'good' AND item_count > 0"
    ).explain()
    assert capsys.readouterr().out.count("parseJson") == 1


def test_pull_completeness_reports_end_page_and_reason(spark, folder):
    def add_page(pull_id, page_number, total_pages, item_count=1, **overrides):
        folder.page(
            1,
            ODOMETER,
            pull_id,
            [{}] * item_count,
            page_number,
            total_pages,
            **overrides,
        )

    for page_number in (3, 2, 1, 5):
        add_page(1, page_number, 3)
    for pull_id in (2, 3, 4, 5):
        add_page(pull_id, 1, 5)
    add_page(2, 2, 5, item_count=0)
    add_page(3, 2, 5, http_status=503)
    add_page(4, 3, 3)
    folder.response(1, ODOMETER.name, 5, 2, "{")
    add_page(5, 2, 2, attempt=2)
    add_page(6, 1, 1, http_status=None)
    folder.response(1, ODOMETER.name, 6, 1, page_body([{}], pageInfo=None), attempt=2)
    add_page(7, 0, 0)

    columns = ("accepted", "end_page", "end_reason", "record_count", "ignored_pages")
    assert pull_completeness(spark, folder.write()).sort("pull_id").select(
        *columns
    ).collect() == [
        (True, 3, "last_page", 3, 1),
        (True, 2, "empty_page", 1, 0),
        (False, 2, "http_error", None, 0),
        (False, 2, "missing_page", None, 1),
        (False, 2, "malformed", None, 0),
        (True, 1, "no_page_info", 1, 0),
        (False, 1, "missing_page", None, 0),
    ]


def test_quarantine_preserves_full_item(spark, folder, tmp_path):
    item = {"cost": "$5", "po_number": 12.0, "unknown": {"kept": None}, "vin": " x "}
    folder.response(1, PO_LINES.name, 1, 1, page_body([{}, item]))
    bad_values = bad_value_quarantine(
        spark, folder.write(), str(tmp_path / "quarantine")
    )
    assert sorted(bad_values.select("item_index", "field", "raw_value").collect()) == [
        (1, "cost", "$5"),
        (1, "po_number", "12.0"),
    ]
    (quarantined,) = spark.read.parquet(str(tmp_path / "quarantine")).collect()
    assert json.loads(quarantined.item_json) == item


def test_unknown_resources_are_ignored(spark, folder):
    folder.response(1, "trips", 1, 1, page_body([]))
    assert (
        Tables(spark, folder.write())
        .responses.filter(F.col("resource") == "trips")
        .isEmpty()
    )
