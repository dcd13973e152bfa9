"""Exhaustive parsing and CSV tests over short synthetic strings of special characters."""

from itertools import product

from pyspark.sql import functions as F

from tests.compare import collect_rows
from tests.model.parsing import INVALID, parse_csv_line, parse_text_value
from tidemark.functions.strict import parse_text
from tidemark.sources.csv_state import split_record
from tidemark.storage.formats import FileFormat
from tidemark.storage.versions import VersionedTable


def generate_strings(characters, max_length):
    lengths = range(1, max_length + 1)
    return [
        "".join(chars)
        for length in lengths
        for chars in product(characters, repeat=length)
    ]


def create_text_df(spark, texts):
    return spark.createDataFrame([(text,) for text in texts], "text string")


def assert_parsing_matches_reference(spark, texts, type_name):
    parsed_df = create_text_df(spark, texts).withColumn(
        "value", parse_text(F.col("text"), type_name)
    )
    for row in collect_rows(parsed_df):
        expected = parse_text_value(row["text"], type_name)
        assert row["value"] == (None if expected is INVALID else expected), row["text"]


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    texts = generate_strings('",\\\n\r a#\x00\ufeff', 3)
    df = create_text_df(spark, texts).selectExpr(
        "text", "text AS middle", "text AS last"
    )
    table = VersionedTable(spark, tmp_path, df.schema, FileFormat("csv", "none"))
    table.publish(df)
    assert sorted(table.read().collect()) == [
        (text, text, text) for text in sorted(texts)
    ]


def test_csv_records_are_split_strictly(spark):
    lines = [*generate_strings('",a\n', 6), '"' + 'x""' * 40_000 + '",b']
    for line, cells in (
        create_text_df(spark, lines)
        .select("text", split_record(F.col("text")))
        .collect()
    ):
        assert cells == parse_csv_line(line), line


def test_numeric_parsing_matches_reference(spark):
    texts = generate_strings("01+-.ed \n", 4)
    assert_parsing_matches_reference(spark, texts, "bigint")
    assert_parsing_matches_reference(spark, texts, "double")


def test_timestamp_parsing_matches_reference(spark):
    dates = [
        "2024-02-29",
        "2025-02-29",
        "2025-13-01",
        "2025-04-00",
        "1582-10-10",
        "0000-01-01",
    ]
    times = [
        "",
        "T",
        "T10:30",
        " 23:59:59",
        "T23:59:60",
        "T24:00:00",
        "t10:30:00",
        "T00:00:00",
    ]
    fractions = ["", ".", ".5", ".000001", ".9999999999999999999"]
    zones = [
        "",
        "Z",
        "z",
        " Z",
        "+14:00",
        "-00:30",
        "+19:00",
        "-23:59",
        "+0530",
        "+24:00",
        "UTC",
    ]
    texts = map("".join, product(dates, times, fractions, zones))
    assert_parsing_matches_reference(spark, texts, "timestamp")
