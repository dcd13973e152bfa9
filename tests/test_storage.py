import csv
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_rows
from tests.folders import day
from tests.odd_folder import TEXTS
from tidemark import (
    ConcurrentRunError,
    ConfigurationError,
    EmptyTableError,
    MissingTableError,
)
from tidemark.storage.formats import FileFormat
from tidemark.storage.segments import (
    MAX_SEGMENTS,
    SEGMENTS_TYPE,
    prepare_append,
    segments_after_write,
)
from tidemark.storage.versions import Version, VersionedTable, Versions

SCHEMA = "id bigint, number double, flag boolean, instant timestamp, text string"
UNCOMPRESSED_CSV = FileFormat("csv", "none")


@pytest.fixture
def rows(spark):
    texts = [
        *TEXTS,
        " padded ",
        "\t",
        "\r",
        "end\r",
        "\n",
        '""',
        "nul\x00",
        "\ufeffmark",
    ]
    texts.append("x" * 50_000)
    numbers = [0.1 + 0.2, 5e-324, 1.7e308, float("nan"), float("inf"), -float("inf")]
    timestamps = [day(68, hours=2, microseconds=1), day(-700_000), day(2_900_000)]
    values = [(2**63 - 1, None, None, None, None)]
    values += [(index, None, True, None, text) for index, text in enumerate(texts)]
    values += [(0, number, False, None, None) for number in numbers]
    values += [(0, None, None, timestamp, None) for timestamp in timestamps]
    return spark.createDataFrame(values, SCHEMA).coalesce(1)


def list_data_files(folder):
    return sorted(Path(folder).rglob("part-*"))


@pytest.mark.parametrize("codec", ["snappy", "gzip", "zstd", "lz4", "none"])
def test_parquet_round_trips_with_each_codec(spark, rows, tmp_path, codec):
    table = VersionedTable(spark, tmp_path, rows.schema, FileFormat("parquet", codec))
    table.publish(rows)
    assert_same_rows(table.read(), collect_rows(rows))
    parquet_file = pq.ParquetFile(list_data_files(tmp_path)[0])
    assert parquet_file.metadata.row_group(0).column(0).compression in (
        codec.upper(),
        "UNCOMPRESSED",
    )
    assert (
        str(parquet_file.read().schema.field("instant").type) == "timestamp[us, tz=UTC]"
    )


def test_csv_round_trips_with_spark_and_stdlib_readers(spark, rows, tmp_path):
    table = VersionedTable(spark, tmp_path, rows.schema, UNCOMPRESSED_CSV)
    table.publish(rows)
    assert_same_rows(table.read(), collect_rows(rows))
    with list_data_files(tmp_path)[0].open(encoding="utf-8", newline="") as file:
        records = list(csv.DictReader(file))
    assert [record["text"] or None for record in records] == [
        row["text"] for row in collect_rows(rows)
    ]
    assert {record["flag"] for record in records} == {"True", "False", ""}


@pytest.mark.parametrize(
    "pair", [("csv", "gzip"), ("parquet", "brotli"), ("xlsx", "none")]
)
def test_rejects_unsupported_format_or_codec(pair):
    with pytest.raises(ConfigurationError):
        FileFormat(*pair)


@pytest.mark.parametrize("file_format", [FileFormat(), UNCOMPRESSED_CSV])
def test_empty_or_failed_write_preserves_previous_version(spark, tmp_path, file_format):
    table = VersionedTable(spark, tmp_path, spark.range(1).schema, file_format)
    with pytest.raises(MissingTableError):
        table.read()
    table.publish(spark.range(3))
    with pytest.raises(EmptyTableError):
        table.publish(spark.range(0))
    with pytest.raises(Exception, match="disk full"):
        table.publish(
            spark.range(9).filter(F.assert_true(F.col("id") < 8, "disk full").isNull())
        )
    assert table.read().count() == 3


def test_table_can_be_overwritten_from_its_own_data(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, spark.range(1).schema)
    table.publish(spark.range(3))
    table.publish(table.read().filter("id > 0"))
    assert sorted(table.read().collect()) == [(1,), (2,)]


def test_rejects_commit_from_stale_writer(spark, tmp_path):
    versions = Versions(spark, tmp_path)
    stale_version = versions.begin()
    winning_version = versions.begin()
    versions.commit(winning_version)
    with pytest.raises(ConcurrentRunError):
        versions.commit(stale_version)
    assert versions.committed() == [winning_version]


def test_only_one_writer_commits_when_conflict_checks_race(
    spark, tmp_path, monkeypatch
):
    first, second = (Versions(spark, tmp_path).begin() for _ in range(2))
    with monkeypatch.context() as patch:
        patch.setattr(Versions, "_read_markers", lambda versions: {})
        Versions(spark, tmp_path).commit(first)
        with pytest.raises(ConcurrentRunError):
            Versions(spark, tmp_path).commit(second)
    assert Versions(spark, tmp_path).committed() == [first]


def test_commits_versions_on_hadoop_viewfs(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("fs.viewfs.mounttable.test.link./work", tmp_path.as_uri())
    table = VersionedTable(session, "viewfs://test/work/table", session.range(1).schema)
    for row_count in (3, 5):
        table.publish(session.range(row_count))
    assert table.read().count() == 5


def test_compaction_bounds_segment_count_without_rewriting_base(spark):
    config_df = spark.sql(
        "SELECT 'parquet' AS output_format, 'none' AS compression, 0L AS last_row_id"
    )
    segments, rewritten_runs = [{"version": "base", "codec": "none", "runs": 1}], 0
    for run_number in range(1, 101):
        feed_df = config_df.withColumn(
            "segments", F.from_json(F.lit(json.dumps(segments)), SEGMENTS_TYPE)
        )
        segments_json = F.to_json(segments_after_write(Version(run_number, "run")))
        segments = json.loads(
            prepare_append(feed_df, F.lit(day(run_number)))
            .select(segments_json)
            .first()[0]
        )
        assert len(segments) <= MAX_SEGMENTS and segments[0]["version"] == "base"
        assert sum(segment["runs"] for segment in segments) == run_number + 1
        rewritten_runs += segments[-1]["runs"] - 1
    assert rewritten_runs < 300
