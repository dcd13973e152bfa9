"""Tests for distributing per-account CSV writes across Spark tasks."""

import csv
from itertools import product

from pyspark.sql import functions as F

from tidemark import Warehouse
from tidemark.resources import ODOMETER
from tidemark.schema import SCALAR_TYPES, Field, Resource
from tidemark.storage.formats import CSV, NO_CODEC, FileFormat
from tidemark.storage.versions import Versions


def test_small_csv_tables_are_written_in_parallel_with_one_file_per_account(
    spark, tmp_path
):
    parquet_format = FileFormat()
    csv_format = FileFormat(CSV, NO_CODEC)
    source_df = spark.range(123).selectExpr(
        "id AS row_id", "id % 41 AS account_id", "id AS odometer"
    )
    df = source_df.to(ODOMETER.stored_schema)
    is_parquet = F.col("account_id") == 40
    output_df = parquet_format.place(df.filter(is_parquet)).union(
        csv_format.place(df.filter(~is_parquet))
    )
    Warehouse(spark, tmp_path).begin().write(
        ODOMETER, output_df, [parquet_format, csv_format]
    )

    task_ids = set()
    for account_id in range(40):
        (file,) = tmp_path.rglob(f"account_id={account_id}/part-*.csv")
        actual = [
            int(row["odometer"])
            for row in csv.DictReader(file.read_text().splitlines())
        ]
        assert actual == list(range(account_id, 123, 41))
        task_ids.add(file.name.split("-")[1])
    assert len(task_ids) >= min(4, spark.sparkContext.defaultParallelism)


def test_task_writer_matches_spark_writer_files_and_checksums(
    spark, tmp_path, monkeypatch
):
    def write_and_read_files(name):
        Warehouse(spark, tmp_path / name).begin().write(
            resource, df, [FileFormat(CSV, NO_CODEC)]
        )
        files = (tmp_path / name).rglob("account_id=*/*")
        return sorted(
            (file.parent.name, file.suffix, file.read_bytes()) for file in files
        )

    fields = (*(Field(f"a_{name}", name) for name in SCALAR_TYPES), Field("last"))
    resource = Resource("things", "things", fields)
    # Synthetic strings that exercise CSV quoting, escaping and encoding.
    texts = [None, "", *map("".join, product('",\\\n\r\t é#\x00', repeat=3))]
    df = spark.createDataFrame(
        enumerate(texts), "row_id bigint, a_string string"
    ).selectExpr(
        "*",
        "row_id % 2 AS account_id",
        "nullif(row_id, 3) AS a_bigint",
        "pow(-3, row_id - 9) AS a_double",
        "row_id % 3 = 0 AS a_boolean",
        "timestamp_micros(row_id * -50000000000001) AS a_timestamp",
        "a_string AS last",
    )
    with monkeypatch.context() as patch:
        patch.delattr(FileFormat, "writer")
        task_files = write_and_read_files("by tasks")
    monkeypatch.setattr(Versions, "is_mounted", False)
    assert [suffix for _, suffix, _ in task_files] == [".crc", ".csv"] * 2
    assert task_files == write_and_read_files("by spark")
