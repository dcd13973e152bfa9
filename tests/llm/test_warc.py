import gzip
import hashlib
import io
import random
import tracemalloc
from collections import Counter
from itertools import accumulate, pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.llm.corpora import generate_text, run_reference_sql, with_conflicting_columns
from tidemark.llm.warc import (
    archived_pages,
    build_page_inventory,
    read_archives,
    write_archives,
)
from tidemark.llm.warc_format import GZIP_MAGIC, ArchiveScanner, compress_record

PAGE_SCHEMA = "page_id bigint, url string, html string"


def make_gzip_member(block, level=0):
    return compress_record({"WARC-Type": "resource"}, block, level)


def scan(data, split_bytes):
    scanner = ArchiveScanner(io.BytesIO(data), len(data))
    splits = pairwise([*range(0, len(data), split_bytes), len(data)])
    records = (pair for start, end in splits for pair in scanner.records(start, end))
    return [(offset, record and record.block) for offset, record in records]


def reference_inventory(pages):
    for page_id, _, html in pages:
        payload = (html or "").encode()
        matching_ids = [
            other_id
            for other_id, _, other_html in pages
            if other_html == html and other_id is not None
        ]
        canonical_id = (
            max(matching_ids, default=None) if len(payload) >= 1000 else page_id
        )
        type_and_reference = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        yield (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *type_and_reference,
        )


@pytest.mark.parametrize("split_bytes", [97, 4096, 70_000, 10**7])
def test_reads_each_record_once_despite_false_magic_bytes_and_nested_archives(
    split_bytes,
):
    rng = random.Random(0)
    nested = b"".join(make_gzip_member(rng.randbytes(2000)) for _ in range(50))
    blocks = [
        b"",
        GZIP_MAGIC * 50,
        gzip.compress(b"plain"),
        nested,
        b"\r\n\r\n",
        make_gzip_member(b"inner"),
    ]
    members = [make_gzip_member(block, level) for level in (0, 6) for block in blocks]
    offsets = accumulate(map(len, members), initial=0)
    assert scan(b"".join(members), split_bytes) == list(zip(offsets, blocks * 2))


@pytest.mark.parametrize("split_bytes", [997, 30_000, 10**7])
def test_reports_corrupt_members_once_and_reads_valid_records(split_bytes):
    blocks = [random.Random(seed).randbytes(5000) for seed in range(60)]
    members = [make_gzip_member(block) for block in blocks]
    # Corrupt the archive: remove bytes from inside one member and truncate the file.
    members[20], members[-1] = members[20][:100] + members[20][200:], members[-1][:-9]
    blocks[20] = blocks[-1] = None
    offsets = accumulate(map(len, members), initial=0)
    assert scan(b"".join(members), split_bytes) == list(zip(offsets, blocks))


@pytest.mark.parametrize(
    "headers",
    [
        b"WARC-Type: resource\r\nContent-Length: 5\r\n\r\n",
        b"WARC-Type: resource\r\nContent-Length: many\r\n\r\n",
        b"Content-Length: 134217728\r\n\r\n",
        b"WARC-Type: never ends",
    ],
)
def test_decompression_is_bounded_by_record_headers(headers):
    """The oversized gzip member is synthetic test data."""
    valid_member = make_gzip_member(b"first")
    size = 128 << 20
    data = valid_member + gzip.compress(b"WARC/1.1\r\n" + headers + bytes(size), 1)
    tracemalloc.start()
    records, (_, peak_bytes) = scan(data, len(data)), tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        records == [(0, b"first"), (len(valid_member), None)] and peak_bytes < size / 3
    )


def test_content_length_allows_leading_zeros():
    record = (
        b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: 0002\r\n\r\nhi\r\n\r\n"
    )
    assert scan(gzip.compress(record), 10) == [(0, b"hi")]


def test_edge_case_pages_round_trip(spark, tmp_path, like_a_cluster):
    pages = [
        *(
            (page_id, "http://example.com/", "é" * 500)
            for page_id in (1, 7, 7, 3, None)
        ),
        *((page_id, None, "x" * 999) for page_id in (8, 9)),
        (10, "http://example.com/ä b\r\nWARC-Type: revisit", None),
        (11, "", ""),
        (None, None, "y" * 2000),
        (-12, "u", f"\r\n\r\nWARC/1.1\r\n{generate_text(0, 100_000)}\r\n\r\n"),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(pages, PAGE_SCHEMA), "digest", "payload"
    )
    archive_dir = tmp_path / "an archive"
    assert sum(
        row.records for row in write_archives(pages_df, archive_dir).collect()
    ) == len(pages)
    records_df = read_archives(spark, archive_dir, split_bytes=40_000)
    assert Counter(map(tuple, build_page_inventory(records_df).collect())) == Counter(
        reference_inventory(pages)
    )
    assert all(
        gzip.open(path).read().startswith(b"WARC/1.1")
        for path in archive_dir.glob("*.gz")
    )
    with pytest.raises(AnalysisException):
        write_archives(pages_df, archive_dir)


def test_empty_table_and_non_warc_files(spark, tmp_path):
    write_archives(spark.createDataFrame([], PAGE_SCHEMA), tmp_path)
    assert read_archives(spark, tmp_path).collect() == []
    (tmp_path / "empty.warc.gz").touch()
    (tmp_path / "other.warc.gz").write_bytes(gzip.compress(b"not an archive"))
    assert [row.record_type for row in read_archives(spark, tmp_path).collect()] == [
        "damaged"
    ]


def test_sample_page_inventory_matches_reference(spark, samples):
    pages = [
        tuple(r.values())
        for r in pq.read_table(samples / "sf0.01/pages.parquet").to_pylist()
    ]
    result = archived_pages(spark, samples / "sf0.01").collect()
    assert Counter(map(tuple, result)) == Counter(reference_inventory(pages))
    assert sorted(result) == sorted(
        run_reference_sql("archived_pages", samples / "sf0.01", "pages")
    )
