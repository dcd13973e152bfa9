"""Write web pages to WARC archives, and read archives of any size in parallel byte ranges.

Tasks open files through `pyarrow.fs`, so archives can be on any file system it supports, such as
a shared mount, HDFS or an object store.
"""

import base64
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tidemark.llm.corpus import BATCH_BYTES, read_table
from tidemark.llm.warc_format import (
    ArchiveScanner,
    WarcRecord,
    compress_record,
    encode_message,
    parse_message,
)
from tidemark.session import new_scratch_path, register_pickle_by_value, stage
from tidemark.storage.task_files import locate, write_file

DAMAGED = "damaged"
RECORD_SCHEMA = """
    path string, offset bigint, record_type string, headers map<string, string>,
    http_headers map<string, string>, payload binary
"""

# Standard WARC profile URI for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    compression_level: int = 4,
) -> DataFrame:
    """Write one WARC record per page, and return each file's `path` and `records` count.

    Uses the `page_id`, `url` and `html` columns and ignores the rest. Null html is written as an
    empty payload, and a null url as `about:blank`.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the largest `page_id` is
    stored as a response, and the others as revisit records that refer to it. Null ids sort lowest,
    and rows tied for the largest id are all stored as responses.

    The export is complete once `manifest` is fully written to `folder`, and is never overwritten.
    """
    register_pickle_by_value()
    folder = str(folder).rstrip("/")
    export_id = uuid.uuid4()
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (page for batch in batches for page in batch.to_pylist())
        members = (
            _build_page_record(page, export_id, date, compression_level)
            for page in rows
        )
        if first := next(members, None):
            path = (
                f"{folder}/{export_id.hex}-{TaskContext.get().partitionId():05}.warc.gz"
            )
            record_count = write_file(path, chain([first], members))
            yield pa.record_batch({"path": [path], "records": [record_count]})

    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    hashed_pages = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        F.unhex(F.sha1(payload)).alias("digest"),
    )
    duplicate_digests = stage(
        hashed_pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original_id"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    pages_to_write = hashed_pages.join(duplicate_digests, "digest", "left")
    manifest = pages_to_write.mapInArrow(write_partition, "path string, records bigint")
    return stage(manifest, f"{folder}/manifest")


def read_archives(
    spark: SparkSession, path: str, split_bytes: int = 16 << 20
) -> DataFrame:
    """Read the `.warc.gz` files at `path` into one `RECORD_SCHEMA` row per record.

    Files are divided into splits of `split_bytes`, and each task reads the records that start in
    its split. `payload` is the raw body for HTTP records and the whole block for others. Bytes that
    are not a valid gzip member produce a `damaged` row, and reading resumes at the next 64 KB run
    of valid members. Empty files and folders produce no rows.
    """
    register_pickle_by_value()
    schema = StructType.fromDDL(RECORD_SCHEMA)
    row_type = to_arrow_type(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for split in (split for batch in batches for split in batch.to_pylist()):
            for offset, record in _read_range(**split):
                rows.append((split["path"], offset, *_record_to_columns(record)))
                buffered_bytes += (
                    len(record.block) + 200 * len(record.headers) if record else 0
                )
                if buffered_bytes > BATCH_BYTES:
                    yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    listing = spark.read.format("binaryFile").load(
        str(path), pathGlobFilter="*.warc.gz"
    )
    files = listing.selectExpr("path", "length AS size").where("size > 0")
    starts = files.withColumn(
        "start", F.expr(f"explode(sequence(0, size - 1, {split_bytes}))")
    )
    splits = starts.withColumn("end", F.least(F.col("start") + split_bytes, "size"))
    return splits.repartition(max(splits.count(), 1)).mapInArrow(read_partition, schema)


def archived_pages(
    spark: SparkSession, folder: str, work_dir: str | None = None
) -> DataFrame:
    """Archive all pages, then read the archives back and return their page inventory."""
    pages = read_table(spark, folder, "pages")
    archive_dir = (
        f"{work_dir}/archives" if work_dir else new_scratch_path(spark, "archives")
    )
    write_archives(pages, archive_dir)
    return build_page_inventory(read_archives(spark, archive_dir))


def build_page_inventory(records: DataFrame) -> DataFrame:
    """Return each page's full payload size and SHA-1, plus the referenced page for revisits."""
    headers = F.col("headers")
    is_revisit = F.col("record_type") == "revisit"
    content_length = F.col("http_headers")["content-length"].cast("bigint")
    etag_digest = F.btrim(F.col("http_headers")["etag"], F.lit('"'))
    return records.select(
        headers["page-id"].cast("bigint").alias("page_id"),
        F.when(is_revisit, content_length)
        .otherwise(F.length("payload"))
        .alias("payload_bytes"),
        F.when(is_revisit, etag_digest)
        .otherwise(F.sha1("payload"))
        .alias("payload_digest"),
        "record_type",
        headers["refers-to-page-id"].cast("bigint").alias("refers_to"),
    )


def _build_page_record(
    page: dict, export_id: uuid.UUID, date: str, level: int
) -> bytes:
    digest = page["digest"]
    original_id = page["original_id"]
    is_revisit = original_id not in (None, page["page_id"])

    def build_record_id(page_id: int | None) -> str:
        return f"<{uuid.uuid5(export_id, f'{page_id} {digest.hex()}').urn}>"

    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": build_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", _URL_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = build_record_id(original_id)
        headers["Refers-To-Page-ID"] = original_id
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page["payload"]),
        "ETag": f'"{digest.hex()}"',
    }
    block = encode_message(
        "HTTP/1.1 200 OK", http_headers, b"" if is_revisit else page["payload"]
    )
    return compress_record(headers, block, level)


def _read_range(
    path: str, size: int, start: int, end: int
) -> Iterator[tuple[int, WarcRecord | None]]:
    file_system, location = locate(path)
    with file_system.open_input_file(location) as file:
        yield from ArchiveScanner(file, size).records(start, end)


def _record_to_columns(record: WarcRecord | None) -> tuple:
    if record is None:
        return DAMAGED, None, None, None
    is_http = record.headers.get("content-type", "").startswith("application/http")
    http_headers, payload = (
        parse_message(record.block) if is_http else (None, record.block)
    )
    return record.headers["warc-type"], record.headers, http_headers, payload
