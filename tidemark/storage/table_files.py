"""Write, list and read the files of many small tables, distributing the I/O across tasks.

Spark's file sources are designed for a few large files. They commit and index each folder on the
driver and, on a mounted file system, may spawn a process for every file and folder. With one folder
per account, that overhead far exceeds the cost of processing the rows.
"""

import codecs
import io
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate, batched, chain, groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tidemark.schema import Resource
from tidemark.session import register_pickle_by_value
from tidemark.storage.formats import (
    CODEC_SUFFIXES,
    CSV,
    CSV_ROWS_PER_FILE,
    format_csv_line,
)
from tidemark.storage.task_files import locate, new_file, write_checksum, write_file

# A `type` alias would not be pickled with the task functions for executors that lack the library.
Batches = Iterator[pa.RecordBatch]

# Parquet files larger than this are split across tasks by row group.
BYTES_PER_READ = 16 << 20

_BATCH_ROWS = 4096
_BATCH_BYTES = 4 << 20
_BATCH_FILES = 256
_BATCHES_PER_ROW_GROUP = 4
# Below this row count, dictionary encoding and statistics use more space than they save.
_SMALL_TABLE_ROWS = 100
_LISTING_SCHEMA = "file string, size bigint"
# Maps each declared type to the name prefixes of the stored types that may be cast to it.
_COMPATIBLE_TYPES = {
    "string": ("string", "large_string", "binary", "large_binary"),
    "int64": ("int", "uint"),
    "double": ("double", "float", "int8", "int16", "int32"),
    "bool": ("bool",),
    "timestamp[us, tz=UTC]": ("timestamp",),
}


def write_table_files(
    df: DataFrame, resource: Resource, folder: Column, csv_checksums: bool = False
) -> None:
    """Write each row's fields to its `folder`, using its `output_format` and `compression`.

    Rows for the same folder must be contiguous within a partition. File names include the partition
    ID, so a table may span many partitions and a retried task overwrites its own files.
    """
    register_pickle_by_value()
    csv_line = F.when(F.col("output_format") == CSV, format_csv_line(resource)).cast(
        "binary"
    )
    writer_columns = (
        folder.alias("folder"),
        "output_format",
        "compression",
        csv_line.alias("line"),
    )
    output_df = df.select(
        *writer_columns, F.expr(f"struct({', '.join(resource.columns)}) AS fields")
    )
    write_partition = partial(_write_tables, csv_checksums)
    output_df.mapInArrow(write_partition, "unused int").write.format("noop").mode(
        "append"
    ).save()


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List each `file` under `root` with its `size`. Like Spark, skip hidden and empty files."""
    register_pickle_by_value()
    root_columns = (F.lit(root).alias("file"), F.lit(None).cast("bigint").alias("size"))
    root_df = spark.range(1, numPartitions=1).select(*root_columns)
    children_df = root_df.mapInArrow(partial(_list_folders, False), _LISTING_SCHEMA)
    return (
        repartition_files(children_df)
        .mapInArrow(partial(_list_folders, True), _LISTING_SCHEMA)
        .where("size > 0")
    )


def repartition_files(files: DataFrame, *extra_keys: str) -> DataFrame:
    """Repartition a file listing across all cores; its small size would otherwise yield one task."""
    return files.repartition(
        files.sparkSession.sparkContext.defaultParallelism, "file", *extra_keys
    )


def read_parquet_files(
    files: DataFrame, resource: Resource, skip_damage: bool
) -> DataFrame:
    """Read the listed Parquet files into the stored schema, adding a `file` column.

    The listing must include `account_id`. With `skip_damage`, the rest of a file is skipped from
    the point where it cannot be read with the declared schema.
    """
    register_pickle_by_value()
    split_counts_df = files.withColumn("shares", F.ceil(F.col("size") / BYTES_PER_READ))
    splits_df = split_counts_df.selectExpr("*", "explode(sequence(1, shares)) AS share")
    schema = resource.stored_schema.add("file", "string")
    read_partition = partial(_read_tables, to_arrow_schema(schema[2:-1]), skip_damage)
    return repartition_files(splits_df, "share").mapInArrow(read_partition, schema)


def read_lines(files: DataFrame) -> DataFrame:
    """Read the listed text files as one row per line: `file`, line index (`place`) and `value`."""
    register_pickle_by_value()
    lines_df = repartition_files(files).mapInArrow(
        _read_line_batches, "file string, place bigint, value binary"
    )
    return lines_df.withColumn("value", F.col("value").cast("string"))


def read_whole_text_files(files: DataFrame) -> DataFrame:
    """Read each listed `file` as a single row with its full text in `value`."""
    register_pickle_by_value()
    contents_df = repartition_files(files).mapInArrow(
        _read_whole_text_batches, "file string, value binary"
    )
    return contents_df.withColumn("value", F.col("value").cast("string"))


def _write_tables(csv_checksums: bool, batches: Batches) -> Batches:
    partition_id = TaskContext.get().partitionId()
    write_csv = partial(_write_csv, csv_checksums)
    for (folder, output_format, codec), group in groupby(
        _split_batches_by_folder(batches), itemgetter(0)
    ):
        write = write_csv if output_format == CSV else partial(_write_parquet, codec)
        write(f"{folder}/part-{partition_id:05d}", map(itemgetter(1), group))
    return iter(())


def _split_batches_by_folder(
    batches: Batches,
) -> Iterator[tuple[list[str], pa.RecordBatch]]:
    for batch in batches:
        run_ends = pc.run_end_encode(batch["folder"]).run_ends.to_pylist()
        for start, end in pairwise([0, *run_ends]):
            yield [batch[column][start].as_py() for column in range(3)], batch[
                start:end
            ]


def _write_parquet(codec: str, stem: str, parts: Batches) -> None:
    data_batches = (
        pa.RecordBatch.from_struct_array(batch["fields"]) for batch in parts
    )
    row_groups = map(
        pa.Table.from_batches, batched(data_batches, _BATCHES_PER_ROW_GROUP)
    )
    first_row_groups = list(islice(row_groups, 2))
    is_large = sum(map(len, first_row_groups)) >= _SMALL_TABLE_ROWS
    options = {
        "use_dictionary": is_large,
        "write_statistics": is_large,
        "write_page_checksum": True,
        "store_schema": False,
    }
    suffix = f".{CODEC_SUFFIXES[codec]}" if codec in CODEC_SUFFIXES else ""
    with (
        new_file(f"{stem}-c000{suffix}.parquet") as file,
        pq.ParquetWriter(
            file, first_row_groups[0].schema, compression=codec, **options
        ) as writer,
    ):
        for row_group in chain(first_row_groups, row_groups):
            writer.write_table(row_group)


def _write_csv(checksums: bool, stem: str, parts: Batches) -> None:
    first_batch = next(parts)
    header = ",".join(field.name for field in first_batch["fields"].type).encode()
    lines = (
        line
        for batch in chain([first_batch], parts)
        for line in batch["line"].to_pylist()
    )
    for file_index, first_line in enumerate(lines):
        file_lines = chain([header, first_line], islice(lines, CSV_ROWS_PER_FILE - 1))
        path = f"{stem}-c{file_index:03d}.csv"
        write_file(path, (line + b"\n" for line in file_lines))
        if checksums:
            write_checksum(path)


def _list_folders(recursive: bool, batches: Batches) -> Batches:
    """Expand folder entries, identified by a null size, into their contents."""

    def list_entries(path: str, size: int | None) -> Iterator[tuple[str, int | None]]:
        if size is not None:
            yield path, size
            return
        file_system, location = locate(path)
        for info in file_system.get_file_info(fs.FileSelector(location)):
            entry = f"{path}/{info.base_name}", info.size if info.is_file else None
            if not _is_hidden(info.base_name):
                yield from list_entries(*entry) if recursive else [entry]

    entries = (
        entry
        for row in _iter_rows(batches, "file", "size")
        for entry in list_entries(*row)
    )
    for chunk in batched(entries, _BATCH_ROWS):
        yield _to_record_batch(chunk, file=pa.string(), size=pa.int64())


def _is_hidden(name: str) -> bool:
    is_internal = name.startswith("_") and "=" not in name
    return is_internal or name.startswith(".") or name.endswith("._COPYING_")


def _read_tables(fields: pa.Schema, skip_damage: bool, batches: Batches) -> Batches:
    def iter_sized_batches() -> Iterator[tuple[tuple, int]]:
        for path, account_id, *split_args in _iter_rows(
            batches, "file", "account_id", "share", "shares"
        ):
            file_system, location = locate(path)
            with file_system.open_input_file(location) as file:
                try:
                    for row_ids, batch in _read_file_split(file, fields, *split_args):
                        yield (
                            row_ids,
                            account_id,
                            batch,
                            path,
                        ), batch.get_total_buffer_size()
                except (pa.ArrowException, OSError, ValueError) as error:
                    if not skip_damage or isinstance(error, MemoryError):
                        error.add_note(f"While reading {path}")
                        raise

    for chunk in _batch_by_size(iter_sized_batches(), _BATCH_FILES):
        row_ids, account_ids, data_batches, paths = zip(*chunk)
        batch_indices = np.repeat(np.arange(len(chunk)), [len(ids) for ids in row_ids])
        yield from (
            pa.Table.from_batches(data_batches)
            .combine_chunks()
            .add_column(0, "row_id", pa.array(np.concatenate(row_ids)))
            .add_column(1, "account_id", pa.array(account_ids).take(batch_indices))
            .append_column("file", pa.array(paths).take(batch_indices))
            .to_batches()
        )


def _read_file_split(
    file: pa.NativeFile, fields: pa.Schema, split_number: int, num_splits: int
) -> Iterator[tuple[np.ndarray, pa.RecordBatch]]:
    """Yield (row indices, batch) for every `num_splits`-th row group from 1-based `split_number`."""
    parquet = pq.ParquetFile(
        file, coerce_int96_timestamp_unit="us", page_checksum_verification=True
    )
    row_groups = range(parquet.num_row_groups)
    offsets = [
        0,
        *accumulate(parquet.metadata.row_group(group).num_rows for group in row_groups),
    ]
    for group in row_groups[split_number - 1 :: num_splits]:
        offset = offsets[group]
        for batch in parquet.iter_batches(_BATCH_ROWS, [group], use_threads=False):
            yield np.arange(offset, offset := offset + len(batch)), _cast_to_schema(
                batch, fields
            )


def _cast_to_schema(batch: pa.RecordBatch, fields: pa.Schema) -> pa.RecordBatch:
    """Reorder and upcast columns to match `fields`, rejecting incompatible types and lossy casts."""
    if batch.schema.equals(fields):
        return batch
    for field in fields:
        if batch.schema.get_field_index(field.name) < 0:
            raise ValueError(f"The column {field.name} is missing or occurs twice.")
        actual_type = batch.schema.field(field.name).type
        type_name = str(
            actual_type.value_type
            if pa.types.is_dictionary(actual_type)
            else actual_type
        )
        if not type_name.startswith(("null", *_COMPATIBLE_TYPES[str(field.type)])):
            raise ValueError(
                f"The column {field.name} holds {type_name}, not {field.type}."
            )
    return batch.select(fields.names).cast(fields)


def _read_line_batches(batches: Batches) -> Batches:
    def iter_sized_lines() -> Iterator[tuple[tuple, int]]:
        for path, file in _open_files(batches):
            for line_index, line in enumerate(io.BufferedReader(file)):
                content = line if line_index else line.removeprefix(codecs.BOM_UTF8)
                yield (path, line_index, content.removesuffix(b"\n")), len(line)

    for chunk in _batch_by_size(iter_sized_lines(), _BATCH_ROWS):
        yield _to_record_batch(
            chunk, file=pa.string(), place=pa.int64(), value=pa.binary()
        )


def _read_whole_text_batches(batches: Batches) -> Batches:
    rows = ((path, file.read()) for path, file in _open_files(batches))
    for chunk in _batch_by_size(((row, len(row[1])) for row in rows), _BATCH_ROWS):
        yield _to_record_batch(chunk, file=pa.string(), value=pa.binary())


def _open_files(batches: Batches) -> Iterator[tuple[str, pa.NativeFile]]:
    for (path,) in _iter_rows(batches, "file"):
        file_system, location = locate(path)
        with file_system.open_input_stream(location, compression=None) as file:
            yield path, file


def _batch_by_size(
    sized_items: Iterable[tuple[tuple, int]], max_items: int
) -> Iterator[list[tuple]]:
    """Batch the items of (item, byte size) pairs, flushing at `max_items` or `_BATCH_BYTES`."""
    chunk, total_bytes = [], 0
    for item, size in sized_items:
        chunk.append(item)
        total_bytes += size
        if len(chunk) == max_items or total_bytes >= _BATCH_BYTES:
            yield chunk
            chunk, total_bytes = [], 0
    if chunk:
        yield chunk


def _iter_rows(batches: Batches, *columns: str) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch[column].to_pylist() for column in columns))


def _to_record_batch(rows: Iterable[tuple], **types: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(types)))
