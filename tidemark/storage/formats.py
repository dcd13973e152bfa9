"""Parquet and CSV formats, with the read and write options needed to round-trip a table."""

from dataclasses import dataclass

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.errors import ConfigurationError
from tidemark.schema import Field, Resource
from tidemark.session import configure_session

PARQUET, CSV = "parquet", "csv"
FORMATS = (PARQUET, CSV)

# Parquet codecs allowed in settings.
CODECS = ("snappy", "gzip", "brotli", "zstd", "lz4")
DEFAULT_CODEC, NO_CODEC = "snappy", "none"
# Spark's names for the codecs it can write. It ships without brotli, and its plain "lz4" is a
# deprecated framing that many other readers reject.
WRITABLE_CODECS = {
    NO_CODEC: "none",
    "snappy": "snappy",
    "gzip": "gzip",
    "zstd": "zstd",
    "lz4": "lz4_raw",
}
# Codec suffixes that Spark uses in Parquet file names.
CODEC_SUFFIXES = {"snappy": "snappy", "gzip": "gz", "zstd": "zstd", "lz4": "lz4raw"}

# Use RFC 4180 quoting, preserve text verbatim and write timestamps with microsecond precision.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    # The default, U+0000, would be dropped from values wherever it appears next to a quote.
    "charToEscapeQuoteEscaping": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSxxx",
}
# Booleans are capitalised, and infinity is written as a numeric literal that overflows.
_CSV_FORMATTERS = {
    "boolean": F.initcap,
    "double": lambda text: F.replace(text, F.lit("Infinity"), F.lit("1e999")),
}
# Values may contain line breaks, so a CSV file is not splittable and is read by a single task.
CSV_ROWS_PER_FILE = 500_000


@dataclass(frozen=True)
class FileFormat:
    """A supported combination of output format and compression codec."""

    name: str = PARQUET
    codec: str = DEFAULT_CODEC

    def __post_init__(self) -> None:
        if self.name not in FORMATS:
            raise ConfigurationError(
                f"Unknown format {self.name!r}; use parquet or csv."
            )
        if self.name == CSV and self.codec != NO_CODEC:
            raise ConfigurationError(
                f"CSV is written uncompressed, not with {self.codec!r}."
            )
        if self.codec not in WRITABLE_CODECS:
            raise ConfigurationError(
                f"Spark cannot write {self.codec!r}; use one of {', '.join(WRITABLE_CODECS)}."
            )

    def __str__(self) -> str:
        return f"{self.name}-{self.codec}"

    def place(self, df: DataFrame) -> DataFrame:
        """Set the `output_format` and `compression` columns to this format and codec."""
        format_columns = {
            "output_format": F.lit(self.name),
            "compression": F.lit(self.codec),
        }
        return df.withColumns(format_columns)

    def write(self, df: DataFrame, path: str, *partition_columns: str) -> None:
        """Write `df` to a new folder, partitioned by the given columns and preserving row order."""
        self.writer(df).partitionBy(*partition_columns).save(path)

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer for `df` configured with this format's options."""
        configure_session(df.sparkSession)
        if self.name == PARQUET:
            return df.write.format(PARQUET).option(
                "compression", WRITABLE_CODECS[self.codec]
            )
        strings = {
            name: F.col(name).cast("string")
            for name, dtype in df.dtypes
            if dtype in _CSV_FORMATTERS
        }
        formatted = {
            name: _CSV_FORMATTERS[dtype](strings[name])
            for name, dtype in df.dtypes
            if name in strings
        }
        writer = df.withColumns(formatted).write.format(CSV).options(**_CSV_OPTIONS)
        return writer.option("maxRecordsPerFile", CSV_ROWS_PER_FILE)


def format_csv_line(resource: Resource) -> Column:
    """Format a row's fields as the CSV writer would, without the line terminator."""

    def format_cell(field: Field) -> Column | str:
        formatter = _CSV_FORMATTERS.get(field.type)
        return formatter(F.col(field.name).cast("string")) if formatter else field.name

    return F.to_csv(F.struct(*map(format_cell, resource.fields)), _CSV_OPTIONS)


def create_reader(
    spark: SparkSession, format_name: str, schema: StructType | str
) -> DataFrameReader:
    """Create a reader with an explicit schema. A CSV record that violates it fails the read."""
    reader = spark.read.format(format_name).schema(schema)
    if format_name == PARQUET:
        return reader
    return reader.options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST", enforceSchema=False
    )
