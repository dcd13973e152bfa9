"""Landing folders for raw responses, including malformed ones, and their request metadata.

A folder named `*.parquet` uses Parquet, so it can serve as a data folder's `api_pages` table. Any
other folder uses JSON Lines partitioned by resource, with the body as a string, which fetchers
outside Spark can also write.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.session import configure_session, create_empty_df
from tidemark.sources.tables import RESPONSE_SCHEMA

_JSON_OPTIONS = {"format": "json", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
_PARQUET_OPTIONS = {"format": "parquet"}


def land_responses(responses: DataFrame, folder: str) -> None:
    """Append responses to a landing folder."""
    configure_session(responses.sparkSession)
    writer = responses.select(*StructType.fromDDL(RESPONSE_SCHEMA).names).write
    options = _get_format_options(folder)
    if options is _JSON_OPTIONS:
        writer = writer.partitionBy("resource")
    writer.save(folder, mode="append", **options)


def read_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Read all responses in a landing folder. A malformed line fails the job."""
    reader = configure_session(spark).read.schema(RESPONSE_SCHEMA)
    return reader.load(folder, mode="FAILFAST", **_get_format_options(folder))


def stream_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Read a landing folder as a stream. The folder must already contain responses."""
    reader = configure_session(spark).readStream.schema(RESPONSE_SCHEMA)
    return reader.load(folder, mode="FAILFAST", **_get_format_options(folder))


def get_last_landed_ids(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Return the maximum pull id and response id in a landing folder, creating it if needed."""
    land_responses(create_empty_df(spark, RESPONSE_SCHEMA), folder)
    max_ids = (
        read_landing(spark, folder).agg(F.max("pull_id"), F.max("response_id")).first()
    )
    return max_ids[0] or 0, max_ids[1] or 0


def _get_format_options(folder: str) -> dict[str, str]:
    return (
        _PARQUET_OPTIONS if folder.rstrip("/").endswith(".parquet") else _JSON_OPTIONS
    )
