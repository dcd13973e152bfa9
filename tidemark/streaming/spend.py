"""Daily maintenance spend from a stream of line versions, where corrections replace amounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.money import amount
from tidemark.operators.latest import VERSION_ORDER, get_max_row_per_key
from tidemark.resources import PO_LINES
from tidemark.session import checkpoint, stage
from tidemark.sources.tables import DataDir, open_tables
from tidemark.storage.batches import KeyedTable
from tidemark.streaming.runner import StreamJob

_LINE_KEY = ["account_id", "po_details_id"]
_DAY_KEY = ["account_id", "repair_day"]
# The source assigns line ids sequentially, so a batch touches only a few id ranges.
_ID_RANGE_BITS = 12


def stream_daily_spend(
    spark: SparkSession, data_dir: DataDir, job: StreamJob | None = None
) -> DataFrame:
    """Maintain line count and spend per account and repair day; return the days that have lines.

    A second table stores the current version of every line. For each line in a batch, the existing
    version is subtracted from the totals and the latest version is added. Both tables are read
    only around the batch's ids and days, and as of before the batch, so replaying a batch is
    idempotent.
    """
    job = job or StreamJob.trial(spark)
    stream = open_tables(spark, data_dir).stored_stream(PO_LINES, job.files_per_batch)
    versions = stream.filter(F.isnotnull("po_details_id")).select(
        *_LINE_KEY,
        *VERSION_ORDER,
        F.to_date("repair_date").alias("repair_day"),
        amount(F.col("po_total_line_cost")).alias("amount"),
    )
    id_range = F.shiftright("po_details_id", _ID_RANGE_BITS)
    day = F.unix_date("repair_day")
    lines = KeyedTable(
        spark, job.path("current_lines"), versions.schema, _LINE_KEY, id_range
    )
    totals = KeyedTable(
        spark,
        job.path("daily_spend"),
        _to_signed_deltas(versions).schema,
        _DAY_KEY,
        day,
    )

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        incoming = stage(get_max_row_per_key(batch, _LINE_KEY, VERSION_ORDER))
        existing = checkpoint(lines.lookup(incoming, before=batch_id))
        latest = checkpoint(
            get_max_row_per_key(
                existing.unionByName(incoming), _LINE_KEY, VERSION_ORDER
            )
        )
        totals.add(
            _to_signed_deltas(latest).unionByName(_to_signed_deltas(existing, -1)),
            batch_id,
        )
        lines.upsert(latest, batch_id)

    job.run("daily_spend", versions, apply_batch)
    total_amount = F.col("amount").cast("double").alias("total_amount")
    return (
        totals.read()
        .filter("line_count > 0")
        .select(*_DAY_KEY, "line_count", total_amount)
    )


def _to_signed_deltas(lines: DataFrame, sign: int = 1) -> DataFrame:
    return lines.select(
        *_DAY_KEY,
        F.lit(sign).cast("bigint").alias("line_count"),
        (sign * F.col("amount")).cast("decimal(38,2)").alias("amount"),
    )
