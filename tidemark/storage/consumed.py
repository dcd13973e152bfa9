"""Track which landed pulls a job has already processed, to avoid parsing pages twice."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import stage
from tidemark.sources.pulls import PULL_KEY, filter_by_pulls
from tidemark.storage.batches import KeyedTable


@contextmanager
def unconsumed(
    responses: DataFrame, folder: str, *settings: str
) -> Iterator[DataFrame]:
    """Yield the responses of new or changed pulls, then mark those pulls as processed.

    Changes are detected with a hash of each pull's response ids, without reading bodies. A pull is
    reprocessed when a late response arrives or one of the `settings` columns changes. Nothing is
    recorded if the `with` block fails, so the block must be idempotent.
    """
    signature = F.xxhash64(
        F.count("*"), F.bit_xor(F.xxhash64("response_id", *settings))
    )
    pulls = responses.groupBy(*PULL_KEY).agg(signature.alias("signature"))
    state = KeyedTable(
        pulls.sparkSession, folder, pulls.schema, [*PULL_KEY], F.col("pull_id")
    )
    changed_pulls = stage(pulls.join(state.read(), pulls.columns, "left_anti"))
    yield filter_by_pulls(responses.drop(*settings), changed_pulls)
    if not changed_pulls.isEmpty():
        state.upsert(changed_pulls, state.next_batch_id())
