"""As-of join: match each event to the observations nearest to it in time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ordering import with_window_columns


def join_as_of(
    events: DataFrame,
    observations: DataFrame,
    keys: Sequence[str],
    *,
    event_id: str,
    event_time: str,
    observed_time: str,
    look_ahead: bool = False,
) -> DataFrame:
    """Add a `before` struct with the latest observation for the key at or before the event time.

    With `look_ahead`, also add `after`, the earliest observation at or after that time. Either is
    null if there is no match. Observations must be unique per join key and timestamp, and must not
    have null keys or timestamps.

    Both inputs are unioned into one timeline, so the cost scales with the sum of their sizes
    rather than the product.
    """
    value_cols = [name for name in observations.columns if name not in keys]
    observation_structs = observations.select(
        *keys,
        F.col(observed_time).alias(event_time),
        F.struct(*value_cols).alias("observation"),
    )
    observation = F.col("observation")
    # Observations have a null event id, so they sort before events with the same timestamp.
    timeline = with_window_columns(
        events.unionByName(observation_structs, allowMissingColumns=True),
        keys,
        [event_time, event_id],
        before={"before": observation},
        after={"after": observation} if look_ahead else None,
    )
    joined = timeline.filter(observation.isNull()).drop("observation")
    if not look_ahead:
        return joined
    time, before = F.col(event_time), F.col("before")
    after = F.when(before[observed_time] == time, before).when(
        time.isNotNull(), F.col("after")
    )
    return joined.withColumn("after", after)
