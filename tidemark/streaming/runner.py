"""Run a streaming query with `foreachBatch`, checkpointing so that it can resume."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import configure_session, new_scratch_path


@dataclass(frozen=True)
class StreamJob:
    """A streaming job's trigger settings and the folder for its checkpoints and tables.

    With an `interval`, such as "1 minute", the job runs until stopped. Without one, it processes
    all available data and returns; a later job with the same folder resumes from the checkpoint.
    """

    folder: str
    interval: str | None = None
    files_per_batch: int | None = None

    @classmethod
    def trial(cls, spark: SparkSession) -> "StreamJob":
        """Create a job in a new scratch folder, so that it starts from the first landed file."""
        return cls(new_scratch_path(spark, "stream"))

    def path(self, name: str) -> str:
        """Return the path of one of the job's tables."""
        return f"{self.folder}/{name}"

    def run(
        self, name: str, stream: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> None:
        """Call `handler(rows, batch_id)` with the new or updated rows of each micro-batch.

        The last batch may be replayed on restart. Streams with different names can share a folder.
        """
        configure_session(stream.sparkSession)
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode("update")
            .foreachBatch(handler)
            .trigger(**trigger)
        )
        writer.start(
            checkpointLocation=self.path(f"progress/{name}")
        ).awaitTermination()
