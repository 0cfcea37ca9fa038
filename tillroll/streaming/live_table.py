"""Query lifecycle and exactly-once micro-batch processing shared by all live tables."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillroll.sinks.versioned import VersionedTable
from tillroll.storage import files


def stream_writer(
    df: DataFrame, checkpoint_path: str, interval: str | None
) -> DataStreamWriter:
    """Build a writer that triggers every ``interval`` (e.g. "5 minutes"), else ``availableNow``."""
    writer = df.writeStream.option("checkpointLocation", checkpoint_path)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer.trigger(availableNow=True)


def await_all(*queries: StreamingQuery) -> None:
    """Wait for the queries to terminate, stopping them all on failure or interruption."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


class LiveTable(ABC):
    """Base class for tables updated incrementally from the receipt line stream.

    ``path`` holds the table and the stream's checkpoint, which must stay in sync: the table records
    its last committed micro-batch so that it can skip a batch Spark replays after a restart.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition: Column | None = None,
    ):
        self.stored = VersionedTable(spark, f"{path}/table", schema, partition)
        self._checkpoint = f"{path}/checkpoint"

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Filter and project the stream before batching, so that Spark can prune the scan."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch of prepared rows to the table. Must be idempotent."""

    def read(self) -> DataFrame:
        """Return the current result."""
        return self.stored.read()

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, resuming from any checkpoint. See ``stream_writer`` for triggers."""
        if self.stored.version and not files.exists(
            stream_df.sparkSession, self._checkpoint
        ):
            raise RuntimeError(
                f"the table cannot be continued without {self._checkpoint}"
            )
        writer = stream_writer(self.prepare(stream_df), self._checkpoint, interval)
        return writer.foreachBatch(self._apply_in_turn).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the current result."""
        await_all(self.start(stream_df))
        return self.read()

    def _apply_in_turn(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id and not self.stored.has_reached(batch_id - 1):
            raise RuntimeError(
                f"the table lacks batches that {self._checkpoint} has passed"
            )
        self.apply(batch_df, batch_id)
