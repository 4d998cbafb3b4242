"""Base class for streaming jobs that commit each micro-batch to a store exactly once."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reachbook.storage.folders import scratch_scope
from reachbook.storage.store import Store, Table, TableWriter


class StreamJob(ABC):
    """Incrementally loads a stream into the tables at ``path`` and resumes after a restart.

    The checkpoint is stored at ``<path>/_progress``. The micro-batch ID is used as the load number,
    which makes writes idempotent when Spark replays a batch after a failure. The store is compacted
    every ``compact_every`` loads to keep reads cheap.
    """

    TABLES: Mapping[str, Table]
    OUTPUT_MODE = "append"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        compact_every: int = 100,
        private: str | None = None,
    ) -> None:
        self.store = Store(spark, path, self.TABLES, private)
        self.compact_every = compact_every

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Define the streaming transformations whose output is passed to :meth:`apply`.

        Spark does not prune columns across ``foreachBatch``, so drop unused columns here.
        """
        return stream

    @abstractmethod
    def apply(self, batch_df: DataFrame, write: TableWriter) -> None:
        """Write one micro-batch's changes. Store reads still return the state before this batch."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result as of the last committed micro-batch."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or ``availableNow``."""
        writer = self.prepare(stream).writeStream.outputMode(self.OUTPUT_MODE)
        writer = writer.trigger(
            **({"processingTime": every} if every else {"availableNow": True})
        )
        writer = writer.option("checkpointLocation", f"{self.store.path}/_progress")
        return writer.foreachBatch(self._load).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream).awaitTermination()
        return self.read()

    def _load(self, batch_df: DataFrame, micro_batch_id: int) -> None:
        if micro_batch_id <= self.store.last_load():
            # The batch is already committed, but stateful operators must run to save their state.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(self.store.spark), self.store.load(micro_batch_id) as write:
            self.apply(batch_df, write)
        if (micro_batch_id + 1) % self.compact_every == 0:
            self.store.compact()
