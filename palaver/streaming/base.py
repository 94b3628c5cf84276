"""Base class for streaming jobs, providing checkpointing and exactly-once table updates."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from palaver.session import file_listing_conf, overriding, with_conf_defaults
from palaver.sinks.tables import Batch, Table, TableSet
from palaver.sources.replay import StreamReplay

# Duplicates and late messages can arrive at any time, so no watermark evicts state. Keep it in
# RocksDB rather than on the heap, and upload only the changelog with each batch.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class LiveJob(ABC):
    """A streaming job that stores its results in one folder and resumes from there on restart.

    After an interruption, Spark replays the last micro-batch with the same id. The tables record
    committed batch ids, so each batch is applied exactly once.

    Attributes:
        state_partitions: the number of state store partitions; defaults to the session's
            ``spark.sql.shuffle.partitions``. It cannot change after the first run and the state
            only grows, so size it for the feed's eventual volume.
    """

    TABLES: ClassVar[Mapping[str, Table]]
    state_partitions: int | None = None

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.tables = TableSet(spark, folder, self.TABLES)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the job's stateful streaming transformations. Takes one argument per stream."""
        return stream

    @abstractmethod
    def update(self, batch_df: DataFrame, batch: Batch) -> None:
        """Write the changes from one prepared micro-batch. Evaluate ``batch_df`` only once."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last committed batch."""

    def start(self, *streams: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the job. Keyword arguments are passed to ``DataStreamWriter.trigger``."""
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.tables.folder}/checkpoint")
            .foreachBatch(self._take)
        )
        # A streaming query keeps the configuration it was started with.
        n_partitions = self.state_partitions
        partition_conf = (
            {"spark.sql.shuffle.partitions": str(n_partitions)} if n_partitions else {}
        )
        with with_conf_defaults(self.spark, STATE_STORE_CONF), overriding(
            self.spark, partition_conf
        ):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all available data, then stop."""
        with with_conf_defaults(self.spark, file_listing_conf(self.spark)):
            query = self.start(*streams, availableNow=True)
            try:
                query.awaitTermination()
            finally:
                query.stop()

    def backfill(self, *replays: StreamReplay) -> DataFrame:
        """Replay stored tables through the job, resuming it for each batch, and return the result."""
        streams = [replay.stream() for replay in replays]
        for batch_index in range(len(replays[0].batches)):
            for replay in replays:
                replay.deliver(batch_index)
            self.catch_up(*streams)
        return self.result()

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.tables.has_batch(batch_id):
            # Already committed to the tables, but the batch must still run to advance the state store.
            batch_df.write.format("noop").mode("append").save()
            return
        with self.tables.batch(batch_id) as batch:
            self.update(batch_df, batch)
