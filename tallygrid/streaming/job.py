"""Base class for streaming jobs: a checkpointed query with exactly-once micro-batch writes."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallygrid.plans.workspace import temporary_checkpoints
from tallygrid.session import override_settings

# Exact results need state that grows with the input, so keep it on disk in RocksDB unless the session overrides this.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under one ``folder``.

    Spark replays an interrupted micro-batch with the same input and batch ID. Each batch produces one version of
    the job's tables, derived from earlier versions, and existing versions are never rewritten. Writes are therefore
    idempotent, and restarting a job on the same folder resumes it without losing or double-counting input.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operators."""
        return stream

    @abstractmethod
    def store(self, batch: DataFrame, version: int) -> None:
        """Write one prepared micro-batch to the job's tables. Versions start at 1; 0 is reserved for initial data.

        Streaming state is committed when the batch is evaluated. A stateful job must therefore call ``checkpoint``
        first, which evaluates the batch exactly once, even if the tables already have this version.
        """

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result as of the last stored micro-batch."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval`` if given, or else stopping after all available input."""
        writer = self.prepare(stream).writeStream.foreachBatch(self._store_batch)
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        defaults = {
            key: value
            for key, value in STATE_STORE_CONFIG.items()
            if self.spark.conf.get(key, None) is None
        }
        with override_settings(self.spark, defaults):
            return writer.option(
                "checkpointLocation", f"{self.folder}/checkpoint"
            ).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        self.start(stream).awaitTermination()
        return self.result()

    def _store_batch(self, batch: DataFrame, batch_id: int) -> None:
        with temporary_checkpoints():
            self.store(batch, batch_id + 1)
