"""Base class for streaming jobs, providing checkpointing and exactly-once micro-batch commits."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from edgewise.plans.scratch import Stored, scratch_scope, store
from edgewise.sources.versioned import Version, VersionedTables

# Applied only where the session has no value set. State is kept on disk because it may exceed the heap.
# No-data micro-batches are disabled because no result depends on a watermark.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and result tables under one directory.

    Spark replays unfinished micro-batches, and writes are skipped for batches that are already committed. A job
    can therefore be stopped at any time and restarted from the same directory.
    """

    def __init__(self, spark: SparkSession, job_dir: str):
        self.spark = spark
        self.tables = VersionedTables(spark, f"{job_dir}/tables")
        self._checkpoint = f"{job_dir}/checkpoint"

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Aggregations run in update mode and emit only changed rows."""

    @abstractmethod
    def absorb(self, batch: Stored, draft: Version) -> None:
        """Update the tables with one non-empty micro-batch of the transformed stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last committed micro-batch."""

    def unseen(self, batch: Stored, draft: Version) -> Stored:
        """Return the rows to process. Override to deduplicate a source that redelivers records."""
        return batch

    def batch_metrics(self) -> dict[str, Column]:
        """Return the aggregate expressions to compute on each micro-batch for use in ``absorb``."""
        return {}

    def start(
        self,
        stream: DataFrame,
        interval: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval`` or, if omitted, until all available input is processed.

        The first run fixes the number of state ``partitions``, which defaults to the session's shuffle partitions.
        """
        writer = (
            self.transform(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._take_batch)
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        session = stream.sparkSession
        settings = {
            name: value
            for name, value in STREAM_DEFAULTS.items()
            if session.conf.get(name, None) is None
        }
        if partitions:
            settings["spark.sql.shuffle.partitions"] = str(partitions)
        with _override_settings(session, settings):
            return writer.option("checkpointLocation", self._checkpoint).start()

    def catch_up(self, stream: DataFrame, partitions: int | None = None) -> None:
        """Process everything that has arrived since the last run, then stop."""
        self.start(stream, partitions=partitions).awaitTermination()

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Even an already committed batch must be evaluated, or the state store would not advance.
        with scratch_scope():
            batch = store(batch_df, **self.batch_metrics()).in_session(self.spark)
            with self.tables.commit() as draft:
                if batch.count and batch_id > draft.stream_batch:
                    draft.stream_batch = batch_id
                    if (new_records := self.unseen(batch, draft)).count:
                        self.absorb(new_records, draft)


@contextmanager
def _override_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings. A query copies them at startup, so restoring them is safe."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
