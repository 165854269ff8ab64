"""Base classes for streaming jobs: storage layout, startup and exactly-once table updates."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallymill.plans.sizing import session_settings
from tallymill.plans.workspace import scratch_scope
from tallymill.sinks.store import Table, TableStore
from tallymill.sources.tables import literal_table

# Applied to a job's queries unless already set on the session.
_STREAM_DEFAULTS = {
    # State grows with the number of keys, so keep it on disk rather than on the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Merge sessions before the shuffle so a hot key does not overload a single task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# The latest arrival time seen by an ordered job, in microseconds since the Unix epoch.
HIGH_WATERMARK = Table("clock", "latest_time bigint")
MIN_TIMESTAMP = -(2**62)


class OutOfOrderError(ValueError):
    """Raised when a batch contains data for a time range the job has already finalized."""


class StreamJob(ABC):
    """A streaming job that keeps its checkpoints and tables under one path on shared storage."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.store = TableStore(spark, f"{self.path}/tables")

    @abstractmethod
    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the stream writers by name. Names identify checkpoints and must not change."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result for all input processed so far."""

    def start(self, source: DataFrame, **trigger) -> list[StreamingQuery]:
        """Start or resume the job. Keyword arguments are passed to ``DataStreamWriter.trigger``."""
        conf = self.spark.conf
        settings = {
            name: conf.get(name, None) or value
            for name, value in _STREAM_DEFAULTS.items()
        }
        with session_settings(self.spark, settings):
            return [
                (writer.trigger(**trigger) if trigger else writer)
                .option("checkpointLocation", self._checkpoint(name))
                .start()
                for name, writer in self.writers(source).items()
            ]

    def catch_up(self, source: DataFrame) -> "StreamJob":
        """Process all data that has arrived since the last run, then stop."""
        queries = self.start(source, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self

    def folder(self, name: str) -> DataFrame:
        """Read one of the job's append-only output directories, such as ``rejected``."""
        return self.spark.read.parquet(f"{self.path}/{name}")

    def _checkpoint(self, name: str) -> str:
        return f"{self.path}/checkpoints/{name}"

    def _appending(self, df: DataFrame, name: str) -> DataStreamWriter:
        """Build a Parquet append writer. The file sink's metadata log prevents duplicates."""
        return df.writeStream.format("parquet").option("path", f"{self.path}/{name}")

    def _committing(
        self, df: DataFrame, commit_fn: Callable[[DataFrame, int], None]
    ) -> DataStreamWriter:
        """Build an update-mode writer that commits each batch exactly once, versioned by its ID."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            committed_version = self.store.version()
            if batch_id > committed_version:
                with scratch_scope(self.spark):
                    commit_fn(batch_df, batch_id)
            elif batch_id == committed_version:
                # The previous run stopped after the store committed but before Spark did. The batch
                # must still be evaluated to advance the streaming state.
                batch_df.write.format("noop").mode("append").save()
            else:
                raise RuntimeError(
                    f"the checkpoints under {self.path} are older than its tables"
                )

        return df.writeStream.outputMode("update").foreachBatch(process_batch)

    def _upserting(self, agg_df: DataFrame, table: Table) -> DataStreamWriter:
        """Build a writer that upserts the changed rows of a streaming aggregate into a table."""
        return self._committing(
            agg_df,
            lambda df, version: self.store.commit(upsert={table: df}, version=version),
        )


class OrderedStreamJob(StreamJob):
    """A streaming job that finalizes rows once the high watermark shows they cannot change.

    Rows within a batch may be in any order, so process a backlog as one batch or ``replay`` it. A
    batch that arrives too late fails before committing anything.
    """

    def _clock(self) -> int:
        """Return the high watermark: the latest arrival time across committed batches."""
        return (
            MIN_TIMESTAMP
            if self.store.is_new()
            else self.store.read(HIGH_WATERMARK).first()[0]
        )

    def _clock_at(self, watermark: int) -> dict[Table, DataFrame]:
        return {
            HIGH_WATERMARK: literal_table(
                self.spark, [(watermark,)], HIGH_WATERMARK.schema
            )
        }

    def _require_open(
        self, min_time: int | None, cutoff: int, description: str
    ) -> None:
        if min_time is not None and min_time < cutoff:
            raise OutOfOrderError(
                f"{description} came out of order, {timedelta(microseconds=cutoff - min_time)} "
                f"behind what {self.path} holds as final; run the job afresh under a new path"
            )
