"""Base classes for streaming jobs: output folder, checkpointing and query startup."""

from abc import ABC, abstractmethod
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tablewarden.operators.ordering import get_last_row_per_key
from tablewarden.session import session_defaults, session_settings
from tablewarden.storage.scratch import Staging
from tablewarden.storage.versioned import MERGE_NUMBER, MergedTable

STATE_PARTITIONS = 512
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_START_LOCK = Lock()

# Jobs never drop late rows, so state is never evicted. RocksDB keeps it off the heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def batch_label(batch_id: int) -> str:
    """Return the idempotency label for a micro-batch's writes, used to detect replays."""
    return f"batch_{batch_id}"


class StreamJob(ABC):
    """A job that writes a stream to tables under `folder`, exactly once across restarts."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        # Materializes static tables so they are not recomputed for each micro-batch.
        self._snapshots = Staging(spark)

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(
        self, stream_df: DataFrame, state_partitions: int | None = None, **trigger
    ) -> StreamingQuery:
        """Start or resume the job. Without a `trigger`, process the available data and stop.

        `state_partitions` cannot change after the first start, so size it for future state growth.
        It defaults to the session's shuffle partitions if set, otherwise `STATE_PARTITIONS`.
        """
        session_partitions = self.spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None)
        shuffle_conf = {
            _SHUFFLE_PARTITIONS_KEY: str(
                state_partitions or session_partitions or STATE_PARTITIONS
            )
        }
        # These settings are session-wide, so jobs must not start concurrently in one session.
        with _START_LOCK, session_settings(self.spark, shuffle_conf):
            writer = self._writer(stream_df).option(
                "checkpointLocation", f"{self.folder}/checkpoint"
            )
            with session_defaults(self.spark, _STATE_STORE_SETTINGS):
                return writer.trigger(**(trigger or {"availableNow": True})).start()

    def catch_up(
        self, stream_df: DataFrame, state_partitions: int | None = None
    ) -> DataFrame:
        """Process all available data and return the `result`."""
        with self._snapshots:
            self.start(stream_df, state_partitions).awaitTermination()
        return self.result()


class AggregationJob(StreamJob):
    """A job that maintains running aggregates, grouped by `KEY`, in the table `folder/counts`.

    Each micro-batch upserts only the rows that changed.
    """

    KEY: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.counts = MergedTable(
            spark,
            f"{folder}/counts",
            lambda df: get_last_row_per_key(df, self.KEY, [MERGE_NUMBER]),
        )

    @abstractmethod
    def _counts(self, stream_df: DataFrame) -> DataFrame:
        """Build the streaming aggregation."""

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
            if self.counts.has(batch_label(batch_id)):
                # A replayed batch must still be consumed for Spark to commit its state.
                updates_df.write.format("noop").mode("append").save()
            else:
                self.counts.merge(updates_df, batch_label(batch_id))

        return (
            self._counts(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(upsert_batch)
        )

    def result(self) -> DataFrame:
        """Return the current aggregates."""
        return self.counts.read()
