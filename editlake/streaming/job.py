"""Common streaming job infrastructure: checkpoints, triggers, batch IDs and state store configuration."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from editlake.session import is_local, unless_set
from editlake.sources import storage
from editlake.sources.lake import Lake
from editlake.sources.scratch import force_evaluation
from editlake.sources.tables import BatchTable

# RocksDB keeps state on executor disk rather than on the heap. Changelog checkpointing uploads only each batch's changes.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Base class for jobs that define a streaming plan and write each of its micro-batches."""

    name: str
    output_mode = "append"

    def __init__(self, lake: Lake):
        self.lake = lake
        self.spark = lake.spark

    @abstractmethod
    def plan(self, source: DataFrame) -> DataFrame:
        """Build the streaming transformation of ``source``."""

    @abstractmethod
    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. After a crash, this is called again with the same batch."""

    @abstractmethod
    def tables(self) -> Sequence[BatchTable]:
        """Return the tables that :meth:`write` appends to."""

    def start(
        self, source: DataFrame, every_seconds: int | None = None
    ) -> StreamingQuery:
        """Start or resume the job with a trigger interval of ``every_seconds``. If unset, run until caught up."""
        checkpoint = self.lake.checkpoint(self.name)
        first_batch_id = self._first_batch_id(checkpoint)
        trigger = (
            {"processingTime": f"{every_seconds} seconds"}
            if every_seconds
            else {"availableNow": True}
        )
        writer = self.plan(source).writeStream.trigger(**trigger)
        writer = writer.foreachBatch(
            lambda batch_df, epoch_id: self.write(batch_df, first_batch_id + epoch_id)
        )
        with unless_set(self.spark, _get_stream_defaults(self.spark)):
            return writer.start(
                outputMode=self.output_mode, checkpointLocation=checkpoint
            )

    def catch_up(self, source: DataFrame) -> None:
        """Process all data available in ``source`` since the last checkpoint, then return."""
        query = self.start(source)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _first_batch_id(self, checkpoint: str) -> int:
        """Return the starting batch ID for this checkpoint.

        Spark numbers batches from 0 for every new checkpoint, so new batches would be mistaken for replays of
        those already in the tables. To avoid this, the first unused ID is recorded when the checkpoint is created.
        """
        if recorded_ids := storage.list_partition_values(
            self.spark, checkpoint, "first_batch_id"
        ):
            return recorded_ids[0]
        for table in self.tables():
            table.give_up_unfinished()
        first_batch_id = max(table.next_batch_id() for table in self.tables())
        storage.create_dir(
            self.spark,
            storage.join_path(checkpoint, f"first_batch_id={first_batch_id}"),
        )
        return first_batch_id


def evaluate_and_append(table: BatchTable, df: DataFrame, batch_id: int) -> None:
    """Append a batch. If a replay finds it already written, evaluate it anyway to update its state or metrics."""
    if not table.append(df, batch_id):
        force_evaluation(df)


def _get_stream_defaults(spark: SparkSession) -> dict[str, str]:
    """Return the default configs that a query picks up at startup. Values set on the session take precedence."""
    if not is_local(spark):
        return _STATE_DEFAULTS
    # Spark never coalesces state partitions, and 200 state stores would keep one machine busy for a whole trigger.
    return {
        **_STATE_DEFAULTS,
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
    }
