"""Base classes for live views: tables that are updated incrementally from the edits on the topic."""

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from editlake.operators import bronze, silver
from editlake.sources.lake import Lake
from editlake.sources.tables import BatchTable, KeyedTable
from editlake.streaming.job import StreamJob, evaluate_and_append


class LiveView(StreamJob):
    """A streaming job that upserts the rows changed by each batch.

    Subclasses declare the Silver columns they read and the ``schema`` and ``keys`` of their table. Most are
    streaming aggregations, which Spark partially aggregates before the shuffle, so hot keys do not cause skew.
    """

    output_mode = "update"
    reads: Sequence[str] = ()
    schema: StructType
    keys: Sequence[str]

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.table = self.open_table(lake.view_path(self.name, "rows"))

    def open_table(self, path: str) -> BatchTable:
        """Return the view's backing table."""
        return KeyedTable(self.spark, path, self.schema, keys=self.keys)

    @abstractmethod
    def transform(self, edits: DataFrame) -> DataFrame:
        """Transform ``edits`` into the stream whose micro-batches are passed to :meth:`write`."""

    def plan(self, source: DataFrame) -> DataFrame:
        return self.transform(silver.edits(bronze.as_text(source), self.reads))

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        evaluate_and_append(self.table, batch_df, batch_id)

    def tables(self) -> Sequence[BatchTable]:
        return [self.table]

    def result(self) -> DataFrame:
        """Return the view as of the last completed batch. Safe to read while the job is running."""
        return self.table.current()


class WindowedView(LiveView):
    """A live view whose state can be bounded by a watermark on broker time.

    By default state is never evicted, so records are counted however late they arrive. Set ``lateness`` to a
    watermark delay such as ``"2 days"`` to evict older state, at the cost of dropping records that arrive later.
    """

    def __init__(self, lake: Lake, lateness: str | None = None):
        super().__init__(lake)
        self.lateness = lateness

    def plan(self, source: DataFrame) -> DataFrame:
        return super().plan(
            source.withWatermark("kafka_timestamp", self.lateness)
            if self.lateness
            else source
        )
