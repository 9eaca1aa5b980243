"""Live views of editors."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from editlake.functions.edits import all_not_null, net_size_change
from editlake.operators.narrowing import prefilter_by_keys
from editlake.schemas import (
    LONG,
    PAGE_KEY,
    KAFKA_ORDER_COLUMNS,
    STRING,
    TIMESTAMP,
    columns,
)
from editlake.sources.lake import Lake
from editlake.sources.scratch import cached
from editlake.sources.tables import BatchTable
from editlake.streaming.view import LiveView, WindowedView


class EditorSessions(WindowedView):
    """Per-editor sessions, which end after more than 30 minutes of inactivity.

    Edits in the same 30-minute tumbling window always belong to one session. The job stores an aggregate per editor
    and window, and sessionizes those on read. A late edit updates a single aggregate, even if it merges two
    sessions, and each editor has at most 48 rows per day.
    """

    name = "editor_sessions"
    reads = ("editor_name", "size_change")
    schema = columns(
        editor_name=STRING,
        slot_start=TIMESTAMP,
        first_edit=TIMESTAMP,
        last_edit=TIMESTAMP,
        edits=LONG,
        size_delta=LONG,
    )
    keys = ("editor_name", "slot_start")
    idle_time = "30 minutes"

    def transform(self, edits_df: DataFrame) -> DataFrame:
        return (
            edits_df.filter(all_not_null("editor_name"))
            .groupBy("editor_name", F.window("kafka_timestamp", self.idle_time))
            .agg(
                F.min("kafka_timestamp").alias("first_edit"),
                F.max("kafka_timestamp").alias("last_edit"),
                F.count("*").alias("edits"),
                net_size_change().alias("size_delta"),
            )
            .withColumn("slot_start", F.col("window.start"))
        )

    def result(self) -> DataFrame:
        """Return one row per session, including open sessions."""
        editor_window = Window.partitionBy("editor_name").orderBy("slot_start")
        session_expiry = F.lag("last_edit").over(editor_window) + F.expr(
            f"INTERVAL {self.idle_time}"
        )
        return (
            self.table.current()
            .withColumn("after_pause", F.col("first_edit") > session_expiry)
            .withColumn("session", F.count_if("after_pause").over(editor_window))
            .groupBy("editor_name", "session")
            .agg(
                F.min("first_edit").alias("session_start"),
                F.max("last_edit").alias("session_end"),
                F.sum("edits").alias("edits"),
                F.try_sum("size_delta").alias("size_delta"),
            )
            .drop("session")
        )


class FirstTimeEditors(LiveView):
    """Editors seen on the topic but not in the stored history, with their first edit.

    :meth:`seed` stores the distinct editor names from the history. Edits are aggregated per editor before the
    anti-join against those names, so both sides have one row per join key. For a small batch, the stored names
    are scanned without being shuffled.
    """

    name = "first_time_editors"
    reads = ("editor_name", *PAGE_KEY)
    schema = columns(
        editor_name=STRING,
        first_seen=TIMESTAMP,
        server_name=STRING,
        article_title=STRING,
        edits=LONG,
    )
    keys = ("editor_name",)

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.known = BatchTable(
            self.spark, lake.view_path(self.name, "known"), columns(editor_name=STRING)
        )

    def seed(self, silver_history_df: DataFrame) -> None:
        """Store the known editors. Subsequent calls are no-ops, so a growing history does not exclude new editors."""
        self.known.append(
            silver_history_df.filter(all_not_null("editor_name"))
            .select("editor_name")
            .distinct(),
            0,
        )

    def transform(self, edits_df: DataFrame) -> DataFrame:
        return (
            edits_df.filter(all_not_null("editor_name"))
            .groupBy("editor_name")
            .agg(
                F.min(F.struct(*KAFKA_ORDER_COLUMNS, *PAGE_KEY)).alias("first"),
                F.count("*").alias("edits"),
            )
            .select("editor_name", "first.*", "edits")
            .withColumnRenamed("kafka_timestamp", "first_seen")
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        # Prefiltering counts the batch, which updates the state store even if a replay skips the write.
        with cached(batch_df) as editors_df:
            known_editors_df = prefilter_by_keys(
                self.known.current(), editors_df, self.keys
            )
            self.table.append(
                editors_df.join(known_editors_df, "editor_name", "left_anti"), batch_id
            )
