"""Live views of edit volume."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editlake.functions import sketches
from editlake.functions.clock import MINUTE, is_plausible_epoch, floor_timestamp
from editlake.functions.edits import all_not_null, net_size_change
from editlake.schemas import BINARY, LONG, STRING, TIMESTAMP, columns
from editlake.sources.lake import Lake
from editlake.sources.tables import KeyedTable
from editlake.streaming.view import LiveView, WindowedView


class MinuteCounts(WindowedView):
    """Counts edits per minute of broker time, as running totals that need no further aggregation."""

    name = "minute_counts"
    schema = columns(minute=TIMESTAMP, edits_per_minute=LONG)
    keys = ("minute",)

    def transform(self, edits: DataFrame) -> DataFrame:
        counts = edits.groupBy(F.window("kafka_timestamp", "1 minute")).count()
        return counts.select("window.start", "count").toDF(*self.schema.names)


class EventTimeMinutes(LiveView):
    """Counts edits per minute of event time, and how many of them were published more than a minute late."""

    name = "event_time_minutes"
    reads = ("event_timestamp",)
    schema = columns(minute=TIMESTAMP, edits=LONG, late_edits=LONG)
    keys = ("minute",)

    def transform(self, edits: DataFrame) -> DataFrame:
        event_time = F.timestamp_seconds("event_timestamp")
        is_late = F.col("kafka_timestamp") > F.timestamp_seconds(
            F.col("event_timestamp") + MINUTE
        )
        return (
            edits.filter(is_plausible_epoch("event_timestamp"))
            .groupBy(floor_timestamp(event_time, MINUTE).alias("minute"))
            .agg(F.count("*").alias("edits"), F.count_if(is_late).alias("late_edits"))
        )


class SlidingServerCounts(WindowedView):
    """Computes each wiki's edit count and net size change over ten-minute windows that slide every five minutes."""

    name = "sliding_server_counts"
    reads = ("server_name", "size_change")
    schema = columns(
        server_name=STRING,
        window_start=TIMESTAMP,
        window_end=TIMESTAMP,
        edits=LONG,
        size_delta=LONG,
    )
    keys = ("server_name", "window_start")

    def transform(self, edits: DataFrame) -> DataFrame:
        return (
            edits.filter(all_not_null("server_name"))
            .groupBy(
                "server_name", F.window("kafka_timestamp", "10 minutes", "5 minutes")
            )
            .agg(F.count("*").alias("edits"), net_size_change().alias("size_delta"))
            .withColumns(
                {
                    "window_start": F.col("window.start"),
                    "window_end": F.col("window.end"),
                }
            )
        )


class UniqueCounts(WindowedView):
    """Computes approximate distinct counts of titles and editors, per hour and overall.

    Each hour stores two fixed-size sketches instead of the raw values. As on the dashboard, edits with a null
    title count as one article.
    """

    name = "unique_counts"
    reads = ("article_title", "editor_name")
    schema = columns(hour_start=TIMESTAMP, edits=LONG, articles=BINARY, editors=BINARY)
    keys = ("hour_start",)

    def transform(self, edits: DataFrame) -> DataFrame:
        hourly_df = edits.groupBy(F.window("kafka_timestamp", "1 hour")).agg(
            F.count("*").alias("edits"),
            sketches.build_sketch("article_title", count_null=True).alias("articles"),
            sketches.build_sketch("editor_name").alias("editors"),
        )
        return hourly_df.withColumn("hour_start", F.col("window.start"))

    def result(self) -> DataFrame:
        """Return one row per hour, plus a grand total row with a null ``hour_start``."""
        hourly_df = self.table.current()
        total_df = hourly_df.agg(
            F.coalesce(F.sum("edits"), F.lit(0)).alias("edits"),
            sketches.merge_sketches("articles").alias("articles"),
            sketches.merge_sketches("editors").alias("editors"),
        )
        return hourly_df.unionByName(total_df, allowMissingColumns=True).select(
            "hour_start",
            "edits",
            sketches.estimate_distinct("articles").alias("unique_articles"),
            sketches.estimate_distinct("editors").alias("unique_editors"),
        )


class ClosedMinutes(WindowedView):
    """Emits each minute's final edit count once, when broker time has passed the end of the minute by ``lateness``.

    Only open windows are kept in state. Spark's metric for rows dropped by the watermark counts pre-aggregated
    rows, not input records, so each batch also records how many edits arrived for each minute. Any excess over the
    final count was dropped as late data. The row with a null ``minute`` stores the watermark used by the last
    batch, which also closes minutes that had no on-time edits.
    """

    name = "closed_minutes"
    output_mode = "append"
    schema = columns(
        minute=TIMESTAMP,
        final_edits=LONG,
        arrived_edits=LONG,
        last_sent=TIMESTAMP,
        watermark=TIMESTAMP,
    )
    keys = ("minute",)

    def __init__(self, lake: Lake, lateness: str = "10 minutes"):
        super().__init__(lake, lateness)

    def open_table(self, path: str) -> KeyedTable:
        return KeyedTable(
            self.spark, path, self.schema, keys=self.keys, fold=_merge_minute_column
        )

    def plan(self, source: DataFrame) -> DataFrame:
        # Only edits advance this view's watermark, so that it can be derived from the stored rows.
        return LiveView.plan(self, source)

    def transform(self, edits: DataFrame) -> DataFrame:
        final_counts = (
            edits.withWatermark("kafka_timestamp", self.lateness)
            .groupBy(F.window("kafka_timestamp", "1 minute"))
            .count()
            .select(
                F.col("window.start").alias("minute"),
                F.col("count").alias("final_edits"),
            )
        )
        arrivals = edits.select(
            floor_timestamp("kafka_timestamp", MINUTE), F.lit(1), "kafka_timestamp"
        )
        return final_counts.unionByName(
            arrivals.toDF("minute", "arrived_edits", "last_sent"),
            allowMissingColumns=True,
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        totals = batch_df.groupBy("minute").agg(
            *(_merge_minute_column(name).alias(name) for name in batch_df.columns[1:])
        )
        # Evaluate the interval at the Unix epoch, so that a day is 24 hours even if the session time zone observes DST.
        offset_micros = F.unix_micros(
            F.timestamp_micros(F.lit(0)) - F.lit(self.lateness).cast("interval")
        )
        watermark = F.timestamp_micros(
            F.unix_micros(F.max("last_sent")) + offset_micros
        ).alias("watermark")
        super().write(
            totals.unionByName(
                self.table.unmerged().agg(watermark), allowMissingColumns=True
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        """Return each minute that has edits, with its final and late counts if closed, or its running count if open."""
        stored_df = self.table.unmerged()
        watermark_passed = (
            F.col("minute") + F.expr("INTERVAL 1 MINUTE")
            <= stored_df.agg(F.max("watermark")).scalar()
        )
        is_closed = all_not_null("final_edits") | F.coalesce(
            watermark_passed, F.lit(False)
        )
        minutes = self.table.merge(stored_df.filter(all_not_null("minute"))).withColumn(
            "closed", is_closed
        )
        edit_count = F.when(
            F.col("closed"), F.coalesce("final_edits", F.lit(0))
        ).otherwise(F.col("arrived_edits"))
        return minutes.select(
            "minute",
            "closed",
            edit_count.alias("edits"),
            (F.col("arrived_edits") - edit_count).alias("too_late_edits"),
        )


def _merge_minute_column(name: str) -> Column:
    """Return the merge aggregate for a :class:`ClosedMinutes` column: sum for counts, max for timestamps."""
    return F.sum(name) if name.endswith("edits") else F.max(name)
