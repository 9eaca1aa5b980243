"""Plans that ingest and analyze the captured feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editlake.analytics.topic_health import with_key_position
from editlake.functions.clock import format_iso_timestamp
from editlake.operators import feed
from editlake.plans import create_lake
from editlake.sources import datasets
from editlake.sources.topic import FolderTopic
from editlake.streaming import system
from editlake.streaming.ingest import FeedIngest, replay_in_order


def feed_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the captured feed into one row per frame, including heartbeats."""
    return feed.frames(datasets.feed_captures(spark, data_dir)).drop(
        "connection_id", "received_at"
    )


def feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed into a file-backed topic and return the record published for each frame."""
    lake = create_lake(spark, "feed-ingest")
    topic = FolderTopic(spark, lake.paths.topic)
    FeedIngest(lake, topic).catch_up(datasets.read_feed_stream(spark, data_dir))
    return topic.records.read().select(
        "capture_id",
        "frame_no",
        F.col("key_bytes").cast("string").alias("record_key"),
        format_iso_timestamp("kafka_timestamp").alias("ingestion_timestamp"),
        F.col("value_bytes").cast("string").alias("record_value"),
    )


def feed_ordered_replay(
    spark: SparkSession, data_dir: str, partitions: int = 8
) -> DataFrame:
    """Replay the stored feed in capture order and return each record's position within its key (the title)."""
    topic = FolderTopic(
        spark, create_lake(spark, "ordered-replay").paths.topic, partitions=partitions
    )
    replay_in_order(datasets.feed_captures(spark, data_dir), topic)
    key = F.col("key_bytes").cast("string").alias("record_key")
    return with_key_position(
        topic.records.read().select(
            "capture_id", "frame_no", key, "kafka_partition", "kafka_offset"
        )
    )


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected frames to the quarantine table and return the table."""
    quarantine = create_lake(spark, "feed-quarantine").feed_quarantine
    quarantine.append(
        feed.rejected_frames(_load_classified_frames(spark, data_dir)), batch_id=0
    )
    return quarantine.current()


def feed_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute health metrics for each feed connection."""
    return feed.connection_stats(datasets.feed_captures(spark, data_dir))


def feed_disconnections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals with no open feed connection."""
    return feed.disconnections(datasets.feed_captures(spark, data_dir))


def feed_progress_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cumulative sent and rejected counts after every 100 sent frames."""
    return feed.progress_reports(_load_classified_frames(spark, data_dir))


def feed_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end, from the feed through the topic and all layers, and return summary metrics."""
    lake = create_lake(spark, "feed-to-dashboard")
    topic = FolderTopic(spark, lake.paths.topic)
    system.catch_up(lake, topic, datasets.read_feed_stream(spark, data_dir))
    return system.summarize_pipeline(lake, topic)


def _load_classified_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.classify_frames(feed.frames(datasets.feed_captures(spark, data_dir)))
