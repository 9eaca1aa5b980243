"""Analytics plans over raw topic and Bronze records."""

from pyspark.sql import DataFrame, SparkSession

from editlake.analytics import chains, rankings, raw_events, topic_health
from editlake.operators import bronze, silver
from editlake.sources import datasets


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offsets in each topic partition."""
    return topic_health.offset_gaps(datasets.topic_records(spark, data_dir))


def missed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and duplicate topic events per wiki."""
    return topic_health.missed_events(datasets.read_topic_as_bronze(spark, data_dir))


def partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure data skew across topic partitions."""
    return topic_health.partition_skew(
        bronze.as_text(datasets.topic_records(spark, data_dir))
    )


def ingestion_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event-to-ingestion and ingestion-to-broker latency per hour."""
    return topic_health.ingestion_latency(
        datasets.read_topic_as_bronze(spark, data_dir)
    )


def event_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lateness of out-of-order events in each partition."""
    return topic_health.event_lateness(datasets.read_topic_as_bronze(spark, data_dir))


def bot_share_by_server(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the events removed and missed by the bot filter for each wiki."""
    return raw_events.bot_share_by_server(
        datasets.read_topic_as_bronze(spark, data_dir)
    )


def approx_heavy_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: titles that account for at least 0.2% of the topic's edits."""
    return rankings.heavy_hitter_articles(
        silver.edits(datasets.read_topic_as_bronze(spark, data_dir), ["article_title"])
    )


def page_move_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each page move in the topic to its final title."""
    return chains.page_move_chains(datasets.read_topic_as_bronze(spark, data_dir))


def edits_by_final_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the topic's edits per page, including those made under previous titles."""
    return chains.edits_by_final_title(datasets.read_topic_as_bronze(spark, data_dir))


def bronze_log_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the log actions in Bronze for each wiki."""
    return raw_events.log_actions(datasets.bronze_history(spark, data_dir))


def bronze_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types observed in Bronze, including those outside the declared schema."""
    return raw_events.schema_drift(datasets.bronze_history(spark, data_dir))
