"""Plans that stream the whole topic through a live view and return its result."""

from pyspark.sql import DataFrame, SparkSession

from editlake.operators import gold
from editlake.plans import create_lake
from editlake.sources import datasets
from editlake.streaming.articles import (
    ArticleBursts,
    ArticleTotals,
    HourlyTopArticles,
    PageState,
)
from editlake.streaming.dedup import DeduplicatedEdits
from editlake.streaming.editors import EditorSessions, FirstTimeEditors
from editlake.streaming.followups import NewPageFollowups
from editlake.streaming.traffic import (
    ClosedMinutes,
    EventTimeMinutes,
    MinuteCounts,
    SlidingServerCounts,
    UniqueCounts,
)
from editlake.streaming.view import LiveView
from editlake.streaming.widening import WideSilver


def stream_minute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count edits per minute of broker time using a stateful window aggregation."""
    return _run_live_view(MinuteCounts, spark, data_dir)


def live_event_time_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count edits and late arrivals per minute of event time."""
    return _run_live_view(EventTimeMinutes, spark, data_dir)


def live_closed_minutes(
    spark: SparkSession, data_dir: str, batches: int = 6
) -> DataFrame:
    """Return per-minute counts finalized by a ten-minute watermark, along with the late edits they missed.

    The topic is replayed in ``batches`` micro-batches. The watermark only advances between batches, so more batches
    cause more out-of-order edits to count as late. A live job runs one batch per trigger.
    """
    view = ClosedMinutes(create_lake(spark, ClosedMinutes.name))
    for stream_df in datasets.build_replay_streams(spark, data_dir, batches):
        view.catch_up(stream_df)
    return view.result()


def live_sliding_server_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each wiki's activity over ten-minute sliding windows."""
    return _run_live_view(SlidingServerCounts, spark, data_dir)


def approx_unique_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct title and editor counts, per hour and overall."""
    return _run_live_view(UniqueCounts, spark, data_dir)


def live_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's edits with redelivered events deduplicated."""
    return _run_live_view(DeduplicatedEdits, spark, data_dir)


def live_page_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest known state of each page."""
    return _run_live_view(PageState, spark, data_dir)


def live_hourly_top_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most edited titles per hour."""
    return _run_live_view(HourlyTopArticles, spark, data_dir)


def live_article_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages changed by several editors within ten minutes."""
    return _run_live_view(ArticleBursts, spark, data_dir)


def live_new_page_followups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each new page to the edits other editors made within an hour of its creation."""
    return _run_live_view(NewPageFollowups, spark, data_dir)


def live_editor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each editor's edits."""
    return _run_live_view(EditorSessions, spark, data_dir)


def live_first_time_editors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find editors who appear in the topic but not in the stored Silver table."""
    view = FirstTimeEditors(create_lake(spark, FirstTimeEditors.name))
    view.seed(datasets.silver_history(spark, data_dir))
    view.catch_up(datasets.read_topic_stream(spark, data_dir))
    return view.result()


def gold_article_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed per-title totals from the stored partial aggregates, upsert the topic's edits and return the totals."""
    view = ArticleTotals(create_lake(spark, ArticleTotals.name))
    view.seed(datasets.read_partials(spark, data_dir, gold.ARTICLES))
    view.catch_up(datasets.read_topic_stream(spark, data_dir))
    return view.result()


def silver_schema_upgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add three columns to Silver, backfilled from Bronze for stored edits and parsed from the topic for new ones."""
    view = WideSilver(create_lake(spark, WideSilver.name))
    view.seed(
        datasets.silver_history(spark, data_dir),
        datasets.bronze_history(spark, data_dir),
    )
    view.catch_up(datasets.read_topic_stream(spark, data_dir))
    return view.result()


def _run_live_view(
    kind: type[LiveView], spark: SparkSession, data_dir: str
) -> DataFrame:
    view = kind(create_lake(spark, kind.name))
    view.catch_up(datasets.read_topic_stream(spark, data_dir))
    return view.result()
