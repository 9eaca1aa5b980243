"""End-to-end pipeline that runs the ingest and load jobs, connected by the topic."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editlake.operators import gold, serving
from editlake.operators.combine import combine_single_rows
from editlake.sources.lake import Lake
from editlake.sources.topic import FolderTopic, Topic
from editlake.streaming.ingest import FeedIngest
from editlake.streaming.medallion import MedallionLoad


def catch_up(lake: Lake, topic: Topic, captures: DataFrame) -> None:
    """Publish all available data in the ``captures`` stream to the topic, then load it into Bronze, Silver and Gold."""
    _prepare_pipeline(lake, topic)
    FeedIngest(lake, topic).catch_up(captures)
    MedallionLoad(lake).catch_up(topic.stream())


@contextmanager
def running(
    lake: Lake, topic: Topic, captures: DataFrame, every_seconds: int
) -> Iterator[None]:
    """Start both jobs and stop them when the context exits."""
    _prepare_pipeline(lake, topic)
    with ExitStack() as stack:
        stack.callback(MedallionLoad(lake).start(topic.stream(), every_seconds).stop)
        stack.callback(FeedIngest(lake, topic).start(captures, every_seconds).stop)
        yield


def summarize_pipeline(lake: Lake, topic: FolderTopic) -> DataFrame:
    """Return a single row of record counts and KPIs, computed from the output of each pipeline stage."""
    partials = lake.gold_partials()
    kpis = (
        serving.kpi_overview(partials)
        .drop("time_points")
        .withColumnRenamed("distinct_minutes", "active_minutes")
    )
    top_article = serving.top_articles(partials[gold.ARTICLES], k=1).drop("position")
    return combine_single_rows(
        [
            topic.records.read().agg(F.count("*").alias("sent_records")),
            lake.feed_quarantine.read().agg(F.count("*").alias("rejected_frames")),
            lake.bronze.read().agg(F.count("*").alias("bronze_rows")),
            kpis,
            top_article.toDF("top_article", "top_article_edits"),
        ]
    )


def _prepare_pipeline(lake: Lake, topic: Topic) -> None:
    """Create the lake folders. If the consumer starts at the latest offsets, checkpoint them before publishing begins."""
    lake.create_folders()
    if topic.starts_at_end:
        MedallionLoad(lake).catch_up(topic.stream())
