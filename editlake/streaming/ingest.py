"""Ingest job that publishes the captured feed to the topic."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editlake.operators import feed
from editlake.operators.combine import run_concurrently
from editlake.sources.lake import Lake
from editlake.sources.scratch import cached
from editlake.sources.tables import BatchTable
from editlake.sources.topic import FolderTopic, Topic
from editlake.streaming.job import StreamJob

_log = logging.getLogger(__name__)


class FeedIngest(StreamJob):
    """Publishes each valid frame as a timestamped record keyed by title.

    Invalid frames are counted and quarantined; they never fail the batch. The checkpoint advances only after the
    batch has been published, so no frames are lost if the job stops.
    """

    name = "ingest"

    def __init__(self, lake: Lake, topic: Topic):
        super().__init__(lake)
        self.topic = topic

    def plan(self, source: DataFrame) -> DataFrame:
        return feed.classify_frames(feed.frames(source)).drop(
            "connection_id", "event_name", "frame_id"
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as frames:
            sent_count, rejected_count = frames.agg(
                F.count_if(feed.is_accepted()), F.count_if(feed.is_rejected())
            ).first()
            quarantine = partial(
                self.lake.feed_quarantine.append,
                feed.rejected_frames(frames).hint("rebalance"),
            )
            publish = partial(self.topic.publish, feed.outgoing_records(frames))
            pending_writes = [
                write
                for write, count in (
                    (quarantine, rejected_count),
                    (publish, sent_count),
                )
                if count
            ]
            run_concurrently(self.spark, lambda write: write(batch_id), pending_writes)
        _log.info(
            "Batch %d: %d frames sent, %d rejected",
            batch_id,
            sent_count,
            rejected_count,
        )

    def tables(self) -> Sequence[BatchTable]:
        return [self.lake.feed_quarantine, *self.topic.tables()]


def replay_in_order(captures: DataFrame, topic: FolderTopic) -> None:
    """Publish stored ``captures`` to an empty topic, assigning each partition's offsets in read order.

    Records are range-partitioned by read order, so even a hot title is spread across all tasks. Invalid frames are
    skipped. The replay is idempotent: rerunning it completes an interrupted replay and adds nothing to a finished one.
    """
    # Range partitioning samples its input in a separate pass, so cache the records to avoid parsing the frames twice.
    with cached(
        feed.outgoing_records(feed.classify_frames(feed.frames(captures)))
    ) as records:
        with cached(
            records.repartitionByRange(*feed.READ_ORDER), eager=True
        ) as partitioned_df:
            topic.publish(partitioned_df, batch_id=0)
