"""Tests for ingesting the captured feed into the topic, and for the end-to-end pipeline to the dashboard."""

import json
import logging
import random
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from editlake import schemas
from editlake.operators import feed
from editlake.plans.ingest import feed_ingest, feed_ordered_replay, feed_to_dashboard
from editlake.session import unless_set
from editlake.sources import storage
from editlake.sources.tables import BatchTable, StreamSourceTable
from editlake.sources.topic import FolderTopic, KafkaTopic, read_parquet_stream
from editlake.streaming import system
from editlake.streaming.ingest import FeedIngest
from editlake.streaming.job import StreamJob
from editlake.streaming.medallion import BronzeLoad
from tests import by_hand, odd_json
from tests.builders import at, make_capture, write_input_file, table
from tests.compare import rows_of
from tests.crashes import crash_after_batch, crash_at_table

PAYLOADS = odd_json.EDGE_CASES + odd_json.generate_fuzz_cases(4000, seed=2)


def to_sse_frame(data: str | None) -> str:
    return (
        ":beat"
        if data is None
        else "\n".join(f"data: {line}" for line in data.replace("\r", "").split("\n"))
    )


def test_frame_parsing_matches_reference(spark):
    rng = random.Random(3)
    tokens = [
        "\n",
        "\n",
        "\n",
        "\r",
        "\r\n",
        "data",
        "data:",
        "data: ",
        "id:",
        "event: ",
        ":",
        " ",
        "x",
        " ",
        "\x85",
    ]
    bodies = [None, ""] + [
        "".join(rng.choices(tokens, k=rng.randrange(14))) for _ in range(3000)
    ]
    frames = feed.frames(
        table(
            spark,
            [make_capture(n, body) for n, body in enumerate(bodies)],
            schemas.FEED_CAPTURE,
        )
    )
    assert rows_of(
        frames.select("capture_id", "frame_no", "event_name", "frame_id", "data")
    ) == [
        (n, frame_no, *frame)
        for n, body in enumerate(bodies)
        for frame_no, frame in enumerate(by_hand.parse_frames(body), 1)
    ]


def test_frame_classification_matches_reference(spark):
    captures = table(
        spark,
        [make_capture(n, to_sse_frame(data)) for n, data in enumerate(PAYLOADS)],
        schemas.FEED_CAPTURE,
    )
    outcomes = rows_of(
        feed.classify_frames(feed.frames(captures)).select("capture_id", "outcome")
    )
    for (_, outcome), data in zip(outcomes, PAYLOADS, strict=True):
        assert outcome == by_hand.classify_frame(data), data


def test_outgoing_records_preserve_event_with_single_new_ingestion_timestamp(spark):
    captures = [
        make_capture(n, to_sse_frame(data), at(seconds=n / 4))
        for n, data in enumerate(PAYLOADS)
    ]
    records = feed.outgoing_records(
        feed.classify_frames(feed.frames(table(spark, captures, schemas.FEED_CAPTURE)))
    )
    expected = by_hand.expected_published_events(captures)
    for _, capture_id, frame_no, key, value in rows_of(records):
        event = expected.pop((capture_id, frame_no))
        assert key.decode() == event.get("title", "")
        assert json.dumps(json.loads(value), sort_keys=True) == json.dumps(
            event, sort_keys=True
        )
        assert [name for name, _ in json.loads(value, object_pairs_hook=list)].count(
            "ingestion_timestamp"
        ) == 1
    assert not expected


def test_ingest_plan_returns_published_records(spark, crowded, crowded_dir):
    published = {
        (capture_id, frame_no): (key, timestamp, json.loads(value))
        for capture_id, frame_no, key, timestamp, value in rows_of(
            feed_ingest(spark, str(crowded_dir))
        )
    }
    assert published == {
        frame_key: (event.get("title", ""), event["ingestion_timestamp"], event)
        for frame_key, event in by_hand.expected_published_events(
            crowded.feed_captures
        ).items()
    }


@pytest.mark.parametrize("failing_table", [0, 1, 2, None])
def test_ingest_processes_frames_exactly_once_after_crash(
    spark, lake, crowded, failing_table
):
    topic = FolderTopic(spark, lake.paths.topic, partitions=3)
    job = FeedIngest(lake, topic)

    def add_capture_batch(batch_index: int):
        write_input_file(
            lake.paths.feed, crowded.feed_captures[batch_index::3], schemas.FEED_CAPTURE
        )
        return read_parquet_stream(spark, lake.paths.feed, schemas.FEED_CAPTURE)

    job.catch_up(add_capture_batch(0))
    with (
        crash_after_batch(job)
        if failing_table is None
        else crash_at_table(job.tables()[failing_table])
    ):
        job.catch_up(add_capture_batch(1))
    job.catch_up(add_capture_batch(2))

    published_df = topic.records.read()
    records = rows_of(
        published_df.select(
            "kafka_partition", "kafka_offset", "key_bytes", "capture_id", "frame_no"
        )
    )
    assert sorted(record[3:] for record in records) == sorted(
        by_hand.expected_published_events(crowded.feed_captures)
    )
    offsets_by_partition = defaultdict(list)
    partitions_by_key = defaultdict(set)
    for partition, offset, key, *_ in records:
        offsets_by_partition[partition].append(offset)
        partitions_by_key[key].add(partition)
    assert all(
        offsets == list(range(len(offsets)))
        for offsets in offsets_by_partition.values()
    )
    assert all(len(partitions) == 1 for partitions in partitions_by_key.values())
    assert lake.feed_quarantine.read().count() == count_rejected(crowded.feed_captures)


@pytest.mark.parametrize("files_moved", [0, 1, 99])
def test_load_between_publish_crash_and_replay_creates_no_duplicates(
    spark, lake, crowded, files_moved
):
    def move_files_and_fail(_, source_dir: str, target_dir: str):
        for file in sorted(Path(source_dir).glob("*.parquet"))[:files_moved]:
            file.rename(Path(target_dir, file.name))
        raise OSError("staged crash")

    topic = FolderTopic(spark, lake.paths.topic)
    for file_index in range(2):
        write_input_file(
            lake.paths.feed, crowded.feed_captures[file_index::2], schemas.FEED_CAPTURE
        )
    captures = read_parquet_stream(spark, lake.paths.feed, schemas.FEED_CAPTURE)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="staged crash"
    ):
        patch.setattr(storage, "publish_files", move_files_and_fail)
        FeedIngest(lake, topic).catch_up(captures)
    BronzeLoad(lake).catch_up(topic.stream())
    FeedIngest(lake, topic).catch_up(captures)
    BronzeLoad(lake).catch_up(topic.stream())

    loaded_positions = rows_of(
        lake.bronze.read().select(*schemas.KAFKA_POSITION_COLUMNS)
    )
    assert (
        len(loaded_positions)
        == len(set(loaded_positions))
        == topic.records.read().count()
    )
    assert len(loaded_positions) == len(
        by_hand.expected_published_events(crowded.feed_captures)
    )


def test_offsets_are_assigned_in_capture_order_without_shuffle(
    spark, lake, monkeypatch, capsys
):
    def explain_and_append(target_table, df, batch_id):
        df.explain()
        return BatchTable.append(target_table, df, batch_id)

    monkeypatch.setattr(StreamSourceTable, "append", explain_and_append)
    for capture_ids in ([5, 3, 4], [2, 0, 1]):
        captures = [
            make_capture(n, 'data: {"title":"A"}', at(seconds=n)) for n in capture_ids
        ]
        write_input_file(lake.paths.feed, captures, schemas.FEED_CAPTURE)
    topic = FolderTopic(spark, lake.paths.topic)
    FeedIngest(lake, topic).catch_up(
        read_parquet_stream(spark, lake.paths.feed, schemas.FEED_CAPTURE)
    )
    plan = capsys.readouterr().out
    assert "value_bytes" in plan and "Exchange" not in plan
    assert rows_of(topic.records.read().select("capture_id", "kafka_offset")) == [
        (n, n) for n in range(6)
    ]


def test_replay_preserves_capture_order_per_title(
    spark, crowded, crowded_dir, small_hot_keys
):
    with unless_set(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        records = feed_ordered_replay(spark, str(crowded_dir), partitions=3).collect()
    received_at = {
        capture["capture_id"]: capture["received_at"]
        for capture in crowded.feed_captures
    }
    events = by_hand.expected_published_events(crowded.feed_captures)
    key_counts = Counter()
    partition_counts = Counter()
    for record in sorted(
        records, key=lambda record: (received_at[record.capture_id], *record[:2])
    ):
        assert record.record_key == events.pop(record[:2]).get("title", "")
        key_counts[record.record_key] += 1
        assert record[-2:] == (
            partition_counts[record.kafka_partition],
            key_counts[record.record_key],
        )
        partition_counts[record.kafka_partition] += 1
    assert not events and set(partition_counts) == {0, 1, 2}
    assert len(
        {(record.record_key, record.kafka_partition) for record in records}
    ) == len(key_counts)


def test_consumer_starting_at_latest_initializes_offsets_before_ingest(
    spark, lake, monkeypatch
):
    run_order = []
    monkeypatch.setattr(KafkaTopic, "stream", lambda _: None)
    monkeypatch.setattr(
        StreamJob, "catch_up", lambda job, _: run_order.append(job.name)
    )
    system.catch_up(
        lake, KafkaTopic(spark, "broker.example:9092", "changes"), captures=None
    )
    assert run_order == ["load", "ingest", "load"]


def test_ingest_logs_counts_without_rejecting_heartbeats(spark, lake, caplog):
    body = ':beat\n\ndata:  \n\ndata: {"title":"A"}\n\ndata: {"title":\n\ndata: {}'
    write_input_file(lake.paths.feed, [make_capture(1, body)], schemas.FEED_CAPTURE)
    with caplog.at_level(logging.INFO, "editlake"):
        job = FeedIngest(lake, FolderTopic(spark, lake.paths.topic))
        job.catch_up(read_parquet_stream(spark, lake.paths.feed, schemas.FEED_CAPTURE))
    assert "Batch 0: 2 frames sent, 1 rejected" in caplog.messages


def test_end_to_end_pipeline_accounts_for_every_frame(spark, crowded, crowded_dir):
    events = list(by_hand.expected_published_events(crowded.feed_captures).values())
    edits = [event for event in events if event.get("bot") is not True]
    title_counts = Counter(edit.get("title") for edit in edits)
    assert rows_of(feed_to_dashboard(spark, str(crowded_dir))) == [
        (
            len(events),
            count_rejected(crowded.feed_captures),
            len(events),
            len(edits),
            len(title_counts),
            len({edit.get("server_name") for edit in edits} - {None}),
            len({edit["ingestion_timestamp"][:16] for edit in edits}),
            *title_counts.most_common(1)[0],
        )
    ]


def count_rejected(captures: list[dict]) -> int:
    outcomes = [
        by_hand.classify_frame(data)
        for capture in captures
        for *_, data in by_hand.parse_frames(capture["body"])
    ]
    return sum(outcome not in ("blank", "accepted") for outcome in outcomes)
