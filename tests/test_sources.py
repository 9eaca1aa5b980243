"""Tests for topic sources, the capture folder and the shared scratch directory."""

import os
import tempfile
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from editlake.operators import feed
from editlake.plans import layers, live
from editlake.schemas import BINARY, INT, LONG, STRING, TIMESTAMP, TOPIC_RECORD, columns
from editlake.sources import datasets, scratch
from editlake.sources.captures import CaptureFolder
from editlake.sources.topic import FolderTopic, KafkaTopic
from editlake.streaming.ingest import FeedIngest
from editlake.streaming.medallion import BronzeLoad
from tests.builders import START, write_input_file, record, table
from tests.compare import rows_of, run_sql

# These tests run without a broker. They check the inputs and outputs of a mocked Spark Kafka connector.
KAFKA_ROW = columns(
    key=BINARY,
    value=BINARY,
    topic=STRING,
    partition=INT,
    offset=LONG,
    timestamp=TIMESTAMP,
    timestampType=INT,
)


def test_kafka_consumer_starts_at_latest_and_tolerates_expired_offsets(
    spark, monkeypatch
):
    message = {
        "key": b"k",
        "value": b"v",
        "topic": "changes",
        "partition": 2,
        "offset": 7,
        "timestamp": START,
    }
    actual_options = {}

    def fake_load(_, **options):
        actual_options.update(options)
        return table(spark, [message], KAFKA_ROW)

    monkeypatch.setattr(DataStreamReader, "load", fake_load)
    records_df = KafkaTopic(spark, "broker.example:9092", "changes").stream()
    assert records_df.schema == TOPIC_RECORD
    assert rows_of(records_df) == [("changes", 2, 7, START, b"k", b"v")]
    expected_options = {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "changes",
        "startingOffsets": "latest",
        "failOnDataLoss": False,
    }
    assert expected_options.items() <= actual_options.items()


def test_kafka_producer_requires_acks_from_all_replicas(spark, monkeypatch):
    save_calls = []
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer, **options: save_calls.append((writer._df, options)),
    )
    records_df = table(spark, [{"key_bytes": b"k", "value_bytes": b"v"}], TOPIC_RECORD)
    KafkaTopic(spark, "broker.example:9092", "changes").publish(records_df, batch_id=0)

    [(messages_df, actual_options)] = save_calls
    assert (messages_df.columns, rows_of(messages_df)) == (
        ["key", "value"],
        [(b"k", b"v")],
    )
    expected_options = {
        "topic": "changes",
        "kafka.acks": "all",
        "kafka.retries": 3,
        "kafka.max.block.ms": 10_000,
    }
    assert expected_options.items() <= actual_options.items()


def test_reads_text_files_as_captures_with_one_connection_per_directory(spark, lake):
    file_contents = {
        "first/1.txt": 'data: {"title":"é"}\r\n\r\n:beat',
        "first/2.txt": "data: {}\n\n",
        "second/1.txt": "id: 1",
    }
    for name, content in file_contents.items():
        path = Path(lake.paths.feed, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode())
        os.utime(path, (START.timestamp(), START.timestamp()))

    captures = CaptureFolder(spark, lake.paths.feed, as_text=True)
    topic = FolderTopic(spark, lake.paths.topic)
    stats_df = feed.connection_stats(captures.read())
    assert rows_of(stats_df.select("captures", "frames", "sent")) == [
        (1, 1, 0),
        (2, 3, 2),
    ]
    FeedIngest(lake, topic).catch_up(captures.stream())
    assert rows_of(topic.records.read().select("key_bytes", "kafka_timestamp")) == [
        (b"", START),
        ("é".encode(), START),
    ]


def test_stream_ingests_new_files_regardless_of_modification_time(spark, lake):
    topic = FolderTopic(spark, lake.paths.topic)
    write_input_file(topic.path, [record(0)])
    BronzeLoad(lake).catch_up(topic.stream())
    write_input_file(topic.path, [record(1)])
    os.utime(max(Path(topic.path).iterdir()), (0, 0))
    BronzeLoad(lake).catch_up(topic.stream())
    assert rows_of(lake.bronze.read().select("kafka_offset")) == [(0,), (1,)]


def test_replay_delivers_records_exactly_once_in_offset_order_per_partition(
    spark, lake, data_root
):
    data_dir = str(data_root / "sf0.001")
    for stream_df in datasets.build_replay_streams(spark, data_dir, steps=4):
        BronzeLoad(lake).catch_up(stream_df)
    delivered = rows_of(
        lake.bronze.read().select("kafka_partition", "batch_id", "kafka_offset")
    )
    expected = rows_of(
        datasets.topic_records(spark, data_dir).select(
            "kafka_partition", "kafka_offset"
        )
    )
    assert [(partition, offset) for partition, _, offset in delivered] == expected
    assert {batch_id for _, batch_id, _ in delivered} == {0, 1, 2, 3}


def test_replay_batch_counts_reconcile_with_source(spark, data_root):
    data_dir = data_root / "sf0.01"
    counts_sql = "SELECT (SELECT count(*) FROM topic_records) AS records, count(*) AS edits FROM ${silver_table}"
    [(record_count, edit_count)] = rows_of(run_sql(data_dir, counts_sql))

    progress = layers.live_batch_progress(spark, str(data_dir)).collect()
    assert len(progress) > 1
    assert (
        sum(row.records_read for row in progress),
        sum(row.silver_rows for row in progress),
    ) == (record_count, edit_count)
    assert all(
        row.records_read == row.blank_records + row.bots_dropped + row.silver_rows
        for row in progress
    )

    closed_minutes = live.live_closed_minutes(spark, str(data_dir)).collect()
    late_edit_count = sum(row.too_late_edits for row in closed_minutes)
    assert 0 < late_edit_count < edit_count / 100
    assert sum(row.edits for row in closed_minutes) + late_edit_count == edit_count


def test_scratch_tables_are_written_to_configured_shared_dir(spark):
    files = scratch.materialize(spark.range(3), "numbers").inputFiles()
    shared_dir = scratch.get_shared_dir(spark).removeprefix("file:")
    assert files and all(
        file.startswith(f"file://{shared_dir}/numbers-") for file in files
    )


def test_temporary_table_is_deleted_on_context_exit(spark):
    with scratch.materialized(spark.range(3), "numbers") as numbers_df:
        table_dir = Path(numbers_df.inputFiles()[0].removeprefix("file://")).parents[1]
        assert numbers_df.count() == 3
    assert not table_dir.exists() and table_dir.parent.exists()


@pytest.mark.parametrize(("about", "files"), [(None, 8), (100, 1), (10**9, 8)])
def test_materialize_writes_single_file_only_for_small_size_estimate(
    spark, about, files
):
    assert (
        len(
            scratch.materialize(
                spark.range(0, 100, 1, 8), "numbers", about
            ).inputFiles()
        )
        == files
    )


def test_local_session_without_shared_dir_falls_back_to_temp_dir(spark, monkeypatch):
    checkpoint_dirs = [None]
    monkeypatch.setattr(scratch, "_SETTING", "spark.never.set")
    monkeypatch.setattr(
        spark.sparkContext, "getCheckpointDir", lambda: checkpoint_dirs[-1]
    )
    monkeypatch.setattr(spark.sparkContext, "setCheckpointDir", checkpoint_dirs.append)
    assert scratch.get_shared_dir(spark) == scratch.get_shared_dir(spark)
    assert Path(checkpoint_dirs[-1]).parent == Path(tempfile.gettempdir())
    assert scratch.materialize(spark.range(3), "numbers").count() == 3


@pytest.mark.parametrize("master", ["yarn", "spark://master.example:7077"])
def test_cluster_session_requires_configured_shared_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=spark_context
    )
    assert scratch.get_shared_dir(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
