"""The medallion load matches the batch results regardless of batching, arrival order or point of failure."""

import logging
from dataclasses import replace
from pathlib import Path

import pytest

from editlake import maintenance, schemas
from editlake.operators import gold
from editlake.sources.lake import Lake
from editlake.sources.topic import read_parquet_stream
from editlake.streaming.medallion import BronzeLoad, GoldLoad, MedallionLoad, SilverLoad
from tests.builders import at, write_input_file, make_lineage, record
from tests.compare import assert_same_rows, rows_of, run_sql
from tests.crashes import crash_after_batch, crash_at_table

STATEMENTS = [
    "FROM ${bronze_table}",
    "FROM ${silver_table}",
    "FROM ${edits_by_article}",
    "FROM ${namespace_metrics}",
    "FROM ${edits_by_server}",
    "SELECT minute AS minute_start, edits_per_minute FROM ${edits_per_minute}",
]


@pytest.fixture(scope="module")
def expected(crowded_dir):
    return [run_sql(crowded_dir, sql) for sql in STATEMENTS]


def get_medallion_tables(lake: Lake):
    return [lake.bronze, lake.silver, *map(lake.gold, gold.GOLD_TABLE_SPECS)]


def add_topic_files(lake: Lake, *batches: list[dict]):
    """Write each batch to the topic as a file and return a stream that reads one file per micro-batch."""
    for records in batches:
        write_input_file(lake.paths.topic, records)
    return read_parquet_stream(
        lake.spark, lake.paths.topic, schemas.TOPIC_RECORD, files_per_batch=1
    )


def list_data_files(lake: Lake) -> set[Path]:
    return {
        path
        for table in get_medallion_tables(lake)
        for path in Path(table.path).rglob("*.parquet")
    }


def assert_complete(lake: Lake, expected) -> None:
    for table, expected_rows in zip(get_medallion_tables(lake), expected, strict=True):
        assert_same_rows(table.current(), expected_rows)


@pytest.mark.parametrize("batches", [1, 3, 7])
def test_result_is_independent_of_batching_and_late_arrival(
    lake, crowded, expected, batches
):
    newest_first = sorted(
        crowded.topic_records, key=lambda row: row["kafka_timestamp"], reverse=True
    )
    size = -(-len(newest_first) // batches)
    MedallionLoad(lake).catch_up(
        add_topic_files(
            lake, *(newest_first[n * size :][:size] for n in range(batches))
        )
    )
    assert lake.bronze.next_batch_id() == batches
    assert_complete(lake, expected)


@pytest.mark.parametrize("failing_table", [0, 1, 2, 3, 4, 5, None])
def test_crash_at_any_write_causes_no_data_loss_or_duplicates(
    lake, crowded, expected, failing_table
):
    job = MedallionLoad(lake)
    job.catch_up(add_topic_files(lake, crowded.topic_records[0::3]))
    with (
        crash_after_batch(job)
        if failing_table is None
        else crash_at_table(get_medallion_tables(lake)[failing_table])
    ):
        job.catch_up(add_topic_files(lake, crowded.topic_records[1::3]))
    files_before_restart = list_data_files(lake)

    MedallionLoad(lake).catch_up(add_topic_files(lake, crowded.topic_records[2::3]))
    assert_complete(lake, expected)
    assert files_before_restart < list_data_files(lake)


def test_compaction_between_crash_and_replay_preserves_result(lake, crowded, expected):
    with crash_at_table(lake.gold(gold.MINUTES)):
        MedallionLoad(lake).catch_up(add_topic_files(lake, crowded.topic_records[0::2]))
    maintenance.compact(get_medallion_tables(lake)[2:])
    MedallionLoad(lake).catch_up(add_topic_files(lake, crowded.topic_records[1::2]))
    assert_complete(lake, expected)


def test_replay_completes_batch_after_source_records_expire(spark, lake):
    job = MedallionLoad(lake)
    with crash_at_table(lake.silver):
        job.catch_up(add_topic_files(lake, [record(0, title="A")]))
    job.write(lake.bronze.current().limit(0), 0)
    assert rows_of(lake.gold(gold.ARTICLES).current()) == [("A", 1)]


def test_empty_batch_writes_nothing_and_job_continues(lake):
    MedallionLoad(lake).catch_up(add_topic_files(lake, []))
    assert not any(Path(table.path).exists() for table in get_medallion_tables(lake))
    MedallionLoad(lake).catch_up(
        add_topic_files(lake, [record(0, bot=True)], [record(1, title="A")])
    )
    assert rows_of(lake.gold(gold.ARTICLES).current()) == [("A", 1)]


def test_load_with_new_checkpoint_appends_to_existing_tables(spark, lake, tmp_path):
    MedallionLoad(lake).catch_up(add_topic_files(lake, [record(0, title="A")]))
    path_overrides = {
        "checkpoints": str(tmp_path / "new-checkpoints"),
        "topic": str(tmp_path / "new-topic"),
    }
    new_lake = Lake(spark, replace(lake.paths, **path_overrides))
    MedallionLoad(new_lake).catch_up(add_topic_files(new_lake, [record(1, title="A")]))
    MedallionLoad(new_lake).catch_up(add_topic_files(new_lake, [record(2, title="B")]))
    assert rows_of(lake.gold(gold.ARTICLES).read()) == [
        ("A", 1, 0),
        ("A", 1, 1),
        ("B", 1, 2),
    ]


def test_strict_load_quarantines_invalid_records(lake, crowded, crowded_dir):
    MedallionLoad(lake, strict=True, keep_progress=True).catch_up(
        add_topic_files(lake, crowded.topic_records)
    )
    rejected_df = lake.silver_quarantine.current().drop("kafka_timestamp")
    assert_same_rows(
        rejected_df, run_sql(crowded_dir, "FROM ${silver_strict_quarantine}")
    )
    assert_same_rows(
        lake.silver.current(), run_sql(crowded_dir, "FROM ${silver_strict_table}")
    )
    progress = lake.load_progress.current().first()
    assert (
        progress.records_read
        == rejected_df.count() + progress.bots_dropped + progress.silver_rows
    )


def test_batch_metrics_are_logged_and_persisted_even_on_replay(lake, caplog):
    # The truncated JSON payload is synthetic.
    dirty_records = [
        {**make_lineage(0), "value_bytes": b" "},
        {**make_lineage(1), "value_bytes": b'{"id":'},
        record(2, bot=True),
    ]
    job = MedallionLoad(lake, keep_progress=True)
    with crash_at_table(lake.gold(gold.SERVERS)):
        job.catch_up(add_topic_files(lake, dirty_records))
    with caplog.at_level(logging.INFO, "editlake"):
        job.catch_up(
            add_topic_files(
                lake,
                [
                    record(3, title="A", server_name="s"),
                    record(4, at(minutes=1), title="B"),
                ],
            )
        )

    assert rows_of(lake.load_progress.read().drop("duration_ms")) == [
        (2, 0, 0, 0, 2, 6, 1),
        (3, 1, 1, 1, 1, 3, 0),
    ]
    assert lake.load_progress.read().filter("duration_ms > 0").count() == 2
    assert [line.split(",")[0] for line in caplog.messages if "written" in line] == [
        "Batch 0 written: records_read=3",
        "Batch 1 written: records_read=2",
    ]


@pytest.mark.parametrize("index", [0, 1, 5])
def test_single_layer_job_resumes_without_duplicates(lake, crowded, expected, index):
    job = [
        BronzeLoad(lake),
        SilverLoad(lake),
        *(GoldLoad(lake, spec) for spec in gold.GOLD_TABLE_SPECS),
    ][index]
    with crash_after_batch(job):
        job.catch_up(add_topic_files(lake, crowded.topic_records[0::2]))
    job.catch_up(add_topic_files(lake, crowded.topic_records[1::2]))
    job.catch_up(add_topic_files(lake))
    assert_same_rows(get_medallion_tables(lake)[index].current(), expected[index])
