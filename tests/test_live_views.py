"""Live views match the batch results despite out-of-order records and job failures."""

import json
from collections import Counter

import pytest

from editlake import schemas
from editlake.operators import gold, narrowing
from editlake.plans.catalog import PLANS
from editlake.plans.statements import load_statement
from editlake.sources import datasets
from editlake.sources.tables import KeyedTable
from editlake.sources.topic import read_parquet_stream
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
from editlake.streaming.view import LiveView, WindowedView
from editlake.streaming.widening import WideSilver
from tests.builders import at, write_input_file, record
from tests.compare import assert_same_rows, rows_of, run_sql
from tests.crashes import crash_after_batch, crash_at_table

VIEWS_WITH_SQL = {
    "stream_minute_counts": MinuteCounts,
    "live_event_time_minutes": EventTimeMinutes,
    "live_sliding_server_counts": SlidingServerCounts,
    "live_page_state": PageState,
    "live_hourly_top_articles": HourlyTopArticles,
    "live_article_bursts": ArticleBursts,
    "live_new_page_followups": NewPageFollowups,
    "live_editor_sessions": EditorSessions,
}


def feed(view: LiveView, *batches: list[dict]) -> None:
    """Write each batch to the topic and process it, restarting the view between batches."""
    for records in batches:
        write_input_file(view.lake.paths.topic, records)
        view.catch_up(
            read_parquet_stream(view.spark, view.lake.paths.topic, schemas.TOPIC_RECORD)
        )


def run_batches_with_failures(view: LiveView, records: list[dict]) -> None:
    """Run three batches, failing the second before and after its write and compacting keyed tables before the third."""
    feed(view, records[0::3])
    with crash_at_table(view.table):
        feed(view, records[1::3])
    with crash_after_batch(view):
        feed(view, [])
    if isinstance(view.table, KeyedTable):
        view.table.compact()
    feed(view, records[2::3])


@pytest.mark.parametrize("name", VIEWS_WITH_SQL)
def test_view_matches_batch_result(lake, crowded, crowded_dir, small_hot_keys, name):
    view = VIEWS_WITH_SQL[name](lake)
    run_batches_with_failures(view, crowded.topic_records)
    assert_same_rows(view.result(), run_sql(crowded_dir, load_statement(name)))


def test_article_totals_resume_from_stored_partial_aggregates(
    spark, lake, crowded, crowded_dir
):
    view = ArticleTotals(lake)
    partials_df = datasets.read_partials(spark, str(crowded_dir), gold.ARTICLES)
    view.seed(partials_df)
    run_batches_with_failures(view, crowded.topic_records)
    view.seed(partials_df)
    assert_same_rows(
        view.result(), run_sql(crowded_dir, load_statement("gold_article_upsert"))
    )


def test_first_time_editors_exclude_editors_in_history(
    spark, lake, crowded, crowded_dir
):
    view = FirstTimeEditors(lake)
    view.seed(datasets.silver_history(spark, str(crowded_dir)))
    run_batches_with_failures(view, crowded.topic_records)
    assert_same_rows(
        view.result(), run_sql(crowded_dir, load_statement("live_first_time_editors"))
    )


def test_wide_silver_contains_backfilled_and_new_edits_exactly_once(
    spark, lake, crowded, crowded_dir
):
    view = WideSilver(lake)
    data_dir = str(crowded_dir)
    history_dfs = datasets.silver_history(spark, data_dir), datasets.bronze_history(
        spark, data_dir
    )
    view.seed(*history_dfs)
    run_batches_with_failures(view, crowded.topic_records)
    view.seed(*history_dfs)
    assert_same_rows(
        view.result(), run_sql(crowded_dir, load_statement("silver_schema_upgrade"))
    )


def test_tags_preserve_order_and_are_null_for_non_arrays(lake):
    input_tags = [
        ["b", "a", "b", None],
        [],
        [1, True, {"k": 2}],
        "one",
        {"k": "v"},
        None,
    ]
    view = WideSilver(lake)
    feed(
        view,
        [
            record(n, tags=tags, log_type=7, title="A")
            for n, tags in enumerate(input_tags)
        ],
    )
    rows = view.result().orderBy("kafka_offset").collect()
    assert [row.tags and row.tags[:2] for row in rows] == [
        ["b", "a"],
        [],
        ["1", "true"],
        None,
        None,
        None,
    ]
    assert rows[0].tags == input_tags[0] and json.loads(rows[2].tags[2]) == {"k": 2}
    assert {(row.log_type, row.article_title) for row in rows} == {("7", "A")}


@pytest.mark.parametrize(
    "name",
    [
        "gold_article_upsert",
        "live_first_time_editors",
        "live_article_bursts",
        "live_new_page_followups",
    ],
)
def test_result_is_unchanged_when_batch_exceeds_broadcast_limit(
    spark, crowded_dir, monkeypatch, name
):
    monkeypatch.setattr(narrowing, "MAX_BROADCAST_KEYS", 1)
    assert_same_rows(
        PLANS[name](spark, str(crowded_dir)), run_sql(crowded_dir, load_statement(name))
    )


@pytest.mark.parametrize("lateness", [None, "30 days"])
def test_deduplicates_edits_and_keeps_all_rows_with_null_keys(
    lake, crowded, crowded_dir, lateness
):
    view = DeduplicatedEdits(lake, lateness)
    run_batches_with_failures(view, crowded.topic_records)
    deduped_rows = rows_of(view.result())
    all_rows = rows_of(run_sql(crowded_dir, load_statement("silver_table")))

    def get_dedup_key(row: tuple) -> tuple:
        key = (
            row[schemas.SILVER.names.index("server_name")],
            row[schemas.SILVER.names.index("event_id")],
        )
        return row if None in key else key

    assert set(deduped_rows) < set(all_rows)
    assert Counter(map(get_dedup_key, deduped_rows)) == Counter(
        set(map(get_dedup_key, all_rows))
    )


def test_unique_counts_are_exact_at_low_cardinality(lake, crowded, crowded_dir):
    view = UniqueCounts(lake)
    run_batches_with_failures(view, crowded.topic_records)
    exact_counts_sql = """
        SELECT time_bucket(INTERVAL 1 HOUR, kafka_timestamp) AS hour_start, count(*) AS edits,
               count(DISTINCT [article_title]) AS unique_articles, count(DISTINCT editor_name) AS unique_editors
        FROM ${silver_table} GROUP BY ROLLUP (hour_start)
    """
    assert_same_rows(view.result(), run_sql(crowded_dir, exact_counts_sql))


def test_title_entering_hourly_ranking_includes_earlier_edits(lake):
    top_titles = [f"T{n}" for n in range(10)]
    view = HourlyTopArticles(lake)
    feed(
        view,
        [record(n, title=title) for n, title in enumerate(top_titles * 3 + ["Z"] * 2)],
    )
    assert [row[2] for row in rows_of(view.result())] == top_titles
    feed(view, [record(100, title="Z"), record(101, title="Z")])
    assert [row[2:] for row in rows_of(view.result())] == [("Z", 4)] + [
        (title, 3) for title in top_titles[:9]
    ]


def test_late_edit_merges_two_sessions(lake):
    view = EditorSessions(lake)
    feed(view, [record(0, at(), user="Ann"), record(1, at(minutes=60), user="Ann")])
    assert view.result().count() == 2
    feed(
        view,
        [
            record(2, at(minutes=30), user="Ann"),
            record(3, at(minutes=90, microseconds=1), user="Ann"),
        ],
    )
    assert [row[1:4] for row in rows_of(view.result())] == [
        (at(), at(minutes=60), 3),
        (at(minutes=90, microseconds=1), at(minutes=90, microseconds=1), 1),
    ]


def test_followups_are_counted_regardless_of_arrival_order(lake):
    def make_event(offset: int, minutes: float, event_type: str, user: str) -> dict:
        return record(
            offset,
            at(minutes=minutes),
            type=event_type,
            user=user,
            title="A",
            server_name="s",
        )

    view = NewPageFollowups(lake)
    feed(
        view,
        [make_event(0, 110, "edit", "Bo")],
        [make_event(1, 50, "new", "Ann"), make_event(2, 55, "edit", "Ann")],
    )
    assert [row[-2:] for row in rows_of(view.result())] == [(1, at(minutes=110))]
    feed(view, [make_event(3, 70, "edit", "Cy"), make_event(4, 110.01, "edit", "Cy")])
    assert [row[-2:] for row in rows_of(view.result())] == [(2, at(minutes=70))]


def test_closed_minute_is_final_and_each_late_record_is_counted(lake):
    view = ClosedMinutes(lake, lateness="10 minutes")
    feed(view, [record(0, at()), record(1, at(seconds=59)), record(2, at(minutes=5))])
    feed(view, [record(3, at(seconds=1)), record(4, at(minutes=30))])
    with crash_after_batch(view):
        feed(
            view,
            [
                record(5, at()),
                record(6, at()),
                record(7, at(minutes=2)),
                record(8, at(minutes=25)),
            ],
        )
    feed(view, [])
    assert rows_of(view.result()) == [
        (at(), True, 3, 2),
        (at(minutes=2), True, 0, 1),
        (at(minutes=5), True, 1, 0),
        (at(minutes=25), False, 1, 0),
        (at(minutes=30), False, 1, 0),
    ]
    emitted_df = (
        view.table.read()
        .filter("final_edits IS NOT NULL")
        .select("minute", "final_edits")
    )
    assert rows_of(emitted_df) == [(at(), 3), (at(minutes=5), 1)]


def test_watermark_closes_minute_with_only_late_edits(lake):
    feed(
        ClosedMinutes(lake),
        [record(0, at()), record(1, at(minutes=60))],
        [record(2, at(minutes=61))],
    )
    ClosedMinutes(lake).table.compact()
    restarted_view = ClosedMinutes(lake)
    feed(
        restarted_view,
        [
            record(3, at(minutes=20)),
            record(4, at(minutes=50)),
            record(5, at(minutes=51)),
        ],
    )
    assert rows_of(restarted_view.result())[:4] == [
        (at(), True, 1, 0),
        (at(minutes=20), True, 0, 1),
        (at(minutes=50), True, 0, 1),
        (at(minutes=51), False, 1, 0),
    ]


def test_view_drops_records_older_than_watermark(lake):
    view = MinuteCounts(lake, lateness="1 hour")
    feed(
        view,
        [record(0, at()), record(1, at(hours=3))],
        [record(2, at()), record(3, at(hours=2.5))],
    )
    assert rows_of(view.result()) == [(at(), 1), (at(hours=2.5), 1), (at(hours=3), 1)]


@pytest.mark.parametrize(
    "name",
    [name for name, cls in VIEWS_WITH_SQL.items() if issubclass(cls, WindowedView)],
)
def test_result_is_unchanged_when_records_are_within_allowed_lateness(
    lake, crowded, crowded_dir, name
):
    view = VIEWS_WITH_SQL[name](lake, lateness="30 days")
    feed(view, crowded.topic_records[0::2], crowded.topic_records[1::2])
    assert_same_rows(view.result(), run_sql(crowded_dir, load_statement(name)))


def test_starting_view_preserves_session_conf(spark, lake):
    original_conf = spark.conf.getAll
    feed(MinuteCounts(lake), [record(0)])
    assert spark.conf.getAll == original_conf
