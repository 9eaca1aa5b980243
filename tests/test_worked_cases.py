"""Test reports on small synthetic datasets against hand-calculated results."""

import json

from editlake import schemas
from editlake.analytics import chains, editors, topic_health
from editlake.operators import feed
from tests.builders import at, make_bronze_df, make_capture, silver_rows, table
from tests.compare import rows_of


def make_json_events(**fields) -> list[str]:
    event_ids = fields.pop("ids", [None])
    return [json.dumps({**fields, "id": event_id}) for event_id in event_ids]


def test_missed_events_counts_only_unexplained_id_gaps(spark):
    lost_ids = {3, 4, 5}
    misattributed_ids = {10, 12}
    unnumbered_ids = {15}
    malformed_ids = {17}
    received_ids = (
        set(range(1, 21))
        - lost_ids
        - misattributed_ids
        - unnumbered_ids
        - malformed_ids
    )
    payloads = [
        *make_json_events(
            server_name="en", ids=[*received_ids, 1, 1, 9_000_000, 9_000_001]
        ),
        *make_json_events(server_name="en", ids=["fifteen"]),
        *make_json_events(server_name="de", ids=[700, 701, 702]),
        *make_json_events(server_name="EN", ids=[10, 4_000_000_000]),
        *make_json_events(ids=[12]),
        '{"server_name": "en", "id": 1',
    ]
    result_df = topic_health.missed_events(make_bronze_df(spark, payloads))
    assert result_df.columns[1:] == [
        "own_counter",
        "received_events",
        "resent_events",
        "unnumbered_records",
        "id_jumps",
        "missing_ids",
        "misfiled_events",
        "missed_at_least",
        "missed_at_most",
    ]
    assert rows_of(result_df) == [
        (None, False, 1, 0, 1, None, None, None, None, None),
        ("EN", False, 2, 0, 0, None, None, None, None, None),
        ("de", True, 3, 0, 0, 0, 0, 0, 0, 0),
        ("en", True, 15, 2, 1, 1, 7, 2, 3, 5),
    ]


def test_rename_attributes_earlier_edits_with_valid_timestamps_to_new_title(spark):
    edit_events = [
        event
        for ts in (0, None, 50, 200)
        for event in make_json_events(server_name="s", title="A", timestamp=ts)
    ]
    move_events = make_json_events(
        server_name="s",
        title="A",
        timestamp=100,
        bot=True,
        log_type="move",
        log_params={"target": "B"},
    )
    totals_df = chains.edits_by_final_title(
        make_bronze_df(spark, edit_events + move_events)
    )
    assert rows_of(totals_df) == [("s", "A", 3, 0), ("s", "B", 1, 1)]


def test_disconnections_cover_only_intervals_with_no_open_connection(spark):
    capture_times = [(1, 0), (1, 60), (2, 10), (2, 20), (3, 90), (3, 95)]
    captures = [
        make_capture(n, "", at(seconds=second), connection_id)
        for n, (connection_id, second) in enumerate(capture_times)
    ]
    gaps_df = feed.disconnections(table(spark, captures, schemas.FEED_CAPTURE))
    assert rows_of(gaps_df) == [(at(seconds=60), at(seconds=90), 30.0, 3)]


def test_server_overlap_includes_all_pairs_for_editor_on_many_servers(spark):
    all_server_edits = [
        {"editor_name": "Ann", "server_name": f"s{n:03}"} for n in range(300)
    ]
    two_server_edits = [
        {"editor_name": "Bo", "server_name": name} for name in ("s000", "s299")
    ]
    overlap_df = editors.server_overlap(
        silver_rows(spark, all_server_edits + two_server_edits)
    )
    assert rows_of(overlap_df.groupBy("shared_editors").count()) == [
        (1, 300 * 299 // 2 - 1),
        (2, 1),
    ]
