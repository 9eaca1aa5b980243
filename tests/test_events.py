"""Tests for transforming topic records into parsed events, Silver edits and Gold aggregates."""

import json

import pytest
from pyspark.sql import functions as F

from editlake import schemas
from editlake.analytics.raw_events import log_actions
from editlake.operators import bronze, gold, silver
from editlake.operators.combine import union_all
from tests import by_hand, odd_json
from tests.builders import make_bronze_df, make_lineage, silver_rows, table
from tests.compare import assert_same_rows, rows_of

TEXTS = odd_json.EDGE_CASES + odd_json.generate_fuzz_cases(4000, seed=1)


def test_decode_preserves_all_records(spark):
    values = [None, b"", " é\\u00e9 ".encode(), b"\xff\xfe"]
    records = [
        {**make_lineage(n), "key_bytes": value, "value_bytes": value}
        for n, value in enumerate(values)
    ]
    decoded = bronze.decode(table(spark, records, schemas.TOPIC_RECORD))
    assert rows_of(decoded.select("kafka_offset", "kafka_key", "raw_json")) == [
        (0, None, None),
        (1, "", ""),
        (2, " é\\u00e9 ", " é\\u00e9 "),
        (3, "��", "��"),
    ]


def test_invalid_utf8_is_replaced_in_silver_and_quarantine(spark):
    # The invalid byte sequences are synthetic.
    records = [
        {**make_lineage(n), "value_bytes": value}
        for n, value in enumerate([b'{"title":"a\xff"}', b"\xff"])
    ]
    parsed = bronze.with_event(
        bronze.as_text(table(spark, records, schemas.TOPIC_RECORD))
    )
    accepted, rejected = silver.split_by_schema_validity(parsed)
    assert rows_of(accepted.select("article_title")) == [("a�",)]
    assert rows_of(rejected.select("raw_json")) == [("�",)]


def test_raw_json_prefilter_matches_unicode_escaped_values(spark):
    texts = [
        '{"type":"log"}',
        '{"type":"\\u006Cog"}',
        '{"type" : "lo\\u0067"}',
        '{"type":"edit","comment":"log"}',
    ]
    assert rows_of(log_actions(make_bronze_df(spark, texts)).select("events")) == [(3,)]


def test_event_parsing_matches_reference_parser(spark):
    parsed = bronze.with_event(make_bronze_df(spark, TEXTS)).select(
        "kafka_offset", *schemas.EVENT.names, "defect"
    )
    for (_, *fields), text in zip(rows_of(parsed), TEXTS, strict=True):
        assert tuple(fields) == by_hand.parse_event(text), text


def test_column_pruning_does_not_change_edits(spark):
    bronze_df = make_bronze_df(spark, TEXTS)
    pruned_df = silver.edits(bronze_df, ["article_title", "size_change"])
    assert_same_rows(pruned_df, silver.edits(bronze_df).select(*pruned_df.columns))


def test_silver_excludes_only_blank_records_and_boolean_true_bot_flags(spark):
    texts = [
        '{"bot":true}',
        None,
        " ",
        '{"bot":false}',
        '{"bot":"true"}',
        '{"bot":1}',
        '{"Bot":true}',
        '{"bot":true',
    ]
    assert rows_of(
        silver.edits(make_bronze_df(spark, texts)).select("kafka_offset")
    ) == [(3,), (4,), (5,), (6,), (7,)]


def test_size_change_is_null_without_both_sizes_or_on_overflow(spark):
    lengths = [{"old": 5, "new": 2}, {"new": 9}, {"old": -1, "new": 2**63 - 1}]
    edits = silver.edits(
        make_bronze_df(spark, [json.dumps({"length": length}) for length in lengths])
    )
    assert rows_of(edits.select("kafka_offset", "size_change")) == [
        (0, -3),
        (1, None),
        (2, None),
    ]


def test_schema_validation_splits_records_into_disjoint_outputs(spark):
    accepted, rejected = silver.split_by_schema_validity(
        bronze.with_event(make_bronze_df(spark, TEXTS))
    )
    events = [
        dict(zip([*schemas.EVENT.names, "defect"], by_hand.parse_event(text)))
        for text in TEXTS
    ]
    assert rows_of(rejected.select("kafka_offset", "reason", "raw_json")) == [
        (n, event["defect"], TEXTS[n])
        for n, event in enumerate(events)
        if event["defect"]
    ]
    assert rows_of(accepted.select("kafka_offset")) == [
        (n,)
        for n, event in enumerate(events)
        if not event["defect"] and not event["bot"]
    ]


def test_article_filter_accepts_custom_change_types(spark):
    edits = silver_rows(
        spark,
        [
            {"namespace_id": n, "change_type": change_type}
            for n in (0, 1)
            for change_type in ("edit", "log")
        ],
    )
    assert rows_of(
        silver.articles_only(edits, ["log"]).select("namespace_id", "change_type")
    ) == [(0, "log")]


def test_all_null_flag_has_null_sum_and_zero_count(spark):
    flags = [(1, None), (1, None), (2, True), (2, None), (3, False)]
    metrics = gold.namespace_metrics(
        silver_rows(spark, [{"namespace_id": n, "is_minor_edit": f} for n, f in flags])
    )
    assert rows_of(
        metrics.select("namespace_id", "minor_edits", "minor_edit_count")
    ) == [
        (1, None, 0),
        (2, 1, 1),
        (3, 0, 0),
    ]


def test_size_total_is_null_on_overflow(spark):
    metrics = gold.namespace_metrics(
        silver_rows(spark, [{"text_size_after": 2**63 - 1}] * 2)
    )
    assert rows_of(metrics.select("event_count", "total_chars_after")) == [(2, None)]


@pytest.mark.parametrize(
    "aggregate", gold.GOLD_TABLE_SPECS, ids=lambda aggregate: aggregate.name
)
def test_merged_partial_aggregates_match_full_aggregate(spark, crowded, aggregate):
    edits = table(spark, crowded.silver_history, schemas.SILVER)
    partials = union_all(
        aggregate.compute(edits.filter(F.col("kafka_offset") % 3 == bucket))
        for bucket in range(3)
    )
    assert_same_rows(aggregate.merge(partials), aggregate.compute(edits))
