"""Tests for physical plan properties that go unnoticed on small tables but determine performance at scale."""

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from editlake.plans.catalog import PLANS
from editlake.sources.tables import filter_by_dates
from tests.builders import at, silver_rows

PARSING_PLANS = [
    "parsed_events",
    "silver_articles_only",
    "bot_share_by_server",
    "bronze_schema_drift",
]
JOIN_PLANS = [
    "reverted_edits",
    "patrol_backlog",
    "server_editor_overlap",
    "ingestion_latency",
    "traffic_forecast",
]


@pytest.fixture
def explain(capsys):
    def get_physical_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


@pytest.fixture
def plan_of(spark, crowded_dir, explain):
    return lambda name: explain(PLANS[name](spark, str(crowded_dir)))


@pytest.mark.parametrize("name", [*PARSING_PLANS, "feed_stats", "layer_reconciliation"])
def test_only_one_operator_parses_json(plan_of, name):
    operators = plan_of(name).split("\n\n")
    assert (
        sum(
            "from_json" in operator or "JsonToStructs" in operator
            for operator in operators
        )
        == 1
    )


def test_missed_events_parses_json_once(spark, crowded_dir, explain, monkeypatch):
    write, plans = DataFrameWriter.parquet, []
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: (plans.append(explain(writer._df)), write(writer, path)),
    )
    plans.append(explain(PLANS["missed_events"](spark, str(crowded_dir))))
    operators = "\n\n".join(plans).split("\n\n")
    assert (
        sum(
            "from_json" in operator or "JsonToStructs" in operator
            for operator in operators
        )
        == 1
    )


@pytest.mark.parametrize("name", [*JOIN_PLANS, "kpi_overview", "dashboard_refresh"])
def test_plan_has_no_cartesian_joins_or_python_udfs(plan_of, name):
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan_of(name)
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("top_articles_per_language")
    assert re.search(
        r"PushedFilters: .*EqualTo\(namespace_id,0\).*IsNotNull\(article_title\)", plan
    )
    assert "edit_summary" not in plan


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert "TakeOrderedAndProject" in plan_of("top_articles")
    assert re.search(r"row_number\(\), 10, Partial", plan_of("trending_articles"))


def test_date_filter_uses_partition_pruning(spark, lake, explain):
    lake.silver.append(
        silver_rows(spark, [{"kafka_timestamp": at(days=day)} for day in (0, 1)]),
        batch_id=0,
    )
    assert re.search(
        r"PartitionFilters: .*2025-03-10",
        explain(filter_by_dates(lake.silver.read(), [at(days=1).date()])),
    )
