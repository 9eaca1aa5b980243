"""Tests for the CLI, run against a lake that it populates from a captured feed."""

import shutil
import time
from dataclasses import replace

import pytest

from editlake import cli, schemas
from editlake.operators import gold, serving
from editlake.reports import REPORTS
from editlake.sources.captures import CaptureFolder
from editlake.sources.lake import Lake
from editlake.sources.topic import FolderTopic
from editlake.streaming import system
from tests.builders import make_capture, write_input_file
from tests.compare import assert_same_rows, rows_of, run_sql


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    return tmp_path_factory.mktemp("lake")


@pytest.fixture(scope="module")
def run(spark, root):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(cli, "build_session", lambda *_: spark)
        yield lambda *args: cli.main(list(map(str, args)), {"LAKE_PATH": str(root)})


@pytest.fixture(scope="module")
def filled(spark, root, run, crowded_dir) -> Lake:
    shutil.copytree(crowded_dir / "feed_captures.parquet", root / "feed")
    run("ingest", "--once")
    run("load", "--once")
    return Lake.under(spark, str(root))


@pytest.fixture
def written(spark, run, tmp_path):
    """Return a function that runs a command with ``--output`` and reads the output as a DataFrame."""

    def run_and_read(*args):
        run(*args, "--output", tmp_path / "output")
        return spark.read.parquet(str(tmp_path / "output"))

    return run_and_read


def test_run_all_initializes_empty_lake_and_reports_no_data(run, tmp_path, capsys):
    cli.main(["run-all", "--once"], {"LAKE_PATH": str(tmp_path)})
    assert "No data yet" in capsys.readouterr().out
    assert {"feed", "topic", "bronze", "silver", "gold", "checkpoints"} <= {
        path.name for path in tmp_path.iterdir()
    }


def test_missing_lake_path_is_usage_error(capsys):
    with pytest.raises(SystemExit):
        cli.main(["load"], {})
    assert "LAKE_PATH" in capsys.readouterr().err


def test_dashboard_counts_each_edit_once_after_rerun_and_compaction(
    run, filled, capsys
):
    for command in (["run-all", "--once"], ["compact"], ["dashboard", "--once"]):
        run(*command)
    stdout = capsys.readouterr().out.replace(" ", "")
    assert stdout.count(f"|kpi|1|total_edits|{filled.silver.read().count()}.0|") == 2
    assert all(
        name in stdout
        for name in ("minute_series", "gold_articles", "gold_metrics", "gold_servers")
    )


@pytest.mark.parametrize("command", ["dashboard", "run-all"])
def test_dashboard_refresh_writes_tables_to_output_dir(
    spark, run, filled, tmp_path, command
):
    run(command, "--once", "--output", tmp_path)
    assert {path.name for path in tmp_path.iterdir()} == {
        "figures",
        "gold_articles",
        "gold_metrics",
        "gold_servers",
    }
    metrics = spark.read.parquet(str(tmp_path / "figures")).drop("refreshed_at")
    assert_same_rows(metrics, serving.figures(filled.gold_partials()))


def test_audit_finds_no_issues_in_pipeline_output(run, filled, capsys):
    run("audit")
    batch_report, hourly_report, _ = capsys.readouterr().out.strip().split("\n\n")
    assert (batch_report.count("\n|"), hourly_report.count("\n|")) == (1, 1)


def test_audit_counts_and_writes_all_findings_when_console_output_is_truncated(
    spark, run, filled, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "_CONSOLE_ROWS", 2)
    outages = serving.find_outages(filled.gold(gold.MINUTES).unmerged())
    run("audit")
    assert f"{outages.count()} rows in all" in capsys.readouterr().out
    run("audit", "--output", tmp_path)
    assert_same_rows(spark.read.parquet(str(tmp_path / "outages")), outages)


def test_live_view_can_be_materialized_and_shown(run, filled, written):
    run("live", "minute_counts", "--once", "--lateness", "30 days")
    assert rows_of(written("show", "minute_counts").groupBy().sum()) == [
        (filled.silver.read().count(),)
    ]
    with pytest.raises(SystemExit, match="takes no --lateness"):
        run("live", "page_state", "--once", "--lateness", "1 day")


def test_article_totals_do_not_double_count_retained_topic_records(
    run, filled, written
):
    run("live", "article_totals", "--once")
    totals = written("show", "article_totals").select("article_title", "total_edits")
    assert_same_rows(totals, filled.gold(gold.ARTICLES).current())


def test_seeded_first_time_editors_view_excludes_existing_editors(run, filled, written):
    run("live", "first_time_editors", "--once", "--seed")
    assert written("show", "first_time_editors").isEmpty()


@pytest.mark.parametrize("command", ["repair-gold", "rebuild-gold"])
def test_rewriting_valid_gold_preserves_totals(
    spark, run, root, filled, tmp_path, command
):
    run(command, tmp_path)
    original, rewritten = (
        spark.read.parquet(str(path))
        for path in (root / "gold/servers", tmp_path / "gold_servers")
    )
    assert_same_rows(rewritten.drop("batch_id"), original.drop("batch_id"))


@pytest.mark.parametrize(
    ("command", "layer"), [("repair-bronze", "bronze"), ("backfill-silver", "silver")]
)
def test_rewriting_valid_layer_preserves_rows(
    spark, run, filled, tmp_path, command, layer
):
    run(command, tmp_path)
    original = getattr(filled, layer).current()
    assert_same_rows(
        spark.read.parquet(str(tmp_path)).select(*original.columns), original
    )
    rewritten_lake = Lake(spark, replace(filled.paths, **{layer: str(tmp_path)}))
    assert_same_rows(getattr(rewritten_lake, layer).current(), original)


@pytest.mark.parametrize("command", ["daily-metrics", "weekly-editors"])
def test_daily_tables_contain_only_requested_date_partitions(
    run, filled, tmp_path, command
):
    run(command, tmp_path, "--days", "2025-03-09", "2025-03-10")
    assert sorted(path.name for path in tmp_path.glob("dt=*")) == [
        "dt=2025-03-09",
        "dt=2025-03-10",
    ]


@pytest.mark.parametrize("name", REPORTS)
def test_report_runs_against_lake_tables(filled, written, name):
    assert written("report", name, "--days", "2025-03-09").columns


def test_report_includes_only_requested_days(filled, written):
    shares = written("report", "language_share_daily", "--days", "2025-03-10")
    assert {day.isoformat() for day, *_ in rows_of(shares)} == {"2025-03-10"}


def test_query_runs_against_data_dir(written, crowded_dir):
    assert_same_rows(
        written("query", "top_servers", crowded_dir),
        run_sql(crowded_dir, "FROM ${top_servers}"),
    )


def test_streaming_jobs_process_new_capture_files(spark, lake, tmp_path):
    captures = CaptureFolder(spark, lake.paths.feed).stream()
    write_input_file(
        tmp_path / "read",
        [make_capture(1, 'data: {"title":"A"}')],
        schemas.FEED_CAPTURE,
    )
    with system.running(
        lake, FolderTopic(spark, lake.paths.topic), captures, every_seconds=1
    ):
        shutil.move(tmp_path / "read", lake.paths.feed)
        deadline = time.monotonic() + 120
        while not lake.silver.holds(0) and time.monotonic() < deadline:
            time.sleep(0.2)
        for query in spark.streams.active:
            query.processAllAvailable()
    assert not spark.streams.active
    assert rows_of(lake.silver.current().select("article_title")) == [("A",)]
