"""Tests for stored tables: batch replay, compaction, missing and corrupt files, and rewrites."""

import shutil
from datetime import date
from pathlib import Path

import pytest

from editlake import maintenance, schemas
from editlake.operators import gold, serving
from editlake.plans import dashboard
from editlake.schemas import LONG, TIMESTAMP, columns
from editlake.sources import datasets, tables
from editlake.sources.lake import open_gold_table
from editlake.sources.tables import write_if_absent
from tests.builders import at, write_input_file, silver_rows, table
from tests.compare import assert_same_rows, rows_of


@pytest.fixture
def articles(lake):
    return lake.gold(gold.ARTICLES)


def counts(**edits: int) -> list[dict]:
    return [
        {"article_title": title, "total_edits": count} for title, count in edits.items()
    ]


def add(articles, batch_id: int, **edits: int) -> bool:
    return articles.append(
        table(articles.spark, counts(**edits), schemas.GOLD_ARTICLES), batch_id
    )


def test_append_skips_committed_batch(articles):
    assert add(articles, 0, A=1)
    assert not add(articles, 0, A=100)
    assert rows_of(articles.current()) == [("A", 1)]


def test_uncommitted_batch_is_invisible_until_replayed(articles):
    add(articles, 0, A=1)
    write_input_file(
        Path(articles.path) / "batch_id=1", counts(A=2), schemas.GOLD_ARTICLES
    )
    assert rows_of(articles.current()) == [("A", 1)]
    articles.compact()
    add(articles, 1, A=2, B=1)
    assert rows_of(articles.current()) == [("A", 3), ("B", 1)]


def test_reads_use_snapshot_instead_of_compacted_batches(articles):
    add(articles, 0, A=1, B=1)
    add(articles, 1, A=2)
    pre_compaction_df = articles.current()
    articles.compact()
    articles.compact()
    add(articles, 2, A=4)
    assert rows_of(pre_compaction_df) == [("A", 3), ("B", 1)]
    assert rows_of(articles.unmerged().drop("batch_id")) == [
        ("A", 3, 2),
        ("A", 4, 1),
        ("B", 1, 1),
    ]
    articles.compact()
    assert rows_of(articles.unmerged().drop("batch_id")) == [("A", 7, 3), ("B", 1, 1)]
    assert articles.read().count() == 4


def test_interrupted_compaction_is_ignored_and_can_be_retried(articles):
    add(articles, 0, A=1, B=1)
    write_input_file(
        Path(articles.path) / "_snapshots" / "through=0" / "after=-1",
        counts(A=1),
        schemas.GOLD_ARTICLES,
    )
    assert articles.compacted_through() is None
    assert rows_of(articles.current()) == [("A", 1), ("B", 1)]
    articles.compact()
    assert articles.compacted_through() == 0
    assert rows_of(articles.current()) == [("A", 1), ("B", 1)]


@pytest.mark.parametrize("inherited_batch", [None, 0, 41])
def test_unpartitioned_legacy_table_supports_compaction_and_append(
    articles, inherited_batch
):
    schema = (
        schemas.GOLD_ARTICLES
        if inherited_batch is None
        else columns(schemas.GOLD_ARTICLES, batch_id=LONG)
    )
    write_input_file(
        articles.path,
        [row | {"batch_id": inherited_batch} for row in counts(A=5)],
        schema,
    )
    for expected_total in (6, 7):
        articles.compact()
        assert add(articles, articles.next_batch_id(), A=1)
        assert rows_of(articles.current()) == [("A", expected_total)]


def nest(rows, path: Path) -> None:
    rows.filter("batch_id % 3 = 0").write.parquet(str(path / "older" / "exports"))
    rows.filter("batch_id % 3 = 1").write.parquet(str(path / "newer.parquet"))
    rows.filter("batch_id % 3 = 2").write.mode("append").parquet(str(path))


def partition_without_markers(rows, path: Path) -> None:
    rows.write.partitionBy("batch_id").parquet(str(path))
    (path / "_SUCCESS").unlink()


LAYOUTS = {
    "by batch": lambda df, path: df.write.partitionBy("batch_id").parquet(str(path)),
    "by measure and batch": lambda df, path: df.write.partitionBy(
        "total_edits", "batch_id"
    ).parquet(str(path)),
    "without markers": partition_without_markers,
    "nested": nest,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_externally_written_table_is_fully_read_and_supports_append(
    spark, crowded_dir, articles, layout
):
    partials_df = spark.read.parquet(
        str(crowded_dir / "article_partials.parquet")
    ).filter("batch_id < 9")
    LAYOUTS[layout](partials_df, Path(articles.path))
    assert_same_rows(articles.read().select(*partials_df.columns), partials_df)
    add(articles, articles.next_batch_id(), Unseen=1)
    assert_same_rows(
        articles.current(), [*rows_of(gold.ARTICLES.merge(partials_df)), ("Unseen", 1)]
    )


def test_read_raises_on_unreadable_partition_values(articles):
    write_input_file(
        Path(articles.path) / "export" / "article_title=A",
        [{"total_edits": 1}],
        columns(total_edits=LONG),
    )
    with pytest.raises(ValueError, match="partition folders"):
        articles.read()


def test_read_raises_on_non_parquet_file(articles):
    add(articles, 0, A=1)
    (Path(articles.path) / "totals.csv").write_text("A,1")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        articles.read().collect()


def test_legacy_minute_column_is_read_as_minute_start(lake):
    minutes_table = lake.gold(gold.MINUTES)
    write_input_file(
        minutes_table.path,
        [{"minute": at(), "edits_per_minute": 2}],
        columns(minute=TIMESTAMP, edits_per_minute=LONG),
    )
    write_input_file(
        minutes_table.path,
        [{"minute_start": at(), "edits_per_minute": 1}],
        schemas.GOLD_MINUTES,
    )
    assert rows_of(minutes_table.current()) == [(at(), 3)]


def test_aborted_batch_stays_invisible(articles):
    add(articles, 0, A=1)
    write_input_file(
        Path(articles.path) / "batch_id=1", counts(A=100), schemas.GOLD_ARTICLES
    )
    articles.give_up_unfinished()
    add(articles, articles.next_batch_id(), A=2)
    assert rows_of(articles.current()) == [("A", 3)]


def test_auto_compaction_limits_input_file_count(articles, monkeypatch):
    monkeypatch.setattr(tables, "BATCHES_PER_SNAPSHOT", 2)
    for batch_id in range(23):
        articles.append(
            table(articles.spark, counts(A=1), schemas.GOLD_ARTICLES).coalesce(1),
            batch_id,
        )
        assert len(articles.unmerged().inputFiles()) == (batch_id + 1).bit_count()
    assert rows_of(articles.current()) == [("A", 23)]
    articles.compact()
    assert rows_of(articles.unmerged()) == [("A", 23, 22, 23)]


def test_auto_compaction_includes_empty_batches(articles, monkeypatch):
    monkeypatch.setattr(tables, "BATCHES_PER_SNAPSHOT", 2)
    for batch_id in range(6):
        add(articles, batch_id, **({"A": 1} if batch_id == 2 else {}))
    assert articles.compacted_through() == 5
    assert rows_of(articles.current()) == [("A", 1)]


def test_expired_base_snapshot_falls_back_to_full_snapshot_or_raises(
    articles, monkeypatch
):
    monkeypatch.setattr(tables, "BATCHES_PER_SNAPSHOT", 2)
    snapshots_dir = Path(articles.path) / "_snapshots"
    for batch_id in range(5):
        add(articles, batch_id, A=1)
    articles.compact()
    # Simulate a full compaction that is still uncommitted when the job auto-compacts its next batch.
    success_marker = snapshots_dir / "through=4" / "after=-1" / "_SUCCESS"
    success_marker.unlink()
    add(articles, 5, A=1)
    shutil.rmtree(snapshots_dir / "through=3")
    with pytest.raises(FileNotFoundError, match="through batch 3"):
        articles.current()
    success_marker.touch()
    assert rows_of(articles.current()) == [("A", 6)]


def test_lookup_prunes_large_snapshot_by_key_range(articles, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_KEY_RANGE", 50)
    add(articles, 0, **{f"T{n}": n for n in range(400)})
    articles.compact()
    key_range_rows = rows_of(
        articles.unmerged(
            near=table(articles.spark, counts(T7=1), schemas.GOLD_ARTICLES)
        )
    )
    assert ("T7", 7, 0, 1) in key_range_rows and len(key_range_rows) < 50
    assert articles.current().count() == 400


def test_repair_gold_preserves_edits_from_expired_batches(articles, tmp_path):
    add(articles, 0, A=100)
    articles.compact()
    add(articles, 1, A=1)
    shutil.rmtree(Path(articles.path) / "batch_id=0")
    report_df = maintenance.repair_gold(
        {gold.ARTICLES: articles.least_folded()}, str(tmp_path / "repaired")
    )
    assert rows_of(report_df) == [("gold_articles", 2, 2, 101, 101)]


@pytest.mark.parametrize(("batch_id", "edits"), [(None, 3), (5, 1)])
def test_repair_gold_deduplicates_only_within_known_batch(
    articles, tmp_path, batch_id, edits
):
    write_input_file(
        articles.path,
        [counts(A=1)[0] | {"batch_id": batch_id}] * 3,
        columns(schemas.GOLD_ARTICLES, batch_id=LONG),
    )
    articles.compact()
    report_df = maintenance.repair_gold(
        {gold.ARTICLES: articles.least_folded()}, str(tmp_path / "repaired")
    )
    assert rows_of(report_df) == [("gold_articles", 3, edits, 3, edits)]


def test_missing_tables_are_read_as_empty(spark, tmp_path):
    assert rows_of(dashboard.kpi_overview(spark, str(tmp_path))) == [(0, 0, 0, 0, 0)]
    assert rows_of(dashboard.dashboard_refresh(spark, str(tmp_path))) == []


def test_read_raises_on_corrupt_table(spark, tmp_path):
    (tmp_path / "article_partials.parquet").write_text(
        "made-up damage: this is no Parquet file"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        dashboard.kpi_overview(spark, str(tmp_path)).collect()


def test_dashboard_refresh_includes_new_batches(lake, articles):
    assert not serving.build_dashboard_snapshot(lake.gold_partials()).has_data
    for batch_id, expected_total in enumerate([2.0, 4.0]):
        add(articles, batch_id, A=2)
        snapshot = serving.build_dashboard_snapshot(lake.gold_partials())
        assert snapshot.has_data
        assert rows_of(snapshot.figures.filter("section = 'top_articles'")) == [
            ("top_articles", 1, "A", expected_total)
        ]
        assert [df.count() for df in snapshot.previews.values()] == [batch_id + 1, 0, 0]


def test_compaction_preserves_dashboard_metrics(spark, lake, crowded):
    for batch_id in range(2):
        edits_df = table(spark, crowded.silver_history[batch_id::2], schemas.SILVER)
        for spec in gold.GOLD_TABLE_SPECS:
            lake.gold(spec).append(spec.compute(edits_df), batch_id)
    dashboard_df = serving.figures(lake.gold_partials())
    metrics_df = lake.gold(gold.METRICS).current()
    maintenance.compact([lake.gold(spec) for spec in gold.GOLD_TABLE_SPECS])
    assert_same_rows(serving.figures(lake.gold_partials()), dashboard_df)
    assert_same_rows(
        lake.gold(gold.METRICS).unmerged().select(*metrics_df.columns), metrics_df
    )


def test_rebuild_daily_metrics_overwrites_only_requested_partitions(spark, tmp_path):
    def make_edits_df(edits_per_day: int):
        return silver_rows(
            spark, [{"kafka_timestamp": at(days=day)} for day in (0, 1)] * edits_per_day
        )

    maintenance.rebuild_daily_metrics(make_edits_df(1), str(tmp_path))
    rebuilt_df = maintenance.rebuild_daily_metrics(
        make_edits_df(5), str(tmp_path), [date(2025, 3, 10)]
    )
    assert rows_of(rebuilt_df.select("dt", "edits")) == [
        (date(2025, 3, 9), 1),
        (date(2025, 3, 10), 5),
    ]
    assert sorted(path.name for path in tmp_path.glob("dt=*")) == [
        "dt=2025-03-09",
        "dt=2025-03-10",
    ]


def test_repair_bronze_is_idempotent(spark, crowded_dir, tmp_path):
    bronze_df = datasets.bronze_history(spark, str(crowded_dir))
    first_run_rows = rows_of(maintenance.repair_bronze(bronze_df, str(tmp_path)))
    assert (
        rows_of(maintenance.repair_bronze(bronze_df, str(tmp_path))) == first_run_rows
    )


def test_backfill_silver_does_not_insert_duplicates(spark, crowded_dir, tmp_path):
    bronze_df = datasets.bronze_history(spark, str(crowded_dir))
    silver_df = datasets.silver_history(spark, str(crowded_dir))
    first_run_rows = rows_of(
        maintenance.backfill_silver(bronze_df, silver_df, str(tmp_path / "one"))
    )
    rerun_df = maintenance.backfill_silver(bronze_df, silver_df, str(tmp_path / "one"))
    assert rows_of(rerun_df) == first_run_rows
    chained_df = maintenance.backfill_silver(bronze_df, rerun_df, str(tmp_path / "two"))
    assert rows_of(chained_df) == [(*row[:-1], False) for row in first_run_rows]


def test_repair_gold_preserves_schemas_and_is_idempotent(spark, crowded_dir, tmp_path):
    partials = datasets.read_all_partials(spark, str(crowded_dir))
    report_rows = rows_of(maintenance.repair_gold(partials, str(tmp_path / "one")))
    assert (
        rows_of(maintenance.repair_gold(partials, str(tmp_path / "one"))) == report_rows
    )

    repaired_tables = {
        spec: spark.read.parquet(str(tmp_path / "one" / spec.name)) for spec in partials
    }
    assert all(
        df.columns == ["batch_id", *spec.schema.names]
        for spec, df in repaired_tables.items()
    )
    assert rows_of(maintenance.repair_gold(repaired_tables, str(tmp_path / "two"))) == [
        (name, row_count, row_count, edit_count, edit_count)
        for name, _, row_count, _, edit_count in report_rows
    ]


def test_rebuilt_gold_has_all_measures_and_supports_append(
    spark, crowded_dir, tmp_path
):
    silver_df = datasets.silver_history(spark, str(crowded_dir))
    rebuilt_tables = maintenance.rebuild_gold(silver_df, str(tmp_path))
    for spec, df in rebuilt_tables.items():
        assert_same_rows(
            df.select(*spec.schema.names), spec.compute(silver_df.distinct())
        )

    articles = open_gold_table(spark, gold.ARTICLES, str(tmp_path / gold.ARTICLES.name))
    add(articles, articles.next_batch_id(), Unseen=1)
    assert articles.current().count() == rebuilt_tables[gold.ARTICLES].count() + 1


def test_purge_bots_is_idempotent(spark, crowded_dir, tmp_path):
    bronze_df = datasets.bronze_history(spark, str(crowded_dir))
    silver_df = datasets.silver_history(spark, str(crowded_dir))
    first_run_rows = rows_of(
        serving.union_gold_tables(
            maintenance.purge_bots(bronze_df, silver_df, str(tmp_path / "one"))
        )
    )
    purged_df = spark.read.parquet(str(tmp_path / "one" / "silver"))
    assert 0 < purged_df.count() < silver_df.count()
    for df, target in ((silver_df, "one"), (purged_df, "two")):
        assert (
            rows_of(
                serving.union_gold_tables(
                    maintenance.purge_bots(bronze_df, df, str(tmp_path / target))
                )
            )
            == first_run_rows
        )


def test_write_if_absent_raises_on_externally_written_files(spark, tmp_path):
    write_input_file(tmp_path, counts(A=1), schemas.GOLD_ARTICLES)
    with pytest.raises(FileExistsError):
        write_if_absent(spark.range(1), str(tmp_path))
