"""Tests that approximate aggregates stay within their documented error bounds."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from editlake.analytics.activity import size_quantiles
from editlake.analytics.rankings import heavy_hitter_articles
from editlake.functions import sketches
from editlake.plans.history import approx_weekly_editors
from editlake.plans.live import approx_unique_articles
from tests.builders import silver_rows
from tests.compare import rows_of, run_sql


def assert_close(approx_rows: list[tuple], exact_rows: list[tuple]) -> None:
    """Assert that the last two columns match within 5% or an absolute error of 2, and the others match exactly."""
    for approx_row, exact_row in zip(approx_rows, exact_rows, strict=True):
        assert approx_row[:-2] == exact_row[:-2]
        assert approx_row[-2:] == pytest.approx(exact_row[-2:], rel=0.05, abs=2)


def test_unique_articles_and_editors(spark, data_root):
    exact_sql = """
        SELECT time_bucket(INTERVAL 1 HOUR, kafka_timestamp) AS hour_start, count(*) AS edits,
               count(DISTINCT [article_title]) AS articles, count(DISTINCT editor_name) AS editors
        FROM ${silver_table} GROUP BY ROLLUP (hour_start)
    """
    data_dir = data_root / "sf0.1"
    assert_close(
        rows_of(approx_unique_articles(spark, str(data_dir))),
        rows_of(run_sql(data_dir, exact_sql)),
    )


def test_daily_and_weekly_editors(spark, data_root, crowded_dir):
    exact_sql = """
        WITH active AS (
            SELECT DISTINCT server_name, dt, editor_name FROM ${distinct_edits}
            WHERE server_name IS NOT NULL AND editor_name IS NOT NULL
        )
        SELECT server_name, day.dt, count(DISTINCT editor_name) FILTER (active.dt = day.dt) AS daily,
               count(DISTINCT editor_name) AS weekly
        FROM (SELECT DISTINCT server_name, dt FROM active) day JOIN active USING (server_name)
        WHERE active.dt BETWEEN day.dt - 6 AND day.dt GROUP BY ALL
    """
    for data_dir in (data_root / "sf0.1", crowded_dir):
        assert_close(
            rows_of(approx_weekly_editors(spark, str(data_dir))),
            rows_of(run_sql(data_dir, exact_sql)),
        )


@pytest.mark.parametrize("distinct", [5, 1500, 1600, 40_000])
def test_distinct_estimate_is_independent_of_order_partitioning_and_duplicates(
    spark, distinct
):
    names = spark.range(distinct).select(F.col("id").cast("string").alias("name"))
    variants = [
        names.coalesce(1),
        names.union(names).repartition(7),
        names.orderBy(F.rand(1)).coalesce(1),
    ]
    estimates = {
        df.agg(sketches.estimate_distinct(sketches.build_sketch("name"))).first()[0]
        for df in variants
    }
    assert list(estimates) == [pytest.approx(distinct, rel=0.05)]


def test_size_quantiles_are_within_rank_error_bound(spark):
    rng = random.Random(7)
    sizes_by_namespace = {
        namespace: sorted(round(rng.gauss(0, 1) ** 3 * 10**5) for _ in range(size))
        for namespace, size in ((0, 30_000), (1, 7), (None, 1))
    }
    edits = [
        {"namespace_id": namespace, "size_change": size}
        for namespace, sizes in sizes_by_namespace.items()
        for size in sizes
    ]
    silver_df = silver_rows(spark, [*edits, {"namespace_id": 9}])
    result = rows_of(
        size_quantiles(silver_df.union(silver_df.filter("size_change > 0")))
    )

    assert len(result) == len(sizes_by_namespace)
    for namespace, count, min_size, *quantiles, max_size in result:
        sizes = sizes_by_namespace[namespace]
        assert (count, min_size, max_size) == (len(sizes), sizes[0], sizes[-1])
        for probability, value in zip((0.05, 0.5, 0.95, 0.99), quantiles, strict=True):
            ranks = [rank for rank, size in enumerate(sizes, start=1) if size == value]
            assert any(
                abs(rank - probability * count) <= 0.005 * count + 1 for rank in ranks
            )


@pytest.mark.parametrize("arrangement", ["heavy first", "heavy last", "shuffled"])
def test_finds_heavy_hitters_when_distinct_titles_outnumber_counters(
    spark, arrangement
):
    titles = [
        *Counter(Large=5000, Enough=40, Short=39).elements(),
        *(f"T{n}" for n in range(14_921)),
        None,
    ]
    if arrangement == "heavy last":
        titles.reverse()
    if arrangement == "shuffled":
        random.Random(8).shuffle(titles)
    heavy_hitters = heavy_hitter_articles(
        silver_rows(spark, [{"article_title": title} for title in titles])
    )
    assert rows_of(heavy_hitters) == [("Enough", 40, 20_000), ("Large", 5000, 20_000)]
