"""Tests that plans that cache data between writes return the same result after executor loss."""

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from editlake.plans.catalog import PLANS
from editlake.plans.statements import has_statement, load_statement
from tests.compare import assert_same_rows, run_sql

CACHING_PLANS = [
    "feed_ingest",
    "silver_strict_table",
    "gold_article_upsert",
    "live_hourly_top_articles",
    "live_first_time_editors",
    "live_new_page_followups",
    "page_centrality",
]


def simulate_executor_loss(spark: SparkSession) -> int:
    """Drop all shuffle output and cached blocks, as Spark does on executor loss. Return the number of cached RDDs."""
    spark_env = getattr(spark._jvm, "org.apache.spark.SparkEnv").get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    cached_rdd_ids = list(spark._jsc.getPersistentRDDs().keySet())
    for rdd_id in cached_rdd_ids:
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    return len(cached_rdd_ids)


@pytest.mark.parametrize("name", CACHING_PLANS)
def test_plan_recovers_from_executor_loss_before_each_write(
    spark, crowded_dir, small_hot_keys, monkeypatch, name
):
    def run_plan():
        return PLANS[name](spark, str(crowded_dir)).toArrow()

    expected = (
        run_sql(crowded_dir, load_statement(name))
        if has_statement(name)
        else run_plan()
    )
    original_write = DataFrameWriter.parquet
    evicted_rdd_counts = []

    def write_after_executor_loss(*args, **kwargs):
        evicted_rdd_counts.append(simulate_executor_loss(spark))
        original_write(*args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_after_executor_loss)
    assert_same_rows(run_plan(), expected)
    assert any(evicted_rdd_counts)
    assert not simulate_executor_loss(spark), "the plan left a cache behind"
