"""With broadcast joins disabled, joins on a skewed key are still distributed across multiple tasks."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from editlake.operators import graph, skew
from editlake.session import unless_set
from editlake.streaming import followups
from tests.builders import at, record
from tests.compare import rows_of
from tests.test_live_views import feed

# Spark's skewed partition thresholds, scaled down to the size of the test data.
NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
}


@pytest.fixture(autouse=True)
def without_broadcasts(spark):
    with unless_set(spark, NO_BROADCAST_CONF):
        yield


@pytest.fixture
def joins_run(monkeypatch, capsys) -> list[str]:
    """Capture the join operators in the final AQE plan of every Parquet write."""
    original_write = DataFrameWriter.parquet
    joins = []

    def capture_joins_and_write(writer, path):
        writer._df.collect()
        writer._df.explain()
        final_plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
        joins.extend(line for line in final_plan.splitlines() if "Join" in line)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_joins_and_write)
    return joins


@pytest.mark.parametrize("hub", [-1, 10**6])
def test_connected_components_uses_skew_join_for_hub_node(spark, joins_run, hub):
    edges = spark.range(20_000).select(
        F.col("id").alias("a"), F.lit(hub).cast("long").alias("b")
    )
    assert rows_of(
        graph.connected_components(edges).groupBy("label").count().drop("label")
    ) == [(20_001,)]
    assert any("skew=true" in join for join in joins_run[:2])


def test_resolve_roots_uses_skew_join_for_hub_node(spark, joins_run):
    links = spark.range(1, 20_000).selectExpr(
        "id AS node", "0L AS target", "1L AS distance"
    )
    assert graph.resolve_roots(links).count() == 19_999
    assert "skew=true" in joins_run[0]


def test_followups_join_distributes_hot_page_across_partitions(
    lake, small_hot_keys, monkeypatch
):
    partition_sizes = []

    def lookup_spy(*args):
        joined_df = skew.lookup(*args)
        partition_sizes.extend(
            count
            for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        return joined_df

    monkeypatch.setattr(followups, "lookup", lookup_spy)
    kinds = ["new"] + ["edit"] * 400
    view = followups.NewPageFollowups(lake)
    page = {"title": "A", "server_name": "s"}
    feed(
        view,
        [
            record(n, at(seconds=n), type=kind, user=kind, **page)
            for n, kind in enumerate(kinds)
        ],
    )
    assert sum(partition_sizes) == 400 and max(partition_sizes) < 200
