"""Operators for large groups return exactly the same results as a standard window, join or sort."""

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from editlake.operators import narrowing
from editlake.operators.copies import count_edits
from editlake.operators.ordered import (
    RunningAggregate,
    with_running_aggregates,
    with_neighbours,
)
from editlake.operators.quantiles import exact_percentiles
from editlake.operators.skew import (
    compute_balanced_chunks,
    detect_hot_keys,
    lookup,
    replicate_per_salt,
    compute_salt_counts,
    add_salt,
)
from editlake.schemas import LONG, STRING, columns
from tests.builders import silver_rows, table
from tests.compare import assert_same_rows, rows_of

CHUNK_EXPRESSIONS = [
    "step",
    "floor(step / 7)",
    "0 * step",
    "CASE WHEN key = 'hot' THEN floor(step / 20) END",
]


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(4)
    records = [
        {
            "key": rng.choice(["hot"] * 9 + [None, f"k{step % 9}"]),
            "step": step,
            "value": rng.choice([None, step % 11]),
        }
        for step in rng.sample(range(-300, 300), 250)
    ]
    return table(spark, records, columns(key=STRING, step=LONG, value=LONG))


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("chunk", CHUNK_EXPRESSIONS)
def test_running_aggregates_match_window_functions(rows, chunk, descending):
    window = Window.partitionBy("key").orderBy(F.desc("step") if descending else "step")
    result_df = with_running_aggregates(
        rows,
        keys=["key"],
        order=["step"],
        chunk=F.expr(chunk),
        descending=descending,
        total=RunningAggregate(F.sum, F.col("value")),
        highest_before=RunningAggregate(F.max, F.col("value"), include_current=False),
    )
    expected_df = rows.withColumn("total", F.sum("value").over(window)).withColumn(
        "highest_before",
        F.max("value").over(window.rowsBetween(Window.unboundedPreceding, -1)),
    )
    assert_same_rows(result_df, expected_df)


@pytest.mark.parametrize("chunk", CHUNK_EXPRESSIONS)
def test_with_neighbours_matches_window_functions(rows, chunk):
    window = Window.partitionBy("key").orderBy("step")
    value_struct = F.struct("value")
    expected_df = rows.select(
        "*",
        F.row_number().over(window).alias("position"),
        F.lag(value_struct).over(window).alias("before"),
        F.lead(value_struct).over(window).alias("after"),
    )
    assert_same_rows(
        with_neighbours(
            rows, keys=["key"], order=["step"], chunk=F.expr(chunk), carry=["value"]
        ),
        expected_df,
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_balanced_chunks_preserve_sort_order(rows, small_hot_keys, keys):
    df = rows.withColumn("time", F.timestamp_micros(F.col("value") * 700))
    order = ["time", "step"]
    chunk = compute_balanced_chunks(df, keys, order)
    numbered_df = with_running_aggregates(
        df, keys=keys, order=order, chunk=chunk, n=RunningAggregate(F.sum, F.lit(1))
    )
    assert df.select(chunk).distinct().count() > 10
    assert_same_rows(
        numbered_df,
        df.withColumn(
            "n", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        ),
    )


def test_balanced_chunks_split_hot_key_with_identical_timestamps(spark):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    skewed_df = spark.range(300_000).select(
        "id", key.alias("key"), F.timestamp_seconds(F.lit(0)).alias("time")
    )
    chunk_sizes = skewed_df.groupBy(
        "key", compute_balanced_chunks(skewed_df, ["key"], ["time", "id"])
    ).count()
    assert chunk_sizes.agg(F.max("count")).first()[0] < 20_000


def test_detect_hot_keys_flags_frequent_keys(rows, small_hot_keys):
    assert rows_of(
        rows.filter(detect_hot_keys(rows, ["key"])).select("key").distinct()
    ) == [(None,), ("hot",)]


def test_salting_splits_hot_key_with_low_replication(spark):
    skewed_df = spark.range(600_000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 301)
    )
    salt_counts = compute_salt_counts(skewed_df, ["key"])
    salted_df = add_salt(skewed_df, salt_counts).drop("id")
    assert (
        salted_df.groupBy(*salted_df.columns).count().agg(F.max("count")).first()[0]
        < 15_000
    )
    assert (
        replicate_per_salt(skewed_df.select("key").distinct(), salt_counts).count()
        < 302 + 64
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup(rows, small_hot_keys, how):
    lookup_df = rows.filter("key != 'k1'").groupBy("key").count()
    assert_same_rows(
        lookup(rows, lookup_df, ["key"], how), rows.join(lookup_df, "key", how)
    )


def test_exact_percentiles(spark):
    rng = random.Random(5)
    groups = {
        size: [
            rng.choice([0, 65_535, 65_536, -1, rng.randrange(-(10**6), 10**6)])
            for _ in range(size)
        ]
        for size in (1, 2, 3, 20, 100, 101, 700)
    }
    percentiles = {"p1": 1, "p50": 50, "p95": 95, "p100": 100}
    df = table(
        spark,
        [{"n": n, "x": x} for n, group in groups.items() for x in group],
        columns(n=LONG, x=LONG),
    )
    assert rows_of(exact_percentiles(df, "n", "x", **percentiles)) == [
        (
            n,
            *(
                sorted(group)[math.ceil(n * percentile / 100) - 1]
                for percentile in percentiles.values()
            ),
        )
        for n, group in groups.items()
    ]


def test_count_edits_deduplicates_at_every_block_position(spark):
    offsets = [*range(-70, 200), 2**63 - 1, -(2**63)]
    edits = [
        {"kafka_offset": n, "kafka_partition": p, "namespace_id": n % 2}
        for n in offsets
        for p in (0, 1)
    ]
    silver_df = silver_rows(spark, edits + edits[::3])
    assert rows_of(count_edits(silver_df, "namespace_id")) == [
        (0, len(offsets)),
        (1, len(offsets)),
    ]


def test_prefilter_is_skipped_above_broadcast_limit(rows, monkeypatch):
    subset_df = rows.filter("key IS NULL OR key = 'k1'")
    monkeypatch.setattr(narrowing, "MAX_BROADCAST_KEYS", subset_df.count())
    assert_same_rows(narrowing.prefilter_by_keys(rows, subset_df, ["key"]), subset_df)
    assert (
        narrowing.prefilter_by_keys(rows, subset_df.union(subset_df), ["key"]) is rows
    )
