"""Tests for model quality on holdout data, data leakage and edge-case inputs."""

import logging
from collections import defaultdict

import numpy as np
import pytest

from editlake import schemas
from editlake.models import classifier
from editlake.models.bots import score_events
from editlake.models.editor_kinds import cluster_editors
from editlake.models.forecast import backtest
from editlake.operators.bronze import decode
from editlake.plans import learning
from editlake.schemas import BOOLEAN, LONG, STRING, columns
from tests.builders import at, record, silver_rows, table
from tests.compare import assert_same_rows, rows_of, run_sql

BOT_LABELS = """
    SELECT kafka_topic, kafka_partition, kafka_offset,
           CASE WHEN bot IS NULL THEN 'unlabelled'
                WHEN kafka_timestamp > (SELECT max(kafka_timestamp) FROM topic_records) - INTERVAL 12 HOUR THEN 'test'
                ELSE 'train' END AS split,
           bot AS is_bot
    FROM ${topic_events} WHERE "user" IS NOT NULL
"""
REVERT_LABELS = """
    SELECT server_name, revision_after AS revision,
           if(kafka_timestamp > (SELECT max(kafka_timestamp) FROM silver_history) - INTERVAL 120 HOUR,
              'test', 'train') AS split,
           (server_name, revision) IN (SELECT (server_name, reverted_revision) FROM ${reverted_edits}) AS reverted
    FROM ${first_sent_revisions}
"""
HOURLY_EDITS = """
    SELECT server_name, epoch_us(kafka_timestamp) // 3600000000 AS hour, count(*) AS edits
    FROM ${distinct_edits} GROUP BY ALL
"""
EDITOR_HABITS = """
    SELECT editor_name, count(*) AS edits, avg((is_minor_edit IS TRUE)::INT) AS minor_share,
           avg((is_patrolled IS TRUE)::INT) AS patrolled_share, avg(abs(coalesce(size_change, 0))) AS mean_change
    FROM ${distinct_edits} WHERE editor_name IS NOT NULL GROUP BY ALL
"""
CLASSIFIERS = [
    (learning.bot_classifier, BOT_LABELS, 0.95),
    (learning.revert_risk, REVERT_LABELS, 0.8),
]


def compute_auc(rows: list[tuple]) -> float:
    """Compute test-set AUC over all positive/negative pairs. Each row must end with (split, label, score)."""
    positives, negatives = (
        np.array(
            [
                score
                for *_, split, label, score in rows
                if split == "test" and label is target_label
            ]
        )
        for target_label in (True, False)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


@pytest.mark.parametrize(
    ("plan", "labels", "least_auc"), CLASSIFIERS, ids=["bots", "reverts"]
)
def test_classifier_holdout_auc_meets_threshold_and_is_logged(
    spark, data_root, caplog, plan, labels, least_auc
):
    with caplog.at_level(logging.INFO, "editlake"):
        rows = rows_of(plan(spark, str(data_root / "sf0.01")))
    assert [row[:-1] for row in rows] == rows_of(run_sql(data_root / "sf0.01", labels))
    assert compute_auc(rows) >= least_auc
    logged_metrics = [
        entry.args[1] for entry in caplog.records if entry.name == classifier.__name__
    ]
    assert [metrics["auc"] for metrics in logged_metrics] == [
        pytest.approx(compute_auc(rows))
    ]


@pytest.mark.parametrize(
    ("plan", "labels"), [case[:2] for case in CLASSIFIERS], ids=["bots", "reverts"]
)
def test_classifier_scores_all_edge_case_rows(
    spark, crowded_dir, small_hot_keys, plan, labels
):
    rows = rows_of(plan(spark, str(crowded_dir)))
    assert [row[:-1] for row in rows] == rows_of(run_sql(crowded_dir, labels))
    assert all(0 <= row[-1] <= 1 for row in rows)


def test_holdout_labels_do_not_leak_into_bot_scores(spark):
    def compute_scores(flipped: bool) -> list[tuple]:
        records = [
            record(
                n,
                at(hours=n / 4),
                user=f"U{n % 7}",
                minor=n % 2 == 0,
                bot=(n % 7 < 2) != (flipped and n > 151),
            )
            for n in range(200)
        ]
        scored_df = score_events(decode(table(spark, records, schemas.TOPIC_RECORD)))
        return rows_of(scored_df.select("kafka_offset", "split", "bot_score"))

    baseline_scores = compute_scores(flipped=False)
    assert [offset for offset, split, _ in baseline_scores if split == "test"] == list(
        range(152, 200)
    )
    assert compute_scores(flipped=True) == baseline_scores


@pytest.mark.parametrize(
    ("flags", "score"),
    [([None, None], 0.5), ([True, False], 2 / 3), ([False, True], 1 / 3)],
)
def test_scoring_handles_fewer_than_two_training_classes(spark, flags, score):
    records = [
        record(day, at(days=day), user="Ann", bot=flag)
        for day, flag in enumerate(flags)
    ]
    scored_df = score_events(decode(table(spark, records, schemas.TOPIC_RECORD)))
    assert [row[-1] for row in rows_of(scored_df)] == pytest.approx(
        [score, score], abs=1e-4
    )


def test_auc_counts_ties_as_half(spark):
    cases = [
        ("test", True, 9),
        ("test", True, 5),
        ("test", False, 5),
        ("test", False, 1),
        ("train", True, 0),
    ]
    schema = columns(split=STRING, label=BOOLEAN, tenths=LONG)
    scored_df = table(spark, [dict(zip(schema.names, case)) for case in cases], schema)
    metrics_df = classifier.evaluate_scores(
        scored_df.withColumn("p", scored_df.tenths / 10), "label", "p"
    )
    assert_same_rows(metrics_df, [(4, 2, 3.5 / 4, (0.01 + 0.25 + 0.25 + 0.01) / 4)])


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_seasonal_naive_baseline(spark, data_root, scale):
    counts = defaultdict(
        int,
        {row[:2]: row[2] for row in rows_of(run_sql(data_root / scale, HOURLY_EDITS))},
    )
    start = max(hour for _, hour in counts) - 47
    servers = sorted({server for server, hour in counts if hour < start} - {None})
    keys = [(server, hour) for server in servers for hour in range(start, start + 48)]
    actual = np.array([counts[key] for key in keys])
    baseline = np.array(
        [counts[server, start - 24 + (hour - start) % 24] for server, hour in keys]
    )

    rows = rows_of(learning.traffic_forecast(spark, str(data_root / scale)))
    forecast = np.array([row[3] for row in rows])
    assert [(server, time.timestamp() / 3600, n) for server, time, n, _ in rows] == [
        (*k, counts[k]) for k in keys
    ]
    assert forecast.min() >= 0
    assert ((forecast - actual) ** 2).sum() < 0.8 * ((baseline - actual) ** 2).sum()
    assert forecast.sum() == pytest.approx(actual.sum(), rel=0.3)


def test_holdout_period_does_not_leak_into_forecast(spark):
    def make_edits(server: str, hours) -> list[dict]:
        return [
            {"server_name": server, "kafka_timestamp": at(hours=hour)} for hour in hours
        ]

    history = (
        make_edits("steady", range(0, 72, 2))
        + make_edits("long gone", [-5000])
        + [{"kafka_timestamp": at(hours=119)}]
    )
    baseline_df = backtest(silver_rows(spark, history))
    spike_df = backtest(
        silver_rows(
            spark, history + make_edits("steady", [72] * 50) + make_edits("new", [100])
        )
    )
    assert_same_rows(baseline_df.drop("actual_edits"), spike_df.drop("actual_edits"))
    assert rows_of(spike_df.groupBy("server_name").count()) == [
        ("long gone", 48),
        ("steady", 48),
    ]


def test_forecast_uses_two_month_old_edits(spark):
    old_edits = [
        {"server_name": "quiet", "kafka_timestamp": at(hours=hour)}
        for hour in range(168)
    ] * 3
    forecast = backtest(
        silver_rows(spark, [*old_edits, {"kafka_timestamp": at(days=72, hours=-1)}])
    )
    assert rows_of(forecast.groupBy().sum("forecast_edits")) == [
        (pytest.approx(len(old_edits) * 2 / 70),)
    ]


def test_classifier_learns_rare_value_of_high_cardinality_feature(spark):
    train_df = spark.range(7502).selectExpr(
        "'train' AS split",
        "id >= 7500 AS rare",
        "named_struct('namespace', id div 3) AS traits",
    )
    scored_df = train_df.withColumn("score", classifier.fit(train_df, "rare").score())
    (_, common_score), (_, rare_score) = rows_of(scored_df.groupBy("rare").avg("score"))
    assert rare_score > 100 * common_score


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_editor_clusters_have_low_within_cluster_variance(spark, data_root, scale):
    result_df = learning.editor_clusters(spark, str(data_root / scale))
    assert_same_rows(
        result_df.drop("cluster"), run_sql(data_root / scale, EDITOR_HABITS)
    )

    edits, minor_share, patrolled_share, mean_change, cluster = np.array(
        [row[1:] for row in rows_of(result_df)]
    ).T
    features = np.column_stack(
        [np.log(edits), minor_share, patrolled_share, np.log1p(mean_change)]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(cluster) == set(range(5))
    centroids = np.array(
        [features[cluster == cluster_id].mean(axis=0) for cluster_id in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == cluster).mean() >= 0.9
    assert (
        distances[np.arange(len(features)), cluster.astype(int)].sum()
        <= 0.55 * (features**2).sum()
    )


@pytest.mark.parametrize(
    "minor_flags", [[True], [True, True, True], [True, False, True, False]]
)
def test_editors_with_identical_features_share_a_cluster(spark, minor_flags):
    edits = [
        {"editor_name": f"E{n}", "is_minor_edit": flag}
        for n, flag in enumerate(minor_flags)
    ]
    assignments = rows_of(
        cluster_editors(silver_rows(spark, edits))
        .select("minor_share", "cluster")
        .distinct()
    )
    assert (
        len(assignments)
        == len({cluster for _, cluster in assignments})
        == len(set(minor_flags))
    )
