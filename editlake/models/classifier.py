"""Logistic regression on categorical features, with evaluation on a held-out test set."""

import json
import logging
import math
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from editlake.functions.clock import HOUR
from editlake.sources.scratch import materialize_with_metrics

_log = logging.getLogger(__name__)

TRAIN = "train"
TEST = "test"

# Scores are rounded to this many decimals to hide differences from floating-point summation order and to bound
# the number of distinct scores sorted during evaluation.
_DECIMALS = 5
# Hash buckets per feature. Feature hashing bounds the model size without dropping any values.
_NUM_BUCKETS = 2**16


def split_by_time(df: DataFrame, test_hours: int) -> Column:
    """Return TEST for rows less than ``test_hours`` older than the latest row in ``df``, otherwise TRAIN."""
    latest_micros = df.agg(F.max(F.unix_micros("kafka_timestamp"))).scalar()
    age_micros = latest_micros - F.unix_micros("kafka_timestamp")
    return F.when(age_micros < test_hours * HOUR * 1_000_000, TEST).otherwise(TRAIN)


@dataclass(frozen=True)
class HashedLogisticModel:
    """Model with log-odds ``intercept`` plus the sum of ``weights[feature][bucket]``. Unseen buckets have weight 0."""

    intercept: float
    weights: Mapping[str, Mapping[str, float]]

    def score(self) -> Column:
        """Predict a probability from the ``traits`` column, as a native expression that also works in streaming."""
        log_odds = F.lit(self.intercept)
        for feature, bucket_weights in self.weights.items():
            weight_map = F.from_json(
                F.lit(json.dumps(bucket_weights)), "map<string,double>"
            )
            log_odds += F.zeroifnull(weight_map[_feature_bucket(feature)])
        return F.round(1 / (1 + F.exp(-log_odds)), _DECIMALS)


def fit(examples_df: DataFrame, label_col: str) -> HashedLogisticModel:
    """Fit a model that predicts ``label_col`` from ``traits``, using the rows whose ``split`` is TRAIN.

    Identical examples are aggregated into one weighted row, so training iterates over distinct feature
    combinations instead of all rows. If the training set has fewer than two classes, the model predicts the
    smoothed positive rate for every row.
    """
    train_df = (
        examples_df.filter(F.col("split") == TRAIN)
        .groupBy("traits", F.col(label_col).cast("int").alias("label"))
        .count()
    )
    train_df, metrics = materialize_with_metrics(
        train_df,
        "training",
        rows=F.sum("count"),
        positives=F.sum(F.col("count") * F.col("label")),
    )
    positives = metrics["positives"] or 0
    negatives = (metrics["rows"] or 0) - positives
    if not positives or not negatives:
        return HashedLogisticModel(math.log((positives + 1) / (negatives + 1)), {})

    tokens = [
        F.concat(F.lit(f"{feature}="), _feature_bucket(feature))
        for feature in train_df.schema["traits"].dataType.names
    ]
    train_df = train_df.withColumn("words", F.array(*tokens))
    encoder = CountVectorizer(
        inputCol="words", outputCol="features", vocabSize=len(tokens) * _NUM_BUCKETS
    ).fit(train_df)
    model = LogisticRegression(weightCol="count", regParam=0.005, maxIter=15).fit(
        encoder.transform(train_df)
    )
    weights = defaultdict(dict)
    for token, weight in sorted(
        zip(encoder.vocabulary, model.coefficients.toArray().tolist())
    ):
        feature, _, bucket = token.partition("=")
        weights[feature][bucket] = weight
    return HashedLogisticModel(model.intercept, weights)


def evaluate_scores(scored_df: DataFrame, label_col: str, score_col: str) -> DataFrame:
    """Return one row of metrics for the TEST split: row count, positive count, ROC AUC and Brier score."""
    score_counts_df = (
        scored_df.filter(F.col("split") == TEST)
        .groupBy(F.round(score_col, _DECIMALS).alias("score"))
        .agg(
            F.count_if(label_col).alias("positives"),
            F.count_if(~F.col(label_col)).alias("negatives"),
        )
    )
    positives = F.col("positives")
    negatives = F.col("negatives")
    score = F.col("score")
    negatives_below = F.sum(negatives).over(Window.orderBy("score")) - negatives / 2
    mean_negatives_below = F.try_divide(
        F.sum(positives * F.col("outscored")), F.sum(positives)
    )
    squared_errors = positives * (1 - score) ** 2 + negatives * score**2
    return score_counts_df.withColumn("outscored", negatives_below).agg(
        F.coalesce(F.sum(positives + negatives), F.lit(0)).alias("test_rows"),
        F.coalesce(F.sum(positives), F.lit(0)).alias("positives"),
        F.try_divide(mean_negatives_below, F.sum(negatives)).alias("auc"),
        F.try_divide(F.sum(squared_errors), F.sum(positives + negatives)).alias(
            "brier_score"
        ),
    )


def fit_and_score(examples_df: DataFrame, label_col: str, score_col: str) -> DataFrame:
    """Fit a model, replace ``traits`` with ``score_col`` on all rows, and log the :func:`evaluate_scores` metrics."""
    scored_df = examples_df.withColumn(
        score_col, fit(examples_df, label_col).score()
    ).drop("traits")
    _log.info(
        "Quality of %s on held-out rows: %s",
        score_col,
        evaluate_scores(scored_df, label_col, score_col).first().asDict(),
    )
    return scored_df


def _feature_bucket(feature: str) -> Column:
    return F.pmod(F.xxhash64(F.col("traits")[feature]), F.lit(_NUM_BUCKETS)).cast(
        "string"
    )
