"""Plans that train and apply machine learning models."""

from pyspark.sql import DataFrame, SparkSession

from editlake.models.bots import score_events
from editlake.models.editor_kinds import cluster_editors
from editlake.models.forecast import backtest
from editlake.models.revert_risk import score_revisions
from editlake.sources import datasets


def bot_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the bot probability of each topic event and log holdout metrics."""
    return score_events(datasets.read_topic_as_bronze(spark, data_dir))


def revert_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the revert probability of each stored revision and log holdout metrics."""
    return score_revisions(datasets.silver_history(spark, data_dir))


def traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each wiki's hourly edit forecast on the last two days, training on earlier days."""
    return backtest(datasets.silver_history(spark, data_dir))


def editor_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each editor to one of five clusters."""
    return cluster_editors(datasets.silver_history(spark, data_dir))
