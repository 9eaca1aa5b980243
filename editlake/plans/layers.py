"""Plans that load the topic into the Bronze, Silver and Gold layers."""

from pyspark.sql import DataFrame, SparkSession

from editlake import schemas
from editlake.operators import bronze, gold, repair, serving, silver
from editlake.plans import REPLAY_STEPS, create_lake
from editlake.schemas import BATCH_ID
from editlake.sources import datasets
from editlake.sources.lake import Lake
from editlake.sources.scratch import create_output_dir
from editlake.sources.tables import write_if_absent
from editlake.streaming.medallion import (
    BronzeLoad,
    GoldLoad,
    MedallionLoad,
    SilverLoad,
    StrictSilverLoad,
)


def medallion_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load job and return record and key counts for each of its six tables."""
    lake = create_lake(spark, "medallion")
    MedallionLoad(lake).catch_up(datasets.read_topic_stream(spark, data_dir))
    return repair.table_sizes(
        lake.bronze.read(), lake.silver.read(), lake.gold_partials()
    )


def live_batch_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load job and return each micro-batch's duration and counts of rows read, dropped and written."""
    lake = create_lake(spark, "batch-progress")
    for stream_df in datasets.build_replay_streams(spark, data_dir, REPLAY_STEPS):
        MedallionLoad(lake, keep_progress=True).catch_up(stream_df)
    return lake.load_progress.read().select(BATCH_ID, *schemas.LOAD_PROGRESS.names)


def bronze_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all topic records into Bronze and return the table."""
    lake = create_lake(spark, "bronze")
    BronzeLoad(lake).catch_up(datasets.read_topic_stream(spark, data_dir))
    return lake.bronze.current()


def parsed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all topic events, including bot events, using the declared nested schema."""
    return bronze.parse_events(datasets.read_topic_as_bronze(spark, data_dir)).select(
        *schemas.KAFKA_POSITION_COLUMNS, *schemas.EVENT.names
    )


def silver_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load edits from the topic into Silver and return the table."""
    lake = create_lake(spark, "silver")
    SilverLoad(lake).catch_up(datasets.read_topic_stream(spark, data_dir))
    return lake.silver.current()


def silver_strict_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load Silver with strict validation and return the quarantined records."""
    return (
        _run_strict_load(spark, data_dir)
        .silver_quarantine.current()
        .drop("kafka_timestamp")
    )


def silver_strict_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load Silver with strict validation and return the valid edits."""
    return _run_strict_load(spark, data_dir).silver.current()


def silver_articles_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edits from the topic that change article text."""
    return silver.articles_only(
        silver.edits(datasets.read_topic_as_bronze(spark, data_dir))
    )


def edits_by_article(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the Gold article table from the whole topic, and return it."""
    return _write_gold(spark, data_dir, gold.ARTICLES)


def namespace_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the Gold metric table from the whole topic, and return it."""
    return _write_gold(spark, data_dir, gold.METRICS)


def edits_by_server(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the Gold server table from the whole topic, and return it."""
    return _write_gold(spark, data_dir, gold.SERVERS)


def edits_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the Gold minute table from the topic and return its totals."""
    lake = create_lake(spark, gold.MINUTES.name)
    GoldLoad(lake, gold.MINUTES).catch_up(datasets.read_topic_stream(spark, data_dir))
    return serving.minute_totals(lake.gold(gold.MINUTES).unmerged())


def edits_by_language_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the topic's edits by language code."""
    return gold.edits_by_language_code(
        silver.edits(datasets.read_topic_as_bronze(spark, data_dir), ["server_name"])
    )


def _run_strict_load(spark: SparkSession, data_dir: str) -> Lake:
    lake = create_lake(spark, "strict-silver")
    StrictSilverLoad(lake).catch_up(datasets.read_topic_stream(spark, data_dir))
    return lake


def _write_gold(
    spark: SparkSession, data_dir: str, aggregate: gold.GoldTableSpec
) -> DataFrame:
    edits_df = silver.edits(
        datasets.read_topic_as_bronze(spark, data_dir), aggregate.silver_columns
    )
    return write_if_absent(
        aggregate.compute(edits_df), create_output_dir(spark, aggregate.name)
    )
