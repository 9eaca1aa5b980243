"""Readers for a data directory of feed, topic and layer exports, stored as ``<name>.parquet`` files or directories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editlake import schemas
from editlake.operators import gold
from editlake.operators.bronze import as_text
from editlake.operators.gold import GoldTableSpec
from editlake.schemas import KAFKA_PARTITION_COLUMNS
from editlake.sources.lake import open_gold_table
from editlake.sources.scratch import materialize, create_temp_path
from editlake.sources.storage import join_path
from editlake.sources.topic import read_parquet_stream

_SCHEMAS = {
    "feed_captures": schemas.FEED_CAPTURE,
    "topic_records": schemas.TOPIC_RECORD,
    "bronze_history": schemas.BRONZE,
    "silver_history": schemas.SILVER,
}
_PARTIAL_TABLE_NAMES = {
    gold.ARTICLES: "article_partials",
    gold.METRICS: "metric_partials",
    gold.SERVERS: "server_partials",
    gold.MINUTES: "minute_partials",
}


def feed_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the captured feed, with one row per capture."""
    return _read(spark, data_dir, "feed_captures")


def read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the captured feed as a stream."""
    return _read(spark, data_dir, "feed_captures", stream=True)


def topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the topic records as a batch DataFrame."""
    return _read(spark, data_dir, "topic_records")


def read_topic_as_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the topic records and convert them to the Bronze schema, ready for parsing."""
    return as_text(_read(spark, data_dir, "topic_records"))


def read_topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the topic records as a stream."""
    return _read(spark, data_dir, "topic_records", stream=True)


def build_replay_streams(
    spark: SparkSession, data_dir: str, steps: int
) -> list[DataFrame]:
    """Build ``steps`` streams over cumulative snapshots of the topic. The last one contains all records.

    A job that consumes the streams in sequence receives each record once, in arrival order, across multiple
    micro-batches, whereas :func:`read_topic_stream` delivers a small export in a single batch. In each snapshot,
    a partition ends just before its first record with a timestamp after that snapshot's cutoff.
    """
    records_df = topic_records(spark, data_dir)
    timestamp_micros = F.unix_micros("kafka_timestamp")
    offset = F.col("kafka_offset")
    cutoffs = records_df.select(timestamp_micros.alias("sent")).approxQuantile(
        "sent", [n / steps for n in range(1, steps)], 0.01
    )
    end_offsets_df = records_df.groupBy(*KAFKA_PARTITION_COLUMNS).agg(
        F.array(
            *(F.min(F.when(timestamp_micros > cutoff, offset)) for cutoff in cutoffs)
        ).alias("ends")
    )
    step = F.size(F.filter("ends", lambda end_offset: end_offset <= offset)).alias(
        "step"
    )
    staged_df = records_df.join(
        materialize(end_offsets_df, "end-offsets"), list(KAFKA_PARTITION_COLUMNS)
    ).select(*records_df.columns, step)

    path = create_temp_path(spark, "replay")
    staged_df.write.partitionBy("step").parquet(path)
    cumulative_step_ids = (
        ",".join(map(str, range(last_step + 1))) for last_step in range(steps)
    )
    return [
        read_parquet_stream(
            spark, join_path(path, f"step={{{step_ids}}}"), schemas.TOPIC_RECORD
        )
        for step_ids in cumulative_step_ids
    ]


def bronze_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored Bronze rows, including duplicates from replayed batches."""
    return _read(spark, data_dir, "bronze_history")


def silver_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored Silver rows, including duplicates from replayed batches."""
    return _read(spark, data_dir, "silver_history")


def partials_path(data_dir: str, spec: GoldTableSpec) -> str:
    """Return the path to a Gold table's partial aggregates."""
    return _table_path(data_dir, _PARTIAL_TABLE_NAMES[spec])


def read_partials(spark: SparkSession, data_dir: str, spec: GoldTableSpec) -> DataFrame:
    """Read a Gold table's partial aggregates, or return an empty DataFrame if the table is missing."""
    return open_gold_table(spark, spec, partials_path(data_dir, spec)).unmerged()


def read_all_partials(
    spark: SparkSession, data_dir: str
) -> dict[GoldTableSpec, DataFrame]:
    """Read the partial aggregates of all four Gold tables."""
    return {
        spec: read_partials(spark, data_dir, spec) for spec in gold.GOLD_TABLE_SPECS
    }


def _read(
    spark: SparkSession, data_dir: str, table_name: str, *, stream: bool = False
) -> DataFrame:
    path = _table_path(data_dir, table_name)
    schema = _SCHEMAS[table_name]
    return (
        read_parquet_stream(spark, path, schema)
        if stream
        else spark.read.schema(schema).parquet(path)
    )


def _table_path(data_dir: str, table_name: str) -> str:
    return join_path(data_dir, f"{table_name}.parquet")
