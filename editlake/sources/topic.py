"""The topic between the ingest job and its consumers, backed by either Kafka or a directory.

Both implementations provide streams with the columns of :data:`editlake.schemas.TOPIC_RECORD` and publish the
output of :func:`editlake.operators.feed.outgoing_records`.
"""

import json
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from editlake.operators.feed import READ_ORDER
from editlake.schemas import INT, LONG, TOPIC_RECORD, columns
from editlake.sources import storage
from editlake.sources.tables import BatchTable, StreamSourceTable

# Cap the batch size so that a failure while processing a backlog loses at most one bounded batch of work.
MAX_BYTES_PER_BATCH = 64 * 2**30
MAX_RECORDS_PER_BATCH = 50_000_000
# About three seconds of parsing.
MAX_RECORDS_PER_TASK = 100_000


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that recursively picks up existing and new files in a directory."""
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": MAX_BYTES_PER_BATCH}
    )
    # By default, Spark silently skips files that are over a week older than the newest file.
    return spark.readStream.options(
        recursiveFileLookup=True, maxFileAge="36500d", **rate_limit
    )


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet data from ``path``, which may be a directory or a single file."""
    if storage.is_file(spark, path):
        # The file source only accepts directories and globs, so wrap the file name in a brace glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    return (
        create_file_stream_reader(spark, files_per_batch).schema(schema).parquet(path)
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka-backed topic. Spark's Kafka connector must be on the classpath."""

    spark: SparkSession
    brokers: str
    name: str
    starting_offsets: str = "latest"
    fail_on_data_loss: bool = False

    @property
    def starts_at_end(self) -> bool:
        """Whether a new consumer may miss records published before its first batch."""
        return self.starting_offsets != "earliest"

    def stream(self) -> DataFrame:
        """Stream the records. By default, a new consumer starts at the latest offsets and tolerates expired ones."""
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "startingOffsets": self.starting_offsets,
            "failOnDataLoss": self.fail_on_data_loss,
            "maxOffsetsPerTrigger": MAX_RECORDS_PER_BATCH,
            # Keying by title causes partition skew, so split hot partitions across several tasks.
            "maxRecordsPerPartition": MAX_RECORDS_PER_TASK,
        }
        messages_df = self.spark.readStream.load(format="kafka", **options)
        return messages_df.select(
            "topic", "partition", "offset", "timestamp", "key", "value"
        ).toDF(*TOPIC_RECORD.names)

    def publish(self, records_df: DataFrame, batch_id: int) -> None:
        """Publish ``records_df`` with at-least-once delivery: a batch replayed after a crash is sent again."""
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "topic": self.name,
            # Delivery settings: wait for all replicas, retry three times, block for ten seconds at most.
            "kafka.acks": "all",
            "kafka.retries": 3,
            "kafka.max.block.ms": 10_000,
        }
        messages_df = records_df.select("key_bytes", "value_bytes").toDF("key", "value")
        messages_df.write.save(format="kafka", mode="append", **options)

    def tables(self) -> list[BatchTable]:
        """Return the tables that :meth:`publish` writes to."""
        return []


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a directory of Parquet files, for deployments without a broker.

    Records with the same key share a partition, and offsets are contiguous within each partition.
    Published records also retain their source capture ID and frame number.
    """

    spark: SparkSession
    path: str
    name: str = "changes"
    partitions: int = 8
    starts_at_end = False

    @property
    def records(self) -> BatchTable:
        """The table of published records."""
        return StreamSourceTable(
            self.spark, self.path, columns(TOPIC_RECORD, capture_id=LONG, frame_no=INT)
        )

    def stream(self) -> DataFrame:
        """Stream the records from the earliest offset."""
        storage.create_dir(self.spark, self.path)
        return read_parquet_stream(self.spark, self.path, TOPIC_RECORD)

    def publish(self, records_df: DataFrame, batch_id: int) -> None:
        """Append ``records_df`` at the next available offsets, using ``received_at`` as the broker timestamp.

        Offsets are assigned without shuffling the records: counts per task and topic partition determine each task's
        starting offsets. Tasks are ordered by their earliest ``received_at``, and records within a task by read order.
        ``records_df`` is evaluated twice and must be partitioned identically both times, as file or cache reads are.
        """
        partition = F.pmod(F.hash("key_bytes"), F.lit(self.partitions))
        partitioned_df = records_df.withColumn("kafka_partition", partition)
        group_col = F.spark_partition_id() * self.partitions + F.col("kafka_partition")
        # One group per (task, topic partition). Safe to collect: the batch size, and so the task count, is bounded.
        stats_df = (
            partitioned_df.withColumn("cell", group_col)
            .groupBy("cell")
            .agg(F.min(F.unix_micros("received_at")), F.count("*"))
        )
        group_stats = sorted(stats_df.collect())
        end_offsets = Counter(
            dict(self._sizes.read_previous(batch_id).drop("batch_id").collect())
        )

        # A record's offset is its index among the sorted rows of its task, plus a constant delta for its group.
        offset_deltas = [0] * (group_stats[-1][0] + 1 if group_stats else 0)
        rows_per_task = Counter()
        for group_id, _, count in group_stats:
            offset_deltas[group_id] = -rows_per_task[group_id // self.partitions]
            rows_per_task[group_id // self.partitions] += count
        for group_id, _, count in sorted(group_stats, key=lambda row: row[1] or 0):
            offset_deltas[group_id] += end_offsets[group_id % self.partitions]
            end_offsets[group_id % self.partitions] += count

        row_index = F.monotonically_increasing_id() - F.shiftleft(
            F.spark_partition_id().cast(LONG), 33
        )
        output_df = partitioned_df.sortWithinPartitions(
            "kafka_partition", *READ_ORDER
        ).withColumns(
            {
                "kafka_topic": F.lit(self.name),
                "kafka_offset": row_index
                + F.from_json(F.lit(json.dumps(offset_deltas)), "array<long>")[
                    group_col
                ],
                "kafka_timestamp": F.col("received_at"),
            }
        )
        self.records.append(output_df, batch_id)
        updated_sizes = F.lit(
            [end_offsets[partition_id] for partition_id in range(self.partitions)]
        ).cast("array<long>")
        updated_sizes = self.spark.range(0, 1, numPartitions=1).select(
            F.posexplode(updated_sizes).alias("kafka_partition", "size")
        )
        self._sizes.append(updated_sizes, batch_id)

    def tables(self) -> list[BatchTable]:
        """Return the tables that :meth:`publish` writes to."""
        return [self.records, self._sizes]

    @property
    def _sizes(self) -> BatchTable:
        """The table of per-partition record counts (end offsets) after each batch."""
        return BatchTable(
            self.spark,
            storage.join_path(self.path, "_sizes"),
            columns(kafka_partition=INT, size=LONG),
        )


Topic = KafkaTopic | FolderTopic
