"""Schema evolution for Silver: adds event fields that have always been present in the feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from editlake.functions.edits import all_not_null
from editlake.operators import bronze, silver
from editlake.operators.narrowing import prefilter_by_keys
from editlake.schemas import (
    KAFKA_POSITION_COLUMNS,
    INT,
    LONG,
    KAFKA_PARTITION_COLUMNS,
    SILVER,
    STRING,
    columns,
)
from editlake.sources.lake import Lake
from editlake.sources.scratch import cached
from editlake.sources.tables import BatchTable
from editlake.streaming.view import LiveView

NEW_FIELDS = {"log_type": STRING, "log_action": STRING, "tags": ArrayType(STRING)}
_SEED_BATCH = -1


class WideSilver(LiveView):
    """Extends Silver with the log type, log action and tags of each edit.

    :meth:`seed` backfills these fields for existing edits, and each batch appends only edits not in the backfill.
    The highest backfilled offset of each partition is recorded, so batches past it can skip deduplication.
    """

    name = "wide_silver"
    output_mode = "append"
    schema = columns(SILVER, **NEW_FIELDS, filled_from=STRING)

    def __init__(self, lake: Lake):
        super().__init__(lake)
        offsets_schema = columns(
            kafka_topic=STRING, kafka_partition=INT, last_offset=LONG
        )
        self.stored_ends = BatchTable(
            self.spark, lake.view_path(self.name, "stored_ends"), offsets_schema
        )

    def open_table(self, path: str) -> BatchTable:
        return BatchTable(self.spark, path, self.schema, by_day=True)

    def seed(self, silver_df: DataFrame, bronze_df: DataFrame) -> None:
        """Write the deduplicated Silver edits, backfilling the new fields where Bronze still has the record.

        Call this before the job first starts; later calls are no-ops. A single aggregation both deduplicates and
        merges the two inputs, so each is shuffled only once.
        """
        old_values = F.struct(
            *(name for name in SILVER.names if name not in KAFKA_POSITION_COLUMNS)
        )
        edits = silver_df.select(*KAFKA_POSITION_COLUMNS, old_values.alias("old"))
        parsed_df = bronze.with_event(bronze_df, "bot", **NEW_FIELDS)
        new_fields_df = parsed_df.select(
            *KAFKA_POSITION_COLUMNS, F.struct(*NEW_FIELDS).alias("new")
        )
        grouped = edits.unionByName(new_fields_df, allowMissingColumns=True).groupBy(
            *reversed(KAFKA_POSITION_COLUMNS)
        )
        merged_df = grouped.agg(
            *(F.first(side, ignorenulls=True).alias(side) for side in ("old", "new"))
        ).filter(all_not_null("old"))
        filled_from = (
            F.when(all_not_null("new"), "bronze").otherwise("none").alias("filled_from")
        )
        self.table.append(
            merged_df.select(*KAFKA_POSITION_COLUMNS, "old.*", "new.*", filled_from),
            _SEED_BATCH,
        )

        by_partition = self.table.read_batches([_SEED_BATCH]).groupBy(
            *KAFKA_PARTITION_COLUMNS
        )
        self.stored_ends.append(
            by_partition.agg(F.max("kafka_offset").alias("last_offset")), 0
        )

    def plan(self, source: DataFrame) -> DataFrame:
        parsed_df = bronze.with_event(bronze.as_text(source), **NEW_FIELDS)
        return self.transform(silver.flatten(parsed_df, undeclared=NEW_FIELDS))

    def transform(self, edits: DataFrame) -> DataFrame:
        return edits.withColumn("filled_from", F.lit("topic"))

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as edits:
            start_offsets = edits.groupBy(*KAFKA_PARTITION_COLUMNS).agg(
                F.min("kafka_offset").alias("first_offset")
            )
            overlaps = start_offsets.join(
                self.stored_ends.current(), list(KAFKA_PARTITION_COLUMNS)
            ).filter("first_offset <= last_offset")
            if not overlaps.isEmpty():
                backfilled_df = prefilter_by_keys(
                    self.table.read_batches([_SEED_BATCH]),
                    edits,
                    KAFKA_POSITION_COLUMNS,
                )
                edits = edits.join(
                    backfilled_df, list(KAFKA_POSITION_COLUMNS), "left_anti"
                )
            self.table.append(edits, batch_id)
