"""Deduplication and exact counts for stored Bronze or Silver tables that contain replayed Kafka records.

Rows with the same Kafka position are identical. Duplicates within a task are always merged before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editlake.schemas import KAFKA_POSITION_COLUMNS, KAFKA_PARTITION_COLUMNS

# Composite key for a block of 64 consecutive offsets, any subset of which fits in a 64-bit bitmap.
OFFSET_BLOCK_KEY = (*KAFKA_PARTITION_COLUMNS, "offset_block")


def deduplicate_records(df: DataFrame, *cols: Column | str) -> DataFrame:
    """Return one row per record with its Kafka position and ``cols``. Only these columns are shuffled."""
    return df.select(*KAFKA_POSITION_COLUMNS, *cols).distinct()


def count_edits(stored_silver: DataFrame, *group_keys: Column | str) -> DataFrame:
    """Return the exact count of distinct ``edits``, grouped by ``group_keys``.

    Offsets are dense, so one bitmap per block shuffles far less data than one row per record.
    """
    keyed_df = stored_silver.select(*KAFKA_POSITION_COLUMNS, *group_keys)
    key_names = keyed_df.columns[len(KAFKA_POSITION_COLUMNS) :]
    bitmaps_df = (
        with_offset_block(keyed_df)
        .groupBy(*key_names, *OFFSET_BLOCK_KEY)
        .agg(offset_bitmap().alias("bits"))
    )
    return bitmaps_df.groupBy(*key_names).agg(F.sum(F.bit_count("bits")).alias("edits"))


def with_offset_block(df: DataFrame) -> DataFrame:
    """Add the ``offset_block`` column required by :data:`OFFSET_BLOCK_KEY`."""
    return df.withColumn("offset_block", F.shiftright("kafka_offset", 6))


def offset_bitmap(condition: Column | bool = True) -> Column:
    """Aggregate an offset block into a bitmap with one bit set per record matching ``condition``."""
    bit = F.expr("shiftleft(1L, int(kafka_offset & 63))")
    return F.bit_or(F.when(F.lit(condition), bit).otherwise(0))
