"""Per-page edit history. Sorts and joins for hot pages are split across tasks to avoid skew."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editlake.functions.edits import all_not_null, net_size_change
from editlake.operators.copies import deduplicate_records
from editlake.operators.ordered import with_neighbours
from editlake.operators.skew import compute_balanced_chunks, lookup, compute_salt_counts
from editlake.schemas import KAFKA_POSITION_COLUMNS, PAGE_KEY, KAFKA_ORDER_COLUMNS


def size_history(stored_silver: DataFrame) -> DataFrame:
    """Return every version of each page with its validity interval (SCD Type 2).

    ``follows_previous`` is false when a version's parent revision is not the previous version, which means
    an intermediate edit is missing from Silver.
    """
    valid_edits = stored_silver.filter(all_not_null(*PAGE_KEY, "text_size_after"))
    versions = with_neighbours(
        deduplicate_records(
            valid_edits,
            *PAGE_KEY,
            "kafka_timestamp",
            "text_size_after",
            "revision_before",
            "revision_after",
        ),
        keys=PAGE_KEY,
        order=KAFKA_ORDER_COLUMNS,
        chunk=compute_balanced_chunks(valid_edits, PAGE_KEY, KAFKA_ORDER_COLUMNS),
        carry=["kafka_timestamp", "revision_after"],
    )
    return versions.select(
        *PAGE_KEY,
        F.col("position").alias("version"),
        F.col("kafka_timestamp").alias("valid_from"),
        F.col("after.kafka_timestamp").alias("valid_to"),
        F.col("text_size_after").alias("page_size"),
        "revision_after",
        (F.col("revision_before") == F.col("before.revision_after")).alias(
            "follows_previous"
        ),
        *KAFKA_POSITION_COLUMNS,
    )


def patrol_backlog(stored_silver: DataFrame) -> DataFrame:
    """Return pages with unpatrolled edits since their last patrolled edit, if any."""
    page_edits = stored_silver.filter(all_not_null(*PAGE_KEY))
    sort_key = F.struct(*KAFKA_ORDER_COLUMNS)
    last_patrols = (
        page_edits.filter("is_patrolled")
        .groupBy(*PAGE_KEY)
        .agg(F.max(sort_key).alias("last_patrol"))
    )
    unpatrolled = page_edits.filter(~F.col("is_patrolled")).select(
        *PAGE_KEY, *KAFKA_ORDER_COLUMNS, "editor_name", "size_change"
    )
    joined = lookup(
        unpatrolled.distinct(),
        last_patrols,
        PAGE_KEY,
        "left",
        salts=compute_salt_counts(unpatrolled, PAGE_KEY),
    )
    pending = joined.filter(
        F.col("last_patrol").isNull() | (sort_key > F.col("last_patrol"))
    )
    return pending.groupBy(*PAGE_KEY).agg(
        F.count("*").alias("pending_edits"),
        F.count_distinct("editor_name").alias("editors"),
        F.min("kafka_timestamp").alias("pending_since"),
        net_size_change().alias("net_size_change"),
    )
