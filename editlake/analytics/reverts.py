"""Revert and edit war detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editlake.functions.edits import all_not_null
from editlake.schemas import PAGE_KEY, KAFKA_ORDER_COLUMNS

REVISION_KEY = ("server_name", "revision_after")
_SIZE_COLUMNS = ("text_size_before", "text_size_after")
_COMPARISON_COLUMNS = (
    "article_title",
    "editor_name",
    "revision_before",
    *_SIZE_COLUMNS,
    "event_timestamp",
)


def deduplicate_revisions(
    stored_silver: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Keep each revision's first record in Kafka order, with the columns for :func:`find_reverts` and ``extra_cols``."""
    return (
        stored_silver.filter(all_not_null(*REVISION_KEY))
        .groupBy(*REVISION_KEY)
        .agg(
            F.min(
                F.struct(*KAFKA_ORDER_COLUMNS, *_COMPARISON_COLUMNS, *extra_cols)
            ).alias("first")
        )
        .select(*REVISION_KEY, "first.*")
    )


def find_reverts(revisions: DataFrame) -> DataFrame:
    """Find revisions that undo a different editor's parent revision by restoring the previous page size."""
    reverted_candidates = revisions.filter(
        F.col("text_size_before") != F.col("text_size_after")
    ).select(
        *PAGE_KEY,
        F.col("revision_after").alias("reverted_revision"),
        F.col("text_size_before").alias("restored_size"),
        F.col("editor_name").alias("reverted_editor"),
        F.col("event_timestamp").alias("made_at"),
    )
    reverting_candidates = revisions.withColumnsRenamed(
        {
            "revision_after": "reverting_revision",
            "revision_before": "reverted_revision",
            "text_size_after": "restored_size",
            "editor_name": "reverting_editor",
        }
    )
    return (
        reverting_candidates.join(
            reverted_candidates, [*PAGE_KEY, "reverted_revision", "restored_size"]
        )
        .filter(F.col("reverting_editor") != F.col("reverted_editor"))
        .select(
            "server_name",
            "reverting_revision",
            "reverted_revision",
            "article_title",
            "reverting_editor",
            "reverted_editor",
            F.col("kafka_timestamp").alias("reverted_at"),
            F.try_subtract("event_timestamp", "made_at").alias("seconds_to_revert"),
        )
    )


def reverted_edits(stored_silver: DataFrame) -> DataFrame:
    """Run :func:`find_reverts` on all stored revisions after deduplication."""
    return find_reverts(deduplicate_revisions(stored_silver))


def edit_wars(stored_silver: DataFrame, min_reverts: int = 3) -> DataFrame:
    """Find editor pairs who reverted each other on a page at least once each and ``min_reverts`` times in total."""
    editor_a = F.least("reverting_editor", "reverted_editor").alias("editor_a")
    editor_b = F.greatest("reverting_editor", "reverted_editor").alias("editor_b")
    is_revert_by_a = F.col("reverting_editor") < F.col("reverted_editor")
    editor_pairs = (
        reverted_edits(stored_silver)
        .groupBy(*PAGE_KEY, editor_a, editor_b)
        .agg(
            F.count_if(is_revert_by_a).alias("reverts_by_a"),
            F.count_if(~is_revert_by_a).alias("reverts_by_b"),
            F.min("reverted_at").alias("first_revert"),
            F.max("reverted_at").alias("last_revert"),
        )
    )
    reverts_by_a = F.col("reverts_by_a")
    reverts_by_b = F.col("reverts_by_b")
    return editor_pairs.filter(
        (reverts_by_a > 0)
        & (reverts_by_b > 0)
        & (reverts_by_a + reverts_by_b >= min_reverts)
    )
