"""Revert risk scoring, so that patrollers can review the highest-risk revisions first."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editlake.analytics.reverts import REVISION_KEY, find_reverts, deduplicate_revisions
from editlake.models.classifier import fit_and_score, split_by_time
from editlake.models.traits import (
    is_anonymous,
    signed_log_bucket,
    summary_style,
    feature_struct,
)
from editlake.sources.scratch import materialize


def score_revisions(stored_silver: DataFrame, test_hours: int = 120) -> DataFrame:
    """Compute a revert ``risk`` in [0, 1] for each revision, holding out the last ``test_hours`` for testing.

    Features use only the revision's own columns, so an edit can be scored as soon as it is made.
    """
    revisions_df = materialize(
        deduplicate_revisions(
            stored_silver,
            "change_type",
            "namespace_id",
            "is_minor_edit",
            "is_patrolled",
            "size_change",
            summary_style("edit_summary").alias("summary"),
        ),
        "revisions",
    )
    reverted_df = (
        find_reverts(revisions_df)
        .select("server_name", "reverted_revision", F.lit(True))
        .distinct()
    )
    examples_df = revisions_df.join(
        reverted_df.toDF(*REVISION_KEY, "undone"), list(REVISION_KEY), "left"
    ).select(
        "server_name",
        F.col("revision_after").alias("revision"),
        split_by_time(stored_silver, test_hours).alias("split"),
        F.col("undone").isNotNull().alias("reverted"),
        feature_struct(
            anonymous=is_anonymous("editor_name"),
            type=F.col("change_type"),
            namespace=F.col("namespace_id"),
            minor=F.col("is_minor_edit"),
            patrolled=F.col("is_patrolled"),
            size_change=signed_log_bucket(F.col("size_change")),
            summary=F.col("summary"),
        ).alias("traits"),
    )
    return fit_and_score(
        materialize(examples_df, "revert-examples"), "reverted", "risk"
    )
