"""Bot detection, mainly for events that reach Silver because their bot flag is missing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editlake.functions.edits import all_not_null
from editlake.models.classifier import TRAIN, fit_and_score, split_by_time
from editlake.models.traits import (
    is_anonymous,
    signed_log_bucket,
    summary_style,
    feature_struct,
)
from editlake.operators.bronze import parse_events
from editlake.operators.skew import lookup
from editlake.schemas import KAFKA_POSITION_COLUMNS
from editlake.sources.scratch import materialize

UNLABELLED = "unlabelled"


def score_events(bronze: DataFrame, test_hours: int = 12) -> DataFrame:
    """Compute a ``bot_score`` in [0, 1] for each event with a user, holding out labels from the last ``test_hours``.

    Features come from the event itself and from the bot flags of the account's other training events. An
    event's own flag is excluded from that history (leave-one-out) to prevent target leakage.
    """
    events_df = parse_events(
        bronze,
        "user",
        "bot",
        "type",
        "namespace",
        "comment",
        "minor",
        "patrolled",
        "length",
    )
    features = feature_struct(
        named_bot=F.col("user").rlike(r"(?i)bot\z"),
        anonymous=is_anonymous("user"),
        type=F.col("type"),
        namespace=F.col("namespace"),
        minor=F.col("minor"),
        patrolled=F.col("patrolled"),
        size_change=signed_log_bucket(F.try_subtract("length.new", "length.old")),
        summary=summary_style("comment"),
    )
    examples_df = events_df.filter(all_not_null("user")).select(
        *KAFKA_POSITION_COLUMNS,
        F.when(all_not_null("bot"), split_by_time(bronze, test_hours))
        .otherwise(UNLABELLED)
        .alias("split"),
        F.col("bot").alias("is_bot"),
        "user",
        features.alias("traits"),
    )
    examples_df = materialize(
        _with_account_history(materialize(examples_df, "bot-events")), "bot-examples"
    )
    return fit_and_score(examples_df, "is_bot", "bot_score")


def _with_account_history(examples_df: DataFrame) -> DataFrame:
    is_train = F.col("split") == TRAIN
    account_stats_df = (
        examples_df.filter(is_train)
        .groupBy("user")
        .agg(F.count("*").alias("flagged"), F.count_if("is_bot").alias("flagged_bot"))
    )
    other_count = F.col("flagged") - is_train.cast("long")
    other_bot_count = F.col("flagged_bot") - (is_train & F.col("is_bot")).cast("long")
    features = F.col("traits").withField(
        "bot_quarters",
        F.rint(4 * F.try_divide(other_bot_count, other_count)).cast("int"),
    )
    enriched_df = lookup(examples_df, account_stats_df, ["user"], "left").withColumn(
        "traits", features
    )
    return enriched_df.drop(*account_stats_df.columns)
