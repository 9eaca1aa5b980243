"""Reports on data only available in raw events: bot activity, log actions and fields dropped from Silver."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from editlake.functions import json_text
from editlake.functions.edits import all_not_null
from editlake.operators.bronze import parse_events, is_bot
from editlake.operators.copies import (
    OFFSET_BLOCK_KEY,
    offset_bitmap,
    deduplicate_records,
    with_offset_block,
)
from editlake.schemas import EVENT, STRING


def bot_share_by_server(bronze: DataFrame) -> DataFrame:
    """For each wiki, count events removed by the bot filter and events from known bot accounts that it misses.

    An account is classified as a bot if more than half of all its events have the bot flag. Counts are
    pre-aggregated by account and server, so even the most active account has only one row per wiki.
    """
    per_account = (
        parse_events(bronze, "server_name", "user", "bot")
        .groupBy("user", "server_name")
        .agg(
            F.count("*").alias("events"),
            F.count_if(is_bot()).alias("bot_events"),
            F.count_if(F.col("bot").isNull()).alias("unflagged_events"),
        )
    )
    user_window = Window.partitionBy("user")
    is_bot_account = all_not_null("user") & (
        2 * F.sum("bot_events").over(user_window) > F.sum("events").over(user_window)
    )
    leaked_events = F.when(
        is_bot_account, F.col("events") - F.col("bot_events")
    ).otherwise(0)
    return (
        per_account.withColumn("leaked_events", leaked_events)
        .filter(all_not_null("server_name"))
        .groupBy("server_name")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("events", "bot_events", "unflagged_events")
            ),
            (F.sum("bot_events") / F.sum("events")).alias("bot_share"),
            F.sum("leaked_events").alias("leaked_events"),
        )
    )


def log_actions(stored_bronze: DataFrame) -> DataFrame:
    """Count uploads, deletions, blocks, moves and other log actions per wiki."""
    group_cols = ("server_name", "log_type", "log_action")
    candidates = stored_bronze.filter(
        json_text.may_contain_word(F.col("raw_json"), "log")
    )
    parsed = parse_events(
        candidates,
        "type",
        "server_name",
        "user",
        "bot",
        log_type=STRING,
        log_action=STRING,
    )
    return (
        deduplicate_records(
            parsed.filter(F.col("type") == "log"), *group_cols, "user", "bot"
        )
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("events"),
            F.count_if(is_bot()).alias("bot_events"),
            F.count_distinct("user").alias("users"),
        )
    )


def schema_drift(stored_bronze: DataFrame) -> DataFrame:
    """Report the feed's observed top-level fields and JSON types, with record counts and first and last seen times.

    Most records share one of a few schemas, so records are aggregated by schema before the fields are exploded.
    """
    observed_schema = F.transform(
        json_text.members(F.col("raw_json")),
        lambda member: F.struct(
            json_text.member_name(member).alias("field_name"),
            json_text.member_type(member).alias("json_type"),
        ),
    )
    block_stats = (
        with_offset_block(stored_bronze)
        .groupBy(observed_schema.alias("shape"), *OFFSET_BLOCK_KEY)
        .agg(
            F.bit_count(offset_bitmap()).alias("records"),
            F.min("kafka_timestamp").alias("first_seen"),
            F.max("kafka_timestamp").alias("last_seen"),
        )
    )
    # Use inline_outer: with inline, Spark infers a filter on "shape" and pushes it down to the scan, reparsing the JSON.
    return (
        block_stats.select("*", F.inline_outer("shape"))
        .filter(all_not_null("field_name"))
        .groupBy("field_name", "json_type")
        .agg(
            F.sum("records").alias("records"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn("declared", F.col("field_name").isin(EVENT.names))
    )
