"""Convert captured feed text to Kafka records: split it into frames, validate them, and timestamp the valid ones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editlake.functions import json_text
from editlake.functions.binding import evaluate_once
from editlake.functions.clock import format_iso_timestamp
from editlake.functions.frames import field_values, last_field_value, split_frames
from editlake.operators.ordered import RunningAggregate, with_running_aggregates
from editlake.operators.skew import compute_balanced_chunks
from editlake.schemas import FEED_QUARANTINE
from editlake.sources.scratch import materialize

BLANK = "blank"
ACCEPTED = "accepted"
BAD_JSON = "bad_json"
NON_OBJECT = "non_object"
BAD_TITLE = "bad_title"

# Sort key that puts frames in read order across all connections.
READ_ORDER = ("received_at", "capture_id", "frame_no")

_INGESTION_TIMESTAMP_FIELD = "ingestion_timestamp"


def frames(captures: DataFrame, *, keep_empty_reads: bool = False) -> DataFrame:
    """Return one row per frame, numbered from 1 within its capture, with its event name, ID and joined data lines.

    With ``keep_empty_reads``, a capture without frames produces one row with a null ``frame_no``.
    """
    explode = F.posexplode_outer if keep_empty_reads else F.posexplode
    frame = F.col("frame")
    payload = evaluate_once(
        field_values(frame, "data"),
        lambda lines: F.when(F.size(lines) > 0, F.array_join(lines, "\n")),
    )
    return captures.select(
        "*", explode(split_frames(F.col("body"))).alias("index", "frame")
    ).select(
        "capture_id",
        "connection_id",
        "received_at",
        (F.col("index") + 1).alias("frame_no"),
        F.coalesce(
            F.nullif(last_field_value(frame, "event"), F.lit("")), F.lit("message")
        ).alias("event_name"),
        last_field_value(frame, "id").alias("frame_id"),
        payload.alias("data"),
    )


def classify_frames(frames_df: DataFrame) -> DataFrame:
    """Add each frame's validation ``outcome`` and, if accepted, its ``title`` and ``has_stamp`` (already timestamped).

    Heartbeats and frames without data are BLANK, which is not an error. A frame is ACCEPTED if its payload is a
    single JSON object whose title, if present, is a string, since the title becomes the record key. Otherwise the
    outcome is the first match among BAD_JSON, NON_OBJECT and BAD_TITLE. The fast path parses a valid frame only once.
    """
    payload = F.col("data")

    def validate_with_fallback(event: Column) -> Column:
        title = event["title"]
        is_valid = event.isNotNull() & (
            title.isNull() | (F.schema_of_variant(title) == "STRING")
        )
        return F.when(
            is_valid,
            _validation_result(
                ACCEPTED, title, event[_INGESTION_TIMESTAMP_FIELD].isNotNull()
            ),
        ).otherwise(_validate_payload(payload))

    result = evaluate_once(
        json_text.extract_members(payload, "title", _INGESTION_TIMESTAMP_FIELD),
        validate_with_fallback,
    )
    result = F.when(json_text.is_blank(payload), _validation_result(BLANK)).otherwise(
        result
    )
    return frames_df.select("*", F.inline(F.array(result)))


def is_accepted() -> Column:
    """Check whether a classified frame is accepted for publishing."""
    return F.col("outcome") == ACCEPTED


def is_rejected() -> Column:
    """Check whether a classified frame counts as an error."""
    return F.col("outcome").isin(BAD_JSON, NON_OBJECT, BAD_TITLE)


def outgoing_records(classified_df: DataFrame) -> DataFrame:
    """Serialize accepted frames to UTF-8 ``key_bytes`` and ``value_bytes``, keeping the read order columns.

    Records are keyed by title so that all changes to a page go to the same partition. The value is the
    event with ``ingestion_timestamp`` set to the read time, which keeps replays deterministic.
    """
    payload = F.col("data")
    without_timestamp = F.when(
        F.col("has_stamp"),
        json_text.without_member(payload, _INGESTION_TIMESTAMP_FIELD),
    ).otherwise(payload)
    accepted_df = classified_df.filter(is_accepted()).withColumn(
        "data", without_timestamp
    )
    return accepted_df.select(
        *READ_ORDER,
        F.coalesce("title", F.lit("")).cast("binary").alias("key_bytes"),
        json_text.append_member(
            payload, _INGESTION_TIMESTAMP_FIELD, format_iso_timestamp("received_at")
        )
        .cast("binary")
        .alias("value_bytes"),
    )


def rejected_frames(classified_df: DataFrame) -> DataFrame:
    """Return rejected frames with their rejection reason and original payload."""
    return (
        classified_df.filter(is_rejected())
        .withColumnRenamed("outcome", "reason")
        .select(*FEED_QUARANTINE.names)
    )


def connection_stats(captures: DataFrame) -> DataFrame:
    """Return each connection's first and last read times and its counts of blank, sent and rejected frames."""
    is_frame = F.col("frame_no").isNotNull()
    return (
        classify_frames(frames(captures, keep_empty_reads=True))
        .groupBy("connection_id")
        .agg(
            F.min("received_at").alias("first_read"),
            F.max("received_at").alias("last_read"),
            F.count_if(~is_frame | (F.col("frame_no") == 1)).alias("captures"),
            F.count_if(is_frame).alias("frames"),
            F.count_if(is_frame & (F.col("outcome") == BLANK)).alias("blank_frames"),
            F.count_if(is_accepted()).alias("sent"),
            F.count_if(is_rejected()).alias("errors"),
        )
    )


def disconnections(captures: DataFrame) -> DataFrame:
    """Find the gaps when no connection was open. Events sent during these gaps are permanently lost.

    Connections may overlap, so each one's first read is compared with the latest read of all that started earlier.
    """
    connections_df = captures.groupBy("connection_id").agg(
        F.min("received_at").alias("first_read"),
        F.max("received_at").alias("last_read"),
    )
    connections_df = materialize(connections_df, "connections")
    order_cols = ["first_read", "connection_id"]
    coverage_df = with_running_aggregates(
        connections_df,
        keys=[],
        order=order_cols,
        chunk=compute_balanced_chunks(connections_df, [], order_cols),
        lost_at=RunningAggregate(F.max, F.col("last_read"), include_current=False),
    )
    return coverage_df.filter(F.col("first_read") > F.col("lost_at")).select(
        "lost_at",
        F.col("first_read").alias("regained_at"),
        ((F.unix_micros("first_read") - F.unix_micros("lost_at")) / 1_000_000).alias(
            "seconds"
        ),
        F.col("connection_id").alias("next_connection_id"),
    )


def progress_reports(classified_df: DataFrame, report_interval: int = 100) -> DataFrame:
    """Return running sent and rejected counts, with the latest title, every ``report_interval`` sent frames."""
    outcomes_df = materialize(
        classified_df.filter(F.col("outcome") != BLANK).select(
            *READ_ORDER, "outcome", "title"
        ),
        "frame-outcomes",
    )
    running_totals_df = with_running_aggregates(
        outcomes_df,
        keys=[],
        order=READ_ORDER,
        chunk=compute_balanced_chunks(outcomes_df, [], READ_ORDER),
        sent=RunningAggregate(F.sum, is_accepted().cast("long")),
        errors=RunningAggregate(F.sum, is_rejected().cast("long")),
    )
    return running_totals_df.filter(
        is_accepted() & (F.col("sent") % report_interval == 0)
    ).select(
        "sent",
        "errors",
        "received_at",
        F.coalesce("title", F.lit("?")).alias("last_title"),
    )


def _validate_payload(payload: Column) -> Column:
    """Validate a payload that failed the fast path by checking its JSON syntax and parsing all its members."""

    def validate_members(members: Column) -> Column:
        title = json_text.find_member(members, "title")
        timestamp = json_text.find_member(members, _INGESTION_TIMESTAMP_FIELD)
        return (
            F.when(members.isNull(), _validation_result(NON_OBJECT))
            .when(
                title.isNotNull() & json_text.member_string(title).isNull(),
                _validation_result(BAD_TITLE),
            )
            .otherwise(
                _validation_result(
                    ACCEPTED, json_text.member_string(title), timestamp.isNotNull()
                )
            )
        )

    is_json = json_text.is_single_value(payload)
    return F.when(
        is_json, evaluate_once(json_text.members(payload), validate_members)
    ).otherwise(_validation_result(BAD_JSON))


def _validation_result(
    outcome: str, title: Column | None = None, has_timestamp: Column | bool = False
) -> Column:
    return F.struct(
        F.lit(outcome).alias("outcome"),
        F.lit(title).cast("string").alias("title"),
        F.lit(has_timestamp).alias("has_stamp"),
    )
