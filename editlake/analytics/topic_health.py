"""Topic health metrics: missing records, partition skew, ingestion latency and out-of-order events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from editlake.functions.clock import (
    HOUR,
    MINUTE,
    is_plausible_epoch,
    parse_iso_timestamp,
    floor_timestamp,
)
from editlake.functions.edits import all_not_null
from editlake.operators.bronze import parse_events, with_event
from editlake.operators.ordered import (
    RunningAggregate,
    with_running_aggregates,
    with_neighbours,
)
from editlake.operators.quantiles import exact_percentiles
from editlake.operators.skew import compute_balanced_chunks
from editlake.schemas import KAFKA_POSITION_COLUMNS, KAFKA_PARTITION_COLUMNS
from editlake.sources.scratch import materialize, materialize_with_metrics

# Sort each Kafka partition in chunks of 2**14 offsets, so even a moderately busy one is spread across many tasks.
_CHUNK_BITS = 14
_LATENESS_THRESHOLDS = {
    "out_of_order": 0,
    "over_10_seconds": 10,
    "over_1_minute": MINUTE,
    "over_10_minutes": 10 * MINUTE,
    "over_1_hour": HOUR,
}


def offset_gaps(records: DataFrame) -> DataFrame:
    """Return the missing offset ranges within each partition, which consumers skip silently."""
    offsets_df = with_neighbours(
        records.select(*KAFKA_POSITION_COLUMNS, "kafka_timestamp"),
        keys=KAFKA_PARTITION_COLUMNS,
        order=["kafka_offset"],
        chunk=F.shiftright("kafka_offset", _CHUNK_BITS),
        carry=["kafka_offset", "kafka_timestamp"],
    )
    prev_offset = F.col("before.kafka_offset")
    offset = F.col("kafka_offset")
    return offsets_df.filter(offset > prev_offset + 1).select(
        *KAFKA_PARTITION_COLUMNS,
        (prev_offset + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - prev_offset - 1).alias("missing_records"),
        F.col("before.kafka_timestamp").alias("time_before"),
        F.col("kafka_timestamp").alias("time_after"),
    )


def missed_events(bronze: DataFrame, max_gap: int = 10_000) -> DataFrame:
    """For each server name, bound the number of events that never reached the topic and count the duplicates.

    A wiki assigns sequential event ids, so id gaps also reveal events lost before they were assigned an offset,
    for example while the feed was disconnected. Not every gap indicates data loss:

    - ``own_counter`` is true only if most of a server name's ids are consecutive. Otherwise it is a spurious name
      with ids from other wikis, or the null name of records without a server, and its gap metrics are null.
    - A gap of more than ``max_gap`` ids is treated as a counter reset and counted in ``id_jumps``.
    - The other gaps make up ``missing_ids``, of which ``misfiled_events`` arrived under a spurious or null name.
      The remainder is ``missed_at_most``.
    - Any of the ``unnumbered_records`` of this name, or of a spurious or null name, could also be a missing event.
      Subtracting them gives ``missed_at_least``.
    """
    parsed_df = with_event(bronze, "server_name", "id")
    numeric_id = F.when(F.col("id").rlike(r"\A\d{1,18}\z"), F.col("id").cast("long"))
    counts_df = materialize(
        parsed_df.groupBy("server_name", numeric_id.alias("id")).count(), "event-ids"
    )
    keys, order = ["server_name"], ["id"]
    id_gaps_df = with_neighbours(
        counts_df,
        keys=keys,
        order=order,
        chunk=compute_balanced_chunks(counts_df, keys, order),
        carry=order,
    )
    id_gaps_df = materialize(
        id_gaps_df.select(*counts_df.columns, F.expr("id - before.id - 1 AS gap")),
        "id-steps",
    )

    gap = F.col("gap")
    has_own_counter = F.col("own_counter")
    servers_df = id_gaps_df.groupBy("server_name").agg(
        (all_not_null("server_name") & (2 * F.count_if(gap == 0) > F.count(gap))).alias(
            "own_counter"
        ),
        F.count("id").alias("received_events"),
        F.sum(F.when(all_not_null("id"), F.col("count") - 1).otherwise(0)).alias(
            "resent_events"
        ),
        F.sum(F.when(all_not_null("id"), 0).otherwise(F.col("count"))).alias(
            "unnumbered_records"
        ),
        F.count_if(gap > max_gap).alias("id_jumps"),
        F.sum(F.when(gap <= max_gap, gap).otherwise(0)).alias("missing_ids"),
    )
    unattributed_count = F.sum(F.when(~has_own_counter, F.col("unnumbered_records")))
    servers_df, unattributed_metrics = materialize_with_metrics(
        servers_df, "id-counters", records=unattributed_count
    )
    misattributed_df = _count_misattributed_events(
        id_gaps_df, servers_df.filter(has_own_counter).select("server_name"), max_gap
    )

    upper_bound = F.col("missing_ids") - F.zeroifnull("misfiled_events")
    gap_metrics = {
        "id_jumps": F.col("id_jumps"),
        "missing_ids": F.col("missing_ids"),
        "misfiled_events": F.zeroifnull("misfiled_events"),
        "missed_at_least": F.greatest(
            upper_bound
            - F.col("unnumbered_records")
            - (unattributed_metrics["records"] or 0),
            F.lit(0),
        ),
        "missed_at_most": upper_bound,
    }
    return servers_df.join(misattributed_df, "server_name", "left").withColumns(
        {name: F.when(has_own_counter, metric) for name, metric in gap_metrics.items()}
    )


def _count_misattributed_events(
    id_gaps_df: DataFrame, wikis_df: DataFrame, max_gap: int
) -> DataFrame:
    """Count each wiki's missing ids that appear under a server name outside ``wikis_df``."""
    unmatched_ids_df = (
        id_gaps_df.filter(all_not_null("id"))
        .join(wikis_df, "server_name", "left_anti")
        .select("id")
        .distinct()
    )
    wiki_gaps_df = id_gaps_df.filter(F.col("gap").between(1, max_gap)).join(
        wikis_df, "server_name"
    )
    missing_ids_df = wiki_gaps_df.select(
        "server_name", F.explode(F.expr("sequence(id - gap, id - 1)")).alias("id")
    )
    return (
        missing_ids_df.join(unmatched_ids_df, "id")
        .groupBy("server_name")
        .agg(F.count("*").alias("misfiled_events"))
    )


def with_key_position(records: DataFrame) -> DataFrame:
    """Add ``key_position``, the 1-based row number within each ``record_key``, ordered by offset."""
    keys, order = ["record_key"], ["kafka_offset"]
    chunk = compute_balanced_chunks(records, keys, order)
    return with_running_aggregates(
        records,
        keys=keys,
        order=order,
        chunk=chunk,
        key_position=RunningAggregate(F.sum, F.lit(1)),
    )


def partition_skew(bronze: DataFrame) -> DataFrame:
    """Return each partition's load relative to the topic average, along with its most frequent key."""
    key_stats_df = bronze.groupBy(*KAFKA_PARTITION_COLUMNS, "kafka_key").agg(
        F.count("*").alias("records"), F.sum(F.octet_length("raw_json")).alias("bytes")
    )
    top_key = F.min(
        F.when(
            all_not_null("kafka_key"),
            F.struct((-F.col("records")).alias("minus_records"), "kafka_key"),
        )
    )
    partition_stats_df = key_stats_df.groupBy(*KAFKA_PARTITION_COLUMNS).agg(
        F.sum("records").alias("records"),
        F.coalesce(F.sum("bytes"), F.lit(0)).alias("total_bytes"),
        F.count("kafka_key").alias("distinct_keys"),
        F.make_valid_utf8(top_key["kafka_key"]).alias("top_key"),
        F.coalesce(-top_key["minus_records"], F.lit(0)).alias("top_key_records"),
    )
    mean_records = F.avg("records").over(Window.partitionBy("kafka_topic"))
    return partition_stats_df.withColumn("load_ratio", F.col("records") / mean_records)


def ingestion_latency(bronze: DataFrame) -> DataFrame:
    """Compute exact percentiles of event-to-ingestion latency and the maximum broker delay for each hour.

    Events need a plausible event time and a parseable ingestion timestamp to be included. Delays are in microseconds.
    """
    ingested_at = F.unix_micros(parse_iso_timestamp(F.col("ingestion_timestamp")))
    latency_df = (
        parse_events(bronze, "timestamp", "ingestion_timestamp")
        .filter(is_plausible_epoch("timestamp"))
        .withColumn("ingested_at", ingested_at)
        .select(
            floor_timestamp("kafka_timestamp", HOUR).alias("hour_start"),
            (F.col("ingested_at") - F.col("timestamp") * 1_000_000).alias("latency"),
            (F.unix_micros("kafka_timestamp") - F.col("ingested_at")).alias(
                "broker_delay"
            ),
        )
    )
    latency_df = materialize(latency_df, "delays").filter(all_not_null("latency"))
    hourly_df = latency_df.groupBy("hour_start").agg(
        F.count("*").alias("events"),
        F.max("latency").alias("max_us"),
        F.max("broker_delay").alias("max_broker_delay_us"),
    )
    percentiles_df = exact_percentiles(
        latency_df, "hour_start", "latency", median_us=50, p95_us=95, p99_us=99
    )
    return hourly_df.join(percentiles_df, "hour_start").select(
        "hour_start",
        "events",
        "median_us",
        "p95_us",
        "p99_us",
        "max_us",
        "max_broker_delay_us",
    )


def event_lateness(bronze: DataFrame) -> DataFrame:
    """Measure how far events lag behind their partition's running maximum event time, to help choose a watermark."""
    event_times_df = (
        parse_events(bronze, "timestamp")
        .filter(is_plausible_epoch("timestamp"))
        .select(*KAFKA_POSITION_COLUMNS, "timestamp")
    )
    running_max_df = with_running_aggregates(
        materialize(event_times_df, "event-times"),
        keys=KAFKA_PARTITION_COLUMNS,
        order=["kafka_offset"],
        chunk=F.shiftright("kafka_offset", _CHUNK_BITS),
        newest=RunningAggregate(F.max, F.col("timestamp")),
    )
    lateness = F.col("newest") - F.col("timestamp")
    return running_max_df.groupBy(*KAFKA_PARTITION_COLUMNS).agg(
        F.count("*").alias("events"),
        *(
            F.count_if(lateness > seconds).alias(name)
            for name, seconds in _LATENESS_THRESHOLDS.items()
        ),
        F.max(lateness).alias("max_lateness_seconds"),
    )
