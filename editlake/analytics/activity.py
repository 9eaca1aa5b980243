"""Edit volume and activity patterns per wiki. All reports take stored Silver and deduplicate replayed rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from editlake.functions.clock import (
    HOUR,
    MINUTE,
    sent_date,
    hour_of_week,
    time_bucket_index,
)
from editlake.functions.edits import (
    bytes_added,
    bytes_removed,
    all_not_null,
    language_code,
)
from editlake.operators.copies import count_edits, deduplicate_records

_HOURS_PER_WEEK = 7 * 24
_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def daily_metrics(stored_silver: DataFrame) -> DataFrame:
    """Aggregate edit, editor, page and flag counts and byte totals per day and wiki."""
    edits = deduplicate_records(
        stored_silver,
        sent_date(),
        "server_name",
        "editor_name",
        "article_title",
        (F.col("change_type") == "new").alias("is_new"),
        "is_minor_edit",
        "is_patrolled",
        "size_change",
    )
    return edits.groupBy("dt", "server_name").agg(
        F.count("*").alias("edits"),
        F.count_distinct("editor_name").alias("editors"),
        F.count_distinct("article_title").alias("pages"),
        F.count_if("is_new").alias("new_pages"),
        F.count_if("is_minor_edit").alias("minor_edit_count"),
        F.count_if("is_patrolled").alias("patrolled_edit_count"),
        bytes_added(),
        bytes_removed(),
    )


def traffic_spikes(
    stored_silver: DataFrame, min_edits: int = 4, deviations: float = 5
) -> DataFrame:
    """Find minutes when a wiki's edit count is at least ``deviations`` Poisson standard deviations above baseline.

    The baseline is the previous hour's mean. The window runs over per-minute counts, so its size is bounded by
    the time range rather than the edit volume.
    """
    minute_number = time_bucket_index("kafka_timestamp", MINUTE).alias("minute_number")
    previous_hour_window = (
        Window.partitionBy("server_name").orderBy("minute_number").rangeBetween(-60, -1)
    )
    minute_counts = (
        count_edits(
            stored_silver.filter(all_not_null("server_name")),
            "server_name",
            minute_number,
        )
        .select(
            "server_name",
            F.timestamp_seconds(F.col("minute_number") * MINUTE).alias("minute"),
            "edits",
            F.coalesce(F.sum("edits").over(previous_hour_window), F.lit(0)).alias(
                "previous_hour_edits"
            ),
        )
        .withColumn("baseline", F.col("previous_hour_edits") / 60)
    )
    threshold = F.greatest(
        F.lit(min_edits), F.col("baseline") + deviations * F.sqrt("baseline")
    )
    return minute_counts.filter(F.col("edits") >= threshold)


def language_share_daily(stored_silver: DataFrame) -> DataFrame:
    """Compute each language's daily edit share, daily rank and cumulative edit count."""
    counts = count_edits(
        stored_silver.filter(all_not_null("server_name")), sent_date(), language_code()
    )
    day_window = Window.partitionBy("dt")
    return counts.select(
        "*",
        (F.col("edits") / F.sum("edits").over(day_window)).alias("share"),
        F.rank().over(day_window.orderBy(F.desc("edits"))).alias("day_rank"),
        F.sum("edits")
        .over(Window.partitionBy("language_code").orderBy("dt"))
        .alias("cumulative_edits"),
    )


def weekly_profile(stored_silver: DataFrame) -> DataFrame:
    """Count edits per wiki for all 168 combinations of weekday (1 is Monday) and hour."""
    hour_bucket = hour_of_week(time_bucket_index("kafka_timestamp", HOUR)).alias("cell")
    counts = count_edits(
        stored_silver.filter(all_not_null("server_name")), "server_name", hour_bucket
    )
    histograms = counts.groupBy("server_name").agg(
        F.map_from_entries(F.collect_list(F.struct("cell", "edits"))).alias("week"),
        F.sum("edits").alias("total"),
    )
    edit_count = F.coalesce(F.try_element_at("week", F.col("cell")), F.lit(0))
    return histograms.withColumn(
        "cell", F.explode(F.sequence(F.lit(0), F.lit(_HOURS_PER_WEEK - 1)))
    ).select(
        "server_name",
        (F.floor(F.col("cell") / 24) + 1).cast("int").alias("weekday"),
        (F.col("cell") % 24).alias("hour_of_day"),
        edit_count.alias("edits"),
        (edit_count / F.col("total")).alias("share"),
    )


def namespace_rollup(stored_silver: DataFrame) -> DataFrame:
    """Roll up edit count, minor edit rate, patrol rate and size change by server, namespace and change type.

    Edits are pre-aggregated at the finest grain, so the rollup expands aggregated rows instead of individual edits.
    """
    dimensions = ("server_name", "namespace_id", "change_type")
    pre_aggregated = (
        deduplicate_records(
            stored_silver, *dimensions, "is_minor_edit", "is_patrolled", "size_change"
        )
        .groupBy(*dimensions)
        .agg(
            F.count("*").alias("edits"),
            F.count_if("is_minor_edit").alias("minor"),
            F.count("is_minor_edit").alias("minor_known"),
            F.count_if("is_patrolled").alias("patrolled"),
            F.count("is_patrolled").alias("patrolled_known"),
            F.try_sum("size_change").alias("size_change"),
        )
    )
    rolled_up = pre_aggregated.rollup(*dimensions).agg(
        (len(dimensions) - F.bit_count(F.grouping_id())).alias("depth"),
        F.sum("edits").alias("event_count"),
        F.try_divide(F.sum("minor"), F.sum("minor_known")).alias("minor_rate"),
        F.try_divide(F.sum("patrolled"), F.sum("patrolled_known")).alias(
            "patrolled_rate"
        ),
        F.try_sum("size_change").alias("total_size_delta"),
    )
    return rolled_up.select(
        "depth",
        *dimensions,
        "event_count",
        "minor_rate",
        "patrolled_rate",
        "total_size_delta",
    )


def size_quantiles(stored_silver: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Compute min, max and approximate quantiles of size change per namespace. Rank error is at most n / ``accuracy``."""
    edits = deduplicate_records(
        stored_silver.filter(all_not_null("size_change")), "namespace_id", "size_change"
    )
    quantiles = F.percentile_approx("size_change", list(_QUANTILES.values()), accuracy)
    return edits.groupBy("namespace_id").agg(
        F.count("*").alias("edits"),
        F.min("size_change").alias("min_change"),
        *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        F.max("size_change").alias("max_change"),
    )
