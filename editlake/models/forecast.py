"""Hourly edit forecasts per wiki, based on its baseline level and daily and weekly seasonality."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from editlake.functions.clock import HOUR, hour_of_week, time_bucket_index
from editlake.functions.edits import all_not_null
from editlake.operators.copies import count_edits
from editlake.sources.scratch import materialize_with_metrics

# Smoothing prior: a seasonal factor stays close to 1 until about this many edits have been observed.
_PRIOR_EDITS = 20
_FIRST_WEEKEND_HOUR, _WEEK_HOURS = 5 * 24, 7 * 24


def backtest(stored_silver: DataFrame, horizon_hours: int = 48) -> DataFrame:
    """Forecast the last ``horizon_hours`` from all earlier hours and return forecasts alongside actuals.

    The model is multiplicative: global hour-of-day and weekend factors, times a per-wiki level and per-wiki
    hour-of-day factor. Seasonal factors are shrunk towards 1, so small wikis follow the global seasonality
    instead of overfitting to noise. Factors are fitted on hour-of-week totals, so a history of any length
    reduces to a 168-row seasonal profile and 24 totals per wiki.
    """
    hourly_df, hour_range = materialize_with_metrics(
        count_edits(
            stored_silver,
            "server_name",
            time_bucket_index("kafka_timestamp", HOUR).alias("hour"),
        ),
        "hourly-edits",
        first=F.min("hour"),
        last=F.max("hour"),
    )
    last_hour = hour_range["last"] or 0
    test_start = last_hour - horizon_hours + 1
    hour = F.col("hour")
    hour_of_day = (F.col("slot") % 24).alias("hour_of_day")
    hourly_df = hourly_df.filter(all_not_null("server_name"))
    train_df = hourly_df.filter(hour < test_start).withColumn(
        "slot", hour_of_week(hour)
    )
    seasonality_df = _weekly_seasonality(
        train_df, min(hour_range["first"] or 0, test_start), test_start
    )

    server_totals_df = (
        train_df.groupBy("server_name", hour_of_day)
        .agg(F.sum("edits").alias("edits"))
        .groupBy("server_name")
        .agg(
            F.sum("edits").alias("own_edits"),
            F.map_from_entries(F.collect_list(F.struct("hour_of_day", "edits"))).alias(
                "own_by_hour"
            ),
        )
    )
    grid_df = (
        server_totals_df.withColumn(
            "hour",
            F.explode(F.sequence(F.lit(test_start).cast("long"), F.lit(last_hour))),
        )
        .withColumn("slot", hour_of_week(hour))
        .join(F.broadcast(seasonality_df), "slot")
        .join(hourly_df.filter(hour >= test_start), ["server_name", "hour"], "left")
    )
    level = F.col("own_edits") / F.col("expected")
    observed_at_hour = F.zeroifnull(F.try_element_at("own_by_hour", "hour_of_day"))
    server_hour_factor = (observed_at_hour + _PRIOR_EDITS) / (
        level * F.col("expected_at_hour") + _PRIOR_EDITS
    )
    return grid_df.select(
        "server_name",
        F.timestamp_seconds(hour * HOUR).alias("hour_start"),
        F.coalesce("edits", F.lit(0)).alias("actual_edits"),
        (F.col("rate") * level * server_hour_factor).alias("forecast_edits"),
    )


def _weekly_seasonality(
    train_df: DataFrame, first_hour: int, end_hour: int
) -> DataFrame:
    """Return the global hourly ``rate`` per hour-of-week ``slot``, with expected edits for the training period."""
    week_df = train_df.sparkSession.range(
        first_hour, first_hour + _WEEK_HOURS, numPartitions=1
    )
    occurrences = F.ceil((end_hour - F.col("id")) / _WEEK_HOURS)
    seasonality_df = (
        week_df.select(
            hour_of_week(F.col("id")).alias("slot"),
            occurrences.alias("hours"),
            F.lit(1.0).alias("rate"),
        )
        .join(
            train_df.groupBy("slot").agg(F.sum("edits").alias("edits")), "slot", "left"
        )
        .withColumns(
            {
                "hour_of_day": F.col("slot") % 24,
                "weekend": F.col("slot") >= _FIRST_WEEKEND_HOUR,
            }
        )
    )
    predicted = F.sum(F.col("rate") * F.col("hours"))
    for partition_cols, prior in (
        ([], 0),
        (["hour_of_day"], _PRIOR_EDITS),
        (["weekend"], _PRIOR_EDITS),
    ):
        window = Window.partitionBy(*partition_cols)
        factor = F.try_divide(
            F.zeroifnull(F.sum("edits").over(window)) + prior,
            predicted.over(window) + prior,
        )
        seasonality_df = seasonality_df.withColumn(
            "rate", F.col("rate") * F.zeroifnull(factor)
        )
    return seasonality_df.select(
        "slot",
        "hour_of_day",
        "rate",
        predicted.over(Window.partitionBy()).alias("expected"),
        predicted.over(Window.partitionBy("hour_of_day")).alias("expected_at_hour"),
    )
