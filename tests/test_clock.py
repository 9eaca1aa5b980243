from datetime import UTC, datetime

from pyspark.sql import functions as F

from editlake.functions import clock
from editlake.schemas import STRING, TIMESTAMP, columns
from tests.builders import at, table
from tests.compare import rows_of

TIMES = [
    datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC),
    at(microseconds=-1),
    at(),
    at(hours=2, minutes=30, microseconds=250_000),
    at(hours=5, minutes=30, microseconds=7),
]


def test_datetime_functions_use_utc(spark):
    result = table(
        spark, [{"time": time} for time in TIMES], columns(time=TIMESTAMP)
    ).select(
        "time",
        clock.floor_timestamp("time", clock.HOUR).alias("hour"),
        clock.utc_date("time").alias("date"),
        clock.hour_of_week(clock.time_bucket_index("time", clock.HOUR)).alias(
            "hour_of_week"
        ),
        clock.format_minute("time").alias("label"),
        clock.format_iso_timestamp("time").alias("stamp"),
        clock.parse_iso_timestamp(clock.format_iso_timestamp("time")).alias("parsed"),
    )
    assert rows_of(result) == [
        (
            time,
            time.replace(minute=0, second=0, microsecond=0),
            time.date(),
            time.weekday() * 24 + time.hour,
            f"{time:%Y-%m-%d %H:%M}",
            time.isoformat(),
            time,
        )
        for time in TIMES
    ]


def test_noncanonical_or_invalid_timestamps_parse_to_null(spark):
    timestamps = [
        "2025-03-09T00:00:00Z",
        "2025-03-09 00:00:00+00:00",
        "2025-03-09T00:00:00.25+00:00",
        "2025-03-09T00:00:00+01:00",
        "2025-03-09T00:00:00+00:00\n",
        "2025-02-30T00:00:00+00:00",
        "2025-03-09T24:00:00+00:00",
        "2025-03-09T23:59:60+00:00",
        None,
    ]
    df = table(
        spark, [{"stamp": timestamp} for timestamp in timestamps], columns(stamp=STRING)
    )
    assert (
        rows_of(df.filter(clock.parse_iso_timestamp(F.col("stamp")).isNotNull())) == []
    )
