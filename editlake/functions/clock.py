"""UTC date and time helpers. They operate on epoch seconds, so results do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Event times outside 1970 to 2100 indicate a faulty source clock.
_MIN_EPOCH_SECONDS = 1
_MAX_EPOCH_SECONDS = 4_102_444_800

_ISO_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{6})?\+00:00\z"


def time_bucket_index(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the number of whole ``bucket_seconds`` intervals between the epoch and ``timestamp``."""
    return F.floor(F.unix_seconds(timestamp) / bucket_seconds)


def floor_timestamp(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Round ``timestamp`` down to the start of its UTC minute, hour or other ``bucket_seconds`` interval."""
    return F.timestamp_seconds(
        time_bucket_index(timestamp, bucket_seconds) * bucket_seconds
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(time_bucket_index(timestamp, DAY).cast("int"))


def sent_date() -> Column:
    """Return the UTC date of ``kafka_timestamp``, aliased as ``dt``."""
    return utc_date("kafka_timestamp").alias("dt")


def hour_of_week(epoch_hour: Column) -> Column:
    """Convert hours since the epoch (a Thursday) to hours since Monday 00:00 (0 to 167)."""
    return F.pmod(epoch_hour + 3 * 24, F.lit(7 * 24)).cast("int")


def is_plausible_epoch(col_name: str) -> Column:
    """Check whether a column of epoch seconds is within the valid event time range."""
    return F.col(col_name).between(_MIN_EPOCH_SECONDS, _MAX_EPOCH_SECONDS)


def format_minute(timestamp: Column | str) -> Column:
    """Format ``timestamp`` to minute precision, e.g. ``2025-03-01 09:05``."""
    return F.substring_index(_format_to_seconds(timestamp), ":", 2)


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format ``timestamp`` as ISO 8601, e.g. ``2025-03-28T09:05:07.250000+00:00``, omitting a zero fraction."""
    micros = F.pmod(F.unix_micros(timestamp), F.lit(1_000_000))
    fraction = F.when(micros > 0, F.lpad(micros.cast("string"), 6, "0"))
    datetime_str = F.replace(_format_to_seconds(timestamp), F.lit(" "), F.lit("T"))
    return F.concat(F.concat_ws(".", datetime_str, fraction), F.lit("+00:00"))


def parse_iso_timestamp(timestamp_str: Column) -> Column:
    """Parse the output of :func:`format_iso_timestamp`. Return null for other formats and invalid dates."""
    return F.when(
        timestamp_str.rlike(_ISO_TIMESTAMP_PATTERN), timestamp_str.try_cast("timestamp")
    )


def _format_to_seconds(timestamp: Column | str) -> Column:
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", F.unix_seconds(timestamp), epoch).cast("string")
