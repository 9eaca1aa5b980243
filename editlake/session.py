"""Helpers to build the CLI's SparkSession and to temporarily configure a caller-owned session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from editlake.config import Settings


def build_session(settings: Settings, app_name: str) -> SparkSession:
    """Get or create a session with object store access. Master, memory and jars are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=build_session_options(settings))
        .getOrCreate()
    )


def build_session_options(settings: Settings) -> dict[str, str]:
    """Build the Spark configuration from ``settings``."""
    return {
        "spark.sql.session.timeZone": "UTC",
        # The default, INT96, has no column statistics, which prevents data skipping on timestamp filters.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        # zstd compresses raw JSON to about half the size produced by the default codec.
        "spark.sql.parquet.compression.codec": "zstd",
        "spark.ui.enabled": str(settings.spark_ui).lower(),
        **(settings.object_store.spark_settings() if settings.object_store else {}),
    }


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


@contextmanager
def unless_set(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys the caller has not set, and unset them on exit."""
    missing_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
