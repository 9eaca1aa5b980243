"""Deployment configuration: storage paths and connection settings for Kafka and the object store."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from editlake.sources.storage import join_path

# Maps each location to its environment variable and its default path relative to the lake root.
_LOCATIONS = {
    "bronze": ("BRONZE_PATH", "bronze"),
    "silver": ("SILVER_PATH", "silver"),
    "gold_articles": ("GOLD_TOP_PATH", "gold/articles"),
    "gold_metrics": ("GOLD_METRICS_PATH", "gold/metrics"),
    "gold_servers": ("GOLD_LANG_PATH", "gold/servers"),
    "gold_minutes": ("GOLD_TIMESERIES_PATH", "gold/minutes"),
    "checkpoints": ("CHECKPOINT_PATH", "checkpoints"),
    "feed": ("FEED_PATH", "feed"),
    "topic": ("TOPIC_PATH", "topic"),
    "feed_quarantine": ("FEED_QUARANTINE_PATH", "quarantine/frames"),
    "silver_quarantine": ("SILVER_QUARANTINE_PATH", "quarantine/records"),
    "load_progress": ("LOAD_PROGRESS_PATH", "load_progress"),
    "views": ("VIEWS_PATH", "views"),
}


@dataclass(frozen=True)
class Paths:
    """The locations of all tables and checkpoints, as URIs that Spark can open."""

    bronze: str
    silver: str
    gold_articles: str
    gold_metrics: str
    gold_servers: str
    gold_minutes: str
    checkpoints: str
    feed: str
    topic: str
    feed_quarantine: str
    silver_quarantine: str
    load_progress: str
    views: str

    @classmethod
    def under(cls, root: str, env: Mapping[str, str] | None = None) -> "Paths":
        """Build the default paths under ``root``, applying any overrides from ``env``."""
        overrides = env or {}
        return cls(
            **{
                name: overrides.get(env_var) or join_path(root, subpath)
                for name, (env_var, subpath) in _LOCATIONS.items()
            }
        )


@dataclass(frozen=True)
class ObjectStoreConfig:
    """Connection settings for an S3-compatible store. Without keys, Hadoop uses its default credential chain."""

    endpoint: str
    access_key: str | None = None
    secret_key: str | None = field(default=None, repr=False)

    def spark_settings(self) -> dict[str, str]:
        """Return the Spark settings that point ``s3a://`` paths at this store."""
        settings = {
            "endpoint": self.endpoint,
            "connection.ssl.enabled": (
                "false" if self.endpoint.startswith("http://") else "true"
            ),
            "path.style.access": "true",
            "access.key": self.access_key,
            "secret.key": self.secret_key,
        }
        return {
            f"spark.hadoop.fs.s3a.{name}": value
            for name, value in settings.items()
            if value
        }


@dataclass(frozen=True)
class Settings:
    """CLI settings loaded from environment variables."""

    paths: Paths
    topic: str = "changes"
    brokers: str | None = None
    starting_offsets: str = "latest"
    feed_format: str = "parquet"
    object_store: ObjectStoreConfig | None = None
    trigger_seconds: int = 10
    refresh_seconds: int = 15
    spark_ui: bool = False

    def __post_init__(self):
        if self.feed_format not in ("parquet", "text"):
            raise ValueError(
                f"FEED_FORMAT must be parquet or text, not {self.feed_format}"
            )

    @classmethod
    def from_environment(cls, env: Mapping[str, str]) -> "Settings":
        """Load settings from the environment variables listed in the README. Only ``LAKE_PATH`` is required."""
        root = env.get("LAKE_PATH")
        if not root:
            raise ValueError(
                "set LAKE_PATH to the folder or bucket that holds the tables"
            )
        endpoint = env.get("S3_ENDPOINT")
        credentials = env.get("S3_ACCESS_KEY"), env.get("S3_SECRET_KEY")
        return cls(
            paths=Paths.under(root, env),
            topic=env.get("KAFKA_TOPIC") or cls.topic,
            brokers=env.get("KAFKA_BROKERS") or None,
            starting_offsets=env.get("KAFKA_STARTING_OFFSETS") or cls.starting_offsets,
            feed_format=env.get("FEED_FORMAT") or cls.feed_format,
            object_store=(
                ObjectStoreConfig(endpoint, *credentials) if endpoint else None
            ),
            trigger_seconds=int(env.get("TRIGGER_SECONDS") or cls.trigger_seconds),
            refresh_seconds=int(env.get("REFRESH_SECONDS") or cls.refresh_seconds),
            spark_ui=env.get("SPARK_UI") == "true",
        )
