"""Table accessors for a single lake deployment."""

from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession

from editlake import schemas
from editlake.config import Paths
from editlake.operators.gold import GOLD_TABLE_SPECS, MINUTES, GoldTableSpec, add_up
from editlake.sources.storage import join_path, create_dir
from editlake.sources.tables import BatchTable, KeyedTable


def open_gold_table(
    spark: SparkSession,
    spec: GoldTableSpec,
    path: str,
    snapshot_path: str | None = None,
) -> KeyedTable:
    """Open the Gold table at ``path``. Pass ``snapshot_path`` to compact a read-only table to another location."""
    return KeyedTable(
        spark,
        path,
        spec.schema,
        other_names={"minute_start": "minute"} if spec is MINUTES else {},
        keys=spec.keys,
        fold=add_up,
        snapshot_path=snapshot_path,
    )


@dataclass(frozen=True)
class Lake:
    """Provides access to all tables at the configured paths. A table that has never been written reads as empty."""

    spark: SparkSession
    paths: Paths

    @classmethod
    def under(cls, spark: SparkSession, root: str) -> "Lake":
        """Return a lake with the default directory layout under ``root``."""
        return cls(spark, Paths.under(root))

    def create_folders(self) -> None:
        """Create all table and checkpoint directories to fail fast on invalid paths or permissions."""
        for path in astuple(self.paths):
            create_dir(self.spark, path)

    @property
    def bronze(self) -> BatchTable:
        """The Bronze table: all Kafka records, decoded as text."""
        return BatchTable(self.spark, self.paths.bronze, schemas.BRONZE, by_day=True)

    @property
    def silver(self) -> BatchTable:
        """The Silver table: flattened edits, excluding bot edits."""
        return BatchTable(self.spark, self.paths.silver, schemas.SILVER, by_day=True)

    @property
    def feed_quarantine(self) -> BatchTable:
        """The quarantine table for frames rejected by the ingest job."""
        return BatchTable(
            self.spark, self.paths.feed_quarantine, schemas.FEED_QUARANTINE
        )

    @property
    def silver_quarantine(self) -> BatchTable:
        """The quarantine table for records that failed strict Silver validation."""
        return BatchTable(
            self.spark, self.paths.silver_quarantine, schemas.SILVER_QUARANTINE
        )

    @property
    def load_progress(self) -> BatchTable:
        """The table of per-batch read and write metrics for the load job."""
        return BatchTable(self.spark, self.paths.load_progress, schemas.LOAD_PROGRESS)

    def gold(self, spec: GoldTableSpec) -> KeyedTable:
        """Return the Gold table for ``spec``."""
        return open_gold_table(self.spark, spec, getattr(self.paths, spec.name))

    def gold_partials(self) -> dict[GoldTableSpec, DataFrame]:
        """Return the current unmerged partial aggregates of all four Gold tables."""
        return {spec: self.gold(spec).unmerged() for spec in GOLD_TABLE_SPECS}

    def checkpoint(self, job_name: str) -> str:
        """Return the checkpoint location for a streaming job."""
        return join_path(self.paths.checkpoints, job_name)

    def view_path(self, job_name: str, table_name: str) -> str:
        """Return the path of a table owned by a live view."""
        return join_path(self.paths.views, job_name, table_name)
