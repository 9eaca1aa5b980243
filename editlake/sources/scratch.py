"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Results that are used more than once are written there as Parquet. Unlike a cache, such a table outlives any
executor, cuts the lineage of a loop, and tells the optimizer its true size.
"""

import logging
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from editlake.operators.skew import get_shuffle_partitions
from editlake.session import is_local, unless_set
from editlake.sources import storage

_log = logging.getLogger(__name__)

_SETTING = "spark.checkpoint.dir"
# Shuffle files are not needed once a table is written. By default, Spark keeps them until garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_ROWS_PER_FILE = 50_000


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode may fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {_SETTING} to a folder that all executors can read and write"
        )
    sc.setCheckpointDir(
        storage.create_unique_dir(
            spark, tempfile.gettempdir(), "editlake", temporary=True
        )
    )
    return sc.getCheckpointDir()


def create_output_dir(spark: SparkSession, label: str) -> str:
    """Create a directory for one job's tables and checkpoints. It persists as long as the shared directory does."""
    output_dir = storage.create_unique_dir(
        spark, get_shared_dir(spark), label, temporary=False
    )
    _log.info("Writing to %s", output_dir)
    return output_dir


def create_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path for a temporary table that is deleted when the application exits."""
    return storage.join_path(
        storage.create_unique_dir(spark, get_shared_dir(spark), label, temporary=True),
        "rows",
    )


def materialize(
    rows: DataFrame, label: str, estimated_rows: int | None = None
) -> DataFrame:
    """Write ``rows`` to a temporary table and read it back. The table persists until the application exits.

    For narrow rows, pass ``estimated_rows`` so that small results are repartitioned to avoid writing many small files.
    """
    return _store(
        _repartition_for_write(rows, estimated_rows),
        create_temp_path(rows.sparkSession, label),
    )


def materialize_with_metrics(
    rows: DataFrame, label: str, estimated_rows: int | None = None, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also return the named aggregate metrics, observed in the same pass."""
    observation = Observation()
    observed_df = _repartition_for_write(rows, estimated_rows).observe(
        observation, *(expr.alias(name) for name, expr in metrics.items())
    )
    return materialize(observed_df, label), observation.get


@contextmanager
def materialized(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the table when the context exits. Use for large intermediate results."""
    spark = rows.sparkSession
    with storage.working_folder(spark, get_shared_dir(spark), label) as temp_dir:
        with unless_set(spark, {"spark.sql.parquet.compression.codec": "zstd"}):
            materialized_df = _store(rows, storage.join_path(temp_dir, "rows"))
        yield materialized_df


@contextmanager
def cached(
    rows: DataFrame, *, eager: bool = False, keep_partitioning: bool = False
) -> Iterator[DataFrame]:
    """Cache ``rows`` on the executors and unpersist on exit. Lost partitions are recomputed.

    Caching leaves no files behind, so it suits the micro-batches of a long-running job. With ``eager``, the cache
    is populated immediately, so the planner knows the actual size and broadcasts the data only if it is small.
    Small shuffle partitions are coalesced as usual; set ``keep_partitioning`` if later joins reuse the partitioning.
    """
    cache_conf = {
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": str(
            not keep_partitioning
        )
    }
    with unless_set(rows.sparkSession, cache_conf):
        rows.persist()
    try:
        if eager:
            force_evaluation(rows.select())
        yield rows
    finally:
        rows.unpersist()


def force_evaluation(rows: DataFrame) -> None:
    """Fully evaluate ``rows`` by writing to the no-op sink."""
    rows.write.format("noop").mode("append").save()


def _repartition_for_write(rows: DataFrame, estimated_rows: int | None) -> DataFrame:
    if estimated_rows is None or (
        num_files := 1 + estimated_rows // _ROWS_PER_FILE
    ) >= get_shuffle_partitions(rows):
        return rows
    return rows.repartition(num_files)


def _store(rows: DataFrame, path: str) -> DataFrame:
    with unless_set(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
