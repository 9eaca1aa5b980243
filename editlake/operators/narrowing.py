"""Prefilter a large table so that processing a small batch does not shuffle all of it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys are broadcast as 8-byte hashes, regardless of their length.
MAX_BROADCAST_KEYS = 2_000_000


def prefilter_by_keys(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a superset of the ``rows`` whose ``keys`` occur in ``keys_df``, using a null-safe broadcast semi join.

    ``keys_df`` is counted eagerly, so it should be cached or materialized. If it is too large to broadcast, all
    rows are returned: a batch of that size justifies shuffling the table. Either way, rows that share a key are
    all kept or all dropped.
    """
    if keys_df.count() > MAX_BROADCAST_KEYS:
        return rows
    key_hashes = keys_df.select(F.xxhash64(*keys).alias("_wanted"))
    return rows.join(
        F.broadcast(key_hashes), F.xxhash64(*keys) == F.col("_wanted"), "left_semi"
    )
