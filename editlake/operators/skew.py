"""Hot key detection, salted joins and balanced chunking for skewed data.

Classifying a key as hot only affects how rows are distributed across tasks. It never changes a result.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editlake.functions.binding import evaluate_once

# Any key outside the 1,000 most frequent holds less than 0.1% of the rows.
MAX_HOT_KEYS = 1000
MIN_HOT_ROWS = 1000

SALT_COLUMN = "_salt"

# Salts and chunks hash to arbitrary shuffle partitions; using several per partition balances the load.
_SALT_BUCKETS_PER_PARTITION = 4
_CHUNKS_PER_PARTITION = 8
# Oversample the boundaries so that the chunks are similar in size.
_SAMPLES_PER_BOUNDARY = 8
_LOSSLESS_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def compute_salt_counts(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Eagerly count ``rows`` per key and return an expression for each key's number of salt buckets (1 for most).

    Hot keys share a salt budget in proportion to their row counts, so the number of replicated rows is bounded by
    the cluster size, regardless of data volume.
    """
    key_counts = rows.groupBy(F.expr(_key_hash_sql(keys))).count()
    hot_key_counts = dict(
        key_counts.filter(F.col("count") >= MIN_HOT_ROWS)
        .orderBy(F.desc("count"))
        .take(MAX_HOT_KEYS)
    )
    salt_budget = _SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(rows)
    hot_row_count = sum(hot_key_counts.values())

    # Round to powers of two to keep the number of CASE branches small.
    hashes_by_salt_count = defaultdict(set)
    for key_hash, count in hot_key_counts.items():
        hashes_by_salt_count[
            2 ** (salt_budget * count // hot_row_count).bit_length()
        ].add(key_hash)
    return F.coalesce(
        *(
            F.when(_key_hash_in(keys, key_hashes), salt_count)
            for salt_count, key_hashes in hashes_by_salt_count.items()
        ),
        F.lit(1),
    )


def detect_hot_keys(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Eagerly count ``rows`` per key and return a predicate on ``keys`` that is true for hot keys."""
    return compute_salt_counts(rows, keys) > 1


def compute_balanced_chunks(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> Column:
    """Eagerly sample ``rows`` and return a ``chunk`` for :mod:`editlake.operators.ordered` that splits large groups.

    Boundaries are randomly sampled rows, so chunks stay small even when most of a key's rows share a timestamp.
    The number of boundaries scales with the cluster rather than the data. Groups without a boundary get null.
    """
    row_count = rows.count()
    num_chunks = min(
        row_count // MIN_HOT_ROWS, _CHUNKS_PER_PARTITION * get_shuffle_partitions(rows)
    )
    if not num_chunks:
        return F.lit(None).cast("int")

    sort_key = F.struct(F.expr(_key_hash_sql(keys)).alias("fingerprint"), *order)
    boundaries_expr = F.filter(
        F.sort_array(F.collect_set(sort_key)),
        lambda _, index: index % _SAMPLES_PER_BOUNDARY == 0,
    )
    boundaries_df = rows.sample(
        _SAMPLES_PER_BOUNDARY * num_chunks / row_count, seed=0
    ).agg(boundaries_expr.alias("cuts"))
    key_hashes, boundaries_json = boundaries_df.select(
        "cuts.fingerprint", F.to_json("cuts", _LOSSLESS_TIMESTAMP_OPTIONS)
    ).first()
    boundaries = F.from_json(
        F.lit(boundaries_json),
        boundaries_df.schema["cuts"].dataType,
        _LOSSLESS_TIMESTAMP_OPTIONS,
    )
    chunk = evaluate_once(
        sort_key, lambda value: _bisect_right(boundaries, len(key_hashes), value)
    )
    return F.when(_key_hash_in(keys, set(key_hashes)), chunk)


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    salts: Column | None = None,
) -> DataFrame:
    """Join ``rows`` (inner, left, semi or anti) to a lookup table with one row per key, salting the hot keys.

    Adaptive execution cannot split a skewed join when one side is aggregated on the join keys, or when such an
    aggregation follows. That is typical when comparing each row with its group, so the join is salted explicitly.
    ``rows`` is read twice unless ``salts`` is precomputed with :func:`compute_salt_counts` on a cheaper input.
    """
    salts = compute_salt_counts(rows, keys) if salts is None else salts
    return (
        add_salt(rows, salts)
        .join(replicate_per_salt(lookup_df, salts), [*keys, SALT_COLUMN], how)
        .drop(SALT_COLUMN)
    )


def add_salt(rows: DataFrame, salts: Column) -> DataFrame:
    """Salt the large side of a join. The salt depends only on the row, so it is deterministic across task retries."""
    return rows.withColumn(SALT_COLUMN, F.pmod(F.hash(*rows.columns), salts))


def replicate_per_salt(lookup_df: DataFrame, salts: Column) -> DataFrame:
    """Replicate each row on the small side of a salted join once per salt bucket of its key."""
    return lookup_df.withColumn(SALT_COLUMN, F.explode(F.sequence(F.lit(0), salts - 1)))


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _bisect_right(ascending: Column, length: int, value: Column) -> Column:
    """Count the elements of a sorted array that are at most ``value``, using binary search."""

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.try_element_at(ascending, index + step) <= value, index + step
        ).otherwise(index)

    return F.aggregate(
        F.lit([2**bit for bit in range(length.bit_length(), -1, -1)]), F.lit(0), advance
    )


def _key_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})" if keys else "0L"


def _key_hash_in(keys: Sequence[str], fingerprints: set[int]) -> Column:
    hash_literals = ", ".join(f"{key_hash}L" for key_hash in sorted(fingerprints))
    return (
        F.expr(f"{_key_hash_sql(keys)} IN ({hash_literals})")
        if fingerprints
        else F.lit(False)
    )
