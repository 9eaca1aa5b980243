"""Mergeable HyperLogLog sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**14 registers: at most 16 KB per sketch, for a standard error of 0.8 percent.
_PRECISION = 14


def build_sketch(col_name: str, *, count_null: bool = False) -> Column:
    """Aggregate a string column into a sketch. Values are hashed first because the sketch ignores empty strings."""
    hashed = F.xxhash64(col_name)
    return F.hll_sketch_agg(
        hashed if count_null else F.when(F.col(col_name).isNotNull(), hashed),
        _PRECISION,
    )


def merge_sketches(sketch: Column | str) -> Column:
    """Aggregate a column of sketches into their union."""
    return F.hll_union_agg(sketch)


def estimate_distinct(sketch: Column | str) -> Column:
    """Estimate the number of distinct values in a sketch.

    The estimate of an unmerged sketch depends on insertion order. Merging the sketch with itself
    makes the estimate depend only on the set of values.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
