"""Window functions for groups too large for one task.

A standard window sorts each group in a single task, and one page or topic partition can hold a third of all rows.
These operators split groups into consecutive chunks instead. Each chunk is aggregated before the shuffle, a window
over those summaries computes the state that each chunk needs from the others, and that state is added to the
chunk as a synthetic boundary row. The results are identical to those of a standard window.

All operators take the grouping ``keys``, the sort ``order`` within a group, and a ``chunk`` expression that is
non-decreasing in that order: an offset block, or :func:`editlake.operators.skew.compute_balanced_chunks` when no
such block has a bounded size. The chunk may be null for all rows of a small group, which is then sorted as a
whole and needs no summary. The input is read twice, so materialize it if it is expensive to compute.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

_CHUNK_COLUMN = "_chunk"
# Sort key within a chunk: -1 for a leading boundary row, 0 for data rows, 1 for a trailing boundary row.
_SIDE_COLUMN = "_side"


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate of ``value``. ``fold`` must be able to merge its own partial results (sum, min, max)."""

    fold: Callable[[str], Column]
    value: Column
    include_current: bool = True


def with_running_aggregates(
    rows: DataFrame,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    chunk: Column,
    descending: bool = False,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add a column to ``rows`` for each named running aggregate."""
    direction = F.desc if descending else F.asc
    chunked_df = rows.withColumns(
        {_CHUNK_COLUMN: chunk, **{name: agg.value for name, agg in aggregates.items()}}
    )

    preceding_chunks = (
        Window.partitionBy(*keys)
        .orderBy(direction(_CHUNK_COLUMN))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    boundary_rows = (
        _group_by_chunk(chunked_df, keys)
        .agg(
            *(agg.fold(name).alias(name) for name, agg in aggregates.items()),
            F.lit(-1).alias(_SIDE_COLUMN),
        )
        .withColumns(
            {
                name: agg.fold(name).over(preceding_chunks)
                for name, agg in aggregates.items()
            }
        )
    )

    chunk_window = Window.partitionBy(*keys, _CHUNK_COLUMN).orderBy(
        _SIDE_COLUMN, *map(direction, order)
    )
    window_exprs = {
        name: agg.fold(name).over(
            chunk_window.rowsBetween(
                Window.unboundedPreceding, 0 if agg.include_current else -1
            )
        )
        for name, agg in aggregates.items()
    }
    return _evaluate_windows(chunked_df, boundary_rows, window_exprs)


def with_neighbours(
    rows: DataFrame,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    chunk: Column,
    carry: Sequence[str],
) -> DataFrame:
    """Add a 1-based ``position``, and the lag and lead of the ``carry`` columns as ``before`` and ``after``."""
    chunked_df = rows.withColumns(
        {
            _CHUNK_COLUMN: chunk,
            "_carried": F.struct(*carry),
            "position": F.lit(1).cast("long"),
        }
    )

    summaries = _group_by_chunk(chunked_df, keys).agg(
        F.count("*").alias("size"),
        F.min_by("_carried", F.struct(*order)).alias("first"),
        F.max_by("_carried", F.struct(*order)).alias("last"),
    )
    summary_window = Window.partitionBy(*keys).orderBy(_CHUNK_COLUMN)
    boundary_rows = summaries.select(
        *keys,
        _CHUNK_COLUMN,
        (F.sum("size").over(summary_window) - F.col("size")).alias("position"),
        F.create_map(
            F.lit(-1),
            F.lag("last").over(summary_window),
            F.lit(1),
            F.lead("first").over(summary_window),
        ).alias("sides"),
    ).select(
        *keys,
        _CHUNK_COLUMN,
        "position",
        F.explode("sides").alias(_SIDE_COLUMN, "_carried"),
    )

    chunk_window = Window.partitionBy(*keys, _CHUNK_COLUMN).orderBy(
        _SIDE_COLUMN, *order
    )
    window_exprs = {
        "position": F.sum("position").over(
            chunk_window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        "before": F.lag("_carried").over(chunk_window),
        "after": F.lead("_carried").over(chunk_window),
    }
    return _evaluate_windows(chunked_df, boundary_rows, window_exprs).drop("_carried")


def _group_by_chunk(chunked_df: DataFrame, keys: Sequence[str]) -> GroupedData:
    return chunked_df.filter(F.col(_CHUNK_COLUMN).isNotNull()).groupBy(
        *keys, _CHUNK_COLUMN
    )


def _evaluate_windows(
    chunked_df: DataFrame, boundary_rows: DataFrame, window_exprs: dict[str, Column]
) -> DataFrame:
    combined = chunked_df.withColumn(_SIDE_COLUMN, F.lit(0)).unionByName(
        boundary_rows, allowMissingColumns=True
    )
    return (
        combined.withColumns(window_exprs)
        .filter(F.col(_SIDE_COLUMN) == 0)
        .drop(_CHUNK_COLUMN, _SIDE_COLUMN)
    )
