"""Top-k reports. Each task keeps only its local top rows, which avoids a large single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column | str]) -> DataFrame:
    """Return the first ``k`` rows by ``order``, with a 1-based ``position`` as the first column."""
    top_rows = df.orderBy(*order).limit(k)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order)).alias("position"), "*"
    )


def top_k_per_group(
    df: DataFrame, k: int, group_key: str, order: Sequence[Column | str]
) -> DataFrame:
    """Return the first ``k`` rows per ``group_key`` by ``order``, with a 1-based ``position``.

    Spark rewrites the row number filter as a per-group limit that is applied before the shuffle.
    """
    position = (
        F.row_number()
        .over(Window.partitionBy(group_key).orderBy(*order))
        .alias("position")
    )
    other_columns = [name for name in df.columns if name != group_key]
    return df.select(group_key, position, *other_columns).filter(F.col("position") <= k)
