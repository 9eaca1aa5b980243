"""Exact percentiles of groups too large for one task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A bin spans 2**16 consecutive integers, which limits the number of distinct values sorted together.
_BIN_BITS = 16


def exact_percentiles(
    rows: DataFrame, key: str, value: str, **percentiles: int
) -> DataFrame:
    """Compute nearest-rank percentiles of the integer ``value`` per ``key``, at rank ``ceil(n * percent / 100)``.

    The built-in exact percentile collects all values of a group in one buffer. This uses a coarse histogram to
    find the bin containing each rank, and sorts only the values in those bins. Neither column may be null.
    """
    value_counts = rows.groupBy(
        key, F.shiftright(value, _BIN_BITS).alias("bin"), value
    ).agg(F.count("*").alias("rows"))
    histogram = rows.groupBy(key, F.shiftright(value, _BIN_BITS).alias("bin")).agg(
        F.count("*").alias("size")
    )

    key_window = Window.partitionBy(key)
    target_bins = (
        histogram.withColumn(
            "below", F.sum("size").over(key_window.orderBy("bin")) - F.col("size")
        )
        .withColumn("total", F.sum("size").over(key_window))
        .withColumn("percent", F.explode(F.lit(sorted(set(percentiles.values())))))
        .withColumn("position_in_bin", F.expr("(total * percent + 99) div 100 - below"))
        .filter(F.col("position_in_bin").between(1, F.col("size")))
    )

    cumulative_count = F.sum("rows").over(
        Window.partitionBy(key, "bin", "percent").orderBy(value)
    )
    candidates = value_counts.join(target_bins, [key, "bin"]).withColumn(
        "reached", cumulative_count >= F.col("position_in_bin")
    )
    percentile_exprs = [
        F.min(F.when(F.col("percent") == percent, F.col(value))).alias(name)
        for name, percent in percentiles.items()
    ]
    return candidates.filter("reached").groupBy(key).agg(*percentile_exprs)
