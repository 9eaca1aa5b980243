"""Arrow UDF helpers that pass text to NumPy code in size-bounded chunks and return the results to Spark."""

import sys
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from editlake.llm.columns import text_or_empty

# Intermediate arrays are many times larger than their input chunk and should still fit in the CPU cache.
CHUNK_BYTES = 2**18
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**22

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__package__])


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return consecutive slices of ``texts``, each covering at most ``chunk_bytes`` bytes plus one text."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64)
    chunk_ids = (np.cumsum(lengths) - lengths) // chunk_bytes
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(texts)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def apply_text_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    text: Column | str,
    *extra_cols: Column | str
) -> Column:
    """Apply ``func`` as an Arrow UDF to chunks of ``text`` and ``extra_cols``. Null text is passed as an empty string."""

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(column[chunk] for column in columns))
                for chunk in chunk_slices(columns[0])
            ]
        )

    _limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(apply, return_type)(text_or_empty(text), *extra_cols)


def map_chunks(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Run ``mapInArrow`` on batches of about ``chunk_bytes`` bytes of ``text``. Null text is passed as an empty string."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return func(
            batch[chunk]
            for batch in batches
            for chunk in chunk_slices(batch["text"], chunk_bytes)
        )

    _limit_arrow_batch_size(df.sparkSession)
    return df.withColumn("text", text_or_empty()).mapInArrow(apply, schema)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array with one field per keyword argument."""
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )


def to_list_array(
    values: np.ndarray | pa.Array, row_ids: np.ndarray, n_rows: int
) -> pa.ListArray:
    """Group ``values`` into ``n_rows`` lists by ``row_ids``, which must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_ids, np.arange(n_rows + 1)).astype(np.int32), values
    )


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size if unset. Spark defaults to 64 MB, and each task holds several off-heap copies."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
