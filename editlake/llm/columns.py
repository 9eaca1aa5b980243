"""Column expressions shared by the operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editlake.functions.binding import evaluate_once

# Each text span has a word range ``[first_word, end_word)`` and a UTF-8 byte range ``[start, end)``, both zero-based.
SPANS_TYPE = "array<struct<first_word:int,end_word:int,start:int,end:int>>"

_MAX_DOC_ID = 2**63 - 1


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace invalid UTF-8 sequences in ``text`` and convert null to an empty string."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def doc_id_sort_key() -> Column:
    """Return ``doc_id`` as a non-null long that sorts null IDs last."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ID))


def row_key() -> Column:
    """Build a document key that tolerates null or duplicate IDs. Rows with the same ID and text share a key."""
    return F.struct(doc_id_sort_key().alias("id"), F.xxhash64("text").alias("digest"))


def all_columns(df: DataFrame) -> list[Column]:
    """Return the columns of ``df`` in order, quoting their names to handle special characters."""
    return [F.col("`{}`".format(name.replace("`", "``"))) for name in df.columns]


def pack_other_columns() -> Column:
    """Pack all columns except ``text`` into an ``others`` struct so that output columns cannot overwrite them."""
    return F.struct("*").dropFields("text").alias("others")


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def join_lookup(
    df: DataFrame, join_key: Column, lookup_df: DataFrame, output_name: str
) -> DataFrame:
    """Left join ``lookup_df``, a key-value table with unique keys, on ``join_key`` and add its value as ``output_name``."""
    key_name = unique_column_name(df, f"{output_name}_key")
    return (
        df.withColumn(key_name, join_key)
        .join(lookup_df.toDF(key_name, output_name), key_name, "left")
        .drop(key_name)
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate ``struct_col`` once and add each of its fields as a top-level column."""
    temp_name = unique_column_name(df, "result")
    with_struct = df.withColumn(temp_name, struct_col)
    return with_struct.withColumns(
        {
            field: F.col(temp_name)[field]
            for field in with_struct.schema[temp_name].dataType.names
        }
    ).drop(temp_name)


def count_span_words(spans: Column) -> Column:
    """Count the words in non-overlapping ``spans`` of type :data:`SPANS_TYPE`."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end_word"] - span["first_word"],
    )


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove sorted, non-overlapping ``spans`` (:data:`SPANS_TYPE`), preserving the surrounding text and whitespace."""

    def concat_remaining(text_bytes: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.length(text_bytes))
        parts = F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(text_bytes, start + 1, end - start).cast(
                "string"
            ),
        )
        return F.array_join(parts, "")

    return F.when(
        F.size(spans) > 0,
        evaluate_once(text_or_empty(text).cast("binary"), concat_remaining),
    ).otherwise(text)
