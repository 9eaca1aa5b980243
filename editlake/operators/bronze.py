"""Bronze layer: decode Kafka records to text and parse their change events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from editlake.functions import json_text
from editlake.functions.json_text import PARSE_ERROR_FIELD, EMPTY
from editlake.schemas import EVENT, LINEAGE, columns


def decode(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to Bronze rows, decoding the key and value as UTF-8 without further changes.

    Invalid bytes are replaced with U+FFFD, since a single one would make a Parquet file unreadable by other tools.
    """
    return as_text(records_df).withColumns(
        {name: F.make_valid_utf8(name) for name in ("kafka_key", "raw_json")}
    )


def as_text(records_df: DataFrame) -> DataFrame:
    """Like :func:`decode`, but skip UTF-8 repair. Use for text that is only parsed; the parser replaces bad bytes."""
    return records_df.select(
        F.col("key_bytes").cast("string").alias("kafka_key"),
        F.col("value_bytes").cast("string").alias("raw_json"),
        *LINEAGE.names,
    )


def with_event(bronze: DataFrame, *fields: str, **undeclared: DataType) -> DataFrame:
    """Add the given event fields (the full event schema by default) and a ``defect`` column to each Bronze row.

    ``undeclared`` maps extra JSON fields to their types. A generator emits the fields to block predicate
    pushdown; with a plain projection, every filter on a field would re-parse the JSON.
    """
    schema = columns(
        **{name: EVENT[name].dataType for name in fields or EVENT.names}, **undeclared
    )
    parsed_df = bronze.select(
        "*", F.inline(F.array(json_text.parse_object(F.col("raw_json"), schema)))
    )
    return parsed_df.withColumn(
        PARSE_ERROR_FIELD, json_text.classify_parse_error(F.col(PARSE_ERROR_FIELD))
    )


def parse_events(bronze: DataFrame, *fields: str, **undeclared: DataType) -> DataFrame:
    """Apply :func:`with_event` and drop blank records. Malformed records are kept with null event fields."""
    return with_event(bronze, *fields, **undeclared).filter(~is_blank_record())


def is_blank_record() -> Column:
    """Check whether a row from :func:`with_event` has a blank payload."""
    return F.col(PARSE_ERROR_FIELD).eqNullSafe(EMPTY)


def is_bot() -> Column:
    """Check whether an event's bot flag is true. A missing or non-boolean flag is treated as human."""
    return F.col("bot").eqNullSafe(True)
