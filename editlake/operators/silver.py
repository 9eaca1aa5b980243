"""Silver layer: one flattened row per non-bot event."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editlake.functions.edits import TEXT_CHANGE_TYPES, is_article_namespace
from editlake.functions.json_text import PARSE_ERROR_FIELD
from editlake.operators.bronze import is_blank_record, is_bot, with_event
from editlake.schemas import EDIT, LINEAGE

# Maps each Silver column to its source field in the event.
_SOURCE_FIELDS = {
    "event_id": "id",
    "change_type": "type",
    "namespace_id": "namespace",
    "article_title": "title",
    "edit_summary": "comment",
    "event_timestamp": "timestamp",
    "editor_name": "user",
    "is_minor_edit": "minor",
    "is_patrolled": "patrolled",
    "text_size_before": "length.old",
    "text_size_after": "length.new",
    "size_change": "length",
    "revision_before": "revision.old",
    "revision_after": "revision.new",
    "ingestion_timestamp": "ingestion_timestamp",
    "server_name": "server_name",
}
_ALL_COLUMNS = tuple(EDIT.names)


def edits(bronze_df: DataFrame, columns: Sequence[str] = _ALL_COLUMNS) -> DataFrame:
    """Extract edits from Bronze rows, with the given Silver ``columns`` (all by default) and Kafka lineage.

    Only the JSON fields needed for those columns are parsed.
    """
    required_fields = sorted(
        {"bot", *(_SOURCE_FIELDS[name].partition(".")[0] for name in columns)}
    )
    return flatten(with_event(bronze_df, *required_fields), columns)


def flatten(
    parsed_df: DataFrame,
    columns: Sequence[str] = _ALL_COLUMNS,
    undeclared: Iterable[str] = (),
) -> DataFrame:
    """Flatten already parsed rows as in :func:`edits`. ``undeclared`` fields are passed through unchanged.

    Blank records and bot events are dropped. A malformed record is kept as a row of nulls so that it is counted.
    """
    filtered_df = parsed_df.filter(~is_blank_record() & ~is_bot())
    return filtered_df.select(
        *(_silver_column(name).alias(name) for name in columns),
        *LINEAGE.names,
        *undeclared
    )


def split_by_schema_validity(parsed_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the edits that conform to the declared schema, and the invalid records with their rejection reason."""
    rejected_df = parsed_df.filter(F.col(PARSE_ERROR_FIELD).isNotNull())
    return (
        flatten(parsed_df.filter(F.col(PARSE_ERROR_FIELD).isNull())),
        rejected_df.select(
            *LINEAGE.names,
            F.col(PARSE_ERROR_FIELD).alias("reason"),
            F.make_valid_utf8("raw_json").alias("raw_json")
        ),
    )


def articles_only(
    silver: DataFrame, change_types: Sequence[str] = TEXT_CHANGE_TYPES
) -> DataFrame:
    """Filter to edits that change article text, excluding talk pages, log events and category events."""
    return silver.filter(
        is_article_namespace() & F.col("change_type").isin(*change_types)
    )


def _silver_column(name: str) -> Column:
    source = F.col(_SOURCE_FIELDS[name])
    # Return null on overflow, since an error would fail the batch on every replay.
    return (
        F.try_subtract(source["new"], source["old"])
        if name == "size_change"
        else source
    )
