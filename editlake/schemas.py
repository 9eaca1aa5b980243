"""Explicit schemas for the change event and all stored tables. Schema inference is never used."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
DATE = DateType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def columns(*base_schemas: StructType, **column_types: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by one nullable column per keyword argument."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in column_types.items()]
    )


# Identifies a topic partition, within which offsets increase monotonically.
KAFKA_PARTITION_COLUMNS = ("kafka_topic", "kafka_partition")
# Uniquely identifies a Kafka record.
KAFKA_POSITION_COLUMNS = (*KAFKA_PARTITION_COLUMNS, "kafka_offset")
# Total ordering of records: by Kafka timestamp, with topic, partition and offset as tiebreakers.
KAFKA_ORDER_COLUMNS = ("kafka_timestamp", *KAFKA_POSITION_COLUMNS)
# Titles are not unique across wikis, so pages need a composite key.
PAGE_KEY = ("server_name", "article_title")
# Metadata columns: the micro-batch that wrote a row, and the number of rows merged into a compacted row.
BATCH_ID = "batch_id"
MERGED_ROW_COUNT = "folded_rows"

LINEAGE = columns(
    kafka_topic=STRING,
    kafka_partition=INT,
    kafka_offset=LONG,
    kafka_timestamp=TIMESTAMP,
)

# The fields parsed from a change event, named as in the source feed. All are nullable.
EVENT = columns(
    id=STRING,
    type=STRING,
    namespace=LONG,
    title=STRING,
    comment=STRING,
    timestamp=LONG,
    user=STRING,
    bot=BOOLEAN,
    minor=BOOLEAN,
    patrolled=BOOLEAN,
    length=columns(old=LONG, new=LONG),
    revision=columns(old=LONG, new=LONG),
    server_name=STRING,
    ingestion_timestamp=STRING,
)

# Captures have one row per feed read; the quarantine table has one row per rejected frame.
FEED_CAPTURE = columns(
    capture_id=LONG, connection_id=LONG, received_at=TIMESTAMP, body=STRING
)
FEED_QUARANTINE = columns(
    capture_id=LONG, frame_no=INT, received_at=TIMESTAMP, reason=STRING, data=STRING
)

TOPIC_RECORD = columns(LINEAGE, key_bytes=BINARY, value_bytes=BINARY)

BRONZE = columns(columns(kafka_key=STRING, raw_json=STRING), LINEAGE)

# Event fields flattened and renamed for Silver, plus the derived size change.
EDIT = columns(
    event_id=STRING,
    change_type=STRING,
    namespace_id=LONG,
    article_title=STRING,
    edit_summary=STRING,
    event_timestamp=LONG,
    editor_name=STRING,
    is_minor_edit=BOOLEAN,
    is_patrolled=BOOLEAN,
    text_size_before=LONG,
    text_size_after=LONG,
    size_change=LONG,
    revision_before=LONG,
    revision_after=LONG,
    ingestion_timestamp=STRING,
    server_name=STRING,
)
SILVER = columns(EDIT, LINEAGE)
SILVER_QUARANTINE = columns(LINEAGE, reason=STRING, raw_json=STRING)

# The keys and measures of the four Gold tables.
GOLD_ARTICLES = columns(article_title=STRING, total_edits=LONG)
GOLD_METRICS = columns(
    namespace_id=LONG,
    change_type=STRING,
    event_count=LONG,
    minor_edits=LONG,
    patrolled_edits=LONG,
    total_size_delta=LONG,
    total_chars_after=LONG,
    minor_edit_count=LONG,
    patrolled_edit_count=LONG,
    namespace_label=STRING,
)
GOLD_SERVERS = columns(wiki_language=STRING, edit_count=LONG)
GOLD_MINUTES = columns(minute_start=TIMESTAMP, edits_per_minute=LONG)

LOAD_PROGRESS = columns(
    records_read=LONG,
    blank_records=LONG,
    malformed_records=LONG,
    bots_dropped=LONG,
    silver_rows=LONG,
    gold_rows=LONG,
    duration_ms=LONG,
)
