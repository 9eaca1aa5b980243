"""Audits and repairs for tables left with duplicate or missing rows by a non-idempotent writer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editlake.functions.clock import HOUR, floor_timestamp
from editlake.functions.edits import all_not_null
from editlake.operators import bronze, serving, silver
from editlake.operators.combine import union_all
from editlake.operators.copies import OFFSET_BLOCK_KEY, offset_bitmap, with_offset_block
from editlake.operators.gold import (
    ARTICLES,
    METRICS,
    MINUTES,
    SERVERS,
    GoldTableSpec,
    Partials,
)
from editlake.schemas import BATCH_ID, KAFKA_POSITION_COLUMNS, LINEAGE, SILVER

_AUDIT_COLUMNS = {
    ARTICLES: "article_edits",
    METRICS: "metric_edits",
    SERVERS: "server_edits",
    MINUTES: "minute_edits",
}


def audit_batches(partials: Partials) -> DataFrame:
    """Check each batch for consistency across the four Gold tables.

    A consistent batch has no duplicate rows and the same edit count in the article, metric and minute tables. The
    server table may have fewer edits, since an edit can have no server.
    """
    distinct_rows = union_all(
        df.groupBy(BATCH_ID, *spec.schema.names)
        .count()
        .select(
            BATCH_ID,
            F.lit(_AUDIT_COLUMNS[spec]).alias("column"),
            (F.col(spec.edit_count) * F.col("count")).alias("edits"),
            (F.col("count") - 1).alias("repeats"),
        )
        for spec, df in partials.items()
    )
    batch_totals = distinct_rows.groupBy(BATCH_ID).agg(
        *(
            F.sum(F.when(F.col("column") == name, F.col("edits")).otherwise(0)).alias(
                name
            )
            for name in _AUDIT_COLUMNS.values()
        ),
        F.sum("repeats").alias("repeated_rows"),
    )
    edits = F.col("article_edits")
    counts_match = (
        (F.col("metric_edits") == edits)
        & (F.col("minute_edits") == edits)
        & (F.col("server_edits") <= edits)
    )
    return batch_totals.withColumn(
        "consistent", counts_match & (F.col("repeated_rows") == 0)
    )


def deduplicate_gold(spec: GoldTableSpec, df: DataFrame) -> DataFrame:
    """Deduplicate Gold partials within each batch. Identical rows from different batches are kept.

    Rows with a null batch id are all kept, since their duplicates cannot be distinguished from identical rows
    written by other batches.
    """
    df = df.select(BATCH_ID, *spec.schema.names)
    return (
        df.filter(F.col(BATCH_ID).isNotNull())
        .distinct()
        .unionByName(df.filter(F.col(BATCH_ID).isNull()))
    )


def measure_overcount(
    spec: GoldTableSpec, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Return one row with the row count and edit total of a Gold table before and after its repair."""
    edits = F.col(spec.edit_count)
    is_after = F.col("is_after")
    combined = union_all(
        df.select(edits, F.lit(flag).alias("is_after"))
        for flag, df in ((False, before), (True, after))
    )
    return combined.agg(
        F.lit(spec.name).alias("table_name"),
        F.count_if(~is_after).alias("rows_before"),
        F.count_if(is_after).alias("rows_after"),
        F.sum(F.when(~is_after, edits)).alias("edits_before"),
        F.sum(F.when(is_after, edits)).alias("edits_after"),
    ).fillna(0)


def deduplicate_bronze(bronze_df: DataFrame) -> DataFrame:
    """Deduplicate Bronze to one row per Kafka record, with its original row count in ``copies``."""
    return bronze_df.groupBy(*LINEAGE.names, "kafka_key", "raw_json").agg(
        F.count("*").alias("copies")
    )


def backfill_silver(bronze_df: DataFrame, silver_df: DataFrame) -> DataFrame:
    """Deduplicate Silver and add the edits found only in Bronze, flagged as ``backfilled``.

    A single aggregation drops duplicates and prefers the existing Silver row, so each side is shuffled only once.
    """
    candidates = union_all(
        df.select(*SILVER.names, F.lit(from_bronze).alias("backfilled"))
        for df, from_bronze in ((silver_df, False), (silver.edits(bronze_df), True))
    )
    payload = F.struct(
        *(name for name in candidates.columns if name not in KAFKA_POSITION_COLUMNS)
    )
    # This is a sort-based aggregation, which is fastest with the highest-cardinality key first.
    deduplicated = candidates.groupBy(*reversed(KAFKA_POSITION_COLUMNS)).agg(
        F.min_by(payload, "backfilled").alias("content")
    )
    return deduplicated.select(*KAFKA_POSITION_COLUMNS, "content.*").select(
        *candidates.columns
    )


def find_bot_accounts(bronze_df: DataFrame) -> DataFrame:
    """Return the ``editor_name`` of every user flagged as a bot in more than half of their records."""
    user_events = (
        bronze.parse_events(bronze_df, "user", "bot")
        .filter(all_not_null("user"))
        .withColumnRenamed("user", "editor_name")
    )
    blocks = with_offset_block(user_events).groupBy("editor_name", *OFFSET_BLOCK_KEY)
    bitmaps = blocks.agg(
        offset_bitmap().alias("records"),
        offset_bitmap(bronze.is_bot()).alias("flagged"),
    )
    bot_margin = F.sum(2 * F.bit_count("flagged") - F.bit_count("records")).alias(
        "lead"
    )
    return (
        bitmaps.groupBy("editor_name")
        .agg(bot_margin)
        .filter(F.col("lead") > 0)
        .drop("lead")
    )


def gold_corrections(before: Partials, after: Partials) -> DataFrame:
    """Return the edits removed for each Gold key in ``before``, and its measures in ``after`` if it still exists."""
    extra_measures = [
        name
        for name in METRICS.schema.names
        if name not in (*METRICS.keys, "event_count", "namespace_label")
    ]
    before_df = serving.union_gold_tables(before).withColumnRenamed(
        "edits", "edits_before"
    )
    combined = before_df.unionByName(
        serving.union_gold_tables(after, extra_measures), allowMissingColumns=True
    )
    return combined.groupBy(*serving.CONTENT_KEY).agg(
        (F.sum("edits_before") - F.zeroifnull(F.sum("edits"))).alias("removed_edits"),
        *(F.try_sum(name).alias(name) for name in ("edits", *extra_measures)),
    )


def gold_provenance(written: Partials, served: Partials) -> DataFrame:
    """Return each Gold key's edit counts from rows without and with a batch id, along with the served total."""
    partials_by_column = {
        "inherited_edits": {
            spec: df.filter(~all_not_null(BATCH_ID)) for spec, df in written.items()
        },
        "added_edits": {
            spec: df.filter(all_not_null(BATCH_ID)) for spec, df in written.items()
        },
        "edits": served,
    }
    combined = union_all(
        serving.union_gold_tables(partials).withColumn("part", F.lit(name))
        for name, partials in partials_by_column.items()
    )
    return combined.groupBy(*serving.CONTENT_KEY).agg(
        *(
            F.sum(F.when(F.col("part") == name, F.col("edits")).otherwise(0)).alias(
                name
            )
            for name in partials_by_column
        )
    )


def reconcile_layers(bronze_df: DataFrame, silver_df: DataFrame) -> DataFrame:
    """Count Bronze records per hour by category: blank, bot, present in Silver, or missing from Silver.

    Both sides are reduced to offset bitmaps before the shuffle, so the JSON payload is never shuffled.
    """
    hour_start = floor_timestamp("kafka_timestamp", HOUR).alias("hour_start")
    bronze_bitmaps = (
        with_offset_block(bronze.with_event(bronze_df, "bot"))
        .groupBy(hour_start, *OFFSET_BLOCK_KEY)
        .agg(
            F.count("*").alias("rows"),
            offset_bitmap().alias("records"),
            offset_bitmap(bronze.is_blank_record()).alias("blank_records"),
            offset_bitmap(bronze.is_bot()).alias("bot_records"),
        )
    )
    silver_bitmaps = (
        with_offset_block(silver_df)
        .groupBy(*OFFSET_BLOCK_KEY)
        .agg(offset_bitmap().alias("stored"))
    )
    edit_bitmap = F.expr("records & ~blank_records & ~bot_records")
    matched_bitmap = edit_bitmap.bitwiseAND(F.zeroifnull("stored"))
    categories = (
        "records",
        "blank_records",
        "bot_records",
        "in_silver",
        "missing_from_silver",
    )
    return (
        bronze_bitmaps.join(silver_bitmaps, list(OFFSET_BLOCK_KEY), "left")
        .withColumns(
            {
                "in_silver": matched_bitmap,
                "missing_from_silver": edit_bitmap.bitwiseXOR(matched_bitmap),
            }
        )
        .groupBy("hour_start")
        .agg(
            F.sum("rows").alias("bronze_rows"),
            *(F.sum(F.bit_count(name)).alias(name) for name in categories),
        )
    )


def table_sizes(
    bronze_df: DataFrame, silver_df: DataFrame, partials: Partials
) -> DataFrame:
    """Return the record or edit count and the distinct key count for each of the six tables.

    In a consistent lake the two counts are equal for Bronze and for Silver, and the edit totals of the article,
    metric and minute tables match the Silver record count.
    """

    def summarize_table(
        name: str, df: DataFrame, record_count: Column, key_count: Column
    ) -> DataFrame:
        return df.agg(
            F.lit(name).alias("table_name"),
            record_count.alias("record_count"),
            key_count.alias("key_count"),
        )

    def summarize_layer(name: str, df: DataFrame) -> DataFrame:
        blocks = (
            with_offset_block(df)
            .groupBy(*OFFSET_BLOCK_KEY)
            .agg(F.count("*").alias("rows"), offset_bitmap().alias("bits"))
        )
        return summarize_table(name, blocks, F.sum("rows"), F.sum(F.bit_count("bits")))

    sizes = [summarize_layer("bronze", bronze_df), summarize_layer("silver", silver_df)]
    for spec, df in partials.items():
        sizes.append(
            summarize_table(
                spec.name, spec.merge(df), F.sum(spec.edit_count), F.count("*")
            )
        )
    return union_all(sizes).fillna(0)


def record_counts(
    bronze_df: DataFrame, silver_df: DataFrame, partials: Partials
) -> DataFrame:
    """Return Bronze and Silver row counts per topic partition, and the edit total of each Gold table.

    Use these counts to reconcile against the Kafka broker after an outage.
    """
    layers = {"bronze": bronze_df, "silver": silver_df}
    counts = [
        df.groupBy(F.lit(name).alias("table_name"), "kafka_partition").agg(
            F.count("*").alias("record_count")
        )
        for name, df in layers.items()
    ]
    counts += [
        df.agg(
            F.lit(spec.name).alias("table_name"),
            F.lit(None).cast("int").alias("kafka_partition"),
            F.coalesce(F.sum(spec.edit_count), F.lit(0)).alias("record_count"),
        )
        for spec, df in partials.items()
    ]
    return union_all(counts)
