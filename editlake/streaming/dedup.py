"""A deduplicated Silver table that drops the duplicate changes caused by producer retries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editlake.functions.edits import all_not_null
from editlake.schemas import KAFKA_POSITION_COLUMNS, EDIT, KAFKA_ORDER_COLUMNS, SILVER
from editlake.sources.tables import BatchTable
from editlake.streaming.view import WindowedView

# With a watermark, each change is deduplicated within this many salt buckets first, then across them.
_NUM_BUCKETS = 64


class DeduplicatedEdits(WindowedView):
    """Deduplicates changes by server and event ID, keeping the first occurrence.

    Edits missing a server or event ID use their Kafka position as the deduplication key, so all of them are kept.

    Streaming ``dropDuplicates`` does no partial aggregation before its shuffle, so a producer stuck in a retry loop
    would send all its duplicates to one task. Both the state and the batch are aggregated instead: the state counts
    the occurrences of each change, and a change is new if all of them are in the current batch. These counts cannot
    expire, so when ``lateness`` is set, Spark's watermark-based deduplication is used, in two stages.
    """

    name = "unique_edits"
    reads = EDIT.names
    schema = SILVER

    @property
    def output_mode(self) -> str:
        return "append" if self.lateness else "update"

    def open_table(self, path: str) -> BatchTable:
        return BatchTable(self.spark, path, self.schema, by_day=True)

    def transform(self, edits_df: DataFrame) -> DataFrame:
        has_event_key = all_not_null("server_name", "event_id")
        fallback_key = F.array(
            *(F.col(name).cast("string") for name in KAFKA_POSITION_COLUMNS)
        )
        dedup_key = F.to_json(
            F.when(has_event_key, F.array("server_name", "event_id")).otherwise(
                fallback_key
            )
        )
        if self.lateness:
            salted_df = edits_df.withColumns(
                {
                    "change": dedup_key,
                    "lane": F.pmod(
                        F.hash(*KAFKA_POSITION_COLUMNS), F.lit(_NUM_BUCKETS)
                    ),
                }
            )
            return salted_df.dropDuplicatesWithinWatermark(
                ["change", "lane"]
            ).dropDuplicatesWithinWatermark(["change"])
        counts_df = (
            edits_df.filter(has_event_key)
            .groupBy(dedup_key.alias("change"))
            .agg(F.count("*").alias("copies_so_far"))
        )
        incoming_df = edits_df.select(
            dedup_key.alias("change"),
            F.struct(*KAFKA_ORDER_COLUMNS, *EDIT.names).alias("edit"),
        )
        return incoming_df.unionByName(counts_df, allowMissingColumns=True)

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        super().write(
            batch_df if self.lateness else _select_new_changes(batch_df), batch_id
        )


def _select_new_changes(batch_df: DataFrame) -> DataFrame:
    is_new = F.count("edit") >= F.zeroifnull(F.max("copies_so_far"))
    changes_df = batch_df.groupBy("change").agg(
        F.min("edit").alias("first"), is_new.alias("is_new")
    )
    return changes_df.filter("is_new").select("first.*")
