"""Live view of the follow-up edits made to each new page in its first hour.

Joining creations to edits would produce a many-to-many blowup on pages with many of both. Instead, the start and end
of each one-hour window become markers on the page's edit timeline, and a running sum counts the edits after each one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editlake.functions.edits import all_not_null, is_text_change
from editlake.operators.narrowing import prefilter_by_keys
from editlake.operators.ordered import RunningAggregate, with_running_aggregates
from editlake.operators.skew import compute_balanced_chunks, lookup
from editlake.schemas import (
    BATCH_ID,
    KAFKA_POSITION_COLUMNS,
    INT,
    LINEAGE,
    LONG,
    PAGE_KEY,
    STRING,
    TIMESTAMP,
    columns,
)
from editlake.sources.lake import Lake
from editlake.sources.scratch import cached
from editlake.sources.tables import HourlyLog, KeyedTable
from editlake.streaming.view import LiveView

# Timeline marker types. The values define the sort order for markers with the same timestamp.
_HOUR_BEGINS, _EDIT, _HOUR_ENDS = 0, 1, 2
# Each page has one timeline for creations in the current batch (``fresh``) and one for earlier creations.
_TIMELINE_KEY = (*PAGE_KEY, "fresh")


class NewPageFollowups(LiveView):
    """Counts the edits made to each new page in its first hour by editors other than the creator.

    An edit may arrive long before or after the matching creation, so both are stored in an hourly log. Each batch
    counts all logged edits for its own creations, and only its own edits for earlier creations. The table sums
    these partial counts.
    """

    name = "new_page_followups"
    reads = (*PAGE_KEY, "change_type", "editor_name")
    schema = columns(
        kafka_topic=STRING,
        kafka_partition=INT,
        kafka_offset=LONG,
        server_name=STRING,
        article_title=STRING,
        creator=STRING,
        created_at=TIMESTAMP,
        followups=LONG,
        first_followup_at=TIMESTAMP,
    )
    keys = KAFKA_POSITION_COLUMNS

    def __init__(self, lake: Lake):
        super().__init__(lake)
        log_schema = columns(
            LINEAGE,
            server_name=STRING,
            article_title=STRING,
            change_type=STRING,
            editor_name=STRING,
        )
        self.log = HourlyLog(
            self.spark, lake.view_path(self.name, "log"), log_schema, "kafka_timestamp"
        )

    def open_table(self, path: str) -> KeyedTable:
        return KeyedTable(
            self.spark, path, self.schema, keys=self.keys, fold=_merge_followup_column
        )

    def transform(self, edits: DataFrame) -> DataFrame:
        return edits.filter(is_text_change() & all_not_null(*PAGE_KEY))

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        hours = self.log.append(batch_df, batch_id)
        log_df = self.log.read_hours(
            hour + delta for hour in hours for delta in (-1, 0, 1)
        )
        in_batch = F.col(BATCH_ID) == batch_id
        is_creation = F.col("change_type") == "new"
        creations = log_df.filter(is_creation).select(
            *KAFKA_POSITION_COLUMNS,
            *PAGE_KEY,
            F.col("editor_name").alias("creator"),
            F.col("kafka_timestamp").alias("created_at"),
            in_batch.alias("fresh"),
        )

        # At most two time ranges per page, used to filter the log down to the few candidate edits.
        time_ranges = creations.groupBy(*_TIMELINE_KEY).agg(
            F.min("created_at").alias("opens"),
            _add_one_hour(F.max("created_at")).alias("closes"),
        )
        is_candidate = F.col("kafka_timestamp").between(
            F.col("opens"), F.col("closes")
        ) & (F.col("fresh") | in_batch)
        edits = lookup(
            log_df.filter(~is_creation & all_not_null("editor_name")),
            time_ranges,
            PAGE_KEY,
        ).filter(is_candidate)
        edits = edits.select(
            *_TIMELINE_KEY,
            *KAFKA_POSITION_COLUMNS,
            "editor_name",
            F.col("kafka_timestamp").alias("time"),
        )

        with cached(time_ranges, eager=True), cached(edits):
            candidate_creations = prefilter_by_keys(creations, edits, _TIMELINE_KEY)
            with cached(_build_timelines(candidate_creations, edits)) as marks:
                initial_counts = creations.filter("fresh").withColumn(
                    "followups", F.lit(0)
                )
                self.table.append(
                    _count_followups(marks).unionByName(
                        initial_counts, allowMissingColumns=True
                    ),
                    batch_id,
                )


def _build_timelines(creations: DataFrame, edits: DataFrame) -> DataFrame:
    """Build the timeline markers, emitting each once for the whole page (null ``lane``) and once for its editor."""
    created_at = F.col("created_at")
    bounds_map = F.create_map(
        F.lit(_HOUR_BEGINS), created_at, F.lit(_HOUR_ENDS), _add_one_hour(created_at)
    )
    bounds = creations.withColumnRenamed("creator", "editor_name").select(
        "*", F.explode(bounds_map).alias("mark", "time")
    )
    marks = bounds.unionByName(
        edits.withColumn("mark", F.lit(_EDIT)), allowMissingColumns=True
    )
    return marks.withColumn(
        "lane", F.explode(F.array_distinct(F.array(F.lit(None), "editor_name")))
    )


def _count_followups(marks: DataFrame) -> DataFrame:
    """Count the edits in each creation's window, excluding the creator's own, and drop creations with none."""
    partition_cols = [*_TIMELINE_KEY, "lane"]
    order_cols = ["time", "mark", *KAFKA_POSITION_COLUMNS]
    window_kwargs = {
        "keys": partition_cols,
        "order": order_cols,
        "chunk": compute_balanced_chunks(marks, partition_cols, order_cols),
        "descending": True,
    }
    is_edit = F.col("mark") == _EDIT
    is_start = F.col("mark") == _HOUR_BEGINS
    in_page_lane = F.col("lane").isNull()

    running_df = with_running_aggregates(
        marks,
        **window_kwargs,
        edits_after=RunningAggregate(F.sum, is_edit.cast("long")),
        next_edit=RunningAggregate(
            F.min,
            F.when(is_edit, F.struct(*order_cols, "editor_name")),
            include_current=False,
        ),
    )
    # The first change of editor after the start marker is the first edit by someone other than the creator.
    editor_change_time = F.when(
        ~F.col("next_edit.editor_name").eqNullSafe(F.col("editor_name")),
        F.col("next_edit.time"),
    )
    running_df = running_df.withColumn("handover", editor_change_time).drop("next_edit")
    running_df = with_running_aggregates(
        running_df,
        **window_kwargs,
        next_handover=RunningAggregate(F.min, F.when(is_edit, F.col("handover"))),
    )

    return (
        running_df.filter(~is_edit)
        .groupBy(
            *KAFKA_POSITION_COLUMNS,
            *PAGE_KEY,
            F.col("editor_name").alias("creator"),
            "created_at",
        )
        .agg(
            F.sum(
                F.when(is_start == in_page_lane, 1).otherwise(-1) * F.col("edits_after")
            ).alias("followups"),
            F.min(
                F.when(is_start & in_page_lane, F.coalesce("handover", "next_handover"))
            ).alias("first_followup_at"),
        )
        .filter(F.col("followups") > 0)
    )


def _add_one_hour(time: Column) -> Column:
    return time + F.expr("INTERVAL 1 HOUR")


def _merge_followup_column(name: str) -> Column:
    return F.sum(name) if name == "followups" else F.min(name)
