"""Live views of titles and pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editlake.functions.clock import MINUTE, floor_timestamp
from editlake.functions.edits import all_not_null, is_text_change
from editlake.operators import gold
from editlake.operators.narrowing import prefilter_by_keys
from editlake.operators.ranking import top_k_per_group
from editlake.schemas import (
    BATCH_ID,
    BOOLEAN,
    INT,
    LONG,
    PAGE_KEY,
    KAFKA_ORDER_COLUMNS,
    STRING,
    TIMESTAMP,
    columns,
)
from editlake.sources.lake import Lake
from editlake.sources.scratch import cached
from editlake.sources.tables import HourlyLog
from editlake.streaming.view import LiveView, WindowedView


class ArticleTotals(LiveView):
    """Running edit totals per title, seeded from stored Gold partial aggregates.

    The totals are stored in the table rather than the checkpoint: each batch reads the rows for its titles,
    adds its edit counts and upserts the result. Replaying a committed batch leaves the totals unchanged.
    """

    name = "article_totals"
    reads = ("article_title",)
    schema = columns(
        article_title=STRING, total_edits=LONG, added_edits=LONG, seeded=BOOLEAN
    )
    keys = ("article_title",)

    def seed(self, article_partials_df: DataFrame) -> None:
        """Write the initial totals. Call this before the first run; subsequent calls are no-ops."""
        totals_df = gold.ARTICLES.merge(article_partials_df)
        self.table.append(
            totals_df.withColumns(
                {"added_edits": F.lit(0).cast(LONG), "seeded": F.lit(True)}
            ),
            0,
        )

    def transform(self, edits_df: DataFrame) -> DataFrame:
        return edits_df.select("article_title")

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(gold.edits_by_article(batch_df)) as counts_df:
            existing_df = self.table.merge(
                prefilter_by_keys(
                    self.table.unmerged(near=counts_df), counts_df, self.keys
                )
            )
            join_condition = F.col("title").eqNullSafe(F.col("article_title"))
            upserts_df = (
                counts_df.toDF("title", "edits")
                .join(existing_df, join_condition, "left")
                .select(
                    F.col("title").alias("article_title"),
                    (F.zeroifnull("total_edits") + F.col("edits")).alias("total_edits"),
                    (F.zeroifnull("added_edits") + F.col("edits")).alias("added_edits"),
                    F.coalesce("seeded", F.lit(False)).alias("seeded"),
                )
            )
            self.table.append(upserts_df, batch_id)

    def result(self) -> DataFrame:
        """Return the totals with each title's status since seeding: inserted, updated or unchanged."""
        status = (
            F.when(~F.col("seeded"), "inserted")
            .when(F.col("added_edits") > 0, "updated")
            .otherwise("unchanged")
        )
        return self.table.current().withColumn("status", status).drop("seeded")


class PageState(LiveView):
    """The latest state of each page, taken from its highest revision regardless of arrival order."""

    name = "page_state"
    reads = (
        *PAGE_KEY,
        "change_type",
        "revision_after",
        "text_size_after",
        "editor_name",
    )
    schema = columns(
        server_name=STRING,
        article_title=STRING,
        edits=LONG,
        first_seen=TIMESTAMP,
        last_seen=TIMESTAMP,
        last_revision=LONG,
        page_size=LONG,
        last_editor=STRING,
    )
    keys = PAGE_KEY

    def transform(self, edits_df: DataFrame) -> DataFrame:
        state = F.struct(
            F.col("revision_after").alias("last_revision"),
            *KAFKA_ORDER_COLUMNS,
            F.col("text_size_after").alias("page_size"),
            F.col("editor_name").alias("last_editor"),
        )
        return (
            edits_df.filter(is_text_change() & all_not_null(*PAGE_KEY))
            .groupBy(*PAGE_KEY)
            .agg(
                F.count("*").alias("edits"),
                F.min("kafka_timestamp").alias("first_seen"),
                F.max("kafka_timestamp").alias("last_seen"),
                F.max(state).alias("latest"),
            )
            .select("*", "latest.*")
        )


class HourlyTopArticles(WindowedView):
    """The ten most edited titles per hour.

    Counts only increase, so a title can enter the ranking only in a batch that edits it. The new ranking is
    therefore computed from the stored ranking and the batch's titles, without scanning all other counts.
    """

    name = "hourly_top_articles"
    reads = ("article_title",)
    schema = columns(
        hour_start=TIMESTAMP, position=INT, article_title=STRING, total_edits=LONG
    )
    keys = ("hour_start", "position")
    places = 10

    def transform(self, edits_df: DataFrame) -> DataFrame:
        valid_df = edits_df.filter(all_not_null("article_title"))
        hourly_groups = valid_df.groupBy(
            F.window("kafka_timestamp", "1 hour"), "article_title"
        )
        counts_df = hourly_groups.agg(F.count("*").alias("total_edits"))
        return counts_df.withColumn("hour_start", F.col("window.start")).drop("window")

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        # Eager caching evaluates the whole batch, so the state store is updated even on a replay.
        with cached(self._rank(batch_df), eager=True) as batch_top_df:
            stored_df = self.table.unmerged(near=batch_top_df)
            existing_top_df = stored_df.join(
                batch_top_df, "hour_start", "left_semi"
            ).select(*self.schema.names)
            candidates = existing_top_df.unionByName(batch_top_df).groupBy(
                "hour_start", "article_title"
            )
            self.table.append(
                self._rank(candidates.agg(F.max("total_edits").alias("total_edits"))),
                batch_id,
            )

    def _rank(self, counts_df: DataFrame) -> DataFrame:
        return top_k_per_group(
            counts_df,
            self.places,
            "hour_start",
            [F.desc("total_edits"), "article_title"],
        )


class ArticleBursts(LiveView):
    """Alerts for pages edited by several editors in the same ten-minute window, as happens with breaking news.

    Distinct editor counts are exact, without collecting a window's editors into one set. Each batch logs its edit
    counts per page, window and editor, and the affected windows are recomputed from the log.
    """

    name = "article_bursts"
    reads = (*PAGE_KEY, "editor_name")
    schema = columns(
        server_name=STRING,
        article_title=STRING,
        window_start=TIMESTAMP,
        edits=LONG,
        editors=LONG,
    )
    keys = (*PAGE_KEY, "window_start")

    def __init__(self, lake: Lake, min_edits: int = 5, min_editors: int = 3):
        super().__init__(lake)
        self.min_edits = min_edits
        self.min_editors = min_editors
        log_schema = columns(
            server_name=STRING,
            article_title=STRING,
            window_start=TIMESTAMP,
            editor_name=STRING,
            edits=LONG,
        )
        self.log = HourlyLog(
            self.spark, lake.view_path(self.name, "log"), log_schema, "window_start"
        )

    def transform(self, edits_df: DataFrame) -> DataFrame:
        window_start = floor_timestamp("kafka_timestamp", 10 * MINUTE).alias(
            "window_start"
        )
        return edits_df.filter(all_not_null(*PAGE_KEY)).select(
            *PAGE_KEY, window_start, "editor_name"
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        editor_counts_df = batch_df.groupBy(*self.keys, "editor_name").agg(
            F.count("*").alias("edits")
        )
        log_df = self.log.read_hours(self.log.append(editor_counts_df, batch_id))
        affected_df = prefilter_by_keys(
            log_df, log_df.filter(F.col(BATCH_ID) == batch_id), self.keys
        )
        window_counts_df = affected_df.groupBy(*self.keys).agg(
            F.sum("edits").alias("edits"),
            F.count_distinct("editor_name").alias("editors"),
            F.max(BATCH_ID).alias("changed_in"),
        )
        is_burst = (F.col("edits") >= self.min_edits) & (
            F.col("editors") >= self.min_editors
        )
        self.table.append(
            window_counts_df.filter(is_burst & (F.col("changed_in") == batch_id)),
            batch_id,
        )
