"""Gold layer: four tables of aggregated edit metrics.

Every measure is a count or a sum, so it is additive across any partitioning of the edits. This lets each
micro-batch append its own partial aggregates (*partials*) and supports arbitrarily late-arriving records.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from editlake import schemas
from editlake.functions.clock import MINUTE, floor_timestamp
from editlake.functions.edits import all_not_null, language_code


def edits_by_article(silver: DataFrame) -> DataFrame:
    """Count edits per title across all wikis. Edits with a null title are grouped into one row."""
    return (
        silver.groupBy("article_title")
        .count()
        .withColumnRenamed("count", "total_edits")
    )


def namespace_metrics(silver: DataFrame) -> DataFrame:
    """Aggregate event counts, flag counts and sizes by namespace and change type.

    Each flag has two counts. ``minor_edit_count`` is never null, while ``minor_edits`` is null if the flag is null
    for every edit, which distinguishes "none were minor" from "not reported". The same applies to patrolled.
    """
    return silver.groupBy("namespace_id", "change_type").agg(
        F.count("*").alias("event_count"),
        _count_if_or_null("is_minor_edit").alias("minor_edits"),
        _count_if_or_null("is_patrolled").alias("patrolled_edits"),
        F.try_sum("size_change").alias("total_size_delta"),
        F.try_sum("text_size_after").alias("total_chars_after"),
        F.count_if("is_minor_edit").alias("minor_edit_count"),
        F.count_if("is_patrolled").alias("patrolled_edit_count"),
        _namespace_label().alias("namespace_label"),
    )


def edits_by_server(silver: DataFrame) -> DataFrame:
    """Count edits per wiki, excluding null server names. ``wiki_language`` holds the full server name."""
    return (
        silver.filter(all_not_null("server_name"))
        .groupBy("server_name")
        .count()
        .toDF(*schemas.GOLD_SERVERS.names)
    )


def edits_by_language_code(silver: DataFrame) -> DataFrame:
    """Count edits and servers per language code, grouping sister wikis together."""
    server_counts_df = (
        silver.filter(all_not_null("server_name")).groupBy("server_name").count()
    )
    return server_counts_df.groupBy(language_code()).agg(
        F.sum("count").alias("edit_count"), F.count("*").alias("servers")
    )


def edits_by_minute(silver: DataFrame) -> DataFrame:
    """Count edits per UTC minute of the Kafka timestamp."""
    return (
        silver.groupBy(floor_timestamp("kafka_timestamp", MINUTE))
        .count()
        .toDF(*schemas.GOLD_MINUTES.names)
    )


def add_up(name: str) -> Column:
    """Return the aggregate expression that merges a Gold column's partials. An all-null measure stays null."""
    return _namespace_label() if name == "namespace_label" else F.try_sum(name)


@dataclass(frozen=True, eq=False)
class GoldTableSpec:
    """The definition of one Gold table."""

    name: str
    schema: StructType
    keys: tuple[str, ...]
    edit_count: str
    silver_columns: tuple[str, ...]
    compute: Callable[[DataFrame], DataFrame]

    def merge(self, partials_df: DataFrame) -> DataFrame:
        """Merge the partial aggregates from all batches into one row per key."""
        measures = [
            add_up(name).alias(name)
            for name in self.schema.names
            if name not in self.keys
        ]
        return partials_df.groupBy(*self.keys).agg(*measures)


ARTICLES = GoldTableSpec(
    name="gold_articles",
    schema=schemas.GOLD_ARTICLES,
    keys=("article_title",),
    edit_count="total_edits",
    silver_columns=("article_title",),
    compute=edits_by_article,
)
METRICS = GoldTableSpec(
    name="gold_metrics",
    schema=schemas.GOLD_METRICS,
    keys=("namespace_id", "change_type"),
    edit_count="event_count",
    silver_columns=(
        "namespace_id",
        "change_type",
        "is_minor_edit",
        "is_patrolled",
        "size_change",
        "text_size_after",
    ),
    compute=namespace_metrics,
)
SERVERS = GoldTableSpec(
    name="gold_servers",
    schema=schemas.GOLD_SERVERS,
    keys=("wiki_language",),
    edit_count="edit_count",
    silver_columns=("server_name",),
    compute=edits_by_server,
)
MINUTES = GoldTableSpec(
    name="gold_minutes",
    schema=schemas.GOLD_MINUTES,
    keys=("minute_start",),
    edit_count="edits_per_minute",
    silver_columns=(),
    compute=edits_by_minute,
)
GOLD_TABLE_SPECS = (ARTICLES, METRICS, SERVERS, MINUTES)

# The unmerged partial aggregates of each Gold table.
Partials = Mapping[GoldTableSpec, DataFrame]


def _count_if_or_null(flag_col: str) -> Column:
    return F.when(F.count(flag_col) > 0, F.count_if(flag_col))


def _namespace_label() -> Column:
    return F.col("namespace_id").cast("string")
