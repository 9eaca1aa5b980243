"""Dashboard metrics computed from unmerged Gold rows.

``partials`` maps each Gold table spec to the rows returned by :meth:`editlake.sources.tables.KeyedTable.unmerged`.
Rankings break ties by name, so the order is deterministic across refreshes of the same data.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from editlake.functions.clock import (
    DAY,
    MINUTE,
    format_minute,
    floor_timestamp,
    time_bucket_index,
)
from editlake.operators.combine import combine_single_rows, union_all
from editlake.operators.gold import (
    ARTICLES,
    METRICS,
    MINUTES,
    SERVERS,
    GoldTableSpec,
    Partials,
)
from editlake.operators.ordered import with_neighbours
from editlake.operators.ranking import top_k
from editlake.schemas import BATCH_ID, MERGED_ROW_COUNT

_log = logging.getLogger(__name__)

# Row limits for the dashboard panels.
TOP_ARTICLES = 10
TOP_SERVERS = 20
SHARE_SERVERS = 10
PREVIEW_ROWS = 30

# Key columns in the common schema of the four Gold tables.
CONTENT_KEY = ("table_name", "label", "change_type")

_KPI_NAMES = ("total_edits", "unique_articles", "active_languages", "time_points")
_PREVIEW_LABELS = {
    ARTICLES: "article_title",
    METRICS: "namespace_label",
    SERVERS: "wiki_language",
}


def kpi_overview(partials: Partials) -> DataFrame:
    """Return a single row of KPIs, each 0 if its source table is empty.

    Edits without a title count as one article. ``time_points`` counts a minute once for every batch that
    wrote it, regardless of compaction, while ``distinct_minutes`` counts it once.
    """
    per_minute = (
        partials[MINUTES]
        .groupBy("minute_start")
        .agg(F.sum(MERGED_ROW_COUNT).alias(MERGED_ROW_COUNT))
    )
    articles = ARTICLES.merge(partials[ARTICLES]).agg(
        F.sum("total_edits").alias("total_edits"), F.count("*").alias("unique_articles")
    )
    servers = SERVERS.merge(partials[SERVERS]).agg(
        F.count("*").alias("active_languages")
    )
    minutes = per_minute.agg(
        F.sum(MERGED_ROW_COUNT).alias("time_points"),
        F.count("*").alias("distinct_minutes"),
    )
    return combine_single_rows([articles, servers, minutes]).fillna(0)


def top_articles(article_partials: DataFrame, k: int = TOP_ARTICLES) -> DataFrame:
    """Return the top ``k`` article titles by edit count."""
    return top_k(
        ARTICLES.merge(article_partials), k, [F.desc("total_edits"), "article_title"]
    )


def top_servers(server_partials: DataFrame, k: int = TOP_SERVERS) -> DataFrame:
    """Return the top ``k`` servers by edit count."""
    totals = SERVERS.merge(server_partials).withColumnRenamed(
        "edit_count", "total_edits"
    )
    return top_k(totals, k, [F.desc("total_edits"), "wiki_language"])


def server_shares(server_partials: DataFrame, k: int = SHARE_SERVERS) -> DataFrame:
    """Return the top ``k`` servers, each with its percentage of their combined edits."""
    top_k_total = F.sum("total_edits").over(Window.partitionBy())
    return top_servers(server_partials, k).withColumn(
        "share_percent", F.try_divide(100.0 * F.col("total_edits"), top_k_total)
    )


def minute_totals(minute_partials: DataFrame) -> DataFrame:
    """Return the edit count for each minute with data, including late-arriving edits."""
    return MINUTES.merge(minute_partials).withColumnRenamed("minute_start", "minute")


def find_outages(minute_partials: DataFrame) -> DataFrame:
    """Find gaps in the per-minute time series, with the edit counts immediately before and after each gap."""
    per_minute = minute_partials.groupBy(
        floor_timestamp("minute_start", MINUTE).alias("minute")
    ).agg(F.sum("edits_per_minute").alias("edits"))
    adjacent_minutes = with_neighbours(
        per_minute,
        keys=[],
        order=["minute"],
        chunk=time_bucket_index("minute", DAY),
        carry=["minute", "edits"],
    )
    return adjacent_minutes.select(
        F.timestamp_seconds(F.unix_seconds("before.minute") + MINUTE).alias(
            "gap_start"
        ),
        F.col("minute").alias("gap_end"),
        (
            time_bucket_index("minute", MINUTE)
            - time_bucket_index("before.minute", MINUTE)
            - 1
        ).alias("missing_minutes"),
        F.col("before.edits").alias("edits_before"),
        F.col("edits").alias("edits_after"),
    ).filter(F.col("missing_minutes") > 0)


def preview(spec: GoldTableSpec, df: DataFrame, k: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``k`` stored rows of a Gold table with all columns, by oldest batch, then highest count."""
    tie_breakers = ["change_type"] if spec is METRICS else []
    order = [BATCH_ID, F.desc(spec.edit_count), _PREVIEW_LABELS[spec], *tie_breakers]
    return top_k(df.select(BATCH_ID, *spec.schema.names), k, order)


def previews(partials: Partials) -> DataFrame:
    """Union the previews of the article, metric and server tables into a common schema."""
    return union_all(
        preview(spec, partials[spec]).select(
            F.lit(spec.name).alias("table_name"),
            "position",
            BATCH_ID,
            F.col(label_column).alias("label"),
            _change_type(spec),
            F.col(spec.edit_count).alias("edits"),
        )
        for spec, label_column in _PREVIEW_LABELS.items()
    )


def union_gold_tables(partials: Partials, measures: Sequence[str] = ()) -> DataFrame:
    """Union the four Gold tables into a common schema. Extra ``measures`` are null for tables that lack them."""

    def build_label(spec: GoldTableSpec) -> Column:
        key = spec.keys[0]
        return format_minute(key) if spec is MINUTES else F.col(key).cast("string")

    return union_all(
        df.select(
            F.lit(spec.name).alias("table_name"),
            build_label(spec).alias("label"),
            _change_type(spec),
            F.col(spec.edit_count).alias("edits"),
            *(
                name if name in df.columns else F.lit(None).cast("long").alias(name)
                for name in measures
            ),
        )
        for spec, df in partials.items()
    )


def figures(partials: Partials) -> DataFrame:
    """Return all dashboard metrics as ``(section, position, label, figure)`` rows.

    Each table is merged once: KPIs and rankings read the same totals, so Spark reuses the shuffle exchange.
    """
    articles = ARTICLES.merge(partials[ARTICLES])
    servers = SERVERS.merge(partials[SERVERS])
    top_server_edits = F.when(F.col("position") <= SHARE_SERVERS, F.col("total_edits"))
    share = F.try_divide(
        100.0 * top_server_edits, F.sum(top_server_edits).over(Window.partitionBy())
    )
    ranked_servers = top_servers(partials[SERVERS]).withColumn("share", share)
    figures_by_section = F.create_map(
        F.lit("top_servers"),
        F.col("total_edits").cast("double"),
        F.lit("server_share"),
        "share",
    )
    server_figures = ranked_servers.select(
        "position",
        "wiki_language",
        F.explode(figures_by_section).alias("section", "figure"),
    )
    server_figures = server_figures.filter(
        (F.col("section") == "top_servers") | (F.col("position") <= SHARE_SERVERS)
    )
    return union_all(
        [
            _kpi_section(
                articles,
                total_edits=F.sum("total_edits"),
                unique_articles=_count_all("total_edits"),
            ),
            _kpi_section(servers, active_languages=_count_all("edit_count")),
            _kpi_section(partials[MINUTES], time_points=F.sum(MERGED_ROW_COUNT)),
            _dashboard_section(
                "top_articles",
                top_articles(partials[ARTICLES]),
                F.col("article_title"),
                "total_edits",
            ),
            _dashboard_section(
                F.col("section"), server_figures, F.col("wiki_language"), "figure"
            ),
            _dashboard_section(
                "minute_series",
                _numbered_minutes(partials[MINUTES]),
                format_minute("minute"),
                "edits_per_minute",
            ),
        ]
    )


@dataclass(frozen=True)
class Refresh:
    """A point-in-time view of the dashboard. When there is no data, ``figures`` is empty rather than zero-filled."""

    has_data: bool
    figures: DataFrame
    previews: Mapping[str, DataFrame]


def build_dashboard_snapshot(partials: Partials) -> Refresh:
    """Build the metrics and table previews for one dashboard refresh."""
    has_data = any(not df.isEmpty() for df in partials.values())
    if not has_data:
        _log.warning("All four Gold tables are empty. Is the load job running?")
    figures_df = figures(partials)
    return Refresh(
        has_data=has_data,
        figures=figures_df if has_data else figures_df.limit(0),
        previews={spec.name: preview(spec, partials[spec]) for spec in _PREVIEW_LABELS},
    )


def _kpi_section(df: DataFrame, **aggregates: Column) -> DataFrame:
    kpi_structs = [
        F.struct(
            F.lit(_KPI_NAMES.index(name) + 1).alias("position"),
            F.lit(name).alias("label"),
            F.zeroifnull(agg_expr).alias("figure"),
        )
        for name, agg_expr in aggregates.items()
    ]
    return _dashboard_section(
        "kpi",
        df.agg(F.array(*kpi_structs).alias("kpis")).select(F.inline("kpis")),
        F.col("label"),
        "figure",
    )


def _count_all(measure: str) -> Column:
    """Count all rows while referencing ``measure``, since pruning it would prevent reuse of the upstream shuffle."""
    return F.count(measure) + F.count_if(F.isnull(measure))


def _numbered_minutes(minute_partials: DataFrame) -> DataFrame:
    """Return minute totals with their chronological ``position``. The global sort handles only one row per day."""
    points = F.sort_array(F.collect_list(F.struct("minute", "edits_per_minute"))).alias(
        "points"
    )
    days = (
        minute_totals(minute_partials)
        .groupBy(time_bucket_index("minute", DAY).alias("day"))
        .agg(points)
    )
    preceding_count = F.sum(F.size("points")).over(Window.orderBy("day")) - F.size(
        "points"
    )
    minutes = days.withColumn("earlier", preceding_count).select(
        "earlier", F.posexplode("points").alias("index", "point")
    )
    return minutes.select(
        (F.col("earlier") + F.col("index") + 1).alias("position"), "point.*"
    )


def _dashboard_section(
    name: Column | str, df: DataFrame, label: Column, value_column: str
) -> DataFrame:
    return df.select(
        F.lit(name).alias("section"),
        F.col("position").cast("int"),
        label.alias("label"),
        F.col(value_column).cast("double").alias("figure"),
    )


def _change_type(spec: GoldTableSpec) -> Column:
    return (
        F.col("change_type")
        if spec is METRICS
        else F.lit(None).cast("string").alias("change_type")
    )
