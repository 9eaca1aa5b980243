"""Article rankings by edit volume, daily growth and centrality."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from editlake.functions.clock import sent_date
from editlake.functions.edits import (
    all_not_null,
    is_article_change,
    is_article_namespace,
    language_code,
)
from editlake.operators.copies import count_edits, deduplicate_records
from editlake.operators.graph import page_rank
from editlake.operators.ordered import with_neighbours
from editlake.operators.ranking import top_k_per_group
from editlake.operators.skew import compute_balanced_chunks
from editlake.schemas import PAGE_KEY, KAFKA_ORDER_COLUMNS
from editlake.sources.scratch import materialize, materialize_with_metrics


def top_articles_per_language(stored_silver: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most edited articles per language, counting only text changes."""
    changes = stored_silver.filter(is_article_change() & all_not_null(*PAGE_KEY))
    totals = (
        deduplicate_records(changes, language_code(), "article_title", "editor_name")
        .groupBy("language_code", "article_title")
        .agg(
            F.count("*").alias("total_edits"),
            F.count_distinct("editor_name").alias("editors"),
        )
    )
    return top_k_per_group(
        totals, k, "language_code", [F.desc("total_edits"), "article_title"]
    )


def trending_articles(stored_silver: DataFrame, k: int = 10) -> DataFrame:
    """Return each day's top ``k`` articles by day-over-day increase in edit count."""
    previous_day_window = (
        Window.partitionBy(*PAGE_KEY).orderBy(F.unix_date("dt")).rangeBetween(-1, -1)
    )
    daily_deltas = (
        count_edits(
            stored_silver.filter(is_article_namespace() & all_not_null(*PAGE_KEY)),
            sent_date(),
            *PAGE_KEY
        )
        .withColumn(
            "previous_edits",
            F.coalesce(F.sum("edits").over(previous_day_window), F.lit(0)),
        )
        .withColumn("gain", F.col("edits") - F.col("previous_edits"))
    )
    return top_k_per_group(
        daily_deltas.filter(F.col("gain") > 0), k, "dt", [F.desc("gain"), *PAGE_KEY]
    )


def heavy_hitter_articles(edits: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find titles accounting for at least ``min_share`` of edits with a non-null title, without counting every title.

    A frequent-items sketch with ``2 / min_share`` counters yields candidates guaranteed to include all heavy
    hitters. The sketch size also bounds the broadcast. A second pass computes exact counts for the candidates.
    """
    titles, metrics = materialize_with_metrics(
        edits.filter(all_not_null("article_title")).select("article_title"),
        "titles",
        edits=F.count("*"),
    )
    frequent_items = titles.freqItems(["article_title"], support=min_share / 2)
    candidates = frequent_items.select(
        F.explode("article_title_freqItems").alias("article_title")
    )
    return (
        titles.join(F.broadcast(candidates), "article_title", "left_semi")
        .groupBy("article_title")
        .agg(
            F.count("*").alias("estimated_edits"),
            F.lit(metrics["edits"]).cast("long").alias("all_edits"),
        )
        .filter(F.try_divide("estimated_edits", "all_edits") >= min_share)
    )


def page_centrality(
    stored_silver: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Run PageRank on page transitions: an editor's consecutive edits to different pages link the first to the second."""
    edits = stored_silver.filter(all_not_null("editor_name", *PAGE_KEY)).withColumn(
        "page", F.struct(*PAGE_KEY)
    )
    with_previous_page = with_neighbours(
        deduplicate_records(edits, "editor_name", "kafka_timestamp", "page"),
        keys=["editor_name"],
        order=KAFKA_ORDER_COLUMNS,
        chunk=compute_balanced_chunks(edits, ["editor_name"], KAFKA_ORDER_COLUMNS),
        carry=["page"],
    )
    transitions = materialize(
        with_previous_page.groupBy("before.page", "page")
        .count()
        .toDF("node", "target", "weight"),
        "moves",
    )
    nodes = transitions.select(F.col("target").alias("node"))
    edges = transitions.filter(F.col("node") != F.col("target"))
    return page_rank(nodes, edges, iterations, damping).select("node.*", "score")
