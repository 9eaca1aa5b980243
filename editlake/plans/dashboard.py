"""Plans that serve the dashboard from stored Gold partials. A missing table is treated as empty."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editlake.operators import gold, serving
from editlake.sources import datasets


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all metrics for one dashboard refresh, or no rows if all four tables are empty."""
    return serving.build_dashboard_snapshot(
        datasets.read_all_partials(spark, data_dir)
    ).figures


def kpi_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs: total edits, unique articles, active languages and time points."""
    return serving.kpi_overview(datasets.read_all_partials(spark, data_dir))


def top_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 article titles by edit count."""
    return serving.top_articles(datasets.read_partials(spark, data_dir, gold.ARTICLES))


def top_servers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 servers by edit count."""
    return serving.top_servers(datasets.read_partials(spark, data_dir, gold.SERVERS))


def server_share_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 servers, each with its percentage of their combined edits."""
    return serving.server_shares(datasets.read_partials(spark, data_dir, gold.SERVERS))


def minute_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time series of edits per minute in chronological order."""
    return serving.minute_totals(
        datasets.read_partials(spark, data_dir, gold.MINUTES)
    ).orderBy("minute")


def series_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps in the per-minute time series."""
    return serving.find_outages(datasets.read_partials(spark, data_dir, gold.MINUTES))


def merged_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edit count per article title across all batches, in descending order."""
    totals = gold.ARTICLES.merge(datasets.read_partials(spark, data_dir, gold.ARTICLES))
    return totals.orderBy(F.desc("total_edits"), "article_title")


def merged_servers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edit count per server across all batches, in descending order."""
    totals = gold.SERVERS.merge(datasets.read_partials(spark, data_dir, gold.SERVERS))
    return totals.orderBy(F.desc("edit_count"), "wiki_language")


def merged_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics per namespace and change type across all batches."""
    return gold.METRICS.merge(datasets.read_partials(spark, data_dir, gold.METRICS))


def gold_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 30 unmerged rows of each of the article, metric and server tables."""
    return serving.previews(datasets.read_all_partials(spark, data_dir))
