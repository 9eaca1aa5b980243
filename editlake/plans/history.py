"""Analytics plans over the stored Silver table."""

from pyspark.sql import DataFrame, SparkSession

from editlake import maintenance
from editlake.analytics import activity, chains, editors, pages, rankings, reverts
from editlake.sources.datasets import silver_history
from editlake.sources.scratch import create_output_dir


def daily_metrics_by_wiki(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily metrics per wiki, partitioned by day, and return the table."""
    return maintenance.rebuild_daily_metrics(
        silver_history(spark, data_dir), create_output_dir(spark, "daily-metrics")
    )


def traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minutes in which a wiki's edit rate far exceeds that of the preceding hour."""
    return activity.traffic_spikes(silver_history(spark, data_dir))


def language_share_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each language's daily edit share and rank."""
    return activity.language_share_daily(silver_history(spark, data_dir))


def weekly_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of each wiki's edits across the week."""
    return activity.weekly_profile(silver_history(spark, data_dir))


def namespace_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up edits by server, namespace and change type, including a grand total."""
    return activity.namespace_rollup(silver_history(spark, data_dir))


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of size change per namespace."""
    return activity.size_quantiles(silver_history(spark, data_dir))


def top_articles_per_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most edited articles per language."""
    return rankings.top_articles_per_language(silver_history(spark, data_dir))


def trending_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten articles with the largest increase in edits for each day."""
    return rankings.trending_articles(silver_history(spark, data_dir))


def page_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a centrality score for each page from editor activity across pages."""
    return rankings.page_centrality(silver_history(spark, data_dir))


def page_size_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's versions with their validity intervals."""
    return pages.size_history(silver_history(spark, data_dir))


def patrol_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pages with edits awaiting patrol."""
    return pages.patrol_backlog(silver_history(spark, data_dir))


def revision_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each revision to the root of its contiguous revision chain."""
    return chains.revision_chains(silver_history(spark, data_dir))


def reverted_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find edits reverted by another editor in the next revision."""
    return reverts.reverted_edits(silver_history(spark, data_dir))


def edit_wars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of editors who repeatedly revert each other."""
    return reverts.edit_wars(silver_history(spark, data_dir))


def editor_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per editor."""
    return editors.profiles(silver_history(spark, data_dir))


def editor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each daily cohort of new editors."""
    return editors.retention(silver_history(spark, data_dir))


def approx_weekly_editors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily editor sketches per wiki and use them to estimate daily and seven-day distinct editors."""
    output_dir = create_output_dir(spark, "editor-sketches")
    return editors.weekly_editors(
        maintenance.store_editor_sketches(silver_history(spark, data_dir), output_dir)
    )


def server_editor_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the editor overlap between wikis."""
    return editors.server_overlap(silver_history(spark, data_dir))


def editor_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find communities of editors connected by co-edited articles."""
    return editors.communities(silver_history(spark, data_dir))
