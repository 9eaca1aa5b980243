"""Registry of lake reports, keyed by name. Each report transforms a DataFrame from a single layer."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from editlake.analytics import (
    activity,
    chains,
    editors,
    pages,
    quality,
    rankings,
    raw_events,
    reverts,
    topic_health,
)
from editlake.models import bots, editor_kinds, forecast, revert_risk
from editlake.operators import feed, gold, silver

Report = Callable[[DataFrame], DataFrame]


def _progress_reports(captures: DataFrame) -> DataFrame:
    """Report cumulative sent and rejected counts after every 100 sent frames."""
    return feed.progress_reports(feed.classify_frames(feed.frames(captures)))


def _edits_by_language_code(bronze: DataFrame) -> DataFrame:
    """Count edits and servers by language code, grouping sister wikis together."""
    return gold.edits_by_language_code(silver.edits(bronze, ["server_name"]))


def _heavy_hitter_articles(bronze: DataFrame) -> DataFrame:
    """Find titles that account for at least 0.2% of all edits."""
    return rankings.heavy_hitter_articles(silver.edits(bronze, ["article_title"]))


FEED_REPORTS: dict[str, Report] = {
    "feed_frames": feed.frames,
    "feed_stats": feed.connection_stats,
    "feed_disconnections": feed.disconnections,
    "feed_progress_reports": _progress_reports,
}

# These reports assume one row per record. If another writer left duplicates in Bronze, deduplicate it first.
BRONZE_REPORTS: dict[str, Report] = {
    "offset_gaps": topic_health.offset_gaps,
    "missed_events": topic_health.missed_events,
    "partition_skew": topic_health.partition_skew,
    "ingestion_latency": topic_health.ingestion_latency,
    "event_lateness": topic_health.event_lateness,
    "bot_share_by_server": raw_events.bot_share_by_server,
    "bronze_log_actions": raw_events.log_actions,
    "bronze_schema_drift": raw_events.schema_drift,
    "page_move_chains": chains.page_move_chains,
    "edits_by_final_title": chains.edits_by_final_title,
    "edits_by_language_code": _edits_by_language_code,
    "approx_heavy_articles": _heavy_hitter_articles,
    "bot_classifier": bots.score_events,
}

SILVER_REPORTS: dict[str, Report] = {
    "silver_articles_only": silver.articles_only,
    "silver_quality_profile": quality.daily_profile,
    "traffic_spikes": activity.traffic_spikes,
    "language_share_daily": activity.language_share_daily,
    "weekly_activity_profile": activity.weekly_profile,
    "namespace_rollup": activity.namespace_rollup,
    "approx_size_quantiles": activity.size_quantiles,
    "top_articles_per_language": rankings.top_articles_per_language,
    "trending_articles": rankings.trending_articles,
    "page_centrality": rankings.page_centrality,
    "page_size_history": pages.size_history,
    "patrol_backlog": pages.patrol_backlog,
    "revision_chains": chains.revision_chains,
    "reverted_edits": reverts.reverted_edits,
    "edit_wars": reverts.edit_wars,
    "editor_profiles": editors.profiles,
    "editor_retention": editors.retention,
    "server_editor_overlap": editors.server_overlap,
    "editor_communities": editors.communities,
    "revert_risk": revert_risk.score_revisions,
    "traffic_forecast": forecast.backtest,
    "editor_clusters": editor_kinds.cluster_editors,
}

REPORTS = FEED_REPORTS | BRONZE_REPORTS | SILVER_REPORTS
