"""Editor analytics: profiles, retention, active editors, cross-wiki overlap and communities."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from editlake.functions import sketches
from editlake.functions.clock import sent_date
from editlake.functions.edits import (
    bytes_added,
    bytes_removed,
    all_not_null,
    is_article_change,
)
from editlake.operators.copies import deduplicate_records
from editlake.operators.graph import connected_components
from editlake.operators.skew import lookup
from editlake.schemas import PAGE_KEY
from editlake.sources.scratch import materialize


def profiles(stored_silver: DataFrame) -> DataFrame:
    """Return one row per editor with edit and page counts, byte totals, active period and most edited wiki."""
    edits = stored_silver.filter(all_not_null("editor_name"))
    per_server = (
        deduplicate_records(
            edits,
            "editor_name",
            *PAGE_KEY,
            "kafka_timestamp",
            "is_minor_edit",
            "size_change",
        )
        .groupBy("editor_name", "server_name")
        .agg(
            F.count("*").alias("edits"),
            F.count_if("is_minor_edit").alias("minor_edit_count"),
            F.count_distinct("article_title").alias("titles"),
            F.min("kafka_timestamp").alias("first_edit"),
            F.max("kafka_timestamp").alias("last_edit"),
            bytes_added(),
            bytes_removed(),
        )
    )
    has_server = all_not_null("server_name")
    totals = per_server.groupBy("editor_name").agg(
        *(
            F.try_sum(name).alias(name)
            for name in ("edits", "minor_edit_count", "bytes_added", "bytes_removed")
        ),
        F.sum(F.when(has_server, F.col("titles")).otherwise(0)).alias("pages"),
        F.min("first_edit").alias("first_edit"),
        F.max("last_edit").alias("last_edit"),
        F.min(F.when(has_server, F.struct(-F.col("edits"), "server_name")))[
            "server_name"
        ].alias("main_server"),
    )
    active_days = (
        _editor_active_days(edits)
        .groupBy("editor_name")
        .agg(F.count("*").alias("active_days"))
    )
    return totals.join(active_days, "editor_name").select(
        "editor_name",
        "edits",
        "minor_edit_count",
        "pages",
        "active_days",
        "first_edit",
        "last_edit",
        "bytes_added",
        "bytes_removed",
        "main_server",
    )


def retention(stored_silver: DataFrame) -> DataFrame:
    """Compute daily retention for editor cohorts defined by first-seen date."""
    cohort_activity = (
        _editor_active_days(stored_silver.filter(all_not_null("editor_name")))
        .withColumn("cohort_day", F.min("dt").over(Window.partitionBy("editor_name")))
        .groupBy("cohort_day", F.datediff("dt", "cohort_day").alias("days_later"))
        .agg(F.count("*").alias("active_editors"))
    )
    # Every cohort member is active on day 0, so the maximum active count equals the cohort size.
    cohorts = cohort_activity.withColumn(
        "cohort_size", F.max("active_editors").over(Window.partitionBy("cohort_day"))
    )
    return cohorts.withColumn(
        "retention", F.col("active_editors") / F.col("cohort_size")
    )


def daily_editor_sketches(stored_silver: DataFrame) -> DataFrame:
    """Build a mergeable distinct-count sketch of editors per wiki and day. Replayed rows do not affect it."""
    return (
        stored_silver.filter(all_not_null("server_name", "editor_name"))
        .groupBy("server_name", sent_date())
        .agg(sketches.build_sketch("editor_name").alias("editors"))
    )


def weekly_editors(daily_sketches: DataFrame) -> DataFrame:
    """Estimate active editors per wiki for each day and for the rolling seven-day window ending on that day."""
    week_window = (
        Window.partitionBy("server_name").orderBy(F.unix_date("dt")).rangeBetween(-6, 0)
    )
    return daily_sketches.withColumn(
        "week", sketches.merge_sketches("editors").over(week_window)
    ).select(
        "server_name",
        "dt",
        sketches.estimate_distinct("editors").alias("daily_editors"),
        sketches.estimate_distinct("week").alias("weekly_editors"),
    )


def server_overlap(stored_silver: DataFrame) -> DataFrame:
    """Compute editor counts, shared editors and Jaccard similarity for each pair of wikis with an editor in common."""
    memberships = stored_silver.filter(
        all_not_null("server_name", "editor_name")
    ).select("editor_name", "server_name")
    # Each editor's server set is bounded by the number of wikis, and most editors share their set with many others.
    server_sets = materialize(
        memberships.groupBy("editor_name")
        .agg(F.array_sort(F.collect_set("server_name")).alias("servers"))
        .groupBy("servers")
        .agg(F.count("*").alias("editors")),
        "server-sets",
    )
    editor_counts = (
        server_sets.select(F.explode("servers").alias("server"), "editors")
        .groupBy("server")
        .sum("editors")
    )
    union_size = F.col("editors_a") + F.col("editors_b") - F.col("shared_editors")
    return (
        _count_shared_editors(server_sets.filter(F.size("servers") > 1))
        .join(editor_counts.toDF("server_a", "editors_a"), "server_a")
        .join(editor_counts.toDF("server_b", "editors_b"), "server_b")
        .select("server_a", "server_b", "editors_a", "editors_b", "shared_editors")
        .withColumn("overlap", F.col("shared_editors") / union_size)
    )


def communities(stored_silver: DataFrame) -> DataFrame:
    """Find editor communities as the connected components of the article co-editing graph.

    Instead of being linked pairwise, a page's editors are each linked to one representative editor (``anchor``).
    This yields the same components with one edge per editor and page, regardless of the page's popularity.
    """
    changes = stored_silver.filter(
        is_article_change() & all_not_null("editor_name", *PAGE_KEY)
    )
    editor_pages = materialize(
        changes.select("editor_name", *PAGE_KEY).distinct(), "editor-pages"
    )
    anchors = editor_pages.groupBy(*PAGE_KEY).agg(F.min("editor_name").alias("anchor"))
    edges = materialize(
        lookup(editor_pages, anchors, PAGE_KEY).select("editor_name", "anchor"),
        "anchors",
    )

    components = connected_components(edges.toDF("a", "b")).toDF("editor_name", "label")
    anchor_page_count = F.count_if(F.col("editor_name") == F.col("anchor")).alias(
        "pages"
    )
    editors = (
        edges.groupBy("editor_name")
        .agg(anchor_page_count)
        .join(components, "editor_name", "left")
    )
    editors = materialize(
        editors.withColumn("label", F.coalesce("label", "editor_name")), "communities"
    )

    totals = editors.groupBy("label").agg(
        F.min("editor_name").alias("community"),
        F.count("*").alias("community_editors"),
        F.sum("pages").alias("community_pages"),
    )
    return lookup(editors, totals, ["label"]).drop("label", "pages")


def _editor_active_days(edits: DataFrame) -> DataFrame:
    return edits.select("editor_name", sent_date()).distinct()


def _count_shared_editors(server_sets: DataFrame) -> DataFrame:
    """Expand each sorted server set into server pairs and sum the editor counts per pair.

    Sets are first exploded to one row per server and rebalanced. This spreads pair generation for an account
    active on a thousand wikis across many tasks, each of which partially aggregates before the shuffle.
    """
    exploded = server_sets.select(
        "*", F.posexplode("servers").alias("index", "server_a")
    )
    remaining_servers = F.slice("servers", F.col("index") + 2, F.size("servers")).alias(
        "later"
    )
    return (
        exploded.select("server_a", remaining_servers, "editors")
        .hint("rebalance")
        .select("server_a", F.explode("later").alias("server_b"), "editors")
        .groupBy("server_a", "server_b")
        .agg(F.sum("editors").alias("shared_editors"))
    )
