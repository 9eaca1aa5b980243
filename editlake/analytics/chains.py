"""Resolve chains of any length: revisions to their oldest stored ancestor, and page moves to their final title."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from editlake.functions.clock import is_plausible_epoch
from editlake.functions.edits import all_not_null
from editlake.functions.json_text import may_contain_word
from editlake.operators import silver
from editlake.operators.bronze import parse_events
from editlake.operators.graph import resolve_roots
from editlake.operators.ordered import RunningAggregate, with_running_aggregates
from editlake.operators.skew import compute_balanced_chunks, detect_hot_keys, lookup
from editlake.schemas import PAGE_KEY, STRING, columns
from editlake.sources.scratch import materialize

# Split hot pages into blocks of 2**18 revision IDs to limit skew.
_REVISION_BLOCK_BITS = 18


def revision_chains(stored_silver: DataFrame) -> DataFrame:
    """Return each revision's root (oldest stored ancestor), its depth and the number of revisions sharing that root.

    Most revisions are children of the previous revision of the same page. A single sort groups these into runs, so
    iterative joins only traverse the few edges between runs, at branches and page moves.
    """
    revisions = materialize(_revision_runs(stored_silver), "revisions")
    run_heads = revisions.filter(F.col("step") == 0)
    parents = revisions.select(
        "server_name",
        F.col("revision").alias("parent"),
        F.struct("head", "step").alias("at"),
    )
    edges = run_heads.join(parents, ["server_name", "parent"]).select(
        _revision("head").alias("node"),
        _revision("at.head").alias("target"),
        (F.col("at.step") + 1).alias("distance"),
    )

    runs = run_heads.join(
        resolve_roots(edges), _revision("head") == F.col("node"), "left"
    ).select(
        "server_name",
        "head",
        "run_size",
        F.coalesce("target.revision", "head").alias("root_revision"),
        F.coalesce("distance", F.lit(0)).alias("head_depth"),
    )
    runs = materialize(runs, "runs")
    chain_key = ["server_name", "root_revision"]
    runs_with_chain_size = lookup(
        runs,
        runs.groupBy(*chain_key).agg(F.sum("run_size").alias("chain_size")),
        chain_key,
    )
    return revisions.join(runs_with_chain_size, ["server_name", "head"]).select(
        "server_name",
        "revision",
        "root_revision",
        (F.col("head_depth") + F.col("step")).alias("depth"),
        "chain_size",
    )


def page_move_chains(bronze: DataFrame) -> DataFrame:
    """Resolve each page move (rename) to the page's final title and the number of hops to reach it.

    A move's successor is the earliest subsequent move from its new title. Each title's incoming and outgoing moves
    are combined into one timeline, so a running aggregate finds the successor without a many-to-many self-join.
    """
    candidates = bronze.filter(may_contain_word(F.col("raw_json"), "move"))
    parsed = parse_events(
        candidates,
        "server_name",
        "title",
        "timestamp",
        log_type=STRING,
        log_params=columns(target=STRING),
    )
    fields = ("server_name", "title", "log_params.target", "timestamp")
    moves = (
        parsed.filter((F.col("log_type") == "move") & all_not_null(*fields))
        .select(*fields)
        .distinct()
    )
    moves = materialize(
        moves.toDF("server_name", "old_title", "new_title", "moved_at"), "moves"
    )

    # Struct field order matters: min() picks the earliest outgoing move, breaking ties by title.
    moves = moves.withColumn(
        "node", F.struct("moved_at", "new_title", "old_title", "server_name")
    )
    timeline = moves.select(
        "*",
        F.posexplode(F.array("old_title", "new_title")).alias("is_arrival", "title"),
    )
    key_cols = ["server_name", "title"]
    order_cols = ["moved_at", "is_arrival"]
    with_next_move = with_running_aggregates(
        timeline,
        keys=key_cols,
        order=order_cols,
        chunk=compute_balanced_chunks(timeline, key_cols, [*order_cols, "node"]),
        descending=True,
        target=RunningAggregate(F.min, F.when(F.col("is_arrival") == 0, F.col("node"))),
    )
    chained_moves = with_next_move.filter(
        (F.col("is_arrival") == 1) & all_not_null("target")
    )
    final_moves = resolve_roots(
        chained_moves.select("node", "target", F.lit(1).cast("long").alias("distance"))
    )
    return moves.join(final_moves, "node", "left").select(
        "server_name",
        "old_title",
        "new_title",
        "moved_at",
        F.coalesce("target.new_title", "new_title").alias("final_title"),
        (F.coalesce("distance", F.lit(0)) + 1).alias("hops"),
    )


def edits_by_final_title(bronze: DataFrame) -> DataFrame:
    """Count edits per final page title, including how many were made under other titles.

    Each edit is matched to the first move from its title in the same second or later, if any. A new page that
    reuses the old title therefore keeps its own edits. Edits without a plausible timestamp keep their original title.
    """
    edits = silver.edits(bronze, [*PAGE_KEY, "event_timestamp"]).filter(
        all_not_null(*PAGE_KEY)
    )
    event_time = F.when(is_plausible_epoch("event_timestamp"), F.col("event_timestamp"))
    edits_per_second = edits.groupBy(*PAGE_KEY, event_time.alias("time")).count()
    moves = page_move_chains(bronze).select(
        "server_name",
        F.col("old_title").alias("article_title"),
        F.col("moved_at").alias("time"),
        F.struct("moved_at", "new_title", "final_title").alias("move"),
    )
    timeline = edits_per_second.unionByName(moves, allowMissingColumns=True).withColumn(
        "is_move", all_not_null("move")
    )
    timeline = materialize(timeline, "title-timelines")
    order_cols = ["time", "is_move"]
    with_next_move = with_running_aggregates(
        timeline,
        keys=PAGE_KEY,
        order=order_cols,
        chunk=compute_balanced_chunks(timeline, PAGE_KEY, order_cols),
        descending=True,
        next_move=RunningAggregate(F.min, F.col("move")),
    )
    final_title = F.coalesce(
        F.when(all_not_null("time"), F.col("next_move.final_title")), "article_title"
    )
    carried_edits = F.when(
        F.col("final_title") != F.col("article_title"), F.col("count")
    ).otherwise(0)
    return (
        with_next_move.filter(~F.col("is_move"))
        .withColumn("final_title", final_title)
        .groupBy("server_name", "final_title")
        .agg(
            F.sum("count").alias("total_edits"),
            F.sum(carried_edits).alias("carried_edits"),
        )
    )


def _revision_runs(stored_silver: DataFrame) -> DataFrame:
    """Return each revision with its parent, its run's ``head`` and size, and its offset within the run (``step``).

    Titles are only used to partition the window. A parent-child link missed by the sort just starts a new run.
    """
    edits = stored_silver.filter(
        all_not_null("server_name", "revision_after")
    ).withColumn("lane", F.xxhash64("article_title"))
    valid_parent = F.when(
        F.col("revision_before") < F.col("revision_after"), F.col("revision_before")
    )
    revisions = edits.groupBy(
        "server_name", F.col("revision_after").alias("revision")
    ).agg(F.max(valid_parent).alias("parent"), F.min("lane").alias("lane"))
    block_id = F.when(
        detect_hot_keys(edits, ["server_name", "lane"]),
        F.shiftright("revision", _REVISION_BLOCK_BITS),
    )
    partition_cols = ("server_name", "lane", "block")
    block_window = Window.partitionBy(*partition_cols).orderBy("revision")
    run_window = Window.partitionBy(*partition_cols, "head").orderBy("revision")
    full_run_window = run_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    continues_run = F.coalesce(
        F.col("parent") == F.lag("revision").over(block_window), F.lit(False)
    )
    return (
        revisions.withColumn("block", block_id)
        .withColumn("starts", F.when(~continues_run, F.col("revision")))
        .withColumn("head", F.max("starts").over(block_window))
        .select(
            "server_name",
            "revision",
            "parent",
            "head",
            (F.count("*").over(run_window) - 1).alias("step"),
            F.count("*").over(full_run_window).alias("run_size"),
        )
    )


def _revision(revision_col: str) -> Column:
    return F.struct("server_name", F.col(revision_col).alias("revision"))
