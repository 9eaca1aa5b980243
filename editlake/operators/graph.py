"""Graph algorithms implemented as iterative joins.

Nodes may be of any sortable type, including structs. Each iteration is materialized to shared storage, so losing
an executor costs at most one iteration, and the driver only collects scalar metrics to control the loop. Both
sides of each join are read from those tables, which lets adaptive execution split partitions skewed by hub nodes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editlake.operators.combine import union_all
from editlake.operators.skew import (
    SALT_COLUMN,
    replicate_per_salt,
    compute_salt_counts,
    add_salt,
    get_shuffle_partitions,
)
from editlake.sources.scratch import cached, materialize, materialize_with_metrics

# Target partition size; fewer links do not justify the overhead of a separate task.
_LINKS_PER_TASK = 20_000


def resolve_roots(edges: DataFrame) -> DataFrame:
    """Resolve each ``(node, target, distance)`` edge to its root, summing the distances along the path.

    Each node must have at most one outgoing edge, and the graph must be acyclic. The result has the same rows and
    columns, with ``target`` replaced by the root. Pointer jumping doubles the path length covered per iteration,
    so a chain of a million nodes takes about twenty iterations. Resolved rows are not rewritten.
    """
    pending = materialize(edges.withColumn("arrived", F.lit(False)), "links")
    resolved_dfs: list[DataFrame] = []
    while True:
        next_hops = union_all([pending, *resolved_dfs]).select(
            F.col("node").alias("target"),
            F.struct("target", "distance", "arrived").alias("onward"),
        )
        updated = pending.join(next_hops, "target", "left").select(
            "node",
            F.coalesce("onward.target", "target").alias("target"),
            (F.col("distance") + F.coalesce("onward.distance", F.lit(0))).alias(
                "distance"
            ),
            F.coalesce("onward.arrived", F.lit(True)).alias("arrived"),
        )
        updated, pending_metrics = materialize_with_metrics(
            updated, "links", rows=F.count_if(~F.col("arrived"))
        )
        resolved_dfs.append(updated.filter("arrived"))
        if not pending_metrics["rows"]:
            return union_all(resolved_dfs).drop("arrived")
        pending = updated.filter(~F.col("arrived"))


def connected_components(
    edges: DataFrame, estimated_edge_count: int | None = None
) -> DataFrame:
    """Compute the connected components of an undirected graph of ``(a, b)`` edges.

    Returns ``(node, label)`` for each node with an edge to another node; the label is a node of its component.
    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is relabelled as its
    lowest-ranked neighbour and the edges are updated to match, which shrinks the graph by a constant factor.
    The seed is reused while it halves the edge count, since a large component then absorbs all its neighbours at
    once. Pass ``estimated_edge_count`` to avoid writing a small graph as many small files.
    """
    edges, edge_metrics = materialize_with_metrics(
        _normalize_edges(edges), "edges", estimated_edge_count, rows=F.count("*")
    )
    labels_by_level: list[DataFrame] = []
    seed = 0
    while edge_metrics["rows"] or not labels_by_level:
        labels = materialize(
            _lowest_neighbours(edges, seed), "labels", edge_metrics["rows"]
        )
        labels_by_level.append(labels)
        labelled_edges = edges.join(labels.toDF("a", "label_a"), "a").join(
            labels.toDF("b", "label_b"), "b"
        )
        contracted = _normalize_edges(
            labelled_edges.select("label_a", "label_b").toDF("a", "b")
        )
        previous_edge_count = edge_metrics["rows"]
        edges, edge_metrics = materialize_with_metrics(
            contracted, "edges", previous_edge_count, rows=F.count("*")
        )
        if edge_metrics["rows"] > previous_edge_count / 2:
            seed += 1

    final_labels = labels_by_level.pop()
    for labels in reversed(labels_by_level):
        joined = labels.join(final_labels.toDF("label", "final_label"), "label", "left")
        final_labels = joined.select(
            "node", F.coalesce("final_label", "label").alias("label")
        )
    return final_labels


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute PageRank over weighted ``(node, target, weight)`` edges between ``nodes``, returning ``(node, score)``.

    A score is the sum of a node's incoming contributions plus a uniform base score. Scores sum to 1, so the base,
    which includes the mass of dangling nodes, is derived from the total contributions. Each iteration is therefore
    one join and one aggregation. Iterations use numeric node ids and never shuffle the edges, which are
    partitioned once. ``edges`` is read twice, so materialize it if it is expensive to compute.
    """
    out_weights = (
        union_all([nodes.withColumn("weight", F.lit(0)), edges.drop("target")])
        .groupBy("node")
        .sum("weight")
    )
    indexed_nodes = out_weights.toDF("node", "outgoing").withColumn(
        "id", F.monotonically_increasing_id()
    )
    indexed_nodes, node_metrics = materialize_with_metrics(
        indexed_nodes, "nodes", rows=F.count("*")
    )
    node_count = max(node_metrics["rows"], 1)

    indexed_edges = edges.join(indexed_nodes, "node").join(
        indexed_nodes.select("node", "id").toDF("target", "target_id"), "target"
    )
    damped_weight = (damping * F.col("weight") / F.col("outgoing")).alias("share")
    transitions, edge_metrics = materialize_with_metrics(
        indexed_edges.select("id", "target_id", damped_weight),
        "shares",
        links=F.count("*"),
    )
    salts = compute_salt_counts(transitions, ["id"])
    num_partitions = min(
        1 + edge_metrics["links"] // _LINKS_PER_TASK,
        get_shuffle_partitions(transitions),
    )
    salted_edges = (
        add_salt(transitions, salts)
        .repartition(num_partitions, "id", SALT_COLUMN)
        .sortWithinPartitions("id", SALT_COLUMN)
    )

    incoming = indexed_nodes.select("id", F.lit(0.0).alias("received")).limit(0)
    score = F.lit(1 / node_count)
    with cached(salted_edges, keep_partitioning=True):
        for _ in range(iterations):
            contributions = salted_edges.join(
                replicate_per_salt(incoming, salts), ["id", SALT_COLUMN], "left"
            )
            totals = (
                contributions.groupBy("target_id")
                .agg(F.sum(score * F.col("share")))
                .toDF("id", "received")
            )
            incoming, score_metrics = materialize_with_metrics(
                totals, "scores", total=F.sum("received")
            )
            score = (
                F.zeroifnull("received")
                + (1 - (score_metrics["total"] or 0)) / node_count
            )
    return indexed_nodes.join(incoming, "id", "left").select(
        "node", score.alias("score")
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.filter(F.col("a") != F.col("b"))
    return without_self_loops.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _lowest_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the lowest-ranked node among itself and its neighbours."""

    def rank_node(endpoint: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("rank"),
            F.col(endpoint).alias("node"),
        )

    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(rank_node("a"), rank_node("b")).alias("offer"),
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("label"))
