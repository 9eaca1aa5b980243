import random
from collections import Counter, defaultdict
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from editlake import schemas
from editlake.analytics.chains import revision_chains
from editlake.analytics.rankings import page_centrality
from editlake.operators.graph import connected_components, resolve_roots
from editlake.schemas import LONG, columns
from tests.builders import silver_rows, table
from tests.compare import assert_same_rows, rows_of

_rng = random.Random(6)
GRAPHS = {
    "long path": list(pairwise(range(1500))),
    "star": [(777, leaf) for leaf in range(1500)],
    "sparse": [(_rng.randrange(900), _rng.randrange(900)) for _ in range(500)],
    "only loops": [(1, 1)],
}


def test_resolves_root_of_long_chain(spark):
    edges = spark.range(1, 3000).select(
        F.col("id").alias("node"), (F.col("id") - 1).alias("target")
    )
    resolved = resolve_roots(edges.withColumn("distance", F.lit(2).cast("long")))
    assert rows_of(resolved) == [(node, 0, 2 * node) for node in range(1, 3000)]


@pytest.mark.parametrize("name", GRAPHS)
def test_connected_components(spark, name):
    component_by_node = defaultdict(set)
    for a, b in GRAPHS[name]:
        if a != b:
            merged = frozenset({a, b} | component_by_node[a] | component_by_node[b])
            component_by_node.update(dict.fromkeys(merged, merged))

    edges = table(
        spark, [{"a": a, "b": b} for a, b in GRAPHS[name]], columns(a=LONG, b=LONG)
    )
    nodes_by_label = defaultdict(list)
    for node, label in rows_of(connected_components(edges)):
        nodes_by_label[label].append(node)
    assert sorted(nodes_by_label.values()) == sorted(
        map(sorted, set(component_by_node.values()))
    )
    assert all(label in nodes for label, nodes in nodes_by_label.items())


def test_revision_chains_ignore_titles(spark):
    edits = [
        {
            "server_name": "s",
            "article_title": f"T{n // 3 % 5}",
            "revision_before": n - 1,
            "revision_after": n,
        }
        for n in range(400)
    ]
    assert rows_of(revision_chains(silver_rows(spark, edits))) == [
        ("s", n, 0, n, 400) for n in range(400)
    ]


def test_page_centrality_matches_reference_pagerank(spark, crowded, small_hot_keys):
    edits_by_editor = defaultdict(set)
    for row in crowded.silver_history:
        editor, *page = (row.get(name) for name in ("editor_name", *schemas.PAGE_KEY))
        if None not in (editor, *page):
            edits_by_editor[editor].add(
                (*(row[name] for name in schemas.KAFKA_ORDER_COLUMNS), tuple(page))
            )
    page_sequences = [
        [edit[-1] for edit in sorted(edits)] for edits in edits_by_editor.values()
    ]
    edge_weights = Counter(
        edge
        for sequence in page_sequences
        for edge in pairwise(sequence)
        if edge[0] != edge[1]
    )
    out_degree = Counter(source for source, _ in edge_weights.elements())

    pages = {page for sequence in page_sequences for page in sequence}
    scores = dict.fromkeys(pages, 1 / len(pages))
    for _ in range(10):
        contributions = dict.fromkeys(
            pages,
            sum(scores[page] for page in pages if not out_degree[page]) / len(pages),
        )
        for (source, target), weight in edge_weights.items():
            contributions[target] += scores[source] * weight / out_degree[source]
        scores = {
            page: 0.15 / len(pages) + 0.85 * contributions[page] for page in pages
        }

    result = page_centrality(table(spark, crowded.silver_history, schemas.SILVER))
    assert_same_rows(result, [(*page, score) for page, score in scores.items()])


def test_page_centrality_is_uniform_without_edges(spark):
    edits = [
        {"editor_name": name, "server_name": "s", "article_title": name}
        for name in "ABCD"
    ]
    assert_same_rows(
        page_centrality(silver_rows(spark, edits)),
        [("s", name, 0.25) for name in "ABCD"],
    )
