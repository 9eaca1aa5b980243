"""Cluster similar texts from candidate buckets without enumerating every pair in a bucket.

1. Compare each member of a bucket with one representative, the pivot. This resolves a near-duplicate group of any size.
2. A bucket is unresolved ("open") if its members still span several clusters. Prune a text if its unique shingles,
   among all texts in unresolved buckets, carry so much weight that no member can reach the similarity threshold.
3. Split the remaining texts into blocks. Compare each pair of blocks (a tile) in one task, which emits only the edges
   that merge two clusters.

Bucket sizes are not capped, so the clusters match those from an all-pairs comparison within each bucket.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editlake.llm.batches import map_chunks, apply_text_udf, chunk_slices
from editlake.llm.hashing import concat_ranges
from editlake.llm.weighted_shingles import TfIdf, WeightedSet
from editlake.operators.graph import connected_components
from editlake.sources.scratch import materialize

# Approximate limits per block: bytes of text and number of texts.
BLOCK_BYTES, BLOCK_TEXTS = 2**21, 512


@dataclass(frozen=True)
class SimilarityLinker:
    """Links texts that share a bucket and have a weighted Jaccard similarity of ``least`` or more."""

    # Candidate texts: the ``node``, ``text`` and ``frequencies`` of every text that is in a bucket.
    suspects: DataFrame
    # One row per bucket member: ``bucket``, its ``size`` and ``pivot``, and the text's ``node``, ``bytes``, ``weight``.
    members: DataFrame
    member_count: int
    weighting: TfIdf
    least: float

    def label(self, nodes: DataFrame) -> DataFrame:
        """Add a cluster ``label`` to ``nodes``. The result's lineage does not depend on ``suspects``."""
        labels = self._components(self._links_to_pivots())
        # Pivots have already been compared with every member, so buckets of two have no pairs left to check.
        remaining = self.members.filter(
            (F.col("size") > 2) & (F.col("node") != F.col("pivot"))
        )
        candidates = self._hopeful(
            self._in_open_buckets(_with_labels(remaining, labels))
        )
        merged_labels = self._components(
            self._links_within_tiles(self._in_open_buckets(candidates))
        )
        labelled = _with_labels(nodes, labels).join(
            merged_labels.toDF("label", "joined"), "label", "left"
        )
        return labelled.withColumn("label", F.coalesce("joined", "label")).drop(
            "joined"
        )

    def _components(self, links: DataFrame) -> DataFrame:
        return self._store(connected_components(links, self.member_count), "labels")

    def _links_to_pivots(self) -> DataFrame:
        pairs = (
            self.members.filter(F.col("node") != F.col("pivot"))
            .select("node", "pivot")
            .distinct()
        )
        pivots = self.suspects.toDF("pivot", "pivot_text", "pivot_frequencies")
        with_texts = pairs.join(self.suspects, "node").join(pivots, "pivot")
        compare = partial(_pivot_similarities, weighting=self.weighting)
        similarity = apply_text_udf(
            compare, "double", "text", "frequencies", *pivots.columns
        )
        return (
            with_texts.filter(similarity >= self.least)
            .select("node", "pivot")
            .toDF("a", "b")
        )

    def _in_open_buckets(self, members: DataFrame) -> DataFrame:
        """Return the labelled ``members`` of buckets that span several clusters, joined with per-bucket statistics."""
        members = self._store(
            members.select("bucket", "node", "label", "bytes", "weight"), "members"
        )
        cluster_stats = members.groupBy("bucket", "label").agg(
            F.sum(
                F.greatest(F.col("bytes") / BLOCK_BYTES, F.lit(1 / BLOCK_TEXTS))
            ).alias("blocks"),
            F.min("weight").alias("lightest"),
            F.bit_xor(F.xxhash64("node")).alias("roster"),
        )
        bucket_stats = cluster_stats.groupBy("bucket").agg(
            F.count("*").alias("classes"),
            F.min("lightest").alias("lightest"),
            F.bit_xor("roster").alias("roster"),
            F.max_by("label", "blocks").alias("largest"),
            F.ceil(F.max("blocks")).alias("largest_blocks"),
            F.ceil(F.sum("blocks") - F.max("blocks")).alias("stray_blocks"),
        )
        # The same texts often collide in many bands, so deduplicate buckets by their membership hash.
        unresolved_buckets = bucket_stats.filter(F.col("classes") > 1).dropDuplicates(
            ["roster"]
        )
        return members.join(self._store(unresolved_buckets, "buckets"), "bucket")

    def _hopeful(self, members: DataFrame) -> DataFrame:
        """Keep the ``members`` whose similarity upper bound reaches the threshold.

        The bound assumes that the lowest-weight text in the bucket contains all of the member's non-unique shingles.
        """
        texts = self.suspects.join(members.select("node").distinct(), "node")
        explode_shingles = partial(_explode_shingles, weighting=self.weighting)
        by_shingle = map_chunks(
            texts, explode_shingles, "node long, shingle long, own double"
        ).groupBy("shingle")
        shingle_stats = by_shingle.agg(
            F.count("*").alias("texts"),
            F.max("node").alias("node"),
            F.max("own").alias("own"),
        )
        unique_weights = (
            shingle_stats.filter(F.col("texts") == 1)
            .groupBy("node")
            .agg(F.sum("own").alias("own"))
        )

        max_overlap = F.col("weight") - F.zeroifnull("own")
        min_union = F.col("weight") + F.greatest(
            F.col("lightest") - max_overlap, F.lit(0)
        )
        return members.join(
            self._store(unique_weights, "own-weights"), "node", "left"
        ).filter(max_overlap >= self.least * min_union)

    def _links_within_tiles(self, members: DataFrame) -> DataFrame:
        """Return edges between the cluster labels of similar ``members`` within each bucket.

        Members of a bucket's largest cluster need not be compared with each other. They go into separate blocks, which
        are paired only with the blocks of the smaller clusters (counted by ``stray_blocks``).
        """
        num_other_blocks = F.col("stray_blocks")
        in_other_cluster = F.col("label") != F.col("largest")
        node_hash = F.xxhash64("node")
        block = F.when(in_other_cluster, F.pmod(node_hash, num_other_blocks)).otherwise(
            num_other_blocks + F.pmod(node_hash, "largest_blocks")
        )
        partner_blocks = F.sequence(
            F.lit(0),
            F.when(
                in_other_cluster, num_other_blocks + F.col("largest_blocks")
            ).otherwise(num_other_blocks)
            - 1,
        )
        paired = members.withColumn("block", block).withColumn(
            "partner", F.explode(partner_blocks)
        )
        tile_keys = {
            "low": F.least("block", "partner"),
            "high": F.greatest("block", "partner"),
        }
        tiles = (
            paired.withColumns(tile_keys)
            .select("bucket", *tile_keys, "block", "node", "label")
            .join(self.suspects, "node")
        )
        link_tile = partial(_link_tile, weighting=self.weighting, least=self.least)
        return tiles.groupBy("bucket", *tile_keys).applyInArrow(
            lambda rows: link_tile(rows), "a long, b long"
        )

    def _store(self, rows: DataFrame, label: str) -> DataFrame:
        return materialize(rows, label, self.member_count)


def _with_labels(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    return nodes.join(labels, "node", "left").withColumn(
        "label", F.coalesce("label", "node")
    )


def _pivot_similarities(
    texts: pa.Array,
    frequencies: pa.Array,
    pivots: pa.Array,
    pivot_texts: pa.Array,
    pivot_frequencies: pa.Array,
    weighting: TfIdf,
) -> pa.Array:
    _, first_indices, pivot_indices = np.unique(
        pivots.to_numpy(), return_index=True, return_inverse=True
    )
    pivot_sets = _build_weighted_sets(
        pivot_texts.take(first_indices),
        pivot_frequencies.take(first_indices),
        weighting,
    )
    pairs = zip(weighting.weigh(texts, frequencies), pivot_indices)
    return pa.array(
        [weighted_set.similarity(pivot_sets[index]) for weighted_set, index in pairs],
        pa.float64(),
    )


def _explode_shingles(
    batches: Iterator[pa.RecordBatch], weighting: TfIdf
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_indices, shingles, weights = _flatten_sets(
            weighting.weigh(batch["text"], batch["frequencies"])
        )
        yield pa.record_batch(
            {
                "node": batch["node"].take(row_indices),
                "shingle": shingles.view(np.int64),
                "own": weights,
            }
        )


def _link_tile(tile: pa.Table, weighting: TfIdf, least: float) -> pa.Table:
    """Compare the tile's lower block with all its texts using an inverted index, and return edges that merge clusters."""
    # The emitted edges depend on row order, so sort to keep task retries deterministic.
    tile = tile.sort_by("node")
    sets = _build_weighted_sets(
        tile["text"].combine_chunks(), tile["frequencies"].combine_chunks(), weighting
    )
    labels = tile["label"].to_numpy().copy()
    row_indices, shingles, weights = _flatten_sets(sets)
    order = np.argsort(shingles)
    row_indices = row_indices[order]
    shingles = shingles[order]
    weights = weights[order]
    total_weights = np.bincount(row_indices, weights)
    links = []
    for query_index in np.flatnonzero(
        tile["block"].to_numpy() == tile["low"].to_numpy()
    ):
        if (labels == labels[query_index]).all():
            break
        starts = np.searchsorted(shingles, sets[query_index].shingles)
        lengths = (
            np.searchsorted(shingles, sets[query_index].shingles, side="right") - starts
        )
        postings = concat_ranges(starts, lengths)
        min_weights = np.minimum(
            weights[postings], np.repeat(sets[query_index].weights, lengths)
        )
        overlap = np.bincount(row_indices[postings], min_weights, len(sets))
        is_similar = overlap >= least * (
            total_weights + total_weights[query_index] - overlap
        )
        for label in set(labels[is_similar]) - {labels[query_index]}:
            links.append({"a": labels[query_index], "b": label})
            labels[labels == label] = labels[query_index]
    return pa.Table.from_pylist(links, pa.schema({"a": pa.int64(), "b": pa.int64()}))


def _flatten_sets(sets: list[WeightedSet]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten ``sets`` into parallel arrays of set indices, shingles and weights."""
    set_indices = np.repeat(
        np.arange(len(sets)), [len(weighted_set.shingles) for weighted_set in sets]
    )
    return set_indices, *(np.concatenate(arrays) for arrays in zip(*sets))


def _build_weighted_sets(
    texts: pa.Array, frequencies: pa.Array, weighting: TfIdf
) -> list[WeightedSet]:
    return [
        weighted_set
        for chunk in chunk_slices(texts)
        for weighted_set in weighting.weigh(texts[chunk], frequencies[chunk])
    ]
