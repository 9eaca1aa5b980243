"""Near-duplicate detection with weighted MinHash: consistent sampling of TF-IDF shingles, LSH banding and verification.

Two texts are linked if they share an LSH bucket (one band of their signatures matches) and their weighted Jaccard
similarity reaches the threshold. Each connected component is a cluster, or duplicate class. Exact duplicates are
collapsed first, and :mod:`editlake.llm.linking` finds the clusters without enumerating every pair in a bucket.
"""

from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editlake.llm.batches import to_list_array
from editlake.llm.columns import (
    join_lookup,
    doc_id_sort_key,
    text_or_empty,
    unique_column_name,
)
from editlake.llm.hashing import RollingHash
from editlake.llm.linking import SimilarityLinker
from editlake.llm.weighted_shingles import (
    ConsistentSampler,
    TfIdf,
    WeightedSet,
    assign_packs,
    count_shared_shingles,
)
from editlake.operators.narrowing import prefilter_by_keys
from editlake.sources.scratch import materialize, materialized

# Prevents rounding error from rejecting a similarity that equals the threshold.
_FLOAT_TOLERANCE = 1e-9
_SIGNATURE_SCHEMA = "node long, copies long, bytes int, frequencies binary, weight double, buckets array<long>"


@dataclass(frozen=True)
class NearDuplicates:
    """The classes of near duplicates among ``docs``, made by :func:`find_near_duplicates`."""

    docs: DataFrame
    # One row per distinct text: ``digest``, ``first_id``, ``class_id``, ``class_size`` and ``leads``, which marks the
    # cluster representative.
    classes: DataFrame

    def labelled(self) -> DataFrame:
        """Return all rows of ``docs`` with their ``class_id`` (the cluster's smallest ``doc_id``) and ``class_size``."""
        label_col = unique_column_name(self.docs, "label")
        labels = self.classes.select("digest", F.struct("class_id", "class_size"))
        # Both sides are plain scans, so AQE can split the skewed partition of a heavily duplicated text.
        labelled = join_lookup(self.docs, _text_digest(), labels, label_col)
        return labelled.withColumns(
            {field: F.col(label_col)[field] for field in ("class_id", "class_size")}
        ).drop(label_col)

    def deduplicated(self) -> DataFrame:
        """Return the row of ``docs`` with the smallest ``doc_id`` in each cluster, unchanged."""
        key_col = unique_column_name(self.docs, "key")
        representatives = self.classes.filter("leads").select(
            _row_id(F.col("digest"), F.col("first_id")).alias(key_col)
        )
        keyed_docs = self.docs.withColumn(
            key_col, _row_id(_text_digest(), doc_id_sort_key())
        )
        return (
            keyed_docs.dropDuplicates([key_col])
            .join(representatives, key_col)
            .drop(key_col)
        )


def find_near_duplicates(
    docs: DataFrame,
    *,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 24,
    band_samples: int = 5,
    seed: int = 0,
) -> NearDuplicates:
    """Find clusters of texts linked by a weighted Jaccard similarity of at least ``threshold``.

    Shingles are ``shingle_words`` words long, ignore case and punctuation, and are weighted by :class:`TfIdf`. A pair
    with similarity ``s`` shares no bucket with probability ``(1 - s**band_samples)**bands``. With the defaults, this
    false negative rate is one in 14,000 at the threshold and one in two billion at 0.9.

    Identical texts always share a cluster, and null is treated as empty. A text without words matches only its exact
    duplicates. If a cluster's smallest ID is not unique, the text digest breaks the tie to select the representative.
    """
    with materialized(_distinct_texts(docs), "texts") as texts:
        num_texts, total_bytes = texts.agg(
            F.count("*"), F.zeroifnull(F.sum("bytes"))
        ).first()
        weighting = TfIdf(shingle_words, num_texts)
        packed = assign_packs(texts, num_texts, total_bytes)
        with ExitStack() as stack:
            with materialized(
                count_shared_shingles(packed, total_bytes, shingle_words), "shingles"
            ) as shared_shingles:
                lazy_signatures = _compute_signatures(
                    packed,
                    shared_shingles,
                    weighting,
                    ConsistentSampler(bands * band_samples, seed),
                    bands,
                )
                signatures = stack.enter_context(
                    materialized(lazy_signatures, "signatures")
                )
            members = _bucket_members(signatures, num_texts)
            candidates = stack.enter_context(
                materialized(_candidate_texts(texts, signatures, members), "suspects")
            )
            linker = SimilarityLinker(
                candidates,
                members,
                members.count(),
                weighting,
                threshold - _FLOAT_TOLERANCE,
            )
            labelled = linker.label(texts.drop("text", "bytes"))
        return NearDuplicates(docs, _build_duplicate_classes(labelled, num_texts))


def _text_digest() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256))


def _row_id(digest: Column, doc_id: Column) -> Column:
    return F.concat(digest, doc_id.cast("string").cast("binary"))


def _distinct_texts(docs: DataFrame) -> DataFrame:
    texts = docs.groupBy(_text_digest().alias("digest")).agg(
        F.count("*").alias("copies"),
        F.min(doc_id_sort_key()).alias("first_id"),
        F.min("doc_id").alias("doc_id"),
        F.first(text_or_empty()).alias("text"),
    )
    return texts.withColumns(
        {"node": F.monotonically_increasing_id(), "bytes": F.octet_length("text")}
    )


def _compute_signatures(
    texts: DataFrame,
    shared_shingles: DataFrame,
    weighting: TfIdf,
    sampler: ConsistentSampler,
    bands: int,
) -> DataFrame:
    """Compute each text's ``frequencies``, total ``weight`` and LSH ``buckets`` from its pack's ``shared_shingles``."""

    def compute_pack_signatures(pack: pa.Table, shingle_counts: pa.Table) -> pa.Table:
        chunks = []
        for sets, frequencies in weighting.weigh_pack(
            pack["text"].combine_chunks(), shingle_counts
        ):
            weights = [weighted_set.weights.sum() for weighted_set in sets]
            buckets = _lsh_buckets(sets, sampler, bands)
            chunks.append(
                pa.table(
                    {"frequencies": frequencies, "weight": weights, "buckets": buckets}
                )
            )
        metadata = pack.select(["node", "copies", "bytes"])
        signatures = pa.concat_tables(chunks)
        return pa.table(
            metadata.columns + signatures.columns,
            metadata.column_names + signatures.column_names,
        ).combine_chunks()

    packs = texts.select("pack", "node", "copies", "bytes", "text").groupBy("pack")
    return packs.cogroup(shared_shingles.groupBy("pack")).applyInArrow(
        compute_pack_signatures, _SIGNATURE_SCHEMA
    )


def _lsh_buckets(
    sets: list[WeightedSet], sampler: ConsistentSampler, bands: int
) -> pa.Array:
    """Return one LSH bucket per band for each text. Texts without words get no buckets."""
    nonempty_indices = np.flatnonzero(
        [len(weighted_set.shingles) for weighted_set in sets]
    )
    samples = np.concatenate(
        [
            np.empty(0, np.uint64),
            *(sampler.sample(sets[index]) for index in nonempty_indices),
        ]
    )
    bounds = np.linspace(
        0, len(samples), len(nonempty_indices) * bands + 1, dtype=np.int64
    )
    buckets = RollingHash(samples).between(bounds[:-1], bounds[1:]).view(np.int64)
    return to_list_array(
        buckets ^ np.tile(np.arange(bands), len(nonempty_indices)),
        np.repeat(nonempty_indices, bands),
        len(sets),
    )


def _bucket_members(signatures: DataFrame, num_texts: int) -> DataFrame:
    """Return the members of buckets with multiple texts. The ``pivot`` has the most copies, so is likely the original."""
    entries = signatures.select(
        "node", "copies", "bytes", "weight", F.explode("buckets").alias("bucket")
    )
    buckets = entries.groupBy("bucket").agg(
        F.count("*").alias("size"), F.max_by("node", "copies").alias("pivot")
    )
    shared_buckets = materialize(
        buckets.filter(F.col("size") > 1), "buckets", num_texts
    )
    return materialize(
        prefilter_by_keys(entries.drop("copies"), shared_buckets, ["bucket"]).join(
            shared_buckets, "bucket"
        ),
        "members",
        num_texts,
    )


def _candidate_texts(
    texts: DataFrame, signatures: DataFrame, members: DataFrame
) -> DataFrame:
    candidate_nodes = members.select("node").distinct()
    frequencies = prefilter_by_keys(
        signatures.select("node", "frequencies"), candidate_nodes, ["node"]
    ).join(candidate_nodes, "node")
    return prefilter_by_keys(
        texts.select("node", "text"), candidate_nodes, ["node"]
    ).join(frequencies, "node")


def _build_duplicate_classes(labelled: DataFrame, num_texts: int) -> DataFrame:
    labelled = materialize(labelled, "labelled", num_texts)
    representative = F.min(F.struct("first_id", "digest", "node", "doc_id")).alias(
        "leader"
    )
    class_size = F.sum("copies").alias("class_size")
    cluster_stats = materialize(
        labelled.groupBy("label").agg(representative, class_size), "leaders", num_texts
    )
    is_representative = (F.col("node") == F.col("leader.node")).alias("leads")
    classes = labelled.join(cluster_stats, "label").withColumn(
        "class_id", F.col("leader.doc_id")
    )
    return materialize(
        classes.select(
            "digest", "first_id", "class_id", "class_size", is_representative
        ),
        "classes",
        num_texts,
    )
