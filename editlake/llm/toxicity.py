"""Toxicity scoring with a factorization machine over hashed terms.

Each term has a linear weight and a latent factor vector, and each pair of terms in a text contributes the dot product
of their vectors. This captures interactions that a linear model cannot, such as an insult being toxic alongside the
name of a group but harmless alongside the name of an object.

Terms are words and their stems, with case and punctuation removed, hashed into ``2**26`` buckets.
Scoring takes a single scan and no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editlake.llm.batches import to_list_array, apply_text_udf
from editlake.llm.columns import text_or_empty
from editlake.llm.factorization import FactorizationMachine
from editlake.llm.hashing import HashIndex, distinct_pairs
from editlake.llm.learning import SparseRows, sample_by_hash
from editlake.llm.words import tokenize_normalized
from editlake.sources.scratch import materialize_with_metrics

THRESHOLD = 0.3

_BUCKET_BITS = 26
_STEM_BYTES = (4, 5, 6, 8)
# Terms in at least this many texts may matter in pairwise interactions, even if not significant on their own.
_MIN_DOC_FREQUENCY = 3
# Critical value of the G-test at p = 0.001.
_CHI_SQUARED_THRESHOLD = 10.83


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier returned by :func:`train_toxicity`. Its size is bounded by the number of hash buckets."""

    terms: HashIndex
    machine: FactorizationMachine

    def score(self, text: Column | str = "text") -> Column:
        """Return the toxicity probability (0 to 1). Null, empty and fully out-of-vocabulary texts get the base score."""
        return apply_text_udf(
            lambda texts: pa.array(
                self.machine.probabilities(_extract_features(texts, self.terms))
            ),
            "double",
            text,
        )

    def keep_clean(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Filter ``docs`` to the rows that score below ``threshold``, leaving their columns unchanged."""
        return docs.filter(self.score() < threshold)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 20_000,
    rank: int = 8,
    seed: int = 0,
) -> ToxicityModel:
    """Train a toxicity model on the ``docs`` that have a row in ``labels`` (``doc_id`` and ``toxic``, 0 or 1).

    Uses a random sample of at most ``max_rows`` labelled documents. Null labels and ids are ignored. Duplicate texts
    count once and are treated as toxic if any copy is labelled toxic. With no labels, all texts get the same low score.
    """
    doc_labels = (
        labels.select("doc_id", F.col("toxic").cast("int"))
        .dropna()
        .groupBy("doc_id")
        .max("toxic")
    )
    sampled_labels = sample_by_hash(
        doc_labels.toDF("doc_id", "toxic").withColumn(
            "lot", F.xxhash64(F.lit(seed), "doc_id")
        ),
        max_rows,
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    sample, metrics = materialize_with_metrics(
        texts.groupBy("text").agg(F.max("toxic").alias("toxic")),
        "toxicity",
        rows=F.count("*"),
        toxic=F.sum("toxic"),
    )
    vocabulary, relevance = _select_features(
        sample, metrics["rows"], metrics["toxic"] or 0
    )

    def encode(texts: pa.Array) -> pa.Array:
        feature_matrix = _extract_features(texts, vocabulary)
        return to_list_array(
            feature_matrix.features.astype(np.int32),
            feature_matrix.owners,
            feature_matrix.count,
        )

    encoded = sample.select(
        F.xxhash64("text").alias("order"),
        "toxic",
        apply_text_udf(encode, "array<int>", "text"),
    )
    train_table = (
        encoded.toDF("order", "toxic", "terms")
        .orderBy("order")
        .limit(max_rows)
        .toArrow()
    )
    row_indices = np.repeat(
        np.arange(len(train_table), dtype=np.int32),
        pc.list_value_length(train_table["terms"]).to_numpy(),
    )
    feature_matrix = SparseRows(
        row_indices, pc.list_flatten(train_table["terms"]).to_numpy(), len(train_table)
    )
    return ToxicityModel(
        vocabulary,
        FactorizationMachine.fit(
            feature_matrix, train_table["toxic"].to_numpy(), relevance, rank, seed
        ),
    )


def _select_features(
    sample: DataFrame, n_rows: int, n_toxic: int
) -> tuple[HashIndex, np.ndarray]:
    """Return the informative hash buckets in ``sample`` and their univariate relevance scores, from 0 to 1.

    All selected buckets get latent factors, but only individually significant ones get a linear weight. Buckets that
    are neither significant nor in at least ``_MIN_DOC_FREQUENCY`` texts have zero weight and factors and are not stored.
    """
    occurrences = sample.select(
        "toxic",
        F.explode(apply_text_udf(_distinct_terms, "array<long>", "text")).alias("term"),
    )
    term_counts = occurrences.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.count("*").alias("texts")
    )
    toxic_freq = F.col("toxic")
    doc_freq = F.col("texts")

    def log_likelihood(*counts: Column) -> Column:
        return sum(
            F.zeroifnull(count * F.log(F.try_divide(count, sum(counts))))
            for count in counts
        )

    toxic_without_term = n_toxic - toxic_freq
    clean_without_term = n_rows - n_toxic - (doc_freq - toxic_freq)
    null_log_likelihood = log_likelihood(F.lit(n_toxic), F.lit(n_rows - n_toxic))
    g_statistic = 2 * (
        log_likelihood(toxic_freq, doc_freq - toxic_freq)
        + log_likelihood(toxic_without_term, clean_without_term)
        - null_log_likelihood
    )
    term_stats = term_counts.withColumn(
        "significant", g_statistic >= _CHI_SQUARED_THRESHOLD
    )
    selected = (
        term_stats.filter(F.col("significant") | (doc_freq >= _MIN_DOC_FREQUENCY))
        .toArrow()
        .sort_by("term")
    )

    base_rate = (n_toxic + 0.5) / (n_rows + 1)
    smoothed_rate = (selected["toxic"].to_numpy() + 2 * base_rate) / (
        selected["texts"].to_numpy() + 2
    )
    relevance = (
        selected["significant"].to_numpy()
        * np.abs(smoothed_rate - base_rate)
        / max(base_rate, 1 - base_rate)
    )
    return HashIndex(selected["term"].to_numpy()), relevance.astype(np.float32)


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of every term occurrence."""
    words = tokenize_normalized(texts)
    row_indices = [words.owners]
    hashes = [words.hashes()]
    for stem_length in _STEM_BYTES:
        is_longer = words.ends - words.starts > stem_length
        row_indices.append(words.owners[is_longer])
        hashes.append(words.hashes(stem_length)[is_longer])
    return np.concatenate(row_indices), np.concatenate(hashes) >> (64 - _BUCKET_BITS)


def _distinct_terms(texts: pa.Array) -> pa.Array:
    row_indices, buckets = distinct_pairs(*_hash_terms(texts))
    return to_list_array(buckets, row_indices, len(texts))


def _extract_features(texts: pa.Array, vocabulary: HashIndex) -> SparseRows:
    row_indices, buckets = _hash_terms(texts)
    match_positions, feature_indices = vocabulary.find(buckets)
    return SparseRows(
        *distinct_pairs(row_indices[match_positions], feature_indices), len(texts)
    )
