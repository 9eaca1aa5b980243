"""TF-IDF weighting, consistent weighted sampling and weighted Jaccard similarity for sets of word shingles."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editlake.llm.batches import to_list_array, map_chunks, chunk_slices
from editlake.llm.hashing import HashIndex, RollingHash, concat_ranges, run_starts
from editlake.llm.words import tokenize_normalized

# Target bytes per pack, a group of texts whose shingle counts are pre-aggregated before the shuffle.
PACK_BYTES = 2**22
# Counts are aggregated by hash range (slice). Each slice holds the shingles of at most about this many bytes of text.
_SLICE_BYTES, _MIN_SLICES = 2**23, 256
_DOC_FREQUENCY_SCHEMA = "pack long, shingles array<long>, texts array<long>"
# Width of each of the three bit fields of a shingle hash that index the random number tables.
_TABLE_BITS = 11
_SHINGLE_BATCH_SIZE = 512
# Editing one word creates a run of rare shingles. A run this many times as long counts as a passage, not an edit.
_PASSAGE_RUNS = 3
# A passage's IDF is capped at this multiple of its text's median IDF.
_PASSAGE_WEIGHT = 1.5


class WeightedSet(NamedTuple):
    """A text's distinct shingle hashes in ascending order, with their weights."""

    shingles: np.ndarray
    weights: np.ndarray

    def similarity(self, other: "WeightedSet") -> float:
        """Return the weighted Jaccard similarity (sum of minimum weights / sum of maximum weights), or 0 if empty."""
        _, self_indices, other_indices = np.intersect1d(
            self.shingles, other.shingles, assume_unique=True, return_indices=True
        )
        intersection = np.minimum(
            self.weights[self_indices], other.weights[other_indices]
        ).sum()
        return float(
            intersection
            and intersection / (self.weights.sum() + other.weights.sum() - intersection)
        )


@dataclass(frozen=True)
class TfIdf:
    """TF-IDF shingle weighting: ``(1 + ln tf) * (1 + ln(texts / doc_freq))``.

    Near duplicates inflate the document frequency of their shared shingles while edited shingles stay rare, so plain
    TF-IDF would make them less similar as their number grows. To correct for this, edited shingles inherit the document
    frequency of the surrounding text. A passage unique to a text still outweighs the shared content, which separates
    pages built from the same template, but the ratio is bounded regardless of how many texts share that content.

    No task holds the full document frequency table. Instead, each text stores its own ``frequencies``: the document
    frequencies of its distinct shingles in hash order, serialized with the smallest unsigned integer type that fits.
    """

    shingle_words: int
    texts: int

    def weigh(self, texts: pa.Array, frequencies: pa.Array) -> list[WeightedSet]:
        """Return the weighted shingle set of each text."""
        offsets, shingles, tf = _shingle_term_frequencies(texts, self.shingle_words)
        buffers_with_counts = zip(frequencies.to_pylist(), np.diff(offsets).tolist())
        doc_freq = [
            np.frombuffer(data, f"<u{len(data) // count}")
            for data, count in buffers_with_counts
            if count
        ]
        return self._sets(
            offsets, shingles, tf, np.concatenate([np.empty(0), *doc_freq])
        )

    def weigh_pack(
        self, texts: pa.Array, shared_counts: pa.Table
    ) -> Iterator[tuple[list[WeightedSet], pa.Array]]:
        """Yield the weighted shingle sets and encoded ``frequencies`` of a pack's texts, one chunk at a time.

        ``shared_counts`` holds this pack's rows from :func:`count_shared_shingles`.
        """
        hashes, first_indices = np.unique(
            _flatten_to_numpy(shared_counts["shingles"]).view(np.uint64),
            return_index=True,
        )
        index = HashIndex(hashes)
        shared_doc_freq = _flatten_to_numpy(shared_counts["texts"])[first_indices]
        for chunk in chunk_slices(texts):
            sequence_offsets, sequences = _shingles_in_order(
                texts[chunk], self.shingle_words
            )
            offsets, shingles, tf = _count_distinct_shingles(
                sequence_offsets, sequences
            )
            doc_freq = np.ones(len(shingles), np.int64)
            match_positions, hash_indices = index.find(shingles)
            doc_freq[match_positions] = shared_doc_freq[hash_indices]
            for (start, end), sequence in zip(
                pairwise(offsets), np.split(sequences, sequence_offsets[1:-1])
            ):
                doc_freq[start:end] = self._levelled(
                    doc_freq[start:end], shingles[start:end], sequence
                )
            frequencies = [
                _encode_counts(doc_freq[start:end]) for start, end in pairwise(offsets)
            ]
            yield self._sets(offsets, shingles, tf, doc_freq), pa.array(
                frequencies, pa.binary()
            )

    def _levelled(
        self, doc_freq: np.ndarray, shingles: np.ndarray, sequence: np.ndarray
    ) -> np.ndarray:
        """Smooth dips in document frequency along one text's shingle ``sequence``. Long dips are only partly raised.

        Values are never raised above the text's median, so a mostly unique text keeps its original counts.
        """
        if 2 * np.count_nonzero(doc_freq > 1) <= len(doc_freq):
            return doc_freq
        shingle_indices = np.searchsorted(shingles, sequence)
        window_size = min(_PASSAGE_RUNS * self.shingle_words, len(sequence))
        rolling_max = sliding_window_view(doc_freq[shingle_indices], window_size).max(
            axis=1
        )
        context_freq = sliding_window_view(
            np.pad(rolling_max, window_size - 1, "edge"), window_size
        ).min(axis=1)
        median = int(np.median(doc_freq))
        max_idf = _PASSAGE_WEIGHT * self._idf(median)
        smoothed = doc_freq.clip(min=math.ceil(self.texts * math.exp(1 - max_idf)))
        np.maximum.at(smoothed, shingle_indices, context_freq.clip(max=median))
        return smoothed

    def _idf(self, doc_freq: np.ndarray | int) -> np.ndarray | float:
        return 1 + np.log(self.texts / doc_freq)

    def _sets(
        self,
        offsets: np.ndarray,
        shingles: np.ndarray,
        tf: np.ndarray,
        doc_freq: np.ndarray,
    ) -> list[WeightedSet]:
        weights = (1 + np.log(tf)) * self._idf(doc_freq)
        return [
            WeightedSet(shingles[start:end], weights[start:end])
            for start, end in pairwise(offsets)
        ]


def assign_packs(texts: DataFrame, n_texts: int, size: int) -> DataFrame:
    """Add a ``pack`` column that groups consecutive node ids, given ``n_texts`` texts totalling ``size`` bytes."""
    return texts.withColumn(
        "pack", F.expr(f"node div {max(1, PACK_BYTES * n_texts // max(size, 1))}")
    )


def count_shared_shingles(texts: DataFrame, size: int, shingle_words: int) -> DataFrame:
    """Return the ``shingles`` found in two or more ``texts`` and their document frequencies, in several rows per ``pack``.

    Counts are exact per 64-bit hash. Each pack emits a shingle once, so even a shingle found in every text adds only
    one entry per pack to its slice. ``size`` is the total text size in bytes and only affects the number of slices.
    """
    n_slices = max(_MIN_SLICES, size // _SLICE_BYTES)

    def iter_pack_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            packs = batch["pack"].to_numpy()
            offsets, shingles, _ = _shingle_term_frequencies(
                batch["text"], shingle_words
            )
            for start, end in pairwise([*run_starts(packs), len(packs)]):
                yield packs[start], shingles[offsets[start] : offsets[end]]

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for pack, chunks in groupby(
            iter_pack_shingles(batches), lambda chunk: chunk[0]
        ):
            shingles, counts = np.unique(
                np.concatenate([hashes for _, hashes in chunks]), return_counts=True
            )
            slice_ids = ((shingles >> 32) * n_slices >> 32).view(np.int64)
            starts = run_starts(slice_ids)
            offsets = np.append(starts, len(shingles)).astype(np.int32)
            arrays = [
                pa.ListArray.from_arrays(offsets, values)
                for values in (shingles.view(np.int64), counts)
            ]
            names = ["slice", "pack", "shingles", "texts"]
            yield pa.record_batch(
                [slice_ids[starts], np.full(len(starts), pack), *arrays], names
            )

    def merge_partial_counts(partials: pa.Table) -> pa.Table:
        shingles = _flatten_to_numpy(partials["shingles"])
        shingle_indices = np.unique(shingles, return_inverse=True)[1]
        doc_freq = np.bincount(
            shingle_indices, _flatten_to_numpy(partials["texts"])
        ).astype(np.int64)[shingle_indices]
        shared_indices = np.flatnonzero(doc_freq > 1)
        row_indices = pc.list_parent_indices(
            partials["shingles"].combine_chunks()
        ).to_numpy()[shared_indices]
        arrays = [
            to_list_array(values[shared_indices], row_indices, len(partials))
            for values in (shingles, doc_freq)
        ]
        return pa.table(
            [partials["pack"], *arrays], ["pack", "shingles", "texts"]
        ).take(row_indices[run_starts(row_indices)])

    partial_counts = map_chunks(
        texts.select("pack", "text"),
        compute_partial_counts,
        f"slice long, {_DOC_FREQUENCY_SCHEMA}",
    )
    return partial_counts.groupBy("slice").applyInArrow(
        merge_partial_counts, _DOC_FREQUENCY_SCHEMA
    )


class ConsistentSampler:
    """Improved consistent weighted sampling (Ioffe, 2010).

    The probability that two weighted sets produce the same sample equals their weighted Jaccard similarity. For each
    sample, a shingle needs ``r`` and ``c`` from Gamma(2, 1) and a uniform ``beta``, all consistent across texts. They
    are looked up by shingle hash in seeded random tables; ``c`` is the sum of exponential variates from two lookups.
    """

    def __init__(self, n_samples: int, seed: int):
        rng = np.random.default_rng(seed)
        shape = (2**_TABLE_BITS, n_samples)
        self._r = rng.gamma(2, size=shape).astype(np.float32)
        self._beta = rng.random(shape, np.float32)
        self._c_halves = rng.exponential(size=(2, *shape)).astype(np.float32)
        self._each = np.arange(n_samples)

    def sample(self, weighted_set: WeightedSet) -> np.ndarray:
        """Return the weighted MinHash signature. Each value encodes a sampled shingle and its quantized weight ``t``."""
        min_log_a = np.full(len(self._each), np.inf, np.float32)
        signature = np.zeros(len(self._each), np.uint64)
        log_weights = np.log(weighted_set.weights).astype(np.float32)[:, None]
        for start in range(0, len(log_weights), _SHINGLE_BATCH_SIZE):
            chunk = slice(start, start + _SHINGLE_BATCH_SIZE)
            shingles = weighted_set.shingles[chunk]
            r_beta_rows, c0_rows, c1_rows = (
                (shingles.view(np.int64) >> (n * _TABLE_BITS)) % 2**_TABLE_BITS
                for n in range(3)
            )
            r = self._r.take(r_beta_rows, axis=0)
            beta = self._beta.take(r_beta_rows, axis=0)
            c = self._c_halves[0].take(c0_rows, axis=0) + self._c_halves[1].take(
                c1_rows, axis=0
            )
            t = np.floor(log_weights[chunk] / r + beta)
            log_a = np.log(c) - r * (t - beta + 1)

            min_indices = log_a.argmin(axis=0)
            is_new_min = log_a[min_indices, self._each] < min_log_a
            min_log_a[is_new_min] = log_a[min_indices, self._each][is_new_min]
            signature[is_new_min] = (
                shingles[min_indices]
                + t[min_indices, self._each].astype(np.int64).view(np.uint64)
            )[is_new_min]
        return signature


def _shingle_term_frequencies(
    texts: pa.Array, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-text offsets, each text's distinct shingle hashes, and their term frequencies."""
    return _count_distinct_shingles(*_shingles_in_order(texts, length))


def _shingles_in_order(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return per-text offsets and the shingle hashes in word order.

    A text with at least one but fewer than ``length`` words produces a single shingle.
    """
    words = tokenize_normalized(texts)
    counts = np.maximum(words.counts - length + 1, words.counts > 0)
    starts = concat_ranges(words.first, counts)
    shingles = RollingHash(words.hashes()).between(
        starts, starts + np.repeat(np.minimum(words.counts, length), counts)
    )
    return np.concatenate([[0], np.cumsum(counts)]), shingles


def _count_distinct_shingles(
    offsets: np.ndarray, sequences: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    shingles = sequences.copy()
    for start, end in pairwise(offsets):
        shingles[start:end].sort()
    first_indices = run_starts(shingles, np.repeat(offsets[:-1], np.diff(offsets)))
    return (
        np.searchsorted(first_indices, offsets),
        shingles[first_indices],
        np.diff(first_indices, append=len(shingles)),
    )


def _flatten_to_numpy(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy()


def _encode_counts(counts: np.ndarray) -> bytes:
    return counts.astype(
        f"<u{np.min_scalar_type(counts.max(initial=0)).itemsize}"
    ).tobytes()
