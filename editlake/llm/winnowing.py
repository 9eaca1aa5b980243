"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Text is normalized to lowercase alphanumerics. Each n-gram of ``gram`` characters gets a rolling hash, and the minimum
of every ``window`` consecutive hashes is selected, taking the rightmost on ties. Two texts with a common substring of
``gram + window - 1`` normalized characters are guaranteed to share a hash, whose positions locate the match. Matches
shorter than ``gram`` characters are ignored. About ``2 / (window + 1)`` of the hashes are kept. No shuffle is needed.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from editlake.llm.batches import to_list_array, apply_text_udf, to_struct_array
from editlake.llm.hashing import (
    RollingHash,
    concat_ranges,
    run_starts,
    mix_bits,
    sliding_window_argmin,
)
from editlake.llm.words import concat_utf8_bytes


def fingerprint(text: Column | str, *, gram: int = 16, window: int = 25) -> Column:
    """Return the fingerprint as a struct of ``hashes`` and ``positions`` (0-based code point offsets), in text order.

    A text shorter than one window gets a single hash of its entire normalized content. Null and empty texts, and
    texts with no alphanumeric characters, get an empty fingerprint.
    """
    if gram < 1 or window < 1:
        raise ValueError("gram and window must be at least 1")
    return apply_text_udf(
        partial(_winnow, gram=gram, window=window),
        "struct<hashes:array<long>,positions:array<int>>",
        text,
    )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""
    intersection = F.array_intersect(left["hashes"], right["hashes"])
    union = F.array_union(left["hashes"], right["hashes"])
    return F.coalesce(F.try_divide(F.size(intersection), F.size(union)), F.lit(1.0))


def fingerprint_digest(fingerprint_col: Column) -> Column:
    """Return a fingerprint's SHA-256 hex digest. Texts that differ only in case and punctuation get the same digest."""
    return F.sha2(fingerprint_col["hashes"].cast("string"), 256)


def _winnow(texts: pa.Array, gram: int, window: int) -> pa.Array:
    char_hashes, char_positions = _hash_alphanumerics(
        concat_utf8_bytes(texts)[0].decode()
    )
    text_offsets = np.concatenate([[0], np.cumsum(pc.utf8_length(texts).to_numpy())])
    normalized_offsets = np.searchsorted(char_positions, text_offsets)
    starts = normalized_offsets[:-1]
    lengths = np.diff(normalized_offsets)
    rolling_hash = RollingHash(char_hashes)

    ngram_hashes = rolling_hash.grams(gram)
    window_counts = np.maximum(lengths - (gram + window - 2), 0)
    selected_indices = sliding_window_argmin(ngram_hashes, window)[
        concat_ranges(starts, window_counts)
    ]
    selected_indices = selected_indices[run_starts(selected_indices)]

    short_rows = np.flatnonzero((window_counts == 0) & (lengths > 0))
    insert_indices = np.searchsorted(selected_indices, starts[short_rows])
    hashes = np.insert(
        ngram_hashes[selected_indices],
        insert_indices,
        rolling_hash.between(starts[short_rows], normalized_offsets[short_rows + 1]),
    )
    selected_indices = np.insert(selected_indices, insert_indices, starts[short_rows])

    row_indices = (
        np.searchsorted(normalized_offsets, selected_indices, side="right") - 1
    )
    positions = (char_positions[selected_indices] - text_offsets[row_indices]).astype(
        np.int32
    )
    return to_struct_array(
        hashes=to_list_array(hashes.view(np.int64), row_indices, len(texts)),
        positions=to_list_array(positions, row_indices, len(texts)),
    )


def _hash_alphanumerics(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the case-insensitive hash and the position of each alphanumeric character in ``text``."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)
    hash_lookup = np.bincount(code_points).astype(np.uint64)
    distinct_code_points = np.flatnonzero(hash_lookup)
    lowercased = [
        ord(char.lower()[0]) if char.isalnum() else 0
        for char in map(chr, distinct_code_points)
    ]
    hash_lookup[distinct_code_points] = mix_bits(np.array(lowercased, np.uint64))
    positions = np.flatnonzero((hash_lookup != 0)[code_points])
    return hash_lookup[code_points[positions]], positions
