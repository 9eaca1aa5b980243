"""Substring deduplication with prefix-partitioned suffix trees. Only the first occurrence of a long passage is kept.

1. Each suffix takes about 50 bytes in a tree, so suffixes that cannot be duplicates are filtered out first. Identical
   windows have the same anchor (their minimum-hash short n-gram), so a window whose anchor occurs once in the corpus
   is unique.
2. The remaining suffixes are partitioned by variable-length prefixes into groups that fit in memory.
3. The subtrees of each group are built. Under an internal node at full window depth, every leaf except the earliest
   is a duplicate.
4. A longer duplicate is a chain of such nodes whose leaves start at consecutive words. Merging them gives the maximal
   duplicate spans of each document.

Before the shuffle, each task builds a local tree and emits one leaf per full-depth node. This map-side deduplication
prevents skew: even a passage shared by a third of all documents does not end up in a single task.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editlake.llm.batches import (
    to_list_array,
    map_chunks,
    apply_text_udf,
    to_struct_array,
)
from editlake.llm.columns import (
    SPANS_TYPE,
    join_lookup,
    row_key,
    unique_column_name,
    remove_spans,
    count_span_words,
)
from editlake.llm.hashing import (
    RollingHash,
    merge_ranges,
    concat_ranges,
    run_starts,
    sliding_window_argmin,
)
from editlake.llm.suffix_trees import LeafLayout
from editlake.llm.words import NON_WHITESPACE, TokenizedTexts
from editlake.operators.skew import get_shuffle_partitions
from editlake.sources.scratch import materialize, materialize_with_metrics, materialized

# Sampling only determines the group boundaries; it does not affect the results.
_SAMPLES_PER_GROUP = 64
_MAX_PREFIXES = 2**14
# Longer passages are split into overlapping chunks so that a single text cannot exhaust a task's memory.
_PASSAGE_WINDOWS = 2**15
# Bytes of text per map-side suffix tree.
_LOCAL_TREE_BYTES = 2**20
_LOCATION_SCHEMA = "id long, digest long, start int"

Batches = Iterator[pa.RecordBatch]


def remove_repeats(
    docs: DataFrame, *, min_words: int = 20, group_leaves: int = 500_000
) -> DataFrame:
    """Remove from ``text`` every window of ``min_words`` words that also occurs earlier in the corpus.

    Words are split on ASCII whitespace and compared exactly. Occurrences are ordered by ``doc_id``, then by start
    position, and windows are matched against the original input. Adds ``n_words``, ``n_removed`` and the removed
    ``spans``. Texts without duplicates, including nulls, are returned unchanged.

    Rows with the same id and text count as one document and get the same result. Different texts with the same id are
    ordered by hash. ``group_leaves`` is the target number of suffixes for a task to hold in memory at once.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    passages, n_suffixes = _find_candidate_passages(docs, min_words)
    duplicates = _find_repeated_windows(
        passages, n_suffixes, LeafLayout(min_words), group_leaves
    )
    starts = duplicates.groupBy("id", "digest").agg(
        F.collect_set("start").alias("starts")
    )
    starts = materialize(
        starts.select(F.struct("id", "digest").alias("key"), "starts"),
        "repeats",
        n_suffixes,
    )

    temp_name = unique_column_name(docs, "repeats")
    temp_col = F.col(temp_name)
    merged_spans = apply_text_udf(
        partial(_merge_windows_into_spans, min_words=min_words),
        f"struct<n_words:long,spans:{SPANS_TYPE}>",
        "text",
        temp_col,
    )
    output_columns = {
        "text": remove_spans(F.col("text"), temp_col["spans"]),
        "n_words": temp_col["n_words"],
        "n_removed": count_span_words(temp_col["spans"]),
        "spans": temp_col["spans"],
    }
    return (
        join_lookup(docs, row_key(), starts, temp_name)
        .withColumn(temp_name, merged_spans)
        .withColumns(output_columns)
        .drop(temp_name)
    )


def _find_candidate_passages(docs: DataFrame, min_words: int) -> tuple[DataFrame, int]:
    """Return the passages covering all windows with a non-unique anchor, and their total window count.

    Documents are keyed by a single hash here. A collision is harmless: it only adds extra candidate text.
    """
    keyed_docs = docs.select(
        F.xxhash64(row_key()).alias("row"), row_key().alias("key"), "text"
    )
    schema = "anchor long, row long, first int, windows int"
    extracted_anchors = map_chunks(
        keyed_docs.drop("key"), partial(_extract_anchors, min_words=min_words), schema
    )
    with materialized(extracted_anchors, "anchors") as anchors:
        n_anchors = anchors.count()
        duplicate_anchors = materialize(
            anchors.groupBy("anchor").count().filter("count > 1").drop("count"),
            "anchors",
            n_anchors,
        )
        # Both sides are materialized, so adaptive query execution can split partitions skewed by a frequent anchor.
        runs = anchors.join(duplicate_anchors, "anchor", "left_semi").groupBy("row")
        runs = materialize(
            runs.agg(F.collect_set(F.struct("first", "windows")).alias("runs")),
            "shared-runs",
            n_anchors,
        )
    schema = "id long, digest long, offset int, windows int, theme long, text string"
    passages = map_chunks(
        keyed_docs.join(runs, "row"),
        partial(_extract_passages, min_words=min_words),
        schema,
    )
    passages, metrics = materialize_with_metrics(
        passages, "passages", windows=F.sum("windows")
    )
    return passages, metrics["windows"] or 0


def _extract_anchors(batches: Batches, min_words: int) -> Batches:
    """Emit one row per run of consecutive windows that share an anchor position."""
    ngram_size = max(1, 2 * min_words // 5)
    for batch in batches:
        words = TokenizedTexts(batch["text"], NON_WHITESPACE)
        ngram_hashes = RollingHash(words.hashes()).grams(ngram_size)
        windows = words.windows(min_words)
        anchor_positions = sliding_window_argmin(
            ngram_hashes, min_words - ngram_size + 1
        )[windows]
        run_offsets = run_starts(anchor_positions)
        row_indices = words.owners[windows[run_offsets]]
        yield pa.record_batch(
            {
                "anchor": ngram_hashes[anchor_positions[run_offsets]].view(np.int64),
                "row": batch["row"].take(row_indices),
                "first": (windows[run_offsets] - words.first[row_indices]).astype(
                    np.int32
                ),
                "windows": np.diff(run_offsets, append=len(windows)).astype(np.int32),
            }
        )


def _extract_passages(batches: Batches, min_words: int) -> Batches:
    """Extract the text of each run of windows. Similar passages tend to share a ``theme`` (minimum window hash)."""
    for batch in batches:
        words = TokenizedTexts(batch["text"], NON_WHITESPACE)
        runs = batch["runs"].flatten()
        row_indices = pc.list_parent_indices(batch["runs"]).to_numpy()
        candidates = concat_ranges(
            words.first[row_indices] + runs.field("first").to_numpy(),
            runs.field("windows").to_numpy(),
        )
        windows = words.windows(min_words)
        windows = windows[np.isin(windows, candidates, kind="table")]

        split_indices = run_starts(
            windows - np.arange(len(windows)),
            words.owners[windows],
            windows // _PASSAGE_WINDOWS,
        )
        passage_starts = windows[split_indices]
        window_counts = np.diff(split_indices, append=len(windows))
        hashes = RollingHash(words.hashes()).between(windows, windows + min_words)
        byte_ranges = zip(
            words.starts[passage_starts],
            words.ends[passage_starts + window_counts + min_words - 2],
        )
        keys = batch["key"].take(words.owners[passage_starts])
        yield pa.record_batch(
            {
                "id": keys.field("id"),
                "digest": keys.field("digest"),
                "offset": (
                    passage_starts - words.first[words.owners[passage_starts]]
                ).astype(np.int32),
                "windows": window_counts.astype(np.int32),
                "theme": np.minimum.reduceat(hashes, split_indices).view(np.int64),
                "text": pa.array(
                    [words.data[start:end] for start, end in byte_ranges], pa.string()
                ),
            }
        )


def _find_repeated_windows(
    passages: DataFrame, n_suffixes: int, layout: LeafLayout, group_leaves: int
) -> DataFrame:
    """Return the location of every window in ``passages`` that duplicates an earlier one."""
    n_partitions = get_shuffle_partitions(passages)
    groups = n_partitions * (1 + n_suffixes // (n_partitions * group_leaves))
    # The number of prefixes sent to each task is capped. If more groups are needed, subdivide them by path hash.
    fanout = -(-groups // _MAX_PREFIXES)
    sample_size = _SAMPLES_PER_GROUP * (groups // fanout)
    sampled_paths = map_chunks(
        passages,
        partial(_sample_paths, layout=layout, stride=max(1, n_suffixes // sample_size)),
        "path binary",
    )
    sample = sorted(
        sampled_paths.distinct().limit(2 * sample_size).toArrow()["path"].to_pylist()
    )
    prefixes = layout.dividing_prefixes(b"".join(sample), groups // fanout)

    def build_subtrees(batches: Batches) -> Batches:
        return _build_subtrees(batches, layout, group_leaves)

    # Use a total ordering so that a retried task batches the same rows as the failed attempt.
    sort_columns = ["theme", "id", "digest", "offset", "windows"]
    clustered_passages = passages.repartitionByRange(
        *sort_columns
    ).sortWithinPartitions(*sort_columns)
    partition_leaves = partial(
        _partition_leaves,
        layout=layout,
        prefixes=prefixes,
        fanout=fanout,
        groups=groups,
    )
    schema = f"group int, leaves binary, repeats array<struct<{_LOCATION_SCHEMA}>>"
    grouped_leaves = map_chunks(
        clustered_passages, partition_leaves, schema, _LOCAL_TREE_BYTES
    )
    return (
        grouped_leaves.repartitionById(n_partitions, "group")
        .groupBy("group")
        .applyInArrow(build_subtrees, _LOCATION_SCHEMA)
    )


def _build_leaves(passages: pa.RecordBatch, layout: LeafLayout) -> np.ndarray:
    locations = (passages[name].to_numpy() for name in ("id", "digest", "offset"))
    return layout.of(TokenizedTexts(passages["text"], NON_WHITESPACE), *locations)


def _sample_paths(batches: Batches, layout: LeafLayout, stride: int) -> Batches:
    for batch in batches:
        leaves = _build_leaves(batch, layout)
        paths = {
            path.tobytes()
            for path in layout.paths(leaves[layout.checks(leaves) % stride == 0])
        }
        yield pa.record_batch({"path": pa.array(paths, pa.binary())})


def _partition_leaves(
    batches: Batches, layout: LeafLayout, prefixes: np.ndarray, fanout: int, groups: int
) -> Batches:
    """Partition the leaves into groups by prefix and serialize each group.

    Duplicates found within a batch need no further tree building. They are routed by document hash instead, because
    routing by prefix would overload a few groups when a passage has very many copies.
    """
    for batch in batches:
        leaves, duplicates = layout.prune(_build_leaves(batch, layout))
        locations = layout.places(duplicates)
        leaf_groups = np.searchsorted(prefixes, leaves, "right") * fanout + (
            layout.checks(leaves) % fanout
        ).astype(int)
        duplicate_groups = (locations["id"] ^ locations["digest"]) % groups
        group_ids = np.union1d(leaf_groups, duplicate_groups)

        leaf_order = np.argsort(leaf_groups, kind="stable")
        duplicate_order = np.argsort(duplicate_groups, kind="stable")
        leaves_by_group = np.split(
            leaves[leaf_order], np.searchsorted(leaf_groups[leaf_order], group_ids[1:])
        )
        row_indices = np.searchsorted(group_ids, duplicate_groups[duplicate_order])
        yield pa.record_batch(
            {
                "group": group_ids.astype(np.int32),
                "leaves": pa.array(
                    [chunk.tobytes() for chunk in leaves_by_group], pa.binary()
                ),
                "repeats": to_list_array(
                    to_struct_array(**locations).take(duplicate_order),
                    row_indices,
                    len(group_ids),
                ),
            }
        )


def _build_subtrees(batches: Batches, layout: LeafLayout, group_leaves: int) -> Batches:
    """Build one group's subtrees and yield duplicate locations, pruning incrementally so duplicates don't accumulate."""
    tree, leaf_buffer = np.empty(0, layout.record), []
    for batch in batches:
        yield pa.RecordBatch.from_struct_array(batch["repeats"].flatten())
        leaf_buffer.append(
            np.frombuffer(b"".join(batch["leaves"].to_pylist()), layout.record)
        )
        if sum(map(len, leaf_buffer)) >= group_leaves:
            tree, duplicates = layout.prune(np.concatenate([tree, *leaf_buffer]))
            leaf_buffer = []
            yield pa.record_batch(layout.places(duplicates))
    _, duplicates = layout.prune(np.concatenate([tree, *leaf_buffer]))
    yield pa.record_batch(layout.places(duplicates))


def _merge_windows_into_spans(
    texts: pa.Array, starts: pa.Array, min_words: int
) -> pa.Array:
    words = TokenizedTexts(texts, NON_WHITESPACE)
    window_starts = (
        words.first[pc.list_parent_indices(starts).to_numpy()]
        + starts.flatten().to_numpy()
    )
    return to_struct_array(
        n_words=words.counts,
        spans=words.spans(*merge_ranges(window_starts, window_starts + min_words)),
    )
