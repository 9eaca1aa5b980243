"""Benchmark decontamination: detect benchmark items in training text and remove them.

The items are compiled into a generalised suffix automaton, through which each task streams the words of its
documents. A word is a run of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lowercased.

Each automaton is sent to every executor, so its size is bounded: a larger benchmark is split into shards, each of
which is built in a task and costs one scan of the documents. With a single shard, the documents are not shuffled.
"""

import math
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editlake.functions.binding import evaluate_once
from editlake.llm.automaton import WindowFinder
from editlake.llm.batches import apply_text_udf, to_struct_array
from editlake.llm.columns import (
    SPANS_TYPE,
    all_columns,
    join_lookup,
    pack_other_columns,
    row_key,
    unique_column_name,
    remove_spans,
    count_span_words,
)
from editlake.llm.hashing import HashIndex, merge_ranges, run_starts
from editlake.llm.words import ALPHANUMERIC, TokenizedTexts
from editlake.operators.combine import union_all
from editlake.sources.scratch import materialize, materialized

_MATCHES_TYPE = f"struct<n_words:long,spans:{SPANS_TYPE},items:array<string>>"
# Approximate number of shards built per task. Only the last one is partially filled.
_SHARDS_PER_TASK = 8


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 13,
    max_percent: float = 5,
    shard_chars: int = 1_500_000,
) -> DataFrame:
    """Match ``docs`` against ``benchmark``, which must have ``item_id`` and ``text`` columns.

    A word matches if it is part of ``window`` consecutive words shared with an item, or of a full occurrence of a
    shorter item. Adds the columns ``n_words``, ``n_hit`` (matched word count), ``spans`` (matched word ranges),
    ``items`` (distinct matched item ids as sorted strings) and ``contaminated``, which is true if the document has
    a match and at least ``max_percent`` percent of its words are matched.

    Items without words match nothing. Items with a null id still match, but are omitted from ``items``. A shard holds
    at most ``shard_chars`` characters, or a single longer item, and uses about 100 bytes of memory per character.
    """
    matches_col = unique_column_name(docs, "matches")
    shard_match_dfs = []
    match_exprs = (
        apply_text_udf(shard.match, _MATCHES_TYPE, "text")
        for shard in _build_shards(benchmark, window, shard_chars)
    )
    first_match_expr = next(match_exprs)
    for match_expr in match_exprs:
        shard_matches_df = docs.select(
            row_key().alias("key"), F.inline(F.array(match_expr))
        ).filter(F.size("spans") > 0)
        shard_match_dfs.append(materialize(shard_matches_df, "benchmark-hits"))
    matched_df = docs.withColumn(matches_col, first_match_expr)
    if shard_match_dfs:
        matched_df = _add_matches(matched_df, matches_col, union_all(shard_match_dfs))

    matches = F.col(matches_col)
    n_hit = count_span_words(matches["spans"])
    result_columns = {
        "n_words": matches["n_words"],
        "n_hit": n_hit,
        "spans": matches["spans"],
        "items": matches["items"],
        "contaminated": (n_hit > 0) & (100 * n_hit >= max_percent * matches["n_words"]),
    }
    return matched_df.withColumns(result_columns).drop(matches_col)


def decontaminate(docs: DataFrame, benchmark: DataFrame, **limits: float) -> DataFrame:
    """Drop contaminated documents and remove matched spans from the rest, preserving the columns of ``docs``.

    ``limits`` are passed to :func:`find_contamination`. Text with no matches, including null, is returned unchanged.
    """
    flagged_df = find_contamination(
        docs.select("doc_id", "text", pack_other_columns()), benchmark, **limits
    )
    # Drop rows with explode: a filter would be pushed below the projection and run the matching UDF twice per text.
    cleaned_text = F.explode(
        F.when(
            ~F.col("contaminated"), F.array(remove_spans(F.col("text"), F.col("spans")))
        )
    )
    return flagged_df.select("others.*", cleaned_text.alias("text")).select(
        *all_columns(docs)
    )


class _BenchmarkShard:
    """A subset of the benchmark items, compiled into an automaton for matching."""

    def __init__(self, items: list[dict], window: int):
        words = _tokenize_lowercase(
            pa.array([item["text"] for item in items], pa.string())
        )
        self._ids = [item["item_id"] for item in items]
        self._vocabulary = HashIndex(words.hashes())
        _, tokens = self._vocabulary.find(words.hashes())
        self._finder = WindowFinder(
            [item_tokens.tolist() for item_tokens in np.split(tokens, words.first[1:])],
            window,
        )
        self._shortest = words.counts[words.counts > 0].min(initial=window)

    def match(self, texts: pa.Array) -> pa.Array:
        words = _tokenize_lowercase(texts)
        starts = []
        ends = []
        items_by_doc = [set() for _ in range(len(texts))]
        for run_offset, tokens in self._runs(words):
            doc_items = items_by_doc[words.owners[run_offset]]
            for start, end, item_indices in self._finder.find(tokens):
                starts.append(run_offset + start)
                ends.append(run_offset + end)
                doc_items |= item_indices
        spans = words.spans(
            *merge_ranges(np.array(starts, np.int64), np.array(ends, np.int64))
        )
        item_ids = [
            sorted({self._ids[index] for index in item_indices} - {None})
            for item_indices in items_by_doc
        ]
        return to_struct_array(
            n_words=words.counts,
            spans=spans,
            items=pa.array(item_ids, pa.list_(pa.string())),
        )

    def _runs(self, words: TokenizedTexts) -> Iterator[tuple[int, list[int]]]:
        """Yield the word offset and tokens of each run of in-vocabulary words that is long enough to match.

        An out-of-vocabulary word resets the automaton to its root, so only these runs need to be scanned.
        """
        positions, tokens = self._vocabulary.find(words.hashes())
        starts = run_starts(
            positions - np.arange(len(positions)), words.owners[positions]
        )
        lengths = np.diff(starts, append=len(positions))
        long_enough = lengths >= self._shortest
        for start, length in zip(starts[long_enough], lengths[long_enough]):
            yield int(positions[start]), tokens[start : start + length].tolist()


class _CompressedShard:
    """A pickled and compressed :class:`_BenchmarkShard`, deserialized lazily by the tasks that use it."""

    def __init__(self, packed: bytes):
        self._packed, self._shard = packed, None

    def match(self, texts: pa.Array) -> pa.Array:
        if self._shard is None:
            self._shard = cloudpickle.loads(zlib.decompress(self._packed))
        return self._shard.match(texts)


def _tokenize_lowercase(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(pc.ascii_lower(texts), ALPHANUMERIC)


def _build_shards(
    benchmark: DataFrame, window: int, shard_chars: int
) -> Iterator[_BenchmarkShard | _CompressedShard]:
    """Build and materialize shards in parallel, then fetch them one at a time. Always yields at least one shard."""

    def build_group_shards(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for index, shard_items in enumerate(
            _split_into_shards(
                (item for batch in batches for item in batch.to_pylist()), shard_chars
            )
        ):
            compressed = zlib.compress(
                cloudpickle.dumps(_BenchmarkShard(shard_items, window)), 1
            )
            yield pa.record_batch(
                {"shard": [index * num_groups + key[0].as_py()], "packed": [compressed]}
            )

    items_df = benchmark.select(
        F.col("item_id").cast("string"), F.make_valid_utf8("text").alias("text")
    )
    items_df = items_df.filter(F.col("text") != "")
    total_chars = items_df.agg(F.zeroifnull(F.sum(F.length("text")))).first()[0]
    if not total_chars:
        yield _BenchmarkShard([], window)
        return
    num_groups = math.ceil(total_chars / (_SHARDS_PER_TASK * shard_chars))
    grouped = items_df.withColumn(
        "group", F.pmod(F.xxhash64("item_id", "text"), F.lit(num_groups))
    ).groupBy("group")
    with materialized(
        grouped.applyInArrow(build_group_shards, "shard long, packed binary"),
        "automata",
    ) as shards_df:
        for (shard_id,) in shards_df.select("shard").collect():
            yield _CompressedShard(
                shards_df.filter(F.col("shard") == shard_id).first().packed
            )


def _split_into_shards(items: Iterable[dict], shard_chars: int) -> Iterator[list[dict]]:
    shard, char_count = [], 0
    for item in items:
        if shard and char_count + len(item["text"]) > shard_chars:
            yield shard
            shard, char_count = [], 0
        shard.append(item)
        char_count += len(item["text"])
    yield shard


def _add_matches(
    matched_df: DataFrame, name: str, shard_matches_df: DataFrame
) -> DataFrame:
    """Merge the other shards' matches from ``shard_matches_df`` into the struct column ``name``."""
    lookup_col = unique_column_name(matched_df, "other")
    collected_matches = F.struct(
        *(F.flatten(F.collect_set(field)).alias(field) for field in ("spans", "items"))
    )
    joined_df = join_lookup(
        matched_df,
        row_key(),
        shard_matches_df.groupBy("key").agg(collected_matches),
        lookup_col,
    )
    spans, items = (
        F.array_union(
            F.col(name)[field], F.coalesce(F.col(lookup_col)[field], F.array())
        )
        for field in ("spans", "items")
    )
    merged = (
        F.col(name)
        .withField("spans", _merge_spans(spans))
        .withField("items", F.sort_array(items))
    )
    return joined_df.withColumn(name, merged).drop(lookup_col)


def _merge_spans(spans: Column) -> Column:
    def add_span(acc: Column, span: Column) -> Column:
        def extend_or_append(last_span: Column) -> Column:
            extended_span = last_span
            for field in ("end_word", "end"):
                extended_span = extended_span.withField(
                    field, F.greatest(last_span[field], span[field])
                )
            merged = F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended_span)
            return F.when(span["first_word"] < last_span["end_word"], merged).otherwise(
                F.array_append(acc, span)
            )

        return evaluate_once(F.try_element_at(acc, F.lit(-1)), extend_or_append)

    return F.aggregate(F.sort_array(spans), F.array().cast(SPANS_TYPE), add_span)
