"""Property-based tests comparing the NumPy helpers and the suffix automaton with plain Python equivalents."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from editlake.llm.automaton import SuffixAutomaton, WindowFinder
from editlake.llm.batches import chunk_slices
from editlake.llm.hashing import (
    HashIndex,
    RollingHash,
    merge_ranges,
    sliding_window_argmin,
)
from editlake.llm.words import NON_WHITESPACE, TokenizedTexts

fast_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)
texts = st.lists(
    st.lists(
        st.sampled_from(["a", "b", "é", "\0", " ", "\n", "\xa0", "a" * 7, "b" * 47])
    ).map("".join)
)
tokens = st.lists(st.integers(0, 2), max_size=14)


@fast_settings
@given(texts)
def test_tokenization_and_hashes_match_python_strings(batch):
    words = TokenizedTexts(
        pa.array(["skipped", *batch], pa.string())[1:], NON_WHITESPACE
    )
    expected = [
        (index, word)
        for index, text in enumerate(batch)
        for word in re.findall(r"[^ \t-\r]+", text)
    ]
    actual = [
        words.data[start:end].decode() for start, end in zip(words.starts, words.ends)
    ]
    assert list(zip(words.owners, actual)) == expected
    assert (
        len(set(zip(actual, words.hashes())))
        == len(set(actual))
        == len(set(words.hashes()))
    )


@fast_settings
@given(texts)
def test_chunks_cover_all_texts_and_have_bounded_size(batch):
    chunks = [
        batch[chunk_slice]
        for chunk_slice in chunk_slices(pa.array(batch, pa.string()), 20)
    ]
    assert sum(chunks, []) == batch
    assert all(len("".join(chunk[:-1]).encode()) <= 20 for chunk in chunks)


@fast_settings
@given(tokens, st.integers(1, 5))
def test_rolling_hashes_are_equal_iff_ngrams_are_equal(symbols, length):
    hashes = RollingHash(np.array(symbols, np.uint64) + 1).grams(length)
    ngrams = [
        tuple(symbols[start : start + length])
        for start in range(len(symbols) - length + 1)
    ]
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


@fast_settings
@given(tokens, st.integers(1, 7))
def test_sliding_window_argmin_picks_rightmost_on_ties(values, width):
    starts = range(len(values) - width + 1)
    expected = [
        min(range(start, start + width), key=lambda i: (values[i], -i))
        for start in starts
    ]
    assert (
        sliding_window_argmin(np.array(values, np.uint64) << 32, width).tolist()
        == expected
    )


@fast_settings
@given(st.lists(st.integers(0, 99)), st.lists(st.integers(0, 999)))
def test_hash_index_finds_exactly_the_indexed_keys(keys, probes):
    positions, indices = HashIndex(np.array(keys)).find(np.array(probes, np.uint64))
    ordered = sorted(set(keys))
    assert list(zip(positions, indices)) == [
        (i, ordered.index(key)) for i, key in enumerate(probes) if key in ordered
    ]


@fast_settings
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 6))))
def test_merged_ranges_cover_same_positions_without_overlap(ranges):
    starts, lengths = np.array(ranges, int).reshape(-1, 2).T
    covered = [
        pos
        for start, end in zip(*merge_ranges(starts, starts + lengths))
        for pos in range(start, end)
    ]
    assert covered == sorted(
        {pos for start, length in ranges for pos in range(start, start + length)}
    )


@fast_settings
@given(st.lists(tokens, max_size=4), tokens)
def test_suffix_automaton_tracks_longest_match(sequences, stream):
    ngrams = {
        (),
        *(
            tuple(seq[a:b])
            for seq in sequences
            for b in range(len(seq) + 1)
            for a in range(b)
        ),
    }
    automaton = SuffixAutomaton(sequences)
    ends = range(1, len(stream) + 1)
    expected = [
        max(
            end - start
            for start in range(end + 1)
            if tuple(stream[start:end]) in ngrams
        )
        for end in ends
    ]
    assert [length for _, length in automaton.follow(stream)] == expected
    assert len(automaton.moves) <= 1 + 2 * sum(map(len, sequences))


@fast_settings
@given(st.lists(tokens, max_size=5), tokens, st.integers(1, 5))
def test_window_finder_returns_all_matches_with_sequence_ids(sequences, stream, width):
    expected = {
        (start, start + length, seq_id)
        for seq_id, sequence in enumerate(sequences)
        if (length := min(width, len(sequence)))
        for offset in range(len(sequence) - length + 1)
        for start in range(len(stream))
        if stream[start : start + length] == sequence[offset : offset + length]
    }
    matches = WindowFinder(sequences, width).find(stream)
    assert {
        (start, end, seq_id) for start, end, seq_ids in matches for seq_id in seq_ids
    } == expected
