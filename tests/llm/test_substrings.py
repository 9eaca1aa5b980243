import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from editlake.llm import substrings
from editlake.llm.suffix_trees import LeafLayout
from editlake.llm.words import NON_WHITESPACE, TokenizedTexts
from tests.compare import rows_of
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    random_text,
    make_df,
    random_words,
)


def split(text: str) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text)


def reference_substring_dedup(texts: list[str], window_size: int) -> list[list[str]]:
    seen, deduplicated = set(), []
    for tokens in map(split, texts):
        duplicate_positions = set()
        for start in range(len(tokens) - window_size + 1):
            window = tuple(tokens[start : start + window_size])
            if window in seen:
                duplicate_positions.update(range(start, start + window_size))
            seen.add(window)
        deduplicated.append(
            [
                token
                for position, token in enumerate(tokens)
                if position not in duplicate_positions
            ]
        )
    return deduplicated


def generate_overlapping_texts(rng: Random) -> list[str]:
    """Generate texts from overlapping slices of a few passages, random words and runs of one repeated word."""
    passages = [random_words(rng, 60, "abé") for _ in range(4)]

    def generate_segment() -> list[str]:
        excerpt = rng.choice(passages)[rng.randrange(30) :][: rng.randrange(45)]
        return rng.choice(
            [
                excerpt,
                excerpt,
                random_words(rng, rng.randrange(9)),
                ["la"] * rng.randrange(30),
            ]
        )

    token_lists = [
        [word for _ in range(rng.randrange(5)) for word in generate_segment()]
        for _ in range(120)
    ]
    return [
        "".join(word + rng.choice([" ", " ", "\n", " \t"]) for word in tokens)
        for tokens in token_lists
    ]


@pytest.mark.parametrize(
    ("length", "group_leaves", "prefixes"),
    [(20, 500_000, 2**16), (7, 30, 16), (1, 200, 2**16)],
)
def test_removes_exactly_the_words_in_duplicate_windows(
    spark, monkeypatch, length, group_leaves, prefixes
):
    monkeypatch.setattr(substrings, "_MAX_PREFIXES", prefixes)
    monkeypatch.setattr(substrings, "_LOCAL_TREE_BYTES", 2000)
    monkeypatch.setattr(substrings, "_PASSAGE_WINDOWS", group_leaves)
    texts = generate_overlapping_texts(Random(length))
    result = substrings.remove_repeats(
        documents(spark, texts), min_words=length, group_leaves=group_leaves
    )
    rows = rows_of(result.select("doc_id", "text", "n_words", "n_removed"))
    for (_, text, n_words, n_removed), original, expected in zip(
        rows, texts, reference_substring_dedup(texts, length), strict=True
    ):
        assert (split(text), n_words, n_removed) == (
            expected,
            len(split(original)),
            len(split(original)) - len(expected),
        )


def test_removes_long_duplicate_as_one_span_and_preserves_surrounding_text(spark):
    passage = random_text(Random(1), 75)
    result = collect_by_doc_id(
        substrings.remove_repeats(
            documents(spark, [f"a {passage}", f"Été  b\n{passage}\nc "])
        )
    )
    assert (result[0].text, result[1].text) == (f"a {passage}", "Été  b\n\nc ")
    assert list(map(tuple, result[1].spans)) == [(2, 77, 9, 9 + len(passage))]


def test_negative_ids_sort_first_null_ids_sort_last_and_identical_rows_tie(spark):
    passage = random_text(Random(2), 25)
    docs = make_df(spark, [(None, passage), (3, passage), (-4, passage), (-4, passage)])
    removed_counts = rows_of(
        substrings.remove_repeats(docs).select("doc_id", "n_removed")
    )
    assert removed_counts == [(None, 25), (-4, 0), (-4, 0), (3, 25)]


def test_hot_passage_emits_one_leaf_and_distributes_duplicates_across_groups():
    ids = np.arange(1000)
    batch = pa.record_batch(
        {
            "id": ids,
            "digest": ids * 0,
            "offset": ids * 0,
            "text": [random_text(Random(4), 20)] * 1000,
        }
    )
    [partitioned] = substrings._partition_leaves(
        [batch], LeafLayout(20), prefixes=np.array([], "S1"), fanout=1, groups=50
    )
    assert (
        len(b"".join(partitioned["leaves"].to_pylist()))
        == LeafLayout(20).record.itemsize
    )
    assert sorted(map(len, partitioned["repeats"])) == [19] + [20] * 49


def test_partition_prefixes_are_longer_for_common_leading_phrase():
    rng, layout = Random(3), LeafLayout(6)
    texts = [f"one and the {random_text(rng, 3)}" for _ in range(1000)] + [
        random_text(rng, 6) for _ in range(1000)
    ]
    indices = np.arange(len(texts))
    leaves, _ = layout.prune(
        layout.of(
            TokenizedTexts(pa.array(texts), NON_WHITESPACE), indices, indices, indices
        )
    )
    prefixes = layout.dividing_prefixes(layout.paths(leaves)[::5].tobytes(), 20)
    assert set(np.bincount(np.searchsorted(prefixes, leaves, side="right"))) <= set(
        range(95, 106)
    )
    lengths = sorted(map(len, prefixes))
    assert set(lengths[:8]) <= {1, 2} and set(lengths[-9:]) <= {4, 5}
