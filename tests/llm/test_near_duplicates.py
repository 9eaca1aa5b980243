import math
from collections import Counter
from itertools import combinations
from random import Random
from statistics import median

import numpy as np
import pytest

from editlake.llm import linking, near_duplicates, weighted_shingles
from editlake.llm.hashing import mix_bits
from editlake.llm.weighted_shingles import ConsistentSampler, WeightedSet
from tests.compare import rows_of
from tests.llm.corpus import documents, random_text, make_df, random_words


def reference_weights(
    shingles: list[tuple], doc_freqs: Counter, n_docs: int
) -> dict[tuple, float]:
    """Return shingle TF-IDF weights, with edits weighted like their context and IDF capped at 1.5x the median."""
    counts = Counter(shingles)
    freqs = {shingle: doc_freqs[shingle] for shingle in counts}
    median_freq = int(median(freqs.values()))
    min_freq = next(
        n
        for n in range(1, n_docs + 1)
        if 1 + math.log(n_docs / n) <= 1.5 * (1 + math.log(n_docs / median_freq))
    )
    rolling_max = [
        max(doc_freqs[shingle] for shingle in shingles[start : start + 15])
        for start in range(len(shingles) - 14)
    ]
    for pos, shingle in enumerate(shingles):
        freqs[shingle] = max(
            freqs[shingle],
            min_freq,
            min(median_freq, *rolling_max[max(0, pos - 14) : pos + 1]),
        )
    return {
        shingle: (1 + math.log(tf)) * (1 + math.log(n_docs / freqs[shingle]))
        for shingle, tf in counts.items()
    }


def reference_clusters(texts: list[str]) -> list[int]:
    """Return the smallest index in each text's cluster, using exact weights and an all-pairs comparison."""
    shingled = {
        text: list(zip(*(text.split()[start:] for start in range(5)))) for text in texts
    }
    doc_freqs = Counter(
        shingle for shingles in shingled.values() for shingle in set(shingles)
    )
    weights = [
        reference_weights(shingled[text], doc_freqs, len(shingled)) for text in texts
    ]
    cluster_ids = list(range(len(texts)))
    for (a, left), (b, right) in combinations(enumerate(weights), 2):
        intersection = sum(
            min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
        )
        if intersection >= 0.8 * (
            sum(left.values()) + sum(right.values()) - intersection
        ):
            low, high = sorted([cluster_ids[a], cluster_ids[b]])
            cluster_ids = [low if label == high else label for label in cluster_ids]
    return cluster_ids


def compute_clusters(spark, texts: list[str | None], **kwargs) -> list[int]:
    result = near_duplicates.find_near_duplicates(documents(spark, texts), **kwargs)
    return [
        cluster_id
        for _, cluster_id in rows_of(result.labelled().select("doc_id", "class_id"))
    ]


def generate_near_duplicates(rng: Random) -> list[str]:
    """Generate texts by successive small edits to a few originals, so many pairs are near the similarity threshold."""
    texts = [random_words(rng, 130) for _ in range(8)]
    for _ in range(170):
        variant = list(rng.choice(texts[5:]))
        for _ in range(rng.randrange(4)):
            variant[rng.randrange(len(variant))] = random_text(rng, 1)
        texts.append(variant)
    return [" ".join(text) for text in rng.sample(texts, len(texts))]


def replace_random_words(rng: Random, original: list[str], count: int) -> str:
    """Return the text with ``count`` words replaced at random, non-adjacent positions."""
    positions = set(rng.sample(range(5, len(original) - 5, 6), count))
    return " ".join(
        random_text(rng, 1) if pos in positions else word
        for pos, word in enumerate(original)
    )


@pytest.mark.parametrize("block_texts", [512, 12])
def test_clusters_match_all_pairs_reference(spark, monkeypatch, block_texts):
    monkeypatch.setattr(linking, "BLOCK_TEXTS", block_texts)
    texts = generate_near_duplicates(Random(block_texts))
    expected = reference_clusters(texts)
    assert 20 < len(set(expected)) < len(set(texts)) - 20
    assert compute_clusters(spark, texts) == expected


def test_document_frequencies_are_summed_across_packs(spark, monkeypatch):
    monkeypatch.setattr(weighted_shingles, "PACK_BYTES", 3000)
    texts = generate_near_duplicates(Random(4))
    assert compute_clusters(spark, texts) == reference_clusters(texts)


def test_resolves_large_group_of_near_duplicates_and_near_misses_without_tiling(
    spark, monkeypatch
):
    def count_and_link(linker, members):
        tiled_row_counts.append(members.count())
        return original_link(linker, members)

    tiled_row_counts = []
    original_link = linking.SimilarityLinker._links_within_tiles
    monkeypatch.setattr(linking.SimilarityLinker, "_links_within_tiles", count_and_link)
    rng = Random(3)
    original = random_text(rng, 300)
    variants = [
        f"{original} {random_text(rng, count)}"
        for count in [2] * 600 + [15] * 600 + [80] * 600
    ]
    assert compute_clusters(spark, [original, original, *variants]) == [
        0
    ] * 1202 + list(range(1202, 1802))
    assert tiled_row_counts == [0]


@pytest.mark.parametrize("size", [1, 30, 1000])
def test_near_duplicate_detection_is_independent_of_group_size(spark, size):
    rng = Random(size)
    original = random_words(rng, 400)
    # Unweighted similarity to the original is 0.82 for the near variants and 0.74 for the far ones.
    near, far = (
        [replace_random_words(rng, original, count) for _ in range(size)]
        for count in (8, 12)
    )
    texts = [
        " ".join(original),
        *near,
        *far,
        *(random_text(rng, 6) for _ in range(2000)),
    ]
    assert compute_clusters(spark, texts) == [0] * (1 + size) + list(
        range(1 + size, len(texts))
    )


def test_clusters_large_group_of_near_duplicates_without_original(spark):
    rng = Random(6)
    original = random_words(rng, 400)
    assert (
        compute_clusters(
            spark, [replace_random_words(rng, original, 4) for _ in range(1000)]
        )
        == [0] * 1000
    )


@pytest.mark.parametrize("size", [3, 3000])
def test_sample_collision_rate_approximates_weighted_similarity(size):
    rng = np.random.default_rng(size)
    sampler = ConsistentSampler(2000, seed=0)
    shingles = np.sort(mix_bits(np.arange(1, size + 1, dtype=np.uint64)))
    left, right = (WeightedSet(shingles, rng.uniform(1, 20, size)) for _ in range(2))
    assert left.similarity(right) < 0.8
    assert (sampler.sample(left) == sampler.sample(right)).mean() == pytest.approx(
        left.similarity(right), abs=0.04
    )


def test_shared_template_does_not_make_texts_duplicates(spark):
    rng = Random(1)
    template = random_text(rng, 200)
    assert compute_clusters(
        spark, [f"{template} {random_text(rng, 20)}" for _ in range(40)]
    ) == list(range(40))


def test_downweights_templates_and_finds_near_duplicates_in_large_corpus(spark):
    rng = Random(1)
    template = random_text(rng, 200)
    originals = [random_text(rng, 200) for _ in range(101)]
    pages = [f"{template} {random_text(rng, 20)}" for _ in range(40)]
    # Weighted similarity is 0.77 between pages, 0.82 within each pair and 0.91 within the group.
    pairs = [
        f"{original} {random_text(rng, 20)}"
        for original in originals[1:]
        for _ in range(2)
    ]
    group = [f"{originals[0]} {random_text(rng, 5)}" for _ in range(300)]
    cluster_ids = compute_clusters(
        spark, [*pages, *pairs, *group, *(random_text(rng, 6) for _ in range(49_460))]
    )
    assert cluster_ids[:40] == list(range(40))
    assert cluster_ids[40:540] == [n - n % 2 for n in range(40, 240)] + [240] * 300
    assert cluster_ids[540:] == list(range(540, 50_000))


def test_short_texts_match_by_words_and_texts_without_words_require_exact_match(spark):
    texts = ["Hello, World!", "hello world", "world hello", "?!", "?!", "…", None, ""]
    assert compute_clusters(spark, texts) == [0, 0, 2, 3, 3, 5, 6, 6]


def test_deduplication_keeps_one_unmodified_row_per_cluster(spark):
    rng = Random(2)
    text = random_text(rng, 200)
    other_text = random_text(rng, 200)
    first_row = (3, f"{text} more", "aa", "s1", 1)
    rows = [
        (None, text),
        first_row,
        first_row,
        *((n, text) for n in range(4, 500)),
        (None, other_text, None, None, None),
    ]
    assert rows_of(
        near_duplicates.find_near_duplicates(make_df(spark, rows)).deduplicated()
    ) == [rows[-1], first_row]
