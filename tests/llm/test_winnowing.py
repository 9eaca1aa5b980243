from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from editlake.llm import winnowing
from editlake.llm.hashing import RollingHash, mix_bits
from editlake.schemas import STRING, columns
from tests.compare import rows_of
from tests.llm.corpus import documents, random_text, make_df


def compute_fingerprints(
    spark, texts: list[str], **options: int
) -> list[list[tuple[int, int]]]:
    fingerprints = documents(spark, texts).select(
        "doc_id", winnowing.fingerprint("text", **options)
    )
    return [list(zip(*fingerprint)) for _, fingerprint in rows_of(fingerprints)]


def reference_winnow(text: str, gram: int, window: int) -> list[tuple[int, int]]:
    normalized = [
        (offset, ord(char.lower()))
        for offset, char in enumerate(text)
        if char.isalnum()
    ]

    def hash_ngram(ngram: list[tuple[int, int]]) -> tuple[int, int]:
        symbols = mix_bits(np.array([code_point for _, code_point in ngram], np.uint64))
        return (
            int(RollingHash(symbols).grams(len(ngram)).view(np.int64)[0]),
            ngram[0][0],
        )

    if len(normalized) < gram + window - 1:
        return [hash_ngram(normalized)] if normalized else []
    ngram_hashes = [
        hash_ngram(normalized[start : start + gram])
        for start in range(len(normalized) - gram + 1)
    ]
    windows = (
        ngram_hashes[start : start + window]
        for start in range(len(ngram_hashes) - window + 1)
    )
    return list(
        dict.fromkeys(
            min(entries, key=lambda entry: (entry[0] % 2**64, -entry[1]))
            for entries in windows
        )
    )


@pytest.mark.parametrize(("gram", "window"), [(1, 1), (2, 4), (5, 7)])
def test_selects_rightmost_minimum_hash_in_each_window(spark, gram, window):
    rng = Random(gram)
    texts = [
        "".join(rng.choices("aAbÉ𝒳 ,\n", k=rng.randrange(50))) for _ in range(150)
    ] + ["a" * 30]
    assert compute_fingerprints(spark, texts, gram=gram, window=window) == [
        reference_winnow(text, gram, window) for text in texts
    ]


def test_finds_matches_of_guaranteed_length_at_correct_offsets(spark):
    rng = Random(1)
    cases = [
        (
            random_text(rng, 30),
            random_text(rng, 9),
            "".join(rng.choices("qrstuvwxyz", k=40)),
        )
        for _ in range(100)
    ]
    fingerprints = compute_fingerprints(
        spark,
        [
            f"{padding} {shared} {padding}"
            for *paddings, shared in cases
            for padding in paddings
        ],
    )
    for (padding_a, padding_b, _), fingerprint_a, fingerprint_b in zip(
        cases, fingerprints[::2], map(dict, fingerprints[1::2]), strict=True
    ):
        assert len(padding_a) - len(padding_b) in [
            offset - fingerprint_b[hash_value]
            for hash_value, offset in fingerprint_a
            if hash_value in fingerprint_b
        ]


def test_jaccard_similarity_reflects_text_overlap(spark):
    rng = Random(2)
    a, b, c = (random_text(rng, 3000) for _ in range(3))
    pairs = [
        ("1", a, a.upper().replace(" ", ", ")),
        ("2", a + b, a + c),
        ("3", a, b),
        ("4", None, ""),
        ("5", "", a),
    ]
    left = winnowing.fingerprint("one")
    right = winnowing.fingerprint("other")
    result = make_df(
        spark, pairs, columns(name=STRING, one=STRING, other=STRING)
    ).select(
        "name",
        F.round(winnowing.jaccard_similarity(left, right), 1),
        winnowing.fingerprint_digest(left) == winnowing.fingerprint_digest(right),
    )
    assert [row[1:] for row in rows_of(result)] == [
        (1, True),
        (0.3, False),
        (0, False),
        (1, True),
        (0, False),
    ]
