from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate, cycle
from random import Random

import pytest

from editlake.llm import mixing, queries
from tests.compare import rows_of
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    edge_case_rows,
    make_df,
    with_conflicting_columns,
)


def reference_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([5, 2, 1]))
    )
    capped = {}
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        remaining_budget = sum(sizes.values()) - sum(capped.values())
        shares = {
            name: remaining_budget * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        newly_capped = {
            name: 3 * sizes[name]
            for name, share in shares.items()
            if share > 3 * sizes[name]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def assert_meets_targets(allocation: list) -> None:
    by_source = defaultdict(list)
    for row in allocation:
        by_source[row.source].append(row)
    targets = reference_targets(
        {name: sum(row.size for row in rows) for name, rows in by_source.items()}
    )
    for name, rows in by_source.items():
        assert [(row.source_size, row.target) for row in rows] == [
            (sum(row.size for row in rows), pytest.approx(targets[name]))
        ] * len(rows)
        assert abs(sum(row.taken for row in rows) - targets[name]) <= max(
            row.size for row in rows
        )
        use_counts = [row.uses for row in rows if row.size] or [0]
        assert max(use_counts) <= min(min(use_counts) + 1, 3)
    assert (
        0
        <= sum(row.taken - row.size for row in allocation)
        < max(row.size for row in allocation)
    )


@pytest.fixture(scope="module")
def lopsided() -> list[tuple]:
    rng = Random(1)
    counts = {
        "a": 4,
        "B": 25,
        "hot": 500,
        "é": 150,
        "～": 40,
        "\U0001f332": 60,
        None: 90,
    }
    sources = [name for name, count in counts.items() for _ in range(count)]
    rows = [
        (n, "word " * rng.randrange(30), None, name) for n, name in enumerate(sources)
    ]
    return [*rows, rows[0], rows[0], (None, None, None, "wordless")]


def test_allocation_meets_capped_targets_regardless_of_partitioning(
    spark, lopsided, small_hot_keys
):
    plans = [
        mixing.plan_mixture(
            make_df(spark, lopsided).repartition(n), queries.SOURCE_WEIGHTS
        )
        for n in (1, 5)
    ]
    allocation = plans[0].allocation().collect()
    assert len(allocation) == len(lopsided)
    assert_meets_targets(allocation)
    assert Counter(allocation) == Counter(plans[1].allocation().collect())


def test_sources_are_interleaved_in_target_proportions(spark, lopsided, small_hot_keys):
    plan = mixing.plan_mixture(
        make_df(spark, lopsided),
        mixing.weights_by_name({"hot": 3, None: 1}),
        budget_share=0.5,
    )
    mixture = plan.documents().collect()
    sizes = [len(row.text.split()) for row in mixture]
    assert {row.source for row in mixture} == {"hot", None}
    assert [row.word_offset for row in mixture] == [0, *accumulate(sizes)][:-1]
    assert (
        mixture[-1].word_offset
        < sum(len((row[1] or "").split()) for row in lopsided) / 2
        <= sum(sizes)
    )
    imbalance = accumulate(
        Fraction(size, 3) if row.source == "hot" else -size
        for row, size in zip(mixture, sizes)
    )
    assert max(map(abs, imbalance)) <= max(sizes)
    first_epoch_ids = [
        row.doc_id for row in mixture if row.source is None and row.epoch == 0
    ]
    assert first_epoch_ids != sorted(first_epoch_ids)


def test_allocates_edge_case_rows_and_preserves_columns(spark):
    plan = mixing.plan_mixture(
        with_conflicting_columns(make_df(spark, edge_case_rows())),
        queries.SOURCE_WEIGHTS,
    )
    allocation = plan.allocation().collect()
    mixture = plan.documents().collect()
    assert_meets_targets(allocation)
    assert Counter(row.doc_id for row in mixture) == Counter(
        row.doc_id for row in allocation for _ in range(row.uses)
    )
    assert all(
        row[name] == name for row in mixture for name in CONFLICTING_COLUMN_NAMES
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_corpus_without_words_produces_empty_mixture(spark, rows):
    plan = mixing.plan_mixture(make_df(spark, rows), queries.SOURCE_WEIGHTS)
    assert rows_of(plan.allocation()) == [
        (doc_id, 0, 0, 0.0, 0, None, 0) for doc_id, _ in rows
    ]
    assert plan.documents().isEmpty()


def test_sample_corpus_meets_targets(spark, data_root):
    assert_meets_targets(
        queries.source_mixture(spark, str(data_root / "sf0.01")).collect()
    )
