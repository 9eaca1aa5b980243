"""Tests that every document operator handles nulls, extreme texts, duplicates, column name conflicts and empty input."""

from collections import Counter

import pytest
from pyspark.sql import DataFrame

from editlake.llm import (
    boilerplate,
    decontamination,
    language,
    licences,
    near_duplicates,
    substrings,
    toxicity,
)
from editlake.llm.winnowing import fingerprint
from tests.llm.corpus import (
    BENCHMARK,
    CONFLICTING_COLUMN_NAMES,
    LABELS,
    edge_case_rows,
    make_df,
    with_conflicting_columns,
)


def score_toxicity(docs: DataFrame) -> DataFrame:
    labels = make_df(
        docs.sparkSession,
        [(1, 0), (5, 1), (5, 0), (6, 0), (7, None), (None, 1), (99, 1)],
        LABELS,
    )
    return docs.withColumn(
        "in_range", toxicity.train_toxicity(docs, labels).score().between(0, 1)
    )


def find_contamination(docs: DataFrame) -> DataFrame:
    items = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, "unheard of"),
        (4, "twice over"),
        (4, "twice over"),
    ]
    return decontamination.find_contamination(
        docs, make_df(docs.sparkSession, items, BENCHMARK), shard_chars=15
    )


# Operator name -> (operator, expected output columns for a null text).
OPERATORS = {
    "toxicity": (score_toxicity, {"in_range": True}),
    "fingerprints": (
        lambda docs: docs.withColumn("marks", fingerprint("text")),
        {"marks": {"hashes": [], "positions": []}},
    ),
    "licences": (
        lambda docs: licences.train_licence_scanner(docs).scan(docs),
        {"licence": "none", "families": [], "findings": [], "n_paragraphs": 0},
    ),
    "lines": (boilerplate.remove_boilerplate, {"n_lines": 0, "n_removed_lines": 0}),
    "substrings": (
        substrings.remove_repeats,
        {"n_words": 0, "n_removed": 0, "spans": []},
    ),
    "contamination": (
        find_contamination,
        {"n_words": 0, "n_hit": 0, "items": [], "contaminated": False},
    ),
    "language": (
        lambda docs: language.train_language_model(docs, max_snippets=200).identify(
            docs
        ),
        {"lang_pred": "und", "score": 0.0, "rejected": True},
    ),
    "near duplicates": (
        lambda docs: near_duplicates.find_near_duplicates(docs).labelled(),
        {"class_id": 1, "class_size": 3},
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_edge_case_rows_and_input_columns(spark, name):
    operator, expected_for_null = OPERATORS[name]
    rows = (
        operator(with_conflicting_columns(make_df(spark, edge_case_rows())))
        .toArrow()
        .to_pylist()
    )
    assert Counter(tuple(row.values())[:5] for row in rows) == Counter(edge_case_rows())
    assert all(
        row[column] == column for row in rows for column in CONFLICTING_COLUMN_NAMES
    )
    assert all(
        row[column] is not None
        for row in rows
        for column in expected_for_null.keys() - {"class_id"}
    )
    assert [
        {column: row[column] for column in expected_for_null}
        for row in rows
        if row["text"] is None
    ] == [expected_for_null] * 2


@pytest.mark.parametrize("count", [0, 1])
@pytest.mark.parametrize("name", OPERATORS)
def test_handles_empty_or_null_input_and_overwrites_existing_output_columns(
    spark, name, count
):
    operator, output_columns = OPERATORS[name]
    docs = make_df(spark, [(1, None)] * count).selectExpr(
        "*", *(f"'old' AS {column}" for column in output_columns)
    )
    result = operator(docs)
    assert len(result.collect()) == count
    assert all(result.columns.count(column) == 1 for column in output_columns)
