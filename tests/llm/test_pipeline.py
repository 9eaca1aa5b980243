"""End-to-end pipeline tests on a synthetic corpus with injected defects."""

from pathlib import Path
from random import Random

import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from editlake.llm.queries import table
from editlake.sources.scratch import materialize
from tests.builders import write_input_file
from tests.compare import rows_of
from tests.llm.corpus import (
    BENCHMARK,
    CONFLICTING_COLUMN_NAMES,
    DOCUMENTS,
    LABELS,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
    random_words,
)
from tests.test_executor_loss import simulate_executor_loss

TOXIC = set(range(0, 200, 10))
FOOTER = "Subscribe to our letter."
EXACT_COPY, NEAR_COPY, LEAK = 200, 201, 202


def write_data_dir(
    data_dir: Path, documents: list[tuple], labels: list[tuple], benchmark: list[tuple]
) -> str:
    tables = {
        "documents": (documents, DOCUMENTS),
        "labels": (labels, LABELS),
        "benchmark": (benchmark, BENCHMARK),
    }
    for name, (rows, schema) in tables.items():
        write_input_file(
            data_dir / f"{name}.parquet",
            [dict(zip(schema.names, row)) for row in rows],
            schema,
        )
    return str(data_dir)


def run_stages(spark, docs, data_dir: str) -> list:
    results = []
    for name, stage in corpus_pipeline.STAGES:
        results.append(
            materialize(stage(spark, results[-1] if results else docs, data_dir), name)
        )
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    return results


@pytest.fixture(scope="module")
def planted(tmp_path_factory) -> str:
    rng = Random(1)
    vocabulary = random_words(rng, 400)
    benchmark_text = random_text(rng, 30)
    texts = [
        " ".join(rng.choices(vocabulary, k=120) + ["grobby snarvel"] * (n in TOXIC))
        for n in range(200)
    ]
    texts += [
        texts[1],
        f"{texts[2]} indeed",
        f"{' '.join(rng.choices(vocabulary, k=90))} {benchmark_text}",
    ]
    texts = [text + f"\n{FOOTER}" * (n % 3 == 0) for n, text in enumerate(texts)]
    rows = [(n, text, "aa", f"s{n % 7}", len(text)) for n, text in enumerate(texts)]
    labels = [(n, int(n in TOXIC)) for n in range(170)]
    return write_data_dir(
        tmp_path_factory.mktemp("planted"), rows, labels, [(1, benchmark_text)]
    )


@pytest.fixture(scope="module")
def stage_results(spark, planted) -> list[list[tuple]]:
    return list(
        map(rows_of, run_stages(spark, table(spark, planted, "documents"), planted))
    )


def test_each_stage_removes_only_its_target_defects(stage_results):
    non_toxic_ids, stripped_ids, deduplicated_ids, decontaminated_ids, mixture_ids = (
        {row[0] for row in rows} for rows in stage_results
    )
    assert non_toxic_ids == stripped_ids == set(range(203)) - TOXIC
    assert not any(
        FOOTER in text or n_chars != len(text)
        for _, text, _, _, n_chars in stage_results[1]
    )
    assert (stripped_ids - deduplicated_ids, deduplicated_ids - decontaminated_ids) == (
        {EXACT_COPY, NEAR_COPY},
        {LEAK},
    )
    assert mixture_ids < decontaminated_ids and len(stage_results[-1]) == len(
        decontaminated_ids
    )


def test_output_is_unchanged_after_repeated_shuffle_loss(
    spark, planted, stage_results, monkeypatch
):
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: (
            simulate_executor_loss(spark),
            original_write(writer, path),
        ),
    )
    assert rows_of(corpus_pipeline.run(spark, planted)) == stage_results[-1]


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_all_stages_handle_edge_cases_and_empty_tables(spark, tmp_path, rows):
    data_dir = write_data_dir(
        tmp_path, rows, [(None, 1), (1, None)][: len(rows)], [(None, None)][: len(rows)]
    )
    results = run_stages(
        spark, with_conflicting_columns(table(spark, data_dir, "documents")), data_dir
    )
    assert [result.count() for result in results[:-1]] == (
        [13, 13, 10, 10] if rows else [0] * 4
    )
    assert all(
        row[name] == name
        for row in results[-1].collect()
        for name in CONFLICTING_COLUMN_NAMES
    )
