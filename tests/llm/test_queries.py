"""Tests that queries match their reference SQL and that native operators have no Python nodes in their query plans."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from editlake.llm import queries, statements
from tests.compare import assert_same_rows, run_sql

SQL_BY_QUERY = {
    queries.texts_without_boilerplate: statements.TEXTS_WITHOUT_BOILERPLATE_SQL,
    queries.repeated_passages: statements.REPEATED_PASSAGES_SQL,
    queries.benchmark_overlap: statements.BENCHMARK_OVERLAP_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, data_root, query):
    assert_same_rows(
        query(spark, str(data_root / "sf0.01")),
        run_sql(data_root / "sf0.01", SQL_BY_QUERY[query]),
    )


@pytest.mark.parametrize(
    "query", [queries.texts_without_boilerplate, queries.source_mixture]
)
def test_plans_have_no_python_nodes_or_cross_joins(
    spark, data_root, monkeypatch, capsys, query
):
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: (writer._df.explain(), original_write(writer, path)),
    )
    query(spark, str(data_root / "sf0.001")).explain()
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD|Cartesian|NestedLoop", capsys.readouterr().out
    )
