"""Test that every plan matches its SQL statement, if it has one, and handles empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from editlake.operators import skew
from editlake.plans.catalog import PLANS
from editlake.plans.statements import has_statement, load_statement
from tests.compare import assert_same_rows, rows_of, run_sql

PLANS_WITH_SQL = [name for name in PLANS if has_statement(name)]
ONE_ROW_WHEN_EMPTY = {
    "feed_to_dashboard": (0, 0, 0, 0, 0, 0, 0, None, None),
    "approx_unique_articles": (None, 0, 0, 0),
}


@pytest.fixture(scope="class")
def result_of(request, spark, data_dir):
    """Run the plans selected for a test class concurrently, since a single plan leaves most cores idle."""
    plan_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    futures = {
        name: pool.submit(
            lambda plan: plan(spark, str(data_dir)).toArrow(), PLANS[name]
        )
        for name in plan_names
    }
    yield lambda name: futures[name].result()
    pool.shutdown(cancel_futures=True)


def test_every_plan_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert set(re.findall(r"\*\*`(\w+)`\*\*", query_docs)) == set(PLANS)


@pytest.mark.parametrize(
    ("name", "order"),
    [
        ("minute_series", "minute"),
        ("merged_articles", "total_edits DESC, article_title NULLS FIRST"),
        ("merged_servers", "edit_count DESC, wiki_language"),
    ],
)
def test_plan_returns_rows_in_expected_order(spark, crowded_dir, name, order):
    expected = run_sql(crowded_dir, f"FROM ${{{name}}} ORDER BY {order}")
    assert (
        PLANS[name](spark, str(crowded_dir)).toArrow().to_pylist()
        == expected.to_pylist()
    )


class TestSuppliedTables:
    @pytest.fixture(scope="class")
    @classmethod
    def data_dir(cls, data_root):
        return data_root / "sf0.01"

    @pytest.mark.parametrize("name", PLANS_WITH_SQL)
    def test_plan_matches_sql(self, result_of, data_dir, name):
        assert_same_rows(result_of(name), run_sql(data_dir, load_statement(name)))


class TestTiesNullsAndCopies:
    @pytest.fixture(scope="class")
    @classmethod
    def data_dir(cls, crowded_dir):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(skew, "MIN_HOT_ROWS", 10)
            yield crowded_dir

    @pytest.mark.parametrize("name", PLANS_WITH_SQL)
    def test_plan_matches_sql(self, result_of, data_dir, name):
        expected = run_sql(data_dir, load_statement(name))
        assert expected.num_rows > 0
        assert_same_rows(result_of(name), expected)


class TestEmptyTables:
    @pytest.fixture(scope="class")
    @classmethod
    def data_dir(cls, crowded_dir, tmp_path_factory):
        empty_dir = tmp_path_factory.mktemp("empty")
        for path in crowded_dir.iterdir():
            pq.write_table(pq.read_table(path).slice(0, 0), empty_dir / path.name)
        return empty_dir

    @pytest.mark.parametrize("name", PLANS)
    def test_plan_handles_empty_input(self, result_of, data_dir, name):
        if has_statement(name):
            assert_same_rows(result_of(name), run_sql(data_dir, load_statement(name)))
        else:
            assert rows_of(result_of(name)) == (
                [ONE_ROW_WHEN_EMPTY[name]] if name in ONE_ROW_WHEN_EMPTY else []
            )
