"""Tests for each catalog query against its DuckDB reference SQL on normal, messy and empty tables.

The messy tables are read in a session whose time zone is far from UTC and that treats every input
as large, so the comparison covers both the small-input and large-input plans.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow
import pytest
from pyspark.sql import SparkSession

from forgelens.queries.catalog import QUERIES
from tests.comparison import assert_same_rows, run_sql

GUIDE = Path(__file__).parent.parent / "docs" / "queries.md"
WITH_SQL = [name for name, query in QUERIES.items() if query.sql]
WITHOUT_SQL = [name for name in QUERIES if name not in WITH_SQL]


@pytest.fixture(scope="module")
def answers(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[dict[tuple, Future]]:
    """Run the selected tests' queries concurrently, since a single query leaves cores idle."""
    messy_session = spark.newSession()
    messy_session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    messy_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    data_dirs = {
        name: request.getfixturevalue(name) for name in ("medium", "messy", "empty")
    }

    def run_query(name: str, dataset: str) -> pyarrow.Table:
        session = messy_session if dataset == "messy" else spark
        return QUERIES[name].run(session, data_dirs[dataset]).toArrow()

    selected = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    cases = dict.fromkeys((params["name"], params["dataset"]) for params in selected)
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", ["medium", "messy", "empty"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(request, answers, name, dataset):
    expected = run_sql(QUERIES[name].sql, request.getfixturevalue(dataset))
    assert expected.num_rows or dataset != "medium"
    assert_same_rows(answers[name, dataset].result(), expected)


@pytest.mark.parametrize("dataset", ["empty"])
@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_query_without_sql_accepts_empty_tables(answers, name, dataset):
    fixed_row_counts = {"daily_volume_forecast": 14}
    assert answers[name, dataset].result().num_rows == fixed_row_counts.get(name, 0)


@pytest.mark.parametrize("dataset", ["empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_is_documented_with_its_columns(answers, name, dataset):
    columns = ", ".join(answers[name, dataset].result().column_names)
    assert f"| `{name}` | {QUERIES[name].purpose} | {columns} |" in GUIDE.read_text()
