"""Tests for the built-in corpus queries on sample, messy and empty datasets."""

import random
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow
import pyarrow.parquet
import pytest

from forgelens.llm import queries
from tests.comparison import assert_same_rows

TABLES = ("documents", "pages", "labels", "benchmark")
NAMES = [query.__name__ for query in queries.QUERIES]


def write_transformed_dataset(source_dir, output_dir, transform):
    for name in TABLES:
        table = pyarrow.parquet.read_table(f"{source_dir}/{name}.parquet")
        transformed_table = pyarrow.Table.from_pylist(
            transform(table.to_pylist()), table.schema
        )
        pyarrow.parquet.write_table(transformed_table, output_dir / f"{name}.parquet")
    return str(output_dir)


def messed_up(rows):
    """Randomly replace non-ID values with nulls, empty values or values from other rows."""
    rng = random.Random(0)
    for row in rows:
        for column in list(row)[1:]:
            replacements = [
                None,
                type(row[column])(),
                *(other_row[column] for other_row in rows[:3]),
            ]
            row[column] = (
                rng.choice(replacements) if rng.random() < 0.25 else row[column]
            )
    return rows


@pytest.fixture(scope="module")
def folders(small, medium, tmp_path_factory):
    return {
        "sample": medium,
        "messy": write_transformed_dataset(
            small, tmp_path_factory.mktemp("messy"), messed_up
        ),
        "empty": write_transformed_dataset(
            small, tmp_path_factory.mktemp("empty"), lambda _: []
        ),
    }


@pytest.fixture(scope="module")
def answers(request, spark, folders):
    """Run the selected tests' queries concurrently, since a single query leaves cores idle."""

    def run_query(name, corpus):
        return getattr(queries, name)(spark, folders[corpus]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["corpus"]): pool.submit(run_query, **case)
            for case in selected_cases
        }


@pytest.mark.parametrize("corpus", ["sample", "messy", "empty"])
@pytest.mark.parametrize("name", NAMES)
def test_query_covers_all_input_ids_and_matches_reference_sql(
    answers, folders, name, corpus
):
    actual = answers[name, corpus].result()
    key_column = actual.column_names[0]
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{folders[corpus]}/{table}.parquet").create_view(
                table
            )
        expected_ids = connection.sql(
            f"SELECT {key_column} FROM {'pages' if key_column == 'page_id' else 'documents'}"
        )
        assert set(actual[key_column].to_pylist()) == {
            value for (value,) in expected_ids.fetchall()
        }
        if reference_sql := getattr(queries, f"{name.upper()}_SQL", None):
            assert_same_rows(actual, connection.sql(reference_sql).to_arrow_table())
