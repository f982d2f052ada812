"""Tests for date-partitioned catalog tables."""

from itertools import pairwise
from pathlib import Path

import pyarrow.parquet
import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from forgelens.jobs.raw_table import import_log
from forgelens.schemas import BIGINT, DATE, struct
from forgelens.sources.tables import TableSpec
from forgelens.sources.warehouse import Warehouse
from tests.builders import event, list_input_files, create_df, march, values

NUMBERS = TableSpec("numbers", struct(day=DATE, n=BIGINT), "day", ("n",))


def rows(spark, *pairs):
    return create_df(
        spark, [(day and march(day), n) for day, n in pairs], NUMBERS.schema
    )


@pytest.fixture(params=["declared here", "found on disk"])
def table(request, spark, warehouse):
    table = warehouse.table(NUMBERS)
    table.append(rows(spark, (1, 10), (2, 20), (3, 30), (None, 40)))
    if request.param == "found on disk":
        return Warehouse(spark, warehouse.root, f"{warehouse.database}_later").table(
            NUMBERS
        )
    return table


def read_persisted_rows(table):
    """Reopen the table from disk, as a new session would, and return its `n` values."""
    reopened_warehouse = Warehouse(
        table.spark, table.root, f"{table.database}_reopened"
    )
    return values(reopened_warehouse.table(NUMBERS).read(), "n")


def test_null_dates_are_stored_in_separate_partition(table):
    assert table.days() == [march(1), march(2), march(3)]
    assert values(table.read([march(2), None]), "n") == [20, 40]
    assert table.read([]).isEmpty()


def test_replace_overwrites_all_existing_rows(spark, table):
    table.replace(rows(spark, (2, 21), (9, 90)))
    assert values(table.read(), "n") == read_persisted_rows(table) == [21, 90]


def test_replace_with_empty_dataframe_truncates_table(spark, table):
    table.replace(rows(spark))
    assert values(table.read(), "n") == read_persisted_rows(table) == []


def test_replace_days_overwrites_only_given_partitions(spark, table):
    original_files = list_input_files(table.read(), "day=2024-03-01")
    table.replace_days(rows(spark, (1, 11), (2, 21)), [march(2), march(3)])
    assert values(table.read(), "n") == read_persisted_rows(table) == [10, 21, 40]
    assert list_input_files(table.read(), "day=2024-03-01") == original_files != set()


def test_failed_replace_preserves_existing_rows(spark, table):
    failing_df = spark.range(3).select(
        lit(march(1)).alias("day"),
        when(col("id") < 2, col("id")).otherwise(raise_error("bad row")).alias("n"),
    )
    with pytest.raises(Exception, match="bad row"):
        table.replace(failing_df)
    assert values(table.read(), "n") == [10, 20, 30, 40]


def test_append_does_not_commit_orphaned_task_output(spark, table):
    # Simulate the output of a job killed between task commit and job commit.
    orphaned_path = f"{table.location}/_temporary/0/task_202403010000_0001_m_000000"
    rows(spark, (4, 40)).write.partitionBy("day").parquet(orphaned_path)
    table.append(rows(spark, (4, 40)))
    assert values(table.read([march(4)]), "n") == [40]


def test_files_are_sorted_by_cluster_columns(spark, warehouse, tmp_path):
    warehouse.table(NUMBERS).append(rows(spark, *[(1, n * 7 % 50) for n in range(50)]))
    (file,) = Path(tmp_path).rglob("day=2024-03-01/*.parquet")
    assert pyarrow.parquet.ParquetFile(file).read()["n"].to_pylist() == list(range(50))


def test_large_partition_is_split_into_files_by_repo_name_range(
    spark, warehouse, tmp_path, as_if_large
):
    repo_names = [f"repo{n * 7 % 200:03}" for n in range(200)] + ["repo100"] * 400
    timestamps = (f"2024-03-01 12:{n // 60:02}:{n % 60:02}" for n in range(600))
    rows = [
        event(ts, repo_name=name)
        for ts, name in zip(timestamps, repo_names, strict=True)
    ]
    import_log(warehouse.raw, create_df(spark, rows))
    files = map(
        pyarrow.parquet.ParquetFile, Path(tmp_path).rglob("event_date=*/*.parquet")
    )
    names_per_file = [file.read()["repo_name"].to_pylist() for file in files]
    ranges = sorted((min(names), max(names)) for names in names_per_file)
    assert all(
        prev_range[-1] <= next_range[0] for prev_range, next_range in pairwise(ranges)
    )
    assert sum("repo100" in names for names in names_per_file) >= 3


def test_declare_is_idempotent(spark, warehouse):
    warehouse.declare()
    warehouse.raw.append(create_df(spark, [{"id": "1"}], warehouse.raw.spec.schema))
    warehouse.declare()
    assert len(spark.catalog.listTables(warehouse.database)) == 4
    assert spark.table(warehouse.raw.name).count() == 1


def test_opening_table_recovers_unregistered_partitions(spark, warehouse):
    location = warehouse.table(NUMBERS).location
    rows(spark, (1, 10)).write.mode("append").partitionBy("day").parquet(location)
    assert Warehouse(spark, warehouse.root).table(NUMBERS).days() == [march(1)]


def test_warehouse_path_allows_spaces_and_quotes(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path / "ada's data")).table(NUMBERS)
    table.append(rows(spark, (1, 10)))
    assert read_persisted_rows(table) == [10]


def test_rejects_invalid_database_name(spark, tmp_path):
    with pytest.raises(ValueError, match="plain database name"):
        Warehouse(spark, str(tmp_path), "a; b")


def test_rejects_database_location_mismatch(spark, warehouse, tmp_path):
    with pytest.raises(ValueError, match="not at"):
        Warehouse(spark, str(tmp_path / "elsewhere"), warehouse.database)
