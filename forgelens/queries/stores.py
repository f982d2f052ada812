"""Temporary storage for queries that write data."""

from __future__ import annotations

import atexit

from pyspark.sql import SparkSession

from forgelens.jobs.raw_table import import_log
from forgelens.scratch import new_scratch_path
from forgelens.sources.dataset import Dataset
from forgelens.sources.lake import Lake
from forgelens.sources.star_files import StarFiles
from forgelens.sources.warehouse import Warehouse

_scratch_warehouses: list[Warehouse] = []


def create_empty_lake(spark: SparkSession, file_format: str = "parquet") -> Lake:
    """Create an empty data lake in a scratch directory."""
    return Lake(spark, new_scratch_path(spark, "lake"), file_format)


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty scratch warehouse and register it for cleanup."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    _scratch_warehouses.append(warehouse)
    return warehouse


@atexit.register
def drop_scratch_warehouses() -> None:
    """Drop the `create_empty_warehouse` databases, whose catalog entries may outlive their files.

    Runs at interpreter exit. Call it explicitly before stopping a session that has a metastore.
    """
    while _scratch_warehouses:
        warehouse = _scratch_warehouses.pop()
        if warehouse.spark.sparkContext._jsc is not None:
            warehouse.spark.sql(f"DROP DATABASE IF EXISTS {warehouse.database} CASCADE")


def create_loaded_warehouse(data: Dataset) -> Warehouse:
    """Create a warehouse and load the dataset's raw log into its raw table."""
    warehouse = create_empty_warehouse(data.spark)
    import_log(warehouse.raw, data.raw_events())
    return warehouse


def create_star_exports(data: Dataset) -> StarFiles:
    """Export the dataset's star counts to CSV and return the files."""
    files = StarFiles(data.spark, new_scratch_path(data.spark, "stars"))
    files.write(data.repo_stars())
    return files
