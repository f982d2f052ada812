"""Helpers for Hadoop-compatible file systems and date-partitioned files."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from datetime import date

import pyarrow
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forgelens.functions.json_text import JSON_PARSER_LIMITS

_CSV_DIALECT = {"header": "true", "escape": '"'}

# Fail fast on malformed JSON records, which would otherwise silently become rows of nulls.
READ_OPTIONS = {
    "parquet": {},
    "json": {"mode": "FAILFAST", **JSON_PARSER_LIMITS},
    "csv": {**_CSV_DIALECT, "multiLine": "true"},
    "text": {"lineSep": "\n"},
}

# Preserve microseconds in JSON and leading/trailing whitespace in CSV; the defaults drop them.
WRITE_OPTIONS = {
    "parquet": {"compression": "snappy"},
    "json": {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"},
    "csv": {
        **_CSV_DIALECT,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified absolute path, including its file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly under `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def rename(spark: SparkSession, folder: str, name: str, new_name: str) -> None:
    """Rename an entry in `folder`. The destination must not already exist."""
    fs, source_path = _get_fs_and_path(spark, f"{folder}/{name}")
    _, target_path = _get_fs_and_path(spark, f"{folder}/{new_name}")
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"cannot rename {name} to {new_name} in {folder}")


class TemporaryFolder:
    """A uniquely named directory under `parent`, deleted on application exit at the latest."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self._file_system, self._location = _get_fs_and_path(
            spark, f"{parent}/forgelens-{uuid.uuid4().hex}"
        )
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)
        self.path: str = self._file_system.makeQualified(self._location).toString()

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)

    def remove_entry(self, name: str) -> None:
        """Delete the named file or subdirectory."""
        self._file_system.delete(self._location.suffix(f"/{name}"), True)


def list_partition_dates(spark: SparkSession, root: str, day_column: str) -> list[date]:
    """Return the sorted dates of the `day_column=YYYY-MM-DD` partitions directly under `root`."""
    fs, hadoop_path = _get_fs_and_path(spark, root)
    names = (entry.getPath().getName() for entry in fs.listStatus(hadoop_path))
    parts = (name.partition("=") for name in names)
    return sorted(
        date.fromisoformat(day) for column, _, day in parts if column == day_column
    )


def read_date_partitions(
    spark: SparkSession,
    root: str,
    schema: StructType,
    day_column: str,
    days: Iterable[date] | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Read the partitions for `days` (default: all) without listing files in other partitions.

    Unpartitioned files must contain `day_column` as a data column.
    """
    reader = (
        spark.read.format(file_format)
        .schema(schema)
        .options(**READ_OPTIONS[file_format])
    )
    if days is None:
        return reader.load(root)
    requested_days = set(days)
    existing_days = list_partition_dates(spark, root, day_column)
    partition_paths = [
        f"{root}/{day_column}={day}" for day in existing_days if day in requested_days
    ]
    if partition_paths:
        return reader.option("basePath", root).load(partition_paths)
    if existing_days:
        return create_empty_df(spark, schema)
    return reader.load(root).where(col(day_column).isin(sorted(requested_days)))


def write_days(
    rows: DataFrame, root: str, day_column: str, file_format: str = "parquet"
) -> None:
    """Overwrite only the date partitions present in `rows` (dynamic partition overwrite)."""
    (
        rows.hint("rebalance", day_column)
        .write.format(file_format)
        .options(partitionOverwriteMode="dynamic", **WRITE_OPTIONS[file_format])
        .mode("overwrite")
        .partitionBy(day_column)
        .save(root)
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(*null_columns).limit(0)


def create_small_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType
) -> DataFrame:
    """Create a small DataFrame, such as job metadata, via Arrow to avoid a Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pyarrow.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
