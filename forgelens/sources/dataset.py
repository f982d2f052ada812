"""A directory of Parquet input tables, each stored under `<name>.parquet` or `<name>`.

A warehouse directory also works for queries that need only the raw log or the marts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from forgelens import schemas
from forgelens.session import apply_defaults
from forgelens.sources import folders
from forgelens.sources.archive import Archive
from forgelens.sources.tables import TableSpec


class Dataset:
    """Typed readers for the input tables. Construction applies defaults to unset Spark configs."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = apply_defaults(spark)
        self.folder = folder

    def _path(self, table_name: str) -> str:
        base_path = f"{self.folder}/{table_name}"
        return (
            f"{base_path}.parquet"
            if folders.exists(self.spark, f"{base_path}.parquet")
            else base_path
        )

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(table_name))

    def stored(self, spec: TableSpec) -> DataFrame | None:
        """Read a job's output table from this directory, or return None if it was not written."""
        path = f"{self.folder}/{spec.name}"
        if not folders.list_names(self.spark, path):
            return None
        return (
            self.spark.read.schema(spec.schema).parquet(path).select(spec.schema.names)
        )

    def archive(self) -> Archive:
        """Return a reader for the daily shards of nested events."""
        return Archive(self.spark, self._path("archive_events"))

    def archive_lines(self) -> DataFrame:
        """Read shards delivered as numbered lines of JSON text."""
        return self._read("archive_lines", schemas.ARCHIVE_LINE)

    def raw_events(self) -> DataFrame:
        """Read the flattened event log from previous loads, including duplicates."""
        return self._read("raw_events", schemas.RAW_EVENT)

    def repo_stars(self) -> DataFrame:
        """Read star counts by repository name and fetch date."""
        return self._read("repo_stars", schemas.REPO_STARS)

    def actor_flags(self) -> DataFrame:
        """Read the account bot flags reported by the source platform."""
        return self._read("actor_flags", schemas.ACTOR_FLAG)

    def repo_metadata(self) -> DataFrame:
        """Read the latest repository metadata snapshot, with one row per repository ID."""
        return self._read("repo_metadata", schemas.REPO_METADATA)

    def repo_watchlists(self) -> DataFrame:
        """Read the repositories that dashboard users follow."""
        return self._read("repo_watchlists", schemas.REPO_WATCHLIST)
