"""The warehouse database for the raw log, staged events, marts and job state."""

from __future__ import annotations

import hashlib
import re
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from forgelens import schemas
from forgelens.schemas import DATE, struct
from forgelens.sources import folders
from forgelens.sources.tables import DatePartitionedTable, TableSpec, quote_sql_string


def build_event_table_spec(name: str, base_schema: StructType) -> TableSpec:
    """Build an event table spec, partitioned by date and clustered by repo for data skipping."""
    schema = struct(base_schema, event_date=DATE)
    return TableSpec(
        name, schema, "event_date", ("repo_name", "actor_login"), "created_at"
    )


RAW = build_event_table_spec("raw_events", schemas.RAW_EVENT)
STAGED = build_event_table_spec("staged_events", schemas.STAGED_EVENT)
REPO_MART = TableSpec(
    "most_active_repos", schemas.REPO_MART, "metric_date", ("weighted_activity_score",)
)
CONTRIBUTOR_MART = TableSpec(
    "human_vs_bot_activity",
    schemas.CONTRIBUTOR_MART,
    "activity_date",
    ("contributor_type",),
)


class Warehouse:
    """A database located at `root`. Its default name is derived from a hash of that path."""

    def __init__(
        self, spark: SparkSession, root: str, database: str | None = None
    ) -> None:
        self.spark = spark
        self.root = folders.qualify_path(spark, root)
        root_hash = hashlib.sha256(self.root.encode()).hexdigest()[:12]
        self.database = database or f"forgelens_{root_hash}"
        if not re.fullmatch(r"\w+", self.database):
            raise ValueError(f"{self.database!r} is not a plain database name")
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {quote_sql_string(self.root)}"
        )
        if database:
            location = unquote(spark.catalog.getDatabase(database).locationUri)
            if folders.qualify_path(spark, location) != self.root:
                raise ValueError(
                    f"the database {database} is at {location}, not at {self.root}"
                )
        self._opened: dict[str, DatePartitionedTable] = {}

    def table(self, spec: TableSpec) -> DatePartitionedTable:
        """Return the table for `spec`, creating it if it does not exist."""
        if spec.name not in self._opened:
            self._opened[spec.name] = DatePartitionedTable(
                self.spark, self.database, self.root, spec
            )
        return self._opened[spec.name]

    def declare(self) -> None:
        """Create the four core tables if they do not already exist."""
        for spec in (RAW, STAGED, REPO_MART, CONTRIBUTOR_MART):
            self._opened[spec.name] = DatePartitionedTable(
                self.spark, self.database, self.root, spec
            )

    @property
    def raw(self) -> DatePartitionedTable:
        """The flattened event log, which may contain duplicates."""
        return self.table(RAW)

    @property
    def staged(self) -> DatePartitionedTable:
        """Deduplicated, typed events with validity flags."""
        return self.table(STAGED)

    @property
    def repo_mart(self) -> DatePartitionedTable:
        """Daily rankings of the most active repositories."""
        return self.table(REPO_MART)

    @property
    def contributor_mart(self) -> DatePartitionedTable:
        """Daily human and bot activity metrics."""
        return self.table(CONTRIBUTOR_MART)
