"""Parquet catalog tables, partitioned by date and sorted within each file."""

from __future__ import annotations

import secrets
from collections import Counter
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    current_date,
    expr,
    lit,
    unix_date,
)
from pyspark.sql.types import StructType

from forgelens.schemas import DATE, struct
from forgelens.scratch import fits_broadcast_threshold
from forgelens.sources import folders

# The partition value that the catalog uses for null dates.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_EPOCH = date(1970, 1, 1)

# Maximum rows per task when writing date partitions unsplit. Larger ones are range-partitioned.
MAX_UNSPLIT_PARTITION_ROWS = 2_000_000


def quote_sql_string(text: str) -> str:
    """Quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _parse_partition_date(value: str) -> date | None:
    return None if value == _NULL_PARTITION else date.fromisoformat(value)


def list_partition_files(table_df: DataFrame) -> set[tuple[date, str]]:
    """Return (date, file name) pairs, excluding the null partition. Data files are immutable."""
    path_parts = (unquote(path).rsplit("/", 2)[1:] for path in table_df.inputFiles())
    files = (
        (_parse_partition_date(folder.partition("=")[2]), name)
        for folder, name in path_parts
    )
    return {(day, name) for day, name in files if day}


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and layout. The partition column, `day_column`, must be in `schema`.

    Files are sorted by `cluster_by`. If `spread_by` is set, large writes are also range-partitioned
    by date and `cluster_by`, with `spread_by` as a final key to split skewed values across files.
    """

    name: str
    schema: StructType
    day_column: str
    cluster_by: tuple[str, ...] = ()
    spread_by: str | None = None

    def for_safe_copy(self) -> TableSpec:
        """Return the spec of the pending table that stages new data during a rewrite."""
        return TableSpec(
            f"{self.name}_pending", struct(self.schema, saved_on=DATE), "saved_on"
        )


class DatePartitionedTable:
    """A date-partitioned catalog table, created on initialization if it does not exist.

    Plain Parquet has no transactions, so concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, database: str, root: str, spec: TableSpec
    ) -> None:
        self.spark = spark
        self.database = database
        self.root = root
        self.spec = spec
        self.name = f"{database}.{spec.name}"
        self.location = f"{root}/{spec.name}"
        if spark.catalog.tableExists(self.name):
            # A job may have failed between writing a partition and registering it in the catalog.
            spark.catalog.recoverPartitions(self.name)
        else:
            self._declare()

    def _declare(self) -> None:
        statement = (
            f"CREATE TABLE IF NOT EXISTS {self.name} ({self.spec.schema.toDDL()}) "
            f"USING parquet PARTITIONED BY ({self.spec.day_column})"
        )
        if folders.exists(self.spark, self.location):
            # Without a metastore, data files outlive their catalog entry, so re-register them.
            self.spark.sql(f"{statement} LOCATION {quote_sql_string(self.location)}")
            self.spark.catalog.recoverPartitions(self.name)
        else:
            self.spark.sql(statement)

    def read(self, days: Collection[date | None] | None = None) -> DataFrame:
        """Read the table from the catalog, optionally only the partitions for `days`."""
        df = self.spark.table(self.name).select(self.spec.schema.names)
        return df if days is None else self._within(df, days)

    def days(self) -> list[date]:
        """Return the sorted non-null partition dates, using only catalog metadata."""
        return sorted(self._partitions() - {None})

    def days_before(self, cutoff: date) -> list[date]:
        """Return the partition dates earlier than `cutoff`."""
        return [day for day in self.days() if day < cutoff]

    def read_files(
        self, files: Collection[tuple[date, str]], schema: StructType
    ) -> DataFrame:
        """Read specific data files, given in the format returned by `list_partition_files`."""
        paths = [
            f"{self.location}/{self.spec.day_column}={day}/{name}"
            for day, name in files
        ]
        if not paths:
            return folders.create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*sorted(paths))

    def append(self, rows: DataFrame) -> None:
        """Append `rows` to the table."""
        self._insert("INTO", self._laid_out(rows))

    def takes_whole_days(self, row_counts: Mapping[date | None, int]) -> bool:
        """Return whether unsplit date partitions keep tasks small and half the cores in use."""
        rows_per_task: Counter[int] = Counter()
        for day, row_count in row_counts.items():
            rows_per_task[
                ((day or _EPOCH) - _EPOCH).days % len(row_counts)
            ] += row_count
        balanced_task_rows = rows_per_task.total() / max(
            2, self.spark.sparkContext.defaultParallelism // 2
        )
        return (
            0
            < max(rows_per_task.values(), default=0)
            <= min(MAX_UNSPLIT_PARTITION_ROWS, balanced_task_rows)
        )

    def append_whole_days(
        self,
        rows: DataFrame,
        num_days: int,
        merge_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Append one sorted file per date. Use when the row counts satisfy `takes_whole_days`.

        This avoids sampling the input. `merge_fn` runs after repartitioning and can group by all
        columns without another shuffle.
        """
        partition_id = coalesce(unix_date(self.spec.day_column), lit(0))
        partitioned_df = rows.withColumn("_task", partition_id).repartitionById(
            num_days, "_task"
        )
        merged_df = (merge_fn(partitioned_df) if merge_fn else partitioned_df).select(
            self.spec.schema.names
        )
        sort_keys = [self.spec.day_column, *self.spec.cluster_by]
        self._insert("INTO", merged_df.sortWithinPartitions(*sort_keys))

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the whole table with `rows`. The table is unchanged if computing them fails."""
        written_days = self._overwrite(rows)
        self.drop_days(self._partitions() - written_days)

    def replace_days(self, rows: DataFrame, days: Collection[date]) -> None:
        """Overwrite the partitions for `days`, dropping any without new rows. Skip other dates."""
        if days:
            written_days = self._overwrite(self._within(rows, days))
            self.drop_days(set(days) - written_days)

    def consolidate(
        self,
        merge_fn: Callable[[DataFrame], DataFrame],
        days: Collection[date] | None = None,
        extra_rows: DataFrame | None = None,
    ) -> None:
        """Rewrite `days` (default: all) by applying `merge_fn` to their rows and any `extra_rows`.

        The result is staged in a pending table before any partition is overwritten, so a failure
        loses no data. The next call merges leftover pending rows back in. For recovery to be
        correct, `merge_fn` must return the same result when its output is unioned with its input.
        """
        pending_table = DatePartitionedTable(
            self.spark, self.database, self.root, self.spec.for_safe_copy()
        )
        is_resuming = bool(pending_table.days())
        if is_resuming and days is not None:
            pending_days = (
                pending_table.read().select(self.spec.day_column).distinct().collect()
            )
            days = {*days, *(day for (day,) in pending_days)}
        input_df = (
            self.read(days)
            if extra_rows is None
            else self.read(days).unionByName(extra_rows)
        )
        pending_table._insert(
            "INTO", merge_fn(input_df).withColumn("saved_on", current_date())
        )

        pending_df = pending_table.read().drop("saved_on")
        written_days = self._overwrite(
            merge_fn(pending_df) if is_resuming else pending_df
        )
        self.drop_days(
            (self._partitions() if days is None else set(days)) - written_days
        )
        pending_table.drop_days(pending_table.days())

    def drop_days(self, days: Collection[date | None]) -> None:
        """Drop the partitions for `days` and delete their data."""
        existing_days = self._partitions().intersection(days) if days else ()
        if not existing_days:
            return
        values = ["NULL" if day is None else f"'{day}'" for day in existing_days]
        partitions = [
            f"PARTITION ({self.spec.day_column} = {value})" for value in values
        ]
        if self.spark.catalog.getTable(self.name).tableType == "EXTERNAL":
            # Truncate first: dropping external partitions keeps their files, so rows could return.
            null_literals = ", ".join(["NULL"] * (len(self.spec.schema) - 1))
            for partition in partitions:
                self.spark.sql(
                    f"INSERT OVERWRITE {self.name} {partition} SELECT {null_literals} LIMIT 0"
                )
        self.spark.sql(
            f"ALTER TABLE {self.name} DROP IF EXISTS {', '.join(partitions)}"
        )

    def _within(self, rows: DataFrame, days: Collection[date | None]) -> DataFrame:
        column = self.spec.day_column
        date_literals = ", ".join(f"DATE '{day}'" for day in days if day)
        date_filter = (
            expr(f"{column} IN ({date_literals})") if date_literals else lit(False)
        )
        return rows.filter(
            date_filter | col(column).isNull() if None in days else date_filter
        )

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        rows = rows.select(self.spec.schema.names)
        sort_keys = [self.spec.day_column, *self.spec.cluster_by]
        if self.spec.spread_by and not fits_broadcast_threshold(rows):
            return rows.repartitionByRange(
                *sort_keys, self.spec.spread_by
            ).sortWithinPartitions(*sort_keys)
        # Rebalancing avoids sampling and produces a single file for any date that fits in one task.
        return rows.hint("rebalance", self.spec.day_column).sortWithinPartitions(
            *sort_keys
        )

    def _partitions(self) -> set[date | None]:
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return {
            _parse_partition_date(row.partition.split("=")[1]) for row in partition_rows
        }

    def _overwrite(self, rows: DataFrame) -> set[date | None]:
        """Replace the partitions present in `rows` once all are written, and return their dates."""
        partition_value = coalesce(
            col(self.spec.day_column).cast("string"), lit(_NULL_PARTITION)
        )
        observation = Observation()
        observed_df = self._laid_out(rows).observe(
            observation, collect_set(partition_value).alias("days")
        )
        self._insert("OVERWRITE", observed_df)
        return set(map(_parse_partition_date, observation.get["days"]))

    def _insert(self, mode: str, rows: DataFrame) -> None:
        # A job commit includes all task output under its attempt ID. The default ID of 0 would also
        # pick up files left by a killed job, causing duplicate rows on rerun.
        attempt_option = (
            f"'mapreduce.job.application.attempt.id' = '{1 + secrets.randbits(30)}'"
        )
        target = (
            f"{self.name} WITH (partitionOverwriteMode = 'dynamic', {attempt_option})"
        )
        rows.sparkSession.sql(
            f"INSERT {mode} {target} BY NAME SELECT * FROM {{rows}}", rows=rows
        )
        # Streaming micro-batches use a separate session, so refresh this one to see the new files.
        self.spark.catalog.refreshTable(self.name)
