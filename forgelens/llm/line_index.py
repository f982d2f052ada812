"""A persistent index of line hashes, stored as levels of sorted runs.

A run is a Parquet table bucketed and sorted by `line_hash`, so a sort-merge join with a batch
shuffles only the batch. Each hash is in only one active run. Runs are immutable and become visible
only once complete, so a job that fails at any point can safely be rerun.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forgelens.sources import folders

_INDEX_SCHEMA = "line_hash binary, owner bigint"
_RUN_NAME_PATTERN = re.compile(
    r"level-(\d+)-batches-(\d+)-(\d+)-buckets-(\d+)-[0-9a-f]+"
)


@dataclass(frozen=True)
class SortedRun:
    """A run of the hashes first seen in batches `first` through `last`."""

    path: str
    level: int
    first: int
    last: int
    buckets: int

    def replaces(self, other: SortedRun) -> bool:
        """Return whether `other` was compacted into this run."""
        return (
            self.level > other.level
            and self.first <= other.first
            and other.last <= self.last
        )


class LineIndex:
    """Maps each line hash to its `owner`: the largest `doc_id` with that line in its first batch.

    When a level reaches `fanout` runs, they are compacted into one run at the next level. After
    n batches there are O(log n) runs, and each hash has been rewritten O(log n) times.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        buckets: int | None = None,
        fanout: int = 3,
    ) -> None:
        if fanout < 2:
            raise ValueError("fanout must be at least 2")
        self.spark = spark
        self.folder = folders.qualify_path(spark, folder)
        self.fanout = fanout
        runs = self.runs()
        default_buckets = (
            runs[-1].buckets
            if runs
            else int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        self.buckets = buckets or default_buckets

    def add(self, lines: DataFrame) -> DataFrame:
        """Index a batch of `line_hash` and `doc_id` rows; return new hashes with their `owner`."""
        runs = self.runs()
        new_hashes = (
            lines.groupBy("line_hash")
            .agg(F.max("doc_id").cast("bigint").alias("owner"))
            .repartition(self.buckets, "line_hash")
        )
        for run in runs:
            new_hashes = new_hashes.join(
                self._read_bucketed(run).hint("merge"), "line_hash", "left_anti"
            )
        batch_id = runs[-1].last + 1 if runs else 0
        new_run = self._write(new_hashes, 0, batch_id, batch_id)
        self.compact()
        return self._read([new_run])

    def compact(self) -> None:
        """Merge the runs of every level that has at least `fanout` runs."""
        level = 0
        while runs := [run for run in self.runs() if run.level >= level]:
            level_runs = [run for run in runs if run.level == level]
            level += 1
            if len(level_runs) >= self.fanout:
                merged = self._read(level_runs).repartition(self.buckets, "line_hash")
                self._write(merged, level, level_runs[0].first, level_runs[-1].last)

    def owners_of(self, hashes: DataFrame) -> DataFrame:
        """Return each indexed `line_hash` in `hashes` with its `owner`."""
        keys = (
            hashes.select("line_hash").distinct().repartition(self.buckets, "line_hash")
        )
        matches = [
            keys.join(self._read_bucketed(run).hint("merge"), "line_hash")
            for run in self.runs()
        ]
        return reduce(DataFrame.union, matches, self._read([]))

    def runs(self) -> list[SortedRun]:
        """Return the active runs, oldest first."""
        complete = self._complete_runs()
        return [
            run
            for run in complete
            if not any(other.replaces(run) for other in complete)
        ]

    def replaced_runs(self) -> list[SortedRun]:
        """Return runs superseded by compaction, which can be deleted once no job reads them."""
        active_runs = self.runs()
        return [run for run in self._complete_runs() if run not in active_runs]

    def _complete_runs(self) -> list[SortedRun]:
        matches = map(
            _RUN_NAME_PATTERN.fullmatch, folders.list_names(self.spark, self.folder)
        )
        runs = [
            SortedRun(f"{self.folder}/{match[0]}", *map(int, match.groups()))
            for match in matches
            if match
            and folders.exists(self.spark, f"{self.folder}/{match[0]}/_SUCCESS")
        ]
        return sorted(runs, key=lambda run: run.first)

    def _write(self, owners: DataFrame, level: int, first: int, last: int) -> SortedRun:
        name = f"level-{level}-batches-{first}-{last}-buckets-{self.buckets}-{uuid.uuid4().hex[:8]}"
        run = SortedRun(f"{self.folder}/{name}", level, first, last, self.buckets)
        with self._passing_table() as table:
            writer = owners.write.bucketBy(self.buckets, "line_hash").sortBy(
                "line_hash"
            )
            writer.saveAsTable(table, format="parquet", path=run.path)
        return run

    def _read(self, runs: Sequence[SortedRun]) -> DataFrame:
        if not runs:
            return folders.create_empty_df(
                self.spark, StructType.fromDDL(_INDEX_SCHEMA)
            )
        return self.spark.read.schema(_INDEX_SCHEMA).parquet(
            *[run.path for run in runs]
        )

    def _read_bucketed(self, run: SortedRun) -> DataFrame:
        with self._passing_table() as table:
            self.spark.sql(
                f"CREATE TABLE {table} ({_INDEX_SCHEMA}) USING parquet"
                f" CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {run.buckets} BUCKETS"
                " LOCATION {path}",
                path=run.path,
            )
            return self.spark.table(table)

    @contextmanager
    def _passing_table(self) -> Iterator[str]:
        """Yield a name for an external table that is dropped on exit.

        Bucketing can only be declared through the catalog.
        """
        name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
