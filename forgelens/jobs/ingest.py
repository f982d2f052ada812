"""Ingest archive shards into the lake and the raw table."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime
from functools import partial, reduce
from operator import attrgetter
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from forgelens.concurrency import run_concurrently
from forgelens.days import DayRange, utc_now
from forgelens.functions.events import TRACKED_TYPES
from forgelens.jobs.raw_table import LOAD_MODES
from forgelens.plans.flatten import limit_per_day, flatten_events, matches_ingest_filter
from forgelens.plans.json_lines import ACCEPTED, QUARANTINED, STATUSES, validate_lines
from forgelens.schemas import BIGINT, DATE, FLAT_EVENT, STRING, struct
from forgelens.scratch import (
    fits_broadcast_threshold,
    materialize,
    materialize_measured,
    short_lived_scratch,
)
from forgelens.sources import folders
from forgelens.sources.archive import Archive
from forgelens.sources.lake import Lake, format_partition_dir
from forgelens.sources.tables import DatePartitionedTable

log = logging.getLogger(__name__)

Result = TypeVar("Result")

PROCESSED = "processed"
EMPTY = "empty"
FAILED = "failed"

_RESULT_SCHEMA = struct(
    shard_date=DATE, status=STRING, rows_ingested=BIGINT, lake_folder=STRING
)


@dataclass(frozen=True)
class DayIngestResult:
    """Ingestion result for one day: processed, empty, or failed (missing or unreadable shard)."""

    shard_date: date
    status: str
    rows_ingested: int = 0
    lake_folder: str | None = None


@dataclass(frozen=True)
class IngestReport:
    """Per-day results of an ingestion run."""

    outcomes: Sequence[DayIngestResult]
    lake_root: str | None

    def days(self, status: str) -> list[date]:
        """Return the dates with the given `status`."""
        return [
            outcome.shard_date for outcome in self.outcomes if outcome.status == status
        ]

    @property
    def status(self) -> str:
        """'success' if no day failed, 'failed' if all did, else 'partial'."""
        failures = len(self.days(FAILED))
        if not failures:
            return "success"
        return FAILED if failures == len(self.outcomes) else "partial"

    def summary(self) -> dict[str, object]:
        """Return the run's totals as a JSON-serializable dict."""
        written_folders = [
            outcome.lake_folder for outcome in self.outcomes if outcome.lake_folder
        ]
        return {
            "status": self.status,
            "rows_ingested": sum(outcome.rows_ingested for outcome in self.outcomes),
            "days_processed": len(self.days(PROCESSED)),
            "days_failed": len(self.days(FAILED)),
            "lake_locations": [
                f"{self.lake_root}/{folder}" for folder in written_folders
            ],
        }

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the results as a DataFrame with one row per day."""
        rows = map(attrgetter(*_RESULT_SCHEMA.names), self.outcomes)
        return folders.create_small_df(spark, rows, _RESULT_SCHEMA)


@dataclass(frozen=True)
class ShardIngest:
    """Flattens tracked events from daily shards and writes them to a lake and a raw table.

    Attributes:
        lake: Target lake. Each processed day overwrites its partition. None disables this write.
        raw: Target raw table for the same rows. None disables this write.
        mode: Write mode for the raw table: 'append', 'merge' or 'replace'.
        limit: Maximum number of events per shard, for trial runs. None or 0 means no limit.
        clean: Keep only public events with complete account and repository fields.
    """

    archive: Archive
    lake: Lake | None = None
    raw: DatePartitionedTable | None = None
    mode: str = "append"
    limit: int | None = None
    clean: bool = False
    types: Sequence[str] = TRACKED_TYPES
    loaded_at: datetime = field(default_factory=utc_now)

    def __post_init__(self) -> None:
        if self.mode not in LOAD_MODES:
            raise ValueError(
                f"the mode must be one of {', '.join(LOAD_MODES)}, not {self.mode!r}"
            )
        if self.limit is not None and self.limit < 0:
            raise ValueError(f"the limit cannot be {self.limit}")

    def run(self, days: DayRange, days_per_step: int | None = None) -> IngestReport:
        """Ingest a date range in one or more batches, continuing past failed days."""
        if not days_per_step:
            return self.run_days(days)
        return self._report(
            outcome for batch in self.steps(days, days_per_step) for outcome in batch
        )

    def run_days(self, days: Iterable[date]) -> IngestReport:
        """Ingest the given dates in a single batch, continuing past failed days."""
        return self._report(self._step(days))

    def steps(
        self, days: DayRange, days_per_step: int
    ) -> Iterator[list[DayIngestResult]]:
        """Ingest a date range in batches, writing each to both sinks before yielding it."""
        if self.mode == "replace":
            raise ValueError("a table is replaced in one load, not in steps")
        return map(self._step, days.split(days_per_step))

    def load(self, days: Sequence[date] | None = None) -> None:
        """Load the shards for `days` (default: all) without a readability check or a report."""
        with short_lived_scratch(self.archive.spark):
            self._store(self._flat_records(days))

    def _report(self, outcomes: Iterable[DayIngestResult]) -> IngestReport:
        report = IngestReport(list(outcomes), self.lake.root if self.lake else None)
        log.info("ingest of %d days: %s", len(report.outcomes), report.summary())
        return report

    def _step(self, days: Iterable[date]) -> list[DayIngestResult]:
        days = list(days)
        with short_lived_scratch(self.archive.spark):
            batches = [
                batch for _, batch in iter_readable_batches(days, self._counted_records)
            ]
            counts = {
                day: count
                for _, batch_counts in batches
                for day, count in batch_counts.items()
            }
            if any(counts.values()):
                self._store(
                    reduce(DataFrame.unionByName, [records for records, _ in batches])
                )
        return [self._outcome(day, counts.get(day)) for day in days]

    def _flat_records(self, days: Sequence[date] | None) -> DataFrame:
        """Return flattened shard records, with `kept` marking those that pass the ingest filter."""
        shards = self.archive.scan(days).withColumn(
            "kept", matches_ingest_filter(self.types, self.clean)
        )
        records = flatten_events(shards, "kept")
        # Rereading a few Parquet columns is cheap. Materialize text to parse its payloads once.
        return (
            records if self.archive.file_format == "parquet" else materialize(records)
        )

    def _counted_records(
        self, days: Sequence[date]
    ) -> tuple[DataFrame, dict[date, int]]:
        """Return the flattened records and the number of `kept` rows per shard."""
        records = self._flat_records(days)
        # Hashing forces a read of every required column, exposing corrupt files before any write.
        agg_exprs = count_if("kept").alias("kept"), F.max(F.hash(*FLAT_EVENT.names))
        counts = records.groupBy("shard_date").agg(*agg_exprs).collect()
        return records, {row.shard_date: row.kept for row in counts}

    def _store(self, records: DataFrame) -> None:
        events = limit_per_day(records.filter("kept").drop("kept"), self.limit)
        writes = []
        if self.lake:
            writes.append(partial(self.lake.write, events))
        if self.raw:
            writes.append(
                partial(LOAD_MODES[self.mode], self.raw, events, self.loaded_at)
            )
        run_concurrently(self.archive.spark, writes)

    def _outcome(self, day: date, row_count: int | None) -> DayIngestResult:
        if row_count is None:
            log.warning("%s has no readable shard", day)
            return DayIngestResult(day, FAILED)
        if row_count == 0:
            return DayIngestResult(day, EMPTY)
        folder = format_partition_dir(day) if self.lake else None
        return DayIngestResult(
            day, PROCESSED, min(row_count, self.limit or row_count), folder
        )


def iter_readable_batches(
    days: Sequence[date], read_batch: Callable[[Sequence[date]], Result]
) -> Iterator[tuple[Sequence[date], Result]]:
    """Yield (dates, read result) pairs, bisecting failed batches to skip unreadable shards."""
    if not days:
        return
    try:
        result = read_batch(days)
    except (Py4JJavaError, PySparkException) as error:
        if "FAILED_READ_FILE" not in str(error):
            raise
        if len(days) == 1:
            log.error("the shard of %s cannot be read: %s", days[0], error)
            return
        middle = len(days) // 2
        yield from iter_readable_batches(days[:middle], read_batch)
        yield from iter_readable_batches(days[middle:], read_batch)
    else:
        yield days, result


def ingest_lines(lines: DataFrame, lake: Lake, quarantine_root: str) -> DataFrame:
    """Load complete JSON Lines shards and return each line's status and, if accepted, its event.

    Accepted events overwrite their shard's date partition in the lake. Malformed and invalid lines
    are written with their raw text to `shard_date=YYYY-MM-DD` partitions under `quarantine_root`.
    In both sinks, an existing partition is preserved if the batch has no rows for it.
    """
    if fits_broadcast_threshold(lines):
        # JSON compresses well, so a file too small to split can still be slow to parse in one task.
        lines = lines.repartition(lake.spark.sparkContext.defaultParallelism, "line_id")
    status = col("status")
    validated, counts = materialize_measured(
        validate_lines(lines), **{name: count_if(status == name) for name in STATUSES}
    )
    rejected = validated.filter(status.isin(*QUARANTINED)).select(
        "line_id", status, "line", "shard_date"
    )
    writes = [
        partial(lake.write, validated.filter(status == ACCEPTED)),
        partial(folders.write_days, rejected, quarantine_root, "shard_date"),
    ]
    run_concurrently(lake.spark, writes)
    log.info("ingest of JSON lines: %s", counts)
    return validated.drop("line")
