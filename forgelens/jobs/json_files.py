"""Ingest raw JSON Lines files, quarantining bad lines without failing the rest of the file."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from forgelens import schemas
from forgelens.concurrency import run_concurrently
from forgelens.days import utc_now
from forgelens.jobs import raw_table
from forgelens.jobs.ingest import (
    EMPTY,
    FAILED,
    PROCESSED,
    DayIngestResult,
    IngestReport,
    iter_readable_batches,
)
from forgelens.plans.json_lines import ACCEPTED, QUARANTINED, SKIPPED, validate_lines
from forgelens.plans.staging import standardize_events
from forgelens.schemas import BIGINT, DATE, STRING, struct
from forgelens.scratch import materialize, short_lived_scratch
from forgelens.sources import folders
from forgelens.sources.lake import Lake, format_partition_dir
from forgelens.sources.tables import DatePartitionedTable

_LINE_SCHEMA = struct(value=STRING, date=DATE)
_QUARANTINE_SCHEMA = struct(
    status=STRING, line=STRING, source_file=STRING, shard_date=DATE
)
_LINE_COUNTS_SCHEMA = struct(shard_date=DATE, lines=BIGINT, skipped=BIGINT)


@dataclass(frozen=True)
class FolderIngestResult(DayIngestResult):
    """Ingestion result for one date partition, with total and skipped line counts."""

    lines: int = 0
    skipped: int = 0


@dataclass(frozen=True)
class FileIngest:
    """Loads plain or compressed files from the `date=YYYY-MM-DD` partitions under `root`.

    Accepted events overwrite their date partition in `lake` and are appended to `raw`. Malformed
    and invalid lines overwrite their date partition under `quarantine_root`. In both locations, an
    existing partition is preserved if the batch has no rows for it.
    """

    root: str
    lake: Lake
    raw: DatePartitionedTable
    quarantine_root: str
    loaded_at: datetime = field(default_factory=utc_now)

    def run(self, days: Iterable[date] | None = None) -> IngestReport:
        """Ingest `days` (default: all). A missing partition or corrupt file fails the whole day."""
        spark = self.lake.spark
        available_days = folders.list_partition_dates(spark, self.root, "date")
        days = available_days if days is None else list(days)
        outcomes = {day: FolderIngestResult(day, FAILED) for day in days}
        with short_lived_scratch(spark):
            batches = list(
                iter_readable_batches(
                    [day for day in days if day in available_days], self._validate
                )
            )
            if batches:
                lines = reduce(
                    DataFrame.unionByName, [validated for _, validated in batches]
                )
                self._store(lines)
                outcomes |= {
                    day: FolderIngestResult(day, EMPTY)
                    for batch_days, _ in batches
                    for day in batch_days
                }
                outcomes |= {
                    outcome.shard_date: outcome for outcome in _count_lines(lines)
                }
        return IngestReport(list(outcomes.values()), self.lake.root)

    def quarantined(self) -> DataFrame:
        """Return all quarantined lines with their `status`, `source_file` and `shard_date`."""
        spark = self.lake.spark
        if not folders.exists(spark, self.quarantine_root):
            return folders.create_empty_df(spark, _QUARANTINE_SCHEMA)
        return folders.read_date_partitions(
            spark, self.quarantine_root, _QUARANTINE_SCHEMA, "shard_date"
        )

    def account(self, report: IngestReport) -> DataFrame:
        """Reconcile a run's source line counts with the current lake and quarantine row counts."""
        source_counts = [
            (outcome.shard_date, outcome.lines, outcome.skipped)
            for outcome in report.outcomes
        ]
        lake_counts = (
            standardize_events(
                self.lake.scan([day for day, _, _ in source_counts]), "date"
            )
            .groupBy(col("date").alias("shard_date"), *schemas.EVENT.names)
            .count()
            .groupBy("shard_date")
            .agg(F.sum("count").alias(ACCEPTED), count("*").alias("distinct_events"))
        )
        status_counts = [
            count_if(col("status") == name).alias(name) for name in QUARANTINED
        ]
        return (
            folders.create_small_df(self.lake.spark, source_counts, _LINE_COUNTS_SCHEMA)
            .join(lake_counts, "shard_date", "left")
            .join(
                self.quarantined().groupBy("shard_date").agg(*status_counts),
                "shard_date",
                "left",
            )
            .select(
                "shard_date",
                "lines",
                ACCEPTED,
                SKIPPED,
                *QUARANTINED,
                "distinct_events",
            )
            .fillna(0)
        )

    def _validate(self, days: Sequence[date]) -> DataFrame:
        text = folders.read_date_partitions(
            self.lake.spark, self.root, _LINE_SCHEMA, "date", days, "text"
        )
        lines = text.select(
            col("date").alias("shard_date"),
            col("_metadata.file_path").alias("source_file"),
            col("value").alias("line"),
        )
        return materialize(validate_lines(lines))

    def _store(self, lines: DataFrame) -> None:
        events = lines.filter(col("status") == ACCEPTED)
        rejected = lines.filter(col("status").isin(*QUARANTINED)).select(
            _QUARANTINE_SCHEMA.names
        )
        writes = [
            partial(self.lake.write, events),
            partial(raw_table.append, self.raw, events, self.loaded_at),
            partial(folders.write_days, rejected, self.quarantine_root, "shard_date"),
        ]
        run_concurrently(self.lake.spark, writes)


def _count_lines(lines: DataFrame) -> list[FolderIngestResult]:
    status = col("status")
    counts = lines.groupBy("shard_date").agg(
        count_if(status == ACCEPTED), count("*"), count_if(status == SKIPPED)
    )
    return [
        (
            FolderIngestResult(
                day, PROCESSED, accepted_count, format_partition_dir(day), *line_counts
            )
            if accepted_count
            else FolderIngestResult(day, EMPTY, 0, None, *line_counts)
        )
        for day, accepted_count, *line_counts in counts.collect()
    ]
