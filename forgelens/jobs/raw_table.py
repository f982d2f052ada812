"""Load, repair, compaction and archival jobs for the raw table.

Each job can be retried if interrupted. Complete the retry before starting another job on the table.
"""

from __future__ import annotations

import logging
from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from forgelens import schemas
from forgelens.days import DayRange
from forgelens.jobs.new_events import count_rows_by_day, find_new_events
from forgelens.plans.staging import (
    to_raw_schema,
    audit_stamp,
    standardize_events,
    with_event_date,
    filter_event_days,
)
from forgelens.schemas import STRING, struct
from forgelens.scratch import fits_broadcast_threshold
from forgelens.sources.lake import Lake
from forgelens.sources.tables import DatePartitionedTable
from forgelens.sources.warehouse import build_event_table_spec

log = logging.getLogger(__name__)

COLD_EVENTS = build_event_table_spec(
    "cold_events", struct(schemas.RAW_EVENT, source_file=STRING)
)


def import_log(raw: DatePartitionedTable, rows: DataFrame) -> None:
    """Append rows from an existing raw log, preserving their load timestamps."""
    _append_rows(raw, with_event_date(rows))


def _append_rows(raw: DatePartitionedTable, rows: DataFrame) -> None:
    if not fits_broadcast_threshold(rows) and raw.takes_whole_days(
        counts := count_rows_by_day(rows)
    ):
        raw.append_whole_days(rows, len(counts))
    else:
        raw.append(rows)


def _with_load_columns(flat_events: DataFrame, loaded_at: datetime) -> DataFrame:
    return with_event_date(audit_stamp(flat_events, "loaded_at", loaded_at))


def append(
    raw: DatePartitionedTable, flat_events: DataFrame, loaded_at: datetime
) -> None:
    """Append all events. This is the cheapest load mode; staging removes duplicates from reruns."""
    _append_rows(raw, _with_load_columns(flat_events, loaded_at))


def replace(
    raw: DatePartitionedTable, flat_events: DataFrame, loaded_at: datetime
) -> None:
    """Overwrite the entire table with the given events."""
    raw.replace(_with_load_columns(flat_events, loaded_at))


def merge(
    raw: DatePartitionedTable, flat_events: DataFrame, loaded_at: datetime
) -> None:
    """Insert distinct events not already in the table, reading only the affected partitions."""
    new_events, _ = find_new_events(standardize_events(flat_events), raw)
    raw.append(_with_load_columns(to_raw_schema(new_events), loaded_at))


LOAD_MODES = {"append": append, "merge": merge, "replace": replace}


def reprocess(
    raw: DatePartitionedTable, lake: Lake, days: DayRange, loaded_at: datetime
) -> None:
    """Reload the given event dates from the lake. Dates with no events in the lake are cleared.

    Late-arriving events are stored under later shard dates, so all lake partitions are scanned.
    Parquet statistics let the scan skip row groups outside the date range.
    """
    if not lake.exists():
        raise FileNotFoundError(f"there is no lake at {lake.root} to reload from")
    raw.replace_days(
        _with_load_columns(filter_event_days(lake.scan(), days), loaded_at), list(days)
    )


def move_to_cold_table(
    raw: DatePartitionedTable, cold: DatePartitionedTable, cutoff: date
) -> list[date]:
    """Move partitions older than `cutoff` to the cold table and return their dates.

    Rows are copied before they are deleted. Each copy records its source file, which distinguishes
    a row already moved by an interrupted run from an identical row that arrived later.
    """
    expired_days = raw.days_before(cutoff)
    if not expired_days:
        return []

    def read_with_source_file(days: Collection[date]) -> DataFrame:
        df = raw.read(days).withColumn("source_file", col("_metadata.file_name"))
        return df.select(cold.spec.schema.names)

    overlapping_days = set(expired_days).intersection(cold.days())
    rows_to_move = read_with_source_file(set(expired_days) - overlapping_days)
    if overlapping_days:
        rows_to_move = rows_to_move.unionByName(
            read_with_source_file(overlapping_days).exceptAll(
                cold.read(overlapping_days)
            )
        )
    cold.append(rows_to_move)
    raw.drop_days(expired_days)
    log.info("moved %d days before %s to %s", len(expired_days), cutoff, cold.name)
    return expired_days


def without_repeats(rows: DataFrame) -> DataFrame:
    """Deduplicate a raw log, keeping the earliest load timestamp for each event."""
    return to_raw_schema(
        standardize_events(rows, "loaded_at")
        .groupBy(schemas.EVENT.names)
        .agg(F.min("loaded_at").alias("loaded_at"))
    )


def compact(raw: DatePartitionedTable, days: Collection[date] | None = None) -> None:
    """Rewrite `days` (default: all) without duplicates. No events are lost if interrupted."""
    raw.consolidate(without_repeats, days)
