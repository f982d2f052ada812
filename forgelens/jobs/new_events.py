"""Deduplicate incoming events against an existing table.

The event timestamp is part of the deduplication key, so duplicates always share a date partition.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from forgelens.functions.times import utc_day
from forgelens.operators.joins import find_new_rows
from forgelens.plans.staging import standardize_events, with_event_date
from forgelens.scratch import fits_broadcast_threshold
from forgelens.sources.tables import DatePartitionedTable

# Maximum number of incoming event hashes (8 bytes each) to broadcast.
MAX_BROADCAST_EVENTS = 2_000_000


def count_rows_by_day(events: DataFrame) -> dict[date | None, int]:
    """Count rows per date. Rows with a null timestamp are counted under None."""
    return dict(events.groupBy(utc_day()).count().collect())


def find_new_events(
    events: DataFrame,
    table: DatePartitionedTable,
    max_broadcast: int = MAX_BROADCAST_EVENTS,
) -> tuple[DataFrame, list[date | None]]:
    """Return the distinct standardized events not in `table`, and the dates of all input events.

    The table may contain raw rows or standardized events. A null timestamp gives the date None.

    A few late-arriving events can touch many large partitions. To avoid shuffling those in full,
    the partitions with the fewest incoming events (up to `max_broadcast` events in total) are
    prefiltered to candidate duplicates with a broadcast semi join.
    """
    counts = count_rows_by_day(events)
    return _exclude_existing_events(events, table, counts, max_broadcast), list(counts)


def _exclude_existing_events(
    events: DataFrame,
    table: DatePartitionedTable,
    counts: Mapping[date | None, int],
    max_broadcast: int,
) -> DataFrame:
    stored_events = _read_stored_events(table, counts)
    if not fits_broadcast_threshold(stored_events):
        existing_days = sorted(counts.keys() & table.days(), key=counts.get)
        running_totals = accumulate(map(counts.get, existing_days))
        sparse_days = [
            day
            for day, total in zip(existing_days, running_totals, strict=True)
            if total <= max_broadcast
        ]
        event_hash = xxhash64("event_id", "created_at")
        incoming_hashes = events.filter(utc_day().isin(sparse_days)).select(
            event_hash.alias("_wanted")
        )
        stored_events = (
            _read_stored_events(table, sparse_days)
            .join(broadcast(incoming_hashes), event_hash == col("_wanted"), "semi")
            .unionByName(_read_stored_events(table, counts.keys() - sparse_days))
        )
    return find_new_rows(events, stored_events)


def _read_stored_events(
    table: DatePartitionedTable, days: Collection[date | None]
) -> DataFrame:
    df = table.read(days)
    return df if "event_id" in df.columns else standardize_events(df)


def append_new_events(
    table: DatePartitionedTable,
    events: DataFrame,
    add_columns: Callable[[DataFrame], DataFrame] = with_event_date,
) -> list[date]:
    """Append the standardized, timestamped events not in `table`, and return all input dates.

    `add_columns` adds the table's remaining columns to the new events.
    """
    counts = count_rows_by_day(events)
    if (
        table.takes_whole_days(counts)
        and not fits_broadcast_threshold(events)
        and counts.keys().isdisjoint([None, *table.days()])
    ):
        # These partitions are all new, so each can be deduplicated within the task that writes it.
        dated_events = with_event_date(events)
        table.append_whole_days(
            dated_events, len(counts), lambda df: add_columns(df.distinct())
        )
    elif counts:
        table.append(
            add_columns(
                _exclude_existing_events(events, table, counts, MAX_BROADCAST_EVENTS)
            )
        )
    return list(counts)
