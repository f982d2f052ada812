"""Incremental mart updates that match a full rebuild after any change to the raw table.

A ledger table in the warehouse tracks the raw files applied to each mart. Change detection does
not use load timestamps, so skipped runs and imports with an old or null `loaded_at` lose no data.
"""

from __future__ import annotations

import logging
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame

from forgelens import schemas
from forgelens.jobs.incremental import restage_days, update_marts
from forgelens.jobs.refresh import DEFAULT_MART_SETTINGS, MartSettings
from forgelens.plans.staging import Run
from forgelens.schemas import DATE, STRING, struct
from forgelens.sources import folders
from forgelens.sources.tables import (
    DatePartitionedTable,
    TableSpec,
    list_partition_files,
)
from forgelens.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

APPLIED_FILES = TableSpec(
    "applied_raw_files",
    struct(mart=STRING, event_date=DATE, file_name=STRING),
    "event_date",
)

_LedgerEntry = tuple[str, date, str]


def follow_raw_table(
    warehouse: Warehouse, run: Run, settings: MartSettings = DEFAULT_MART_SETTINGS
) -> None:
    """Apply new raw files to the marts and restage dates where an applied file was removed.

    Files are recorded in the ledger only after the marts are updated, so the next run completes an
    interrupted one. The ranking and bot rules must not change between runs.
    """
    ledger = warehouse.table(APPLIED_FILES)
    raw = warehouse.raw
    ledger.drop_days(ledger.days_before(run.cutoff))
    files = [
        (day, name)
        for day, name in list_partition_files(raw.read())
        if day >= run.cutoff
    ]
    current_entries = {(mart, *file) for mart in settings.marts for file in files}
    applied_entries = {
        tuple(row) for row in ledger.read().collect() if row.mart in settings.marts
    }

    rewritten_days = {day for _, day, _ in applied_entries - current_entries}
    new_entries = {
        entry
        for entry in current_entries - applied_entries
        if entry[1] not in rewritten_days
    }
    new_files = {(day, name) for _, day, name in new_entries}
    log.info(
        "applying %d new raw files and %d rewritten days",
        len(new_files),
        len(rewritten_days),
    )

    update_marts(warehouse, raw.read_files(new_files, schemas.RAW_EVENT), run, settings)
    if rewritten_days:
        restage_days(warehouse, rewritten_days, run, settings)
        ledger.drop_days(rewritten_days)
    _append_to_ledger(
        ledger,
        new_entries
        | {entry for entry in current_entries if entry[1] in rewritten_days},
    )


def get_applied_days(raw_events: DataFrame, ledger: DataFrame) -> set[date]:
    """Return the dates of raw partitions that are unchanged since an update applied them."""
    applied_files = {
        tuple(row) for row in ledger.select("event_date", "file_name").collect()
    }
    return {day for day, _ in applied_files} - {
        day for day, _ in applied_files ^ list_partition_files(raw_events)
    }


def _append_to_ledger(
    ledger: DatePartitionedTable, entries: Collection[_LedgerEntry]
) -> None:
    if entries:
        ledger.append(
            folders.create_small_df(ledger.spark, entries, ledger.spec.schema)
        )
