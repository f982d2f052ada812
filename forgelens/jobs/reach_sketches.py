"""Persisted daily sketches for estimating distinct counts over any trailing window."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType

from forgelens.plans.estimates import daily_reach_sketches
from forgelens.schemas import DATE, STRING, struct
from forgelens.sources.tables import DatePartitionedTable, TableSpec
from forgelens.sources.warehouse import Warehouse

REACH_SKETCHES = TableSpec(
    "reach_sketches",
    struct(
        activity_date=DATE,
        contributor_type=STRING,
        contributors=BinaryType(),
        repos=BinaryType(),
    ),
    "activity_date",
)


def write_sketches(
    warehouse: Warehouse, raw: DataFrame, days: Collection[date] | None = None
) -> DatePartitionedTable:
    """Rebuild sketches for `days` (default: all). `raw` must contain all events for those dates."""
    table = warehouse.table(REACH_SKETCHES)
    if days is None:
        table.replace(daily_reach_sketches(raw))
    else:
        table.replace_days(daily_reach_sketches(raw), days)
    return table
