"""Maintain the table of current star counts per repository."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from forgelens import schemas
from forgelens.concurrency import run_concurrently
from forgelens.plans.stars import current_stars, rejection_reason
from forgelens.schemas import STRING, struct
from forgelens.scratch import materialize_if_large, short_lived_scratch
from forgelens.sources.star_files import StarFiles
from forgelens.sources.tables import TableSpec
from forgelens.sources.warehouse import Warehouse

STAR_COUNTS = TableSpec("star_counts", schemas.REPO_STARS, "fetched_on", ("repo_name",))
REJECTED_STARS = TableSpec(
    "rejected_star_counts", struct(schemas.REPO_STARS, reason=STRING), "fetched_on"
)


def upsert_star_counts(
    warehouse: Warehouse, files: StarFiles, fetched_on: date
) -> None:
    """Upsert star counts from one export by repository name, and quarantine its invalid rows.

    The upsert is idempotent, and exports may be applied in any order.
    """
    with short_lived_scratch(warehouse.spark):
        export = materialize_if_large(files.scan([fetched_on]))
        rejected = export.withColumn("reason", rejection_reason()).filter(
            "reason IS NOT NULL"
        )
        writes = [
            partial(
                warehouse.table(REJECTED_STARS).replace_days, rejected, [fetched_on]
            ),
            partial(
                warehouse.table(STAR_COUNTS).consolidate,
                current_stars,
                extra_rows=export,
            ),
        ]
        run_concurrently(warehouse.spark, writes)


def read_star_counts(warehouse: Warehouse) -> DataFrame:
    """Return one row per repository name, with its current star count and fetch date."""
    return warehouse.table(STAR_COUNTS).read()
