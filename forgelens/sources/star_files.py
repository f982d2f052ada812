"""Star counts, delivered as one CSV export per fetch date."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forgelens import schemas
from forgelens.sources import folders


@dataclass(frozen=True)
class StarFiles:
    """CSV files with the header `repo_name,stars`, in `fetched_on=YYYY-MM-DD` partitions."""

    spark: SparkSession
    root: str

    def write(self, stars_df: DataFrame) -> None:
        """Export star counts, overwriting existing exports for the same fetch dates."""
        folders.write_days(
            stars_df.select(schemas.REPO_STARS.names), self.root, "fetched_on", "csv"
        )

    def fetch_dates(self) -> list[date]:
        """Return the dates that have an export."""
        return folders.list_partition_dates(self.spark, self.root, "fetched_on")

    def scan(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the exports for `days` (default: all). Non-integer counts are read as null."""
        return folders.read_date_partitions(
            self.spark, self.root, schemas.REPO_STARS, "fetched_on", days, "csv"
        )
