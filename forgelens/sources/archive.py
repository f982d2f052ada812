"""The source event archive, with one shard of nested records per day."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forgelens import schemas
from forgelens.sources import folders


@dataclass(frozen=True)
class Archive:
    """Shards in `shard_date=YYYY-MM-DD` partitions, or in files with a `shard_date` column."""

    spark: SparkSession
    root: str
    file_format: str = "parquet"

    def scan(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the shards for `days` (default: all) in one scan. Missing shards yield no rows."""
        return folders.read_date_partitions(
            self.spark,
            self.root,
            schemas.ARCHIVE_EVENT,
            "shard_date",
            days,
            self.file_format,
        )
