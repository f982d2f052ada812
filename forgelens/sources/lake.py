"""The data lake, which keeps an audit copy of all ingested events."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forgelens import schemas
from forgelens.sources import folders


def format_partition_dir(day: date) -> str:
    """Return the partition directory name for a shard date."""
    return f"date={day}"


@dataclass(frozen=True)
class Lake:
    """Flattened events partitioned by shard date, as Snappy Parquet or newline-delimited JSON."""

    spark: SparkSession
    root: str
    file_format: str = "parquet"

    def exists(self) -> bool:
        """Return whether the lake's root directory exists."""
        return folders.exists(self.spark, self.root)

    def write(self, flat_events_df: DataFrame) -> None:
        """Write events partitioned by `shard_date`, overwriting only the affected partitions."""
        df = flat_events_df.withColumnRenamed("shard_date", "date").select(
            schemas.LAKE_EVENT.names
        )
        folders.write_days(df, self.root, "date", self.file_format)

    def scan(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the partitions for `days` (default: all). `date` comes from the partition path."""
        if self.exists():
            df = folders.read_date_partitions(
                self.spark,
                self.root,
                schemas.LAKE_EVENT,
                "date",
                days,
                self.file_format,
            )
        else:
            df = folders.create_empty_df(self.spark, schemas.LAKE_EVENT)
        return df.select("date", *schemas.FLAT_EVENT.names)
