"""A copy of the raw log, partitioned so the few largest repositories can be read or pruned."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from forgelens.plans.staging import having, with_event_date
from forgelens.schemas import STRING, struct
from forgelens.sources.warehouse import RAW

OTHER = "other"
DOMINANT_SHARE = 0.01

_PARTITION_COLUMNS = ("event_date", "repo_folder")
_SCHEMA = struct(RAW.schema, repo_folder=STRING)


def find_dominant_repos(
    raw_events: DataFrame, min_share: float = DOMINANT_SHARE
) -> list[int]:
    """Return the repo ids with at least `min_share` of all rows (at most 1 / `min_share` ids)."""
    if not 0 < min_share <= 1:
        raise ValueError(f"the share must be above 0 and at most 1, not {min_share}")
    min_rows = math.ceil(Fraction(str(min_share)) * raw_events.count())
    dominant_repos = (
        having(raw_events, "repo_id")
        .groupBy("repo_id")
        .count()
        .filter(col("count") >= min_rows)
    )
    return sorted(row.repo_id for row in dominant_repos.collect())


@dataclass(frozen=True)
class DominantRepoStore:
    """Raw events partitioned by `event_date` and `repo_folder` (a repository id or 'other')."""

    spark: SparkSession
    root: str

    def write(self, raw_events: DataFrame, min_share: float = DOMINANT_SHARE) -> None:
        """Write the full log as partitioned Parquet under `root`, which must not exist yet."""
        repo_id = col("repo_id")
        repo_partition = when(
            repo_id.isin(find_dominant_repos(raw_events, min_share)),
            repo_id.cast("string"),
        )
        (
            with_event_date(raw_events)
            .withColumn("repo_folder", repo_partition.otherwise(OTHER))
            .hint("rebalance", *_PARTITION_COLUMNS)
            .sortWithinPartitions(*_PARTITION_COLUMNS, "repo_id")
            .write.partitionBy(*_PARTITION_COLUMNS)
            .parquet(self.root)
        )

    def read(self) -> DataFrame:
        """Read all partitions."""
        return self.spark.read.schema(_SCHEMA).parquet(self.root)

    def read_repo(self, repo_id: int) -> DataFrame:
        """Read one repository from its dedicated partitions, falling back to the shared ones."""
        events = self.read()
        dedicated_df = events.filter(col("repo_folder") == str(repo_id))
        if dedicated_df.isEmpty():
            return events.filter(
                (col("repo_folder") == OTHER) & (col("repo_id") == repo_id)
            )
        return dedicated_df
