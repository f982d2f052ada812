"""Streaming hourly counts of human and bot events, with bounded allowed lateness."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    current_timestamp,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamWriter

from forgelens import schemas
from forgelens.functions.accounts import DEFAULT_BOT_RULE, BotRule
from forgelens.functions.times import HOUR, to_micros, micros_between, time_bucket_start
from forgelens.plans.staging import having, standardize_events
from forgelens.schemas import BIGINT, STRING, TIMESTAMP, struct
from forgelens.streaming.runner import StreamJob

_HOURLY_COUNTS_SCHEMA = struct(
    hour_start=TIMESTAMP, contributor_type=STRING, events=BIGINT, late_rows=BIGINT
)
_LATE_ROW_SCHEMA = struct(schemas.EVENT, loaded_at=TIMESTAMP)


def _deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row in the micro-batch where it first appears. Requires update mode.

    `dropDuplicates` would shuffle all duplicates of a row to one task. Partial aggregation
    combines them before the shuffle.
    """
    return (
        stream_df.withColumn("_batch_time", current_timestamp())
        .groupBy(stream_df.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


class HourlyActivity(StreamJob):
    """Counts distinct events loaded within `allowed_lateness` and stores late rows separately.

    Rows must arrive ordered by `loaded_at`, nulls first. An event can then be evicted once load
    times pass its deadline, so the state store holds about `allowed_lateness` worth of events.
    Each batch overwrites its own directories under `root`, which makes retries idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        allowed_lateness: timedelta = timedelta(hours=72),
        rule: BotRule = DEFAULT_BOT_RULE,
    ) -> None:
        super().__init__(spark)
        self.counts_root = f"{root}/counts"
        self.late_root = f"{root}/late_rows"
        self.allowance = allowed_lateness
        self.rule = rule

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        valid_df = having(stream_df, "id", "repo_name", "actor_login", "created_at")
        events_df = standardize_events(valid_df, "loaded_at")
        is_late = micros_between("created_at", "loaded_at") > to_micros(self.allowance)
        # Watermarks start at the epoch, so rows with a deadline at or before it would be dropped.
        deadline = greatest(
            unix_micros("created_at") + to_micros(self.allowance), lit(to_micros(HOUR))
        )
        on_time_df = _deduplicate_stream(
            events_df.filter(col("loaded_at").isNull() | ~is_late)
            .select(*schemas.EVENT.names, timestamp_micros(deadline).alias("deadline"))
            .withWatermark("deadline", "1 second")
        )
        # Spark uses the minimum of the two watermarks. This one prevents an event timestamped
        # after its load time from evicting other events' state early.
        late_df = events_df.withWatermark("loaded_at", "1 second").filter(is_late)
        combined_df = on_time_df.drop("deadline").unionByName(
            late_df, allowMissingColumns=True
        )
        return combined_df.writeStream.outputMode("update").foreachBatch(self._store)

    def read(self) -> DataFrame:
        return (
            self.spark.read.schema(_HOURLY_COUNTS_SCHEMA)
            .parquet(self.counts_root)
            .groupBy("hour_start", "contributor_type")
            .agg(F.sum("events").alias("events"), F.sum("late_rows").alias("late_rows"))
        )

    def late_rows(self) -> DataFrame:
        """Return the late-arriving rows, including duplicates."""
        return (
            self.spark.read.schema(_LATE_ROW_SCHEMA)
            .parquet(self.late_root)
            .select(_LATE_ROW_SCHEMA.names)
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a batch's hourly counts and late rows. Only late rows have `loaded_at` set."""
        is_late = col("loaded_at").isNotNull()
        counts_df = batch_df.groupBy(
            time_bucket_start("created_at", HOUR).alias("hour_start"),
            self.rule.contributor_type().alias("contributor_type"),
        ).agg(count_if(~is_late).alias("events"), count_if(is_late).alias("late_rows"))
        batch_df.persist()
        try:
            for root, df in (
                (self.counts_root, counts_df),
                (self.late_root, batch_df.filter(is_late)),
            ):
                df.write.mode("overwrite").parquet(f"{root}/batch={batch_id}")
        finally:
            batch_df.unpersist()
