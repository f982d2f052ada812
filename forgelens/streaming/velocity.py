"""Streaming development velocity of active repositories over sliding windows."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, window

from forgelens.days import expand_dates
from forgelens.functions.events import MIN_ACTIVITY, DEFAULT_EVENT_WEIGHTS, EventWeights
from forgelens.functions.times import DAY, to_micros, time_bucket_start, utc_day
from forgelens.jobs.new_events import append_new_events
from forgelens.plans.staging import standardize_valid_rows
from forgelens.schemas import BIGINT, DATE, STRING, TIMESTAMP, struct
from forgelens.sources.tables import TableSpec
from forgelens.sources.warehouse import Warehouse
from forgelens.streaming.runner import MicroBatchJob, build_seen_events_spec

WINDOWS = TableSpec(
    "repo_velocity",
    struct(
        window_start=TIMESTAMP,
        repo_name=STRING,
        events=BIGINT,
        score=BIGINT,
        start_date=DATE,
    ),
    "start_date",
)


class RepoVelocity(MicroBatchJob):
    """Stores the event count and score of each active repository per sliding window."""

    def __init__(
        self,
        warehouse: Warehouse,
        length: timedelta = timedelta(hours=24),
        slide: timedelta = timedelta(hours=6),
        min_activity: int = MIN_ACTIVITY,
        weights: EventWeights = DEFAULT_EVENT_WEIGHTS,
    ) -> None:
        if length % slide:
            raise ValueError("a window must last a whole number of slides")
        super().__init__(warehouse.spark)
        self.events = warehouse.table(build_seen_events_spec("repo_velocity_events"))
        self.windows = warehouse.table(WINDOWS)
        self.length = length
        self.slide = slide
        self.min_activity = min_activity
        self.weights = weights

    def apply(self, batch_df: DataFrame) -> None:
        affected_dates = append_new_events(
            self.events, standardize_valid_rows(batch_df, "repo_name")
        )
        window_days = math.ceil(self.length / DAY)
        start_dates = expand_dates(affected_dates, before=window_days)
        windows_df = self._busy_windows(
            self.events.read(expand_dates(start_dates, after=window_days))
        )
        self.windows.replace_days(windows_df, start_dates)

    def read(self) -> DataFrame:
        return self.windows.read().drop("start_date")

    def _busy_windows(self, events_df: DataFrame) -> DataFrame:
        """Return each repository's windows with more than `min_activity` events.

        Pre-aggregate by slide interval so only totals are replicated across overlapping windows.
        """
        length, slide = (
            f"{to_micros(duration)} microseconds"
            for duration in (self.length, self.slide)
        )
        return (
            events_df.groupBy(
                time_bucket_start("created_at", self.slide).alias("slot"), "repo_name"
            )
            .agg(
                count("*").alias("events"),
                F.sum(self.weights.of_event()).alias("score"),
            )
            .groupBy(
                window("slot", length, slide)["start"].alias("window_start"),
                "repo_name",
            )
            .agg(F.sum("events").alias("events"), F.sum("score").alias("score"))
            .filter(col("events") > self.min_activity)
            .withColumn("start_date", utc_day("window_start"))
        )
