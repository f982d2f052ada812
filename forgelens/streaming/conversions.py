"""Streaming detection of fork-to-pull-request conversions."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame

from forgelens.days import expand_dates
from forgelens.functions.events import FORK, PULL, is_event_type
from forgelens.functions.times import DAY, to_micros, micros_between
from forgelens.jobs.new_events import append_new_events
from forgelens.operators.sequences import with_next_time
from forgelens.plans.flatten import filter_event_types
from forgelens.plans.staging import standardize_valid_rows
from forgelens.schemas import BIGINT, DATE, STRING, TIMESTAMP, struct
from forgelens.sources.tables import TableSpec
from forgelens.sources.warehouse import Warehouse
from forgelens.streaming.runner import MicroBatchJob, build_seen_events_spec

_JOIN_KEYS = ("actor_login", "repo_name")

CONVERSIONS = TableSpec(
    "fork_conversions",
    struct(
        actor_login=STRING,
        repo_name=STRING,
        fork_id=BIGINT,
        forked_at=TIMESTAMP,
        first_pull_at=TIMESTAMP,
        event_date=DATE,
    ),
    "event_date",
)


class ForkConversions(MicroBatchJob):
    """Stores each fork that is followed by a pull request event within `conversion_window`.

    Events are matched on account and repository. They may arrive in any order and with any delay.
    """

    def __init__(
        self, warehouse: Warehouse, conversion_window: timedelta = timedelta(hours=168)
    ) -> None:
        super().__init__(warehouse.spark)
        self.events = warehouse.table(build_seen_events_spec("fork_and_pull_events"))
        self.conversions = warehouse.table(CONVERSIONS)
        self.patience = conversion_window

    def apply(self, batch_df: DataFrame) -> None:
        events_df = standardize_valid_rows(
            filter_event_types(batch_df, [FORK, PULL]), *_JOIN_KEYS
        )
        affected_dates = append_new_events(self.events, events_df)
        window_days = math.ceil(self.patience / DAY)
        fork_dates = expand_dates(affected_dates, before=window_days)
        forks_df = self.events.read(fork_dates).filter(is_event_type(FORK))
        pulls_df = self.events.read(expand_dates(fork_dates, after=window_days)).filter(
            is_event_type(PULL)
        )
        self.conversions.replace_days(self._converted(forks_df, pulls_df), fork_dates)

    def read(self) -> DataFrame:
        return self.conversions.read().drop("event_date")

    def _converted(self, forks_df: DataFrame, pulls_df: DataFrame) -> DataFrame:
        forks_df = forks_df.select(*_JOIN_KEYS, "event_id", "created_at", "event_date")
        return (
            with_next_time(
                forks_df, pulls_df, _JOIN_KEYS, "created_at", "first_pull_at"
            )
            .filter(
                micros_between("created_at", "first_pull_at")
                <= to_micros(self.patience)
            )
            .withColumnsRenamed({"event_id": "fork_id", "created_at": "forked_at"})
        )
