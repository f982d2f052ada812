"""Streaming sessionization of events by login."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from forgelens.days import expand_dates
from forgelens.functions.events import PUSH, count_events_of_type
from forgelens.functions.times import DAY, to_micros, time_bucket, utc_day
from forgelens.jobs.new_events import append_new_events
from forgelens.operators.sequences import merge_spans
from forgelens.plans.staging import standardize_valid_rows
from forgelens.schemas import BIGINT, BOOLEAN, DATE, STRING, TIMESTAMP, struct
from forgelens.sources.tables import TableSpec
from forgelens.sources.warehouse import Warehouse
from forgelens.streaming.runner import MicroBatchJob, build_seen_events_spec

_SESSION_SCHEMA = struct(
    actor_login=STRING,
    first_at=TIMESTAMP,
    last_at=TIMESTAMP,
    events=BIGINT,
    pushes=BIGINT,
)
_COUNT_COLUMNS = ("events", "pushes")

# Sessions split at midnight. Fragments that may extend into an adjacent day are sorted together.
SESSION_FRAGMENTS = TableSpec(
    "session_pieces",
    struct(_SESSION_SCHEMA, near_midnight=BOOLEAN, event_date=DATE),
    "event_date",
    ("near_midnight",),
)
# Fragments merged across the midnight after `eve`. Rows with `whole_days` > 0 are partial sessions.
DAY_BOUNDARY_SESSIONS = TableSpec(
    "night_sessions", struct(_SESSION_SCHEMA, whole_days=BIGINT, eve=DATE), "eve"
)


class ContributorSessions(MicroBatchJob):
    """Stores each login's sessions, in which consecutive events are at most `gap` apart.

    Each batch recomputes the session fragments of the affected dates. Most are complete sessions.
    The few near midnight are merged with those of the next or previous day, and no other dates
    are read. A session that spans a full day is stored as one row per day boundary, and those
    rows are merged on read.
    """

    def __init__(
        self, warehouse: Warehouse, gap: timedelta = timedelta(minutes=30)
    ) -> None:
        if not timedelta(0) < gap < DAY or gap.microseconds:
            raise ValueError(
                "the gap must be a whole number of seconds, and less than a day"
            )
        super().__init__(warehouse.spark)
        self.events = warehouse.table(build_seen_events_spec("session_events"))
        self.pieces = warehouse.table(SESSION_FRAGMENTS)
        self.nights = warehouse.table(DAY_BOUNDARY_SESSIONS)
        self.gap = gap

    def apply(self, batch_df: DataFrame) -> None:
        affected_dates = append_new_events(
            self.events, standardize_valid_rows(batch_df, "repo_name", "actor_login")
        )
        if not affected_dates:
            return
        self.pieces.replace_days(
            self._cut_at_midnight(self.events.read(affected_dates)), affected_dates
        )
        boundary_fragments_df = self.pieces.read(
            expand_dates(affected_dates, before=1, after=1)
        ).filter("near_midnight")
        self.nights.replace_days(
            self._join_at_midnight(boundary_fragments_df),
            expand_dates(affected_dates, before=1),
        )

    def read(self) -> DataFrame:
        boundary_sessions_df = self.nights.read()
        spans_full_day = col("whole_days") > 0
        return (
            merge_spans(
                boundary_sessions_df.filter(spans_full_day),
                ["actor_login"],
                self.gap,
                _COUNT_COLUMNS,
            )
            .unionByName(
                boundary_sessions_df.filter(~spans_full_day).select(
                    _SESSION_SCHEMA.names
                )
            )
            .unionByName(
                self.pieces.read()
                .filter("NOT near_midnight")
                .select(_SESSION_SCHEMA.names)
            )
        )

    def _with_reach(self, fragments_df: DataFrame) -> DataFrame:
        """Flag fragments within the gap of the previous day (`early`) or the next day (`late`)."""
        padded_start = timestamp_micros(unix_micros("first_at") - to_micros(self.gap))
        padded_end = timestamp_micros(unix_micros("last_at") + to_micros(self.gap))
        event_date = col("event_date")
        return fragments_df.withColumns(
            {
                "early": utc_day(padded_start) < event_date,
                "late": utc_day(padded_end) > event_date,
            }
        )

    def _cut_at_midnight(self, events_df: DataFrame) -> DataFrame:
        # Events in one gap-sized time bucket always share a session, so pre-aggregate by bucket.
        buckets_df = events_df.groupBy(
            "actor_login", "event_date", time_bucket("created_at", self.gap)
        ).agg(
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
            count("*").alias("events"),
            count_events_of_type(PUSH).alias("pushes"),
        )
        fragments_df = merge_spans(
            buckets_df, ["actor_login", "event_date"], self.gap, _COUNT_COLUMNS
        )
        return self._with_reach(fragments_df).withColumn(
            "near_midnight", col("early") | col("late")
        )

    def _join_at_midnight(self, boundary_fragments_df: DataFrame) -> DataFrame:
        """Merge session fragments across each day boundary.

        A full-day fragment is counted at the preceding boundary and adds a zero-count marker row
        at the following one.
        """
        event_date = col("event_date")
        spans_full_day = col("early") & col("late")
        min_date = lit(str(date.min)).cast("date")
        boundary_date = when(
            col("early") & (event_date > min_date), date_sub(event_date, 1)
        ).otherwise(event_date)
        fragments_df = self._with_reach(boundary_fragments_df).withColumn(
            "whole_days", spans_full_day.cast("bigint")
        )
        markers_df = fragments_df.filter(spans_full_day).withColumns(
            {
                "eve": event_date,
                "first_at": col("last_at"),
                **dict.fromkeys(_COUNT_COLUMNS, lit(0)),
            }
        )
        spans_df = fragments_df.withColumn("eve", boundary_date).unionByName(markers_df)
        return merge_spans(
            spans_df, ["actor_login", "eve"], self.gap, [*_COUNT_COLUMNS, "whole_days"]
        )
