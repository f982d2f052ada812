"""Standardize the raw event log and remove the duplicates introduced by reruns."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from forgelens import schemas
from forgelens.days import DayRange, start_of_day, utc_now
from forgelens.functions.accounts import DEFAULT_BOT_RULE, BotRule
from forgelens.functions.events import event_id
from forgelens.functions.times import utc_day

LOOKBACK_DAYS = 90


@dataclass(frozen=True)
class Run:
    """A run's date, lookback window and start time. Pin these to make the run reproducible."""

    today: date = field(default_factory=lambda: utc_now().date())
    lookback_days: int = LOOKBACK_DAYS
    started_at: datetime = field(default_factory=utc_now)

    def __post_init__(self) -> None:
        if self.lookback_days < 0:
            raise ValueError(f"the lookback cannot be {self.lookback_days} days")

    @property
    def cutoff(self) -> date:
        """The first day of the lookback window."""
        return self.today - timedelta(self.lookback_days)


def with_event_date(events: DataFrame) -> DataFrame:
    """Add the `event_date` partition column."""
    return events.withColumn("event_date", utc_day())


def lookback_filter(events: DataFrame, cutoff: date) -> DataFrame:
    """Keep events on or after `cutoff`, with no upper bound. Earlier partitions are pruned."""
    if "event_date" in events.columns:
        events = events.filter(col("event_date") >= cutoff)
    return events.filter(col("created_at") >= start_of_day(cutoff))


def filter_event_days(events: DataFrame, date_range: DayRange) -> DataFrame:
    """Keep events within `date_range`. Other partitions are pruned."""
    if "event_date" in events.columns:
        events = events.filter(
            col("event_date").between(date_range.first, date_range.last)
        )
    return events.filter(date_range.holds_instant(col("created_at")))


def standardize_events(raw: DataFrame, *keep: str, strict: bool = True) -> DataFrame:
    """Select the event columns and those in `keep`, with the id parsed as an integer.

    A malformed id fails the job, or becomes null if not `strict`.
    """
    typed_cols = {"event_id": event_id(col("id"), strict), "event_type": col("type")}
    return raw.withColumns(typed_cols).select(*schemas.EVENT.names, *keep)


def to_raw_schema(events: DataFrame) -> DataFrame:
    """Convert standardized events back to the raw table schema."""
    renamed = events.withColumnsRenamed({"event_id": "id", "event_type": "type"})
    return with_event_date(renamed.withColumn("id", col("id").cast("string")))


def dedup_events(events: DataFrame) -> DataFrame:
    """Deduplicate events. Rows that share an id but differ in another event column are distinct.

    The shuffle key is the whole row, so a hot repository or account does not cause skew.
    """
    return events.select(schemas.EVENT.names).distinct()


def audit_stamp(rows: DataFrame, column: str, instant: datetime) -> DataFrame:
    """Add an audit timestamp column identifying the run that produced each row."""
    return rows.withColumn(column, lit(instant))


def validity_flags(events: DataFrame) -> DataFrame:
    """Flag whether the event id, type and repository name are non-null. No rows are dropped."""
    return events.withColumns(
        {
            "is_valid_event_id": col("event_id").isNotNull(),
            "is_valid_type": col("event_type").isNotNull(),
            "is_valid_repo": col("repo_name").isNotNull(),
        }
    )


def stage_events(raw: DataFrame, run: Run, strict: bool = True) -> DataFrame:
    """Standardize and deduplicate the lookback window's events, adding audit and validity columns."""
    return (
        lookback_filter(raw, run.cutoff)
        .transform(standardize_events, strict=strict)
        .transform(dedup_events)
        .transform(audit_stamp, "staged_at", run.started_at)
        .transform(validity_flags)
    )


def valid_repo_events(staged: DataFrame) -> DataFrame:
    """Keep staged events with a valid event id and repository name. Type and actor may be null."""
    return staged.filter(col("is_valid_event_id") & col("is_valid_repo"))


def valid_actor_events(staged: DataFrame) -> DataFrame:
    """Keep valid repository events that also have a non-null `actor_login`."""
    return valid_repo_events(staged).filter(col("actor_login").isNotNull())


def having(rows: DataFrame, *required: str) -> DataFrame:
    """Drop rows with a null in any `required` column. Unlike `dropna`, allows predicate pushdown."""
    return rows.filter(" AND ".join(f"{name} IS NOT NULL" for name in required))


def standardize_valid_rows(raw: DataFrame, *required: str) -> DataFrame:
    """Standardize raw rows with non-null `id`, `created_at` and `required` columns.

    Duplicates are kept, which saves a shuffle when they cannot affect the result.
    """
    return standardize_events(having(raw, "id", "created_at", *required))


def distinct_events(raw: DataFrame, *required: str) -> DataFrame:
    """Return the full history's distinct events with non-null id, timestamp and `required`."""
    return dedup_events(standardize_valid_rows(raw, *required))


def filter_human_events(
    events: DataFrame, bot_rule: BotRule = DEFAULT_BOT_RULE
) -> DataFrame:
    """Keep events whose login is non-null and does not match `bot_rule`."""
    return events.filter(~bot_rule.matches())
