"""Common queries on the raw event log."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from forgelens import schemas
from forgelens.days import DayRange
from forgelens.functions.accounts import DEFAULT_BOT_RULE, BotRule
from forgelens.functions.times import utc_day
from forgelens.plans.flatten import CHRONOLOGICAL
from forgelens.plans.staging import (
    dedup_events,
    distinct_events,
    having,
    lookback_filter,
    standardize_events,
    filter_event_days,
)


def raw_preview(raw: DataFrame, since: date, limit: int = 10) -> DataFrame:
    """Return the earliest raw rows on or after `since`, without cleaning them."""
    recent = lookback_filter(raw, since).select(schemas.FLAT_EVENT.names)
    return recent.orderBy(*CHRONOLOGICAL).limit(limit)


def daily_activity(raw: DataFrame) -> DataFrame:
    """Count distinct events per day and type."""
    return _count_by_day_and_type(distinct_events(raw))


def daily_activity_of_warehouse(
    raw: DataFrame, staged: DataFrame, staged_days: Collection[date]
) -> DataFrame:
    """Compute `daily_activity`, reusing already staged days to avoid shuffling their events."""
    is_staged = col("event_date").isin(sorted(staged_days))
    staged_counts = _count_by_day_and_type(having(staged.filter(is_staged), "event_id"))
    return staged_counts.unionByName(daily_activity(raw.filter(~is_staged)))


def _count_by_day_and_type(events: DataFrame) -> DataFrame:
    by_day = events.groupBy(utc_day().alias("event_date"), "event_type")
    return by_day.agg(count("*").alias("events"))


def repo_recent_activity(
    raw: DataFrame, repo_name: str, date_range: DayRange
) -> DataFrame:
    """Count one repository's events per day and type. Both filters are pushed down to the scan."""
    return daily_activity(
        filter_event_days(raw, date_range).filter(col("repo_name") == repo_name)
    )


def bot_events(raw: DataFrame, rule: BotRule = DEFAULT_BOT_RULE) -> DataFrame:
    """Return deduplicated bot events, including those with missing fields."""
    return dedup_events(standardize_events(raw.filter(rule.matches())))
