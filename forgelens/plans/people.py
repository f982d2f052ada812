"""Contributor analyses: profiles, cohort retention, and external versus core contributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    unix_micros,
    when,
)

from forgelens.functions.accounts import DEFAULT_BOT_RULE, BotRule
from forgelens.functions.events import PULL, PUSH, is_event_type
from forgelens.functions.measures import top_name_by
from forgelens.functions.times import utc_day, utc_week
from forgelens.operators.joins import skew_join
from forgelens.operators.sequences import streak_key
from forgelens.plans.staging import (
    filter_human_events,
    dedup_events,
    distinct_events,
    standardize_valid_rows,
)


def contributor_profiles(
    raw: DataFrame, bot_rule: BotRule = DEFAULT_BOT_RULE
) -> DataFrame:
    """Summarize events, repositories and active days per `actor_id`, with its latest login."""
    events = distinct_events(raw, "repo_name", "actor_id", "actor_login")
    return (
        _compute_activity_regularity(events)
        .join(_reach(events), "actor_id")
        .select(
            "actor_id",
            "actor_login",
            bot_rule.contributor_type().alias("contributor_type"),
            "events",
            "first_at",
            "last_at",
            "repos",
            "top_repo",
            "active_days",
            "longest_streak",
        )
    )


def _reach(events: DataFrame) -> DataFrame:
    return (
        events.groupBy("actor_id", "repo_name")
        .agg(count("*").alias("repo_events"))
        .groupBy("actor_id")
        .agg(
            F.sum("repo_events").alias("events"),
            count("*").alias("repos"),
            top_name_by("repo_name", by=col("repo_events")).alias("top_repo"),
        )
    )


def _compute_activity_regularity(events: DataFrame) -> DataFrame:
    common_aggs = [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        top_name_by("actor_login", by=unix_micros("last_at")).alias("actor_login"),
    ]
    streak_days = (datediff(F.max("day"), F.min("day")) + 1).cast("bigint")
    return (
        events.groupBy("actor_id", "actor_login", utc_day().alias("day"))
        .agg(
            F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at")
        )
        .withColumn("streak", streak_key("actor_id", "day"))
        .groupBy("actor_id", "streak")
        .agg(*common_aggs, streak_days.alias("days"))
        .groupBy("actor_id")
        .agg(
            *common_aggs,
            F.sum("days").alias("active_days"),
            F.max("days").alias("longest_streak"),
        )
    )


def contributor_retention(
    raw: DataFrame, bot_rule: BotRule = DEFAULT_BOT_RULE
) -> DataFrame:
    """Compute weekly retention for cohorts defined by contributor type and first active week."""
    cohort_window = Window.partitionBy("contributor_type", "cohort_week")
    weeks_since = (datediff("week", "cohort_week") / 7).cast("int")
    return (
        standardize_valid_rows(raw, "repo_name", "actor_login")
        .select("actor_login", utc_week().alias("week"))
        .distinct()
        .withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("actor_login"))
        )
        .groupBy(
            bot_rule.contributor_type().alias("contributor_type"),
            "cohort_week",
            weeks_since.alias("weeks_since"),
        )
        .agg(count("*").alias("active"))
        # Every member is active in the cohort's first week, so the maximum is the cohort size.
        .withColumn("cohort_size", F.max("active").over(cohort_window))
        .withColumn("retention", col("active") / col("cohort_size"))
    )


def external_contributions(
    raw: DataFrame, bot_rule: BotRule = DEFAULT_BOT_RULE
) -> DataFrame:
    """Count each repository's pull request events by non-bot users who had not yet pushed to it."""
    contributor_keys = ["repo_name", "actor_login"]
    events = standardize_valid_rows(
        filter_human_events(raw, bot_rule), *contributor_keys
    )
    first_pushes = (
        events.filter(is_event_type(PUSH))
        .groupBy(contributor_keys)
        .agg(F.min("created_at").alias("first_push_at"))
    )
    core_counts = first_pushes.groupBy("repo_name").agg(
        count("*").alias("core_contributors")
    )
    first_push_at = col("first_push_at")
    external_login = when(
        first_push_at.isNull() | (first_push_at > col("created_at")), col("actor_login")
    )
    return (
        skew_join(
            dedup_events(events.filter(is_event_type(PULL))),
            first_pushes,
            contributor_keys,
            "left",
        )
        .groupBy("repo_name")
        .agg(
            count("*").alias("pulls"),
            count(external_login).alias("external_pulls"),
            (count(external_login) / count("*")).alias("external_share"),
            count_distinct(external_login).alias("external_contributors"),
        )
        .join(core_counts, "repo_name", "left")
        .fillna(0, ["core_contributors"])
    )
