"""Repository health metrics: contributor concentration and dormancy."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    datediff,
    floor,
    least,
    lit,
    when,
)

from forgelens.functions.accounts import DEFAULT_BOT_RULE, BotRule
from forgelens.functions.events import MIN_ACTIVITY, PULL, PUSH
from forgelens.functions.measures import total
from forgelens.functions.times import utc_day
from forgelens.plans.flatten import filter_event_types
from forgelens.plans.staging import filter_human_events, distinct_events


def contributor_concentration(
    raw: DataFrame, rule: BotRule = DEFAULT_BOT_RULE
) -> DataFrame:
    """Measure how concentrated each repository's pushes and pull requests are among humans.

    `bus_factor` is the minimum number of contributors who account for more than half of these
    events. Contributors with equal event counts are grouped before the window is applied, so a
    repository with n events has at most sqrt(2n) rows in its window partition.
    """
    event_count = col("each")
    num_actors = col("people")
    window = Window.partitionBy("repo_name")
    preceding_events = (
        F.sum(event_count * num_actors).over(window.orderBy(event_count.desc()))
        - event_count * num_actors
    )
    events_to_majority = (
        floor(F.sum(event_count * num_actors).over(window) / 2) + 1 - preceding_events
    )
    return (
        distinct_events(
            filter_human_events(filter_event_types(raw, [PUSH, PULL]), rule),
            "repo_name",
        )
        .groupBy("repo_name", "actor_login")
        .agg(count("*").alias("each"))
        .groupBy("repo_name", "each")
        .agg(count("*").alias("people"))
        .withColumn("needed", least(num_actors, ceil(events_to_majority / event_count)))
        .groupBy("repo_name")
        .agg(
            F.sum(event_count * num_actors).alias("code_events"),
            F.sum(num_actors).alias("contributors"),
            (F.max(event_count) / F.sum(event_count * num_actors)).alias("top_share"),
            total("needed", where=col("needed") > 0).alias("bus_factor"),
        )
    )


def dormant_repos(
    raw: DataFrame,
    today: date,
    min_inactive_days: int = 30,
    min_activity: int = MIN_ACTIVITY,
    rule: BotRule = DEFAULT_BOT_RULE,
) -> DataFrame:
    """Find previously active repositories with no human events for at least `min_inactive_days`.

    `bot_events_since` shows whether automation makes a dormant repository appear active. Grouping
    by ID prevents a renamed repository from being reported as dormant.
    """
    day = col("day")
    human_events = col("humans")
    last_human_day = col("last_human_day")
    last_human_day_expr = F.max(when(human_events > 0, day)).over(
        Window.partitionBy("repo_id")
    )
    return (
        distinct_events(raw, "repo_id", "actor_login")
        .groupBy("repo_id", utc_day().alias("day"))
        .agg(
            count_if(~rule.matches()).alias("humans"),
            count_if(rule.matches()).alias("bots"),
        )
        .withColumn("last_human_day", last_human_day_expr)
        .groupBy("repo_id", "last_human_day")
        .agg(
            datediff(lit(today), last_human_day).alias("quiet_days"),
            F.sum(human_events).alias("human_events"),
            total("bots", where=day > last_human_day).alias("bot_events_since"),
        )
        .filter(
            (col("quiet_days") >= min_inactive_days)
            & (col("human_events") > min_activity)
        )
    )
