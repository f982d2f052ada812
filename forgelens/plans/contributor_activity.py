"""Daily human vs. bot activity: event counts and reach (distinct contributors and repositories).

Event counts and distinct counts are separate aggregations. Duplicates cannot change a distinct
count, so Catalyst removes the upstream deduplication. The count then runs on the scan partitions,
where rows are clustered by day and partial aggregation merges most values before the shuffle. The
shuffle key includes the counted value, which avoids skew even though a day has only two groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import count, count_distinct

from forgelens.functions.accounts import DEFAULT_BOT_RULE, BotRule
from forgelens.functions.events import (
    CREATE,
    FORK,
    ISSUE,
    PULL,
    PUSH,
    count_events_of_type,
)
from forgelens.functions.times import utc_day, utc_month, utc_week
from forgelens.plans.staging import (
    dedup_events,
    standardize_valid_rows,
    valid_actor_events,
)

TYPE_COUNTS = {
    "push_events": PUSH,
    "pull_events": PULL,
    "issue_events": ISSUE,
    "create_events": CREATE,
    "fork_events": FORK,
}
DISTINCT_COUNT_COLUMNS = {
    "unique_contributors": "actor_login",
    "unique_contributor_ids": "actor_id",
    "repos_affected": "repo_name",
}


def classify_contributors(
    events: DataFrame, rule: BotRule = DEFAULT_BOT_RULE
) -> DataFrame:
    """Add a `contributor_type` column derived from the actor login."""
    return events.withColumn("contributor_type", rule.contributor_type())


def contributor_events(
    staged: DataFrame, rule: BotRule = DEFAULT_BOT_RULE
) -> DataFrame:
    """Return the staged events attributable to a contributor, classified as human or bot."""
    return classify_contributors(valid_actor_events(staged), rule)


def _group_by_day_and_contributor_type(classified: DataFrame) -> GroupedData:
    return classified.groupBy(utc_day().alias("activity_date"), "contributor_type")


def daily_contributor_counts(classified: DataFrame) -> DataFrame:
    """Count events per day and contributor type. These counts are additive across days."""
    type_aggs = [
        count_events_of_type(event_type).alias(name)
        for name, event_type in TYPE_COUNTS.items()
    ]
    return _group_by_day_and_contributor_type(classified).agg(
        count("*").alias("total_events"), *type_aggs
    )


def daily_distinct_reach(classified: DataFrame) -> DataFrame:
    """Count distinct logins, accounts and repositories exactly. Not additive across days."""
    return _group_by_day_and_contributor_type(classified).agg(
        *[
            count_distinct(column).alias(name)
            for name, column in DISTINCT_COUNT_COLUMNS.items()
        ]
    )


def combine_counts_and_reach(counts: DataFrame, reach: DataFrame) -> DataFrame:
    """Join the daily event counts and daily distinct counts into mart rows."""
    join_keys = ["activity_date", "contributor_type"]
    # Both have the same keys, but only an outer join is pruned when no distinct count is read.
    return counts.join(reach, join_keys, "left").select(
        *join_keys, "total_events", *DISTINCT_COUNT_COLUMNS, *TYPE_COUNTS
    )


def human_vs_bot_activity(
    staged: DataFrame, rule: BotRule = DEFAULT_BOT_RULE
) -> DataFrame:
    """Compute the contributor mart from staged events."""
    classified = contributor_events(staged, rule)
    return combine_counts_and_reach(
        daily_contributor_counts(classified), daily_distinct_reach(classified)
    )


def period_activity(raw: DataFrame, rule: BotRule = DEFAULT_BOT_RULE) -> DataFrame:
    """Count events, logins and repositories per week and per month, by contributor type."""
    group_keys = ["grain", "period_start", "contributor_type"]

    def group_by_period(events: DataFrame) -> GroupedData:
        id_columns = ["contributor_type", "actor_login", "repo_name"]
        return (
            classify_contributors(events, rule)
            .withColumns({"week": utc_week(), "month": utc_month()})
            .unpivot(id_columns, ["week", "month"], "grain", "period_start")
            .groupBy(group_keys)
        )

    valid_events = standardize_valid_rows(raw, "repo_name", "actor_login")
    counts = group_by_period(dedup_events(valid_events)).agg(
        count("*").alias("total_events")
    )
    reach = group_by_period(valid_events).agg(
        count_distinct("actor_login").alias("unique_contributors"),
        count_distinct("repo_name").alias("repos_affected"),
    )
    return counts.join(reach, group_keys)
