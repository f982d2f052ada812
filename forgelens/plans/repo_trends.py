"""Repository trends: growth, leaderboard streaks, name history and weekly seasonality."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    min_by,
    try_divide,
    when,
)

from forgelens.functions.accounts import DEFAULT_BOT_RULE, BotRule
from forgelens.functions.events import MIN_ACTIVITY, DEFAULT_EVENT_WEIGHTS, EventWeights
from forgelens.functions.measures import histogram, array_argmax
from forgelens.functions.times import (
    to_micros,
    micros_between,
    utc_hour,
    utc_week,
    utc_weekday,
)
from forgelens.operators.joins import skew_join
from forgelens.operators.ranking import top_k
from forgelens.operators.sequences import (
    previous_week_value,
    streak_key,
    find_value_runs,
)
from forgelens.plans.repo_activity import (
    DEFAULT_RANKING_RULES,
    REPO_DAY_KEYS,
    RankingRules,
    prepare_daily_counts,
    top_repos_per_day,
)
from forgelens.plans.staging import (
    dedup_events,
    distinct_events,
    standardize_valid_rows,
    valid_repo_events,
)
from forgelens.scratch import fits_broadcast_threshold, materialize


def weekly_scores(
    raw: DataFrame, repo_col: str, weights: EventWeights = DEFAULT_EVENT_WEIGHTS
) -> DataFrame:
    """Sum event scores per week and repository, using `repo_col` as the repository key."""
    return (
        distinct_events(raw, repo_col)
        .groupBy(utc_week().alias("week_start"), repo_col)
        .agg(F.sum(weights.of_event()).alias("score"))
    )


def trending_repos(
    raw: DataFrame, k: int = 10, weights: EventWeights = DEFAULT_EVENT_WEIGHTS
) -> DataFrame:
    """Return each week's top `k` repositories by score gain over the previous calendar week."""
    score_gains = (
        weekly_scores(raw, "repo_name", weights)
        .withColumn("previous_score", previous_week_value("score", "repo_name"))
        .withColumn("gain", col("score") - col("previous_score"))
        .filter(col("gain") > 0)
    )
    return top_k(
        score_gains, ["week_start"], [desc("gain"), "repo_name"], k, "trend_rank"
    )


def emerging_repos(
    raw: DataFrame,
    metadata: DataFrame,
    max_age: timedelta = timedelta(days=30),
    min_activity: int = MIN_ACTIVITY,
    weights: EventWeights = DEFAULT_EVENT_WEIGHTS,
) -> DataFrame:
    """Find repositories with more than `min_activity` events within `max_age` of their creation."""
    repos = metadata.select(
        "repo_id",
        col("repo_name").alias("listed_name"),
        col("created_at").alias("repo_created_at"),
    )
    age_micros = micros_between("repo_created_at", "created_at")
    is_early = (age_micros >= 0) & (age_micros < to_micros(max_age))
    events = standardize_valid_rows(raw, "repo_id")
    if fits_broadcast_threshold(repos):
        # Broadcast and filter before deduplicating, so only the few early events are shuffled.
        early_events = (
            events.join(broadcast(repos), "repo_id").filter(is_early).distinct()
        )
    else:
        early_events = skew_join(dedup_events(events), repos, "repo_id").filter(
            is_early
        )
    return (
        early_events.groupBy(
            "repo_id", col("listed_name").alias("repo_name"), "repo_created_at"
        )
        .agg(
            count("*").alias("early_events"),
            F.sum(weights.of_event()).alias("early_score"),
            count_distinct("actor_login").alias("contributors"),
        )
        .filter(col("early_events") > min_activity)
    )


def human_only_leaderboard(
    staged: DataFrame,
    rules: RankingRules = DEFAULT_RANKING_RULES,
    bot_rule: BotRule = DEFAULT_BOT_RULE,
) -> DataFrame:
    """Rank repositories by human events only and add their overall rank, in a single pass."""
    human_only_flags = when(~bot_rule.matches(), lit([False, True])).otherwise(
        lit([False])
    )
    within = ["human_only"]
    events = valid_repo_events(staged).withColumn(
        "human_only", explode(human_only_flags)
    )
    human_only = col("human_only")
    rank = col("activity_rank")
    return (
        top_repos_per_day(prepare_daily_counts(events, within), rules, within)
        .groupBy(*REPO_DAY_KEYS)
        .agg(
            F.max(when(human_only, col("weighted_activity_score"))).alias(
                "human_score"
            ),
            F.max(when(human_only, rank)).alias("human_rank"),
            F.max(when(~human_only, rank)).alias("overall_rank"),
        )
        .filter(col("human_rank").isNotNull())
    )


def leaderboard_streaks(repo_mart: DataFrame) -> DataFrame:
    """Find streaks of consecutive days in the mart for each `repo_name`."""
    return (
        repo_mart.groupBy("repo_name", "metric_date")
        .agg(F.min("activity_rank").alias("rank"))
        .withColumn("streak", streak_key("repo_name", "metric_date"))
        .groupBy("repo_name", "streak")
        .agg(
            F.min("metric_date").alias("first_date"),
            F.max("metric_date").alias("last_date"),
            count("*").alias("days"),
            min_by("rank", "metric_date").alias("entry_rank"),
            F.min("rank").alias("best_rank"),
        )
        .drop("streak")
    )


def repo_name_history(raw: DataFrame) -> DataFrame:
    """Derive each repository's name history from its events, as SCD Type 2 validity intervals.

    Most repositories are never renamed and only need an aggregation. Only the events of renamed
    repositories are sorted.
    """
    events = distinct_events(raw, "repo_id", "repo_name")
    repos = materialize(
        events.groupBy("repo_id", "repo_name")
        .agg(F.min("created_at").alias("valid_from"), count("*").alias("events"))
        .groupBy("repo_id")
        .agg(
            (count("*") > 1).alias("renamed"),
            *[
                F.min(name).alias(name)
                for name in ("repo_name", "valid_from", "events")
            ],
        )
    )
    never_renamed = (
        repos.filter("NOT renamed").drop("renamed").withColumn("spell", lit(1))
    )
    renamed_repo_events = skew_join(
        events, repos.filter("renamed").select("repo_id"), "repo_id", "semi"
    )
    name_intervals = find_value_runs(
        renamed_repo_events, "repo_id", "repo_name", "created_at", "event_id"
    ).select(
        "repo_id",
        col("run").alias("spell"),
        "repo_name",
        col("starts_at").alias("valid_from"),
        col("next_at").alias("valid_to"),
        col("length").alias("events"),
    )
    return name_intervals.unionByName(never_renamed, allowMissingColumns=True)


def weekly_seasonality(raw: DataFrame, min_activity: int = MIN_ACTIVITY) -> DataFrame:
    """Compute each active repository's weekend-to-weekday ratio and peak UTC weekday and hour."""
    weekday = col("weekday")
    weekday_events = col("weekday_events")
    weekend_events = col("weekend_events")
    return (
        distinct_events(raw, "repo_name")
        .select("repo_name", utc_weekday().alias("weekday"), utc_hour().alias("hour"))
        .groupBy("repo_name")
        .agg(
            count_if(weekday <= 5).alias("weekday_events"),
            count_if(weekday > 5).alias("weekend_events"),
            histogram(weekday, range(1, 8)).alias("by_weekday"),
            histogram(col("hour"), range(24)).alias("by_hour"),
        )
        .filter(weekday_events + weekend_events > min_activity)
        .select(
            "repo_name",
            weekday_events,
            weekend_events,
            try_divide(weekend_events / 2, weekday_events / 5).alias("weekend_ratio"),
            array_argmax("by_weekday").alias("peak_weekday"),
            (array_argmax("by_hour") - 1).alias("peak_hour"),
        )
    )
