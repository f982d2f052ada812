"""Repository activity rankings: daily counts, rolling sums, scores and ranks.

Events are aggregated by day before any window function runs, which reduces even the busiest
repository to one row per day and id. The optional `within` columns are extra partition keys for
computing several independent rankings in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, asc_nulls_first, col, count, desc, greatest, lit

from forgelens.functions.events import (
    FORK,
    ISSUE,
    MIN_ACTIVITY,
    PULL,
    PUSH,
    DEFAULT_EVENT_WEIGHTS,
    EventWeights,
    count_events_of_type,
)
from forgelens.functions.times import utc_day
from forgelens.operators.ranking import row_numbers, top_k
from forgelens.operators.windows import with_rolling_day_sums, with_rolling_row_sums
from forgelens.plans.staging import valid_repo_events
from forgelens.scratch import materialize_if_large

REPO_DAY_KEYS = ("metric_date", "repo_name", "repo_id")
SCORED_TYPES = {"forks": FORK, "issues": ISSUE, "pushes": PUSH, "pulls": PULL}
_ROLLING_SUMS = {
    f"{name}_7d": f"daily_{name}" for name in (*SCORED_TYPES, "total_activities")
}


@dataclass(frozen=True)
class RankingRules:
    """Settings for repository scoring and the size of the daily leaderboard."""

    window_size: int = 7
    weights: EventWeights = DEFAULT_EVENT_WEIGHTS
    min_activity: int = MIN_ACTIVITY
    top_k: int = 10

    def __post_init__(self) -> None:
        if self.window_size < 1 or self.top_k < 1:
            raise ValueError("window_size and top_k must be at least 1")


DEFAULT_RANKING_RULES = RankingRules()


def daily_repo_counts(events: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Count deduplicated events per day, repository name and id, by scored type and in total."""
    return events.groupBy(
        *within, utc_day().alias("metric_date"), "repo_name", "repo_id"
    ).agg(
        *[
            count_events_of_type(event_type).alias(f"daily_{name}")
            for name, event_type in SCORED_TYPES.items()
        ],
        count("*").alias("daily_total_activities"),
    )


def prepare_daily_counts(events: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the daily counts, materialized if large because the rolling sums read them twice."""
    return materialize_if_large(daily_repo_counts(events, within))


def rolling_activity(
    daily_counts: DataFrame,
    window_size: int = DEFAULT_RANKING_RULES.window_size,
    within: Sequence[str] = (),
) -> DataFrame:
    """Compute rolling sums per `repo_name` over the last `window_size` daily rows.

    Inactive days have no row, so the window may span weeks. A rename resets the sums, and a reused
    name inherits them.
    """
    rolling_sums = with_rolling_row_sums(
        daily_counts,
        [*within, "repo_name"],
        ["metric_date", "repo_id"],
        window_size,
        _ROLLING_SUMS,
    )
    return rolling_sums.select(*within, *REPO_DAY_KEYS, *_ROLLING_SUMS)


def rolling_calendar_activity(
    daily_counts: DataFrame, days: int = DEFAULT_RANKING_RULES.window_size
) -> DataFrame:
    """Compute rolling sums per `repo_name`, across all ids, over the last `days` calendar days."""
    rolling_sums = with_rolling_day_sums(
        daily_counts, ["repo_name"], "metric_date", days, _ROLLING_SUMS
    )
    return rolling_sums.select(*REPO_DAY_KEYS, *_ROLLING_SUMS)


def min_activity_filter(
    rolling: DataFrame, min_activity: int = MIN_ACTIVITY
) -> DataFrame:
    """Keep rows whose rolling total is strictly above `min_activity`."""
    return rolling.filter(col("total_activities_7d") > min_activity)


def normalized_score(rolling: DataFrame) -> DataFrame:
    """Add the fraction (0 to 1) of events in the rolling window that are of a scored type."""
    scored_count = sum(col(f"{name}_7d") for name in SCORED_TYPES)
    scored_fraction = scored_count / greatest("total_activities_7d", lit(1))
    return rolling.withColumn("activity_score_normalized", scored_fraction)


def weighted_score(
    rolling: DataFrame, weights: EventWeights = DEFAULT_EVENT_WEIGHTS
) -> DataFrame:
    """Add the weighted activity score used to rank repositories."""
    score = weights.of_counts(**{name: f"{name}_7d" for name in SCORED_TYPES})
    return rolling.withColumn("weighted_activity_score", score)


def score_repos(
    daily_counts: DataFrame,
    rules: RankingRules = DEFAULT_RANKING_RULES,
    within: Sequence[str] = (),
) -> DataFrame:
    """Compute normalized and weighted scores for rows above the rolling activity threshold."""
    return (
        rolling_activity(daily_counts, rules.window_size, within)
        .transform(min_activity_filter, rules.min_activity)
        .transform(normalized_score)
        .transform(weighted_score, rules.weights)
    )


def _ranking_order() -> list[Column]:
    return [
        desc("weighted_activity_score"),
        asc("repo_name"),
        asc_nulls_first("repo_id"),
    ]


def rank_repos(scored: DataFrame) -> DataFrame:
    """Rank all rows within each day from 1, without sorting a whole day in one task."""
    return row_numbers(scored, ["metric_date"], _ranking_order(), "activity_rank")


def top_repos_per_day(
    daily_counts: DataFrame,
    rules: RankingRules = DEFAULT_RANKING_RULES,
    within: Sequence[str] = (),
) -> DataFrame:
    """Score the daily counts and return the top-k rows per day with their `activity_rank`."""
    return top_scored_per_day(score_repos(daily_counts, rules, within), rules, within)


def top_scored_per_day(
    scored: DataFrame,
    rules: RankingRules = DEFAULT_RANKING_RULES,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the top-k scored rows per day with their `activity_rank`."""
    return top_k(
        scored, [*within, "metric_date"], _ranking_order(), rules.top_k, "activity_rank"
    )


def most_active_repos(
    staged: DataFrame, rules: RankingRules = DEFAULT_RANKING_RULES
) -> DataFrame:
    """Compute the repository mart from staged events."""
    return top_repos_per_day(prepare_daily_counts(valid_repo_events(staged)), rules)
