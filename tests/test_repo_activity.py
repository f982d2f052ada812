"""Tests for repository scoring and ranking against hand-computed results."""

import pytest

from forgelens.functions.events import CREATE, FORK, ISSUE, PULL, PUSH, EventWeights
from forgelens.plans.repo_activity import (
    DEFAULT_RANKING_RULES,
    RankingRules,
    daily_repo_counts,
    most_active_repos,
    rolling_activity,
    rolling_calendar_activity,
)
from forgelens.plans.staging import stage_events
from forgelens.queries.defaults import DEFAULT_RUN
from tests.builders import events, create_df, march, values

SCORE_COLUMNS = (
    "total_activities_7d",
    "weighted_activity_score",
    "activity_score_normalized",
)
TEN_SCORED_EVENTS = [
    row
    for event_type, count in {FORK: 2, ISSUE: 3, PUSH: 4, PULL: 1}.items()
    for row in events(count, type=event_type)
]


def mart(spark, rows, rules=DEFAULT_RANKING_RULES):
    return most_active_repos(stage_events(create_df(spark, rows), DEFAULT_RUN), rules)


def test_excludes_repo_with_exactly_ten_events(spark):
    assert mart(spark, TEN_SCORED_EVENTS).isEmpty()


def test_create_events_count_toward_threshold_but_not_score(spark):
    assert values(
        mart(spark, TEN_SCORED_EVENTS + events(1, type=CREATE)), *SCORE_COLUMNS
    ) == [(11, 27, 10 / 11)]
    assert values(mart(spark, events(11, type=CREATE)), *SCORE_COLUMNS) == [
        (11, 0, 0.0)
    ]


def test_rolling_sums_span_active_days_or_calendar_days(spark):
    rows = [row for day in range(1, 23, 3) for row in events(2, march(day))]
    daily_df = daily_repo_counts(stage_events(create_df(spark, rows), DEFAULT_RUN))
    assert values(rolling_activity(daily_df), "pushes_7d") == [
        2,
        4,
        6,
        8,
        10,
        12,
        14,
        14,
    ]
    assert values(rolling_calendar_activity(daily_df), "pushes_7d") == [
        2,
        4,
        6,
        6,
        6,
        6,
        6,
        6,
    ]


def test_ranking_breaks_ties_by_name_and_keeps_top_ten(spark):
    rows = [row for n in range(12, 0, -1) for row in events(11, repo_name=f"t/r{n:02}")]
    ranked = values(mart(spark, rows), "activity_rank", "repo_name")
    assert ranked == [(n, f"t/r{n:02}") for n in range(1, 11)]


def test_repos_with_same_name_share_rolling_sums(spark):
    rows = events(6, repo_id=2) + events(6, repo_id=None)
    assert values(mart(spark, rows), "repo_id", "total_activities_7d") == [(2, 12)]


def test_repo_rename_resets_rolling_sums(spark):
    assert mart(
        spark, events(6, march(1)) + events(6, march(2), repo_name="acme/new")
    ).isEmpty()


def test_applies_custom_ranking_rules(spark):
    rows = (
        events(9, march(1))
        + events(2, march(2))
        + events(3, march(2), repo_name="b", type=FORK)
    )
    rules = RankingRules(
        window_size=1, weights=EventWeights(push=10), min_activity=1, top_k=1
    )
    ranked = values(mart(spark, rows, rules), "repo_name", "weighted_activity_score")
    assert ranked == [("acme/app", 20), ("acme/app", 90)]


@pytest.mark.parametrize("rule", ["window_size", "top_k"])
def test_rejects_invalid_ranking_rules(rule):
    with pytest.raises(ValueError, match=rule):
        RankingRules(**{rule: 0})
