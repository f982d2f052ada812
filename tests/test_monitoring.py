"""Tests for load audits and repository health metrics, using hand-computed cases."""

from datetime import timedelta

import pytest

from forgelens import schemas
from forgelens.plans.audits import volume_anomalies
from forgelens.plans.health import contributor_concentration, dormant_repos
from forgelens.plans.revisions import leaderboard_revisions
from forgelens.plans.stars import star_growth
from tests.builders import parse_utc, events, create_df, march, values


def test_volume_anomalies_flags_missing_day_but_not_normal_weekend_dip(spark):
    days = [march(31) - timedelta(days_ago) for days_ago in range(35)]
    volumes = {day: 1 if day.weekday() > 4 else 4 for day in days} | {
        march(26): 0,
        march(30): 4,
    }
    rows = [row for day, count in volumes.items() for row in events(count, day)]
    verdicts = volume_anomalies(create_df(spark, rows))
    flagged = verdicts.filter("verdict IN ('drop', 'spike')")
    assert values(flagged, "event_date", "verdict") == [
        (march(26), "drop"),
        (march(30), "spike"),
    ]
    assert verdicts.filter("verdict = 'unknown'").count() == 28


def test_volume_anomalies_flags_day_loaded_exactly_twice(spark):
    rows = events(4, march(1)) * 2 + events(4, march(2)) + events(1, march(2)) * 2
    actual = values(
        volume_anomalies(create_df(spark, rows)), "events", "row_count", "verdict"
    )
    assert actual == [(4, 8, "reloaded"), (5, 6, "unknown")]


def test_late_event_revises_only_leaderboards_before_its_arrival(spark):
    rows = events(12, march(1), loaded_at=parse_utc("2024-03-04"))
    for day in (2, 3, 6):
        rows += events(1, march(day), loaded_at=parse_utc(str(march(day + 1))))
    revisions_df = leaderboard_revisions(create_df(spark, rows), march(1))
    expected = [(march(1), None, 1), (march(2), None, 1)]
    assert values(revisions_df, "metric_date", "on_time_rank", "final_rank") == expected


def test_late_events_revise_ranks_but_late_duplicates_do_not(spark):
    on_time = events(11, loaded_at=parse_utc("2024-03-02 23:00"))
    late = [
        row | {"loaded_at": parse_utc("2024-03-03")}
        for row in on_time + events(12, repo_name="b")
    ]
    revisions_df = leaderboard_revisions(create_df(spark, on_time + late), march(1))
    actual = values(revisions_df, "repo_name", "on_time_rank", "final_rank")
    assert actual == [("acme/app", 1, 2), ("b", None, 1)]


@pytest.mark.parametrize(
    ("counts", "bus_factor"), [([6, 5], 1), ([5, 5], 2), ([3, *[1] * 7], 4)]
)
def test_bus_factor_requires_strict_majority_of_human_activity(
    spark, counts, bus_factor
):
    rows = [
        row
        for n, count in enumerate(counts)
        for row in events(count, actor_login=f"p{n}")
    ]
    raw_df = create_df(spark, rows + events(50, actor_login="robot"))
    assert values(contributor_concentration(raw_df), "bus_factor") == [bus_factor]


def test_bot_activity_does_not_prevent_dormancy(spark):
    bot_events = [
        row for day in (1, 20) for row in events(3, march(day), actor_login="robot")
    ]
    raw_df = create_df(spark, events(11, march(1)) + bot_events)
    assert dormant_repos(raw_df, march(30)).isEmpty()
    assert values(
        dormant_repos(raw_df, march(31)), "quiet_days", "bot_events_since"
    ) == [(30, 3)]


def test_star_growth_counts_events_until_next_snapshot(spark):
    snapshots = [
        ("acme/app", stars, march(day)) for stars, day in ((10, 1), (25, 10), (24, 20))
    ]
    raw_df = create_df(spark, events(2, march(1)) + events(5, march(20)))
    growth_df = star_growth(raw_df, create_df(spark, snapshots, schemas.REPO_STARS))
    assert values(growth_df, "stars", "stars_gained", "events") == [
        (10, 15, 2),
        (25, -1, 0),
    ]
