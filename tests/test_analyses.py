"""Tests for repository, contributor and bot analyses against hand-computed results."""

import json
from datetime import date, timedelta

import pytest

from forgelens import schemas
from forgelens.days import DayRange
from forgelens.functions.events import FORK, ISSUE, PULL
from forgelens.plans import automation, landscape, payloads, people, repo_trends, stars
from forgelens.plans.json_schema import discover_schema
from forgelens.plans.repo_activity import (
    daily_repo_counts,
    most_active_repos,
    score_repos,
)
from forgelens.plans.staging import Run, stage_events
from tests.builders import (
    parse_utc,
    event,
    events,
    create_df,
    march,
    values,
    write_archive,
)

# The Mondays of March 2024 are the 4th, 11th, 18th and 25th.
BOT = {"actor_login": "robot", "actor_id": 2}


def make_repo_fields(repo_id):
    return {"repo_name": f"acme/{repo_id}", "repo_id": repo_id}


def make_active_repo_events(repo_id, day=1, **overrides):
    return events(12, march(day), **make_repo_fields(repo_id), **overrides)


def listing(spark, *rows):
    return create_df(spark, rows, schemas.REPO_METADATA)


def staged(spark, rows):
    return stage_events(create_df(spark, rows), Run(march(31)))


def test_trending_repos_require_gain_over_previous_calendar_week(spark):
    rows = (
        events(2, "2024-03-03 23:59:59")
        + events(5, march(4))
        + [event(march(11), type=FORK)]
    )
    result_df = repo_trends.trending_repos(create_df(spark, [*rows, event(march(25))]))
    expected = [(date(2024, 2, 26), 0, 2), (march(4), 2, 3), (march(25), 0, 1)]
    assert values(result_df, "week_start", "previous_score", "gain") == expected


def test_emerging_repos_count_only_first_thirty_days_after_creation(spark):
    timestamps = ["2024-03-01 11:59:59", "2024-03-31 11:59:59", "2024-03-31 12:00"]
    rows = (
        events(10, **make_repo_fields(1))
        + events(10, **make_repo_fields(2))
        + [event(ts, **make_repo_fields(1)) for ts in timestamps]
    )
    metadata_rows = [
        make_repo_fields(n) | {"created_at": parse_utc("2024-03-01 12:00")}
        for n in (1, 2)
    ]
    result_df = repo_trends.emerging_repos(
        create_df(spark, rows), listing(spark, *metadata_rows)
    )
    assert values(result_df, "repo_id", "early_events") == [(1, 11)]


def test_leaderboard_streak_ends_on_unranked_day(spark):
    ranks = [(march(day), "a", rank) for day, rank in ((1, 7), (1, 4), (2, 2), (4, 9))]
    mart_df = create_df(
        spark, ranks, "metric_date date, repo_name string, activity_rank long"
    )
    actual = values(
        repo_trends.leaderboard_streaks(mart_df), "days", "entry_rank", "best_rank"
    )
    assert actual == [(1, 9, 9), (2, 4, 2)]


def test_seasonality_uses_per_day_weekend_ratio_and_earliest_peak_on_ties(spark):
    rows = (
        events(5, "2024-03-01 23:59")
        + events(5, "2024-03-05 07:00")
        + events(2, march(2))
    )
    result_df = repo_trends.weekly_seasonality(
        create_df(spark, rows + events(10, **make_repo_fields(1)))
    )
    assert values(result_df, "weekend_ratio", "peak_weekday", "peak_hour") == [
        (0.5, 2, 7)
    ]


def test_human_threshold_excludes_bots_and_null_logins(spark):
    mixed_events = events(10, **make_repo_fields(1)) + events(
        5, **make_repo_fields(1), **BOT
    )
    rows = [
        *mixed_events,
        event(**make_repo_fields(1), actor_login=None),
        *events(11, **make_repo_fields(2)),
    ]
    result_df = repo_trends.human_only_leaderboard(staged(spark, rows))
    assert values(result_df, "repo_id", "human_rank", "overall_rank") == [(2, 1, 2)]


def test_underrated_scores_use_latest_star_count_and_ignore_pushes(spark):
    rows = [
        row
        for n in (1, 2, 3)
        for event_type in (FORK, "PushEvent")
        for row in make_active_repo_events(n, type=event_type)
    ]
    star_counts = [
        ("acme/1", 99, march(1)),
        ("acme/1", 2, march(9)),
        ("acme/1", 4, march(9)),
    ]
    stars_df = create_df(
        spark, [*star_counts, ("acme/2", 0, march(9))], schemas.REPO_STARS
    )
    result_df = stars.underrated_repos(most_active_repos(staged(spark, rows)), stars_df)
    expected = [(1, 4, 3.0), (2, 0, None), (3, None, None)]
    assert values(result_df, "repo_id", "stars", "underrated_score") == expected


def test_underrated_discovery_uses_point_in_time_star_counts(spark):
    rows = [
        row
        for day in (1, 2, 3, 4)
        for row in make_active_repo_events(1, day, type=ISSUE)
    ]
    stars_df = create_df(
        spark, [("acme/1", 6, march(2)), ("acme/1", 48, march(4))], schemas.REPO_STARS
    )
    result_df = stars.underrated_discovery(
        score_repos(daily_repo_counts(staged(spark, rows))), stars_df
    )
    expected = [(march(2), 4.0), (march(3), 6.0), (march(4), 1.0)]
    assert values(result_df, "metric_date", "underrated_score") == expected


def test_commit_count_uses_max_push_size_and_defaults_to_one(spark, tmp_path):
    push = event(payload='{"size": 3}')
    other_pushes = [
        event(payload=text) for text in ('{"size": 0}', '{"size": -2}', "{}", None)
    ]
    rows = [push, push | {"payload": '{"size": 7}'}, *other_pushes, event(type=FORK)]
    result_df = payloads.commit_weighted_scores(
        write_archive(spark, tmp_path, {march(1): rows}).scan()
    )
    assert values(result_df, "pushes", "commits", "commit_score") == [(5, 10, 15)]


def test_turnaround_is_measured_from_first_open_to_next_close(spark, tmp_path):
    actions = [(1, "closed", 1), (1, "opened", 2), (1, "opened", 3), (1, "closed", 5)]
    actions += [(1, "closed", 9), (2, "opened", 4), (2, "closed", 4), (3, "opened", 1)]
    rows = [
        event(
            f"2024-03-01 0{hour}:00",
            type=ISSUE,
            payload=json.dumps({"number": n, "action": a}),
        )
        for n, a, hour in [*actions, (4, "closed", 1)]
    ]
    result_df = payloads.issue_pull_turnaround(
        write_archive(spark, tmp_path, {march(1): rows}).scan()
    )
    assert values(result_df, "opened", "closed", "median_hours") == [(3, 2, 1.5)]


def test_contributor_profile_tracks_account_across_login_change(spark):
    rows = [
        event(march(1), **make_repo_fields(2)),
        event(march(3), **make_repo_fields(2)),
        event(march(4), **make_repo_fields(1)),
    ]
    result_df = people.contributor_profiles(
        create_df(
            spark,
            [*rows, event(march(5), **make_repo_fields(1), actor_login="ada-bot")],
        )
    )
    columns = (
        "actor_login",
        "contributor_type",
        "top_repo",
        "active_days",
        "longest_streak",
    )
    assert values(result_df, *columns) == [("ada-bot", "bot", "acme/1", 4, 3)]


def test_cohort_retention_continues_after_inactive_week(spark):
    rows = [event(march(4)), event(march(10), actor_login="tom"), *events(2, march(18))]
    result_df = people.contributor_retention(create_df(spark, rows))
    assert values(result_df, "weeks_since", "cohort_size", "retention") == [
        (0, 2, 1.0),
        (2, 2, 0.5),
    ]


def test_pull_request_is_external_until_author_has_pushed(spark):
    rows = [event(march(day), type=PULL) for day in (1, 2, 3)] + [event(march(2))]
    rows += [event(type=PULL, actor_login="tom"), event(type=PULL, **BOT)]
    result_df = people.external_contributions(create_df(spark, rows))
    assert values(result_df, "pulls", "external_pulls", "core_contributors") == [
        (4, 2, 1)
    ]


def test_owner_activity_counts_distinct_contributors_and_picks_top_repo_by_score(spark):
    rows = [
        *events(4, **make_repo_fields(1)),
        event(type=FORK, **make_repo_fields(2)),
        event(repo_name="Acme"),
    ]
    result_df = landscape.owner_activity(create_df(spark, rows))
    expected = [("Acme", 1, 1, "Acme"), ("acme", 9, 1, "acme/2")]
    assert values(result_df, "owner", "score", "contributors", "top_repo") == expected


def test_language_leaderboard_joins_on_repo_id_and_uses_metadata_names(spark):
    rows = [
        event(repo_id=2),
        event(**make_repo_fields(2)),
        *events(2, **make_repo_fields(1)),
        *events(5, **make_repo_fields(3)),
    ]
    metadata_df = listing(
        spark,
        *[make_repo_fields(n) | {"language": "C"} for n in (1, 2)],
        make_repo_fields(3),
    )
    result_df = landscape.language_leaderboard(create_df(spark, rows), metadata_df)
    assert values(result_df, "language_rank", "repo_name") == [
        (1, "acme/1"),
        (2, "acme/2"),
    ]


def test_topics_are_normalized_and_deduplicated_per_repo(spark):
    rows = events(2, march(4), **make_repo_fields(1)) + [
        event(march(11), **make_repo_fields(n)) for n in (1, 2, 2)
    ]
    metadata_rows = [
        make_repo_fields(1) | {"topics": ["Web", " web ", "", None]},
        make_repo_fields(2) | {"topics": ["WEB"]},
    ]
    result_df = landscape.topic_trends(
        create_df(spark, rows), listing(spark, *metadata_rows)
    )
    expected = [("web", 1, 2, None), ("web", 2, 3, 1.5)]
    assert values(result_df, "topic", "repos", "score", "growth") == expected


def test_automation_growth_is_slope_of_daily_bot_share_over_calendar_days(spark):
    rows = [
        *events(8, march(1)),
        event(march(11)),
        event(march(11), **BOT),
        event(type=FORK),
    ]
    result_df = automation.automation_growth(create_df(spark, rows))
    expected = [(1, 0.0, None), (2, 10.0, pytest.approx(5 * 365))]
    assert values(result_df, "days", "bot_pct", "points_per_year") == expected


def test_repo_size_buckets_start_at_powers_of_ten(spark):
    rows = (
        events(9, **make_repo_fields(1))
        + events(9, **make_repo_fields(2))
        + [event(**make_repo_fields(2), **BOT)]
    )
    metadata_df = listing(spark, make_repo_fields(2) | {"owner_type": "User"})
    result_df = automation.automation_by_repo_size(create_df(spark, rows), metadata_df)
    expected = [(1, None, 0.0), (10, "User", 10.0)]
    assert values(result_df, "size_floor", "owner_type", "bot_pct") == expected


def test_repos_without_metadata_are_grouped_under_null_language(spark):
    rows = [event(**make_repo_fields(n)) for n in (1, 2, 3, 3)] + [
        event(**make_repo_fields(3), **BOT)
    ]
    metadata_df = listing(
        spark, make_repo_fields(1) | {"language": "C"}, make_repo_fields(2)
    )
    result_df = automation.automation_by_language(create_df(spark, rows), metadata_df)
    expected = [(None, 2, 1, 25.0), ("C", 1, 1, 0.0)]
    assert (
        values(result_df, "language", "repos", "human_contributors", "bot_pct")
        == expected
    )


def test_bot_share_by_license_averages_over_repos_not_events(spark):
    rows = [
        *events(9, **make_repo_fields(1)),
        event(**make_repo_fields(2), **BOT),
        event(**make_repo_fields(3)),
    ]
    mit_repos = [
        make_repo_fields(n)
        | {"created_at": parse_utc(f"202{n}-01-01"), "license": "mit"}
        for n in (1, 2)
    ]
    metadata_df = listing(spark, *mit_repos, make_repo_fields(3) | {"license": "gpl"})
    result_df = automation.automation_by_license(
        create_df(spark, rows), metadata_df, march(31)
    )
    expected = [("gpl", 0.0, None), ("mit", 50.0, pytest.approx(-1))]
    assert values(result_df, "license", "mean_bot_pct", "age_correlation") == expected


def test_bot_adoption_impact_excludes_adoption_day_and_requires_both_windows(spark):
    def make_daily_events(repo_id, daily_counts):
        days = (march(10) + timedelta(offset) for offset in range(-3, 4))
        return [
            row
            for day, n in zip(days, daily_counts)
            for row in events(n, day, **make_repo_fields(repo_id))
        ]

    bot_events = [
        event(march(day), **make_repo_fields(n), **BOT)
        for n, day in ((1, 10), (1, 11), (3, 11))
    ]
    rows = (
        make_daily_events(1, [9, 1, 1, 9, 0, 6, 9])
        + make_daily_events(2, [9, 2, 0, 9, 2, 2, 9])
        + bot_events
    )
    result_df = automation.bot_adoption_impact(
        create_df(spark, rows), DayRange(march(8), march(12)), 2
    )
    assert values(result_df, *result_df.columns) == [
        (1, march(10), 2, 6, 2, 4, 4.0, 1.5)
    ]


def test_schema_discovery_handles_nested_fields_and_keeps_last_duplicate_key(spark):
    # The malformed lines are synthetic test data.
    lines = ['{"type": "A", "n": "1", "n": 2.5, "x": [{"\\u0079": [1, 2, null]}, []]}']
    lines += [
        ' {"type": "A", "n": null} ',
        '{"type": 1, "n": true}',
        "{} x",
        "[{}]",
        '{"n"',
        None,
    ]
    schema_df = discover_schema(create_df(spark, zip(lines), "line string"))
    actual = values(
        schema_df, "event_type", "path", "json_type", "share", "type_conflict"
    )
    assert actual == [
        (None, "$.n", "boolean", 1.0, True),
        (None, "$.type", "number", 1.0, True),
        ("A", "$.n", "null", 0.5, True),
        ("A", "$.n", "number", 0.5, True),
        ("A", "$.type", "string", 1.0, True),
        ("A", "$.x", "array", 0.5, False),
        ("A", "$.x[]", "array", 0.5, True),
        ("A", "$.x[]", "object", 0.5, True),
        ("A", "$.x[].y", "array", 0.5, False),
        ("A", "$.x[].y[]", "null", 0.5, False),
        ("A", "$.x[].y[]", "number", 0.5, False),
    ]
