"""Tests for dashboard panels using hand-built marts."""

import pytest

from forgelens import schemas
from forgelens.plans import dashboard
from forgelens.plans.dashboard import View
from tests.builders import create_df, march, values

VIEW = View(march(11), trend_days_back=7)


def repo_mart(spark, scores, day=march(10)):
    columns = ("metric_date", "activity_rank", "repo_name", "weighted_activity_score")
    rows = [
        dict(zip(columns, (day, rank, *entry)))
        for rank, entry in enumerate(scores.items(), 1)
    ]
    return create_df(spark, rows, schemas.REPO_MART)


def contributor_mart(spark, *rows):
    return create_df(spark, rows, schemas.CONTRIBUTOR_MART)


@pytest.mark.parametrize(("board", "trend"), [(0, 30), (31, 30), (1, 6), (1, 91)])
def test_view_rejects_out_of_range_days_back(board, trend):
    with pytest.raises(ValueError, match="days back"):
        View(march(1), board, trend)


def test_empty_leaderboard_does_not_fall_back_to_another_date(spark):
    assert dashboard.leaderboard(
        repo_mart(spark, {"a/b": 20}, march(9)), VIEW
    ).isEmpty()


def test_score_share_strips_only_owner_placeholder_and_groups_by_label(spark):
    scores = {
        "owner/app": 4,
        "app": 2,
        "co-owner/x": 2,
        "team/app": 1,
        "owner/" + "z" * 30: 1,
    }
    leaderboard_df = dashboard.leaderboard(repo_mart(spark, scores), VIEW)
    shares = values(dashboard.score_share(leaderboard_df), "label", "share")
    assert shares == [("app", 0.6), ("co-x", 0.2), ("team/app", 0.1), ("z" * 20, 0.1)]


def test_score_share_is_null_when_total_score_is_zero(spark):
    leaderboard_df = dashboard.leaderboard(repo_mart(spark, {"a/b": 0}), VIEW)
    assert values(dashboard.score_share(leaderboard_df), "share") == [None]


def test_missing_contributor_type_counts_as_zero(spark):
    rows = [(3, "bot", 999), (4, "human", 30), (4, "bot", 10), (12, "human", 60)]
    mart_df = contributor_mart(spark, *[(march(day), *rest) for day, *rest in rows])
    trend_df = dashboard.activity_trend(mart_df, VIEW)
    assert [row.activity_date.day for row in trend_df.collect()] == [12, 4, 4]
    assert values(dashboard.activity_pivot(trend_df), "human", "bot") == [
        (30, 10),
        (60, 0),
    ]
    assert tuple(dashboard.automation_share(trend_df).first()) == (90, 10, 90.0, 10.0)


def test_panels_handle_empty_marts(spark):
    panels = dashboard.build_panels(repo_mart(spark, {}), contributor_mart(spark), VIEW)
    actual = {title: sorted(map(tuple, df.collect())) for title, df in panels.items()}
    assert actual == {
        "snapshot": [
            ("totals", None, None, "bot", 0),
            ("totals", None, None, "human", 0),
        ],
        "leaderboard_detail": [],
        "score_share": [],
        "activity_detail": [],
        "automation_share": [(0, 0, 0.0, 0.0)],
        "data_freshness": [(None, None)],
    }
