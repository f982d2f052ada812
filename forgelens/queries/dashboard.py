"""Queries for the dashboard panels.

They read materialized marts when available, without scanning events, and otherwise compute them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgelens.jobs.refresh import rebuild_marts
from forgelens.plans import dashboard
from forgelens.plans.contributor_activity import human_vs_bot_activity
from forgelens.plans.dashboard import View
from forgelens.plans.staging import Run
from forgelens.queries.common_sql import with_common_ctes
from forgelens.queries.defaults import DEFAULT_RUN, DEFAULT_VIEW
from forgelens.queries.marts import top_repos_per_day
from forgelens.queries.staging import staged_events
from forgelens.queries.stores import create_empty_warehouse
from forgelens.sources.dataset import Dataset
from forgelens.sources.warehouse import CONTRIBUTOR_MART, REPO_MART

_BOARD_SQL = "(FROM repo_mart WHERE metric_date = '2024-03-31')"
_TREND_SQL = "(FROM contributor_mart WHERE activity_date >= '2024-03-02')"


def _repo_mart(spark: SparkSession, folder: str, run: Run) -> DataFrame:
    if mart_df := Dataset(spark, folder).stored(REPO_MART):
        return mart_df.drop("computed_at")
    return top_repos_per_day(spark, folder, run)


def _contributor_mart(spark: SparkSession, folder: str, run: Run) -> DataFrame:
    if mart_df := Dataset(spark, folder).stored(CONTRIBUTOR_MART):
        return mart_df.drop("computed_at")
    return human_vs_bot_activity(staged_events(spark, folder, run))


def _materialize_marts(spark: SparkSession, folder: str, view: View) -> list[DataFrame]:
    dataset = Dataset(spark, folder)
    marts = [dataset.stored(REPO_MART), dataset.stored(CONTRIBUTOR_MART)]
    if all(marts):
        return marts
    warehouse = create_empty_warehouse(spark)
    rebuild_marts(warehouse, dataset.raw_events(), Run(view.today, view.lookback_days))
    return [warehouse.repo_mart.read(), warehouse.contributor_mart.read()]


def leaderboard(
    spark: SparkSession, folder: str, view: View = DEFAULT_VIEW
) -> DataFrame:
    """Return the ten most active repositories for the selected day, ordered by rank."""
    run = Run(view.today, view.lookback_days)
    return dashboard.leaderboard(_repo_mart(spark, folder, run), view)


LEADERBOARD_SQL = with_common_ctes(f"""
    SELECT repo_name, activity_rank, weighted_activity_score, forks_7d, issues_7d, pulls_7d,
           pushes_7d, total_activities_7d, metric_date
    FROM {_BOARD_SQL}
""")


def leaderboard_detail(
    spark: SparkSession, folder: str, view: View = DEFAULT_VIEW
) -> DataFrame:
    """Return the score breakdown for each repository on the leaderboard."""
    return dashboard.leaderboard_detail(leaderboard(spark, folder, view))


LEADERBOARD_DETAIL_SQL = (
    f"SELECT * EXCLUDE (total_activities_7d, metric_date) FROM ({LEADERBOARD_SQL})"
)


def top_five(spark: SparkSession, folder: str, view: View = DEFAULT_VIEW) -> DataFrame:
    """Return the top five leaderboard repositories, with names truncated for display."""
    return dashboard.top_five(leaderboard(spark, folder, view))


TOP_FIVE_SQL = with_common_ctes(f"""
    SELECT metric_date, activity_rank, left(repo_name, 30) AS label, weighted_activity_score
    FROM {_BOARD_SQL} WHERE activity_rank <= 5
""")


def repo_labels(spark: SparkSession, folder: str, run: Run = DEFAULT_RUN) -> DataFrame:
    """Return the repository mart with a chart label column."""
    return dashboard.with_repo_labels(_repo_mart(spark, folder, run))


REPO_LABELS_SQL = with_common_ctes(
    "SELECT *, left(replace(repo_name, 'owner/', ''), 20) AS label FROM repo_mart"
)


def score_share(
    spark: SparkSession, folder: str, view: View = DEFAULT_VIEW
) -> DataFrame:
    """Return each label's share of the total leaderboard score, for the pie chart."""
    return dashboard.score_share(leaderboard(spark, folder, view))


SCORE_SHARE_SQL = f"""
    SELECT label, sum(weighted_activity_score)::BIGINT AS score,
           score / nullif(sum(score) OVER (), 0) AS share
    FROM ({REPO_LABELS_SQL}) WHERE metric_date = '2024-03-31' GROUP BY label
"""


def activity_trend(
    spark: SparkSession, folder: str, view: View = DEFAULT_VIEW
) -> DataFrame:
    """Return daily human and bot metrics for the trend window, newest first."""
    # Each day in this mart is aggregated independently, so days before the window can be skipped.
    run = Run(view.today, min(view.lookback_days, view.trend_days_back))
    return dashboard.activity_trend(_contributor_mart(spark, folder, run), view)


ACTIVITY_TREND_SQL = with_common_ctes(
    f"SELECT * EXCLUDE (unique_contributor_ids, create_events, fork_events) FROM {_TREND_SQL}"
)


def activity_detail_pivot(
    spark: SparkSession, folder: str, view: View = DEFAULT_VIEW
) -> DataFrame:
    """Pivot recent event and contributor counts into bot and human columns, one row per day."""
    return dashboard.activity_detail_pivot(activity_trend(spark, folder, view))


ACTIVITY_DETAIL_PIVOT_SQL = with_common_ctes(f"""
    SELECT activity_date, coalesce(b.total_events, 0) AS bot_total_events,
           coalesce(h.total_events, 0) AS human_total_events,
           coalesce(b.unique_contributors, 0) AS bot_unique_contributors,
           coalesce(h.unique_contributors, 0) AS human_unique_contributors
    FROM (FROM {_TREND_SQL} WHERE contributor_type = 'bot') b
    FULL JOIN (FROM {_TREND_SQL} WHERE contributor_type = 'human') h USING (activity_date)
""")


def activity_pivot(
    spark: SparkSession, folder: str, view: View = DEFAULT_VIEW
) -> DataFrame:
    """Return bot and human event counts for the trend chart, one row per day."""
    return dashboard.activity_pivot(activity_trend(spark, folder, view))


ACTIVITY_PIVOT_SQL = f"""
    SELECT activity_date, bot_total_events AS bot, human_total_events AS human
    FROM ({ACTIVITY_DETAIL_PIVOT_SQL})
"""


def contributor_totals(
    spark: SparkSession, folder: str, view: View = DEFAULT_VIEW
) -> DataFrame:
    """Return total human and bot event counts over the trend window."""
    return dashboard.contributor_totals(activity_trend(spark, folder, view))


CONTRIBUTOR_TOTALS_SQL = f"""
    SELECT coalesce(sum(human), 0)::BIGINT AS human_total,
           coalesce(sum(bot), 0)::BIGINT AS bot_total
    FROM ({ACTIVITY_PIVOT_SQL})
"""


def automation_share(
    spark: SparkSession, folder: str, view: View = DEFAULT_VIEW
) -> DataFrame:
    """Return human and bot event totals and percentages over the trend window."""
    return dashboard.automation_share(activity_trend(spark, folder, view))


AUTOMATION_SHARE_SQL = f"""
    SELECT *, 100 * human_total / greatest(human_total + bot_total, 1) AS human_pct,
           100 * bot_total / greatest(human_total + bot_total, 1) AS bot_pct
    FROM ({CONTRIBUTOR_TOTALS_SQL})
"""


def data_freshness(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the latest date in each mart."""
    return dashboard.data_freshness(
        _repo_mart(spark, folder, run), _contributor_mart(spark, folder, run)
    )


DATA_FRESHNESS_SQL = with_common_ctes("""
    SELECT (SELECT max(metric_date) FROM repo_mart) AS latest_activity_date,
           (SELECT max(activity_date) FROM contributor_mart) AS latest_bot_date
""")


def select_repos(spark: SparkSession, folder: str, run: Run = DEFAULT_RUN) -> DataFrame:
    """Filter the repository mart to the repositories on each user's watchlist."""
    watchlists_df = Dataset(spark, folder).repo_watchlists()
    return dashboard.select_repos(_repo_mart(spark, folder, run), watchlists_df)


SELECT_REPOS_SQL = with_common_ctes("""
    SELECT DISTINCT watchlist_id, metric_date, repo_name, repo_id, weighted_activity_score,
           activity_rank
    FROM repo_mart JOIN repo_watchlists USING (repo_name)
""")


def dashboard_snapshot(
    spark: SparkSession, folder: str, view: View = DEFAULT_VIEW
) -> DataFrame:
    """Materialize both marts and return the top five, trend and totals panels."""
    return dashboard.build_panels(*_materialize_marts(spark, folder, view), view)[
        "snapshot"
    ]


DASHBOARD_SNAPSHOT_SQL = f"""
    SELECT 'top_five' AS panel, metric_date AS shown_date, activity_rank, label,
           weighted_activity_score AS amount
    FROM ({TOP_FIVE_SQL})
    UNION ALL
    SELECT 'trend', activity_date, NULL, unnest(['human', 'bot']), unnest([human, bot])
    FROM ({ACTIVITY_PIVOT_SQL})
    UNION ALL
    SELECT 'totals', NULL, NULL, unnest(['human', 'bot']), unnest([human_total, bot_total])
    FROM ({CONTRIBUTOR_TOTALS_SQL})
"""


def stored_mart_panels(
    spark: SparkSession, folder: str, view: View = DEFAULT_VIEW
) -> DataFrame:
    """Materialize both marts and return the leaderboard and automation share per `days_back`."""
    return dashboard.build_all_views(
        *_materialize_marts(spark, folder, view), view.today
    )


STORED_MART_PANELS_SQL = with_common_ctes("""
    SELECT *, DATE '2024-04-01' - days_back AS shown_date,
           100 * amount / greatest(sum(amount) OVER (PARTITION BY panel, days_back), 1) AS pct
    FROM (SELECT 'leaderboard' AS panel, (DATE '2024-04-01' - metric_date)::INT AS days_back,
                 activity_rank, repo_name AS label, weighted_activity_score AS amount
          FROM repo_mart WHERE days_back BETWEEN 1 AND 30
          UNION ALL
          SELECT 'automation_share', back::INT, NULL, kind, coalesce(sum(total_events), 0)::BIGINT
          FROM (SELECT range AS back, unnest(['human', 'bot']) AS kind FROM range(7, 91))
          LEFT JOIN contributor_mart
              ON contributor_type = kind AND DATE '2024-04-01' - activity_date <= back
          GROUP BY back, kind)
    UNION ALL BY NAME
    SELECT 'data_freshness' AS panel, unnest(['repositories', 'contributors']) AS label,
           unnest([(SELECT max(metric_date) FROM repo_mart),
                   (SELECT max(activity_date) FROM contributor_mart)]) AS shown_date
""")
