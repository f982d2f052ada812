"""Full and incremental builds of the two marts, and their intermediate metrics."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from forgelens.days import DayRange, start_of_day
from forgelens.jobs.incremental import update_marts
from forgelens.jobs.refresh import (
    CONTRIBUTORS,
    REPOS,
    MartSettings,
    rebuild_marts,
    refresh,
)
from forgelens.plans import contributor_activity, dashboard, repo_activity
from forgelens.plans.staging import Run
from forgelens.queries.common_sql import with_common_ctes
from forgelens.queries.defaults import DEFAULT_RUN, SHARD_DAYS
from forgelens.queries.staging import valid_actor_events, valid_repo_events
from forgelens.queries.stores import (
    create_empty_lake,
    create_empty_warehouse,
    create_loaded_warehouse,
)
from forgelens.sources.dataset import Dataset
from forgelens.sources.warehouse import Warehouse

REPO_MART_ONLY = MartSettings((REPOS,))
CONTRIBUTOR_MART_ONLY = MartSettings((CONTRIBUTORS,))
UPDATES_DAYS_AGO = (7, 4)

_SITE_EVENTS_SQL = """
    SELECT activity_date, sum(total_events) FILTER (contributor_type = 'human')::BIGINT AS humans,
           sum(total_events) FILTER (contributor_type = 'bot')::BIGINT AS bots
    FROM contributor_mart GROUP BY ALL
"""


def daily_repo_counts(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Count events per repository and day, as the input to all rankings."""
    return repo_activity.daily_repo_counts(valid_repo_events(spark, folder, run))


DAILY_REPO_COUNTS_SQL = with_common_ctes("FROM daily")


def _prepare_daily_counts(spark: SparkSession, folder: str, run: Run) -> DataFrame:
    return repo_activity.prepare_daily_counts(valid_repo_events(spark, folder, run))


def rolling_activity(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Sum each repository's counts over a rolling window of seven active days."""
    return repo_activity.rolling_activity(_prepare_daily_counts(spark, folder, run))


ROLLING_ACTIVITY_SQL = with_common_ctes("FROM rolling")


def min_activity_filter(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the rolling sums that exceed the activity threshold for ranking."""
    return repo_activity.min_activity_filter(rolling_activity(spark, folder, run))


MIN_ACTIVITY_FILTER_SQL = with_common_ctes(
    "FROM rolling WHERE total_activities_7d > 10"
)


def weighted_score(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return all rolling sums with their weighted score."""
    return repo_activity.weighted_score(rolling_activity(spark, folder, run))


WEIGHTED_SCORE_SQL = with_common_ctes(
    "SELECT * EXCLUDE activity_score_normalized FROM scored"
)


def normalized_score(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return all rolling sums with the ratio of scored events to total events."""
    return repo_activity.normalized_score(rolling_activity(spark, folder, run))


NORMALIZED_SCORE_SQL = with_common_ctes(
    "SELECT * EXCLUDE weighted_activity_score FROM scored"
)


def repo_activity_scores(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Compute daily scores and ranks for repositories above the activity threshold."""
    return repo_activity.rank_repos(
        repo_activity.score_repos(_prepare_daily_counts(spark, folder, run))
    )


REPO_ACTIVITY_SCORES_SQL = with_common_ctes("FROM ranked")


def top_repos_per_day(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Compute each day's ten most active repositories without writing the mart."""
    return repo_activity.top_repos_per_day(_prepare_daily_counts(spark, folder, run))


TOP_REPOS_PER_DAY_SQL = with_common_ctes("FROM repo_mart")


def rolling_calendar_activity(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Sum and score each repository's events over a rolling window of seven calendar days."""
    daily_counts = _prepare_daily_counts(spark, folder, run)
    return repo_activity.weighted_score(
        repo_activity.rolling_calendar_activity(daily_counts)
    )


ROLLING_CALENDAR_ACTIVITY_SQL = with_common_ctes("""
    SELECT metric_date, daily.repo_name, daily.repo_id,
           count(*) FILTER (event_type = 'ForkEvent') AS forks_7d,
           count(*) FILTER (event_type = 'IssuesEvent') AS issues_7d,
           count(*) FILTER (event_type = 'PushEvent') AS pushes_7d,
           count(*) FILTER (event_type = 'PullRequestEvent') AS pulls_7d,
           count(*) AS total_activities_7d, sum(points)::BIGINT AS weighted_activity_score
    FROM daily JOIN named USING (repo_name)
    WHERE day >= '2024-01-02' AND metric_date - day BETWEEN 0 AND 6 GROUP BY ALL
""")


def classify_contributors(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Label each valid event with its contributor type (human or bot)."""
    return contributor_activity.classify_contributors(
        valid_actor_events(spark, folder, run)
    )


CLASSIFY_CONTRIBUTORS_SQL = with_common_ctes("""
    FROM staged JOIN (SELECT DISTINCT actor_login, contributor_type FROM signed) USING (actor_login)
    WHERE event_id IS NOT NULL AND repo_name IS NOT NULL
""")


def daily_contributor_counts(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Count human and bot events per day and type."""
    return contributor_activity.daily_contributor_counts(
        classify_contributors(spark, folder, run)
    )


DAILY_CONTRIBUTOR_COUNTS_SQL = with_common_ctes(
    "SELECT activity_date, contributor_type, COLUMNS('_events$') FROM contributor_mart"
)


def daily_distinct_reach(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Count distinct logins, accounts and repositories per day and contributor type."""
    return contributor_activity.daily_distinct_reach(
        classify_contributors(spark, folder, run)
    )


DAILY_DISTINCT_REACH_SQL = with_common_ctes(
    "SELECT activity_date, contributor_type, COLUMNS('^unique|^repos') FROM contributor_mart"
)


def most_active_repos(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Materialize and return the mart of each day's ten most active repositories."""
    warehouse = create_empty_warehouse(spark)
    rebuild_marts(warehouse, Dataset(spark, folder).raw_events(), run, REPO_MART_ONLY)
    return warehouse.repo_mart.read()


MOST_ACTIVE_REPOS_SQL = with_common_ctes(
    "SELECT *, TIMESTAMP '2024-04-01 06:00' AS computed_at FROM repo_mart"
)


def human_vs_bot_activity(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Materialize and return the mart of daily human and bot activity."""
    warehouse = create_empty_warehouse(spark)
    rebuild_marts(
        warehouse, Dataset(spark, folder).raw_events(), run, CONTRIBUTOR_MART_ONLY
    )
    return warehouse.contributor_mart.read()


HUMAN_VS_BOT_ACTIVITY_SQL = with_common_ctes(
    "SELECT *, TIMESTAMP '2024-04-01 06:00' AS computed_at FROM contributor_mart"
)


def refresh_marts(
    spark: SparkSession,
    folder: str,
    days: DayRange = SHARD_DAYS,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Load the raw log, run the daily refresh, and return the ranks with site-wide totals."""
    data = Dataset(spark, folder)
    warehouse = create_loaded_warehouse(data)
    refresh(data.archive(), create_empty_lake(spark), warehouse, days, run)
    return dashboard.ranks_with_site_totals(
        warehouse.repo_mart.read(), warehouse.contributor_mart.read()
    )


REFRESH_MARTS_SQL = with_common_ctes(
    f"""
    SELECT metric_date, repo_name, repo_id, total_activities_7d, weighted_activity_score,
           activity_rank, coalesce(humans, 0) AS human_events, coalesce(bots, 0) AS bot_events
    FROM repo_mart LEFT JOIN ({_SITE_EVENTS_SQL}) ON activity_date = metric_date
    """,
    raw_log="""(
        FROM raw_events UNION ALL
        SELECT id, type, actor.login, actor.id, repo.name, repo.id, created_at, NULL
        FROM archive_events
        WHERE regexp_full_match(type, '(Push|PullRequest|Issues|Create|Fork)Event')
            AND shard_date BETWEEN '2024-03-18' AND '2024-04-01')
    """,
)


def rebuild_marts_lookback(
    spark: SparkSession, folder: str, lookback_days: int = 14, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Build both marts, rebuild them with `lookback_days`, and summarize the remaining dates."""
    raw = Dataset(spark, folder).raw_events()
    warehouse = create_empty_warehouse(spark)
    rebuild_marts(warehouse, raw, run)
    rebuild_marts(warehouse, raw, replace(run, lookback_days=lookback_days))
    return dashboard.mart_overview(
        warehouse.repo_mart.read(), warehouse.contributor_mart.read()
    )


REBUILD_MARTS_LOOKBACK_SQL = with_common_ctes(
    f"""
    SELECT coalesce(metric_date, activity_date) AS mart_date, count(repo_name) AS ranked_repos,
           coalesce(sum(weighted_activity_score), 0)::BIGINT AS score_total,
           max(repo_name) FILTER (activity_rank = 1) AS top_repo,
           coalesce(max(humans), 0) AS human_events, coalesce(max(bots), 0) AS bot_events
    FROM repo_mart FULL JOIN ({_SITE_EVENTS_SQL}) ON activity_date = metric_date GROUP BY 1
    """,
    raw_log="(FROM raw_events WHERE created_at >= '2024-03-18 00:00:00+00')",
)


def _split_into_load_batches(
    raw: DataFrame, prior_run_dates: Sequence[date], run: Run
) -> Iterator[tuple[DataFrame, Run]]:
    """Split the raw log by `loaded_at` into one batch per prior run date, plus the remainder."""
    for run_date in prior_run_dates:
        loaded_later = col("loaded_at") >= start_of_day(run_date + timedelta(1))
        yield raw.filter(col("loaded_at").isNull() | ~loaded_later), replace(
            run, today=run_date
        )
        raw = raw.filter(loaded_later)
    yield raw, run


def _build_warehouse_incrementally(
    data: Dataset, run: Run, settings: MartSettings
) -> Warehouse:
    warehouse = create_empty_warehouse(data.spark)
    prior_run_dates = [run.today - timedelta(days_ago) for days_ago in UPDATES_DAYS_AGO]
    for batch, batch_run in _split_into_load_batches(
        data.raw_events(), prior_run_dates, run
    ):
        update_marts(warehouse, batch, batch_run, settings)
    return warehouse


def incremental_repo_refresh(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Build the repository mart incrementally over three batches and return it."""
    warehouse = _build_warehouse_incrementally(
        Dataset(spark, folder), run, REPO_MART_ONLY
    )
    return warehouse.repo_mart.read().drop("computed_at")


INCREMENTAL_REPO_REFRESH_SQL = with_common_ctes("FROM repo_mart")


def incremental_contributor_refresh(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Build the contributor mart incrementally over three batches and return it."""
    warehouse = _build_warehouse_incrementally(
        Dataset(spark, folder), run, CONTRIBUTOR_MART_ONLY
    )
    return warehouse.contributor_mart.read().drop("computed_at")


INCREMENTAL_CONTRIBUTOR_REFRESH_SQL = with_common_ctes("FROM contributor_mart")
