"""Analyses of repositories beyond the daily top ten."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forgelens.plans import health, landscape, payloads, repo_trends, revisions, stars
from forgelens.plans.repo_activity import prepare_daily_counts, score_repos
from forgelens.plans.staging import Run
from forgelens.queries.common_sql import with_common_ctes
from forgelens.queries.defaults import DEFAULT_RUN, TODAY
from forgelens.queries.marts import top_repos_per_day
from forgelens.queries.staging import staged_events, valid_repo_events
from forgelens.queries.stores import create_star_exports
from forgelens.sources.dataset import Dataset


def underrated_repos(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Score the repository mart against the latest star counts, read from CSV exports."""
    star_counts = create_star_exports(Dataset(spark, folder)).scan()
    return stars.underrated_repos(top_repos_per_day(spark, folder, run), star_counts)


UNDERRATED_REPOS_SQL = with_common_ctes("""
    SELECT metric_date, repo_name, repo_id, activity_rank, stars,
           (forks_7d + issues_7d + pulls_7d) / nullif(stars, 0) AS underrated_score
    FROM repo_mart LEFT JOIN latest_stars USING (repo_name)
""")


def underrated_discovery(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Find each day's ten most underrated repositories, using star counts as of that day."""
    scored_repos = score_repos(
        prepare_daily_counts(valid_repo_events(spark, folder, run))
    )
    return stars.underrated_discovery(scored_repos, Dataset(spark, folder).repo_stars())


UNDERRATED_DISCOVERY_SQL = with_common_ctes("""
    SELECT metric_date, ranked.repo_name, repo_id, stars,
           (forks_7d + issues_7d + pulls_7d) / stars AS underrated_score,
           rank() OVER (PARTITION BY metric_date
                        ORDER BY -underrated_score, ranked.repo_name, repo_id NULLS FIRST)
               AS underrated_rank
    FROM ranked
    ASOF JOIN (SELECT repo_name, fetched_on, max(stars) AS stars FROM good_stars GROUP BY ALL) known
        ON known.repo_name = ranked.repo_name AND metric_date >= fetched_on
    WHERE stars > 0 QUALIFY underrated_rank <= 10
""")


def star_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each repository's star growth and activity between consecutive star snapshots."""
    data = Dataset(spark, folder)
    return stars.star_growth(data.raw_events(), data.repo_stars())


STAR_GROWTH_SQL = with_common_ctes("""
    WITH known AS (SELECT repo_name, fetched_on, max(stars) AS stars FROM good_stars GROUP BY ALL)
    SELECT a.*, b.fetched_on AS replaced_on, b.stars - a.stars AS stars_gained,
           count(points) AS events, coalesce(sum(points), 0)::BIGINT AS score
    FROM known a ASOF JOIN known b ON a.repo_name = b.repo_name AND a.fetched_on < b.fetched_on
    LEFT JOIN named e ON e.repo_name = a.repo_name AND day >= a.fetched_on AND day < b.fetched_on
    GROUP BY ALL
""")


def commit_weighted_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly repository scores, weighting pushes by commit count."""
    return payloads.commit_weighted_scores(Dataset(spark, folder).archive().scan())


COMMIT_WEIGHTED_SCORES_SQL = with_common_ctes("""
    WITH sized AS (
        SELECT *, if(json_valid(payload), payload, NULL)::JSON -> 'size' AS size FROM shards
        WHERE tracked AND type <> 'CreateEvent' AND COLUMNS('^(id|repo_name|created_at)$') NOTNULL),
    events AS (
        SELECT type, repo_name, created_at,
               max(if(json_type(size) = 'UBIGINT', try_cast(size AS BIGINT), NULL)) AS size
        FROM sized GROUP BY id::BIGINT, type, actor_login, actor_id, repo_name, repo_id, created_at)
    SELECT date_trunc('week', created_at)::DATE AS week_start, repo_name,
           count(*) FILTER (type = 'ForkEvent') AS forks,
           count(*) FILTER (type = 'IssuesEvent') AS issues,
           count(*) FILTER (type = 'PullRequestEvent') AS pulls,
           count(*) FILTER (type = 'PushEvent') AS pushes,
           sum(if(type = 'PushEvent', coalesce(size, 1), 0))::BIGINT AS commits,
           5 * forks + 4 * pulls + 3 * issues + commits AS commit_score
    FROM events GROUP BY 1, 2
""")


def issue_pull_turnaround(spark: SparkSession, folder: str) -> DataFrame:
    """Compute issue and pull request counts and median time to close per repository."""
    return payloads.issue_pull_turnaround(Dataset(spark, folder).archive().scan())


ISSUE_PULL_TURNAROUND_SQL = with_common_ctes("""
    WITH actions AS (
        SELECT repo_id, type, created_at, doc ->> 'action' AS action, doc ->> 'number' AS number
        FROM (SELECT *, if(json_valid(payload), payload, NULL)::JSON AS doc FROM shards)
        WHERE type IN ('IssuesEvent', 'PullRequestEvent') AND repo_id NOTNULL AND created_at NOTNULL
            AND json_type(doc, '$.number') IN ('BIGINT', 'UBIGINT')),
    tickets AS (
        SELECT repo_id, type, min(created_at) FILTER (action = 'opened') AS opened_at,
               list(created_at) FILTER (action = 'closed') AS closings
        FROM actions GROUP BY repo_id, type, number HAVING opened_at NOTNULL),
    waits AS (
        SELECT *, epoch(list_min([c FOR c IN closings IF c >= opened_at]) - opened_at) AS seconds
        FROM tickets)
    SELECT repo_id, type AS event_type, count(*) AS opened, count(seconds) AS closed,
           median(seconds / 3600) AS median_hours
    FROM waits GROUP BY ALL
""")


def human_only_leaderboard(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return each day's top ten repositories by human activity, with their overall rank."""
    return repo_trends.human_only_leaderboard(staged_events(spark, folder, run))


_HUMAN_MART_SQL = with_common_ctes(
    "FROM repo_mart",
    raw_log="""(FROM raw_events
                WHERE NOT regexp_matches(lower(actor_login), 'bot|^renovate|^github-actions'))""",
)
HUMAN_ONLY_LEADERBOARD_SQL = f"""
    SELECT h.metric_date, h.repo_name, h.repo_id, h.weighted_activity_score AS human_score,
           h.activity_rank AS human_rank, o.activity_rank AS overall_rank
    FROM ({_HUMAN_MART_SQL}) h LEFT JOIN ({with_common_ctes("FROM repo_mart")}) o
        ON h.metric_date = o.metric_date AND h.repo_name = o.repo_name
            AND h.repo_id IS NOT DISTINCT FROM o.repo_id
"""


def leaderboard_revisions(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the daily top ten entries whose rank changed because of late-arriving events."""
    return revisions.leaderboard_revisions(
        Dataset(spark, folder).raw_events(), run.cutoff
    )


LEADERBOARD_REVISIONS_SQL = with_common_ctes("""
    WITH arrivals AS (
        SELECT created_at::DATE AS day, repo_name, repo_id, min(loaded_at)::DATE AS loaded_on,
               CASE type WHEN 'ForkEvent' THEN 5 WHEN 'PullRequestEvent' THEN 4
                         WHEN 'IssuesEvent' THEN 3 WHEN 'PushEvent' THEN 1 ELSE 0 END AS points
        FROM raw WHERE id IS NOT NULL AND repo_name IS NOT NULL AND created_at >= '2024-01-02'
        GROUP BY id::BIGINT, type, actor_login, actor_id, repo_name, repo_id, created_at),
    known AS (
        SELECT metric_date, day, repo_name, repo_id, sum(count(*)) OVER latest AS events,
               sum(sum(points)) OVER latest AS score
        FROM (SELECT DISTINCT day AS metric_date, repo_name FROM arrivals)
        JOIN arrivals USING (repo_name)
        WHERE day <= metric_date AND (loaded_on > metric_date + 1) IS NOT TRUE GROUP BY 1, 2, 3, 4
        WINDOW latest AS (PARTITION BY metric_date, repo_name
                          ORDER BY day, repo_id NULLS FIRST ROWS 6 PRECEDING)),
    published AS (
        SELECT metric_date, repo_name, repo_id, rank() OVER (
            PARTITION BY metric_date ORDER BY -score, repo_name, repo_id NULLS FIRST) AS first_rank
        FROM known WHERE day = metric_date AND events > 10 QUALIFY first_rank <= 10)
    SELECT metric_date, repo_name, repo_id, max(first_rank) AS on_time_rank,
           max(activity_rank) AS final_rank
    FROM (FROM published UNION ALL BY NAME FROM repo_mart)
    GROUP BY ALL HAVING on_time_rank IS DISTINCT FROM final_rank
""")


def trending_repos(spark: SparkSession, folder: str) -> DataFrame:
    """Find each week's top ten repositories by week-over-week score increase."""
    return repo_trends.trending_repos(Dataset(spark, folder).raw_events())


TRENDING_REPOS_SQL = with_common_ctes("""
    WITH weekly AS (
        SELECT week_start, repo_name, sum(points)::BIGINT AS score FROM named GROUP BY ALL)
    SELECT w.*, coalesce(p.score, 0) AS previous_score, w.score - previous_score AS gain,
           rank() OVER (PARTITION BY w.week_start ORDER BY -gain, w.repo_name) AS trend_rank
    FROM weekly w
    LEFT JOIN weekly p ON p.repo_name = w.repo_name AND p.week_start = w.week_start - 7
    WHERE gain > 0 QUALIFY trend_rank <= 10
""")


def emerging_repos(spark: SparkSession, folder: str) -> DataFrame:
    """Find repositories that exceeded the activity threshold in their first 30 days."""
    data = Dataset(spark, folder)
    return repo_trends.emerging_repos(data.raw_events(), data.repo_metadata())


EMERGING_REPOS_SQL = with_common_ctes("""
    SELECT repo_id, m.repo_name, m.created_at AT TIME ZONE 'UTC' AS repo_created_at,
           count(*) AS early_events, sum(points)::BIGINT AS early_score,
           count(DISTINCT actor_login) AS contributors
    FROM history JOIN repo_metadata m USING (repo_id)
    WHERE history.created_at >= repo_created_at
        AND history.created_at < repo_created_at + INTERVAL 720 HOURS
    GROUP BY ALL HAVING early_events > 10
""")


def leaderboard_streaks(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Find each repository's streaks of consecutive days in the daily top ten."""
    return repo_trends.leaderboard_streaks(top_repos_per_day(spark, folder, run))


LEADERBOARD_STREAKS_SQL = with_common_ctes("""
    SELECT repo_name, min(metric_date) AS first_date, max(metric_date) AS last_date,
           count(*) AS days, first(best ORDER BY metric_date) AS entry_rank, min(best) AS best_rank
    FROM (SELECT repo_name, metric_date, min(activity_rank) AS best,
                 row_number() OVER (PARTITION BY repo_name ORDER BY metric_date)::INT AS nth
          FROM repo_mart GROUP BY repo_name, metric_date)
    GROUP BY repo_name, metric_date - nth
""")


def repo_name_history(spark: SparkSession, folder: str) -> DataFrame:
    """Derive each repository's name history (SCD Type 2) from its events."""
    return repo_trends.repo_name_history(Dataset(spark, folder).raw_events())


REPO_NAME_HISTORY_SQL = with_common_ctes("""
    WITH ordered AS (
        SELECT *, row_number() OVER timeline AS nth,
               repo_name IS DISTINCT FROM lag(repo_name) OVER timeline AS changed
        FROM named WHERE repo_id IS NOT NULL
        WINDOW timeline AS (PARTITION BY repo_id ORDER BY created_at, event_id, repo_name))
    SELECT repo_id, spell, repo_name, min(created_at) AS valid_from,
           lead(valid_from) OVER (PARTITION BY repo_id ORDER BY spell) AS valid_to,
           count(*) AS events
    FROM (SELECT *, count(*) FILTER (changed) OVER (PARTITION BY repo_id ORDER BY nth) AS spell
          FROM ordered)
    GROUP BY repo_id, spell, repo_name
""")


def weekly_rhythm(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each active repository's weekend-to-weekday ratio, peak weekday and peak hour."""
    return repo_trends.weekly_seasonality(Dataset(spark, folder).raw_events())


WEEKLY_RHYTHM_SQL = with_common_ctes("""
    SELECT repo_name, count(*) FILTER (dow <= 5) AS weekday_events,
           count(*) FILTER (dow > 5) AS weekend_events,
           (weekend_events / 2) / nullif(weekday_events / 5, 0) AS weekend_ratio,
           first(dow ORDER BY -on_dow, dow)::INT AS peak_weekday,
           first(hod ORDER BY -in_hod, hod)::INT AS peak_hour
    FROM (SELECT repo_name, isodow(created_at) AS dow, hour(created_at) AS hod,
                 count(*) OVER (PARTITION BY repo_name, dow) AS on_dow,
                 count(*) OVER (PARTITION BY repo_name, hod) AS in_hod
          FROM named)
    GROUP BY repo_name HAVING count(*) > 10
""")


def contributor_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each repository's bus factor and top contributor share from human code events."""
    return health.contributor_concentration(Dataset(spark, folder).raw_events())


CONTRIBUTOR_CONCENTRATION_SQL = with_common_ctes("""
    SELECT repo_name, sum(own)::BIGINT AS code_events, count(*) AS contributors,
           max(own) / sum(own) AS top_share, min(place) FILTER (2 * so_far > whole) AS bus_factor
    FROM (SELECT repo_name, count(*) AS own, row_number() OVER busiest AS place,
                 sum(own) OVER busiest AS so_far, sum(own) OVER (PARTITION BY repo_name) AS whole
          FROM signed WHERE NOT bot AND event_type IN ('PushEvent', 'PullRequestEvent')
          GROUP BY repo_name, actor_login
          WINDOW busiest AS (PARTITION BY repo_name ORDER BY count(*) DESC, actor_login))
    GROUP BY 1
""")


def dormant_repos(spark: SparkSession, folder: str, today: date = TODAY) -> DataFrame:
    """Find previously active repositories idle for at least 30 days, ignoring bot activity."""
    return health.dormant_repos(Dataset(spark, folder).raw_events(), today)


DORMANT_REPOS_SQL = with_common_ctes("""
    SELECT *, (SELECT count(*) FROM history e
               WHERE bot AND e.repo_id = r.repo_id AND day > last_human_day) AS bot_events_since
    FROM (SELECT repo_id, max(day) AS last_human_day, count(*) AS human_events,
                 (DATE '2024-04-01' - last_human_day)::INT AS quiet_days
          FROM history WHERE NOT bot AND repo_id IS NOT NULL GROUP BY 1) r
    WHERE human_events > 10 AND quiet_days >= 30
""")


def owner_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate repository activity by month and owner."""
    return landscape.owner_activity(Dataset(spark, folder).raw_events())


OWNER_ACTIVITY_SQL = with_common_ctes("""
    SELECT month_start, split_part(repo_name, '/', 1) AS owner, count(*) AS events,
           sum(points)::BIGINT AS score, count(DISTINCT repo_name) AS repos,
           count(DISTINCT actor_login) AS contributors,
           first(repo_name ORDER BY -repo_score, repo_name) AS top_repo
    FROM (SELECT *, sum(points) OVER (PARTITION BY month_start, repo_name) AS repo_score FROM named)
    GROUP BY 1, 2
""")


def language_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten most active repositories per week and programming language."""
    data = Dataset(spark, folder)
    return landscape.language_leaderboard(data.raw_events(), data.repo_metadata())


LANGUAGE_LEADERBOARD_SQL = with_common_ctes("""
    SELECT week_start, language, repo_id, m.repo_name, sum(points)::BIGINT AS score,
           rank() OVER (PARTITION BY week_start, language ORDER BY -score, repo_id) AS language_rank
    FROM history JOIN repo_metadata m USING (repo_id)
    WHERE language IS NOT NULL GROUP BY 1, 2, 3, 4 QUALIFY language_rank <= 10
""")


def topic_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly activity and week-over-week growth per repository topic."""
    data = Dataset(spark, folder)
    return landscape.topic_trends(data.raw_events(), data.repo_metadata())


TOPIC_TRENDS_SQL = with_common_ctes("""
    WITH tags AS (
        SELECT DISTINCT repo_id, lower(trim(unnest(topics), ' ')) AS topic FROM repo_metadata),
    weekly AS (
        SELECT topic, week_start, count(DISTINCT repo_id) AS repos, sum(points)::BIGINT AS score
        FROM history JOIN tags USING (repo_id) WHERE topic <> '' GROUP BY ALL)
    SELECT w.*, coalesce(p.score, 0) AS previous_score, w.score / nullif(p.score, 0) AS growth
    FROM weekly w LEFT JOIN weekly p ON p.topic = w.topic AND p.week_start = w.week_start - 7
""")


def fork_family_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each repository to the root of its fork tree and count events per tree."""
    data = Dataset(spark, folder)
    return landscape.fork_family_activity(data.raw_events(), data.repo_metadata())


FORK_FAMILY_ACTIVITY_SQL = with_common_ctes("""
    WITH RECURSIVE lineage AS (
        SELECT repo_id, coalesce(parent_repo_id, repo_id) AS root_id,
               (parent_repo_id IS NOT NULL)::INT AS depth
        FROM repo_metadata
        WHERE parent_repo_id IS NULL OR parent_repo_id NOT IN (SELECT repo_id FROM repo_metadata)
        UNION ALL
        SELECT fork.repo_id, root_id, depth + 1
        FROM lineage JOIN repo_metadata fork ON fork.parent_repo_id = lineage.repo_id)
    SELECT repo_id, root_id, depth, count(event_id) AS events,
           if(root_id IS NULL, NULL, sum(count(event_id)) OVER (PARTITION BY root_id))::BIGINT
               AS family_events
    FROM repo_metadata LEFT JOIN lineage USING (repo_id) LEFT JOIN history USING (repo_id)
    GROUP BY repo_id, root_id, depth
""")
