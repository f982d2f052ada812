"""Common table expressions (CTEs) shared by the DuckDB queries. All timestamps are naive UTC."""

from __future__ import annotations

COMMON_RELATIONS_SQL = """
raw AS (
    SELECT * REPLACE (created_at AT TIME ZONE 'UTC' AS created_at,
                      loaded_at AT TIME ZONE 'UTC' AS loaded_at)
    FROM raw_events),
shards AS (
    SELECT shard_date, id, type, actor.login AS actor_login, actor.id AS actor_id,
           repo.name AS repo_name, repo.id AS repo_id,
           created_at AT TIME ZONE 'UTC' AS created_at, public, payload,
           regexp_full_match(type, '(Push|PullRequest|Issues|Create|Fork)Event') AS tracked
    FROM archive_events),
flat AS (SELECT * EXCLUDE (public, payload, tracked) FROM shards WHERE tracked),
flat_typed AS (
    SELECT id::BIGINT AS event_id, type AS event_type, * EXCLUDE (shard_date, id, type) FROM flat),
typed AS (
    SELECT id::BIGINT AS event_id, type AS event_type, * EXCLUDE (id, type, loaded_at) FROM raw),
staged AS (
    SELECT DISTINCT *, TIMESTAMP '2024-04-01 06:00' AS staged_at,
           event_id IS NOT NULL AS is_valid_event_id, event_type IS NOT NULL AS is_valid_type,
           repo_name IS NOT NULL AS is_valid_repo
    FROM typed WHERE created_at >= '2024-01-02'),
history AS (
    SELECT DISTINCT *, created_at::DATE AS day, date_trunc('week', created_at)::DATE AS week_start,
           date_trunc('month', created_at)::DATE AS month_start,
           regexp_matches(lower(actor_login), 'bot|^renovate|^github-actions') AS bot,
           if(bot, 'bot', 'human') AS contributor_type,
           CASE event_type WHEN 'ForkEvent' THEN 5 WHEN 'PullRequestEvent' THEN 4
                           WHEN 'IssuesEvent' THEN 3 WHEN 'PushEvent' THEN 1 ELSE 0 END AS points
    FROM typed WHERE event_id IS NOT NULL AND created_at IS NOT NULL),
named AS (FROM history WHERE repo_name IS NOT NULL),
signed AS (FROM named WHERE actor_login IS NOT NULL),
daily AS (
    SELECT day AS metric_date, repo_name, repo_id,
           count(*) FILTER (event_type = 'ForkEvent') AS daily_forks,
           count(*) FILTER (event_type = 'IssuesEvent') AS daily_issues,
           count(*) FILTER (event_type = 'PushEvent') AS daily_pushes,
           count(*) FILTER (event_type = 'PullRequestEvent') AS daily_pulls,
           count(*) AS daily_total_activities
    FROM named WHERE day >= '2024-01-02' GROUP BY ALL),
rolling AS (
    SELECT metric_date, repo_name, repo_id,
           (sum(COLUMNS('daily_(.*)')) OVER latest)::BIGINT AS "\\1_7d"
    FROM daily
    WINDOW latest AS (
        PARTITION BY repo_name ORDER BY metric_date, repo_id NULLS FIRST ROWS 6 PRECEDING)),
scored AS (
    SELECT *, (forks_7d + issues_7d + pushes_7d + pulls_7d) / total_activities_7d
                  AS activity_score_normalized,
           5 * forks_7d + 4 * pulls_7d + 3 * issues_7d + pushes_7d AS weighted_activity_score
    FROM rolling),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY metric_date
                           ORDER BY -weighted_activity_score, repo_name, repo_id NULLS FIRST)
                  AS activity_rank
    FROM scored WHERE total_activities_7d > 10),
repo_mart AS (FROM ranked WHERE activity_rank <= 10),
contributor_mart AS (
    SELECT day AS activity_date, contributor_type, count(*) AS total_events,
           count(DISTINCT actor_login) AS unique_contributors,
           count(DISTINCT actor_id) AS unique_contributor_ids,
           count(DISTINCT repo_name) AS repos_affected,
           count(*) FILTER (event_type = 'PushEvent') AS push_events,
           count(*) FILTER (event_type = 'PullRequestEvent') AS pull_events,
           count(*) FILTER (event_type = 'IssuesEvent') AS issue_events,
           count(*) FILTER (event_type = 'CreateEvent') AS create_events,
           count(*) FILTER (event_type = 'ForkEvent') AS fork_events
    FROM signed WHERE day >= '2024-01-02' GROUP BY ALL),
good_stars AS (FROM repo_stars WHERE repo_name <> '' AND stars >= 0),
latest_stars AS (
    SELECT DISTINCT ON (repo_name) * FROM good_stars ORDER BY fetched_on DESC, stars DESC),
flags AS (SELECT actor_id, max(is_bot) AS is_bot FROM actor_flags GROUP BY ALL)
"""


def with_common_ctes(statement: str, raw_log: str = "raw_events") -> str:
    """Prepend the shared CTEs to a statement, reading raw events from the table `raw_log`."""
    ctes = COMMON_RELATIONS_SQL.replace("FROM raw_events", f"FROM {raw_log}")
    return f"WITH {ctes} SELECT * FROM ({statement})"
