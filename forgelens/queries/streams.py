"""Queries that replay a dataset's history through the streaming jobs.

The history is split into batches, and the job stops and resumes between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from forgelens.jobs.refresh import MartSettings
from forgelens.plans.staging import Run
from forgelens.queries.common_sql import with_common_ctes
from forgelens.queries.defaults import DEFAULT_RUN
from forgelens.queries.ingestion import INGEST_JSON_LINES_SQL
from forgelens.queries.marts import CONTRIBUTOR_MART_ONLY, REPO_MART_ONLY
from forgelens.queries.stores import create_empty_warehouse
from forgelens.scratch import new_scratch_path
from forgelens.sources.dataset import Dataset
from forgelens.streaming.conversions import ForkConversions
from forgelens.streaming.hourly import HourlyActivity
from forgelens.streaming.ingest import LineIngest
from forgelens.streaming.marts import StreamingMarts
from forgelens.streaming.runner import StreamJob, split_into_batches
from forgelens.streaming.sessions import ContributorSessions
from forgelens.streaming.velocity import RepoVelocity

DELIVERIES = 3


def _replay_raw_log(job: StreamJob, folder: str) -> DataFrame:
    raw = Dataset(job.spark, folder).raw_events()
    batches = split_into_batches(raw, col("loaded_at"), DELIVERIES)
    return job.replay(batches, new_scratch_path(job.spark, "stream"))


def stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream JSON lines into the lake with exactly-once semantics and return its contents."""
    lines = Dataset(spark, folder).archive_lines()
    job = LineIngest(spark, new_scratch_path(spark, "lake"))
    batches = split_into_batches(lines, col("line_id"), DELIVERIES)
    return job.replay(batches, new_scratch_path(spark, "stream"))


STREAM_INGEST_SQL = (
    f"SELECT * EXCLUDE status FROM ({INGEST_JSON_LINES_SQL}) WHERE status = 'accepted'"
)


def stream_staged_events(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Stage a stream of raw events, dropping duplicates regardless of how late they arrive."""
    job = StreamingMarts(
        create_empty_warehouse(spark), lambda: run, MartSettings(marts=())
    )
    return _replay_raw_log(job, folder).drop("staged_at")


STREAM_STAGED_EVENTS_SQL = with_common_ctes("SELECT * EXCLUDE staged_at FROM staged")


def stream_human_vs_bot(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Update the contributor mart from a stream and return the mart's contents."""
    warehouse = create_empty_warehouse(spark)
    _replay_raw_log(
        StreamingMarts(warehouse, lambda: run, CONTRIBUTOR_MART_ONLY), folder
    )
    return warehouse.contributor_mart.read().drop("computed_at")


STREAM_HUMAN_VS_BOT_SQL = with_common_ctes("FROM contributor_mart")


def stream_most_active_repos(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Update the repository mart from a stream and return the mart's contents."""
    warehouse = create_empty_warehouse(spark)
    _replay_raw_log(StreamingMarts(warehouse, lambda: run, REPO_MART_ONLY), folder)
    return warehouse.repo_mart.read().drop("computed_at")


STREAM_MOST_ACTIVE_REPOS_SQL = with_common_ctes("FROM repo_mart")


def stream_hourly_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Stream hourly human and bot event counts, counting rows over three days late separately."""
    return _replay_raw_log(
        HourlyActivity(spark, new_scratch_path(spark, "hourly")), folder
    )


STREAM_HOURLY_ACTIVITY_SQL = with_common_ctes("""
    SELECT date_trunc('hour', created_at) AS hour_start, contributor_type,
           count(DISTINCT (id::BIGINT, type, actor_login, actor_id, repo_name, repo_id, created_at))
               FILTER (late IS NOT TRUE) AS events,
           count(*) FILTER (late) AS late_rows
    FROM (SELECT *, loaded_at > created_at + INTERVAL 72 HOURS AS late FROM raw)
    JOIN (SELECT DISTINCT actor_login, contributor_type FROM signed) USING (actor_login)
    WHERE id IS NOT NULL AND repo_name IS NOT NULL AND created_at IS NOT NULL GROUP BY 1, 2
""")


def stream_repo_velocity(spark: SparkSession, folder: str) -> DataFrame:
    """Detect high-activity repositories in the event stream using 24-hour sliding windows."""
    return _replay_raw_log(RepoVelocity(create_empty_warehouse(spark)), folder)


STREAM_REPO_VELOCITY_SQL = with_common_ctes("""
    SELECT time_bucket(INTERVAL 6 HOURS, created_at) - to_hours(back) AS window_start, repo_name,
           count(*) AS events, sum(points)::BIGINT AS score
    FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM named) GROUP BY 1, 2 HAVING count(*) > 10
""")


def stream_contributor_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize the event stream by contributor login."""
    return _replay_raw_log(ContributorSessions(create_empty_warehouse(spark)), folder)


STREAM_CONTRIBUTOR_SESSIONS_SQL = with_common_ctes("""
    WITH starts AS (
        SELECT actor_login, created_at AS first_at FROM signed
        QUALIFY (created_at <= lag(created_at) OVER (PARTITION BY actor_login ORDER BY created_at)
                               + INTERVAL 30 MINUTES) IS NOT TRUE)
    SELECT signed.actor_login, first_at, max(created_at) AS last_at, count(*) AS events,
           count(*) FILTER (event_type = 'PushEvent') AS pushes
    FROM signed
    ASOF JOIN starts ON starts.actor_login = signed.actor_login AND created_at >= first_at
    GROUP BY 1, 2
""")


def stream_fork_to_pull(spark: SparkSession, folder: str) -> DataFrame:
    """Detect forks in the stream followed within a week by a pull request from the same account."""
    return _replay_raw_log(ForkConversions(create_empty_warehouse(spark)), folder)


STREAM_FORK_TO_PULL_SQL = with_common_ctes("""
    SELECT * FROM (
        SELECT actor_login, repo_name, event_id AS fork_id, created_at AS forked_at,
               (SELECT min(pull.created_at) FROM signed pull
                WHERE pull.event_type = 'PullRequestEvent' AND pull.created_at > fork.created_at
                    AND pull.actor_login = fork.actor_login AND pull.repo_name = fork.repo_name)
                   AS first_pull_at
        FROM signed fork WHERE event_type = 'ForkEvent')
    WHERE first_pull_at <= forked_at + INTERVAL 168 HOURS
""")
