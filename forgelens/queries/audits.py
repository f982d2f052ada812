"""Data quality audits and ad hoc queries on the raw event log."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forgelens.days import DayRange
from forgelens.jobs.checks import check_raw
from forgelens.jobs.follow_raw import APPLIED_FILES, get_applied_days
from forgelens.plans import audits, browse
from forgelens.plans.flatten import flatten_tracked_events
from forgelens.plans.json_schema import discover_schema
from forgelens.queries.common_sql import with_common_ctes
from forgelens.queries.defaults import TODAY
from forgelens.sources.dataset import Dataset
from forgelens.sources.warehouse import STAGED


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate rows and rows with null or unexpected values, and warn about them."""
    return check_raw(Dataset(spark, folder).raw_events())


QUALITY_REPORT_SQL = with_common_ctes("""
    SELECT count(*) AS total_rows, total_rows - count(DISTINCT typed) AS duplicate_rows,
           total_rows - count(event_id) AS invalid_ids,
           total_rows - count(event_type) AS invalid_types,
           total_rows - count(repo_name) AS invalid_repos,
           total_rows - count(actor_login) AS invalid_actors,
           total_rows - count(created_at) AS invalid_times,
           count(*) FILTER (event_type NOT SIMILAR TO '(Push|PullRequest|Issues|Create|Fork)Event')
               AS unexpected_types
    FROM typed
""")


def event_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find event IDs with conflicting rows, which survive deduplication and inflate counts."""
    return audits.event_id_conflicts(Dataset(spark, folder).raw_events())


EVENT_ID_CONFLICTS_SQL = with_common_ctes("""
    SELECT event_id, count(DISTINCT typed) AS versions, count(*) AS row_count,
           concat_ws(',', if(count(DISTINCT [event_type]) > 1, 'type', NULL),
                          if(count(DISTINCT [actor_login]) > 1, 'actor_login', NULL),
                          if(count(DISTINCT [actor_id]) > 1, 'actor_id', NULL),
                          if(count(DISTINCT [repo_name]) > 1, 'repo_name', NULL),
                          if(count(DISTINCT [repo_id]) > 1, 'repo_id', NULL),
                          if(count(DISTINCT [created_at]) > 1, 'created_at', NULL))
               AS differing_columns
    FROM typed WHERE event_id IS NOT NULL GROUP BY event_id HAVING versions > 1
""")


def lake_raw_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the events expected in the lake against the raw log, by day."""
    dataset = Dataset(spark, folder)
    return audits.lake_raw_reconciliation(
        flatten_tracked_events(dataset.archive().scan()), dataset.raw_events()
    )


LAKE_RAW_RECONCILIATION_SQL = with_common_ctes("""
    SELECT created_at::DATE AS event_date, count(*) FILTER (side = 'both') AS in_both,
           count(*) FILTER (side = 'lake') AS lake_only, count(*) FILTER (side = 'raw') AS raw_only
    FROM (SELECT 'both' AS side, created_at FROM (FROM flat_typed INTERSECT FROM typed)
          UNION ALL SELECT 'lake', created_at FROM (FROM flat_typed EXCEPT FROM typed)
          UNION ALL SELECT 'raw', created_at FROM (FROM typed EXCEPT FROM flat_typed))
    GROUP BY 1
""")


def raw_day_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report missing data, repeated loads and late-arriving events for each calendar day."""
    return audits.raw_day_coverage(Dataset(spark, folder).raw_events())


RAW_DAY_COVERAGE_SQL = with_common_ctes("""
    WITH calendar AS (
        SELECT unnest(generate_series(min(created_at)::DATE, max(created_at)::DATE, INTERVAL 1 DAY))
                   ::DATE AS event_date
        FROM raw),
    delays AS (
        SELECT created_at::DATE AS day, min(loaded_at)::DATE - created_at::DATE AS delay
        FROM raw GROUP BY id::BIGINT, type, actor_login, actor_id, repo_name, repo_id, created_at)
    SELECT event_date,
           (SELECT count(*) FROM raw WHERE created_at::DATE = event_date) AS row_count,
           (SELECT count(DISTINCT loaded_at) FROM raw WHERE created_at::DATE = event_date) AS loads,
           count(day) AS events, count(*) FILTER (delay > 1) AS late_events,
           max(delay)::INT AS max_delay_days
    FROM calendar LEFT JOIN delays ON day = event_date GROUP BY event_date
""")


def volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Flag days with duplicate loads or an event volume far from their weekday baseline."""
    return audits.volume_anomalies(Dataset(spark, folder).raw_events())


VOLUME_ANOMALIES_SQL = with_common_ctes("""
    WITH days AS (
        SELECT event_date::DATE AS event_date, count(day) AS events,
               any_value((SELECT count(id) FROM raw WHERE created_at::DATE = event_date))
                   AS row_count
        FROM (SELECT unnest(generate_series(min(created_at)::DATE, max(created_at)::DATE,
                                            INTERVAL 1 DAY)) AS event_date FROM raw)
        LEFT JOIN history ON day = event_date GROUP BY 1)
    SELECT d.event_date, d.events, d.row_count,
           if(count(p.events) = 4, median(p.events), NULL) AS expected_events,
           CASE WHEN d.row_count / nullif(d.events, 0) >= 1.5 THEN 'reloaded'
                WHEN d.events = expected_events THEN 'normal'
                WHEN d.events <= expected_events / 2 THEN 'drop'
                WHEN d.events >= expected_events * 2 THEN 'spike'
                WHEN expected_events IS NOT NULL THEN 'normal' ELSE 'unknown' END AS verdict
    FROM (SELECT *, event_date - unnest([7, 14, 21, 28]) AS earlier FROM days) d
    LEFT JOIN days p ON p.event_date = earlier GROUP BY 1, 2, 3
""")


def archive_schema_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """List every field of the JSON shards by event type, with its frequency and type conflicts."""
    return discover_schema(Dataset(spark, folder).archive_lines())


ARCHIVE_SCHEMA_DISCOVERY_SQL = r"""
    WITH records AS (
        SELECT line_id, doc,
               if(json_type(doc, '$.type') = 'VARCHAR', doc ->> 'type', NULL) AS event_type,
               count(*) OVER (PARTITION BY event_type) AS all_lines
        FROM (SELECT line_id, if(json_valid(line), line, NULL)::JSON AS doc FROM archive_lines)
        WHERE json_type(doc) = 'OBJECT'),
    counted AS (
        SELECT event_type, replace(regexp_replace(fullkey, '\[\d+\]', '[]', 'g'), '"', '') AS path,
               CASE WHEN type = 'VARCHAR' THEN 'string'
                    WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                    ELSE lower(type) END AS json_type,
               count(DISTINCT line_id) AS lines, lines / any_value(all_lines) AS share
        FROM records, json_tree(doc) WHERE fullkey <> '$' GROUP BY 1, 2, 3)
    SELECT *, count(DISTINCT nullif(json_type, 'null')) OVER (PARTITION BY path) > 1
                  AS type_conflict
    FROM counted
"""


def raw_preview(
    spark: SparkSession, folder: str, since: date = date(2024, 1, 30)
) -> DataFrame:
    """Return the ten earliest raw rows on or after `since`."""
    return browse.raw_preview(Dataset(spark, folder).raw_events(), since)


RAW_PREVIEW_SQL = with_common_ctes("""
    SELECT * EXCLUDE loaded_at FROM raw WHERE created_at >= '2024-01-30'
    ORDER BY created_at, id NULLS FIRST, type NULLS FIRST, actor_login NULLS FIRST,
             actor_id NULLS FIRST, repo_name NULLS FIRST, repo_id NULLS FIRST
    LIMIT 10
""")


def repo_recent_activity(
    spark: SparkSession,
    folder: str,
    repo_name: str = "quorvane/monorepo",
    today: date = TODAY,
    days: int = 7,
) -> DataFrame:
    """Count a repository's events by day and type over the last `days` days."""
    raw_df = Dataset(spark, folder).raw_events()
    return browse.repo_recent_activity(raw_df, repo_name, DayRange.ending(today, days))


REPO_RECENT_ACTIVITY_SQL = with_common_ctes("""
    SELECT day AS event_date, event_type, count(*) AS events FROM history
    WHERE repo_name = 'quorvane/monorepo' AND day BETWEEN '2024-03-26' AND '2024-04-01' GROUP BY ALL
""")


def daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Count events by day and type over the full history."""
    dataset = Dataset(spark, folder)
    raw_df = dataset.raw_events()
    staged_df = dataset.stored(STAGED)
    applied_files_df = dataset.stored(APPLIED_FILES)
    if staged_df and applied_files_df:
        return browse.daily_activity_of_warehouse(
            raw_df, staged_df, get_applied_days(raw_df, applied_files_df)
        )
    return browse.daily_activity(raw_df)


DAILY_ACTIVITY_SQL = with_common_ctes(
    "SELECT day AS event_date, event_type, count(*) AS events FROM history GROUP BY ALL"
)


def bot_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return all distinct events from bot accounts."""
    return browse.bot_events(Dataset(spark, folder).raw_events())


BOT_EVENTS_SQL = with_common_ctes("""
    SELECT DISTINCT * FROM typed
    WHERE regexp_matches(lower(actor_login), 'bot|^renovate|^github-actions')
""")
