"""Queries that read the archive and ingest it into the lake and the raw table."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from forgelens.concurrency import run_concurrently
from forgelens.days import DayRange
from forgelens.jobs.ingest import ShardIngest, ingest_lines
from forgelens.plans import audits, flatten
from forgelens.plans.staging import Run, audit_stamp
from forgelens.queries.common_sql import with_common_ctes
from forgelens.queries.defaults import LAST_WEEK, DEFAULT_RUN, SHARD_DAYS
from forgelens.queries.stores import create_empty_lake, create_empty_warehouse
from forgelens.scratch import new_scratch_path
from forgelens.sources.dataset import Dataset

_SHARDS_SQL = (
    "SELECT * REPLACE (created_at AT TIME ZONE 'UTC' AS created_at) FROM archive_events"
)


def scan_day(spark: SparkSession, folder: str, day: date = LAST_WEEK.last) -> DataFrame:
    """Read one day's shard without transforming it."""
    return Dataset(spark, folder).archive().scan([day])


SCAN_DAY_SQL = f"{_SHARDS_SQL} WHERE shard_date = '2024-03-31'"


def scan_date_range(
    spark: SparkSession, folder: str, days: DayRange = SHARD_DAYS
) -> DataFrame:
    """Read the shards for a date range in a single scan."""
    return Dataset(spark, folder).archive().scan(days)


SCAN_DATE_RANGE_SQL = (
    f"{_SHARDS_SQL} WHERE shard_date BETWEEN '2024-03-18' AND '2024-04-01'"
)


def flatten_events(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten all archive records, regardless of event type."""
    return flatten.flatten_events(Dataset(spark, folder).archive().scan())


FLATTEN_EVENTS_SQL = with_common_ctes(
    "SELECT * EXCLUDE (public, payload, tracked) FROM shards"
)


def filter_event_types(spark: SparkSession, folder: str) -> DataFrame:
    """Return flattened events, filtered to the event types tracked at ingestion."""
    return flatten.flatten_tracked_events(Dataset(spark, folder).archive().scan())


FILTER_EVENT_TYPES_SQL = with_common_ctes("FROM flat")


def clean_at_ingest(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Filter to public events with non-null actor and repository fields, and add `loaded_at`."""
    events_df = flatten.flatten_tracked_events(
        Dataset(spark, folder).archive().scan(), clean=True
    )
    return audit_stamp(events_df.drop("shard_date"), "loaded_at", run.started_at)


CLEAN_AT_INGEST_SQL = with_common_ctes("""
    SELECT * EXCLUDE (shard_date, public, payload, tracked),
           TIMESTAMP '2024-04-01 06:00' AS loaded_at
    FROM shards WHERE tracked AND public AND COLUMNS('^(actor|repo)_') IS NOT NULL
""")


def _create_ingest(
    spark: SparkSession, folder: str, limit: int | None = None
) -> ShardIngest:
    archive = Dataset(spark, folder).archive()
    return ShardIngest(
        archive,
        create_empty_lake(spark),
        create_empty_warehouse(spark).raw,
        limit=limit,
    )


def ingest_range(
    spark: SparkSession, folder: str, days: DayRange = SHARD_DAYS
) -> DataFrame:
    """Ingest a range of shards into a lake and a raw table, and report each day's status."""
    return _create_ingest(spark, folder).run(days).to_frame(spark)


INGEST_RANGE_SQL = with_common_ctes("""
    SELECT shard_date,
           CASE WHEN kept > 0 THEN 'processed' WHEN kept = 0 THEN 'empty' ELSE 'failed' END
               AS status,
           coalesce(kept, 0) AS rows_ingested,
           if(kept > 0, 'date=' || shard_date, NULL) AS lake_folder
    FROM (SELECT DATE '2024-03-18' + range::INT AS shard_date FROM range(15))
    LEFT JOIN (SELECT shard_date, count(*) FILTER (tracked) AS kept FROM shards GROUP BY ALL)
        USING (shard_date)
""")


def ingest_restart(
    spark: SparkSession,
    folder: str,
    days: DayRange = SHARD_DAYS,
    stop_after_days: int = 7,
) -> DataFrame:
    """Stop ingestion after one batch, rerun the full range, and count lake and raw table rows."""
    ingest = _create_ingest(spark, folder)
    next(ingest.steps(days, stop_after_days))
    ingest.run(days)
    return audits.row_counts_by_store(ingest.lake.scan(), ingest.raw.read())


INGEST_RESTART_SQL = with_common_ctes("""
    SELECT created_at::DATE AS event_date, count(*) AS lake_rows,
           count(*) + count(*) FILTER (shard_date <= '2024-03-24') AS raw_rows,
           count(DISTINCT (id::BIGINT, type, actor_login, actor_id, repo_name, repo_id, created_at))
               AS distinct_events
    FROM flat WHERE shard_date BETWEEN '2024-03-18' AND '2024-04-01' GROUP BY 1
""")


def ingest_capped(
    spark: SparkSession, folder: str, limit: int | None = 200
) -> DataFrame:
    """Ingest at most `limit` events per shard as a trial run, and return them."""
    ingest = _create_ingest(spark, folder, limit)
    ingest.load()
    return ingest.lake.scan().withColumnRenamed("date", "shard_date")


INGEST_CAPPED_SQL = with_common_ctes("""
    FROM flat
    QUALIFY 200 >= row_number() OVER (
        PARTITION BY shard_date
        ORDER BY created_at NULLS FIRST, id NULLS FIRST, type, actor_login NULLS FIRST,
                 actor_id NULLS FIRST, repo_name NULLS FIRST, repo_id NULLS FIRST)
""")


def lake_write(
    spark: SparkSession, folder: str, rewritten: date = LAST_WEEK.first
) -> DataFrame:
    """Write all shards to a lake, overwrite one date partition, and read the full lake back."""
    ingest = ShardIngest(Dataset(spark, folder).archive(), create_empty_lake(spark))
    ingest.load()
    ingest.load([rewritten])
    return ingest.lake.scan()


LAKE_WRITE_SQL = with_common_ctes("SELECT * RENAME (shard_date AS date) FROM flat")


def lake_scan(
    spark: SparkSession, folder: str, days: DayRange = LAST_WEEK
) -> DataFrame:
    """Write the lake as both Parquet and JSON, and aggregate a date range directly from each."""
    archive = Dataset(spark, folder).archive()

    def load_and_scan(file_format: str) -> DataFrame:
        lake = create_empty_lake(spark, file_format)
        ShardIngest(archive, lake).load()
        return lake.scan(days).withColumn("file_format", lit(file_format))

    parquet_df, json_df = run_concurrently(
        spark, [partial(load_and_scan, "parquet"), partial(load_and_scan, "json")]
    )
    return (
        parquet_df.unionByName(json_df)
        .groupBy("file_format", "date", "type")
        .agg(
            count("*").alias("row_count"),
            count_distinct("repo_name").alias("repos"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
        )
    )


LAKE_SCAN_SQL = with_common_ctes("""
    SELECT unnest(['parquet', 'json']) AS file_format, shard_date AS date, type,
           count(*) AS row_count, count(DISTINCT repo_name) AS repos,
           min(created_at) AS first_at, max(created_at) AS last_at
    FROM flat WHERE shard_date BETWEEN '2024-03-25' AND '2024-03-31' GROUP BY shard_date, type
""")


def ingest_json_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Load JSON lines into a lake, quarantine bad records, and return each line's status."""
    lines_df = Dataset(spark, folder).archive_lines()
    return ingest_lines(
        lines_df, create_empty_lake(spark), new_scratch_path(spark, "quarantine")
    )


INGEST_JSON_LINES_SQL = r"""
    WITH parsed AS (
        SELECT line_id, shard_date, if(json_valid(line), line, NULL)::JSON AS doc
        FROM archive_lines),
    fields AS (
        SELECT *, doc ->> 'id' AS id, doc ->> 'type' AS type, doc ->> 'created_at' AS stamp,
               [json_type(doc, '$.actor'), json_type(doc, '$.repo')] AS holders,
               [doc -> '$.actor.id', doc -> '$.repo.id']::VARCHAR[] AS numbers
        FROM parsed),
    checked AS (
        SELECT *, CASE
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN regexp_full_match(type, '(Push|PullRequest|Issues|Create|Fork)Event') IS NOT TRUE
                THEN 'skipped'
            WHEN id IS NOT NULL
                    AND NOT (regexp_full_match(id, '\d+') AND try_cast(id AS BIGINT) IS NOT NULL)
                OR stamp IS NOT NULL AND NOT (
                    regexp_full_match(stamp, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)')
                    AND try_cast(stamp AS TIMESTAMPTZ) IS NOT NULL)
                OR len([kind FOR kind IN holders IF kind NOT IN ('NULL', 'OBJECT')]) > 0
                OR len([n FOR n IN numbers IF n <> 'null'
                        AND try_cast(n AS BIGINT)::VARCHAR IS DISTINCT FROM n]) > 0
                THEN 'invalid'
            ELSE 'accepted' END AS status
        FROM fields),
    accepted AS (
        SELECT line_id, id, type,
               doc ->> '$.actor.login' AS actor_login, (doc ->> '$.actor.id')::BIGINT AS actor_id,
               doc ->> '$.repo.name' AS repo_name, (doc ->> '$.repo.id')::BIGINT AS repo_id,
               stamp::TIMESTAMPTZ AT TIME ZONE 'UTC' AS created_at
        FROM checked WHERE status = 'accepted')
    SELECT * FROM (SELECT line_id, shard_date, status FROM checked)
    LEFT JOIN accepted USING (line_id)
"""
