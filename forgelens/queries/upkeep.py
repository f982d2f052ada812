"""Table ingestion and maintenance queries. Every result is read back from storage."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from forgelens import schemas
from forgelens.concurrency import run_concurrently
from forgelens.days import DayRange
from forgelens.functions.events import event_id
from forgelens.functions.measures import total
from forgelens.jobs import raw_table, star_counts
from forgelens.jobs.dominant_layout import DOMINANT_SHARE, DominantRepoStore
from forgelens.jobs.ingest import ShardIngest
from forgelens.plans import audits
from forgelens.plans.staging import (
    Run,
    stage_events,
    standardize_events,
    with_event_date,
)
from forgelens.queries.common_sql import with_common_ctes
from forgelens.queries.defaults import DEFAULT_RUN, WEEK_BEFORE_LAST
from forgelens.queries.stores import (
    create_empty_lake,
    create_empty_warehouse,
    create_loaded_warehouse,
    create_star_exports,
)
from forgelens.scratch import materialize, new_scratch_path
from forgelens.sources.dataset import Dataset


def _union_with_source_label(label_column: str, **named_dfs: DataFrame) -> DataFrame:
    """Union two DataFrames by name, recording each row's source in `label_column`."""
    first_df, second_df = (
        df.withColumn(label_column, lit(name)) for name, df in named_dfs.items()
    )
    return first_df.unionByName(second_df, allowMissingColumns=True)


def _load_archive(spark: SparkSession, folder: str, mode: str) -> ShardIngest:
    """Ingest all archive shards into a raw table preloaded with the raw log."""
    dataset = Dataset(spark, folder)
    ingest = ShardIngest(
        dataset.archive(), raw=create_loaded_warehouse(dataset).raw, mode=mode
    )
    ingest.load()
    return ingest


def raw_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Store the raw log as a catalog table and read it back by name."""
    return create_loaded_warehouse(Dataset(spark, folder)).raw.read()


RAW_SCAN_SQL = with_common_ctes("SELECT *, created_at::DATE AS event_date FROM raw")


def raw_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append the archive to the raw table and return load audit counts by date and event type."""
    ingest = _load_archive(spark, folder, "append")
    return audits.load_row_counts(
        ingest.raw.read(), col("loaded_at") == ingest.loaded_at
    )


RAW_APPEND_SQL = with_common_ctes("""
    SELECT event.created_at::DATE AS event_date, event.event_type AS type, count(*) AS row_count,
           count(*) FILTER (added) AS rows_added, count(DISTINCT event) AS distinct_events
    FROM (SELECT typed AS event, false AS added FROM typed
          UNION ALL SELECT flat_typed, true FROM flat_typed)
    GROUP BY 1, 2
""")


def raw_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the populated raw table with a full load of the archive."""
    ingest = _load_archive(spark, folder, "replace")
    return ingest.raw.read().select("event_date", *schemas.FLAT_EVENT.names)


RAW_REPLACE_SQL = with_common_ctes(
    "SELECT created_at::DATE AS event_date, * EXCLUDE shard_date FROM flat"
)


def raw_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the archive into the raw table and return the newly inserted events."""
    ingest = _load_archive(spark, folder, "merge")
    return standardize_events(
        ingest.raw.read().filter(col("loaded_at") == ingest.loaded_at)
    )


RAW_MERGE_SQL = with_common_ctes("FROM flat_typed EXCEPT FROM typed")


def event_table_layout(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Create the core tables, load both event tables, and return per-partition statistics."""
    raw_events_df = Dataset(spark, folder).raw_events()
    warehouse = create_empty_warehouse(spark)
    warehouse.declare()
    load_jobs = [
        partial(raw_table.import_log, warehouse.raw, raw_events_df),
        partial(
            warehouse.staged.replace, with_event_date(stage_events(raw_events_df, run))
        ),
    ]
    run_concurrently(spark, load_jobs)
    warehouse.declare()
    return (
        _union_with_source_label(
            "table_name", raw=warehouse.raw.read(), staged=warehouse.staged.read()
        )
        .groupBy("table_name", "event_date", "repo_name")
        .count()
        .groupBy("table_name", "event_date")
        .agg(
            F.sum("count").alias("row_count"),
            count("repo_name").alias("repos"),
            F.min("repo_name").alias("first_repo"),
            F.max("repo_name").alias("last_repo"),
        )
    )


EVENT_TABLE_LAYOUT_SQL = with_common_ctes("""
    SELECT table_name, created_at::DATE AS event_date, count(*) AS row_count,
           count(DISTINCT repo_name) AS repos, min(repo_name) AS first_repo,
           max(repo_name) AS last_repo
    FROM (SELECT 'raw' AS table_name, created_at, repo_name FROM raw
          UNION ALL SELECT 'staged', created_at, repo_name FROM staged)
    GROUP BY ALL
""")


def reprocess_days(
    spark: SparkSession,
    folder: str,
    days: DayRange = WEEK_BEFORE_LAST,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Reload the raw partitions for `days` from the lake and count rows before and after."""
    dataset = Dataset(spark, folder)
    raw = create_loaded_warehouse(dataset).raw
    lake = create_empty_lake(spark)
    ShardIngest(dataset.archive(), lake).load()

    def count_rows_by_date(count_column: str) -> DataFrame:
        return raw.read().groupBy("event_date").agg(count("*").alias(count_column))

    counts_before_df = materialize(count_rows_by_date("rows_before"))
    raw_table.reprocess(raw, lake, days, run.started_at)
    return (
        counts_before_df.unionByName(
            count_rows_by_date("rows_after"), allowMissingColumns=True
        )
        .groupBy("event_date")
        .agg(*[total(name).alias(name) for name in ("rows_before", "rows_after")])
    )


REPROCESS_DAYS_SQL = with_common_ctes("""
    SELECT event_date, count(*) FILTER (stored) AS rows_before,
           count(*) FILTER (stored <> reloaded) AS rows_after
    FROM (SELECT stored, created_at::DATE AS event_date,
                 (event_date BETWEEN '2024-03-18' AND '2024-03-24') IS TRUE AS reloaded
          FROM (SELECT true AS stored, created_at FROM raw
                UNION ALL SELECT false, created_at FROM flat))
    WHERE stored OR reloaded GROUP BY ALL
""")


def raw_retention(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Move partitions before the lookback cutoff to a cold table and count both tables by date."""
    warehouse = create_loaded_warehouse(Dataset(spark, folder))
    cold_table = warehouse.table(raw_table.COLD_EVENTS)
    raw_table.move_to_cold_table(warehouse.raw, cold_table, run.cutoff)
    return (
        _union_with_source_label(
            "store", raw=warehouse.raw.read(), cold=cold_table.read()
        )
        .groupBy("store", "event_date")
        .agg(
            count("*").alias("row_count"),
            count_distinct(event_id(col("id"))).alias("event_ids"),
        )
    )


RAW_RETENTION_SQL = with_common_ctes("""
    SELECT if(created_at < '2024-01-02', 'cold', 'raw') AS store, created_at::DATE AS event_date,
           count(*) AS row_count, count(DISTINCT event_id) AS event_ids
    FROM typed GROUP BY 1, 2
""")


def raw_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the raw table, removing duplicates appended by reruns."""
    raw = create_loaded_warehouse(Dataset(spark, folder)).raw
    raw_table.compact(raw)
    return standardize_events(raw.read(), "loaded_at")


RAW_COMPACTION_SQL = with_common_ctes("""
    SELECT id::BIGINT AS event_id, type AS event_type, * EXCLUDE (id, type, loaded_at),
           min(loaded_at) AS loaded_at
    FROM raw GROUP BY ALL
""")


def dominant_repo_layout(
    spark: SparkSession, folder: str, share: float = DOMINANT_SHARE
) -> DataFrame:
    """Write the raw log with separate partitions for dominant repos and count each partition."""
    store = DominantRepoStore(spark, new_scratch_path(spark, "by-repo"))
    store.write(Dataset(spark, folder).raw_events(), share)
    return (
        store.read()
        .groupBy("event_date", "repo_folder")
        .agg(count("*").alias("row_count"), count_distinct("repo_id").alias("repos"))
    )


DOMINANT_REPO_LAYOUT_SQL = with_common_ctes("""
    SELECT created_at::DATE AS event_date, if(dominant, repo_id::VARCHAR, 'other') AS repo_folder,
           count(*) AS row_count, count(DISTINCT repo_id) AS repos
    FROM (SELECT *, 100 * count(repo_id) OVER (PARTITION BY repo_id) >= count(*) OVER () AS dominant
          FROM raw)
    GROUP BY 1, 2
""")


def star_counts_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the star count CSV exports, one at a time, into a table of current counts."""
    star_files = create_star_exports(Dataset(spark, folder))
    warehouse = create_empty_warehouse(spark)
    for fetched_on in star_files.fetch_dates():
        star_counts.upsert_star_counts(warehouse, star_files, fetched_on)
    return star_counts.read_star_counts(warehouse)


STAR_COUNTS_UPSERT_SQL = with_common_ctes("FROM latest_stars")
