"""Scheduled nightly job that also backfills missed or failed runs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from forgelens.jobs.follow_raw import follow_raw_table
from forgelens.jobs.ingest import FAILED, DayIngestResult, ShardIngest, IngestReport
from forgelens.jobs.refresh import DEFAULT_MART_SETTINGS, MartSettings
from forgelens.plans.staging import Run
from forgelens.schemas import BIGINT, DATE, STRING, struct
from forgelens.sources import folders
from forgelens.sources.archive import Archive
from forgelens.sources.lake import Lake
from forgelens.sources.tables import TableSpec
from forgelens.sources.warehouse import Warehouse

# The result of each shard a run attempted, with the mart metrics for its date after that run.
RUN_LOG = TableSpec(
    "run_log",
    struct(
        run_date=DATE,
        shard_date=DATE,
        status=STRING,
        rows_ingested=BIGINT,
        top_repo=STRING,
        top_score=BIGINT,
        day_events=BIGINT,
    ),
    "run_date",
)


def ingest_pending_shards(
    archive: Archive,
    lake: Lake,
    warehouse: Warehouse,
    run: Run,
    start_date: date | None = None,
    settings: MartSettings = DEFAULT_MART_SETTINGS,
) -> IngestReport:
    """Ingest every shard through yesterday that is not logged as complete, and update the marts.

    `start_date` defaults to the earliest shard date ever attempted, or yesterday if there is none.
    A day is logged as complete only after the marts are updated. An interrupted run's days are
    therefore reingested on retry, and staging removes the duplicates.
    """
    log_entries = warehouse.table(RUN_LOG).read().collect()
    yesterday = run.today - timedelta(1)
    start_date = start_date or min(
        (row.shard_date for row in log_entries), default=yesterday
    )
    completed_entries = [row for row in log_entries if row.status != FAILED]
    expected_days = {
        start_date + timedelta(n) for n in range((run.today - start_date).days)
    }
    pending_days = sorted(expected_days - {row.shard_date for row in completed_entries})
    if not log_entries:
        # Log the pending days up front so a retry knows where to start if the first run fails.
        _log_run(
            warehouse,
            run,
            IngestReport([DayIngestResult(day, FAILED) for day in pending_days], None),
            [],
        )

    report = ShardIngest(
        archive, lake, warehouse.raw, loaded_at=run.started_at
    ).run_days(pending_days)
    follow_raw_table(warehouse, run, settings)
    _log_run(
        warehouse,
        run,
        report,
        [row for row in completed_entries if row.run_date == run.today],
    )
    return report


def _log_run(
    warehouse: Warehouse,
    run: Run,
    report: IngestReport,
    retained_entries: Sequence[Row],
) -> None:
    """Overwrite the run date's log partition with the report's results and `retained_entries`."""
    if not report.outcomes:
        return
    days = [outcome.shard_date for outcome in report.outcomes]
    entries = (
        report.to_frame(warehouse.spark)
        .join(_get_daily_summary(warehouse, days), "shard_date", "left")
        .withColumn("run_date", lit(run.today))
        .fillna(0, ["day_events"])
        .select(RUN_LOG.schema.names)
        .union(
            folders.create_small_df(warehouse.spark, retained_entries, RUN_LOG.schema)
        )
    )
    warehouse.table(RUN_LOG).replace_days(entries, [run.today])


def _get_daily_summary(warehouse: Warehouse, days: Sequence[date]) -> DataFrame:
    top_repos = warehouse.repo_mart.read(days).filter(col("activity_rank") == 1)
    event_totals = (
        warehouse.contributor_mart.read(days)
        .groupBy(col("activity_date").alias("shard_date"))
        .agg(F.sum("total_events").alias("day_events"))
    )
    return top_repos.select(
        col("metric_date").alias("shard_date"),
        col("repo_name").alias("top_repo"),
        col("weighted_activity_score").alias("top_score"),
    ).join(event_totals, "shard_date", "full")
