"""Queries for staged events and each intermediate staging step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgelens.plans import staging
from forgelens.plans.staging import Run
from forgelens.queries.common_sql import with_common_ctes
from forgelens.queries.defaults import DEFAULT_RUN
from forgelens.sources.dataset import Dataset


def lookback_filter(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the raw rows within the lookback window."""
    return staging.lookback_filter(Dataset(spark, folder).raw_events(), run.cutoff)


LOOKBACK_FILTER_SQL = with_common_ctes("FROM raw WHERE created_at >= '2024-01-02'")


def standardize_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return all raw rows with the event ID cast to an integer."""
    return staging.standardize_events(Dataset(spark, folder).raw_events())


STANDARDIZE_EVENTS_SQL = with_common_ctes("FROM typed")


def dedup_events(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate events across the full history."""
    return staging.dedup_events(standardize_events(spark, folder))


DEDUP_EVENTS_SQL = with_common_ctes("SELECT DISTINCT * FROM typed")


def audit_stamp(spark: SparkSession, folder: str, run: Run = DEFAULT_RUN) -> DataFrame:
    """Return all standardized rows with the run's start time as `staged_at`."""
    return staging.audit_stamp(
        standardize_events(spark, folder), "staged_at", run.started_at
    )


AUDIT_STAMP_SQL = with_common_ctes(
    "SELECT *, TIMESTAMP '2024-04-01 06:00' AS staged_at FROM typed"
)


def validity_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Return all standardized rows with not-null flags for event ID, type and repository."""
    return staging.validity_flags(standardize_events(spark, folder))


VALIDITY_FLAGS_SQL = with_common_ctes("""
    SELECT *, event_id IS NOT NULL AS is_valid_event_id, event_type IS NOT NULL AS is_valid_type,
           repo_name IS NOT NULL AS is_valid_repo
    FROM typed
""")


def staged_events(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return deduplicated, typed and flagged events within the lookback window for the marts."""
    return staging.stage_events(Dataset(spark, folder).raw_events(), run)


STAGED_EVENTS_SQL = with_common_ctes("FROM staged")


def valid_repo_events(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the staged events that are valid for the repository mart."""
    return staging.valid_repo_events(staged_events(spark, folder, run))


VALID_REPO_EVENTS_SQL = with_common_ctes(
    "FROM staged WHERE COLUMNS('^(event_id|repo_name)') NOTNULL"
)


def valid_actor_events(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the staged events that are valid for the contributor mart."""
    return staging.valid_actor_events(staged_events(spark, folder, run))


VALID_ACTOR_EVENTS_SQL = f"{VALID_REPO_EVENTS_SQL} WHERE actor_login IS NOT NULL"
