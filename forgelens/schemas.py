"""Explicit schemas for the inputs and core tables. Readers never use schema inference."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
STRING = StringType()
TIMESTAMP = TimestampType()


def struct(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, then `columns` as nullable fields."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


ACTOR = struct(id=BIGINT, login=STRING)

REPO = struct(id=BIGINT, name=STRING, url=STRING)

ARCHIVE_EVENT = struct(
    id=STRING,
    type=STRING,
    actor=ACTOR,
    repo=REPO,
    created_at=TIMESTAMP,
    public=BOOLEAN,
    payload=STRING,
    shard_date=DATE,
)

ARCHIVE_LINE = struct(line_id=BIGINT, shard_date=DATE, line=STRING)

FLAT_EVENT = struct(
    id=STRING,
    type=STRING,
    actor_login=STRING,
    actor_id=BIGINT,
    repo_name=STRING,
    repo_id=BIGINT,
    created_at=TIMESTAMP,
)

LAKE_EVENT = struct(FLAT_EVENT, date=DATE)

RAW_EVENT = struct(FLAT_EVENT, loaded_at=TIMESTAMP)

# Deduplication key: two rows are the same event if and only if all of these columns match.
EVENT = struct(
    event_id=BIGINT,
    event_type=STRING,
    actor_login=STRING,
    actor_id=BIGINT,
    repo_name=STRING,
    repo_id=BIGINT,
    created_at=TIMESTAMP,
)

VALIDITY_FLAGS = struct(
    is_valid_event_id=BOOLEAN, is_valid_type=BOOLEAN, is_valid_repo=BOOLEAN
)

STAGED_EVENT = struct(EVENT, struct(staged_at=TIMESTAMP), VALIDITY_FLAGS)

DAILY_REPO_COUNTS = struct(
    metric_date=DATE,
    repo_name=STRING,
    repo_id=BIGINT,
    daily_forks=BIGINT,
    daily_issues=BIGINT,
    daily_pushes=BIGINT,
    daily_pulls=BIGINT,
    daily_total_activities=BIGINT,
)

REPO_SCORES = struct(
    metric_date=DATE,
    repo_name=STRING,
    repo_id=BIGINT,
    forks_7d=BIGINT,
    issues_7d=BIGINT,
    pushes_7d=BIGINT,
    pulls_7d=BIGINT,
    total_activities_7d=BIGINT,
    activity_score_normalized=DOUBLE,
    weighted_activity_score=BIGINT,
)

REPO_MART = struct(REPO_SCORES, activity_rank=BIGINT, computed_at=TIMESTAMP)

CONTRIBUTOR_MART = struct(
    activity_date=DATE,
    contributor_type=STRING,
    total_events=BIGINT,
    unique_contributors=BIGINT,
    unique_contributor_ids=BIGINT,
    repos_affected=BIGINT,
    push_events=BIGINT,
    pull_events=BIGINT,
    issue_events=BIGINT,
    create_events=BIGINT,
    fork_events=BIGINT,
    computed_at=TIMESTAMP,
)

REPO_STARS = struct(repo_name=STRING, stars=BIGINT, fetched_on=DATE)

ACTOR_FLAG = struct(actor_id=BIGINT, is_bot=BOOLEAN)

REPO_METADATA = struct(
    repo_id=BIGINT,
    repo_name=STRING,
    owner_type=STRING,
    language=STRING,
    license=STRING,
    topics=ArrayType(STRING),
    description=STRING,
    parent_repo_id=BIGINT,
    created_at=TIMESTAMP,
)

REPO_WATCHLIST = struct(watchlist_id=BIGINT, repo_name=STRING)
