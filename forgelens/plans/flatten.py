"""Flatten nested archive records into event rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from forgelens import schemas
from forgelens.functions.events import TRACKED_TYPES
from forgelens.operators.ranking import top_k

# Maps each flat column to its nested source field.
NESTED_FIELDS = {
    "actor_login": "actor.login",
    "actor_id": "actor.id",
    "repo_name": "repo.name",
    "repo_id": "repo.id",
}

# Sort keys, earliest first. Only identical rows can tie.
CHRONOLOGICAL = (
    "created_at",
    "id",
    "type",
    "actor_login",
    "actor_id",
    "repo_name",
    "repo_id",
)


def flatten_events(archive: DataFrame, *keep: str) -> DataFrame:
    """Flatten the actor and repo structs, dropping extra columns not listed in `keep`."""
    columns = [
        col(NESTED_FIELDS.get(name, name)).alias(name)
        for name in schemas.FLAT_EVENT.names
    ]
    return archive.select("shard_date", *columns, *keep)


def matches_ingest_filter(
    types: Sequence[str] = TRACKED_TYPES, clean: bool = False
) -> Column:
    """Return a predicate for records whose `type` exactly matches one of `types`.

    If `clean` is set, also require `public` to be true and the actor and repo fields to be non-null.
    """
    predicate = col("type").isin(*types)
    if clean:
        predicate &= col("public")
        for field_path in NESTED_FIELDS.values():
            predicate &= col(field_path).isNotNull()
    return predicate


def filter_event_types(
    events: DataFrame, types: Sequence[str] = TRACKED_TYPES
) -> DataFrame:
    """Keep nested or flat events whose `type` exactly matches one of `types`."""
    return events.filter(matches_ingest_filter(types))


def flatten_tracked_events(
    archive: DataFrame, types: Sequence[str] = TRACKED_TYPES, clean: bool = False
) -> DataFrame:
    """Apply the ingest filter to the archive and flatten the matching records."""
    return flatten_events(archive.filter(matches_ingest_filter(types, clean)))


def limit_per_day(flat_events: DataFrame, limit: int | None) -> DataFrame:
    """Keep the earliest `limit` events per shard, for trial runs. None or 0 disables the limit.

    Sorting on every column keeps the result deterministic across task retries.
    """
    if not limit:
        return flat_events
    return top_k(flat_events, ["shard_date"], CHRONOLOGICAL, limit, "_place").drop(
        "_place"
    )
