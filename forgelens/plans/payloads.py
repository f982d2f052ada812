"""Analyses of the JSON event payloads, which are only stored in the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from forgelens import schemas
from forgelens.functions.events import (
    ISSUE,
    PULL,
    PUSH,
    DEFAULT_EVENT_WEIGHTS,
    EventWeights,
    count_events_of_type,
    is_event_type,
)
from forgelens.functions.json_text import evaluate_once, parse_json_object
from forgelens.functions.measures import total
from forgelens.functions.times import HOUR, to_micros, micros_between, utc_week
from forgelens.operators.joins import skew_join
from forgelens.operators.ranking import exact_median
from forgelens.plans.flatten import filter_event_types, flatten_events
from forgelens.plans.repo_activity import SCORED_TYPES
from forgelens.plans.staging import having, standardize_events
from forgelens.schemas import BIGINT, STRING, struct
from forgelens.scratch import materialize

PUSH_PAYLOAD_SCHEMA = struct(size=BIGINT)
TICKET_PAYLOAD_SCHEMA = struct(number=BIGINT, action=STRING)


def commit_weighted_scores(
    archive: DataFrame, weights: EventWeights = DEFAULT_EVENT_WEIGHTS
) -> DataFrame:
    """Compute weekly repository scores, weighting each push by its commit count.

    Duplicate pushes resolve to the maximum size. A null or negative size counts as one commit.
    """
    push_size = parse_json_object(col("payload"), PUSH_PAYLOAD_SCHEMA)["size"]
    events = (
        filter_event_types(archive, list(SCORED_TYPES.values()))
        .transform(flatten_events, "payload")
        .transform(having, "id", "repo_name", "created_at")
        .transform(standardize_events, "payload")
        .withColumn("size", when(is_event_type(PUSH), push_size))
        .groupBy(schemas.EVENT.names)
        .agg(F.max("size").alias("size"))
    )
    commit_count = when(col("size") >= 0, col("size")).otherwise(1)
    score = weights.of_counts(
        forks="forks", pulls="pulls", issues="issues", pushes="commits"
    )
    return (
        events.groupBy(utc_week().alias("week_start"), "repo_name")
        .agg(
            *[
                count_events_of_type(SCORED_TYPES[name]).alias(name)
                for name in ("forks", "issues", "pulls", "pushes")
            ],
            total(commit_count, where=is_event_type(PUSH)).alias("commits"),
        )
        .withColumn("commit_score", score)
    )


def ticket_actions(archive: DataFrame) -> DataFrame:
    """Return the opened and closed events of issues and pull requests, including duplicates."""
    return (
        filter_event_types(archive, [ISSUE, PULL])
        .transform(flatten_events, "payload")
        .transform(having, "repo_id", "created_at")
        .withColumn(
            "ticket",
            evaluate_once(parse_json_object(col("payload"), TICKET_PAYLOAD_SCHEMA)),
        )
        .select("repo_id", col("type").alias("event_type"), "ticket.*", "created_at")
        .filter(col("number").isNotNull() & col("action").isin("opened", "closed"))
    )


def issue_pull_turnaround(archive: DataFrame) -> DataFrame:
    """Count opened and closed tickets per repository and type, with the median hours to close.

    Time to close runs from a ticket's first opened event to the first closed event at or after it.
    """
    group_keys = ["repo_id", "event_type"]
    ticket_keys = [*group_keys, "number"]
    actions = materialize(ticket_actions(archive).distinct())
    opened_tickets = (
        actions.filter(col("action") == "opened")
        .groupBy(ticket_keys)
        .agg(F.min("created_at").alias("opened_at"))
    )
    turnaround_times = (
        skew_join(
            actions.filter(col("action") == "closed"), opened_tickets, ticket_keys
        )
        .filter(col("created_at") >= col("opened_at"))
        .groupBy(ticket_keys)
        .agg(F.min(micros_between("opened_at", "created_at")).alias("wait"))
    )
    return (
        opened_tickets.groupBy(group_keys)
        .agg(count("*").alias("opened"))
        .join(exact_median(turnaround_times, group_keys, "wait"), group_keys, "left")
        .select(
            *group_keys,
            "opened",
            coalesce("count", lit(0)).alias("closed"),
            (col("median") / to_micros(HOUR)).alias("median_hours"),
        )
    )
