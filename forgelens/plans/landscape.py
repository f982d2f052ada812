"""Activity rolled up from repositories to owners, languages, topics and fork families."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, explode, try_divide

from forgelens.functions.events import DEFAULT_EVENT_WEIGHTS, EventWeights
from forgelens.functions.measures import top_name_by
from forgelens.functions.repos import normalize_topics, repo_owner
from forgelens.functions.times import utc_month
from forgelens.operators.ancestry import find_roots
from forgelens.operators.joins import skew_join
from forgelens.operators.ranking import top_k
from forgelens.operators.sequences import previous_week_value
from forgelens.plans.repo_trends import weekly_scores
from forgelens.plans.staging import distinct_events, having, standardize_valid_rows
from forgelens.scratch import materialize


def owner_activity(
    raw: DataFrame, weights: EventWeights = DEFAULT_EVENT_WEIGHTS
) -> DataFrame:
    """Aggregate events, score, repositories, contributors and top repository by owner and month."""
    month = utc_month().alias("month_start")
    owner = repo_owner().alias("owner")
    owner_totals = (
        distinct_events(raw, "repo_name")
        .groupBy(month, "repo_name")
        .agg(
            count("*").alias("repo_events"),
            F.sum(weights.of_event()).alias("repo_score"),
        )
        .groupBy("month_start", owner)
        .agg(
            F.sum("repo_events").alias("events"),
            F.sum("repo_score").alias("score"),
            count("*").alias("repos"),
            top_name_by("repo_name", by=col("repo_score")).alias("top_repo"),
        )
    )
    contributor_counts = (
        standardize_valid_rows(raw, "repo_name")
        .groupBy(month, owner)
        .agg(count_distinct("actor_login").alias("contributors"))
    )
    return owner_totals.join(contributor_counts, ["month_start", "owner"]).select(
        "month_start", "owner", "events", "score", "repos", "contributors", "top_repo"
    )


def language_leaderboard(
    raw: DataFrame,
    metadata: DataFrame,
    k: int = 10,
    weights: EventWeights = DEFAULT_EVENT_WEIGHTS,
) -> DataFrame:
    """Return the top `k` repositories per week and language, keyed by id to handle renames."""
    repo_languages = having(metadata, "language").select(
        "repo_id", "language", "repo_name"
    )
    scored = (
        weekly_scores(raw, "repo_id", weights)
        .join(repo_languages, "repo_id")
        .select("week_start", "language", "repo_id", "repo_name", "score")
    )
    order_by = [desc("score"), "repo_id"]
    return top_k(scored, ["week_start", "language"], order_by, k, "language_rank")


def topic_trends(
    raw: DataFrame, metadata: DataFrame, weights: EventWeights = DEFAULT_EVENT_WEIGHTS
) -> DataFrame:
    """Compute weekly score and growth per topic. A repository counts in full toward each topic."""
    repo_topics = metadata.select("repo_id", normalize_topics().alias("topics"))
    return (
        weekly_scores(raw, "repo_id", weights)
        .join(repo_topics, "repo_id")
        .select(explode("topics").alias("topic"), "week_start", "score")
        .groupBy("topic", "week_start")
        .agg(count("*").alias("repos"), F.sum("score").alias("score"))
        .withColumn("previous_score", previous_week_value("score", "topic"))
        .withColumn("growth", try_divide("score", "previous_score"))
    )


def fork_family_activity(raw: DataFrame, metadata: DataFrame) -> DataFrame:
    """Resolve each repository in `metadata` to its fork root and sum events per fork family.

    A repository whose parent chain leads into a cycle has no root and no family.
    """
    events = distinct_events(raw, "repo_id")
    repo_event_counts = events.groupBy("repo_id").agg(count("*").alias("events"))
    members = materialize(
        find_roots(metadata, "repo_id", "parent_repo_id")
        .withColumnRenamed("root", "root_id")
        .join(repo_event_counts, "repo_id", "left")
        .fillna(0, ["events"])
    )
    family_totals = members.groupBy("root_id").agg(
        F.sum("events").alias("family_events")
    )
    return skew_join(members, family_totals, "root_id", "left").select(
        *members.columns, "family_events"
    )
