"""K-means clustering of repositories and contributors."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_set,
    count,
    explode,
    from_json,
    lit,
    sort_array,
    sqrt,
    to_json,
)

from forgelens.concurrency import run_concurrently
from forgelens.functions.accounts import DEFAULT_BOT_RULE, BotRule
from forgelens.functions.events import MIN_ACTIVITY, TRACKED_TYPES
from forgelens.functions.measures import histogram, array_argmax, normalize_counts
from forgelens.functions.repos import normalize_topics
from forgelens.functions.times import utc_hour
from forgelens.operators.joins import skew_join
from forgelens.operators.ranking import row_numbers
from forgelens.plans.staging import filter_human_events, distinct_events
from forgelens.schemas import struct
from forgelens.scratch import materialize_measured


def assign_clusters(
    points: DataFrame, k: int, n_init: int = 1, seed: int = 0
) -> DataFrame:
    """Run k-means and replace the `features` vector column with a `cluster` ID from 0 to `k` - 1.

    K-means only finds a local optimum, so the lowest-cost model from `n_init` runs is used.
    """
    points, counts = materialize_measured(points, points=count("*"))
    if not counts["points"]:
        return points.drop("features").withColumn("cluster", lit(0))
    # The block solver fails when there are fewer distinct points than clusters.
    kmeans = KMeans(k=k, maxIter=40, tol=1e-3, solver="row", predictionCol="cluster")
    fit_tasks = (
        partial(kmeans.fit, points, {kmeans.seed: seed + i}) for i in range(n_init)
    )
    models = run_concurrently(points.sparkSession, fit_tasks)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(points).drop("features")


def topic_clusters(metadata: DataFrame, k: int = 12, seed: int = 0) -> DataFrame:
    """Cluster repositories by topic, excluding those without topics.

    Each repository is encoded as a sparse unit vector with one dimension per topic in `metadata`.
    """
    repo_topics = metadata.select("repo_id", explode(normalize_topics()).alias("topic"))
    vocabulary, counts = materialize_measured(
        row_numbers(repo_topics.select("topic").distinct(), [], ["topic"], "place"),
        topics=count("*"),
    )
    points = (
        skew_join(repo_topics, vocabulary, "topic")
        .groupBy("repo_id")
        .agg(sort_array(collect_set(col("place") - 1)).alias("places"))
        .select(
            "repo_id",
            F.size("places").alias("topic_count"),
            _sparse_unit_vector(col("places"), counts["topics"]).alias("features"),
        )
    )
    return assign_clusters(points, k, 3, seed)


def _sparse_unit_vector(indices: Column, size: int) -> Column:
    """Build a sparse unit vector with equal values at `indices`.

    Spark has no built-in function for creating sparse vectors, but it can parse one from JSON.
    """
    fields = F.struct(
        lit(0).alias("type"),
        lit(size).alias("size"),
        indices.alias("indices"),
        array_repeat(1 / sqrt(F.size(indices)), F.size(indices)).alias("values"),
    )
    vector_json = to_json(F.struct(fields.alias("vector")))
    return from_json(vector_json, struct(vector=VectorUDT()))["vector"]


def timezone_clusters(
    raw: DataFrame,
    k: int = 3,
    min_activity: int = MIN_ACTIVITY,
    rule: BotRule = DEFAULT_BOT_RULE,
    seed: int = 0,
) -> DataFrame:
    """Cluster active repositories by the distribution of their human events across UTC hours."""
    points = (
        distinct_events(filter_human_events(raw, rule), "repo_name")
        .select("repo_name", utc_hour().alias("hour"))
        .groupBy("repo_name")
        .agg(
            count("*").alias("events"),
            histogram(col("hour"), range(24)).alias("by_hour"),
        )
        .filter(col("events") > min_activity)
        .select(
            "repo_name",
            "events",
            (array_argmax("by_hour") - 1).alias("peak_hour"),
            array_to_vector(normalize_counts("by_hour", col("events"))).alias(
                "features"
            ),
        )
    )
    return assign_clusters(points, k, seed=seed)


def contributor_segments(
    raw: DataFrame,
    k: int = 4,
    min_activity: int = MIN_ACTIVITY,
    rule: BotRule = DEFAULT_BOT_RULE,
    seed: int = 0,
) -> DataFrame:
    """Cluster active human contributors by the fraction of their events in each tracked type."""
    type_counts = histogram(col("event_type"), TRACKED_TYPES)
    points = (
        distinct_events(filter_human_events(raw, rule), "repo_name")
        .groupBy("actor_login")
        .agg(count("*").alias("events"), type_counts.alias("by_type"))
        .filter(col("events") > min_activity)
        .withColumn(
            "features", array_to_vector(normalize_counts("by_type", col("events")))
        )
        .drop("by_type")
    )
    return assign_clusters(points, k, seed=seed)
