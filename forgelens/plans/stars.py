"""Compare repository activity with star counts to find underrated repositories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lead, struct, try_divide, when

from forgelens.functions.events import DEFAULT_EVENT_WEIGHTS, EventWeights
from forgelens.functions.measures import total
from forgelens.functions.times import utc_day
from forgelens.operators.joins import skew_join
from forgelens.operators.ranking import top_k
from forgelens.plans.repo_activity import REPO_DAY_KEYS
from forgelens.plans.staging import distinct_events


def rejection_reason() -> Column:
    """Return the reason a star count row is invalid, or null if it is valid."""
    return (
        when(col("repo_name").isNull() | (col("repo_name") == ""), "no name")
        .when(col("stars").isNull(), "no count")
        .when(col("stars") < 0, "negative count")
    )


def current_stars(stars: DataFrame) -> DataFrame:
    """Return the latest valid star count per `repo_name`, breaking ties by the highest count.

    Row order and duplicates do not affect the result. To merge in new rows, union them with the
    result and apply the function again.
    """
    return (
        stars.filter(rejection_reason().isNull())
        .groupBy("repo_name")
        .agg(F.max(struct("fetched_on", "stars")).alias("latest"))
        .select("repo_name", "latest.stars", "latest.fetched_on")
    )


def star_history(stars: DataFrame) -> DataFrame:
    """Return the star count per `repo_name` and fetch date, with the next fetch's date and count."""
    fetch_window = Window.partitionBy("repo_name").orderBy("fetched_on")
    return (
        stars.filter(rejection_reason().isNull())
        .groupBy("repo_name", "fetched_on")
        .agg(F.max("stars").alias("stars"))
        .withColumn("replaced_on", lead("fetched_on").over(fetch_window))
        .withColumn("next_stars", lead("stars").over(fetch_window))
    )


def _underrated_score() -> Column:
    engagement_count = col("forks_7d") + col("issues_7d") + col("pulls_7d")
    return try_divide(engagement_count, "stars").alias("underrated_score")


def underrated_repos(repo_mart: DataFrame, stars: DataFrame) -> DataFrame:
    """Score each mart row against its current stars. Unknown or zero stars give a null score."""
    return repo_mart.join(current_stars(stars), "repo_name", "left").select(
        *REPO_DAY_KEYS, "activity_rank", "stars", _underrated_score()
    )


def underrated_discovery(scored: DataFrame, stars: DataFrame, k: int = 10) -> DataFrame:
    """Return each day's `k` most underrated repositories, using star counts as of that day."""
    metric_date = col("metric_date")
    replaced_on = col("replaced_on")
    is_effective = (col("fetched_on") <= metric_date) & (
        replaced_on.isNull() | (metric_date < replaced_on)
    )
    underrated_scores = (
        skew_join(scored, star_history(stars), "repo_name")
        .filter(is_effective & (col("stars") > 0))
        .select(*REPO_DAY_KEYS, "stars", _underrated_score())
    )
    order_by = [desc("underrated_score"), "repo_name", "repo_id"]
    return top_k(underrated_scores, ["metric_date"], order_by, k, "underrated_rank")


def star_growth(
    raw: DataFrame, stars: DataFrame, weights: EventWeights = DEFAULT_EVENT_WEIGHTS
) -> DataFrame:
    """Compute stars gained and activity between consecutive fetches for each `repo_name`."""
    daily_activity = (
        distinct_events(raw, "repo_name")
        .groupBy("repo_name", utc_day().alias("day"))
        .agg(count("*").alias("events"), F.sum(weights.of_event()).alias("score"))
    )
    in_fetch_interval = (col("fetched_on") <= col("day")) & (
        col("day") < col("replaced_on")
    )
    return (
        star_history(stars)
        .filter(col("replaced_on").isNotNull())
        .withColumn("stars_gained", col("next_stars") - col("stars"))
        .join(daily_activity, "repo_name", "left")
        .groupBy("repo_name", "fetched_on", "replaced_on", "stars", "stars_gained")
        .agg(
            *[
                total(name, where=in_fetch_interval).alias(name)
                for name in ("events", "score")
            ]
        )
    )
