"""Behavior-based bot detection, to catch bots that the login name rule misses."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    cos,
    count,
    count_if,
    hypot,
    lit,
    log,
    pmod,
    sin,
    transform,
    unix_seconds,
    when,
)

from forgelens.functions.events import MIN_ACTIVITY, TRACKED_TYPES, is_event_type
from forgelens.functions.times import DAY, HOUR, utc_weekday
from forgelens.plans.automation import resolve_account_flags
from forgelens.plans.staging import distinct_events
from forgelens.scratch import materialize_measured

# Human activity clusters around a time of day, and scheduled jobs around a minute of the hour.
CYCLE_PERIODS = {
    "day": DAY,
    "half_day": DAY / 2,
    "hour": HOUR,
    "minute": timedelta(minutes=1),
}
# Hold out one in every N labelled accounts for model evaluation.
HOLDOUT_MODULUS = 5


def _event_features() -> dict[str, Column]:
    """Return the per-event feature columns, which are later averaged per account."""
    features = {
        event_type: is_event_type(event_type).eqNullSafe(True).cast("double")
        for event_type in TRACKED_TYPES
    }
    features["weekend"] = (utc_weekday() > 5).cast("double")
    for name, period in CYCLE_PERIODS.items():
        seconds = int(period.total_seconds())
        angle = pmod(unix_seconds("created_at"), lit(seconds)) * (math.tau / seconds)
        features |= {f"{name}_sin": sin(angle), f"{name}_cos": cos(angle)}
    return features


def build_behavior_features(
    raw: DataFrame, min_activity: int = MIN_ACTIVITY
) -> DataFrame:
    """Build timing, event type and repository diversity features for each active account.

    The login is never used as a feature.
    """
    event_features = _event_features()
    event_count = col("events")
    features = array(
        log(event_count),
        log("repos"),
        col("repos") / event_count,
        col("top_repo_events") / event_count,
        *[col(name) / event_count for name in (*TRACKED_TYPES, "weekend")],
        # Mean resultant length: 0 if events are uniform over the cycle, 1 if all share one phase.
        *[hypot(f"{name}_sin", f"{name}_cos") / event_count for name in CYCLE_PERIODS],
    )
    return (
        distinct_events(raw, "repo_name", "actor_id")
        .groupBy("actor_id", "repo_name")
        .agg(
            count("*").alias("events"),
            *[F.sum(feature).alias(name) for name, feature in event_features.items()],
        )
        .groupBy("actor_id")
        .agg(
            count("*").alias("repos"),
            F.max("events").alias("top_repo_events"),
            *[F.sum(name).alias(name) for name in ("events", *event_features)],
        )
        .filter(event_count > min_activity)
        # Round to remove floating-point differences caused by summation order.
        .select(
            "actor_id", transform(features, lambda x: F.round(x, 6)).alias("behavior")
        )
    )


def predict_bot_probabilities(
    raw: DataFrame, flags: DataFrame, min_activity: int = MIN_ACTIVITY, seed: int = 0
) -> DataFrame:
    """Score every active account with a random forest fitted on the 'train' split only."""
    is_bot = col("is_bot")
    is_train = col("split") == "train"
    split = (
        when(is_bot.isNull(), "unlabelled")
        .when(col("actor_id") % HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    accounts, label_counts = materialize_measured(
        build_behavior_features(raw, min_activity)
        .join(resolve_account_flags(flags), "actor_id", "left")
        .withColumn("split", split),
        bots=count_if(is_train & is_bot),
        humans=count_if(is_train & ~is_bot),
    )
    if label_counts["bots"] and label_counts["humans"]:
        accounts = accounts.withColumn("features", array_to_vector(col("behavior")))
        training = accounts.filter(is_train).withColumn("label", is_bot.cast("double"))
        # Bootstrap sampling depends on row order, so trees vary only through feature subsampling.
        forest = RandomForestClassifier(
            numTrees=40, maxDepth=6, minInstancesPerNode=3, bootstrap=False, seed=seed
        )
        # copy() drops the training summary, which references the session and is not serializable.
        accounts = forest.fit(training).copy().transform(accounts)
        probability = vector_to_array(col("probability"))[1]
    else:
        # Training requires both classes, so fall back to the Laplace-smoothed base rate.
        probability = lit(
            (label_counts["bots"] + 1)
            / (label_counts["bots"] + label_counts["humans"] + 2)
        )
    return accounts.select(
        "actor_id", "is_bot", "split", probability.alias("bot_probability")
    )
