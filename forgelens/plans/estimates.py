"""Approximate aggregations using sketches whose size does not grow with the event log."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    when,
    xxhash64,
)

from forgelens.functions.accounts import DEFAULT_BOT_RULE, BotRule
from forgelens.functions.events import DEFAULT_EVENT_WEIGHTS, EventWeights
from forgelens.functions.times import utc_day, utc_month
from forgelens.plans.repo_trends import weekly_scores
from forgelens.plans.staging import having, standardize_events, standardize_valid_rows

# 2**14 registers give a standard error of 0.8%, so a 5% error is six standard deviations out.
DISTINCT_SKETCH_BITS = 14
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A frequent-items sketch with m counters over n rows has a count error below this factor * n / m.
FREQUENT_ITEMS_ERROR = 3.5


def distinct_sketch(column: str) -> Column:
    """Aggregate a group's non-null values into a HyperLogLog sketch."""
    # Hash each value first because the sketch ignores empty strings.
    hashed = when(col(column).isNotNull(), xxhash64(column))
    return hll_sketch_agg(hashed, DISTINCT_SKETCH_BITS)


def monthly_volume(raw: DataFrame) -> DataFrame:
    """Count rows and estimate distinct event IDs, logins and repository names per month."""
    distinct_columns = {
        "event_ids": "event_id",
        "actors": "actor_login",
        "repos": "repo_name",
    }
    return (
        standardize_events(having(raw, "created_at"))
        .groupBy(utc_month().alias("month_start"))
        .agg(
            count("*").alias("row_count"),
            *[
                hll_sketch_estimate(distinct_sketch(column)).alias(name)
                for name, column in distinct_columns.items()
            ],
        )
    )


def daily_reach_sketches(raw: DataFrame, rule: BotRule = DEFAULT_BOT_RULE) -> DataFrame:
    """Build HyperLogLog sketches of logins and repositories per day and contributor type."""
    return (
        standardize_valid_rows(raw, "repo_name", "actor_login")
        .groupBy(
            utc_day().alias("activity_date"),
            rule.contributor_type().alias("contributor_type"),
        )
        .agg(
            distinct_sketch("actor_login").alias("contributors"),
            distinct_sketch("repo_name").alias("repos"),
        )
    )


def rolling_reach(
    sketches: DataFrame, window_days: Sequence[int] = (7, 30)
) -> DataFrame:
    """Merge daily sketches to estimate distinct counts over trailing calendar-day windows."""
    age = col("age")
    estimates = [
        hll_sketch_estimate(hll_union_agg(when(age < days, col(sketch)), True)).alias(
            f"{sketch}_{days}d"
        )
        for days in window_days
        for sketch in ("contributors", "repos")
    ]
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(max(window_days) - 1))))
        .withColumn("activity_date", date_add("activity_date", age))
        .groupBy("activity_date", "contributor_type")
        .agg(bool_or(age == 0).alias("has_events"), *estimates)
        .filter("has_events")
        .drop("has_events")
    )


def heavy_hitters(
    raw: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find repositories and logins that account for at least `min_share` of all rows, in one pass.

    The count error is at most `tolerance / 2` as a fraction of all rows, so no name with a share
    below `min_share - tolerance` is reported.
    """
    if not 0 < tolerance < min_share:
        raise ValueError("the tolerance must lie between 0 and the share")
    num_counters = math.ceil(2 * FREQUENT_ITEMS_ERROR / tolerance)
    max_items = math.ceil(1 / (min_share - tolerance))
    entity_columns = {"repo": "repo_name", "actor": "actor_login"}
    summary = raw.agg(
        count("*").alias("all_rows"),
        *[
            expr(f"approx_top_k({column}, {max_items}, {num_counters})").alias(entity)
            for entity, column in entity_columns.items()
        ],
    )
    return (
        summary.unpivot("all_rows", list(entity_columns), "kind", "leaders")
        .select("all_rows", "kind", inline("leaders").alias("name", "estimated_rows"))
        .filter(col("estimated_rows") >= (min_share - tolerance / 2) * col("all_rows"))
        .transform(having, "name")
        .drop("all_rows")
    )


def score_quantiles(
    raw: DataFrame, weights: EventWeights = DEFAULT_EVENT_WEIGHTS
) -> DataFrame:
    """Estimate the percentiles of each week's repository scores."""
    quantiles = percentile_approx("score", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        weekly_scores(raw, "repo_name", weights)
        .groupBy("week_start")
        .agg(
            count("*").alias("repos"),
            *[quantiles[i].alias(name) for i, name in enumerate(QUANTILES)],
        )
    )
