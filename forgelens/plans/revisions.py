"""Compare each day's initial leaderboard with the final one that includes late-arriving data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    date_add,
    dense_rank,
    desc,
    explode,
    greatest,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from forgelens.functions.times import utc_day
from forgelens.operators.joins import skew_join
from forgelens.operators.ranking import row_numbers
from forgelens.plans.audits import EXPECTED_LOAD_DELAY_DAYS, with_load_delay
from forgelens.plans.repo_activity import (
    DEFAULT_RANKING_RULES,
    REPO_DAY_KEYS,
    SCORED_TYPES,
    RankingRules,
    top_scored_per_day,
    daily_repo_counts,
    min_activity_filter,
    top_repos_per_day,
    weighted_score,
)
from forgelens.plans.staging import having, lookback_filter, standardize_events
from forgelens.scratch import materialize

_MEASURES = (*SCORED_TYPES, "total_activities")
_DAILY_COLUMNS = [f"daily_{name}" for name in _MEASURES]


def leaderboard_revisions(
    raw: DataFrame, cutoff: date, rules: RankingRules = DEFAULT_RANKING_RULES
) -> DataFrame:
    """Return the ranks that changed after first publication. Null means not on the leaderboard.

    A day's leaderboard is first published from the data loaded by the end of the next day, so a
    late-arriving event is only missing from leaderboards published before it was loaded.
    """
    days_late = greatest(col("delay") - EXPECTED_LOAD_DELAY_DAYS, lit(0))
    counts_by_arrival = materialize(
        lookback_filter(having(raw, "id", "repo_name"), cutoff)
        .transform(standardize_events, "loaded_at")
        .transform(with_load_delay)
        .withColumn("known_on", date_add(utc_day(), days_late))
        .transform(daily_repo_counts, ["known_on"])
    )
    final_counts = counts_by_arrival.groupBy(*REPO_DAY_KEYS).agg(
        *[F.sum(name).alias(name) for name in _DAILY_COLUMNS]
    )
    leaderboards = {
        "on_time_rank": top_scored_per_day(
            _scores_as_published(counts_by_arrival, rules), rules
        ),
        "final_rank": top_repos_per_day(final_counts, rules),
    }
    on_time_ranks, final_ranks = (
        ranked.select(*REPO_DAY_KEYS, col("activity_rank").alias(name))
        for name, ranked in leaderboards.items()
    )
    return (
        on_time_ranks.unionByName(final_ranks, allowMissingColumns=True)
        .groupBy(*REPO_DAY_KEYS)
        .agg(*[F.max(name).alias(name) for name in leaderboards])
        .filter(~col("on_time_rank").eqNullSafe(col("final_rank")))
    )


def _scores_as_published(
    counts_by_arrival: DataFrame, rules: RankingRules
) -> DataFrame:
    """Compute point-in-time scores from the counts known as of each row's `metric_date`.

    Only on-time rows, those with an event known on their own date, were published. They appear in
    every later snapshot, so a row's counts can only contribute to the rolling sums of the next
    `window_size` on-time rows for its `repo_name`, counting itself if on time.
    """
    order_by = ["metric_date", "repo_id"]
    is_on_time = col("prompt")
    daily_rows = counts_by_arrival.groupBy(*REPO_DAY_KEYS).agg(
        (F.min("known_on") == col("metric_date")).alias("prompt"),
        collect_list(struct("known_on", *_DAILY_COLUMNS)).alias("arrivals"),
    )
    running_on_time_count = when(is_on_time, col("alike")).otherwise(
        col("position") - col("alike")
    )
    daily_rows = (
        row_numbers(daily_rows, ["repo_name"], order_by, "position")
        .transform(row_numbers, ["repo_name", "prompt"], order_by, "alike")
        .withColumn("turn", running_on_time_count)
    )
    on_time_index = col("turn")
    target_indices = sequence(
        on_time_index + (~is_on_time).cast("int"), on_time_index + rules.window_size - 1
    )
    candidates = daily_rows.select(
        "repo_name", explode(target_indices).alias("turn"), "position", "arrivals"
    )
    published = daily_rows.filter(is_on_time).select(
        *REPO_DAY_KEYS, on_time_index, col("position").alias("last")
    )
    recency_window = Window.partitionBy("repo_name", on_time_index).orderBy(
        desc("position")
    )
    return (
        skew_join(candidates, published, ["repo_name", "turn"])
        .filter(col("position") <= col("last"))
        .select(*REPO_DAY_KEYS, on_time_index, "position", inline("arrivals"))
        .filter(col("known_on") <= col("metric_date"))
        .withColumn("recency", dense_rank().over(recency_window))
        .filter(col("recency") <= rules.window_size)
        .groupBy(*REPO_DAY_KEYS, on_time_index)
        .agg(*[F.sum(f"daily_{name}").alias(f"{name}_7d") for name in _MEASURES])
        .transform(min_activity_filter, rules.min_activity)
        .transform(weighted_score, rules.weights)
    )
