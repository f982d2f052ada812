"""Order-dependent operators over each key's timeline.

A window partitioned by key would send all rows of a hot key to one task. These operators first work
within range buckets (`_slot`) small enough for a task, and then across one summary row per bucket.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    dense_rank,
    desc,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    unix_date,
    unix_micros,
)

from forgelens.functions.times import to_micros, micros_between
from forgelens.scratch import (
    fits_broadcast_threshold,
    materialize,
    materialize_if_large,
)


def streak_key(key_col: str, date_col: str) -> Column:
    """Return a gaps-and-islands group key shared by consecutive days in a daily summary."""
    return date_sub(
        date_col, dense_rank().over(Window.partitionBy(key_col).orderBy(date_col))
    )


def previous_week_value(
    value_col: str, key_col: str, week_col: str = "week_start"
) -> Column:
    """Return the key's `value_col` for the previous calendar week in a weekly summary, or 0."""
    previous_week = (
        Window.partitionBy(key_col).orderBy(unix_date(week_col)).rangeBetween(-7, -7)
    )
    return coalesce(F.sum(value_col).over(previous_week), lit(0))


def merge_spans(
    spans: DataFrame, keys: Sequence[str], max_gap: timedelta, sum_cols: Sequence[str]
) -> DataFrame:
    """Merge each key's disjoint spans (`first_at` to `last_at`) that are at most `max_gap` apart.

    The spans should be pre-aggregated by time bucket, so that the date range bounds their number.
    """
    window = Window.partitionBy(*keys).orderBy("first_at", "last_at")
    gap_micros = micros_between(lag("last_at").over(window), "first_at")
    return (
        spans.withColumn("_breaks", gap_micros > to_micros(max_gap))
        .withColumn("_chain", count_if("_breaks").over(window))
        .groupBy(*keys, "_chain")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            *[F.sum(column).alias(column) for column in sum_cols],
        )
        .drop("_chain")
    )


def with_next_time(
    df: DataFrame,
    markers: DataFrame,
    keys: Sequence[str],
    time_col: str,
    output_col: str,
) -> DataFrame:
    """Add the key's earliest `time_col` in `markers` that is strictly after each row's timestamp.

    This is a forward as-of join that never generates row-marker pairs. Keys must not be null.
    """
    bucket_keys = [*keys, "_slot"]
    marker_times = (
        markers.select(*keys, time_col).distinct().withColumn("_mark", col(time_col))
    )
    # Markers sort before rows with the same timestamp, so later buckets hold only later markers.
    order = [*keys, time_col, asc_nulls_last("_mark"), F.hash(*df.columns)]
    timeline = _assign_range_buckets(
        df.unionByName(marker_times, allowMissingColumns=True), order
    )

    later_rows_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy(unix_micros(time_col).desc())
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    later_buckets_window = (
        Window.partitionBy(*keys)
        .orderBy(desc("_slot"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_marker_by_bucket = (
        timeline.groupBy(*bucket_keys)
        .agg(F.min("_mark").alias("_first"))
        .select(
            *bucket_keys, F.min("_first").over(later_buckets_window).alias("_beyond")
        )
    )
    return (
        timeline.withColumn("_near", F.min("_mark").over(later_rows_window))
        .filter(col("_mark").isNull())
        .join(next_marker_by_bucket, bucket_keys)
        .select(*df.columns, coalesce("_near", "_beyond").alias(output_col))
    )


def find_value_runs(
    df: DataFrame, key_col: str, value_col: str, time_col: str, tiebreak_col: str
) -> DataFrame:
    """Find each key's maximal runs of equal values, ordered by time, tiebreaker and value.

    Returns the key, `run` (1-based), the value, `starts_at`, `next_at` (the start of the next run,
    or null) and `length`. None of the specified input columns may be null.
    """
    partial_runs = materialize_if_large(
        _find_runs_within_buckets(df, key_col, value_col, time_col, tiebreak_col)
    )
    key_window = Window.partitionBy(key_col).orderBy("_slot")
    continues_run = col("_opens_with").eqNullSafe(lag("_closes_with").over(key_window))
    bucket_summaries = (
        partial_runs.groupBy(key_col, "_slot")
        .agg(
            min_by(value_col, "_piece").alias("_opens_with"),
            max_by(value_col, "_piece").alias("_closes_with"),
            F.min("starts_at").alias("_opens_at"),
            count("*").alias("_pieces"),
        )
        .withColumn("_new_runs", col("_pieces") - continues_run.cast("int"))
        .select(
            key_col,
            "_slot",
            (F.sum("_new_runs").over(key_window) - col("_pieces")).alias("_offset"),
            lead("_opens_at").over(key_window).alias("_next_slot_at"),
        )
    )
    return (
        partial_runs.join(bucket_summaries, [key_col, "_slot"])
        .groupBy(key_col, (col("_offset") + col("_piece")).alias("run"), value_col)
        .agg(
            F.min("starts_at").alias("starts_at"),
            max_by(coalesce("next_at", "_next_slot_at"), "_slot").alias("next_at"),
            F.sum("length").alias("length"),
        )
    )


def _assign_range_buckets(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition rows by `order` into evenly sized buckets (`_slot`), regardless of skew."""
    if fits_broadcast_threshold(df):
        return df.withColumn("_slot", lit(0))
    return materialize(
        df.repartitionByRange(*order).withColumn("_slot", spark_partition_id())
    )


def _find_runs_within_buckets(
    df: DataFrame, key_col: str, value_col: str, time_col: str, tiebreak_col: str
) -> DataFrame:
    """Return the first row of each run per bucket, with its bucket-local run number and length."""
    bucket_window = Window.partitionBy(key_col, "_slot")
    ordered_window = bucket_window.orderBy(time_col, tiebreak_col, value_col)
    run_starts = (
        _assign_range_buckets(
            df.select(key_col, value_col, time_col, tiebreak_col),
            [key_col, time_col, tiebreak_col, value_col],
        )
        .withColumns(
            {
                "_position": row_number().over(ordered_window),
                "_end": count("*").over(bucket_window) + 1,
                "_continues": col(value_col).eqNullSafe(
                    lag(value_col).over(ordered_window)
                ),
            }
        )
        .filter(~col("_continues"))
    )
    next_position = coalesce(lead("_position").over(ordered_window), "_end")
    return run_starts.select(
        key_col,
        "_slot",
        value_col,
        row_number().over(ordered_window).alias("_piece"),
        col(time_col).alias("starts_at"),
        lead(time_col).over(ordered_window).alias("next_at"),
        (next_position - col("_position")).alias("length"),
    )
