"""Ranks and medians within groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    floor,
    log1p,
    monotonically_increasing_id,
    spark_partition_id,
)

from forgelens.scratch import materialize

# The median's log-scale histogram buckets have a relative width of about 1 / _MEDIAN_RESOLUTION.
_MEDIAN_RESOLUTION = 256


def top_k(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `k` rows of each group, with their 1-based rank in `rank_col`.

    Each task applies a partial limit of `k` rows per group before the shuffle.
    """
    window = Window.partitionBy(*group).orderBy(*order)
    ranked = rows.withColumn(rank_col, F.row_number().over(window))
    return ranked.filter(col(rank_col) <= k).withColumn(
        rank_col, col(rank_col).cast("bigint")
    )


def row_numbers(
    rows: DataFrame, group: Sequence[str], order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add 1-based row numbers within each group, without sorting a whole group in one task.

    A range-partitioned sort spreads the rows evenly. Each partition is numbered locally and then
    offset by the row counts of the preceding partitions. The `group` columns must not be null.
    """
    sorted_df = materialize(
        rows.orderBy(*group, *order).withColumns(
            {"_task": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    partition_keys = [*group, "_task"]
    cumulative_window = Window.partitionBy(*group).orderBy("_task")
    offsets = (
        sorted_df.groupBy(partition_keys)
        .agg(count("*").alias("_size"), F.max("_place").alias("_last"))
        .select(
            *partition_keys,
            (F.sum("_size").over(cumulative_window) - col("_last")).alias("_shift"),
        )
    )
    row_number = col("_place") + col("_shift")
    return sorted_df.join(offsets, partition_keys).select(
        *rows.columns, row_number.alias(name)
    )


def exact_median(rows: DataFrame, group: Sequence[str], value_col: str) -> DataFrame:
    """Return the `count` and `median` of a non-negative, non-null `value_col` for each group.

    The built-in median collects a group's values in one task. This instead uses a histogram to
    locate the buckets containing the middle positions, and sorts only their distinct values.
    """
    bucket = floor(log1p(value_col) * _MEDIAN_RESOLUTION)
    bucketed = materialize(rows.select(*group, value_col, bucket.alias("_band")))
    bucket_keys = [*group, "_band"]
    group_window = Window.partitionBy(*group)

    def contains_midpoint(start: Column, end: Column) -> Column:
        return (2 * start <= col("count")) & (2 * end >= col("count"))

    size = col("_size")
    median_buckets = (
        bucketed.groupBy(*bucket_keys)
        .agg(count("*").alias("_size"))
        .withColumn("count", F.sum(size).over(group_window))
        .withColumn("_offset", F.sum(size).over(group_window.orderBy("_band")) - size)
        .filter(contains_midpoint(col("_offset"), col("_offset") + size))
        .drop("_size")
    )
    bucket_window = Window.partitionBy(*bucket_keys).orderBy(value_col)
    return (
        bucketed.groupBy(*bucket_keys, value_col)
        .agg(count("*").alias("_size"))
        .join(median_buckets, bucket_keys)
        .withColumn("_through", col("_offset") + F.sum(size).over(bucket_window))
        .filter(contains_midpoint(col("_through") - size, col("_through")))
        .groupBy(*group, "count")
        .agg(avg(value_col).alias("median"))
    )
