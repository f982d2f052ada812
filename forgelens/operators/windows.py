"""Rolling sums per key, with handling for skewed keys that are too large for one task.

Large inputs are scanned twice, first to detect skewed keys, so they should be materialized.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, floor, sequence, unix_date

from forgelens.operators.joins import skew_join
from forgelens.operators.ranking import row_numbers
from forgelens.scratch import fits_broadcast_threshold, materialize_measured

# Keys with more rows than this are treated as skewed and split across multiple tasks.
ROWS_PER_TASK = 100_000


def with_rolling_row_sums(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    window_size: int,
    amounts: Mapping[str, str],
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add per-key rolling sums over the current row and the preceding `window_size` - 1 rows.

    `amounts` maps each output column to the input column it sums. Skewed keys are split into
    overlapping blocks, so each block includes the preceding rows that its window frames need.
    """

    def build_window(*partition_cols: str) -> WindowSpec:
        return (
            Window.partitionBy(*partition_cols)
            .orderBy(*order)
            .rowsBetween(1 - window_size, 0)
        )

    unskewed_df, skewed_df = _split_skewed_keys(rows, keys, rows_per_task)
    unskewed_sums = _with_window_sums(unskewed_df, build_window(*keys), amounts)
    if skewed_df is None:
        return unskewed_sums
    row_block, last_block = (
        floor((col("_position") + offset) / rows_per_task)
        for offset in (0, window_size - 1)
    )
    return unskewed_sums.unionByName(
        row_numbers(skewed_df, keys, order, "_position")
        .withColumn("_block", explode(sequence(row_block, last_block)))
        .transform(_with_window_sums, build_window(*keys, "_block"), amounts)
        .filter(col("_block") == row_block)
        .drop("_position", "_block")
    )


def with_rolling_day_sums(
    rows: DataFrame,
    keys: Sequence[str],
    date_col: str,
    window_days: int,
    amounts: Mapping[str, str],
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add per-key rolling sums over the `window_days` calendar days ending on `date_col`.

    `amounts` maps each output column to the input column it sums. Skewed keys are pre-aggregated
    by day.
    """
    window = (
        Window.partitionBy(*keys)
        .orderBy(unix_date(date_col))
        .rangeBetween(1 - window_days, 0)
    )
    unskewed_df, skewed_df = _split_skewed_keys(rows, keys, rows_per_task)
    unskewed_sums = _with_window_sums(unskewed_df, window, amounts)
    if skewed_df is None:
        return unskewed_sums
    daily_sums = (
        skewed_df.groupBy(*keys, date_col)
        .agg(*[F.sum(column).alias(column) for column in amounts.values()])
        .transform(_with_window_sums, window, amounts)
        .select(*keys, date_col, *amounts)
    )
    return unskewed_sums.unionByName(
        skew_join(skewed_df, daily_sums, [*keys, date_col])
    )


def _with_window_sums(
    rows: DataFrame, frame: WindowSpec, amounts: Mapping[str, str]
) -> DataFrame:
    return rows.withColumns(
        {name: F.sum(column).over(frame) for name, column in amounts.items()}
    )


def _split_skewed_keys(
    rows: DataFrame, keys: Sequence[str], rows_per_task: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows by key into (unskewed, skewed). The latter is None if no split is needed."""
    if fits_broadcast_threshold(rows):
        return rows, None
    skewed_keys, metrics = materialize_measured(
        rows.groupBy(*keys).count().filter(col("count") > rows_per_task),
        keys=count("*"),
    )
    if not metrics["keys"]:
        return rows, None
    return rows.join(skewed_keys, list(keys), "anti"), rows.join(
        skewed_keys, list(keys), "semi"
    )
