"""Approximate aggregations based on sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgelens.jobs.reach_sketches import write_sketches
from forgelens.plans import estimates
from forgelens.queries.stores import create_empty_warehouse
from forgelens.sources.dataset import Dataset


def approx_monthly_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct event, account and repository counts per month."""
    return estimates.monthly_volume(Dataset(spark, folder).raw_events())


def approx_rolling_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Write daily sketches and use them to estimate rolling 7-day and 30-day distinct counts."""
    sketch_table = write_sketches(
        create_empty_warehouse(spark), Dataset(spark, folder).raw_events()
    )
    return estimates.rolling_reach(sketch_table.read())


def approx_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Find repositories and accounts that appear in at least 0.5% of raw log rows."""
    return estimates.heavy_hitters(Dataset(spark, folder).raw_events())


def approx_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate weekly quantiles of repository activity scores."""
    return estimates.score_quantiles(Dataset(spark, folder).raw_events())
