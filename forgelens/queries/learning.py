"""Queries backed by machine learning models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forgelens.models import bot_detector, clusters, forecasts, recommender
from forgelens.queries.defaults import LAST_WEEK
from forgelens.sources.dataset import Dataset


def bot_behavior_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each active account's bot probability from its behaviour."""
    data = Dataset(spark, folder)
    return bot_detector.predict_bot_probabilities(data.raw_events(), data.actor_flags())


def repo_activity_forecast(
    spark: SparkSession, folder: str, origin: date = LAST_WEEK.first
) -> DataFrame:
    """Return forecast and actual activity per active repository for the week from `origin`."""
    return forecasts.repo_activity_forecast(Dataset(spark, folder).raw_events(), origin)


def daily_volume_forecast(
    spark: SparkSession, folder: str, origin: date = LAST_WEEK.first
) -> DataFrame:
    """Return forecast and actual daily human and bot event counts for the week from `origin`."""
    return forecasts.daily_volume_forecast(Dataset(spark, folder).raw_events(), origin)


def topic_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster repositories into twelve groups by topic."""
    return clusters.topic_clusters(Dataset(spark, folder).repo_metadata())


def timezone_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster repositories into three time zone regions by hourly human activity."""
    return clusters.timezone_clusters(Dataset(spark, folder).raw_events())


def contributor_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster human contributors into four segments by activity profile."""
    return clusters.contributor_segments(Dataset(spark, folder).raw_events())


def repo_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend ten active repositories per human contributor, excluding prior interactions."""
    data = Dataset(spark, folder)
    return recommender.recommend_repos(data.raw_events(), data.repo_metadata())
