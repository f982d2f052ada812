"""Spark session setup and default tuning configs."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULTS = {
    # The default INT96 has no usable Parquet statistics, so timestamp filters cannot skip data.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Apply window group limits before the shuffle, even for large top-k limits.
    "spark.sql.optimizer.windowGroupLimitThreshold": str(2**31 - 1),
    # Most aggregations have too many groups to benefit from the small first-level hash map.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # No job emits rows on timeout, so state eviction can wait for the next non-empty micro-batch.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    # Keep streaming state off-heap, checkpoint only the changelog, and avoid a lookup per write.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

SINGLE_MACHINE_DEFAULTS = {
    # Listing partitions on a local disk is faster than launching a parallel discovery job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    # Use all cores when writing many small date partitions.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return spark.conf.get("spark.master").partition("[")[0] == "local"


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply tuning defaults to unset configs. None of them affects query results."""
    defaults = dict(DEFAULTS)
    if is_local_mode(spark):
        defaults |= SINGLE_MACHINE_DEFAULTS
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    set_missing_configs(spark, defaults)
    return spark


def set_missing_configs(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply the `settings` that are not already set on the session and return their keys."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    return missing_keys


@contextmanager
def filled_in(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the `settings` that are not already set, unsetting them on exit."""
    applied_keys = set_missing_configs(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the UTC time zone. Omit `master` when using spark-submit."""
    builder = SparkSession.builder.appName("forgelens").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # Reuse compiled codegen classes across batches and iterations.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            **(settings or {}),
        }
    )
    if master:
        builder = builder.master(master)
    return apply_defaults(builder.getOrCreate())
