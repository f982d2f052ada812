"""Data quality audits of the raw log: duplicates, gaps, late loads, conflicts and lake drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    lit,
    percentile,
    sequence,
    weekday,
    when,
)

from forgelens import schemas
from forgelens.functions.events import TRACKED_TYPES
from forgelens.functions.measures import total, has_multiple_values
from forgelens.functions.times import utc_day
from forgelens.operators.joins import flag_row_presence
from forgelens.plans.staging import (
    having,
    standardize_events,
    standardize_valid_rows,
    with_event_date,
)
from forgelens.scratch import materialize

# Each day's data is normally loaded the next morning.
EXPECTED_LOAD_DELAY_DAYS = 1

# Maps each metric name to the column whose nulls it counts.
MISSING_VALUE_CHECKS = {
    "invalid_ids": "event_id",
    "invalid_types": "event_type",
    "invalid_repos": "repo_name",
    "invalid_actors": "actor_login",
    "invalid_times": "created_at",
}


def count_copies(events: DataFrame, *measures: Column) -> DataFrame:
    """Deduplicate standardized events, adding a `copies` count and any extra `measures`."""
    return events.groupBy(schemas.EVENT.names).agg(
        count("*").alias("copies"), *measures
    )


def with_load_delay(events: DataFrame) -> DataFrame:
    """Deduplicate standardized events, adding the `delay` in days until each was first loaded."""
    delay = datediff(utc_day(F.min("loaded_at")), utc_day())
    return count_copies(events, delay.alias("delay"))


def quality_report(raw: DataFrame) -> DataFrame:
    """Return a single-row summary counting duplicates and rows with missing or unexpected values.

    Malformed IDs are counted as missing so that bad data does not fail the audit.
    """
    events = count_copies(standardize_events(raw, strict=False))
    return events.agg(
        total("copies").alias("total_rows"),
        total(col("copies") - 1).alias("duplicate_rows"),
        *[
            total("copies", where=col(column).isNull()).alias(metric)
            for metric, column in MISSING_VALUE_CHECKS.items()
        ],
        total("copies", where=~col("event_type").isin(*TRACKED_TYPES)).alias(
            "unexpected_types"
        ),
    )


def event_id_conflicts(raw: DataFrame) -> DataFrame:
    """Find event IDs with conflicting versions and list the columns that differ."""

    def get_name_if_conflicting(name: str) -> Column:
        is_partially_null = count(name).between(1, count("*") - 1)
        return when(has_multiple_values(col(name)) | is_partially_null, name)

    content_cols = [name for name in schemas.FLAT_EVENT.names if name != "id"]
    versions = count_copies(standardize_events(having(raw, "id")))
    # Conflicts are rare, so filter to the conflicting IDs before comparing columns.
    conflicting_ids = (
        versions.groupBy("event_id").count().filter(col("count") > 1).select("event_id")
    )
    return (
        versions.join(materialize(conflicting_ids), "event_id", "semi")
        .withColumnRenamed("event_type", "type")
        .groupBy("event_id")
        .agg(
            count("*").alias("versions"),
            F.sum("copies").alias("row_count"),
            concat_ws(",", *map(get_name_if_conflicting, content_cols)).alias(
                "differing_columns"
            ),
        )
    )


def lake_raw_reconciliation(lake: DataFrame, raw: DataFrame) -> DataFrame:
    """Count distinct events per day in both stores, only in the lake and only in the raw table."""
    events = flag_row_presence(
        schemas.EVENT.names,
        in_lake=standardize_events(lake),
        in_raw=standardize_events(raw),
    )
    in_lake = col("in_lake")
    in_raw = col("in_raw")
    return events.groupBy(utc_day().alias("event_date")).agg(
        count_if(in_lake & in_raw).alias("in_both"),
        count_if(~in_raw).alias("lake_only"),
        count_if(~in_lake).alias("raw_only"),
    )


def raw_day_coverage(raw: DataFrame) -> DataFrame:
    """Report load counts and load delays for every day in the raw log's date range."""
    timestamped = having(raw, "created_at")
    loads = (
        with_event_date(timestamped)
        .groupBy("event_date")
        .agg(count("*").alias("row_count"), count_distinct("loaded_at").alias("loads"))
    )
    delay = col("delay")
    delays = (
        standardize_events(timestamped, "loaded_at")
        .transform(with_load_delay)
        .transform(with_event_date)
        .groupBy("event_date")
        .agg(
            count("*").alias("events"),
            count_if(delay > EXPECTED_LOAD_DELAY_DAYS).alias("late_events"),
            F.max(delay).alias("max_delay_days"),
        )
    )
    return (
        _build_date_spine(raw)
        .join(loads.join(delays, "event_date"), "event_date", "left")
        .fillna(0, ["row_count", "loads", "events", "late_events"])
    )


def volume_anomalies(
    raw: DataFrame,
    lookback_weeks: int = 4,
    anomaly_factor: float = 2.0,
    reload_ratio: float = 1.5,
) -> DataFrame:
    """Classify each day's volume by its duplication ratio and its deviation from a baseline.

    The baseline is the median event count for the same weekday over the previous `lookback_weeks`.
    A day with at least `reload_ratio` rows per distinct event is 'reloaded'. Otherwise, a deviation
    of `anomaly_factor` or more is a 'drop' or a 'spike', which usually also indicates a bad load.
    Without enough history for a baseline, the verdict is 'unknown'.
    """
    weekday_window = Window.partitionBy(weekday("event_date"))
    lookback_window = weekday_window.orderBy("event_date").rowsBetween(
        -lookback_weeks, -1
    )
    events = col("events")
    expected = col("expected_events")
    baseline = when(
        count("*").over(lookback_window) == lookback_weeks,
        percentile(events, 0.5).over(lookback_window),
    )
    verdict = (
        when((events > 0) & (col("row_count") >= reload_ratio * events), "reloaded")
        .when(expected.isNull(), "unknown")
        .when((expected > 0) & (events * anomaly_factor <= expected), "drop")
        .when((events > 0) & (events >= expected * anomaly_factor), "spike")
        .otherwise("normal")
    )
    daily_counts = (
        with_event_date(count_copies(standardize_valid_rows(raw)))
        .groupBy("event_date")
        .agg(F.sum("copies").alias("row_count"), count("*").alias("events"))
    )
    return (
        _build_date_spine(raw)
        .join(daily_counts, "event_date", "left")
        .fillna(0)
        .withColumn("expected_events", baseline)
        .withColumn("verdict", verdict)
    )


def _build_date_spine(raw: DataFrame) -> DataFrame:
    """Return one row per `event_date` from the log's first day to its last."""
    date_range = sequence(utc_day(F.min("created_at")), utc_day(F.max("created_at")))
    return raw.agg(date_range.alias("days")).select(explode("days").alias("event_date"))


def row_counts_by_store(lake: DataFrame, raw: DataFrame) -> DataFrame:
    """Count lake rows, raw rows and distinct raw events per day."""
    lake_rows = lake.select("created_at", lit(1).alias("lake_row"))
    raw_events = count_copies(standardize_events(raw)).select("created_at", "copies")
    return (
        lake_rows.unionByName(raw_events, allowMissingColumns=True)
        .groupBy(utc_day().alias("event_date"))
        .agg(
            count("lake_row").alias("lake_rows"),
            total("copies").alias("raw_rows"),
            count("copies").alias("distinct_events"),
        )
    )


def load_row_counts(raw: DataFrame, load_filter: Column) -> DataFrame:
    """Count total rows, rows added by the given load and distinct events per day and type."""
    return (
        standardize_events(raw, "loaded_at")
        .transform(count_copies, count_if(load_filter).alias("added"))
        .groupBy(utc_day().alias("event_date"), col("event_type").alias("type"))
        .agg(
            F.sum("copies").alias("row_count"),
            F.sum("added").alias("rows_added"),
            count("*").alias("distinct_events"),
        )
    )
