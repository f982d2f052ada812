"""Seven-day activity forecasts from a given origin date, returned alongside the actuals."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    map_from_entries,
    percentile,
    pmod,
    posexplode,
    sequence,
    struct,
    transform,
    try_element_at,
    when,
)

from forgelens.functions.accounts import CONTRIBUTOR_TYPES, DEFAULT_BOT_RULE, BotRule
from forgelens.functions.events import MIN_ACTIVITY
from forgelens.functions.measures import total
from forgelens.functions.times import utc_day
from forgelens.plans.staging import distinct_events
from forgelens.scratch import materialize_measured

# Number of weekly lag features. Earlier weeks contribute only through the long-run average.
LAG_WEEKS = 4
# Regularization strength, expressed as a number of pseudo-observations at the long-run average.
PRIOR_EXAMPLES = 5
# Exponential decay factor applied per week to observation weights in the daily forecast.
WEEKLY_DECAY = 0.75


def _build_weekly_features(
    raw: DataFrame, origin: date, min_activity: int
) -> DataFrame:
    """Build point-in-time features per `repo_name` and week, using only earlier weeks' events.

    A week is included once the prior event count exceeds `min_activity`. `weeks_back` is 0 for the
    week starting at `origin`. `usual` is the baseline: log1p of the long-run weekly average.
    """
    weeks_back = col("weeks_back")
    events = col("events")
    prior_events = col("before")
    repo_window = Window.partitionBy("repo_name").orderBy(weeks_back.desc())
    lags = [F.lag(events, lag, 0).over(repo_window) for lag in range(1, LAG_WEEKS + 1)]
    age_weeks = col("first_week") - weeks_back
    log_baseline = log1p(prior_events / age_weeks)
    lagged_counts = [col("lags")[lag] for lag in range(LAG_WEEKS)]
    rates = [*lagged_counts, sum(lagged_counts) / least(age_weeks, lit(LAG_WEEKS))]
    features = array(
        *[log1p(rate) - log_baseline for rate in rates], log_baseline, log1p(age_weeks)
    )
    return (
        distinct_events(raw, "repo_name")
        .groupBy(
            "repo_name", ceil(datediff(lit(origin), utc_day()) / 7).alias("weeks_back")
        )
        .agg(count("*").alias("events"))
        .groupBy("repo_name")
        .agg(
            map_from_entries(collect_list(struct(weeks_back, events))).alias("by_week"),
            F.max(weeks_back).alias("first_week"),
            total(events, where=weeks_back > 0).alias("history"),
        )
        .filter(col("history") > min_activity)
        .select(
            "repo_name",
            "first_week",
            _explode_zero_filled_weeks().alias("weeks_back", "events"),
        )
        .withColumns(
            {"lags": array(*lags), "before": F.sum(events).over(repo_window) - events}
        )
        .filter(prior_events > min_activity)
        .select(
            "repo_name",
            weeks_back,
            events,
            lagged_counts[0].alias("last_week_events"),
            log_baseline.alias("usual"),
            features.alias("features"),
        )
    )


def _explode_zero_filled_weeks() -> Column:
    weeks = sequence(lit(0), "first_week")
    return posexplode(
        transform(weeks, lambda week: coalesce(try_element_at("by_week", week), lit(0)))
    )


def repo_activity_forecast(
    raw: DataFrame, origin: date, min_activity: int = MIN_ACTIVITY
) -> DataFrame:
    """Forecast each active repository's event count for the seven days starting at `origin`.

    A single ridge regression, trained on the history of all active repositories, predicts a week's
    deviation from the long-run average. Falls back to that average if there is no training data.
    """
    is_past = col("weeks_back") > 0
    weekly_features, counts = materialize_measured(
        _build_weekly_features(raw, origin, min_activity), examples=count_if(is_past)
    )
    weekly_features = weekly_features.withColumn(
        "features", array_to_vector("features")
    )
    forecast_week = weekly_features.filter(~is_past)
    if counts["examples"]:
        training = weekly_features.filter(is_past).withColumn(
            "label", log1p("events") - col("usual")
        )
        ridge = LinearRegression(regParam=PRIOR_EXAMPLES / counts["examples"])
        forecast_week = ridge.fit(training).transform(forecast_week)
    else:
        forecast_week = forecast_week.withColumn("prediction", lit(0.0))
    forecast = greatest(expm1(col("usual") + col("prediction")), lit(0.0))
    return forecast_week.select(
        "repo_name",
        "last_week_events",
        col("events").alias("actual_events"),
        forecast.alias("forecast_events"),
    )


def daily_volume_forecast(
    raw: DataFrame, origin: date, rule: BotRule = DEFAULT_BOT_RULE
) -> DataFrame:
    """Forecast daily human and bot event counts for the seven days starting at `origin`.

    The forecast is the recency-weighted median of all earlier days with the same weekday. This
    preserves weekly seasonality and is robust to outliers caused by failed loads.
    """
    group_cols = ["contributor_type", "weekday"]
    is_past = col("day") < origin
    daily_counts = (
        distinct_events(raw, "repo_name", "actor_login")
        .groupBy(
            utc_day().alias("day"), rule.contributor_type().alias("contributor_type")
        )
        .agg(count("*").alias("events"))
        .filter(col("day") < origin + timedelta(7))
        .withColumn("weekday", pmod(datediff("day", lit(origin)), lit(7)))
    )
    latest_day = F.max(when(is_past, col("day"))).over(Window.partitionBy(group_cols))
    # percentile() requires integer frequencies. Round up so every day has a nonzero weight.
    weight = ceil(1e6 * F.pow(lit(WEEKLY_DECAY), datediff(latest_day, "day") / 7))
    past_events = when(is_past, col("events"))
    forecasts = (
        daily_counts.withColumn("weight", greatest(weight, lit(1)))
        .groupBy(group_cols)
        .agg(
            F.sum(when(~is_past, col("events"))).alias("actual_events"),
            percentile(past_events, 0.5, col("weight")).alias("forecast_events"),
        )
    )
    forecast_grid = raw.sparkSession.range(7, numPartitions=1).select(
        col("id").cast("int").alias("weekday"),
        explode(lit(list(CONTRIBUTOR_TYPES))).alias("contributor_type"),
    )
    return (
        forecast_grid.join(forecasts, group_cols, "left")
        .select(
            date_add(lit(origin), "weekday").alias("activity_date"),
            "contributor_type",
            "actual_events",
            "forecast_events",
        )
        .fillna(0)
    )
