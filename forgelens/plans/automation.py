"""Bot activity analysis: categories, repository breakdowns and name-based detection accuracy."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    covar_pop,
    date_add,
    date_sub,
    datediff,
    explode,
    length,
    lit,
    regr_slope,
    rpad,
    sequence,
    stddev_pop,
    try_divide,
    unix_date,
    when,
)

from forgelens.days import DayRange
from forgelens.functions.accounts import (
    BOT_CATEGORIES,
    DEFAULT_BOT_RULE,
    BotRule,
    bot_category,
    contributor_type_label,
)
from forgelens.functions.measures import percent, total, has_multiple_values
from forgelens.functions.times import utc_day, utc_month
from forgelens.operators.joins import skew_join
from forgelens.plans.staging import distinct_events, valid_actor_events
from forgelens.scratch import materialize

DAYS_PER_YEAR = 365

_PERIOD_COUNTS = ("human_before", "human_after", "control_before", "control_after")


def _event_count_aggs(rule: BotRule) -> list[Column]:
    return [count("*").alias("events"), count_if(rule.matches()).alias("bot_events")]


def _event_sum_aggs() -> list[Column]:
    return [F.sum("events").alias("events"), F.sum("bot_events").alias("bot_events")]


def _bot_pct() -> Column:
    return percent(col("bot_events"), col("events"))


def resolve_account_flags(flags: DataFrame) -> DataFrame:
    """Aggregate the site's bot flags per account: true if any is true, null if all are null."""
    return flags.groupBy("actor_id").agg(bool_or("is_bot").alias("is_bot"))


def verified_bot_flags(
    events: DataFrame, flags: DataFrame, rule: BotRule = DEFAULT_BOT_RULE
) -> DataFrame:
    """Add the login-based `name_type`, and `contributor_type`, which prefers the site's flag."""
    return (
        skew_join(events, resolve_account_flags(flags), "actor_id", "left")
        .select(*events.columns, "is_bot", rule.contributor_type().alias("name_type"))
        .withColumn(
            "contributor_type",
            coalesce(contributor_type_label(col("is_bot")), "name_type"),
        )
        .drop("is_bot")
    )


def verified_bot_activity(
    staged: DataFrame, flags: DataFrame, rule: BotRule = DEFAULT_BOT_RULE
) -> DataFrame:
    """Count daily human and bot activity using the site's flags, and the events they reclassify."""
    actor_repo_counts = (
        valid_actor_events(staged)
        .groupBy(
            utc_day().alias("activity_date"), "actor_id", "actor_login", "repo_name"
        )
        .agg(count("*").alias("events"))
    )
    is_overridden = col("contributor_type") != col("name_type")
    return (
        verified_bot_flags(actor_repo_counts, flags, rule)
        .groupBy("activity_date", "contributor_type")
        .agg(
            F.sum("events").alias("total_events"),
            count_distinct("actor_login").alias("unique_contributors"),
            count_distinct("repo_name").alias("repos_affected"),
            total("events", where=is_overridden).alias("overridden_events"),
        )
    )


def bot_rule_accuracy(
    raw: DataFrame, flags: DataFrame, rule: BotRule = DEFAULT_BOT_RULE
) -> DataFrame:
    """Build a confusion matrix of the name rule vs. the site's flags, by events and accounts."""
    flag_type = coalesce(contributor_type_label(col("is_bot")), lit("unknown"))
    name_type_total = F.sum("events").over(Window.partitionBy("name_type"))
    return (
        distinct_events(raw, "repo_name", "actor_login")
        .groupBy("actor_id", rule.contributor_type().alias("name_type"))
        .agg(count("*").alias("events"))
        .join(resolve_account_flags(flags), "actor_id", "left")
        .groupBy("name_type", flag_type.alias("flag_type"))
        .agg(F.sum("events").alias("events"), count("actor_id").alias("accounts"))
        .withColumn("event_share", col("events") / name_type_total)
    )


def bot_categories(raw: DataFrame, rule: BotRule = DEFAULT_BOT_RULE) -> DataFrame:
    """Count bot events per category, with each category's share of the total."""
    events = distinct_events(raw.filter(rule.matches()), "repo_name")
    counts = events.select(bot_category().alias("kind")).agg(
        count("*").alias("all_bots"),
        *[
            count_if(col("kind") == category).alias(category)
            for category in BOT_CATEGORIES
        ],
    )
    return (
        counts.unpivot("all_bots", list(BOT_CATEGORIES), "category", "events")
        .filter(col("events") > 0)
        .select("category", "events", (col("events") / col("all_bots")).alias("share"))
    )


def automation_growth(raw: DataFrame, rule: BotRule = DEFAULT_BOT_RULE) -> DataFrame:
    """Compute each event type's bot percentage and the annualized slope of its daily values."""
    slope = regr_slope("daily_pct", unix_date("day"))
    return (
        distinct_events(raw, "repo_name", "actor_login")
        .groupBy("event_type", utc_day().alias("day"))
        .agg(*_event_count_aggs(rule))
        .withColumn("daily_pct", _bot_pct())
        .groupBy("event_type")
        .agg(*_event_sum_aggs(), count("*").alias("days"), slope.alias("slope"))
        .select(
            "event_type",
            "events",
            "bot_events",
            _bot_pct().alias("bot_pct"),
            "days",
            (col("slope") * DAYS_PER_YEAR).alias("points_per_year"),
        )
    )


def automation_per_repo(raw: DataFrame, rule: BotRule = DEFAULT_BOT_RULE) -> DataFrame:
    """Count `events` and `bot_events` per repository ID."""
    events = distinct_events(raw, "repo_id", "actor_login")
    return events.groupBy("repo_id").agg(*_event_count_aggs(rule))


def automation_by_repo_size(
    raw: DataFrame, metadata: DataFrame, rule: BotRule = DEFAULT_BOT_RULE
) -> DataFrame:
    """Compare bot shares by owner type and repository size (event count order of magnitude)."""
    num_digits = length(col("events").cast("string"))
    size_floor = rpad(lit("1"), num_digits, "0").cast("bigint")
    return (
        automation_per_repo(raw, rule)
        .join(metadata.select("repo_id", "owner_type"), "repo_id", "left")
        .groupBy(size_floor.alias("size_floor"), "owner_type")
        .agg(
            count("*").alias("repos"),
            count_if(col("bot_events") > 0).alias("repos_with_bots"),
            *_event_sum_aggs(),
        )
        .withColumn("bot_pct", _bot_pct())
    )


def automation_by_language(
    raw: DataFrame, metadata: DataFrame, rule: BotRule = DEFAULT_BOT_RULE
) -> DataFrame:
    """Compare monthly bot activity across programming languages."""
    human_login = when(~rule.matches(), col("actor_login"))
    monthly_counts = (
        distinct_events(raw, "repo_id", "actor_login")
        .groupBy(
            utc_month().alias("month_start"),
            "repo_id",
            human_login.alias("human_login"),
        )
        .agg(count("*").alias("events"))
    )
    return (
        skew_join(
            monthly_counts, metadata.select("repo_id", "language"), "repo_id", "left"
        )
        .groupBy("month_start", "language")
        .agg(
            count_distinct("repo_id").alias("repos"),
            F.sum("events").alias("events"),
            total("events", where=col("human_login").isNull()).alias("bot_events"),
            count_distinct("human_login").alias("human_contributors"),
        )
        .withColumn("bot_pct", _bot_pct())
    )


def automation_by_license(
    raw: DataFrame, metadata: DataFrame, today: date, rule: BotRule = DEFAULT_BOT_RULE
) -> DataFrame:
    """Compute the mean bot percentage and its correlation with repository age, per license."""
    repo_licenses = metadata.select("repo_id", "license", "created_at")
    age = datediff(lit(today), utc_day())
    pct = when(age.isNotNull(), col("bot_pct"))
    # The built-in correlation fails on a constant column instead of returning null.
    correlation = try_divide(covar_pop(age, pct), stddev_pop(age) * stddev_pop(pct))
    return (
        automation_per_repo(raw, rule)
        .withColumn("bot_pct", _bot_pct())
        .join(repo_licenses, "repo_id")
        .groupBy("license")
        .agg(
            count("*").alias("repos"),
            avg("bot_pct").alias("mean_bot_pct"),
            when(
                has_multiple_values(age) & has_multiple_values(pct), correlation
            ).alias("age_correlation"),
        )
    )


def bot_adoption_impact(
    raw: DataFrame,
    date_range: DayRange,
    period_days: int = 28,
    rule: BotRule = DEFAULT_BOT_RULE,
) -> DataFrame:
    """Compare human activity before and after the day of each repository's first bot event.

    Repositories with no bot events are the control group for the baseline trend. Only adoptions
    whose before and after periods both fall within `date_range` are returned.
    """
    if period_days < 1:
        raise ValueError("a period lasts at least one day")
    daily = materialize(
        distinct_events(raw, "repo_id", "actor_login")
        .groupBy("repo_id", utc_day().alias("day"))
        .agg(
            count_if(~rule.matches()).alias("humans"),
            bool_or(rule.matches()).alias("bots"),
        )
    )
    adoptions = (
        daily.filter("bots").groupBy("repo_id").agg(F.min("day").alias("adopted_on"))
    )
    day_offset = datediff("day", "adopted_on")

    def build_period_aggs(prefix: str) -> list[Column]:
        return [
            total("humans", where=day_offset.between(-period_days, -1)).alias(
                f"{prefix}_before"
            ),
            total("humans", where=day_offset.between(1, period_days)).alias(
                f"{prefix}_after"
            ),
        ]

    window_dates = sequence(date_sub("day", period_days), date_add("day", period_days))
    control = (
        daily.filter(col("day").between(date_range.first, date_range.last))
        .join(adoptions, "repo_id", "anti")
        .groupBy("day")
        .agg(F.sum("humans").alias("humans"))
        .withColumn("adopted_on", explode(window_dates))
        .groupBy("adopted_on")
        .agg(*build_period_aggs("control"))
    )
    margin = timedelta(period_days)
    is_observed = col("adopted_on").between(
        date_range.first + margin, date_range.last - margin
    )
    control_trend = try_divide("control_after", "control_before")
    return (
        daily.join(adoptions.filter(is_observed), "repo_id")
        .groupBy("repo_id", "adopted_on")
        .agg(*build_period_aggs("human"))
        .transform(skew_join, control, "adopted_on", "left")
        .fillna(0)
        .select("repo_id", "adopted_on", *_PERIOD_COUNTS)
        .withColumn("expected_after", col("human_before") * control_trend)
        .withColumn("impact_ratio", try_divide("human_after", "expected_after"))
    )
