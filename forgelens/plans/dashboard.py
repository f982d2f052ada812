"""Dashboard queries. Every panel reads from the marts, never from event-level data."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    desc,
    explode,
    lit,
    min_by,
    substring,
    try_divide,
)

from forgelens.functions.accounts import BOT, CONTRIBUTOR_TYPES, HUMAN
from forgelens.functions.measures import percent, total
from forgelens.functions.repos import chart_label
from forgelens.operators.joins import skew_join
from forgelens.plans.staging import LOOKBACK_DAYS

# Allowed ranges for the dashboard controls, and size limits for the top-five panel.
LEADERBOARD_DAYS_BACK = range(1, 31)
TREND_DAYS_BACK = range(7, 91)
SHORT_LIST_SIZE = 5
SHORT_LIST_LABEL_LENGTH = 30

_DETAIL_COLUMNS = (
    "repo_name",
    "activity_rank",
    "weighted_activity_score",
    "forks_7d",
    "issues_7d",
    "pulls_7d",
    "pushes_7d",
)


@dataclass(frozen=True)
class View:
    """User-selected dashboard filters: the leaderboard date and the trend length.

    `lookback_days` applies only when the marts are not stored yet and must be built first.
    """

    today: date
    board_days_back: int = 1
    trend_days_back: int = 30
    lookback_days: int = LOOKBACK_DAYS

    def __post_init__(self) -> None:
        for panel_name, days_back, allowed in (
            ("board", self.board_days_back, LEADERBOARD_DAYS_BACK),
            ("trend", self.trend_days_back, TREND_DAYS_BACK),
        ):
            if days_back not in allowed:
                raise ValueError(
                    f"the {panel_name} goes {allowed[0]} to {allowed[-1]} days back, not {days_back}"
                )


def _sum_for_contributor_type(
    contributor_type: str, measure: str = "total_events"
) -> Column:
    return total(measure, where=col("contributor_type") == contributor_type)


def leaderboard(repo_mart: DataFrame, view: View) -> DataFrame:
    """Return the selected date's leaderboard in rank order, with no fallback if it is empty."""
    return (
        repo_mart.filter(
            col("metric_date") == view.today - timedelta(view.board_days_back)
        )
        .select(*_DETAIL_COLUMNS, "total_activities_7d", "metric_date")
        .orderBy("activity_rank")
    )


def leaderboard_detail(board: DataFrame) -> DataFrame:
    """Select the leaderboard columns for the score breakdown table."""
    return board.select(*_DETAIL_COLUMNS)


def top_five(board: DataFrame) -> DataFrame:
    """Return the top-ranked repositories, with names truncated for display."""
    return board.filter(col("activity_rank") <= SHORT_LIST_SIZE).select(
        "metric_date",
        "activity_rank",
        substring("repo_name", 1, SHORT_LIST_LABEL_LENGTH).alias("label"),
        "weighted_activity_score",
    )


def with_repo_labels(ranked: DataFrame) -> DataFrame:
    """Add each repository's chart `label`."""
    return ranked.withColumn("label", chart_label())


def score_share(board: DataFrame) -> DataFrame:
    """Compute score shares for the pie chart. Repositories with the same label are combined."""
    total_score = F.sum("score").over(Window.partitionBy("metric_date"))
    return (
        with_repo_labels(board)
        .groupBy("metric_date", "label")
        .agg(F.sum("weighted_activity_score").alias("score"))
        .select("label", "score", try_divide("score", total_score).alias("share"))
    )


def activity_trend(contributor_mart: DataFrame, view: View) -> DataFrame:
    """Return the mart's recent rows, newest first."""
    since = view.today - timedelta(view.trend_days_back)
    return (
        contributor_mart.filter(col("activity_date") >= since)
        .select(
            "activity_date",
            "contributor_type",
            "total_events",
            "unique_contributors",
            "repos_affected",
            "push_events",
            "pull_events",
            "issue_events",
        )
        .orderBy(desc("activity_date"), "contributor_type")
    )


def activity_pivot(trend: DataFrame) -> DataFrame:
    """Pivot to one row per day with `bot` and `human` event counts, using 0 for a missing type."""
    return trend.groupBy("activity_date").agg(
        *[
            _sum_for_contributor_type(type_name).alias(type_name)
            for type_name in CONTRIBUTOR_TYPES
        ]
    )


def activity_detail_pivot(trend: DataFrame) -> DataFrame:
    """Pivot to one row per day with event and contributor counts for each contributor type."""
    return trend.groupBy("activity_date").agg(
        *[
            _sum_for_contributor_type(type_name, measure).alias(
                f"{type_name}_{measure}"
            )
            for measure in ("total_events", "unique_contributors")
            for type_name in CONTRIBUTOR_TYPES
        ]
    )


def contributor_totals(trend: DataFrame) -> DataFrame:
    """Return one row with the human and bot event totals for the trend period."""
    return trend.agg(
        _sum_for_contributor_type(HUMAN).alias("human_total"),
        _sum_for_contributor_type(BOT).alias("bot_total"),
    )


def automation_share(trend: DataFrame) -> DataFrame:
    """Return the totals with their percentages, which are 0 when there are no events."""
    total_events = col("human_total") + col("bot_total")
    return contributor_totals(trend).withColumns(
        {
            f"{type_name}_pct": coalesce(
                percent(col(f"{type_name}_total"), total_events), lit(0.0)
            )
            for type_name in (HUMAN, BOT)
        }
    )


def data_freshness(repo_mart: DataFrame, contributor_mart: DataFrame) -> DataFrame:
    """Return one row with the latest date in each mart, or null for an empty mart."""
    dates = repo_mart.select("metric_date").unionByName(
        contributor_mart.select("activity_date"), allowMissingColumns=True
    )
    return dates.agg(
        F.max("metric_date").alias("latest_activity_date"),
        F.max("activity_date").alias("latest_bot_date"),
    )


def build_snapshot(board: DataFrame, trend: DataFrame) -> DataFrame:
    """Union the top-five, trend and totals panels in long format, one value per row."""
    type_names = [HUMAN, BOT]
    top_repos = top_five(board).select(
        lit("top_five").alias("panel"),
        col("metric_date").alias("shown_date"),
        "activity_rank",
        "label",
        col("weighted_activity_score").alias("amount"),
    )
    trend_series = (
        activity_pivot(trend)
        .select(
            lit("trend").alias("panel"),
            col("activity_date").alias("shown_date"),
            *type_names,
        )
        .unpivot(["panel", "shown_date"], type_names, "label", "amount")
    )
    totals = (
        contributor_totals(trend)
        .select(
            lit("totals").alias("panel"),
            *[col(f"{t}_total").alias(t) for t in type_names],
        )
        .unpivot("panel", type_names, "label", "amount")
    )
    return top_repos.unionByName(trend_series, allowMissingColumns=True).unionByName(
        totals, allowMissingColumns=True
    )


def build_panels(
    repo_mart: DataFrame, contributor_mart: DataFrame, view: View
) -> dict[str, DataFrame]:
    """Build the full dashboard as one small DataFrame per panel."""
    board = leaderboard(repo_mart, view)
    trend = activity_trend(contributor_mart, view)
    return {
        "snapshot": build_snapshot(board, trend).orderBy(
            "panel", "shown_date", "activity_rank", "label"
        ),
        "leaderboard_detail": leaderboard_detail(board),
        "score_share": score_share(board).orderBy(desc("score"), "label"),
        "activity_detail": activity_detail_pivot(trend).orderBy(desc("activity_date")),
        "automation_share": automation_share(trend),
        "data_freshness": data_freshness(repo_mart, contributor_mart),
    }


LEADERBOARD_PANELS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "leaderboard": lambda board: board,
    "leaderboard_detail": leaderboard_detail,
    "top_five": top_five,
    "score_share": lambda board: score_share(board).orderBy(desc("score"), "label"),
}
TREND_PANELS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "activity_trend": lambda trend: trend,
    "activity_pivot": lambda trend: activity_pivot(trend).orderBy("activity_date"),
    "activity_detail_pivot": lambda trend: activity_detail_pivot(trend).orderBy(
        "activity_date"
    ),
    "contributor_totals": contributor_totals,
    "automation_share": automation_share,
}
PANELS = (*LEADERBOARD_PANELS, *TREND_PANELS, "data_freshness")


def panel(
    name: str, repo_mart: DataFrame, contributor_mart: DataFrame, view: View
) -> DataFrame:
    """Return the named panel, which must be one of `PANELS`."""
    if name in LEADERBOARD_PANELS:
        return LEADERBOARD_PANELS[name](leaderboard(repo_mart, view))
    if name in TREND_PANELS:
        return TREND_PANELS[name](activity_trend(contributor_mart, view))
    if name not in PANELS:
        raise ValueError(f"{name!r} is none of the panels {', '.join(PANELS)}")
    return data_freshness(repo_mart, contributor_mart)


def build_all_views(
    repo_mart: DataFrame, contributor_mart: DataFrame, today: date
) -> DataFrame:
    """Compute the leaderboard and automation share for every `days_back`, plus data freshness."""
    type_names = [HUMAN, BOT]
    days_back = col("days_back")
    start_date, end_date = (
        today - timedelta(LEADERBOARD_DAYS_BACK[i]) for i in (-1, 0)
    )
    leaderboards = repo_mart.filter(
        col("metric_date").between(start_date, end_date)
    ).select(
        lit("leaderboard").alias("panel"),
        datediff(lit(today), "metric_date").alias("days_back"),
        "activity_rank",
        col("repo_name").alias("label"),
        col("weighted_activity_score").alias("amount"),
    )
    days_back_options = explode(lit(list(TREND_DAYS_BACK))).alias("days_back")
    placeholder_rows = repo_mart.sparkSession.range(1, numPartitions=1).select(
        days_back_options
    )
    shares = (
        activity_trend(
            contributor_mart, View(today, trend_days_back=TREND_DAYS_BACK[-1])
        )
        .select("*", days_back_options)
        .filter(col("activity_date") >= date_sub(lit(today), days_back))
        .unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy(lit("automation_share").alias("panel"), days_back)
        .agg(
            *[
                _sum_for_contributor_type(type_name).alias(type_name)
                for type_name in type_names
            ]
        )
        .unpivot(["panel", "days_back"], type_names, "label", "amount")
    )
    freshness = (
        data_freshness(repo_mart, contributor_mart)
        .toDF("repositories", "contributors")
        .withColumn("panel", lit("data_freshness"))
        .unpivot("panel", ["repositories", "contributors"], "label", "shown_date")
    )
    total_amount = F.sum("amount").over(Window.partitionBy("panel", days_back))
    return (
        leaderboards.unionByName(shares, allowMissingColumns=True)
        .withColumn("shown_date", date_sub(lit(today), days_back))
        .withColumn("pct", coalesce(percent(col("amount"), total_amount), lit(0.0)))
        .unionByName(freshness, allowMissingColumns=True)
        .select(
            "panel", days_back, "shown_date", "activity_rank", "label", "amount", "pct"
        )
    )


def select_repos(repo_mart: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Return the mart rows for each watchlist's repositories. Ranks are not recomputed."""
    ranked = repo_mart.select(
        "metric_date",
        "repo_name",
        "repo_id",
        "weighted_activity_score",
        "activity_rank",
    )
    watched_repos = watchlists.select("watchlist_id", "repo_name").distinct()
    return skew_join(watched_repos, ranked, "repo_name").select(
        "watchlist_id", *ranked.columns
    )


def _events_per_day(contributor_mart: DataFrame, date_alias: str) -> DataFrame:
    return activity_pivot(contributor_mart).select(
        col("activity_date").alias(date_alias),
        col(HUMAN).alias("human_events"),
        col(BOT).alias("bot_events"),
    )


def ranks_with_site_totals(
    repo_mart: DataFrame, contributor_mart: DataFrame
) -> DataFrame:
    """Join each ranked repository to that day's site-wide human and bot event totals."""
    ranked = repo_mart.select(
        "metric_date",
        "repo_name",
        "repo_id",
        "total_activities_7d",
        "weighted_activity_score",
        "activity_rank",
    )
    site_totals = _events_per_day(contributor_mart, "metric_date")
    return ranked.join(site_totals, "metric_date", "left").fillna(
        0, ["human_events", "bot_events"]
    )


def mart_overview(repo_mart: DataFrame, contributor_mart: DataFrame) -> DataFrame:
    """Summarize both marts, with one row per date present in either."""
    repo_summary = repo_mart.groupBy(col("metric_date").alias("mart_date")).agg(
        count("*").alias("ranked_repos"),
        F.sum("weighted_activity_score").alias("score_total"),
        min_by("repo_name", "activity_rank").alias("top_repo"),
    )
    return repo_summary.join(
        _events_per_day(contributor_mart, "mart_date"), "mart_date", "full"
    ).fillna(0)
