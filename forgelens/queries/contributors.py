"""Queries on bot and human contributor activity."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forgelens.days import DayRange
from forgelens.plans import automation, contributor_activity, people
from forgelens.plans.staging import Run
from forgelens.queries.common_sql import with_common_ctes
from forgelens.queries.defaults import OBSERVED_DAYS, DEFAULT_RUN, TODAY
from forgelens.queries.staging import staged_events, valid_actor_events
from forgelens.sources.dataset import Dataset

_PER_REPO_SQL = """(
    SELECT repo_id, count(*) AS n, count(*) FILTER (bot) AS bots FROM history
    WHERE repo_id IS NOT NULL AND actor_login IS NOT NULL GROUP BY ALL)
"""


def bot_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Count bot events by category: dependency updates, CI and generic automation."""
    return automation.bot_categories(Dataset(spark, folder).raw_events())


BOT_CATEGORIES_SQL = with_common_ctes("""
    SELECT CASE WHEN regexp_matches(lower(actor_login), '^(dependabot|renovate)') THEN 'dependency'
                WHEN regexp_matches(lower(actor_login), '^(github-actions|circleci)') THEN 'ci'
                ELSE 'generic' END AS category,
           count(*) AS events, count(*) / sum(count(*)) OVER () AS share
    FROM signed WHERE bot GROUP BY 1
""")


def verified_bot_flags(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Classify valid events by the login heuristic and, where available, the verified bot flag."""
    events_df = valid_actor_events(spark, folder, run)
    return automation.verified_bot_flags(
        events_df, Dataset(spark, folder).actor_flags()
    )


VERIFIED_BOT_FLAGS_SQL = with_common_ctes("""
    SELECT staged.*, if(bot, 'bot', 'human') AS name_type,
           if(coalesce(is_bot, bot), 'bot', 'human') AS contributor_type
    FROM staged JOIN (SELECT DISTINCT actor_login, bot FROM signed) USING (actor_login)
    LEFT JOIN flags USING (actor_id)
    WHERE event_id IS NOT NULL AND repo_name IS NOT NULL
""")


def verified_bot_activity(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Count daily human and bot activity, preferring verified bot flags to the login heuristic."""
    staged_df = staged_events(spark, folder, run)
    return automation.verified_bot_activity(
        staged_df, Dataset(spark, folder).actor_flags()
    )


VERIFIED_BOT_ACTIVITY_SQL = with_common_ctes("""
    SELECT day AS activity_date, if(coalesce(is_bot, bot), 'bot', 'human') AS contributor_type,
           count(*) AS total_events, count(DISTINCT actor_login) AS unique_contributors,
           count(DISTINCT repo_name) AS repos_affected,
           count(*) FILTER (is_bot <> bot) AS overridden_events
    FROM signed LEFT JOIN flags USING (actor_id) WHERE day >= '2024-01-02' GROUP BY 1, 2
""")


def bot_rule_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how often the login heuristic agrees with the verified bot flag."""
    dataset = Dataset(spark, folder)
    return automation.bot_rule_accuracy(dataset.raw_events(), dataset.actor_flags())


BOT_RULE_ACCURACY_SQL = with_common_ctes("""
    SELECT contributor_type AS name_type,
           CASE is_bot WHEN true THEN 'bot' WHEN false THEN 'human' ELSE 'unknown' END AS flag_type,
           count(*) AS events, count(DISTINCT actor_id) AS accounts,
           count(*) / sum(count(*)) OVER (PARTITION BY name_type) AS event_share
    FROM signed LEFT JOIN flags USING (actor_id) GROUP BY 1, 2
""")


def period_human_vs_bot(spark: SparkSession, folder: str) -> DataFrame:
    """Count weekly and monthly human and bot activity, with exact distinct counts."""
    return contributor_activity.period_activity(Dataset(spark, folder).raw_events())


PERIOD_HUMAN_VS_BOT_SQL = with_common_ctes("""
    SELECT grain, date_trunc(grain, day)::DATE AS period_start, contributor_type,
           count(*) AS total_events, count(DISTINCT actor_login) AS unique_contributors,
           count(DISTINCT repo_name) AS repos_affected
    FROM (SELECT *, unnest(['week', 'month']) AS grain FROM signed) GROUP BY 1, 2, 3
""")


def automation_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the bot share of each event type and its annualized trend."""
    return automation.automation_growth(Dataset(spark, folder).raw_events())


AUTOMATION_GROWTH_SQL = with_common_ctes("""
    SELECT event_type, sum(n)::BIGINT AS events, sum(bots)::BIGINT AS bot_events,
           100 * bot_events / sum(n) AS bot_pct, count(*) AS days,
           365 * covar_pop(100 * bots / n, x) / nullif(var_pop(x), 0) AS points_per_year
    FROM (SELECT event_type, day - DATE '2024-01-01' AS x, count(*) AS n,
                 count(*) FILTER (bot) AS bots
          FROM signed GROUP BY ALL)
    GROUP BY 1
""")


def automation_by_repo_size(spark: SparkSession, folder: str) -> DataFrame:
    """Compare bot share by repository size bucket and owner type."""
    dataset = Dataset(spark, folder)
    return automation.automation_by_repo_size(
        dataset.raw_events(), dataset.repo_metadata()
    )


AUTOMATION_BY_REPO_SIZE_SQL = with_common_ctes(f"""
    SELECT (10 ** floor(log10(n + 0.5)))::BIGINT AS size_floor, owner_type, count(*) AS repos,
           count(*) FILTER (bots > 0) AS repos_with_bots, sum(n)::BIGINT AS events,
           sum(bots)::BIGINT AS bot_events, 100 * sum(bots) / sum(n) AS bot_pct
    FROM {_PER_REPO_SQL} LEFT JOIN repo_metadata USING (repo_id) GROUP BY 1, 2
""")


def automation_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """Compare monthly bot activity across programming languages."""
    dataset = Dataset(spark, folder)
    return automation.automation_by_language(
        dataset.raw_events(), dataset.repo_metadata()
    )


AUTOMATION_BY_LANGUAGE_SQL = with_common_ctes("""
    SELECT month_start, language, count(DISTINCT repo_id) AS repos, count(*) AS events,
           count(*) FILTER (bot) AS bot_events,
           count(DISTINCT actor_login) FILTER (NOT bot) AS human_contributors,
           100 * bot_events / count(*) AS bot_pct
    FROM history LEFT JOIN repo_metadata USING (repo_id)
    WHERE repo_id IS NOT NULL AND actor_login IS NOT NULL GROUP BY 1, 2
""")


def automation_by_license(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Compute, per license, the mean bot share and how bot share correlates with repository age."""
    dataset = Dataset(spark, folder)
    return automation.automation_by_license(
        dataset.raw_events(), dataset.repo_metadata(), today
    )


AUTOMATION_BY_LICENSE_SQL = with_common_ctes(f"""
    SELECT license, count(*) AS repos, avg(100 * bots / n) AS mean_bot_pct,
           nullif(corr(DATE '2024-04-01' - (created_at AT TIME ZONE 'UTC')::DATE, 100 * bots / n),
                  'NaN') AS age_correlation
    FROM {_PER_REPO_SQL} JOIN repo_metadata USING (repo_id) GROUP BY 1
""")


def bot_adoption_impact(
    spark: SparkSession,
    folder: str,
    span: DayRange = OBSERVED_DAYS,
    period_days: int = 28,
) -> DataFrame:
    """Compare human activity before and after bot adoption, against a bot-free control group."""
    return automation.bot_adoption_impact(
        Dataset(spark, folder).raw_events(), span, period_days
    )


BOT_ADOPTION_IMPACT_SQL = with_common_ctes("""
    WITH acts AS (
        SELECT repo_id, day, bot, min(day) FILTER (bot) OVER (PARTITION BY repo_id) AS first_bot
        FROM history WHERE repo_id IS NOT NULL AND actor_login IS NOT NULL),
    humans AS (
        SELECT if(first_bot IS NULL, NULL, repo_id) AS own, day, count(*) AS n
        FROM acts WHERE NOT bot GROUP BY ALL)
    SELECT repo_id, adopted_on,
           sum(if(own = repo_id AND day < adopted_on, n, 0))::BIGINT AS human_before,
           sum(if(own = repo_id AND day > adopted_on, n, 0))::BIGINT AS human_after,
           sum(if(own IS NULL AND day < adopted_on, n, 0))::BIGINT AS control_before,
           sum(if(own IS NULL AND day > adopted_on, n, 0))::BIGINT AS control_after,
           human_before * control_after / nullif(control_before, 0) AS expected_after,
           human_after / nullif(expected_after, 0) AS impact_ratio
    FROM (SELECT DISTINCT repo_id, first_bot AS adopted_on FROM acts
          WHERE first_bot - 28 >= '2023-12-01' AND first_bot + 28 <= '2024-03-31')
    LEFT JOIN humans ON abs(day - adopted_on) <= 28 AND coalesce(own, repo_id) = repo_id
    GROUP BY 1, 2
""")


def contributor_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each account: event and repository counts, top repository and longest streak."""
    return people.contributor_profiles(Dataset(spark, folder).raw_events())


CONTRIBUTOR_PROFILES_SQL = with_common_ctes("""
    WITH placed AS (
        SELECT *, count(*) OVER (PARTITION BY actor_id, repo_name) AS in_repo,
               day - (dense_rank() OVER (PARTITION BY actor_id ORDER BY day))::INT AS streak
        FROM signed WHERE actor_id IS NOT NULL)
    SELECT actor_id, first(actor_login ORDER BY created_at DESC, actor_login) AS actor_login,
           first(contributor_type ORDER BY created_at DESC, actor_login) AS contributor_type,
           count(*) AS events, min(created_at) AS first_at, max(created_at) AS last_at,
           count(DISTINCT repo_name) AS repos,
           first(repo_name ORDER BY -in_repo, repo_name) AS top_repo,
           count(DISTINCT day) AS active_days, max(streak_days) AS longest_streak
    FROM (SELECT *, count(DISTINCT day) OVER (PARTITION BY actor_id, streak) AS streak_days
          FROM placed)
    GROUP BY actor_id
""")


def contributor_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly cohort retention for human and bot contributors."""
    return people.contributor_retention(Dataset(spark, folder).raw_events())


CONTRIBUTOR_RETENTION_SQL = with_common_ctes("""
    WITH members AS (
        SELECT actor_login, min(week_start) AS cohort_week,
               count(*) OVER (PARTITION BY contributor_type, cohort_week) AS cohort_size
        FROM signed GROUP BY actor_login, contributor_type)
    SELECT contributor_type, cohort_week, ((week_start - cohort_week) // 7)::INT AS weeks_since,
           count(DISTINCT actor_login) AS active, cohort_size, active / cohort_size AS retention
    FROM signed JOIN members USING (actor_login) GROUP BY 1, 2, 3, cohort_size
""")


def external_contributions(spark: SparkSession, folder: str) -> DataFrame:
    """Count each repository's pull request events from humans with no prior push to it."""
    return people.external_contributions(Dataset(spark, folder).raw_events())


EXTERNAL_CONTRIBUTIONS_SQL = with_common_ctes("""
    SELECT repo_name, count(*) FILTER (pull) AS pulls,
           count(*) FILTER (pull AND NOT has_pushed) AS external_pulls,
           external_pulls / pulls AS external_share,
           count(DISTINCT actor_login) FILTER (pull AND NOT has_pushed) AS external_contributors,
           count(DISTINCT actor_login) FILTER (push) AS core_contributors
    FROM (SELECT *, event_type IS NOT DISTINCT FROM 'PushEvent' AS push,
                 event_type = 'PullRequestEvent' AS pull,
                 bool_or(push) OVER (PARTITION BY repo_name, actor_login ORDER BY created_at)
                     AS has_pushed
          FROM signed WHERE NOT bot)
    GROUP BY 1 HAVING pulls > 0
""")
