"""Full refresh of the marts, and the daily pipeline that runs it after ingestion."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from forgelens.concurrency import run_concurrently
from forgelens.days import DayRange
from forgelens.functions.accounts import DEFAULT_BOT_RULE, BotRule
from forgelens.jobs.checks import RuleViolation, check_marts
from forgelens.jobs.ingest import ShardIngest, IngestReport
from forgelens.plans.contributor_activity import (
    contributor_events,
    combine_counts_and_reach,
    daily_contributor_counts,
    daily_distinct_reach,
)
from forgelens.plans.repo_activity import (
    DEFAULT_RANKING_RULES,
    RankingRules,
    most_active_repos,
)
from forgelens.plans.staging import Run, audit_stamp, stage_events
from forgelens.scratch import materialize_if_large, short_lived_scratch
from forgelens.sources.archive import Archive
from forgelens.sources.lake import Lake
from forgelens.sources.warehouse import Warehouse

REPOS = "repos"
CONTRIBUTORS = "contributors"
MARTS = (REPOS, CONTRIBUTORS)


@dataclass(frozen=True)
class MartSettings:
    """The marts to build, and their ranking and bot detection rules."""

    marts: Collection[str] = MARTS
    ranking: RankingRules = DEFAULT_RANKING_RULES
    bot_rule: BotRule = DEFAULT_BOT_RULE

    def __post_init__(self) -> None:
        if unknown := set(self.marts).difference(MARTS):
            raise ValueError(f"unknown marts: {', '.join(sorted(unknown))}")

    def chosen(self, steps_by_mart: Mapping[str, Callable]) -> list[Callable]:
        """Return the steps for the enabled marts."""
        return [step for mart, step in steps_by_mart.items() if mart in self.marts]


DEFAULT_MART_SETTINGS = MartSettings()


@dataclass(frozen=True)
class RefreshReport:
    """Ingestion results and mart data quality violations for a daily run."""

    ingest: IngestReport
    findings: Sequence[RuleViolation]


def rebuild_marts(
    warehouse: Warehouse,
    raw: DataFrame,
    run: Run,
    settings: MartSettings = DEFAULT_MART_SETTINGS,
) -> None:
    """Fully rebuild the marts from a raw log, which also removes expired dates."""
    staged = stage_events(raw, run)

    def rebuild_repo_mart(deduplicated: DataFrame) -> None:
        ranked = most_active_repos(deduplicated, settings.ranking)
        warehouse.repo_mart.replace(audit_stamp(ranked, "computed_at", run.started_at))

    def rebuild_contributor_mart(deduplicated: DataFrame) -> None:
        activity = combine_counts_and_reach(
            daily_contributor_counts(
                contributor_events(deduplicated, settings.bot_rule)
            ),
            # Distinct counts are cheapest on the source log, where rows are clustered by date.
            daily_distinct_reach(contributor_events(staged, settings.bot_rule)),
        )
        warehouse.contributor_mart.replace(
            audit_stamp(activity, "computed_at", run.started_at)
        )

    rebuilds = settings.chosen(
        {REPOS: rebuild_repo_mart, CONTRIBUTORS: rebuild_contributor_mart}
    )
    with short_lived_scratch(warehouse.spark):
        # Deduplication is the most expensive step, so both marts share one materialized result.
        shared_events = (
            materialize_if_large(staged.drop("event_id"))
            if len(rebuilds) > 1
            else staged
        )
        run_concurrently(
            warehouse.spark, [partial(rebuild, shared_events) for rebuild in rebuilds]
        )


def refresh(
    archive: Archive,
    lake: Lake,
    warehouse: Warehouse,
    days: DayRange,
    run: Run,
    settings: MartSettings = DEFAULT_MART_SETTINGS,
) -> RefreshReport:
    """Ingest `days`, rebuild the marts from the updated raw table, and run data quality checks.

    Failed days and failed checks are reported. An exception in any stage aborts the run.
    """
    ingest_report = ShardIngest(
        archive, lake, warehouse.raw, loaded_at=run.started_at
    ).run(days)
    rebuild_marts(warehouse, warehouse.raw.read(), run, settings)
    return RefreshReport(ingest_report, check_marts(warehouse, settings.ranking))
