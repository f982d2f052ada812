"""Data quality checks for the raw log and stored marts. Violations warn but never fail a run."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, isnotnull, row_number

from forgelens.concurrency import run_concurrently
from forgelens.functions.accounts import CONTRIBUTOR_TYPES
from forgelens.plans.audits import quality_report
from forgelens.plans.contributor_activity import DISTINCT_COUNT_COLUMNS, TYPE_COUNTS
from forgelens.plans.repo_activity import (
    DEFAULT_RANKING_RULES,
    REPO_DAY_KEYS,
    SCORED_TYPES,
    RankingRules,
)
from forgelens.scratch import materialize
from forgelens.sources.tables import DatePartitionedTable
from forgelens.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RuleViolation:
    """A data quality rule that a table violates, with the number of failing rows."""

    table: str
    rule: str
    rows: int


def _is_unique(key_columns: Sequence[str]) -> Column:
    return F.count("*").over(Window.partitionBy(*key_columns)) == 1


def _repo_mart_rules(rules: RankingRules) -> dict[str, Column]:
    rank = col("activity_rank")
    score = col("weighted_activity_score")
    rank_window = Window.partitionBy("metric_date").orderBy(rank)
    return {
        "date and name are present": isnotnull("metric_date") & isnotnull("repo_name"),
        "the key is unique": _is_unique(REPO_DAY_KEYS),
        "ranks count from 1 without gaps": rank == row_number().over(rank_window),
        "the list is not too long": rank <= rules.top_k,
        "scores fall with rank": score <= F.min(score).over(rank_window),
        "the score follows from the counts": score
        == rules.weights.of_counts(**{name: f"{name}_7d" for name in SCORED_TYPES}),
        "the repository is active enough": col("total_activities_7d")
        > rules.min_activity,
        "the normalized score is a share": col("activity_score_normalized").between(
            0, 1
        ),
    }


def _contributor_mart_rules() -> dict[str, Column]:
    total_events = col("total_events")
    return {
        "the date is present": isnotnull("activity_date"),
        "the key is unique": _is_unique(["activity_date", "contributor_type"]),
        "the contributor type is known": col("contributor_type").isin(
            *CONTRIBUTOR_TYPES
        ),
        "the types fit within the total": sum(map(col, TYPE_COUNTS)) <= total_events,
        "distinct counts fit within the total": greatest(*DISTINCT_COUNT_COLUMNS)
        <= total_events,
    }


def _find_violations(
    table: DatePartitionedTable, rules: Mapping[str, Column]
) -> list[RuleViolation]:
    """Evaluate all rules in a single pass. A null result counts as a violation."""
    violation_flags = table.read().select(
        *[(~rule.eqNullSafe(True)).alias(n) for n, rule in rules.items()]
    )
    count_exprs = [count_if(name).alias(name) for name in rules]
    counts = violation_flags.agg(F.count("*").alias("rows"), *count_exprs).first()
    if counts["rows"] == 0:
        return [RuleViolation(table.spec.name, "the mart has rows", 0)]
    return [
        RuleViolation(table.spec.name, name, counts[name])
        for name in rules
        if counts[name]
    ]


def check_marts(
    warehouse: Warehouse, rules: RankingRules = DEFAULT_RANKING_RULES
) -> list[RuleViolation]:
    """Validate both stored marts and return the violations, logging a warning for each."""
    checks = [
        partial(_find_violations, warehouse.repo_mart, _repo_mart_rules(rules)),
        partial(
            _find_violations, warehouse.contributor_mart, _contributor_mart_rules()
        ),
    ]
    violations = [
        violation
        for result in run_concurrently(warehouse.spark, checks)
        for violation in result
    ]
    for violation in violations:
        log.warning(
            "%s fails '%s' (%d rows)", violation.table, violation.rule, violation.rows
        )
    return violations


def check_raw(raw_events: DataFrame) -> DataFrame:
    """Return a single-row data quality report for raw events, logging any issues as a warning."""
    report = materialize(quality_report(raw_events))
    counts = report.first().asDict()
    total_rows = counts.pop("total_rows")
    if issue_summary := ", ".join(
        f"{count} {name}" for name, count in counts.items() if count
    ):
        log.warning("among %d raw rows: %s", total_rows, issue_summary)
    return report
