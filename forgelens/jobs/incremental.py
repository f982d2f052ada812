"""Incremental mart updates that produce the same result as a full rebuild.

The event timestamp is part of the deduplication key, so duplicates always share a date partition.
An update therefore reads events only from the partitions its batch touches. These are recomputed
even if the batch has no new events, so that a retry can complete an interrupted update.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from forgelens import schemas
from forgelens.concurrency import run_concurrently
from forgelens.jobs.new_events import append_new_events
from forgelens.jobs.refresh import (
    DEFAULT_MART_SETTINGS,
    CONTRIBUTORS,
    REPOS,
    MartSettings,
)
from forgelens.operators.joins import flag_row_presence
from forgelens.plans.contributor_activity import human_vs_bot_activity
from forgelens.plans.repo_activity import (
    top_scored_per_day,
    daily_repo_counts,
    score_repos,
)
from forgelens.plans.staging import (
    Run,
    audit_stamp,
    lookback_filter,
    stage_events,
    standardize_events,
    valid_repo_events,
    validity_flags,
    with_event_date,
)
from forgelens.scratch import (
    fits_broadcast_threshold,
    materialize,
    materialize_if_large,
    short_lived_scratch,
)
from forgelens.sources.tables import DatePartitionedTable, TableSpec
from forgelens.sources.warehouse import Warehouse

DAILY_COUNTS = TableSpec(
    "daily_repo_counts", schemas.DAILY_REPO_COUNTS, "metric_date", ("repo_name",)
)
# All rows that meet the activity threshold for ranking, not just the top ten.
SCORES = TableSpec("repo_scores", schemas.REPO_SCORES, "metric_date", ("repo_name",))


def stage_batch(
    staged: DatePartitionedTable, batch_df: DataFrame, run: Run
) -> list[date]:
    """Update the staging table with a batch of raw rows and return the affected dates."""

    def add_staging_columns(events: DataFrame) -> DataFrame:
        return with_event_date(
            validity_flags(audit_stamp(events, "staged_at", run.started_at))
        )

    events = standardize_events(lookback_filter(batch_df, run.cutoff))
    touched = append_new_events(staged, events, add_staging_columns)
    staged.drop_days(staged.days_before(run.cutoff))
    return touched


def has_state(
    warehouse: Warehouse, settings: MartSettings = DEFAULT_MART_SETTINGS
) -> bool:
    """Return whether the initial load has been applied, so later batches can omit the history."""
    required_tables = [warehouse.staged]
    if REPOS in settings.marts:
        required_tables += [warehouse.table(DAILY_COUNTS), warehouse.repo_mart]
    if CONTRIBUTORS in settings.marts:
        required_tables.append(warehouse.contributor_mart)
    return all(table.days() for table in required_tables)


def update_marts(
    warehouse: Warehouse,
    batch_df: DataFrame,
    run: Run,
    settings: MartSettings = DEFAULT_MART_SETTINGS,
) -> None:
    """Incrementally update the marts with a batch of raw rows.

    The initial batch must contain the full history. After that, the settings must not change and
    the run's cutoff may only move forward.
    """
    repo_names = lookback_filter(batch_df, run.cutoff).select("repo_name")
    _propagate_changed_days(
        warehouse,
        stage_batch(warehouse.staged, batch_df, run),
        repo_names,
        run,
        settings,
    )


def restage_days(
    warehouse: Warehouse,
    days: Iterable[date],
    run: Run,
    settings: MartSettings = DEFAULT_MART_SETTINGS,
) -> None:
    """Restage `days` from the raw table. Unlike a batch load, a repair can delete events."""
    retained_days = [day for day in days if day >= run.cutoff]
    staged = stage_events(warehouse.raw.read(retained_days), run)
    warehouse.staged.replace_days(with_event_date(staged), retained_days)
    _propagate_changed_days(warehouse, retained_days, None, run, settings)


def _propagate_changed_days(
    warehouse: Warehouse,
    touched: Collection[date],
    names: DataFrame | None,
    run: Run,
    settings: MartSettings,
) -> None:
    """Update the marts for the touched dates. `names` lists the changed repos (None if unknown)."""
    update_repo_mart = partial(_update_repo_mart, names=names)
    updates = settings.chosen(
        {REPOS: update_repo_mart, CONTRIBUTORS: _update_contributor_mart}
    )
    steps = [partial(update, warehouse, touched, run, settings) for update in updates]
    with short_lived_scratch(warehouse.spark):
        run_concurrently(warehouse.spark, steps)


def _update_contributor_mart(
    warehouse: Warehouse, touched: Collection[date], run: Run, settings: MartSettings
) -> None:
    mart = warehouse.contributor_mart
    activity = human_vs_bot_activity(warehouse.staged.read(touched), settings.bot_rule)
    mart.replace_days(audit_stamp(activity, "computed_at", run.started_at), touched)
    mart.drop_days(mart.days_before(run.cutoff))


def _update_repo_mart(
    warehouse: Warehouse,
    touched: Collection[date],
    run: Run,
    settings: MartSettings,
    names: DataFrame | None,
) -> None:
    """Recompute counts for the touched dates and rescore repos with changed or expired rows.

    A changed or expired date affects a repo's next rolling sums regardless of the gap in dates, so
    all of its daily counts are reaggregated. Counts for other repos are not shuffled or sorted.
    If expiry leaves unaffected repos in the minority, a full rescore is cheaper than skipping them.
    """
    counts = warehouse.table(DAILY_COUNTS)
    scores = warehouse.table(SCORES)
    events = valid_repo_events(warehouse.staged.read(touched))
    counts.replace_days(daily_repo_counts(events), touched)

    expired_days = counts.days_before(run.cutoff)
    if not touched and not expired_days:
        return
    is_retained = col("metric_date") >= run.cutoff
    retained_counts = counts.read().filter(is_retained)
    stored_scores = scores.read().filter(is_retained)
    rescore_all = names is None or not scores.days()
    if not rescore_all:
        names = materialize(
            names.union(counts.read(expired_days).select("repo_name")).distinct()
        )
        rescore_all = (
            bool(expired_days)
            and not fits_broadcast_threshold(retained_counts)
            and _covers_most_rows(names, retained_counts)
        )
    if rescore_all:
        updated_scores = score_repos(retained_counts, settings.ranking)
        changed_days = {*counts.days(), *scores.days(), *touched}
    else:
        affected_counts = materialize_if_large(
            retained_counts.join(names, "repo_name", "semi")
        )
        new_scores = materialize(score_repos(affected_counts, settings.ranking))
        changed_days = _differing_days(
            new_scores, stored_scores.join(names, "repo_name", "semi")
        )
        updated_scores = stored_scores.join(names, "repo_name", "anti").unionByName(
            new_scores
        )

    mart = warehouse.repo_mart
    if changed_days:
        updated_scores = materialize(
            updated_scores.filter(col("metric_date").isin(sorted(changed_days)))
        )
        ranked = audit_stamp(
            top_scored_per_day(updated_scores, settings.ranking),
            "computed_at",
            run.started_at,
        )
        # Write the mart first: until the scores are written, a retry detects the same dates.
        mart.replace_days(ranked, changed_days)
        scores.replace_days(updated_scores, changed_days)
    # Drop expired counts last: a retry needs them to identify which repos to rescore.
    for table in (mart, scores, counts):
        table.drop_days(table.days_before(run.cutoff))


def _covers_most_rows(names: DataFrame, counts: DataFrame) -> bool:
    """Estimate whether `names` matches most rows of `counts`, using a 1/16 hash sample of repos."""
    in_sample = F.hash("repo_name") % 16 == 0
    sampled_names = names.filter(in_sample).withColumn("listed", lit(True))
    joined = counts.filter(in_sample).join(sampled_names, "repo_name", "left")
    matched_count, total_count = joined.agg(count("listed"), count("*")).first()
    return 2 * matched_count > total_count


def _differing_days(new_scores: DataFrame, stored_scores: DataFrame) -> set[date]:
    flagged = flag_row_presence(
        new_scores.columns, is_fresh=new_scores, is_stored=stored_scores
    )
    changed_days = flagged.filter(col("is_fresh") != col("is_stored")).select(
        "metric_date"
    )
    return {day for (day,) in changed_days.distinct().collect()}
