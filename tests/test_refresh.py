"""Tests for full and incremental refreshes of the materialized marts."""

from dataclasses import replace

import pyarrow.parquet
import pytest
from pyspark.sql.functions import lit, now

from forgelens.days import DayRange
from forgelens.jobs import incremental
from forgelens.jobs.checks import check_marts
from forgelens.jobs.incremental import restage_days, update_marts
from forgelens.jobs.raw_table import import_log
from forgelens.jobs.refresh import (
    CONTRIBUTORS,
    REPOS,
    MartSettings,
    rebuild_marts,
    refresh,
)
from forgelens.plans.contributor_activity import human_vs_bot_activity
from forgelens.plans.repo_activity import most_active_repos, score_repos
from forgelens.plans.staging import Run, stage_events
from forgelens.sources.lake import Lake
from forgelens.sources.tables import DatePartitionedTable
from tests.builders import (
    events,
    list_input_files,
    create_df,
    march,
    stopping_at,
    values,
    watching,
    write_archive,
)
from tests.comparison import assert_same_rows

FIRST_RUN = Run(march(10), lookback_days=9)
NEXT_RUN = replace(FIRST_RUN, today=march(11))
HISTORY = (
    events(11, march(1))
    + events(9, march(3))
    + events(12, march(8), actor_login="robot")
)
# A duplicate, late events for an existing day and a missing day, a new day, and an expired day.
NEXT_LOAD = [HISTORY[11], *(events(1, march(day))[0] for day in (3, 4, 10, 1))]


def assert_matches_full_rebuild(
    spark, warehouse, rows, run, marts=(REPOS, CONTRIBUTORS)
):
    staged_df = stage_events(create_df(spark, rows), run)
    comparisons = {
        REPOS: (warehouse.repo_mart, most_active_repos(staged_df)),
        CONTRIBUTORS: (warehouse.contributor_mart, human_vs_bot_activity(staged_df)),
    }
    for table, expected_df in map(comparisons.get, marts):
        assert_same_rows(table.read().drop("computed_at"), expected_df)


def test_daily_mart_refresh_is_idempotent(spark, warehouse, lake, tmp_path):
    archive = write_archive(spark, tmp_path / "archive", {march(9): HISTORY})
    for _ in range(2):
        report = refresh(
            archive, lake, warehouse, DayRange(march(8), march(9)), FIRST_RUN
        )
    assert (report.ingest.status, report.findings) == ("partial", [])
    assert_matches_full_rebuild(spark, warehouse, HISTORY, FIRST_RUN)


def test_failed_stage_stops_downstream_stages(spark, warehouse, lake, tmp_path):
    archive = write_archive(spark, tmp_path / "archive", {march(9): HISTORY})
    with stopping_at(Lake, "write"):
        refresh(archive, lake, warehouse, DayRange(march(9), march(9)), FIRST_RUN)
    assert warehouse.repo_mart.days() == warehouse.contributor_mart.days() == []


def test_rebuild_drops_expired_partitions_of_selected_mart_only(spark, warehouse):
    raw_df = create_df(spark, HISTORY)
    rebuild_marts(warehouse, raw_df, FIRST_RUN)
    rebuild_marts(
        warehouse, raw_df, replace(FIRST_RUN, lookback_days=2), MartSettings([REPOS])
    )
    assert values(warehouse.repo_mart.read(), "metric_date", "pushes_7d") == [
        (march(8), 12)
    ]
    assert len(warehouse.contributor_mart.days()) == 3


def test_unknown_marts_are_rejected():
    with pytest.raises(ValueError, match="stars"):
        MartSettings(["stars"])


def test_failed_mart_checks_warn_without_raising(spark, warehouse, caplog):
    ranked_df = most_active_repos(stage_events(create_df(spark, HISTORY), FIRST_RUN))
    misranked_df = ranked_df.withColumns(
        {"activity_rank": lit(2), "computed_at": now()}
    )
    warehouse.repo_mart.replace(misranked_df)
    actual = [(finding.rule, finding.rows) for finding in check_marts(warehouse)]
    assert actual == [("ranks count from 1 without gaps", 3), ("the mart has rows", 0)]
    assert [record.levelname for record in caplog.records] == ["WARNING"] * 2


def test_updates_match_full_rebuild_without_rewriting_other_partitions(
    spark, warehouse
):
    update_marts(warehouse, create_df(spark, HISTORY), FIRST_RUN)
    mart = warehouse.contributor_mart
    files_before = list_input_files(mart.read(), "activity_date=2024-03-08")
    for _ in range(2):
        update_marts(warehouse, create_df(spark, NEXT_LOAD), NEXT_RUN)
        assert_matches_full_rebuild(spark, warehouse, HISTORY + NEXT_LOAD, NEXT_RUN)
    assert (
        list_input_files(mart.read(), "activity_date=2024-03-08")
        == files_before
        != set()
    )


def test_update_does_not_read_unaffected_staged_partitions(spark, warehouse, tmp_path):
    update_marts(warehouse, create_df(spark, HISTORY), FIRST_RUN)
    # This invalid Parquet file makes the update fail if it reads the partition.
    (tmp_path / "warehouse/staged_events/event_date=2024-03-08/trap").write_text(
        "no Parquet"
    )
    update_marts(warehouse, create_df(spark, NEXT_LOAD), NEXT_RUN)
    assert_matches_full_rebuild(spark, warehouse, HISTORY + NEXT_LOAD, NEXT_RUN)


def test_update_rescores_and_reranks_only_affected_repos_and_days(
    spark, warehouse, monkeypatch
):
    def spy(counts, rules):
        rescored_repos.extend(values(counts, "repo_name"))
        return score_repos(counts, rules)

    rescored_repos = []
    batch = events(30, march(3), repo_name="acme/lib")
    update_marts(warehouse, create_df(spark, HISTORY), FIRST_RUN)
    files_before = list_input_files(
        warehouse.repo_mart.read(), "metric_date=2024-03-08"
    )
    monkeypatch.setattr(incremental, "score_repos", spy)
    update_marts(warehouse, create_df(spark, batch), FIRST_RUN)
    assert rescored_repos == ["acme/lib"]
    assert (
        list_input_files(warehouse.repo_mart.read(), "metric_date=2024-03-08")
        == files_before
        != set()
    )
    assert_matches_full_rebuild(spark, warehouse, HISTORY + batch, FIRST_RUN)


def test_empty_batch_still_expires_old_partitions(spark, warehouse):
    update_marts(warehouse, create_df(spark, HISTORY), FIRST_RUN)
    update_marts(warehouse, create_df(spark, []), NEXT_RUN)
    assert_matches_full_rebuild(spark, warehouse, HISTORY, NEXT_RUN)


def test_restaging_removes_events_deleted_from_raw_table(spark, warehouse):
    update_marts(warehouse, create_df(spark, HISTORY), FIRST_RUN)
    repaired = HISTORY[12:]
    import_log(warehouse.raw, create_df(spark, repaired))
    restage_days(warehouse, DayRange(march(1), march(3)), FIRST_RUN)
    assert_matches_full_rebuild(spark, warehouse, repaired, FIRST_RUN)


@pytest.mark.parametrize("write", [1, 2, 3, 4])
def test_update_can_be_retried_after_failure_at_any_write(spark, warehouse, write):
    settings = MartSettings([REPOS])
    update_marts(warehouse, create_df(spark, HISTORY), FIRST_RUN, settings)
    with stopping_at(DatePartitionedTable, "_insert", write):
        update_marts(warehouse, create_df(spark, NEXT_LOAD), NEXT_RUN, settings)
    update_marts(warehouse, create_df(spark, NEXT_LOAD), NEXT_RUN, settings)
    assert_matches_full_rebuild(
        spark, warehouse, HISTORY + NEXT_LOAD, NEXT_RUN, [REPOS]
    )


def make_long_history(spark):
    """Return uniform, duplicated events over more days than cores, and a matching run context."""
    days = DayRange.ending(march(9), 2 * spark.sparkContext.defaultParallelism + 2)
    rows = [
        row
        for name in "cab"
        for day in days
        for row in events(4, day, repo_name=name) * 2
    ]
    return rows, Run(march(10), lookback_days=len(list(days)))


def test_long_history_import_and_staging_each_shuffle_once_without_range_partitioning(
    spark, warehouse, tmp_path, capsys, as_if_large
):
    rows, run = make_long_history(spark)
    rows += events(2, None)
    with watching(DatePartitionedTable, "_insert") as insert_calls:
        import_log(warehouse.raw, create_df(spark, rows))
        incremental.stage_batch(warehouse.staged, warehouse.raw.read(), run)
    assert len(insert_calls) == 2
    for *_, written_df in insert_calls:
        written_df.explain()
        plan = capsys.readouterr().out
        assert plan.count("Exchange") == 1 and "rangepartitioning" not in plan

    assert_same_rows(warehouse.raw.read().drop("event_date"), create_df(spark, rows))
    staged_df = warehouse.staged.read().drop("event_date")
    assert_same_rows(staged_df, stage_events(create_df(spark, rows), run))
    for partition_dir in tmp_path.rglob("event_date=*"):
        (file,) = partition_dir.glob("*.parquet")
        repo_names = pyarrow.parquet.ParquetFile(file).read()["repo_name"].to_pylist()
        assert repo_names == sorted(repo_names)


def test_whole_day_partitioning_is_skipped_if_it_would_overload_a_task(warehouse):
    days = list(DayRange.ending(march(9), 1000))
    assert warehouse.raw.takes_whole_days(dict.fromkeys(days, 10))
    assert not warehouse.raw.takes_whole_days(dict.fromkeys(days, 10) | {None: 20_000})
    assert not warehouse.raw.takes_whole_days(dict.fromkeys(days, 10_000_000))
    assert not warehouse.raw.takes_whole_days(dict.fromkeys(days[:900:30], 10))


def test_expiry_affecting_most_repos_skips_score_comparison(
    spark, warehouse, as_if_large
):
    repos = [f"acme/{n}" for n in range(100)]
    rows = [
        row
        for day in (1, 3)
        for n in repos
        for row in events(11, march(day), repo_name=n)
    ]
    update_marts(warehouse, create_df(spark, rows), FIRST_RUN)
    with watching(incremental, "_differing_days") as comparisons:
        update_marts(warehouse, create_df(spark, NEXT_LOAD), NEXT_RUN)
    assert not comparisons
    assert_matches_full_rebuild(spark, warehouse, rows + NEXT_LOAD, NEXT_RUN)
