"""Tests for the nightly job and incremental updates from the raw table."""

import pytest

from forgelens.jobs import nightly
from forgelens.jobs.follow_raw import APPLIED_FILES, get_applied_days, follow_raw_table
from forgelens.jobs.nightly import RUN_LOG, ingest_pending_shards
from forgelens.jobs.raw_table import import_log
from forgelens.plans.staging import Run
from forgelens.queries.audits import daily_activity
from tests.builders import events, create_df, march, stopping_at, values, write_archive


@pytest.fixture
def run_on(spark, warehouse, lake, tmp_path):
    def run(today, new_shards):
        shards = {
            march(day): events(11, march(day), **attrs)
            for day, attrs in new_shards.items()
        }
        archive = write_archive(spark, tmp_path / "archive", shards)
        return ingest_pending_shards(archive, lake, warehouse, Run(march(today)))

    return run


def read_run_log(warehouse):
    log_df = (
        warehouse.table(RUN_LOG)
        .read()
        .selectExpr("day(run_date) a", "day(shard_date) b", "*")
    )
    return values(log_df, "a", "b", "status", "top_score", "day_events")


def test_backfills_missed_and_failed_runs(run_on, warehouse, tmp_path):
    assert run_on(2, {1: {}}).status == "success"
    # This invalid Parquet file makes later runs fail if they read the partition.
    (tmp_path / "warehouse/staged_events/event_date=2024-03-01/trap").write_text(
        "no Parquet"
    )
    assert run_on(5, {2: {"type": "WatchEvent"}, 4: {}}).status == "partial"
    assert run_on(5, {}).status == "failed"
    assert run_on(6, {3: {}, 5: {}}).status == "success"
    assert run_on(6, {}).outcomes == []
    assert read_run_log(warehouse) == [
        (2, 1, "processed", 11, 11),
        (5, 2, "empty", None, 0),
        (5, 3, "failed", None, 0),
        (5, 4, "processed", 22, 11),
        (6, 3, "processed", 22, 11),
        (6, 5, "processed", 44, 11),
    ]


def test_interrupted_first_run_recovers_without_data_loss_or_double_counting(
    run_on, warehouse
):
    with stopping_at(nightly, "follow_raw_table"):
        run_on(2, {1: {}})
    run_on(3, {2: {}})
    assert warehouse.raw.read().count() == 33
    assert read_run_log(warehouse)[1:] == [
        (3, 1, "processed", 11, 11),
        (3, 2, "processed", 22, 11),
    ]


def test_update_propagates_raw_table_deletes(spark, warehouse):
    import_log(
        warehouse.raw, create_df(spark, events(11, march(1)) + events(12, march(2)))
    )
    follow_raw_table(warehouse, Run(march(3)))
    warehouse.raw.drop_days([march(1)])
    follow_raw_table(warehouse, Run(march(3)))
    assert values(warehouse.repo_mart.read(), "pushes_7d") == [12]
    assert warehouse.contributor_mart.days() == [march(2)]


def test_daily_counts_use_staged_partitions_only_if_raw_is_unchanged(spark, warehouse):
    rows = [row for day in (1, 2, 3) for row in events(day, march(day))]
    import_log(warehouse.raw, create_df(spark, rows * 2 + events(1, march(2), id=None)))
    follow_raw_table(warehouse, Run(march(4), lookback_days=2))
    import_log(warehouse.raw, create_df(spark, events(1, march(3))))
    assert get_applied_days(
        warehouse.raw.read(), warehouse.table(APPLIED_FILES).read()
    ) == {march(2)}
    assert values(daily_activity(spark, warehouse.root), "events") == [1, 2, 4]
