"""Tests for archive shard ingestion."""

from dataclasses import replace

import pytest

from forgelens.days import DayRange
from forgelens.jobs.ingest import ShardIngest
from forgelens.plans.staging import distinct_events
from forgelens.sources.lake import Lake
from forgelens.sources.tables import DatePartitionedTable
from tests.builders import (
    event,
    events,
    list_input_files,
    march,
    stopping_at,
    values,
    write_archive,
)

DAYS = DayRange(march(1), march(4))


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    """Write an archive covering ingestion edge cases.

    Day 1 has a late-arriving event, day 2 has only untracked event types, day 3 has no shard,
    and day 5 is outside the date range.
    """
    shards = {
        march(1): [*events(4), event("2024-02-10")],
        march(2): events(2, march(2), type="WatchEvent"),
        march(4): [
            event(march(4)),
            event(march(4), public=False),
            event(None, actor_id=None),
        ],
        march(5): events(1, march(5)),
    }
    return write_archive(spark, tmp_path_factory.mktemp("archive"), shards)


@pytest.fixture
def ingest(archive, lake, warehouse):
    return ShardIngest(archive, lake, warehouse.raw)


def test_report_includes_status_for_every_day(ingest, lake):
    report = ingest.run(DAYS)
    assert [day.status for day in report.outcomes] == [
        "processed",
        "empty",
        "failed",
        "processed",
    ]
    assert report.summary() == {
        "status": "partial",
        "rows_ingested": 8,
        "days_processed": 2,
        "days_failed": 1,
        "lake_locations": [
            f"{lake.root}/date=2024-03-01",
            f"{lake.root}/date=2024-03-04",
        ],
    }
    assert values(lake.scan(), "date") == [march(1)] * 5 + [march(4)] * 3
    assert values(lake.scan(), "id") == values(ingest.raw.read(), "id")
    assert all(path.endswith(".snappy.parquet") for path in lake.scan().inputFiles())


def test_date_range_without_shards_fails(ingest):
    assert ingest.run(DayRange(march(20), march(21))).status == "failed"


@pytest.mark.parametrize(
    ("mode", "raw_rows"), [("append", 16), ("merge", 8), ("replace", 8)]
)
def test_rerun_overwrites_lake_and_applies_load_mode_to_raw_table(
    ingest, mode, raw_rows
):
    for _ in range(2):
        replace(ingest, mode=mode).run(DAYS)
    assert (ingest.lake.scan().count(), ingest.raw.read().count()) == (8, raw_rows)


def test_interrupted_run_can_be_retried(ingest):
    with stopping_at(DatePartitionedTable, "append", call=2):
        ingest.run(DAYS, days_per_step=2)
    assert ingest.raw.read().count() == 5
    ingest.run(DAYS)
    assert ingest.lake.scan().count() == 8
    assert distinct_events(ingest.raw.read()).count() == 7


def test_either_sink_can_be_disabled(ingest):
    report = replace(ingest, lake=None).run(DAYS)
    assert not ingest.lake.exists() and not report.summary()["lake_locations"]
    replace(ingest, raw=None).run(DAYS)
    assert (ingest.lake.scan().count(), ingest.raw.read().count()) == (8, 8)


def test_limit_writes_same_rows_to_both_sinks(ingest):
    report = replace(ingest, limit=4).run(DAYS)
    assert [day.rows_ingested for day in report.outcomes] == [4, 0, 0, 3]
    assert values(ingest.lake.scan(), "id") == values(ingest.raw.read(), "id")
    assert ingest.raw.read().count() == 7


def test_cleaning_drops_private_and_incomplete_events(ingest):
    assert replace(ingest, clean=True).run(DAYS).outcomes[-1].rows_ingested == 1
    assert ingest.lake.scan([march(4)]).count() == 1


def test_partition_overwrite_preserves_other_partitions(archive, lake):
    ShardIngest(archive, lake).load()
    original_files = list_input_files(lake.scan(), "date=2024-03-04")
    ShardIngest(archive, lake).load([march(1)])
    assert list_input_files(lake.scan(), "date=2024-03-04") == original_files != set()
    assert set(lake.scan([march(3), march(4)]).inputFiles()) == original_files


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_corrupt_shard_does_not_fail_other_shards(spark, tmp_path, lake, file_format):
    shards = {day: events(2, day) for day in DAYS}
    archive = write_archive(spark, tmp_path / "archive", shards, file_format)
    # Simulate a truncated file.
    (tmp_path / "archive/shard_date=2024-03-03/broken").write_text(
        '{"id": "1", "type": "Pu'
    )
    report = ShardIngest(archive, lake).run(DAYS)
    assert report.days("failed") == [march(3)]
    assert lake.scan().count() == 6


def test_json_lake_round_trip_matches_parquet(spark, tmp_path):
    row = event("2024-03-01 23:59:59.999999", repo_name=' a"b\n', actor_id=None)
    archive = write_archive(spark, tmp_path / "archive", {march(1): [row]})
    lakes = [Lake(spark, str(tmp_path / fmt), fmt) for fmt in ("parquet", "json")]
    for lake in lakes:
        ShardIngest(archive, lake).load()
    assert lakes[0].scan().collect() == lakes[1].scan().collect()


@pytest.mark.parametrize("wrong", [{"mode": "upsert"}, {"limit": -1}])
def test_invalid_parameters_are_rejected(archive, wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        ShardIngest(archive, **wrong)
