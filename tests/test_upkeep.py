"""Tests for reprocessing, retention, compaction and upserts, including interrupted runs."""

from datetime import date, datetime

import pytest

from forgelens import schemas
from forgelens.days import DayRange
from forgelens.jobs import raw_table
from forgelens.jobs.dominant_layout import DominantRepoStore, find_dominant_repos
from forgelens.jobs.ingest import ShardIngest
from forgelens.jobs.new_events import find_new_events
from forgelens.jobs.star_counts import (
    REJECTED_STARS,
    upsert_star_counts,
    read_star_counts,
)
from forgelens.plans.staging import standardize_events
from forgelens.sources.star_files import StarFiles
from forgelens.sources.tables import DatePartitionedTable
from tests.builders import (
    parse_utc,
    event,
    events,
    create_df,
    march,
    stopping_at,
    values,
    write_archive,
)

NOW = parse_utc("2024-04-01 06:00")


def populate_raw_table(spark, warehouse, rows):
    raw_table.import_log(warehouse.raw, create_df(spark, rows))
    return warehouse.raw


def test_merge_inserts_new_events_once_and_keeps_existing_duplicates(spark, warehouse):
    existing_event = event(id="7")
    undated_event = event(None, id=None)
    raw = populate_raw_table(
        spark, warehouse, [existing_event, existing_event, undated_event]
    )
    renamed_event = existing_event | {"repo_name": "acme/new"}
    for _ in range(2):
        raw_table.merge(
            raw,
            create_df(
                spark,
                [
                    existing_event | {"id": "007"},
                    undated_event,
                    renamed_event,
                    renamed_event,
                ],
            ),
            NOW,
        )
    assert values(raw.read(), "repo_name") == ["acme/app"] * 3 + ["acme/new"]


@pytest.mark.parametrize("budget", [0, 3, 100])
def test_find_new_events_is_independent_of_broadcast_budget(
    spark, warehouse, as_if_large, budget
):
    existing_rows = [
        event(march(1)),
        *events(3, march(2)),
        event(None),
        event(march(1), id=None),
    ]
    new_rows = [
        existing_rows[0] | {"actor_id": 2},
        event(march(2)),
        event(None),
        event(march(3)),
    ]
    raw = populate_raw_table(spark, warehouse, existing_rows)
    incoming_df = standardize_events(
        create_df(spark, existing_rows + new_rows + new_rows[1:2])
    )
    new_events_df, days = find_new_events(incoming_df, raw, budget)
    assert values(new_events_df, "event_id") == sorted(
        int(row["id"]) for row in new_rows
    )
    assert set(days) == {march(1), march(2), march(3), None}


def test_reprocess_reads_from_any_shard_and_clears_dates_missing_from_lake(
    spark, warehouse, lake, tmp_path
):
    raw = populate_raw_table(
        spark, warehouse, [event(day, id="1") for day in (*map(march, (1, 2, 3)), None)]
    )
    shards = {
        march(9): [
            event(march(2), id="2"),
            event(march(2), id="2"),
            event(march(1), id="3"),
        ]
    }
    ShardIngest(write_archive(spark, tmp_path / "archive", shards), lake).load()
    for _ in range(2):
        raw_table.reprocess(raw, lake, DayRange(march(2), march(3)), NOW)
    expected = [(None, "1"), (march(1), "1"), (march(2), "2"), (march(2), "2")]
    assert values(raw.read(), "event_date", "id") == expected


def test_reprocess_raises_when_lake_is_missing(spark, warehouse, lake):
    raw = populate_raw_table(spark, warehouse, events(1))
    with pytest.raises(FileNotFoundError):
        raw_table.reprocess(raw, lake, DayRange(march(1), march(1)), NOW)
    assert raw.read().count() == 1


@pytest.mark.parametrize("step", ["append", "drop_days"])
def test_interrupted_retention_does_not_lose_or_duplicate_rows(spark, warehouse, step):
    expired_event = event(march(1))
    raw = populate_raw_table(
        spark, warehouse, [expired_event, expired_event, event(march(2)), event(None)]
    )
    cold = warehouse.table(raw_table.COLD_EVENTS)
    with stopping_at(DatePartitionedTable, step):
        raw_table.move_to_cold_table(raw, cold, march(2))
    populate_raw_table(spark, warehouse, [expired_event])
    assert raw_table.move_to_cold_table(raw, cold, march(2)) == [march(1)]
    assert raw_table.move_to_cold_table(raw, cold, march(2)) == []
    assert values(cold.read(), "id") == [expired_event["id"]] * 3
    assert values(raw.read(), "event_date") == [None, march(2)]


@pytest.mark.parametrize(
    ("step", "call"), [("_insert", 1), ("_insert", 2), ("drop_days", 2)]
)
def test_interrupted_compaction_completes_on_retry(spark, warehouse, step, call):
    loaded_at_by_id = {"7": NOW, "07": parse_utc("2024-03-02"), "007": None}
    duplicates = [
        event(id=raw_id, loaded_at=ts) for raw_id, ts in loaded_at_by_id.items()
    ]
    raw = populate_raw_table(spark, warehouse, duplicates + [event(None, id=None)] * 2)
    with stopping_at(DatePartitionedTable, step, call):
        raw_table.compact(raw)
    raw_table.compact(raw)
    assert values(raw.read(), "id", "loaded_at") == [
        (None, None),
        ("7", datetime(2024, 3, 2)),
    ]


def test_compaction_restores_partition_lost_during_overwrite(spark, warehouse):
    rows = [event(march(1)), event(march(2))]
    raw = populate_raw_table(spark, warehouse, rows * 2)
    with stopping_at(DatePartitionedTable, "_overwrite"):
        raw_table.compact(raw, [march(1)])
    raw.drop_days([march(1)])
    raw_table.compact(raw, [march(2)])
    assert values(raw.read(), "event_date") == [march(1), march(2)]


def test_dominant_repo_is_read_from_dedicated_partitions(spark, tmp_path):
    events_df = create_df(
        spark, events(7, repo_id=1) + events(6, repo_id=2) + events(87, repo_id=None)
    )
    assert find_dominant_repos(events_df, 0.07) == [1]
    store = DominantRepoStore(spark, str(tmp_path / "store"))
    store.write(events_df, 0.07)
    assert values(store.read_repo(1), "repo_folder") == ["1"] * 7
    assert values(store.read_repo(2), "repo_folder") == ["other"] * 6


@pytest.mark.parametrize("months", [(1, 2), (2, 1, 2)])
def test_star_count_upserts_are_order_independent(spark, warehouse, tmp_path, months):
    january = [("a", 50), (" b,\n", 1), ("c", 5), (None, 3)]
    february = [("a", 7), ("a", 9), ("A", 0), ("c", -1), ("", 2), ("d", None)]
    exports = {date(2024, 1, 1): january, date(2024, 2, 1): february}
    rows = [(*row, day) for day, export in exports.items() for row in export]
    files = StarFiles(spark, str(tmp_path / "stars"))
    files.write(create_df(spark, rows, schemas.REPO_STARS))
    for month in months:
        upsert_star_counts(warehouse, files, date(2024, month, 1))
    current_counts = values(read_star_counts(warehouse), "repo_name", "stars")
    assert current_counts == [(" b,\n", 1), ("A", 0), ("a", 9), ("c", 5)]
    rejection_reasons = values(warehouse.table(REJECTED_STARS).read(), "reason")
    assert rejection_reasons == ["negative count", "no count", "no name", "no name"]
