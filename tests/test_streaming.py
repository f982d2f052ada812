"""Tests for streaming jobs with out-of-order events, duplicates and failures."""

from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit, pmod, xxhash64

from forgelens import schemas
from forgelens.functions.events import FORK, PULL
from forgelens.jobs.refresh import CONTRIBUTORS, MartSettings
from forgelens.plans.staging import Run
from forgelens.queries import streams
from forgelens.queries.defaults import DEFAULT_RUN
from forgelens.sources.dataset import Dataset
from forgelens.sources.tables import DatePartitionedTable
from forgelens.streaming.conversions import ForkConversions
from forgelens.streaming.hourly import HourlyActivity
from forgelens.streaming.ingest import LineIngest
from forgelens.streaming.marts import StreamingMarts
from forgelens.streaming.sessions import ContributorSessions
from forgelens.streaming.velocity import RepoVelocity
from tests.builders import (
    parse_utc,
    event,
    events,
    create_df,
    march,
    stopping_at,
    values,
)
from tests.comparison import assert_same_rows, run_sql


def replay_out_of_order(job, dataset_dir, work_dir):
    """Replay events out of order with duplicates, failing once between two writes of a batch."""
    raw_df = Dataset(job.spark, dataset_dir).raw_events()
    bucket = pmod(xxhash64(*raw_df.columns), lit(10))
    job.replay([raw_df.filter(bucket < 6)], str(work_dir))
    with stopping_at(
        DatePartitionedTable, "replace_days", error=StreamingQueryException
    ):
        job.replay([raw_df.filter(bucket > 3)], str(work_dir))
    job.start(f"{work_dir}/landing", f"{work_dir}/checkpoint").awaitTermination()


@pytest.mark.parametrize(
    ("kind", "statement"),
    [
        pytest.param(RepoVelocity, streams.STREAM_REPO_VELOCITY_SQL, id="velocity"),
        pytest.param(
            ContributorSessions, streams.STREAM_CONTRIBUTOR_SESSIONS_SQL, id="sessions"
        ),
        pytest.param(
            ForkConversions, streams.STREAM_FORK_TO_PULL_SQL, id="conversions"
        ),
    ],
)
def test_results_match_sql_after_out_of_order_replay_and_failure(
    warehouse, messy, tmp_path, kind, statement
):
    job = kind(warehouse)
    replay_out_of_order(job, messy, tmp_path)
    assert_same_rows(job.read(), run_sql(statement, messy))


def test_marts_match_sql_after_out_of_order_replay_and_failure(
    warehouse, messy, tmp_path
):
    job = StreamingMarts(warehouse, lambda: DEFAULT_RUN)
    replay_out_of_order(job, messy, tmp_path)
    for actual_df, statement in (
        (job.read(), streams.STREAM_STAGED_EVENTS_SQL),
        (warehouse.repo_mart.read(), streams.STREAM_MOST_ACTIVE_REPOS_SQL),
        (warehouse.contributor_mart.read(), streams.STREAM_HUMAN_VS_BOT_SQL),
    ):
        assert_same_rows(
            actual_df.drop("staged_at", "computed_at"), run_sql(statement, messy)
        )


def test_lookback_window_advances_with_run_date(spark, warehouse):
    first_run = Run(march(3), lookback_days=2)
    runs = iter([first_run, replace(first_run, today=march(4))])
    job = StreamingMarts(warehouse, lambda: next(runs), MartSettings([CONTRIBUTORS]))
    job.apply(create_df(spark, [event(march(1)), event(march(2))]))
    job.apply(create_df(spark, [event(march(4))]))
    assert warehouse.contributor_mart.days() == [march(2), march(4)]


def test_late_event_merges_two_sessions_across_midnight(spark, warehouse):
    job = ContributorSessions(warehouse)
    job.apply(create_df(spark, [event("2024-03-01 23:20"), event("2024-03-02 00:20")]))
    assert values(job.read(), "events") == [1, 1]
    job.apply(create_df(spark, [event("2024-03-01 23:50")]))
    assert values(job.read(), "events") == [3]


def test_multi_day_session_extends_without_reading_early_partitions(
    spark, warehouse, tmp_path
):
    job = ContributorSessions(warehouse)
    rows = [
        event(parse_utc("2024-03-01 12:00") + timedelta(minutes=30 * n))
        for n in range(48 * 6)
    ]
    job.apply(create_df(spark, rows[:200] + rows[201:]))
    assert values(job.read(), "events") == [87, 200]
    # This deliberately corrupt file would fail the batch if its partition were read.
    corrupt_file = tmp_path / "warehouse/session_pieces/event_date=2024-03-02/trap"
    corrupt_file.write_text("no Parquet")
    job.apply(create_df(spark, [rows[200]]))
    corrupt_file.unlink()
    spark.catalog.refreshTable(job.pieces.name)
    assert values(job.read(), "events") == [288]


def test_pull_request_matches_late_arriving_forks(spark, warehouse):
    job = ForkConversions(warehouse)
    job.apply(create_df(spark, [event("2024-03-10 12:00", type=PULL)]))
    fork_times = [
        "2024-03-03 11:59:59",
        "2024-03-03 12:00",
        "2024-03-09 00:00",
        "2024-03-10 12:00",
    ]
    job.apply(
        create_df(
            spark, [event(ts, id=str(n), type=FORK) for n, ts in enumerate(fork_times)]
        )
    )
    assert values(job.read(), "fork_id") == [1, 2]
    job.apply(create_df(spark, [event("2024-03-05 00:00", type=PULL)]))
    conversions = values(job.read(), "fork_id", "first_pull_at")
    assert [(fork_id, first_pull_at.day) for fork_id, first_pull_at in conversions] == [
        (0, 5),
        (1, 5),
        (2, 10),
    ]


@pytest.mark.parametrize(
    ("kind", "rows_per_date"),
    [(RepoVelocity, 4), (ContributorSessions, 1), (ForkConversions, 1)],
)
def test_handles_min_and_max_sentinel_dates(spark, warehouse, kind, rows_per_date):
    rows = [
        row
        for day in ("0001-01-01", "9999-12-31")
        for row in (
            event(f"{day} 23:40", type=FORK),
            *events(10, f"{day} 23:50", type=PULL),
        )
    ]
    job = kind(warehouse)
    job.apply(create_df(spark, rows))
    assert job.read().count() == 2 * rows_per_date


def test_hourly_job_evicts_event_state_only_after_lateness_deadline(spark, tmp_path):
    job = HourlyActivity(spark, str(tmp_path / "hourly"))
    first_event = event("2024-03-01 10:00")
    future_event = event("2024-03-25 10:00")
    batches = {
        "2024-03-02 00:00": [first_event, first_event, future_event],
        "2024-03-03 00:00": [first_event],
        "2024-03-04 10:00": [first_event],
        "2024-03-09 00:00": [first_event, first_event, future_event],
        "2024-03-10 00:00": [future_event],
    }
    eviction_counts = []
    for loaded_at, rows in batches.items():
        batch_df = create_df(
            spark, [row | {"loaded_at": parse_utc(loaded_at)} for row in rows]
        )
        batch_df.write.mode("append").parquet(f"{tmp_path}/landing")
        query = job.start(f"{tmp_path}/landing", f"{tmp_path}/checkpoint")
        query.awaitTermination()
        eviction_counts.append(query.lastProgress.stateOperators[0].numRowsRemoved)
    assert eviction_counts == [0, 0, 0, 0, 1]
    assert values(job.read(), "events", "late_rows") == [(1, 0), (1, 2)]
    assert values(job.late_rows(), "event_id") == [int(first_event["id"])] * 2


def test_hourly_batch_retry_is_idempotent(spark, tmp_path):
    job = HourlyActivity(spark, str(tmp_path / "hourly"))
    batch_df = create_df(spark, [event(), event(loaded_at=parse_utc("2024-03-09"))])
    # Fail at unpersist, which runs after both writes but before the batch commits.
    with stopping_at(type(batch_df), "unpersist", error=StreamingQueryException):
        job.replay([batch_df], str(tmp_path))
    job.start(f"{tmp_path}/landing", f"{tmp_path}/checkpoint").awaitTermination()
    assert values(job.read(), "events", "late_rows") == [(1, 1)]


def test_ingests_lines_exactly_once_and_quarantines_bad_records(spark, tmp_path):
    valid_line = '{"id": "1", "type": "PushEvent"}'
    # The malformed and invalid lines are synthetic test data.
    lines = [
        valid_line,
        valid_line[:9],
        '{"type": "WatchEvent"}',
        valid_line,
        valid_line.replace('"1"', '"x"'),
    ]
    rows = [(line_id, march(1), line) for line_id, line in enumerate(lines)]
    lines_df = create_df(spark, rows, schemas.ARCHIVE_LINE)
    job = LineIngest(spark, str(tmp_path / "lines"))
    job.replay(
        [lines_df.filter("line_id < 2"), lines_df.filter("line_id >= 2")], str(tmp_path)
    )
    job.start(f"{tmp_path}/landing", f"{tmp_path}/checkpoint").awaitTermination()
    assert values(job.read(), "line_id") == [0, 3]
    quarantined = values(job.quarantined(), "status", "line")
    assert quarantined == [("invalid", lines[4]), ("malformed", lines[1])]
