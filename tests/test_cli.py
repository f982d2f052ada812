"""Tests for the command-line interface."""

import gzip
import json

import pytest

from forgelens import schemas
from forgelens.cli import main, parse_arguments
from forgelens.days import DayRange
from forgelens.jobs.star_counts import read_star_counts
from forgelens.queries.catalog import QUERIES
from tests.builders import parse_utc, events, create_df, march, values, write_archive
from tests.comparison import assert_same_rows

COMMON_ARGS = "--archive a --lake l --warehouse w --today 20240310"


@pytest.fixture
def run(spark, capsys):
    def run_command(command_line, exit_code=0):
        assert main([*command_line.split(), "--today", "20240303"]) == exit_code
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def store(warehouse):
    return f"--warehouse {warehouse.root}"


@pytest.fixture
def source(spark, tmp_path, lake):
    shards = {day: events(11, day) for day in (march(1), march(2))}
    return f"--archive {write_archive(spark, tmp_path / 'archive', shards).root} --lake {lake.root}"


@pytest.mark.parametrize(("command", "first"), [("refresh", 3), ("ingest", 9)])
def test_default_ranges_end_today(command, first):
    assert parse_arguments(f"{command} {COMMON_ARGS}".split()).days == DayRange(
        march(first), march(10)
    )


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        (f"refresh {COMMON_ARGS} -s 20240230", "not a real date"),
        (f"refresh {COMMON_ARGS} -s 2024-03-01", "not a real date"),
        (f"refresh {COMMON_ARGS} -s 20240302 -e 20240301", "after the end"),
        (f"ingest {COMMON_ARGS} --limit -1", "not a whole number"),
        (f"ingest {COMMON_ARGS} --mode replace --days-per-step 2", "one step"),
        ("build --warehouse w --top-k 0", "at least 1"),
        ("dashboard --warehouse w --trend-days-back 91", "7 to 90"),
        ("panel top_five --warehouse w --days-back 31", "1 to 30"),
        ("panel activity_pivot --warehouse w --days-back 6", "7 to 90"),
        ("query leaderboard --data d --set board_days_back=0", "1 to 30"),
        ("query leaderboard --data d --set board_days_back", "NAME=VALUE"),
        ("query nothing --data d", "invalid choice"),
        ("query repo_recent_activity --data d --set owner=acme", "repo_name"),
        ("query raw_preview --data d --set since=soon", "not a real date"),
    ],
)
def test_invalid_arguments_are_rejected(capsys, line, complaint):
    with pytest.raises(SystemExit) as exc_info:
        parse_arguments(line.split())
    assert exc_info.value.code == 2
    assert complaint in capsys.readouterr().err


def test_query_parameters_can_be_set():
    command_line = "query repo_recent_activity --data d --today 20240310 --set repo_name=a/b days=14"
    expected = {"repo_name": "a/b", "today": march(10), "days": 14}
    assert parse_arguments(command_line.split()).parameters == expected


def test_grouped_query_parameters_can_be_set():
    command_line = "query leaderboard --data d --set board_days_back=3 lookback_days=14"
    view = parse_arguments(command_line.split()).parameters["view"]
    assert (view.board_days_back, view.trend_days_back, view.lookback_days) == (
        3,
        30,
        14,
    )
    command_line = "query ingest_range --data d --set first=20240301 last=20240302"
    assert parse_arguments(command_line.split()).parameters == {
        "days": DayRange(march(1), march(2))
    }


def test_list_prints_all_query_names(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


def test_daily_refresh_populates_dashboard(run, source, store, warehouse):
    summary = json.loads(run(f"refresh {source} {store} -s 20240301"))
    assert (summary["status"], summary["rows_ingested"], summary["findings"]) == (
        "partial",
        22,
        [],
    )
    assert "acme/app" in run(f"dashboard {store}")
    run(f"build {store} --lookback-days 1 --marts contributors")
    assert warehouse.contributor_mart.days() == [march(2)]


@pytest.mark.parametrize(
    "command", ["ingest -s 20240303", "refresh -s 20240303", "nightly"]
)
def test_run_fails_when_all_shards_are_missing(
    run, spark, store, lake, tmp_path, command
):
    archive = write_archive(spark, tmp_path / "archive", {march(1): events(1)})
    command_line = f"{command} --archive {archive.root} --lake {lake.root} {store}"
    assert json.loads(run(command_line, exit_code=1))["days_failed"] == 1


def test_incremental_update_matches_full_rebuild_regardless_of_load_time(
    run, spark, store, warehouse, tmp_path
):
    def import_events(day, loaded_at):
        create_df(spark, events(11, march(day), loaded_at=loaded_at)).write.parquet(
            f"{tmp_path}/{day}"
        )
        run(f"import {store} --log {tmp_path}/{day}")

    def run_and_collect_marts(command):
        run(f"{command} {store}")
        marts = warehouse.repo_mart, warehouse.contributor_mart
        return [mart.read().drop("computed_at").toArrow() for mart in marts]

    import_events(1, parse_utc("2024-03-01 23:00"))
    run(f"update {store}")
    import_events(2, parse_utc("2024-03-02 23:00"))
    import_events(3, None)
    updated_marts = run_and_collect_marts("update")
    assert sorted(updated_marts[0]["pushes_7d"].to_pylist()) == [11, 22, 33]
    for actual, expected in zip(
        updated_marts, run_and_collect_marts("build"), strict=True
    ):
        assert_same_rows(actual, expected)


def test_individual_panels_read_only_stored_marts(
    run, source, store, warehouse, tmp_path
):
    assert "0.0" in run(f"panel automation_share {store}")
    run(f"refresh {source} {store} -s 20240301")
    # Add an invalid Parquet file so that any panel scanning the raw table fails.
    (tmp_path / "warehouse/raw_events/event_date=2024-03-01/trap").write_text(
        "no Parquet"
    )
    assert "|11 " in run(f"panel top_five {store} --days-back 2")
    assert "|11 " in run(
        f"query top_five --data {warehouse.root} --set board_days_back=2"
    )
    assert "|22 " in run(f"query contributor_totals --data {warehouse.root}")


def test_incremental_updates_include_each_ingest(run, source, store, warehouse):
    for day in ("20240301", "20240302"):
        run(f"ingest {source} {store} -s {day} -e {day}")
        run(f"update {store}")
    assert values(warehouse.repo_mart.read(), "pushes_7d") == [11, 22]
    warehouse.raw.drop_days([march(1)])
    run(f"restage {store} -s 20240301 -e 20240301")
    assert values(warehouse.repo_mart.read(), "metric_date", "pushes_7d") == [
        (march(2), 11)
    ]


def test_restage_requires_prior_update(run, store):
    with pytest.raises(SystemExit, match="build"):
        run(f"restage {store} -s 20240301 -e 20240301")


def test_raw_table_maintenance_commands(run, source, store, warehouse, lake):
    for _ in range(2):
        run(f"ingest {source} {store} -s 20240301")
    assert json.loads(run(f"check {store}"))["raw"]["duplicate_rows"] == 22
    run(f"compact {store} -s 20240301")
    assert warehouse.raw.read().count() == 33
    run(f"reprocess {store} --lake {lake.root} -s 20240302 -e 20240302")
    assert json.loads(run(f"retire {store} --lookback-days 1")) == {
        "moved": ["2024-03-01"]
    }
    assert warehouse.raw.read().count() == 11


def test_lines_are_ingested(run, spark, tmp_path, lake):
    lines = [(1, march(1), '{"type": "PushEvent"}'), (2, march(1), None)]
    create_df(spark, lines, schemas.ARCHIVE_LINE).write.parquet(f"{tmp_path}/lines")
    sink_args = f"--lake {lake.root} --quarantine {tmp_path}/bad"
    assert "malformed" in run(f"ingest-lines --lines {tmp_path}/lines {sink_args}")
    assert lake.scan().count() == 1


def test_malformed_line_is_quarantined_and_corrupt_file_fails_its_day(
    run, spark, store, lake, tmp_path
):
    # The malformed line and the truncated file are synthetic test data.
    jsonl = b'{"id": "1", "type": "PushEvent"}\r\n{"id": "2", "ty\n\n{"type": "WatchEvent"}\n'
    gzipped = gzip.compress(jsonl)
    files = {
        "01/a.json.gz": gzipped,
        "01/b.json": jsonl,
        "02/a.json.gz": gzipped[:-20],
        "03/a": b"",
    }
    for name, content in files.items():
        path = tmp_path / f"files/date=2024-03-{name}"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    path_args = f"--files {tmp_path}/files --lake {lake.root} --quarantine {tmp_path}/bad {store}"
    report = json.loads(run(f"ingest-files {path_args}"))
    assert (report["status"], report["failed"]) == ("partial", ["2024-03-02"])
    assert list(report["days"][0].values()) == ["2024-03-01", 8, 2, 2, 4, 0, 1]
    assert spark.read.parquet(f"{tmp_path}/warehouse/raw_events").count() == 2
    source_files = values(
        spark.read.parquet(f"{tmp_path}/bad").filter("line <> ''"), "source_file"
    )
    assert [uri.rsplit("/", 1)[1] for uri in source_files] == ["a.json.gz", "b.json"]


def test_star_exports_are_merged(run, store, warehouse, tmp_path):
    export_dir = tmp_path / "stars/fetched_on=2024-03-01"
    export_dir.mkdir(parents=True)
    (export_dir / "stars.csv").write_text(
        "repo_name,stars\nacme/app,12\nacme/lib,many\n"
    )
    run(f"stars {store} --exports {export_dir.parent}")
    assert values(read_star_counts(warehouse), "repo_name", "stars") == [
        ("acme/app", 12)
    ]


def test_stream_stops_after_processing_available_data(
    run, spark, store, warehouse, tmp_path
):
    create_df(spark, events(3)).write.parquet(f"{tmp_path}/landing")
    run(
        f"stream marts {store} --landing {tmp_path}/landing --checkpoint {tmp_path}/progress"
    )
    assert values(warehouse.contributor_mart.read(), "total_events") == [3]


def test_query_writes_result_to_output_path(run, spark, small, tmp_path):
    run(f"query raw_preview --data {small} --output {tmp_path}/preview")
    assert spark.read.parquet(f"{tmp_path}/preview").count() == 10


@pytest.mark.parametrize("name", ["leaderboard", "top_repos_per_day", "raw_preview"])
def test_imported_log_is_queried_as_of_today(
    run, spark, store, warehouse, tmp_path, name
):
    create_df(spark, events(11, "2024-01-01") + events(1, march(2))).write.parquet(
        f"{tmp_path}/log"
    )
    run(f"import {store} --log {tmp_path}/log")
    assert "acme/app" in run(f"query {name} --data {warehouse.root}")
