"""Command-line interface. Every command validates its arguments before starting Spark."""

from __future__ import annotations

import argparse
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from forgelens import schemas
from forgelens.days import DayRange, parse_day, utc_now
from forgelens.jobs import raw_table, star_counts
from forgelens.jobs.checks import check_marts, check_raw
from forgelens.jobs.follow_raw import follow_raw_table
from forgelens.jobs.incremental import has_state, restage_days
from forgelens.jobs.ingest import FAILED, ShardIngest, ingest_lines
from forgelens.jobs.json_files import FileIngest
from forgelens.jobs.nightly import ingest_pending_shards
from forgelens.jobs.refresh import MARTS, MartSettings, rebuild_marts, refresh
from forgelens.plans import dashboard
from forgelens.plans.repo_activity import DEFAULT_RANKING_RULES, RankingRules
from forgelens.plans.staging import LOOKBACK_DAYS, Run
from forgelens.queries.catalog import QUERIES
from forgelens.session import build_session
from forgelens.sources.archive import Archive
from forgelens.sources.lake import Lake
from forgelens.sources.star_files import StarFiles
from forgelens.sources.warehouse import Warehouse
from forgelens.streaming.conversions import ForkConversions
from forgelens.streaming.hourly import HourlyActivity
from forgelens.streaming.ingest import LineIngest
from forgelens.streaming.marts import StreamingMarts
from forgelens.streaming.runner import StreamJob
from forgelens.streaming.sessions import ContributorSessions
from forgelens.streaming.velocity import RepoVelocity

Command = Callable[[SparkSession, Namespace], int | None]

MAX_DISPLAY_ROWS = 200
STREAM_JOBS: dict[str, Callable[[Warehouse, Namespace], StreamJob]] = {
    "lines": lambda warehouse, _: LineIngest(
        warehouse.spark, f"{warehouse.root}/streamed_lines"
    ),
    "marts": lambda warehouse, args: StreamingMarts(warehouse, args.clock),
    "hourly": lambda warehouse, _: HourlyActivity(
        warehouse.spark, f"{warehouse.root}/hourly"
    ),
    "velocity": lambda warehouse, _: RepoVelocity(warehouse),
    "sessions": lambda warehouse, _: ContributorSessions(warehouse),
    "conversions": lambda warehouse, _: ForkConversions(warehouse),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = parse_arguments(argv)
    if args.command is None:
        for name, query in QUERIES.items():
            print(f"{name:32} {query.purpose}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("forgelens").setLevel(logging.INFO)
    return args.command(build_session(args.master), args) or 0


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    """Parse the arguments into validated job parameters, exiting if any are invalid."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        if "today" in args:
            args.clock = partial(Run, args.today) if args.today else Run
            args.today = args.clock().today
        if "days_back" in args:
            end = args.end or args.today
            args.days = DayRange(
                args.start or args.today - timedelta(args.days_back), end
            )
        elif "start" in args and (args.start or args.end):
            args.days = DayRange(args.start or args.end, args.end or args.start)
        if "mode" in args and args.mode == "replace" and args.days_per_step:
            raise ValueError(
                "--mode replace loads in one step and takes no --days-per-step"
            )
        if "lookback_days" in args:
            args.run = Run(args.today, args.lookback_days)
        if "marts" in args:
            rules = RankingRules(min_activity=args.min_activity, top_k=args.top_k)
            args.settings = MartSettings(args.marts, rules)
        if "board_days_back" in args:
            args.view = dashboard.View(
                args.today, args.board_days_back, args.trend_days_back
            )
        if "panel" in args:
            args.view = _get_panel_view(args.panel, args.today, args.shown_days_back)
        if "assignments" in args:
            args.parameters = QUERIES[args.name].parameters(
                args.today, dict(args.assignments)
            )
    except ValueError as error:
        parser.error(str(error))
    return args


def _get_panel_view(panel: str, today: date, days_back: int | None) -> dashboard.View:
    if days_back is None:
        return dashboard.View(today)
    if panel in dashboard.LEADERBOARD_PANELS:
        return dashboard.View(today, board_days_back=days_back)
    if panel in dashboard.TREND_PANELS:
        return dashboard.View(today, trend_days_back=days_back)
    raise ValueError(f"{panel} takes no --days-back")


def _get_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.database)


def _print_json(summary: object) -> None:
    print(json.dumps(summary, indent=2, default=str))


def _show_dataframe(title: str, df: DataFrame) -> None:
    print(title)
    df.show(MAX_DISPLAY_ROWS, truncate=False)


def _run_refresh(spark: SparkSession, args: Namespace) -> int:
    """Ingest a range of shards, then rebuild and check the marts. Fails if no shard is readable."""
    archive = Archive(spark, args.archive, args.archive_format)
    lake = Lake(spark, args.lake)
    report = refresh(
        archive, lake, _get_warehouse(spark, args), args.days, args.run, args.settings
    )
    _print_json(
        {**report.ingest.summary(), "findings": list(map(asdict, report.findings))}
    )
    return int(report.ingest.status == FAILED)


def _run_nightly(spark: SparkSession, args: Namespace) -> int:
    """Ingest all pending shards and update the marts. Fails if every shard fails."""
    archive = Archive(spark, args.archive, args.archive_format)
    lake = Lake(spark, args.lake)
    report = ingest_pending_shards(
        archive, lake, _get_warehouse(spark, args), args.run, args.since, args.settings
    )
    _print_json(report.summary())
    return int(report.status == FAILED)


def _run_ingest(spark: SparkSession, args: Namespace) -> int:
    """Copy a range of shards to the lake and the raw table. Fails if no shard is readable."""
    report = ShardIngest(
        Archive(spark, args.archive, args.archive_format),
        lake=Lake(spark, args.lake) if args.lake else None,
        raw=_get_warehouse(spark, args).raw if args.warehouse else None,
        mode=args.mode,
        limit=args.limit,
        clean=args.clean,
    ).run(args.days, args.days_per_step)
    _print_json(report.summary())
    return int(report.status == FAILED)


def _run_ingest_lines(spark: SparkSession, args: Namespace) -> None:
    """Load numbered JSON lines into the lake and quarantine invalid ones."""
    lines = spark.read.schema(schemas.ARCHIVE_LINE).parquet(args.lines)
    validated = ingest_lines(lines, Lake(spark, args.lake), args.quarantine)
    _show_dataframe(
        "lines", validated.groupBy("shard_date", "status").count().orderBy("shard_date")
    )


def _run_ingest_files(spark: SparkSession, args: Namespace) -> int:
    """Load date-partitioned JSON Lines and quarantine invalid lines. Fails if every day fails."""
    lake = Lake(spark, args.lake)
    raw = _get_warehouse(spark, args).raw
    ingest = FileIngest(args.files, lake, raw, args.quarantine)
    report = ingest.run(args.days)
    daily_stats = [
        row.asDict() for row in ingest.account(report).orderBy("shard_date").collect()
    ]
    _print_json(
        {**report.summary(), "failed": report.days(FAILED), "days": daily_stats}
    )
    return int(report.status == FAILED)


def _run_import(spark: SparkSession, args: Namespace) -> None:
    """Import an existing raw event log from Parquet into the raw table."""
    raw_events = spark.read.schema(schemas.RAW_EVENT).parquet(args.log)
    raw_table.import_log(_get_warehouse(spark, args).raw, raw_events)


def _run_build(spark: SparkSession, args: Namespace) -> None:
    """Fully rebuild the marts from the raw table, without ingesting."""
    warehouse = _get_warehouse(spark, args)
    rebuild_marts(warehouse, warehouse.raw.read(), args.run, args.settings)


def _run_update(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the marts with all raw table changes since their last update."""
    follow_raw_table(_get_warehouse(spark, args), args.run, args.settings)


def _run_restage(spark: SparkSession, args: Namespace) -> None:
    """Recompute incrementally maintained marts for a repaired date range of the raw table."""
    warehouse = _get_warehouse(spark, args)
    if not has_state(warehouse, args.settings):
        raise SystemExit("these marts are not kept by updates; use the build command")
    restage_days(warehouse, args.days, args.run, args.settings)


def _run_check(spark: SparkSession, args: Namespace) -> None:
    """Run data quality checks on the raw table and stored marts. Violations are only warnings."""
    warehouse = _get_warehouse(spark, args)
    raw_metrics = check_raw(warehouse.raw.read()).first().asDict()
    violations = check_marts(warehouse, args.settings.ranking)
    _print_json({"raw": raw_metrics, "findings": list(map(asdict, violations))})


def _run_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Print the dashboard panels from the stored marts."""
    warehouse = _get_warehouse(spark, args)
    marts = warehouse.repo_mart.read(), warehouse.contributor_mart.read()
    for title, panel_df in dashboard.build_panels(*marts, args.view).items():
        _show_dataframe(title, panel_df)


def _run_panel(spark: SparkSession, args: Namespace) -> None:
    """Print a single dashboard panel from the stored marts."""
    warehouse = _get_warehouse(spark, args)
    marts = warehouse.repo_mart.read(), warehouse.contributor_mart.read()
    _show_dataframe(args.panel, dashboard.panel(args.panel, *marts, args.view))


def _run_reprocess(spark: SparkSession, args: Namespace) -> None:
    """Reload a range of event dates from the lake into the raw table."""
    raw_table.reprocess(
        _get_warehouse(spark, args).raw, Lake(spark, args.lake), args.days, utc_now()
    )


def _run_compact(spark: SparkSession, args: Namespace) -> None:
    """Compact and deduplicate the raw table, optionally limited to a date range."""
    raw_table.compact(
        _get_warehouse(spark, args).raw, list(args.days) if args.days else None
    )


def _run_retire(spark: SparkSession, args: Namespace) -> None:
    """Move raw partitions older than the lookback window to the cold table."""
    warehouse = _get_warehouse(spark, args)
    cold_store = Warehouse(spark, args.cold_store) if args.cold_store else warehouse
    _print_json(
        {
            "moved": raw_table.move_to_cold_table(
                warehouse.raw, cold_store.table(raw_table.COLD_EVENTS), args.run.cutoff
            )
        }
    )


def _run_stars(spark: SparkSession, args: Namespace) -> None:
    """Upsert star counts from CSV exports into the table of current counts."""
    warehouse = _get_warehouse(spark, args)
    files = StarFiles(spark, args.exports)
    for fetched_on in args.fetched_on or files.fetch_dates():
        star_counts.upsert_star_counts(warehouse, files, fetched_on)


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job over Parquet files arriving in a landing directory."""
    job = STREAM_JOBS[args.job](_get_warehouse(spark, args), args)
    job.start(
        args.landing, args.checkpoint, args.interval, args.max_batch_bytes
    ).awaitTermination()


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a dataset directory and print or write the result."""
    result_df = QUERIES[args.name].run(spark, args.data, **args.parameters)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        _show_dataframe(args.name, result_df)


def _parse_date_arg(text: str) -> date:
    try:
        return parse_day(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from None


def _parse_count_arg(text: str) -> int:
    if not text.isdecimal():
        raise argparse.ArgumentTypeError(f"{text!r} is not a whole number")
    return int(text)


def _parse_key_value_arg(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not written as NAME=VALUE")
    return name, value


def _add_warehouse_options(parser: ArgumentParser, required: bool = True) -> None:
    parser.add_argument("--warehouse", required=required, help="folder of the tables")
    parser.add_argument("--database", help="their database in the catalog")


def _add_date_range_options(parser: ArgumentParser, required: bool = False) -> None:
    parser.add_argument(
        "-s",
        "--start",
        type=_parse_date_arg,
        required=required,
        help="first day, YYYYMMDD",
    )
    parser.add_argument(
        "-e",
        "--end",
        type=_parse_date_arg,
        required=required,
        help="last day, YYYYMMDD",
    )


def _add_archive_options(parser: ArgumentParser) -> None:
    parser.add_argument("--archive", required=True, help="folder of the day shards")
    parser.add_argument(
        "--archive-format", choices=["parquet", "json"], default="parquet"
    )


def _add_shard_options(parser: ArgumentParser, days_back: int) -> None:
    _add_archive_options(parser)
    _add_date_range_options(parser)
    parser.add_argument(
        "--days-back",
        type=_parse_count_arg,
        default=days_back,
        help="start, if none is given (%(default)s)",
    )


def _add_lookback_option(parser: ArgumentParser) -> None:
    parser.add_argument("--lookback-days", type=_parse_count_arg, default=LOOKBACK_DAYS)


def _add_mart_options(parser: ArgumentParser) -> None:
    _add_warehouse_options(parser)
    _add_lookback_option(parser)
    parser.add_argument("--marts", nargs="+", choices=MARTS, default=MARTS)
    parser.add_argument(
        "--min-activity",
        type=_parse_count_arg,
        default=DEFAULT_RANKING_RULES.min_activity,
    )
    parser.add_argument(
        "--top-k", type=_parse_count_arg, default=DEFAULT_RANKING_RULES.top_k
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "forgelens", description="Activity analytics for a public event log."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="List the ready-made queries.").set_defaults(
        command=None
    )

    def add_command(name: str, command: Command) -> ArgumentParser:
        sub = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        sub.add_argument(
            "--master", help="Spark master; leave it out under spark-submit"
        )
        sub.add_argument(
            "--today",
            type=_parse_date_arg,
            help="YYYYMMDD; the current UTC date by default",
        )
        sub.set_defaults(command=command, days=None)
        return sub

    sub = add_command("refresh", _run_refresh)
    _add_shard_options(sub, days_back=7)
    sub.add_argument("--lake", required=True, help="folder of the audit copy")
    _add_mart_options(sub)

    sub = add_command("nightly", _run_nightly)
    _add_archive_options(sub)
    sub.add_argument("--lake", required=True, help="folder of the audit copy")
    sub.add_argument(
        "--since", type=_parse_date_arg, help="first shard; the run log remembers it"
    )
    _add_mart_options(sub)

    sub = add_command("ingest", _run_ingest)
    _add_shard_options(sub, days_back=1)
    sub.add_argument("--lake", help="folder of the audit copy")
    _add_warehouse_options(sub, required=False)
    sub.add_argument("--mode", choices=raw_table.LOAD_MODES, default="append")
    sub.add_argument(
        "--limit", type=_parse_count_arg, help="most events to keep of a shard"
    )
    sub.add_argument(
        "--clean", action="store_true", help="keep only complete, public events"
    )
    sub.add_argument(
        "--days-per-step", type=_parse_count_arg, help="store a long range in steps"
    )

    sub = add_command("ingest-lines", _run_ingest_lines)
    sub.add_argument(
        "--lines", required=True, help="Parquet with line_id, shard_date and line"
    )
    sub.add_argument("--lake", required=True, help="folder of the audit copy")
    sub.add_argument("--quarantine", required=True, help="folder for the bad lines")

    sub = add_command("ingest-files", _run_ingest_files)
    sub.add_argument("--files", required=True, help="folder of date=YYYY-MM-DD folders")
    sub.add_argument("--lake", required=True, help="folder of the audit copy")
    sub.add_argument("--quarantine", required=True, help="folder for the bad lines")
    _add_warehouse_options(sub)
    _add_date_range_options(sub)

    sub = add_command("import", _run_import)
    sub.add_argument(
        "--log", required=True, help="Parquet with the columns of raw_events"
    )
    _add_warehouse_options(sub)

    _add_mart_options(add_command("build", _run_build))

    _add_mart_options(add_command("update", _run_update))

    sub = add_command("restage", _run_restage)
    _add_mart_options(sub)
    _add_date_range_options(sub, required=True)

    _add_mart_options(add_command("check", _run_check))

    sub = add_command("dashboard", _run_dashboard)
    _add_warehouse_options(sub)
    sub.add_argument(
        "--board-days-back",
        type=_parse_count_arg,
        default=dashboard.View.board_days_back,
    )
    sub.add_argument(
        "--trend-days-back",
        type=_parse_count_arg,
        default=dashboard.View.trend_days_back,
    )

    sub = add_command("panel", _run_panel)
    sub.add_argument("panel", choices=dashboard.PANELS)
    _add_warehouse_options(sub)
    sub.add_argument(
        "--days-back",
        dest="shown_days_back",
        type=_parse_count_arg,
        help="1 to 30 for the board (1), 7 to 90 for the trend (30)",
    )

    sub = add_command("reprocess", _run_reprocess)
    _add_warehouse_options(sub)
    _add_date_range_options(sub, required=True)
    sub.add_argument("--lake", required=True, help="folder of the audit copy")

    sub = add_command("compact", _run_compact)
    _add_warehouse_options(sub)
    _add_date_range_options(sub)

    sub = add_command("retire", _run_retire)
    _add_warehouse_options(sub)
    _add_lookback_option(sub)
    sub.add_argument(
        "--cold-store", help="folder of the cold table, if not the warehouse"
    )

    sub = add_command("stars", _run_stars)
    _add_warehouse_options(sub)
    sub.add_argument("--exports", required=True, help="folder of the CSV exports")
    sub.add_argument(
        "--fetched-on",
        type=_parse_date_arg,
        nargs="+",
        help="exports to merge; all by default",
    )

    sub = add_command("stream", _run_stream)
    sub.add_argument("job", choices=STREAM_JOBS)
    _add_warehouse_options(sub)
    sub.add_argument(
        "--landing", required=True, help="folder in which the files arrive"
    )
    sub.add_argument(
        "--checkpoint", required=True, help="shared folder for the job's progress"
    )
    sub.add_argument(
        "--interval", help="such as '5 minutes'; without it, stop once caught up"
    )
    sub.add_argument("--max-batch-bytes", type=_parse_count_arg)

    sub = add_command("query", _run_query)
    sub.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the list command"
    )
    sub.add_argument(
        "--data", required=True, help="folder of the input tables, or a warehouse"
    )
    sub.add_argument(
        "--set",
        dest="assignments",
        type=_parse_key_value_arg,
        nargs="+",
        default=(),
        metavar="NAME=VALUE",
    )
    sub.add_argument("--output", help="new folder for the result, as Parquet")
    return parser
