"""Test data builders and helpers for hand-computed cases. All names and IDs are synthetic."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forgelens import schemas
from forgelens.functions.events import PUSH
from forgelens.sources import folders
from forgelens.sources.archive import Archive

_ids = itertools.count(1000)


class SimulatedFailure(Exception):
    """Raised to simulate a job failing mid-run."""


def parse_utc(text: str) -> datetime:
    """Read a UTC instant such as '2024-03-01 12:00'."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def march(day: int) -> date:
    return date(2024, 3, day)


def event(
    event_time: str | date | None = "2024-03-01 12:00", **overrides: object
) -> dict[str, object]:
    """Build a raw row for a human push event with a unique ID, then apply `overrides`."""
    return {
        "id": str(next(_ids)),
        "type": PUSH,
        "actor_login": "ada",
        "actor_id": 1,
        "repo_name": "acme/app",
        "repo_id": 10,
        "created_at": event_time and parse_utc(str(event_time)),
    } | overrides


def events(
    count: int, event_time: str | date = "2024-03-01 12:00", **overrides: object
) -> list[dict]:
    return [event(event_time, **overrides) for _ in range(count)]


def create_df(
    spark: SparkSession,
    rows: Iterable[Mapping | tuple],
    schema: StructType | str = schemas.RAW_EVENT,
) -> DataFrame:
    """Create a DataFrame from dictionaries or tuples without starting a Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pyarrow.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_archive(
    spark: SparkSession,
    root: Path,
    shards: Mapping[date, list[dict]],
    file_format: str = "parquet",
) -> Archive:
    """Write raw rows as nested records, with one directory per shard."""
    records = [
        {"public": True, "shard_date": day}
        | row
        | {
            "actor": {"id": row["actor_id"], "login": row["actor_login"]},
            "repo": {"id": row["repo_id"], "name": row["repo_name"]},
        }
        for day, rows in shards.items()
        for row in rows
    ]
    nested_df = create_df(spark, records, schemas.ARCHIVE_EVENT)
    folders.write_days(nested_df, str(root), "shard_date", file_format)
    return Archive(spark, str(root), file_format)


def values(df: DataFrame, *columns: str) -> list:
    """Collect `columns` in ascending row order: scalars for one column, otherwise tuples."""
    rows = df.select(*columns).orderBy(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def list_input_files(df: DataFrame, dir_name: str) -> set[str]:
    """Return the input files of `df` that are under a directory named `dir_name`."""
    return {path for path in df.inputFiles() if f"/{dir_name}/" in path}


@contextmanager
def stopping_at(
    owner: object, method: str, call: int = 1, error: type[Exception] = SimulatedFailure
) -> Iterator[None]:
    """Inject a failure on the given call to `method` and assert that the block raises `error`."""
    original = getattr(owner, method)
    call_counter = itertools.count(1)

    def fail_on_nth_call(*args: object, **kwargs: object) -> object:
        if next(call_counter) == call:
            raise SimulatedFailure("stopped on purpose")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        error, match="stopped on purpose"
    ):
        patch.setattr(owner, method, fail_on_nth_call)
        yield


@contextmanager
def watching(owner: object, method: str) -> Iterator[list[tuple]]:
    """Spy on `method`, recording the positional arguments of each call made in the block."""
    original, calls = getattr(owner, method), []

    def spy(*args: object, **kwargs: object) -> object:
        calls.append(args)
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, method, spy)
        yield calls
