"""Test dataset generators. All names, IDs and malformed lines are synthetic."""

from __future__ import annotations

import json
import random
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow
import pyarrow.parquet
from pyspark.sql.pandas.types import to_arrow_schema

from forgelens import schemas
from forgelens.functions.events import TRACKED_TYPES

TABLES = {
    "raw_events": schemas.RAW_EVENT,
    "archive_events": schemas.ARCHIVE_EVENT,
    "archive_lines": schemas.ARCHIVE_LINE,
    "repo_stars": schemas.REPO_STARS,
    "actor_flags": schemas.ACTOR_FLAG,
    "repo_metadata": schemas.REPO_METADATA,
    "repo_watchlists": schemas.REPO_WATCHLIST,
}

LOGINS = [
    "ada",
    "Ada",
    "",
    " ",
    "Abbott",
    "RENOVATE-x",
    "my-renovate",
    "circleci-x[bot]",
]
LOGINS += ["circleci", "dependabot[bot]", "github-actions", "zoë", "李"]
LOGINS += [f"user{n}" for n in range(8)]
NAMES = [
    "quorvane/monorepo",
    "owner/app",
    "app",
    "my-owner/app",
    "",
    "/x",
    " a/b ",
    "A/b",
    "a/b",
]
NAMES += [
    'q"uo,te/x',
    "line\nbreak/x",
    "cr\r\nlf/x",
    "back\\slash",
    "#hash/x",
    "null",
    "￮/x",
]
NAMES += ["🚀" * 25 + "/a", "🚀" * 25 + "/b"]
TYPES = [*TRACKED_TYPES, *TRACKED_TYPES, "WatchEvent", "pushevent", ""]
# Cover both sides of each boundary defined by a default parameter.
DAYS = [
    date(1970, 1, 1),
    date(2023, 12, 31),
    date(2024, 1, 1),
    date(2024, 1, 2),
    date(2024, 1, 30),
]
DAYS += [date(2024, 3, day) for day in (1, 2, 18, 24, 25, 26, 31, 31)] + [
    date(2024, 4, 2)
]
TIMES_OF_DAY = [
    timedelta(minutes=m) for m in (0, 0, 15, 30, 60, 61, 360, 720, 1410, 1425)
]
TIMES_OF_DAY += [
    timedelta(minutes=30, microseconds=1),
    timedelta(days=1, microseconds=-1),
]
DELAYS = [timedelta(hours=h) for h in (-200, 2, 26, 26, 26, 72, 600, 2100)]
DELAYS += [timedelta(hours=72, microseconds=1)]
BROKEN_JSON = [
    None,
    "",
    " ",
    "null",
    "[]",
    "7",
    '{"size": 3',
    '{"size": 3} x',
    "{'size': 3}",
]


def write_dataset(output_dir: Path, **tables: Sequence[Mapping[str, object]]) -> str:
    """Write all input tables to `output_dir`. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        table = pyarrow.Table.from_pylist(
            list(tables.get(name, ())), to_arrow_schema(schema)
        )
        pyarrow.parquet.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def write_messy_dataset(output_dir: Path, seed: int = 0, num_events: int = 1500) -> str:
    """Write random low-cardinality tables with many ties, duplicates and boundary cases."""
    generator = _RandomRowGenerator(seed)
    base_events = [generator.event() for _ in range(num_events)]
    raw_rows = [
        generator.loaded(generator.variant(row))
        for row in generator.choices(base_events, k=2 * num_events)
    ]
    archive_rows = [
        generator.archived(generator.variant(row))
        for row in generator.choices(base_events, k=num_events)
    ]
    return write_dataset(
        output_dir,
        raw_events=raw_rows,
        archive_events=archive_rows,
        archive_lines=[
            generator.line(n, row) for n, row in enumerate(archive_rows[:400])
        ],
        repo_stars=[generator.star_count() for _ in range(70)],
        actor_flags=[generator.flag() for _ in range(25)],
        repo_metadata=[generator.listing(repo_id) for repo_id in range(3, 40)],
        repo_watchlists=[generator.watched() for _ in range(30)],
    )


class _RandomRowGenerator(random.Random):
    def maybe(self, value: object, null_probability: float = 0.04) -> object:
        return None if self.random() < null_probability else value

    def instant(self) -> datetime:
        day = self.choice(DAYS)
        return datetime(day.year, day.month, day.day, tzinfo=UTC) + self.choice(
            TIMES_OF_DAY
        )

    def identity(self, names: Sequence[str]) -> tuple[object, object]:
        """Return a name and an ID. The first name is a hot key, and some IDs have several names."""
        name_index = 0 if self.random() < 0.3 else self.randrange(len(names))
        entity_id = (
            name_index if self.random() < 0.9 else self.randrange(len(names) // 2)
        )
        return self.maybe(names[name_index]), self.maybe(entity_id)

    def event(self) -> dict[str, object]:
        actor_login, actor_id = self.identity(LOGINS)
        repo_name, repo_id = self.identity(NAMES)
        event_id = self.choice([self.randrange(9000), 2**63 - 1 - self.randrange(99)])
        return {
            "id": self.maybe(str(event_id)),
            "type": self.maybe(self.choice(TYPES)),
            "actor_login": actor_login,
            "actor_id": actor_id,
            "repo_name": repo_name,
            "repo_id": repo_id,
            "created_at": self.maybe(self.instant()),
        }

    def variant(self, row: dict) -> dict[str, object]:
        return row | {"id": row["id"] and self.choice(["", "", "00"]) + row["id"]}

    def loaded(self, row: dict) -> dict[str, object]:
        loaded_at = (row["created_at"] or self.instant()) + self.choice(DELAYS)
        return row | {"loaded_at": self.maybe(loaded_at, 0.1)}

    def archived(self, row: dict) -> dict[str, object]:
        payload = {
            "size": self.choice([0, 1, 5, 40, -1, 2.5, "3", None]),
            "number": self.choice([1, 2, 3, 4, 5, 6, 1.5, "1", None]),
            "action": self.choice(
                ["opened", "opened", "closed", "closed", "reopened", "Opened"]
            ),
            "commits": [{"size": 99, "number": 1}],
        }
        return {
            "id": row["id"],
            "type": row["type"],
            "actor": self.maybe({"id": row["actor_id"], "login": row["actor_login"]}),
            "repo": self.maybe({"id": row["repo_id"], "name": row["repo_name"]}),
            "created_at": row["created_at"],
            "public": self.choice([True, True, True, False, None]),
            "payload": (
                json.dumps(payload) if self.random() < 0.9 else self.choice(BROKEN_JSON)
            ),
            "shard_date": date(2024, 3, 17)
            + timedelta(self.choice([0, 1, 7, 8, 14, 15, 16])),
        }

    def line(self, line_id: int, archive_row: dict) -> dict[str, object]:
        record = {name: archive_row[name] for name in ("id", "type", "actor", "repo")}
        record["created_at"] = "2023-11-26T11:00:49" + self.choice(
            ["Z", "+05:30", "-08:00"]
        )
        record |= self.choice(
            [{}] * 12
            + [{"id": value} for value in (12, -1, 1.5, "", "1x", str(2**63))]
            + [
                {"actor": value}
                for value in ("ada", [], {}, {"id": "1"}, {"id": 2**63})
            ]
            + [
                {"created_at": value}
                for value in (None, 5, "2023-02-30T00:00:00Z", "2023-11-26")
            ]
        )
        text = (
            f" {json.dumps(record)}\t"
            if self.random() < 0.9
            else self.choice(BROKEN_JSON)
        )
        return {
            "line_id": line_id,
            "shard_date": archive_row["shard_date"],
            "line": text,
        }

    def star_count(self) -> dict[str, object]:
        return {
            "repo_name": self.maybe(self.choice(NAMES)),
            "stars": self.choice([None, -1, 0, 1, 2, 50, 2**40]),
            "fetched_on": self.choice(
                [date(2024, 1, 30), date(2024, 3, 2), date(2024, 4, 1)]
            ),
        }

    def flag(self) -> dict[str, object]:
        return {
            "actor_id": self.randrange(25),
            "is_bot": self.choice([True, False, False, None]),
        }

    def listing(self, repo_id: int) -> dict[str, object]:
        topics = ["web", " Web", "WEB ", "\tweb", "data", "Größe", "", " ", None]
        return {
            "repo_id": repo_id,
            "repo_name": self.maybe(self.choice(NAMES), 0.1),
            "owner_type": self.choice(["User", "Organization", None]),
            "language": self.choice(["C", "c", "", None]),
            "license": self.choice(["a", "a", "a", "b", "c", None]),
            "topics": self.maybe(self.choices(topics, k=self.randrange(5)), 0.1),
            "parent_repo_id": self.choice(
                [None, repo_id - 1, repo_id - 1, self.randrange(45)]
            ),
            "created_at": self.maybe(self.instant(), 0.2),
        }

    def watched(self) -> dict[str, object]:
        return {
            "watchlist_id": self.randrange(3),
            "repo_name": self.maybe(self.choice(NAMES), 0.1),
        }
