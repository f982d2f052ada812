"""Tests for JSON Lines validation. The invalid and malformed lines are synthetic test data."""

import json
from datetime import datetime

import pytest

from forgelens import schemas
from forgelens.jobs.ingest import ingest_lines
from forgelens.plans.json_lines import validate_lines
from tests.builders import create_df, march, values


def line(**overrides):
    record = {
        "id": "7",
        "type": "PushEvent",
        "actor": {"id": 1, "login": "zoë"},
        "repo": {"id": 2, "name": 'a/"b"'},
        "created_at": "2024-03-01T01:00:00+02:30",
    }
    return json.dumps(record | overrides)


CASES = {
    "accepted": [
        line(),
        f" \t{line(payload={'deep': [1, {'id': 'x'}]})} ",
        '{"type": "ForkEvent"}',
        line(id=2**63 - 1),
        line(id="0" * 30 + "7"),
        line(id=None, actor=None, repo={}, created_at=None),
        line(actor={"id": -(2**63)}),
        line(created_at="2024-02-29T23:59:59Z"),
        line(_error="an unknown field", _seal=0),
        line(payload="deep").replace('"deep"', "[" * 3000 + "]" * 3000),
    ],
    "skipped": [
        "{}",
        line(type="pushevent"),
        line(type=5),
        line(type="Other", id="x", repo=1),
    ],
    "invalid": [
        *[line(id=bad) for bad in ("", " 7", "+7", "7\n", "٧")],
        *[line(id=bad) for bad in (-7, 7.0, 2**63, 10**1500, True, [7])],
        *[
            line(actor=bad)
            for bad in ("ada", "", 1, [], {"id": "1"}, {"id": ""}, {"id": 1.0})
        ],
        line(repo={"id": 2**63}),
        *[
            line(created_at=bad)
            for bad in (
                "",
                1709254800,
                "2023-02-29T00:00:00Z",
                "2024-03-01T24:00:00Z",
                "2024-03-01T00:00:60Z",
                "2024-03-01T00:00:00",
                "2024-03-01 00:00:00Z",
                "2024-03-01T00:00:00.5Z",
                "2024-03-01T00:00:00+0200",
            )
        ],
    ],
    "malformed": [
        *(None, "", " ", "null", "7", '"text"'),
        *(line()[:-1], f"[{line()}]", line() + " x", line() * 2, f"{line()},{line()}"),
        *(line() + ",", line() + "]}", line() + ',null],"_seal":0}'),
        *(
            "{'type': 'PushEvent'}",
            '{"type": "PushEvent",}',
            '{"type": "PushEvent", "id": 07}',
        ),
        '{"type": "PushEvent", "size": NaN}',
    ],
}
EXPECTED = [(text, status) for status, texts in CASES.items() for text in texts]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(line_id, march(1), text) for line_id, (text, _) in enumerate(EXPECTED)]
    return create_df(spark, rows, schemas.ARCHIVE_LINE)


def test_each_line_gets_first_matching_status(lines):
    actual = values(validate_lines(lines), "line_id", "status")
    assert [(EXPECTED[line_id][0], status) for line_id, status in actual] == EXPECTED


def test_accepted_line_is_parsed(lines):
    (row,) = values(
        validate_lines(lines).filter("line_id = 0"), *schemas.FLAT_EVENT.names
    )
    assert row == (
        "7",
        "PushEvent",
        "zoë",
        1,
        'a/"b"',
        2,
        datetime(2024, 2, 29, 22, 30),
    )


def test_accepted_lines_are_loaded_and_rejected_lines_are_quarantined_verbatim(
    spark, lines, lake, tmp_path
):
    quarantine_path = str(tmp_path / "quarantine")
    for _ in range(2):
        assert ingest_lines(lines, lake, quarantine_path).count() == len(EXPECTED)
    assert values(lake.scan(), "date") == [march(1)] * len(CASES["accepted"])
    quarantined = values(
        spark.read.parquet(quarantine_path), "line_id", "line", "status"
    )
    assert [row[1:] for row in quarantined] == [
        c for c in EXPECTED if c[1] in ("invalid", "malformed")
    ]
