"""Tests for filtering, deduplicating and validating raw events during staging."""

from datetime import date

import pytest
from pyspark.errors import PySparkException

from forgelens.plans.audits import quality_report
from forgelens.plans.staging import (
    Run,
    stage_events,
    valid_actor_events,
    valid_repo_events,
)
from forgelens.queries.defaults import DEFAULT_RUN
from tests.builders import event, create_df, values


def test_lookback_starts_at_midnight_and_has_no_upper_bound(spark):
    timestamps = ["2024-01-01 23:59:59.999999", "2024-01-02", "2024-05-01", None]
    raw_df = create_df(spark, [event(ts, id=str(n)) for n, ts in enumerate(timestamps)])
    assert values(stage_events(raw_df, DEFAULT_RUN), "event_id") == [1, 2]


def test_lookback_cannot_be_negative():
    with pytest.raises(ValueError, match="lookback"):
        Run(date(2024, 4, 1), lookback_days=-1)


def test_deduplication_ignores_leading_zeros_in_id(spark):
    raw_df = create_df(
        spark, [event(id=raw_id, actor_id=None) for raw_id in ("7", "7", "007")]
    )
    assert values(stage_events(raw_df, DEFAULT_RUN), "event_id") == [7]


def test_same_id_with_different_content_is_not_deduplicated(spark):
    raw_df = create_df(
        spark,
        [event(id="7"), event("2024-03-02", id="7"), event(id="7", repo_name="A")],
    )
    assert values(stage_events(raw_df, DEFAULT_RUN), "event_id") == [7, 7, 7]


@pytest.mark.parametrize("text", ["abc", "", "1.5", str(2**63)])
def test_malformed_id_raises_only_in_strict_mode(spark, text):
    raw_df = create_df(spark, [event(id=text)])
    with pytest.raises(PySparkException, match="malformed event id"):
        stage_events(raw_df, DEFAULT_RUN).collect()
    assert values(
        stage_events(raw_df, DEFAULT_RUN, strict=False), "is_valid_event_id"
    ) == [False]
    assert quality_report(raw_df).first().invalid_ids == 1


def test_staging_keeps_invalid_rows_and_marts_apply_different_filters(spark):
    null_columns = ["id", "type", "repo_name", "actor_login"]
    rows = [
        event(**{column: None}, actor_id=n) for n, column in enumerate(null_columns)
    ]
    rows.append(event(type="", repo_name="", actor_login="", actor_id=4))
    staged_df = stage_events(create_df(spark, rows), DEFAULT_RUN)
    assert values(staged_df, "actor_id") == [0, 1, 2, 3, 4]
    assert values(valid_repo_events(staged_df), "actor_id") == [1, 3, 4]
    assert values(valid_actor_events(staged_df), "actor_id") == [1, 4]
