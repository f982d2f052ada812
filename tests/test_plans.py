"""Tests for the physical plan properties that keep queries efficient at scale."""

import re

import pytest

from forgelens.days import DayRange
from forgelens.jobs.raw_table import import_log
from forgelens.plans.browse import repo_recent_activity
from forgelens.plans.staging import stage_events
from forgelens.queries.catalog import QUERIES
from forgelens.queries.defaults import DEFAULT_RUN
from tests.builders import event, create_df, march


@pytest.fixture
def explain(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def plan(spark, small, explain):
    return lambda name: explain(QUERIES[name].run(spark, small))


def extract_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def extract_plan_field(plan, field_name):
    return " ".join(re.findall(rf"^{field_name}: (.*)", plan, re.MULTILINE))


def test_raw_table_filters_use_partition_pruning_and_pushdown(
    spark, warehouse, explain
):
    import_log(warehouse.raw, create_df(spark, [event()]))
    df = warehouse.raw.read()
    assert "2024-01-02" in extract_plan_field(
        explain(stage_events(df, DEFAULT_RUN)), "PartitionFilters"
    )
    activity_plan = explain(
        repo_recent_activity(df, "acme/app", DayRange(march(1), march(7)))
    )
    assert "2024-03-07" in extract_plan_field(activity_plan, "PartitionFilters")
    assert "EqualTo(repo_name,acme/app)" in extract_plan_field(
        activity_plan, "PushedFilters"
    )


def test_ingest_prunes_payload_and_unused_nested_fields(plan):
    ingest_plan = plan("filter_event_types")
    assert not re.search("payload|url", extract_plan_field(ingest_plan, "ReadSchema"))
    assert "In(type" in extract_plan_field(ingest_plan, "PushedFilters")


def test_top_repos_applies_group_limit_before_final_shuffle(plan):
    operators = extract_operators(plan("top_repos_per_day"))
    shuffle_indices = [
        i for i, operator in enumerate(operators) if operator == "Exchange"
    ]
    assert len(shuffle_indices) == 4
    assert operators.index("WindowGroupLimit") < shuffle_indices[-1]


def test_top_repos_on_large_input_ranks_materialized_counts_in_two_shuffles(
    plan, as_if_large
):
    operators = extract_operators(plan("top_repos_per_day"))
    shuffle_indices = [
        i for i, operator in enumerate(operators) if operator == "Exchange"
    ]
    assert len(shuffle_indices) == 2 and operators.count("Scan") == 1
    assert shuffle_indices[0] < operators.index("WindowGroupLimit") < shuffle_indices[1]


def test_distinct_counts_skip_deduplication(plan):
    assert "repo_id" not in extract_plan_field(
        plan("daily_distinct_reach"), "ReadSchema"
    )


def test_totals_skip_distinct_counts(plan):
    assert extract_operators(plan("automation_share")).count("Scan") == 1


def test_preview_avoids_global_sort(plan):
    operators = extract_operators(plan("raw_preview"))
    assert "TakeOrderedAndProject" in operators and "Exchange" not in operators


@pytest.mark.parametrize(
    "name",
    [
        "emerging_repos",
        "verified_bot_activity",
        "automation_by_language",
        "topic_trends",
    ],
)
def test_unbounded_lookup_is_not_force_broadcast(plan, as_if_large, name):
    assert not re.search("Broadcast|Cartesian|Python", plan(name))
