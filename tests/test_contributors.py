"""Tests for bot and human contributor classification against hand-computed results."""

from forgelens import schemas
from forgelens.functions.accounts import BotRule
from forgelens.functions.events import FORK
from forgelens.plans.automation import bot_categories, verified_bot_flags
from forgelens.plans.contributor_activity import (
    classify_contributors,
    human_vs_bot_activity,
)
from forgelens.plans.staging import stage_events
from forgelens.queries.defaults import DEFAULT_RUN
from tests.builders import event, create_df, march, values


def create_events_for_logins(spark, logins):
    return create_df(spark, [event(actor_login=login) for login in logins])


def test_default_bot_rule_classifies_by_login(spark):
    bots = ["dependabot[bot]", "Renovate-App", "GITHUB-ACTIONS", "Abbott"]
    humans = ["my-renovate", " renovate", "circleci", "tom", ""]
    classified_df = classify_contributors(
        create_events_for_logins(spark, bots + humans)
    )
    expected = dict.fromkeys(bots, "bot") | dict.fromkeys(humans, "human")
    assert dict(values(classified_df, "actor_login", "contributor_type")) == expected


def test_bot_rule_is_configurable(spark):
    rule = BotRule(markers=("[bot]",), prefixes=("circleci",))
    classified_df = classify_contributors(
        create_events_for_logins(spark, ["Abbott", "circleci", "x[bot]"]), rule
    )
    bots_df = classified_df.filter("contributor_type = 'bot'")
    assert values(bots_df, "actor_login") == ["circleci", "x[bot]"]


def test_only_bots_are_categorized(spark):
    logins = ["renovate", "Dependabot", "circleci-x[bot]", "circleci-x", "robot"]
    shares = values(
        bot_categories(create_events_for_logins(spark, logins)), "category", "share"
    )
    assert shares == [("ci", 0.25), ("dependency", 0.5), ("generic", 0.25)]


def test_verified_flag_overrides_login_rule_without_duplicating_events(spark):
    accounts = [(1, "ada"), (2, "Abbott"), (3, "robot"), (None, "tom")]
    events_df = create_df(
        spark, [event(actor_id=n, actor_login=login) for n, login in accounts]
    )
    actor_flags = [(1, True), (1, False), (2, False), (2, None), (3, None)]
    flagged_df = verified_bot_flags(
        events_df, create_df(spark, actor_flags, schemas.ACTOR_FLAG)
    )
    assert values(flagged_df, "actor_login", "contributor_type") == [
        ("Abbott", "human"),
        ("ada", "bot"),
        ("robot", "bot"),
        ("tom", "human"),
    ]


def test_contributor_mart_includes_all_event_types_and_exact_distinct_counts(spark):
    duplicate_event = event()
    rows = [
        duplicate_event,
        duplicate_event,
        event(actor_login="Ada", actor_id=None, type=FORK),
        event(repo_name="acme/other", type=None),
        event(actor_login=None),
    ]
    mart_df = human_vs_bot_activity(stage_events(create_df(spark, rows), DEFAULT_RUN))
    assert values(mart_df, *mart_df.columns) == [
        (march(1), "human", 3, 2, 1, 2, 1, 0, 0, 0, 1)
    ]
