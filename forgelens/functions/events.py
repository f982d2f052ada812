"""Event types, ids and scores."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    lit,
    raise_error,
    when,
)

# Event types that count as development activity, as named in the source data.
PUSH = "PushEvent"
PULL = "PullRequestEvent"
ISSUE = "IssuesEvent"
CREATE = "CreateEvent"
FORK = "ForkEvent"
TRACKED_TYPES = (PUSH, PULL, ISSUE, CREATE, FORK)

# A repository or an account counts as active when it has more events than this.
MIN_ACTIVITY = 10


def is_event_type(event_type: str) -> Column:
    """Check whether the `event_type` column exactly matches the given type."""
    return col("event_type") == event_type


def count_events_of_type(event_type: str) -> Column:
    """Count the rows in a group that have the given event type."""
    return count_if(is_event_type(event_type))


def event_id(raw_id: Column, strict: bool = True) -> Column:
    """Cast an id to bigint. A malformed id fails the job if `strict`, and is null otherwise."""
    parsed_id = raw_id.try_cast("bigint")
    if not strict:
        return parsed_id
    parse_error = raise_error(concat(lit("malformed event id: "), raw_id))
    return when(raw_id.isNotNull(), coalesce(parsed_id, parse_error))


@dataclass(frozen=True)
class EventWeights:
    """Weights by event type: highest for forks (outside interest), lowest for pushes, others 0."""

    fork: int = 5
    pull: int = 4
    issue: int = 3
    push: int = 1

    def of_counts(self, *, forks: str, pulls: str, issues: str, pushes: str) -> Column:
        """Compute a row's weighted score from the given count columns."""
        return (
            self.fork * col(forks)
            + self.pull * col(pulls)
            + self.issue * col(issues)
            + self.push * col(pushes)
        )

    def of_event(self) -> Column:
        """Score a single event from its `event_type`."""
        return (
            when(is_event_type(FORK), self.fork)
            .when(is_event_type(PULL), self.pull)
            .when(is_event_type(ISSUE), self.issue)
            .when(is_event_type(PUSH), self.push)
            .otherwise(0)
        )


DEFAULT_EVENT_WEIGHTS = EventWeights()
