"""Login-based classification of accounts as bots or humans."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, when

BOT = "bot"
HUMAN = "human"
CONTRIBUTOR_TYPES = (BOT, HUMAN)

# Login prefixes for well-known bot categories. Any other bot is generic.
CATEGORY_PREFIXES = {
    "dependency": ("dependabot", "renovate"),
    "ci": ("github-actions", "circleci"),
}
GENERIC = "generic"
BOT_CATEGORIES = (*CATEGORY_PREFIXES, GENERIC)


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def contributor_type_label(is_bot: Column) -> Column:
    """Map a boolean bot flag to a contributor type, preserving nulls."""
    return when(is_bot, BOT).when(~is_bot, HUMAN)


@dataclass(frozen=True)
class BotRule:
    """Flags a bot if its lowercased login contains any of `markers` or starts with a prefix.

    This is a cheap heuristic: by default it matches 'Abbott' but misses 'circleci'.
    """

    markers: tuple[str, ...] = ("bot",)
    prefixes: tuple[str, ...] = ("renovate", "github-actions")

    def matches(self, login: Column | str = "actor_login") -> Column:
        """Check whether a login matches. A null login is neither bot nor human and returns null."""
        login_lower = lower(login)
        return _any_of(
            [
                *map(login_lower.contains, self.markers),
                *map(login_lower.startswith, self.prefixes),
            ]
        )

    def contributor_type(self, login: Column | str = "actor_login") -> Column:
        """Label a login 'bot' if it matches, else 'human'."""
        return when(self.matches(login), BOT).otherwise(HUMAN)


DEFAULT_BOT_RULE = BotRule()


def bot_category(login: Column | str = "actor_login") -> Column:
    """Categorize a bot by its login prefix, defaulting to 'generic'."""
    login_lower = lower(login)
    category_matches = [
        when(_any_of(map(login_lower.startswith, prefixes)), category)
        for category, prefixes in CATEGORY_PREFIXES.items()
    ]
    return coalesce(*category_matches, lit(GENERIC))
