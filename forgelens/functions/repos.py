"""Column expressions for repository names and topics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    lit,
    lower,
    replace,
    substring,
    substring_index,
    transform,
    trim,
)

# The placeholder stripped from chart labels, and the maximum label length.
PLACEHOLDER_OWNER = "owner/"
CHART_LABEL_LENGTH = 20


def repo_owner(name: Column | str = "repo_name") -> Column:
    """Return the text before the first slash, or the whole name if it has none."""
    return substring_index(name, "/", 1)


def chart_label(name: Column | str = "repo_name") -> Column:
    """Truncate a name for a chart, stripping the literal placeholder but keeping real owners."""
    return substring(replace(name, lit(PLACEHOLDER_OWNER)), 1, CHART_LABEL_LENGTH)


def normalize_topics(topics: Column | str = "topics") -> Column:
    """Trim, lowercase and deduplicate an array of topics, dropping empty ones."""
    normalized = transform(topics, lambda topic: lower(trim(topic)))
    return array_distinct(F.filter(normalized, lambda topic: topic != ""))
