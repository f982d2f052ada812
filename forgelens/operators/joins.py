"""Joins and set differences in which one key may hold much of the data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, lit, xxhash64


def skew_join(
    facts: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join `facts`, whose keys may be hot, to a `lookup` that has few rows per key.

    Adaptive execution broadcasts the lookup if it measures it as small, and otherwise splits the
    hot partitions of `facts`. It can only split a join that reads both sides straight from a
    shuffle, which a lookup that was just grouped by the key would skip. So the lookup is first
    partitioned in another way, by a hash, which a retried task repeats exactly.
    """
    keys = [on] if isinstance(on, str) else on
    return facts.join(lookup.repartition(xxhash64(*keys)), on, how)


def flag_row_presence(columns: Sequence[str], **sides: DataFrame) -> DataFrame:
    """List the distinct rows of several tables, with one flag per table that says who has the row.

    Nulls equal each other. Unlike an outer join this takes one shuffle, and copies of a row are
    merged before it.
    """
    tagged = None
    for name, rows in sides.items():
        side = rows.select(
            *columns, *[lit(other == name).alias(other) for other in sides]
        )
        tagged = side if tagged is None else tagged.unionByName(side)
    return tagged.groupBy(*columns).agg(*[bool_or(name).alias(name) for name in sides])


def find_new_rows(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return, once each, the rows of `incoming` that `stored` lacks. Nulls equal each other."""
    both = flag_row_presence(incoming.columns, _incoming=incoming, _stored=stored)
    return both.filter(~col("_stored")).select(incoming.columns)
