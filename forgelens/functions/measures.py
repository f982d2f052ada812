"""Aggregate and ratio helpers shared across analyses."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    count_if,
    lit,
    struct,
    transform,
    try_divide,
    when,
)


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Sum `amount` over the rows matching `where`, returning 0 instead of null if none match."""
    value = col(amount) if isinstance(amount, str) else amount
    return coalesce(F.sum(value if where is None else when(where, value)), lit(0))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return `numerator` as a percentage of `denominator`, or null if `denominator` is 0."""
    return try_divide(100 * numerator, denominator)


def histogram(value: Column, bins: Iterable[object]) -> Column:
    """Count a group's rows where `value` equals each of `bins`, as an array in bin order."""
    return array(*[count_if(value == bin_value) for bin_value in bins])


def array_argmax(counts: Column | str) -> Column:
    """Return the 1-based index of the first occurrence of an array's maximum."""
    return array_position(counts, array_max(counts)).cast("int")


def normalize_counts(counts: Column | str, denominator: Column) -> Column:
    """Divide every element of an array by `denominator`."""
    return transform(counts, lambda count: count / denominator)


def top_name_by(name_col: str, by: Column) -> Column:
    """Return `name_col` from the group's row with the highest `by`, the smallest name on ties."""
    return F.min(struct((-by).alias("behind"), col(name_col)))[name_col]


def has_multiple_values(value: Column) -> Column:
    """Check whether a group has more than one distinct non-null value."""
    return coalesce(F.min(value) != F.max(value), lit(False))
