"""Column expressions that the text operators share."""

from __future__ import annotations

import string
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    greatest,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"


def text_or_empty(name: str = "text") -> Column:
    """Return a text column with nulls as empty texts."""
    return coalesce(col(name), lit(""))


def sanitize_utf8(name: str = "text") -> Column:
    """Return a text column that Python can decode: no nulls, and U+FFFD for broken UTF-8."""
    return make_valid_utf8(text_or_empty(name))


def row_key(id_column: str = "doc_id", text_column: str = "text") -> Column:
    """Return a join key of `id` and `version`, which is never null.

    It tells apart rows with different texts even where their ids are null or equal.
    """
    version = xxhash64(text_or_empty(text_column))
    return struct(col(id_column).alias("id"), version.alias("version"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Compute `value` once per row, and hand it to `body`.

    A plain column may be inlined into an array function's lambda, and so run once per element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and nothing else. `lower` is much faster, and safe on pure ASCII."""
    by_table = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(by_table)


def rolling_reduce(
    values: Column, size: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Reduce each run of `size` elements of an array to one, as for a minimum or a hash.

    Each pass combines two shorter runs that may overlap, so there are only log2(size) passes.
    """

    def widened(runs: Column, step: int) -> Column:
        count = greatest(F.size(runs) - step, lit(0))
        earlier = F.slice(runs, 1, count)
        later = F.slice(runs, step + 1, count)
        return zip_with(earlier, later, lambda one, other: combine(one, other))

    reach = 1
    while reach < size:
        step = min(reach, size - reach)
        values = let(values, partial(widened, step=step))
        reach = reach + step
    return values


def total(numbers: Column, kind: str = "bigint") -> Column:
    """Add up an array."""
    return aggregate(numbers, lit(0).cast(kind), lambda so_far, number: so_far + number)
