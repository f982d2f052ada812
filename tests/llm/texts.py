"""Helpers for building small test corpora. All words, toxic terms and corrupt texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import create_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Column names that collide with the operators' own columns or require quoting.
CLASHING_NAMES = (
    """key row count bytes words lines lost node copies digest kept found score start
    length offset ids queue lot host path rule payload original n_words n_hit toxic
    a.b `q`""".split()
)

_STOP_WORDS = ["the", "of", "and", "to", "in", "is"]


def generate_text(seed: object, n_words: int) -> str:
    """Generate text that passes the quality rules and shares no long substring across seeds."""
    rng = random.Random(str(seed))
    return " ".join(
        (
            rng.choice(_STOP_WORDS)
            if position % 4 == 0
            else "".join(rng.choices("abdeiklmnorsu", k=6))
        )
        for position in range(n_words)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a three-partition DataFrame with extra columns to expose name collisions and quoting bugs."""
    extra_columns = [lit("extra").alias(name) for name in CLASHING_NAMES]
    return create_df(spark, rows, schema).repartition(3).select("*", *extra_columns)


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a `documents` DataFrame with sequential IDs starting at 0."""
    return documents(spark, enumerate(texts))


def to_sorted_tuples(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return rows as tuples using a deterministic, null-safe sort."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
