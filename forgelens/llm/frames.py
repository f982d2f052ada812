"""DataFrame utilities shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forgelens.operators.joins import skew_join
from forgelens.scratch import (
    materialize,
    materialize_measured,
    materialize_with_cleanup,
    release,
)
from forgelens.session import filled_in

# Materialized results are never recomputed, so their shuffle files can be deleted after the write.
_MATERIALIZE_CONF = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

_BATCH_ROWS = 2048
_BATCH_BYTES = 4 << 20


def store(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to shared storage and clean up its shuffle files."""
    with filled_in(rows.sparkSession, _MATERIALIZE_CONF):
        return materialize(rows)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and compute the named aggregate metrics in the same pass."""
    with filled_in(rows.sparkSession, _MATERIALIZE_CONF):
        return materialize_measured(rows, **metrics)


def materialize_stages(
    rows: DataFrame, stages: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply `stages` to `rows` in order, materializing the output of each one.

    Once a stage is materialized, its intermediate tables and the previous stage's output are
    released. Peak storage therefore depends on the largest stage, not on the number of stages.
    """
    for index, stage in enumerate(stages):
        with filled_in(rows.sparkSession, _MATERIALIZE_CONF):
            previous, rows = rows, materialize_with_cleanup(
                rows.sparkSession, partial(stage, rows)
            )
        if index:
            release(previous)
    return rows


def join_wide_rows(
    rows: DataFrame, key: Column, lookup: DataFrame, how: str = "left"
) -> DataFrame:
    """Join wide `rows` to a narrow `lookup` table with a unique `key`, without sorting `rows`.

    The columns of `rows` are nested in a `row` struct to avoid name collisions.
    """
    keyed = rows.select(key.alias("key"), struct("*").alias("row"))
    return skew_join(keyed, lookup.hint("shuffle_hash"), "key", how)


def extend_schema(
    rows: DataFrame, columns: Iterable[str], extra_ddl: str
) -> StructType:
    """Return a schema with the given `columns` of `rows`, followed by the fields in `extra_ddl`."""
    return StructType(
        [*(rows.schema[name] for name in columns), *StructType.fromDDL(extra_ddl)]
    )


def map_rows(
    rows: DataFrame,
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: StructType | str,
) -> DataFrame:
    """Apply `func` to each partition's row tuples, emitting Arrow batches of bounded size."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunk_rows(func(_iter_tuples(batches))):
            columns = [list(column) for column in zip(*chunk, strict=True)]
            yield pa.record_batch(columns, schema=arrow_schema)

    return rows.mapInArrow(map_partition, schema)


def _iter_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _chunk_rows(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    chunk, size = [], 0
    for row in rows:
        chunk.append(row)
        size += sum(len(value) for value in row if isinstance(value, (bytes, str)))
        if len(chunk) == _BATCH_ROWS or size >= _BATCH_BYTES:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk
