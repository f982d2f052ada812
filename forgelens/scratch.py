"""Scratch storage that survives executor loss.

Intermediate results are written under the shared `spark.checkpoint.dir`. Each application creates
a uniquely named subdirectory there, and only that subdirectory is deleted on exit.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from pathlib import Path
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from forgelens.concurrency import run_concurrently
from forgelens.session import is_local_mode
from forgelens.sources.folders import TemporaryFolder

_application_folders: dict[tuple[str, str], TemporaryFolder] = {}
_scoped_temp_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scoped_folder", default=None
)
_cleanup_callbacks: WeakKeyDictionary[DataFrame, Callable[[], None]] = (
    WeakKeyDictionary()
)


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the temp directory only in local mode."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


def _get_application_folder(spark: SparkSession) -> TemporaryFolder:
    root = get_shared_root(spark)
    key = (spark.conf.get("spark.app.id"), root)
    if key not in _application_folders:
        _application_folders[key] = TemporaryFolder(spark, root)
    return _application_folders[key]


def _new_scratch_entry(spark: SparkSession, prefix: str) -> tuple[TemporaryFolder, str]:
    return (
        _scoped_temp_folder.get() or _get_application_folder(spark),
        f"{prefix}-{uuid.uuid4().hex[:12]}",
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the current scratch directory."""
    folder, name = _new_scratch_entry(spark, prefix)
    return f"{folder.path}/{name}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Scope a scratch directory to a `with` block so long-running jobs do not accumulate files."""
    folder = TemporaryFolder(spark, _get_application_folder(spark).path)
    token = _scoped_temp_folder.set(folder)
    try:
        yield
    finally:
        _scoped_temp_folder.reset(token)
        folder.remove()


def fits_broadcast_threshold(rows: DataFrame) -> bool:
    """Tell whether Spark's estimate of `rows` is within `spark.sql.autoBroadcastJoinThreshold`.

    Such rows fit one task, so no precaution against skew is worth a job. An unknown size is large.
    """
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        int(str(estimated_bytes))
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to shared storage and return a DataFrame that reads the stored copy.

    This truncates lineage like a checkpoint. Using Parquet also lets downstream steps prune
    columns and choose join strategies from the actual data size.
    """
    return _write_and_reload(rows, *_new_scratch_entry(rows.sparkSession, "step"))


def materialize_with_cleanup(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `job` and delete its intermediate data, even on failure."""
    entry = _new_scratch_entry(spark, "step")
    with short_lived_scratch(spark):
        return _write_and_reload(job(), *entry)


def _write_and_reload(rows: DataFrame, folder: TemporaryFolder, name: str) -> DataFrame:
    rows.write.parquet(f"{folder.path}/{name}")
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(
        f"{folder.path}/{name}"
    )
    _cleanup_callbacks[materialized_df] = partial(folder.remove_entry, name)
    return materialized_df


def release(*materialized_dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by `materialize`. Do not read them again."""
    for df in materialized_dfs:
        _cleanup_callbacks.pop(df)()


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, [partial(materialize, df) for df in dfs]
    )


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize `rows` only above the broadcast threshold; small data is cheaper to recompute."""
    return rows if fits_broadcast_threshold(rows) else materialize(rows)


def materialize_measured(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and collect the named aggregate metrics in the same pass."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    materialized_df = materialize(rows.observe(observation, *metric_exprs))
    return materialized_df, observation.get
