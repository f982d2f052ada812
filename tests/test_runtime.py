"""Tests for session defaults, scratch storage and concurrent execution."""

from pathlib import Path
from threading import Barrier
from urllib.parse import urlparse

import pytest

from forgelens import scratch
from forgelens.concurrency import run_concurrently
from forgelens.queries import stores
from forgelens.session import apply_defaults
from tests.builders import SimulatedFailure


def materialize_to_file(df):
    return Path(urlparse(scratch.materialize(df).inputFiles()[0]).path)


def test_defaults_do_not_override_explicit_settings(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.parquet.outputTimestampType", "INT96")
    apply_defaults(session)
    assert session.conf.get("spark.sql.parquet.outputTimestampType") == "INT96"
    assert session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"


def test_materialize_writes_to_checkpoint_dir(spark):
    assert materialize_to_file(spark.range(3)).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_checkpoint_dir(spark, monkeypatch):
    settings = {"spark.master": "yarn"}
    monkeypatch.setattr(
        type(spark.conf), "get", lambda _, key, default=None: settings.get(key)
    )
    monkeypatch.setattr(type(spark.sparkContext), "getCheckpointDir", lambda _: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_root(spark)


def test_short_lived_scratch_deletes_only_files_written_in_scope(spark):
    existing_file = materialize_to_file(spark.range(3))
    with scratch.short_lived_scratch(spark):
        scoped_files = run_concurrently(
            spark, [lambda: materialize_to_file(spark.range(3))] * 2
        )
    assert [file.exists() for file in (existing_file, *scoped_files)] == [
        True,
        False,
        False,
    ]


def test_release_deletes_only_files_of_given_dataframe(spark):
    retained_file = materialize_to_file(spark.range(3))
    released_df = scratch.materialize(spark.range(3))
    released_file = Path(urlparse(released_df.inputFiles()[0]).path)
    scratch.release(released_df)
    assert (retained_file.exists(), released_file.exists()) == (True, False)


def test_cleanup_deletes_intermediate_files_and_keeps_result(spark):
    intermediate_files = []

    def job():
        intermediate_files.append(materialize_to_file(spark.range(3)))
        return spark.read.parquet(str(intermediate_files[0].parent))

    result_df = scratch.materialize_with_cleanup(spark, job)
    assert (intermediate_files[0].exists(), result_df.count()) == (False, 3)


def test_drops_scratch_databases_and_keeps_persistent_databases(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(stores, "_scratch_warehouses", [])
    scratch_warehouse = stores.create_empty_warehouse(spark)
    stores.drop_scratch_warehouses()
    assert not spark.catalog.databaseExists(scratch_warehouse.database)
    assert spark.catalog.databaseExists(warehouse.database)


def test_steps_run_concurrently_and_return_results_in_order(spark):
    barrier = Barrier(2, timeout=30)
    assert run_concurrently(
        spark, [lambda n=n: (barrier.wait(), n)[1] for n in "ab"]
    ) == ["a", "b"]


def test_failed_step_does_not_cancel_other_steps(spark):
    def fail():
        raise SimulatedFailure

    results = []
    with pytest.raises(SimulatedFailure):
        run_concurrently(spark, [fail, lambda: results.append(spark.range(5).count())])
    assert results == [5]
