"""Tests for the five-stage pipeline from raw corpus to packed sequences."""

import os
import subprocess
import sys
from pathlib import Path
from urllib.parse import urlparse

import corpus_pipeline
from forgelens.llm.frames import store
from tests.builders import values
from tests.llm.texts import documents, generate_text

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
FOOTER = generate_text("footer", 60)
QUESTION = generate_text("question", 20)


def write_corpus(spark, data_dir, rows):
    docs_df = documents(
        spark, [(doc_id, text, None, None, None) for doc_id, text in rows], SCHEMA
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = documents(spark, [(1, QUESTION)], "item_id bigint, text string")
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    rows = [
        (None, generate_text("no id", 50)),
        (1, None),
        (2, ""),
        *[(3, generate_text(3, 50))] * 2,
        # Documents 4 and 5 are near-duplicates only after the footer is removed.
        (4, f"{generate_text(4, 100)}\n{FOOTER}"),
        (5, generate_text(4, 99)),
        (6, f"{generate_text(6, 100)} {QUESTION}\n{FOOTER}"),
        (7, f"{generate_text(7, 30_000)}\n{FOOTER}"),
        # Document 8 would retain the footer if it passed the quality filter.
        (8, f"{'#' * 100}\n{FOOTER}"),
    ]
    docs_df = input_df = write_corpus(spark, tmp_path, rows)
    doc_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = store(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.dtypes == input_df.dtypes
        doc_ids_by_stage.append(values(docs_df, "doc_id"))
    assert doc_ids_by_stage == [
        *[[None, 3, 3, 4, 5, 6, 7]] * 2,
        [None, 3, 4, 6, 7],
        [None, 3, 4, 7],
    ]
    assert [
        doc_id for doc_id, text in values(docs_df, "doc_id", "text") if FOOTER in text
    ] == [7]
    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path))
    assert values(pieces_df.filter("start = 0"), "doc_id") == doc_ids_by_stage[-1]


def test_run_removes_intermediate_checkpoints_and_preserves_input(spark, tmp_path):
    docs_df = write_corpus(
        spark,
        tmp_path,
        [
            (1, generate_text(1, 50)),
            (2, generate_text(1, 50)),
            (3, generate_text(3, 50)),
        ],
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_files = set(checkpoint_dir.rglob("*.parquet"))
    pieces_df = corpus_pipeline.run(spark, str(tmp_path))
    new_files = set(checkpoint_dir.rglob("*.parquet")) - existing_files
    assert new_files == {Path(urlparse(file).path) for file in pieces_df.inputFiles()}
    assert values(pieces_df.filter("start = 0"), "doc_id") == [1, 3]
    assert values(docs_df, "doc_id") == [1, 2, 3]


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    write_corpus(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_pipeline_runs_without_library_on_worker_pythonpath(small, tmp_path):
    script = f"""
import sys
sys.path.insert(0, {str(Path(corpus_pipeline.__file__).parent)!r})
import corpus_pipeline
from forgelens.session import build_session
assert corpus_pipeline.run(build_session("local[2]"), {small!r}).count()
"""
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    subprocess.run(
        [sys.executable, "-c", script], cwd=tmp_path, env=environment, check=True
    )
