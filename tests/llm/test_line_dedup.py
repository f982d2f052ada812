"""Tests for line deduplication and its sorted-run index."""

import random
import re
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet
import pytest

from forgelens.llm.line_dedup import (
    apply_deduplicated_text,
    dedup_batch,
    dedup_lines,
    hash_lines,
)
from forgelens.llm.line_index import LineIndex
from tests.builders import stopping_at, values
from tests.llm.texts import (
    to_sorted_tuples,
    documents,
    create_documents_df,
    get_physical_plan,
    generate_text,
)

FOOTER = "subscribe to our newsletter"


def reference_dedup(rows):
    def normalize_line(line):
        return line.strip(" \t\v\f\r").encode().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize_line(line)].add(doc_id)

    def should_keep(doc_id, line):
        doc_ids = doc_ids_by_line[normalize_line(line)]
        return (
            len(normalize_line(line)) < 20
            or len(doc_ids) < 3
            or doc_id == max(doc_ids - {None})
        )

    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [line for line in lines if should_keep(doc_id, line)]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize("batches", [1, 5])
def test_dedup_matches_reference_for_any_batch_count(spark, batches):
    rng = random.Random(2)
    lines = [
        FOOTER,
        FOOTER.upper(),
        f"\t{FOOTER} \r",
        f"\xa0{FOOTER}",
        "",
        "é" * 19,
        "é" * 20,
    ]
    lines += ["É" * 20, *(generate_text(seed, 6) for seed in range(70))]
    rows = [
        (n - 9, "\n".join(rng.choices(lines, k=rng.randrange(8)))) for n in range(60)
    ]
    rows += [
        rows[3],
        rows[-1],
        (4, FOOTER),
        (None, FOOTER),
        (None, "é" * 20),
        (99, None),
    ]
    result_df = dedup_lines(documents(spark, rows), batches=batches)
    assert to_sorted_tuples(
        result_df.select("row.doc_id", "text", "n_lines", "n_dropped")
    ) == to_sorted_tuples(reference_dedup(rows))


def test_updates_only_rows_with_dropped_lines(spark):
    schema = "doc_id bigint, text string, n_chars int"
    long_text = f"{FOOTER}\n" * 50_000 + "end"
    rows = [
        (1, long_text, 0),
        (2, FOOTER, None),
        (3, f"{FOOTER}\n{FOOTER}", 7),
        (4, None, None),
    ]
    docs_df = documents(spark, rows, schema)
    cleaned_df = apply_deduplicated_text(dedup_lines(docs_df, batches=2))
    assert cleaned_df.dtypes == docs_df.dtypes
    assert to_sorted_tuples(cleaned_df) == to_sorted_tuples(
        documents(spark, [(1, "end", 3), (2, "", 0), *rows[2:]], schema)
    )


def test_persistent_index_compacts_runs_and_recovers_from_interruption(spark, tmp_path):
    def process_batch(batch_id):
        index = LineIndex(spark, str(tmp_path), buckets=2, fanout=2)
        docs_df = documents(
            spark,
            [
                (
                    batch_id,
                    f"{FOOTER}\n{generate_text(batch_id, 6)}\n{generate_text(batch_id + 1, 6)}",
                )
            ],
        )
        return values(dedup_batch(docs_df, index), "n_dropped")

    assert process_batch(0) == [0]
    with stopping_at(LineIndex, "compact"):
        process_batch(1)
    assert [process_batch(1), process_batch(2), process_batch(0)] == [[2], [2], [0]]

    index = LineIndex(spark, str(tmp_path))
    assert [(run.level, run.first, run.last) for run in index.runs()] == [(2, 0, 4)]
    assert len(index.replaced_runs()) == 7 and not spark.catalog.listTables(
        pattern="line_run*"
    )
    files = Path(tmp_path).glob("level-2-*/*.parquet")
    buckets = [
        pyarrow.parquet.read_table(file)["line_hash"].to_pylist() for file in files
    ]
    assert sum(map(len, buckets)) == 5 and all(
        hashes == sorted(hashes) for hashes in buckets
    )


def test_sort_merge_join_does_not_shuffle_bucketed_runs(spark, tmp_path):
    index = LineIndex(spark, str(tmp_path / "ada's index"))
    lines_df = hash_lines(create_documents_df(spark, [FOOTER]))
    index.add(lines_df)
    plan = get_physical_plan(index.owners_of(lines_df))
    run_subplan = plan[plan.rindex("+- Sort ") :]
    assert "SortMergeJoin" in plan and "Bucketed: true" in run_subplan
    assert not re.search("Exchange|Python", run_subplan)


def test_ignores_partially_written_run(spark, tmp_path):
    (tmp_path / "level-0-batches-0-0-buckets-4-00ff").mkdir()
    assert LineIndex(spark, str(tmp_path)).runs() == []
