"""Line deduplication: keep each boilerplate line in one document and remove it from the rest.

Texts are split on line feeds, so an empty text is one empty line. Lines are compared by a 128-bit
hash after trimming ASCII whitespace and lowercasing A to Z. Rows that share a `doc_id` count as
one document, and a null id sorts lowest. Each input row produces one output row.

Uses only built-in functions. Texts are shuffled once, to join with the line numbers to drop.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    length,
    lit,
    md5,
    percentile_approx,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    split,
    transform,
    unhex,
    when,
)

from forgelens.llm.columns import (
    ASCII_WHITESPACE,
    ascii_lower,
    let,
    text_or_empty,
    row_key,
)
from forgelens.llm.frames import join_wide_rows, store, materialize_with_metrics
from forgelens.llm.line_index import LineIndex
from forgelens.operators.joins import skew_join
from forgelens.scratch import new_scratch_path

MIN_CHARS = 20
MIN_DOCS = 3
BATCHES = 4


def dedup_lines(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    min_docs: int = MIN_DOCS,
    batches: int = BATCHES,
) -> DataFrame:
    """Remove each duplicate line from all documents except the one with the largest id.

    A line qualifies if it has at least `min_chars` code points and occurs in at least `min_docs`
    documents. Returns the input `row` as a struct, the remaining `text`, `n_lines` and `n_dropped`.

    The corpus is added to a `LineIndex` in `batches` descending id ranges, so that a line is
    owned by the document that keeps it. The number of batches does not change the result.
    """
    quantiles = [i / batches for i in range(1, batches)] or [1.0]
    lines, metrics = materialize_with_metrics(
        hash_lines(docs, min_chars), cuts=percentile_approx("doc_id", quantiles, 1000)
    )
    index = LineIndex(docs.sparkSession, new_scratch_path(docs.sparkSession, "lines"))
    owners = [
        index.add(lines.filter(id_range))
        for id_range in _descending_id_ranges(metrics["cuts"] or [0])
    ]
    duplicates = store(_find_duplicate_lines(lines, reduce(DataFrame.union, owners)))
    doc_counts = (
        duplicates.select("line_hash", "doc_id").distinct().groupBy("line_hash").count()
    )
    frequent_hashes = doc_counts.filter(col("count") + 1 >= min_docs)
    return _remove_lines(
        docs, skew_join(duplicates, frequent_hashes, "line_hash", "left_semi")
    )


def dedup_batch(
    batch: DataFrame, index: LineIndex, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Add a batch to a persistent index and drop its lines that another document owns.

    Supports incremental deduplication: earlier texts are neither read nor modified. Returns the
    same columns as `dedup_lines`. Reprocessing a batch gives the same result.
    """
    lines = store(hash_lines(batch, min_chars))
    index.add(lines)
    return _remove_lines(batch, _find_duplicate_lines(lines, index.owners_of(lines)))


def apply_deduplicated_text(deduplicated: DataFrame) -> DataFrame:
    """Return the original rows with their deduplicated text. Null texts stay null.

    If there is an `n_chars` column, it is recomputed for rows with dropped lines.
    """
    updated = col("row").withField("text", col("text"))
    schema = deduplicated.schema["row"].dataType
    if "n_chars" in schema.names:
        updated = updated.withField(
            "n_chars", length("text").cast(schema["n_chars"].dataType)
        )
    row = when(col("n_dropped") > 0, updated).otherwise(col("row"))
    return deduplicated.select(row.alias("row")).select("row.*")


def hash_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Return `key`, `doc_id`, `line_number` and `line_hash` for lines of at least `min_chars`."""
    lines = docs.select(
        row_key().alias("key"), split(text_or_empty(), "\n").alias("lines")
    ).select("key", posexplode_outer("lines").alias("line_number", "line"))
    trimmed = btrim("line", lit(ASCII_WHITESPACE))
    return lines.filter(length(trimmed) >= min_chars).select(
        "key",
        col("key.id").alias("doc_id"),
        "line_number",
        unhex(md5(ascii_lower(trimmed))).alias("line_hash"),
    )


def _descending_id_ranges(split_points: Sequence[int]) -> list[Column]:
    doc_id = col("doc_id")
    bounds = sorted(set(split_points), reverse=True)
    inner_ranges = [
        (doc_id <= upper) & (doc_id > lower) for upper, lower in pairwise(bounds)
    ]
    return [doc_id > bounds[0], *inner_ranges, (doc_id <= bounds[-1]) | doc_id.isNull()]


def _find_duplicate_lines(lines: DataFrame, owners: DataFrame) -> DataFrame:
    """Return lines their document does not own. The join key includes `doc_id` to avoid skew."""
    is_owner = (col("line_hash") == col("owned_hash")) & col("doc_id").eqNullSafe(
        col("owner")
    )
    return lines.join(
        owners.withColumnRenamed("line_hash", "owned_hash"), is_owner, "left_anti"
    )


def _remove_lines(docs: DataFrame, lines_to_drop: DataFrame) -> DataFrame:
    line_numbers = lines_to_drop.groupBy("key").agg(
        collect_set("line_number").alias("lost")
    )
    text = text_or_empty("row.text")

    def rebuild_text(lines: Column) -> Column:
        kept_indices = array_except(sequence(lit(0), size(lines) - 1), "lost")
        return array_join(transform(sort_array(kept_indices), lambda i: lines[i]), "\n")

    lines = split(text, "\n")
    return join_wide_rows(docs, row_key(), line_numbers).select(
        "row",
        when(col("lost").isNull(), text)
        .otherwise(let(lines, rebuild_text))
        .alias("text"),
        size(lines).cast("bigint").alias("n_lines"),
        coalesce(array_size("lost"), lit(0)).cast("bigint").alias("n_dropped"),
    )
