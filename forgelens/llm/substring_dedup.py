"""Exact substring deduplication using a bucketed suffix array.

Shuffling every suffix would move many times the corpus size, so suffixes are grouped into pieces:

1. Each suffix is bucketed by an anchor q-gram within its first 200 bytes. Consecutive suffixes
   usually share an anchor and form one piece. Only its location and two hashes are shuffled.
2. Buckets with a single piece are dropped, as their suffixes are unique. Duplicate pieces,
   identified by those hashes, are merged, since refinement cannot distinguish their suffixes.
3. Bytes are fetched only for the remaining buckets, which are sorted by bucket-pointer refinement.
   Suffixes that still share a bucket at full depth are duplicates.
4. Buckets too large for a single task are refined by an additional shuffle of their suffixes.

Texts are compared as UTF-8 bytes, and matches never cross document boundaries. Duplicates are
detected on the original input, and every occurrence is removed, including the first. Each row is a
separate document, so duplicate rows match each other. IDs may be null. Texts shorter than the
match length are left unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    inline,
    lit,
    md5,
    pmod,
    sequence,
    shiftleft,
    struct,
    substring,
    transform,
    unhex,
    xxhash64,
)

from forgelens.llm.columns import let, text_or_empty, row_key
from forgelens.llm.frames import (
    extend_schema,
    map_rows,
    store,
    materialize_with_metrics,
)
from forgelens.llm.suffix_buckets import (
    MAX_ANCHORED_BYTES,
    find_anchor_runs,
    sort_suffixes,
)
from forgelens.operators.joins import skew_join

MIN_BYTES = 200
MAX_BUCKET_PIECES = 8192

# Small buckets are sorted together in batches of roughly this many pieces.
_PIECES_PER_SORT = 1024
# Number of suffixes processed at a time when splitting a long text into pieces.
_CHUNK_SIZE = 1 << 16

# Columns that identify a run of consecutive suffixes in one document.
_RUN_COLUMNS = ["key", "start", "suffixes"]


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    max_bucket_pieces: int = MAX_BUCKET_PIECES,
) -> DataFrame:
    """Remove every substring of at least `min_bytes` bytes that occurs more than once.

    Returns each row's `doc_id`, `n_bytes`, the maximal removed `spans` as [`start`, `end`) ranges,
    and the `kept` bytes. A span may split a multi-byte character. `max_bucket_pieces` bounds
    per-task memory and does not affect the result.
    """
    if not 0 < min_bytes <= MAX_ANCHORED_BYTES - _CHUNK_SIZE:
        raise ValueError(
            f"min_bytes must be from 1 to {MAX_ANCHORED_BYTES - _CHUNK_SIZE}"
        )
    texts = docs.select(
        row_key().alias("key"), text_or_empty().cast("binary").alias("bytes")
    )
    pieces = store(_filter_shared_buckets(store(_split_into_pieces(texts, min_bytes))))
    distinct_pieces = store(
        pieces.groupBy("bucket", "content").agg(
            count("*").alias("copies"), F.min(struct(*_RUN_COLUMNS)).alias("place")
        )
    )
    duplicates = distinct_pieces.filter(col("copies") > 1).select("bucket", "content")
    runs = skew_join(pieces, duplicates, ["bucket", "content"], "left_semi").select(
        _RUN_COLUMNS
    )

    unsorted, metrics = materialize_with_metrics(
        _filter_unsorted_buckets(distinct_pieces, max_bucket_pieces),
        pieces=count("*"),
        crowded=count_if("crowded"),
    )
    small_buckets = _with_bytes(unsorted.filter(~col("crowded")), texts, min_bytes)
    runs = runs.union(_refine_in_tasks(small_buckets, metrics["pieces"], min_bytes))
    if metrics["crowded"]:
        oversized_buckets = store(
            _with_bytes(unsorted.filter("crowded"), texts, min_bytes)
        )
        runs = runs.union(_refine_by_shuffle(oversized_buckets, min_bytes))
    return _remove_spans(texts, runs, min_bytes)


def _split_into_pieces(texts: DataFrame, depth: int) -> DataFrame:
    """Return each run of suffixes sharing an anchor, with its `bucket` and `content` hashes."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = [
                _split_chunk(row_index, text, offset, depth)
                for row_index, text in enumerate(batch["bytes"].to_pylist())
                for offset in range(0, len(text) - depth + 1, _CHUNK_SIZE)
            ]
            if pieces:
                row_indices, starts, counts, buckets, hashes = np.concatenate(
                    pieces, axis=1
                )
                columns = [
                    starts.astype(np.int32),
                    counts.astype(np.int32),
                    buckets,
                    hashes,
                ]
                names = [*_RUN_COLUMNS, "bucket", "content"]
                yield pa.record_batch(
                    [batch["key"].take(row_indices), *columns], names=names
                )

    extra_fields = "start int, suffixes int, bucket bigint, content bigint"
    return texts.mapInArrow(split_batches, extend_schema(texts, ["key"], extra_fields))


def _split_chunk(row_index: int, text: bytes, offset: int, depth: int) -> np.ndarray:
    chunk = text[offset : offset + _CHUNK_SIZE + depth - 1]
    starts, buckets = find_anchor_runs(chunk, depth)
    ends = np.append(starts[1:], len(chunk) - depth + 1)
    unsigned_hashes = [
        xxhash.xxh3_64_intdigest(chunk[start : end + depth - 1])
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
    ]
    hashes = np.array(unsigned_hashes, np.uint64).view(np.int64)
    return np.array(
        [
            np.full(len(starts), row_index),
            offset + starts,
            ends - starts,
            buckets,
            hashes,
        ]
    )


def _filter_shared_buckets(pieces: DataFrame) -> DataFrame:
    shared_buckets = (
        pieces.groupBy("bucket").count().filter(col("count") > 1).select("bucket")
    )
    return skew_join(pieces, shared_buckets.hint("shuffle_hash"), "bucket", "left_semi")


def _filter_unsorted_buckets(pieces: DataFrame, max_pieces: int) -> DataFrame:
    """Return the distinct pieces of buckets where at least one piece occurs only once."""
    buckets = (
        pieces.groupBy("bucket")
        .agg(
            F.min("copies").alias("fewest"), (count("*") > max_pieces).alias("crowded")
        )
        .filter(col("fewest") == 1)
    )
    return skew_join(pieces, buckets, "bucket").select(
        "place.*", "bucket", "copies", "crowded"
    )


def _join_texts(texts: DataFrame, right: DataFrame) -> DataFrame:
    """Left-join onto `texts` by `key`. All joins to `texts` use this so its shuffle is reused."""
    return skew_join(texts, right.hint("shuffle_hash"), "key", "left")


def _with_bytes(pieces: DataFrame, texts: DataFrame, depth: int) -> DataFrame:
    piece_struct = struct("start", "suffixes", "bucket", "copies")
    doc_pieces = pieces.groupBy("key").agg(collect_list(piece_struct).alias("wanted"))

    def extract_pieces(text: Column) -> Column:
        def add_bytes(piece: Column) -> Column:
            piece_bytes = substring(
                text, piece["start"] + 1, piece["suffixes"] + depth - 1
            )
            return piece.withField("bytes", piece_bytes)

        return transform("wanted", add_bytes)

    return _join_texts(texts, doc_pieces).select(
        "key", inline(let(col("bytes"), extract_pieces))
    )


def _refine_in_tasks(pieces: DataFrame, n_pieces: int, depth: int) -> DataFrame:
    """Return the runs of duplicate suffixes within pieces that occur only once."""

    def refine_group(group: pa.Table) -> pa.Table:
        starts, counts, copies = map(
            np.asarray, group.select(["start", "suffixes", "copies"])
        )
        _, pointers = sort_suffixes(b"".join(group["bytes"].to_pylist()), depth)
        # Skip suffixes whose first `depth` bytes cross into the next piece.
        piece_ids = np.repeat(np.arange(len(counts)), counts)
        positions = np.arange(len(piece_ids)) + piece_ids * (depth - 1)
        buckets = pointers[positions]
        duplicates = np.flatnonzero(
            (np.bincount(buckets)[buckets] > 1) & (copies[piece_ids] == 1)
        )
        run_starts = np.flatnonzero(
            np.diff(duplicates + piece_ids[duplicates], prepend=-2) > 1
        )
        run_piece_ids = piece_ids[duplicates[run_starts]]
        offsets = duplicates[run_starts] - (np.cumsum(counts) - counts)[run_piece_ids]
        lengths = np.diff(run_starts, append=len(duplicates))
        columns = [
            (starts[run_piece_ids] + offsets).astype(np.int32),
            lengths.astype(np.int32),
        ]
        return pa.table(
            [group["key"].take(run_piece_ids), *columns], names=_RUN_COLUMNS
        )

    group_id = pmod(xxhash64("bucket"), lit(n_pieces // _PIECES_PER_SORT + 1))
    grouped = pieces.withColumn("group", group_id).groupBy("group")
    return grouped.applyInArrow(
        refine_group, extend_schema(pieces, ["key"], "start int, suffixes int")
    )


def _refine_by_shuffle(pieces: DataFrame, depth: int) -> DataFrame:
    """Find duplicate suffixes by hashing their first `depth` bytes, with map-side counting."""
    suffixes = pieces.withColumn(
        "offset", explode(sequence(lit(0), col("suffixes") - 1))
    ).select(
        "key",
        (col("start") + col("offset")).alias("start"),
        lit(1).alias("suffixes"),
        unhex(md5(substring("bytes", col("offset") + 1, depth))).alias("bucket"),
    )
    return _filter_shared_buckets(suffixes).select(_RUN_COLUMNS)


def _remove_spans(texts: DataFrame, runs: DataFrame, depth: int) -> DataFrame:
    # Pack start and end into one bigint to keep the list small for long, fully duplicated texts.
    end = col("start") + col("suffixes") + (depth - 1)
    packed = shiftleft(col("start").cast("bigint"), 32) + end
    joined = _join_texts(
        texts, runs.groupBy("key").agg(collect_set(packed).alias("covered"))
    )
    joined = joined.select(col("key.id").alias("doc_id"), "bytes", "covered")

    def strip_spans(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text, packed_spans in rows:
            spans = _merge_spans(packed_spans or [])
            bounds = [0, *(bound for span in spans for bound in span), len(text)]
            gaps = zip(bounds[::2], bounds[1::2], strict=True)
            yield doc_id, len(text), spans, b"".join(
                text[start:end] for start, end in gaps
            )

    extra_fields = (
        "n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"
    )
    return map_rows(
        joined, strip_spans, extend_schema(joined, ["doc_id"], extra_fields)
    )


def _merge_spans(packed_spans: list[int]) -> list[tuple[int, int]]:
    spans: list[tuple[int, int]] = []
    for packed in sorted(packed_spans):
        start, end = divmod(packed, 1 << 32)
        if not spans or start > spans[-1][1]:
            spans.append((start, end))
        elif end > spans[-1][1]:
            spans[-1] = (spans[-1][0], end)
    return spans
