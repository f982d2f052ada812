"""Pack documents into training sequences, mixing sources in target proportions.

Each source is a queue of its documents in a seeded random order. Deficit round-robin over the
queues fills each window of sequences in the target proportions, to within one token per queue,
until a source is exhausted. Documents are split at allocation and sequence boundaries, so each
token is used exactly once and only the final sequence can be short.

Queue positions come from a prefix sum over hash buckets (the `lane` column), so a source of any
size is distributed across all tasks, and each task resumes the schedule with the carried-over
deficits. Texts are tokenized once and their token ids shuffled once. The result does not depend
on the partitioning.

Every row is packed, including those with null or duplicate ids. An empty text yields only the end
token, and a null source is treated as the empty string.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    call_function,
    col,
    desc,
    lit,
    pmod,
    xxhash64,
)
from tokenizers import Tokenizer

from forgelens.llm.columns import sanitize_utf8
from forgelens.llm.frames import (
    extend_schema,
    map_rows,
    store,
    materialize_with_metrics,
)
from forgelens.llm.round_robin import DeficitRoundRobin
from forgelens.llm.tokenizing import BatchEncoder

TOKENIZER_FILE = "byte_bpe_50k.json"

# A single task sums a queue's bucket totals, so past about a million buckets their size grows
# instead of their number.
_LANE_TOKENS = 1 << 18
_MAX_LANE_BITS = 20
_WEIGHT_SCALE = 1 << 40


@dataclass(frozen=True)
class PackingConfig:
    """Settings for the sequence layout and the source mixture.

    `targets` maps sources to their fraction of the tokens; unlisted sources share the remainder.
    By default each source's target is its fraction of the corpus, so none is exhausted early, and
    sources beyond the largest `max_queues` share one queue. The targets apply to every window of
    `window_sequences` sequences. Smaller windows split documents into shorter pieces.
    """

    sequence_tokens: int = 2048
    end_id: int = 1
    pad_id: int = 0
    window_sequences: int = 32
    targets: Mapping[str, float] | None = None
    max_queues: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        proportions = list((self.targets or {}).values())
        if min(proportions, default=1) <= 0 or sum(proportions) > 1 + 1e-9:
            raise ValueError("targets must be positive and add up to at most 1")
        if min(self.sequence_tokens, self.window_sequences, self.max_queues) < 1:
            raise ValueError(
                "sequences, windows and the number of queues must be at least 1"
            )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    packing: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize `text` and return the document pieces that make up the sequences.

    Each piece has its document's `doc_id`, `source` and `doc_tokens`, its `start` in the document,
    its `length`, its `sequence_id`, its `offset` in that sequence, and its token `ids` as
    little-endian uint32 values. The tokenizer defaults to `TOKENIZER_FILE` in `$TOKENIZER_DIR`.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    tokenizer_json = path.read_text(encoding="utf-8")
    max_token_id = max(
        packing.end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()
    )
    id_dtype = "<u2" if max_token_id < 1 << 16 else "<u4"

    tokenized = store(_tokenize(docs, tokenizer_json, packing.end_id, id_dtype))
    queue, sizes, weights = _build_queues(tokenized, packing)
    window_tokens = packing.window_sequences * packing.sequence_tokens
    scheduler = DeficitRoundRobin(sizes, weights, window_tokens)
    queued = _with_queue_positions(
        tokenized.withColumn("queue", queue), sizes, packing.seed
    )
    return _split_into_pieces(queued, scheduler, packing.sequence_tokens, id_dtype)


def assemble_sequences(
    pieces: DataFrame, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Return each `sequence_id` with its `n_tokens`, `ids`, and the `offsets` of its pieces.

    The ids are padded to the full sequence length, unless their count is already a power of two.
    """
    seq_len = packing.sequence_tokens
    pad_id = packing.pad_id

    def concat_pieces(rows: Iterator[tuple]) -> Iterator[tuple]:
        for sequence_id, group in groupby(rows, itemgetter(0)):
            _, offsets, parts = zip(*group, strict=True)
            ids = np.frombuffer(b"".join(parts), "<i4")
            padding = 0 if len(ids).bit_count() == 1 else seq_len - len(ids)
            yield sequence_id, len(ids), np.append(
                ids, np.full(padding, pad_id, "<i4")
            ), offsets

    sorted_pieces = (
        pieces.select("sequence_id", "offset", "ids")
        .repartition("sequence_id")
        .sortWithinPartitions("sequence_id", "offset")
    )
    schema = "sequence_id bigint, n_tokens int, ids array<int>, offsets array<int>"
    return map_rows(sorted_pieces, concat_pieces, schema)


def _tokenize(
    docs: DataFrame, tokenizer_json: str, end_id: int, id_dtype: str
) -> DataFrame:
    broadcast = docs.sparkSession.sparkContext.broadcast({"definition": tokenizer_json})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so each builds its encoder only once.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = BatchEncoder(broadcast.value["definition"])
        for batch in batches:
            ids, ends = broadcast.value["encoder"].encode(batch["text"])
            ids = np.insert(ids.astype(id_dtype), ends, end_id)
            bounds = np.append(0, ends + np.arange(1, len(ends) + 1))
            offsets = (bounds * ids.itemsize).astype(np.int32)
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
            yield (
                batch.drop_columns("text")
                .append_column("doc_tokens", pa.array(np.diff(bounds), pa.int64()))
                .append_column(
                    "ids", pa.Array.from_buffers(pa.binary(), len(ends), buffers)
                )
            )

    texts = docs.select(
        "doc_id",
        sanitize_utf8("source").alias("source"),
        xxhash64("doc_id", "source", "text").alias("lot"),
        sanitize_utf8().alias("text"),
    )
    schema = extend_schema(
        texts, ["doc_id", "source", "lot"], "doc_tokens bigint, ids binary"
    )
    return texts.mapInArrow(encode, schema)


def _build_queues(
    tokenized: DataFrame, packing: PackingConfig
) -> tuple[Column, list[int], list[int]]:
    """Return the queue index column, queue sizes and weights. The last queue is the catch-all."""
    sources, metrics = materialize_with_metrics(
        tokenized.groupBy("source").agg(F.sum("doc_tokens").alias("tokens")),
        all=F.sum("tokens"),
    )
    if packing.targets is None:
        selected_sources = sources.orderBy(desc("tokens"), "source").limit(
            packing.max_queues
        )
    else:
        selected_sources = sources.filter(col("source").isin(list(packing.targets)))
    token_counts = dict(sorted(selected_sources.collect()))
    sizes = [*token_counts.values(), (metrics["all"] or 0) - sum(token_counts.values())]
    if packing.targets is None:
        weights = sizes
    else:
        proportions = [
            *map(packing.targets.get, token_counts),
            1 - sum(packing.targets.values()),
        ]
        weights = [round(proportion * _WEIGHT_SCALE) for proportion in proportions]
    position = array_position(
        lit(list(token_counts)).cast("array<string>"), col("source")
    )
    return (
        pmod(position - 1, lit(len(sizes))),
        sizes,
        [max(1, weight) for weight in weights],
    )


def _with_queue_positions(
    tokenized: DataFrame, sizes: list[int], seed: int
) -> DataFrame:
    """Add the `position` of each document's first token in its queue."""
    bucket_bits = [max(1, (size // _LANE_TOKENS).bit_length()) for size in sizes]
    shifts = lit([64 - min(bits, _MAX_LANE_BITS) for bits in bucket_bits])
    bucketed = tokenized.withColumn("lot", xxhash64(lit(seed), "lot")).withColumn(
        "lane", call_function("shiftright", "lot", shifts[col("queue")])
    )

    def exclusive_prefix_sum(
        value_col: str, partition_cols: list[str], order_col: str
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(value_col).over(window) - col(value_col)

    bucket_offsets = (
        bucketed.groupBy("queue", "lane")
        .agg(F.sum("doc_tokens").alias("tokens"))
        .select(
            "queue",
            "lane",
            exclusive_prefix_sum("tokens", ["queue"], "lane").alias("lane_start"),
        )
    )
    position = col("lane_start") + exclusive_prefix_sum(
        "doc_tokens", ["queue", "lane"], "lot"
    )
    return bucketed.join(bucket_offsets, ["queue", "lane"]).withColumn(
        "position", position
    )


def _split_into_pieces(
    queued: DataFrame, scheduler: DeficitRoundRobin, seq_len: int, id_dtype: str
) -> DataFrame:
    def split_documents(rows: Iterator[tuple]) -> Iterator[tuple]:
        expected = None
        for *doc_values, queue, position, id_bytes in rows:
            if (queue, position) != expected:
                allocations = scheduler.turns(queue, position)
                alloc = next(allocations)
            ids = np.frombuffer(id_bytes, id_dtype).astype("<u4")
            start = 0
            while start < len(ids):
                if position + start == alloc.end:
                    alloc = next(allocations)
                sequence_id, offset = divmod(
                    alloc.place + position + start - alloc.start, seq_len
                )
                end = min(len(ids), alloc.end - position, start + seq_len - offset)
                yield *doc_values, start, end - start, sequence_id, offset, ids[
                    start:end
                ].tobytes()
                start = end
            expected = (queue, position + len(ids))

    doc_cols = ["doc_id", "source", "doc_tokens"]
    piece_schema = (
        "start bigint, length bigint, sequence_id bigint, offset bigint, ids binary"
    )
    rows = queued.select(*doc_cols, "queue", "position", "ids")
    return map_rows(
        rows, split_documents, extend_schema(queued, doc_cols, piece_schema)
    )
