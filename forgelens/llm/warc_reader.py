"""Read WARC archives, including records segmented across multiple files.

Unsegmented records are decoded without a shuffle. Only segments are shuffled: they are grouped by
origin ID, sorted by segment number, and validated against the declared total length. A corrupt
record does not affect other records; it is returned with an error `status` and a null payload.
"""

from __future__ import annotations

import base64
import hashlib
import io
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, octet_length, sha1, struct

from forgelens.llm.frames import map_rows, store
from forgelens.llm.warc_format import (
    RECORD_END,
    WarcRecord,
    HttpResponse,
    parse_non_negative_int,
    parse_records,
    parse_response,
)
from forgelens.operators.joins import skew_join

_SEGMENT_SCHEMA = (
    "origin string, number bigint, fields map<string, string>, block binary"
)
_DECODED_SCHEMA = """fields map<string, string>, n_segments int, http_status int, content_type string,
    content_encoding string, payload binary, status string"""


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per logical record in the `.warc` and `.warc.gz` files under `folder`.

    The columns are `record_id`, `record_type`, `url`, `page_id`, `original_id` (for revisits), all
    header `fields`, `n_segments`, the response's `http_status`, `content_type` and
    `content_encoding`, the `payload` with transfer encoding removed, and `status`: ok, malformed,
    truncated, missing_segment, wrong_length, bad_framing or wrong_digest. Segments are deduplicated.
    """
    chunks = _read_file_chunks(spark, folder)

    def decode_unsegmented(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            _decode_record(record, 1)
            for record in _iter_records(rows)
            if not _get_origin_id(record)
        )

    def extract_segments(rows: Iterator[tuple]) -> Iterator[tuple]:
        for record in _iter_records(rows):
            if origin_id := _get_origin_id(record):
                segment_number = parse_non_negative_int(
                    record.fields.get("warc-segment-number")
                )
                yield origin_id, segment_number, record.fields, record.block

    def decode_segmented(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            _decode_record(*_reassemble_segments(group))
            for _, group in groupby(rows, itemgetter(0))
        )

    # Parsing twice is cheaper than shuffling or materializing the many unsegmented records.
    segments = (
        map_rows(chunks, extract_segments, _SEGMENT_SCHEMA)
        .repartition("origin")
        .sortWithinPartitions("origin", "number")
    )
    records = map_rows(chunks, decode_unsegmented, _DECODED_SCHEMA).union(
        map_rows(segments, decode_segmented, _DECODED_SCHEMA)
    )
    fields = col("fields")
    return records.select(
        fields["warc-record-id"].alias("record_id"),
        fields["warc-type"].alias("record_type"),
        fields["warc-target-uri"].alias("url"),
        fields["warc-page-id"].try_cast("bigint").alias("page_id"),
        fields["warc-refers-to"].alias("original_id"),
        "*",
    )


def list_captures(records: DataFrame) -> DataFrame:
    """List responses and revisits with payload metadata, resolving revisits to their originals.

    Returns `page_id`, `payload_bytes`, `payload_digest` (SHA-1), `record_type`, `refers_to` (the
    `page_id` of a revisit's response), `url`, `n_segments` and `status`. The payload columns are
    null if the payload is corrupt or the referenced response is missing from `records`.
    """
    captures = store(
        records.filter(col("record_type").isin("response", "revisit")).select(
            *(
                "record_id",
                "record_type",
                "url",
                "page_id",
                "original_id",
                "n_segments",
                "status",
            ),
            struct(
                octet_length("payload").cast("bigint").alias("payload_bytes"),
                sha1("payload").alias("payload_digest"),
            ).alias("content"),
        )
    )
    responses = captures.filter(col("record_type") == "response")
    originals = responses.select(
        col("record_id").alias("original_id"),
        col("page_id").alias("refers_to"),
        "content",
    ).dropDuplicates(["original_id"])
    revisits = captures.filter(col("record_type") == "revisit").drop("content")
    resolved = skew_join(revisits, originals, "original_id", "left")
    return responses.unionByName(resolved, allowMissingColumns=True).select(
        "page_id",
        "content.*",
        "record_type",
        "refers_to",
        "url",
        "n_segments",
        "status",
    )


def _read_file_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Read each `file` as consecutive rows of bytes within a single partition.

    Compressed files are streamed regardless of size. Uncompressed files are read as a single chunk,
    because the text reader would split them across partitions.
    """
    compressed = spark.read.text(
        folder,
        lineSep=RECORD_END.decode(),
        pathGlobFilter="*.warc.gz",
        recursiveFileLookup=True,
    ).select(
        col("_metadata.file_path").alias("file"),
        concat(col("value").cast("binary"), lit(RECORD_END)).alias("part"),
    )
    uncompressed = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.warc", recursiveFileLookup=True
    )
    return compressed.union(uncompressed.select("path", "content"))


class _ConcatenatedStream(io.RawIOBase):
    """A read-only binary stream over a sequence of byte chunks."""

    def __init__(self, chunks: Iterable[bytes]) -> None:
        self._parts = map(io.BytesIO, chunks)
        self._current = io.BytesIO()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while self._current is not None:
            if bytes_read := self._current.readinto(buffer):
                return bytes_read
            self._current = next(self._parts, None)
        return 0


def _iter_records(rows: Iterator[tuple]) -> Iterator[WarcRecord]:
    for _, file_rows in groupby(rows, itemgetter(0)):
        yield from parse_records(
            io.BufferedReader(_ConcatenatedStream(map(itemgetter(1), file_rows)))
        )


def _get_origin_id(record: WarcRecord) -> str | None:
    """Return a segment's logical record ID, or None if the record is corrupt or unsegmented."""
    if record.fault or "warc-segment-number" not in record.fields:
        return None
    return record.fields.get("warc-segment-origin-id") or record.fields.get(
        "warc-record-id"
    )


def _reassemble_segments(segments: Iterable[tuple]) -> tuple[WarcRecord, int]:
    segments_by_number: dict[int | None, WarcRecord] = {}
    for _, segment_number, fields, block in segments:
        segments_by_number.setdefault(segment_number, WarcRecord(dict(fields), block))
    ordered = list(segments_by_number.values())
    block = b"".join(segment.block for segment in ordered)
    declared_length = parse_non_negative_int(
        ordered[-1].fields.get("warc-segment-total-length")
    )
    if declared_length is None or list(segments_by_number) != list(
        range(1, len(ordered) + 1)
    ):
        error = "missing_segment"
    else:
        error = None if declared_length == len(block) else "wrong_length"
    return WarcRecord(ordered[0].fields, block, error), len(ordered)


def _decode_record(record: WarcRecord, n_segments: int) -> tuple:
    fields, block, error = record
    record_type = fields.get("warc-type")
    response = HttpResponse(payload=block)
    if not error and record_type == "continuation":
        error = "missing_segment"
    if not error and record_type == "response":
        if fields.get("content-type", "").startswith("application/http"):
            response = parse_response(block)
        if response.payload is None:
            error = "bad_framing"
        elif not _matches_digest(
            response.payload, fields.get("warc-payload-digest", "")
        ):
            error = "wrong_digest"
    if error or record_type == "revisit":
        response = response._replace(payload=None)
    return fields, n_segments, *response, error or "ok"


def _matches_digest(payload: bytes, declared_digest: str) -> bool:
    """Check a payload against a base32 or hex digest. Unsupported algorithms always pass."""
    algorithm, _, value = declared_digest.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256"):
        return True
    digest = hashlib.new(algorithm, payload).digest()
    base32_digest = base64.b32encode(digest).decode().lower()
    return value.rstrip("=") in (digest.hex(), base32_digest.rstrip("="))
