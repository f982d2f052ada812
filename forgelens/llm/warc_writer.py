"""Write pages to WARC archives, using revisit records for duplicate payloads."""

from __future__ import annotations

import base64
import gzip
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    make_valid_utf8,
    md5,
    octet_length,
    sha1,
    struct,
    to_json,
)

from forgelens.llm.columns import text_or_empty
from forgelens.llm.frames import join_wide_rows, map_rows, store
from forgelens.llm.warc_format import encode_chunked, format_record
from forgelens.operators.joins import skew_join
from forgelens.operators.ranking import top_k
from forgelens.sources import folders

# The WARC 1.1 profile for a revisit with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_RESPONSE = "application/http;msgtype=response"
_HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\n"
    b"Content-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)
_UNSAFE_IN_FIELD = re.compile(r"[\x00-\x20\x7f]")
_MAX_MEMBER_BYTES = (1 << 24) - 1


@dataclass(frozen=True)
class WarcWriteOptions:
    """Size limits and deduplication threshold for writing WARC records.

    Responses larger than `segment_bytes` are split into continuation records, so a file holds at
    most `records_per_file` * `segment_bytes` bytes of response data. Payloads of at least
    `min_revisit_bytes` are deduplicated.
    """

    segment_bytes: int = 16 << 10
    chunk_bytes: int = 4 << 10
    records_per_file: int = 100_000
    min_revisit_bytes: int = 1000

    def __post_init__(self) -> None:
        if min(self.segment_bytes, self.chunk_bytes, self.records_per_file) < 1:
            raise ValueError("segments, chunks and files cannot be empty")


def write_warc(
    pages: DataFrame,
    folder: str,
    options: WarcWriteOptions = WarcWriteOptions(),
    captured_at: datetime | None = None,
) -> None:
    """Write `page_id`, `url` and `html` to `.warc.gz` files in a new folder.

    Among pages with the same payload, the one with the largest ID is written as the response and
    the rest as revisits. Null `html` becomes an empty payload, and the header for a null ID or URL
    is omitted. Spaces and control characters in URLs are percent-encoded. Rows are deduplicated.

    Each record is a separate gzip member, as indexing tools expect. Files are committed by Spark's
    built-in writer, so task retries do not produce duplicate output.
    """
    timestamp = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    captures = pages.select(
        col("page_id").cast("bigint"),
        make_valid_utf8("url").alias("url"),
        text_or_empty("html").cast("binary").alias("payload"),
    ).withColumn("digest", sha1("payload"))
    joined = join_wide_rows(
        captures, _capture_key(), _find_revisits(captures, options.min_revisit_bytes)
    )
    deduplicated = top_k(joined, ["key"], ["key"], 1, "copy").select(
        "key", "original", "row.*"
    )

    def serialize_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for row in rows:
            for record in _build_records(*row, timestamp, options):
                yield (_gzip_without_last_byte(record),)

    lines = map_rows(deduplicated, serialize_partition, "member binary").select(
        col("member").cast("string")
    )
    lines.write.option("maxRecordsPerFile", options.records_per_file).text(
        folder, compression="none", lineSep="\0"
    )
    spark = pages.sparkSession
    for name in folders.list_names(spark, folder):
        if name.startswith("part-"):
            folders.rename(spark, folder, name, name.removesuffix(".txt") + ".warc.gz")


def _gzip_without_last_byte(record: bytes) -> bytes:
    """Gzip a record and drop the last byte, which the text writer's mandatory separator restores.

    A gzip member ends with the most significant byte of its uncompressed size, which is zero below
    16 MiB. Larger records are split into two members so that the last byte is still zero.
    """
    parts = filter(None, (record[:-_MAX_MEMBER_BYTES], record[-_MAX_MEMBER_BYTES:]))
    return b"".join(gzip.compress(part, compresslevel=1, mtime=0) for part in parts)[
        :-1
    ]


def _capture_key() -> Column:
    return md5(to_json(struct("page_id", "url", "digest")))


def _find_revisits(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Return each revisit's `key` and the key of its `original` response."""
    eligible = captures.filter(octet_length("payload") >= min_bytes)
    digests = store(eligible.select(_capture_key().alias("key"), "page_id", "digest"))
    originals = (
        digests.groupBy("digest")
        .agg(
            F.max(struct("page_id", "key"))["key"].alias("original"),
            count("*").alias("size"),
        )
        .filter(col("size") > 1)
    )
    revisits = skew_join(digests, originals, "digest").filter(
        col("key") != col("original")
    )
    return revisits.select("key", "original").distinct()


def _record_id(key: str, segment_number: int = 1) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.UUID(key), str(segment_number))}>"


def _build_records(
    key: str,
    original_key: str | None,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    timestamp: str,
    options: WarcWriteOptions,
) -> Iterator[bytes]:
    common_fields = {
        "WARC-Date": timestamp,
        "WARC-Target-URI": url
        and _UNSAFE_IN_FIELD.sub(lambda match: quote(match[0]), url),
    }
    first_record_fields = {
        "WARC-Type": "revisit" if original_key else "response",
        "WARC-Record-ID": _record_id(key),
        **common_fields,
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type": _HTTP_RESPONSE,
    }
    if original_key:
        revisit_fields = {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original_key),
        }
        yield format_record(first_record_fields | revisit_fields, _HTTP_HEAD)
        return

    block = _HTTP_HEAD + encode_chunked(payload, options.chunk_bytes)
    segment_bytes = options.segment_bytes
    segment_fields = {"WARC-Segment-Number": 1 if len(block) > segment_bytes else None}
    yield format_record(first_record_fields | segment_fields, block[:segment_bytes])
    for segment_number, offset in enumerate(
        range(segment_bytes, len(block), segment_bytes), start=2
    ):
        continuation_fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _record_id(key, segment_number),
            **common_fields,
            "WARC-Segment-Origin-ID": first_record_fields["WARC-Record-ID"],
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if offset + segment_bytes >= len(block) else None
            ),
        }
        yield format_record(continuation_fields, block[offset : offset + segment_bytes])
