"""Extract HTML pages from WARC records.

Response payloads are decompressed and decoded using their declared charset. Each revisit resolves
to the text of the response it references, even when many revisits reference the same response.
"""

from __future__ import annotations

import codecs
import re
import zlib
from collections.abc import Iterator
from contextlib import suppress

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from forgelens.llm.frames import extend_schema, map_rows, store
from forgelens.operators.joins import skew_join

MAX_INFLATED_BYTES = 64 << 20

# zlib wbits values to try for each content encoding. Some servers send raw deflate with no header.
_WINDOW_BITS = {"gzip": (31,), "x-gzip": (31,), "deflate": (15, -15)}
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
_CHARSET_PATTERN = re.compile(
    r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE | re.ASCII
)
_META_CHARSET_PATTERN = re.compile(
    rf"<meta\s[^>]*?{_CHARSET_PATTERN.pattern}", _CHARSET_PATTERN.flags
)
# The HTML spec requires the charset declaration to appear within this many leading bytes.
_HEAD_BYTES = 1024
# Decode pages that declare ASCII or Latin-1 as Windows-1252, matching browser behavior.
_CHARSET_OVERRIDES = {"ascii": "cp1252", "iso8859-1": "cp1252"}


def extract_pages(
    records: DataFrame, max_inflated_bytes: int = MAX_INFLATED_BYTES
) -> DataFrame:
    """Return `page_id`, `url`, `html`, `http_status` and `status` for each response and revisit.

    `records` is the output of `read_warc`. `html` is null unless `status` is ok. Any other status
    is either inherited from the record or one of bad_encoding, too_large (decompressed size exceeds
    `max_inflated_bytes`) and missing_original (a revisit has no readable response). Undecodable
    bytes are replaced with U+FFFD. Records are not deduplicated.
    """

    def decode_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for *passthrough, content_type, encodings, payload, status in rows:
            if payload is not None:
                payload, status = decompress_payload(
                    payload, encodings or "", max_inflated_bytes
                )
            yield *passthrough, (
                None if payload is None else decode_page(payload, content_type or "")
            ), status

    passthrough_cols = [
        "record_id",
        "record_type",
        "original_id",
        "page_id",
        "url",
        "http_status",
    ]
    captures = records.filter(col("record_type").isin("response", "revisit")).select(
        *passthrough_cols, "content_type", "content_encoding", "payload", "status"
    )
    schema = extend_schema(records, passthrough_cols, "html string, status string")
    pages = store(map_rows(captures, decode_partition, schema))
    responses = pages.filter(col("record_type") == "response")
    revisits = _resolve_revisits(
        pages.filter(col("record_type") == "revisit"), responses
    )
    return responses.unionByName(revisits).select(
        "page_id", "url", "html", "http_status", "status"
    )


def _resolve_revisits(revisits: DataFrame, responses: DataFrame) -> DataFrame:
    """Fill in each revisit's `html` and `http_status` from the response it references.

    The referenced IDs are materialized first so that a small set is broadcast, avoiding a shuffle.
    """
    is_ok = col("status") == "ok"
    originals = (
        responses.filter(is_ok)
        .select(col("record_id").alias("original_id"), "html", "http_status")
        .join(
            store(revisits.select("original_id").distinct()), "original_id", "left_semi"
        )
        .dropDuplicates(["original_id"])
    )
    status = when(is_ok & col("html").isNull(), "missing_original").otherwise(
        col("status")
    )
    joined = skew_join(
        revisits.drop("html", "http_status"), originals, "original_id", "left"
    )
    return joined.withColumns({"html": when(is_ok, col("html")), "status": status})


def decompress_payload(
    payload: bytes, encodings: str, max_bytes: int
) -> tuple[bytes | None, str]:
    """Decode the listed content encodings in reverse order and return the content and its status."""
    for encoding in reversed(encodings.lower().replace(",", " ").split()):
        if payload and encoding != "identity":
            attempts = (
                _decompress_members(payload, bits, max_bytes)
                for bits in _WINDOW_BITS.get(encoding, ())
            )
            payload = next(
                (content for content in attempts if content is not None), None
            )
            if payload is None:
                return None, "bad_encoding"
            if len(payload) > max_bytes:
                return None, "too_large"
    return payload, "ok"


def _decompress_members(
    compressed: bytes, window_bits: int, max_bytes: int
) -> bytes | None:
    """Decompress all members, capping the output at `max_bytes` + 1. Return None if corrupt."""
    content = bytearray()
    while compressed and len(content) <= max_bytes:
        decompressor = zlib.decompressobj(window_bits)
        try:
            content += decompressor.decompress(compressed, max_bytes + 1 - len(content))
        except zlib.error:
            return None
        if not decompressor.eof and len(content) <= max_bytes:
            return None
        compressed = decompressor.unused_data
    return bytes(content)


def decode_page(content: bytes, content_type: str) -> str:
    """Decode a page using the first usable charset: BOM, HTTP header, meta tag, then UTF-8."""
    charsets = [
        charset for bom, charset in _BYTE_ORDER_MARKS.items() if content.startswith(bom)
    ]
    charsets += _CHARSET_PATTERN.findall(content_type)
    charsets += _META_CHARSET_PATTERN.findall(content[:_HEAD_BYTES].decode("latin-1"))
    for charset in charsets:
        # Some Python codecs are not charsets, and either raise or produce lone surrogates.
        with suppress(LookupError, UnicodeError):
            codec = codecs.lookup(charset).name
            return (
                content.decode(_CHARSET_OVERRIDES.get(codec, codec), "replace")
                .encode()
                .decode()
            )
    return content.decode(errors="replace")
