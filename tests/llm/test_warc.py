"""Tests for reading and writing WARC archives. The pages and corrupt records are synthetic."""

import gzip
import hashlib
import zlib

import pytest
from hypothesis import given, strategies

from forgelens.llm.warc_format import (
    HttpResponse,
    encode_chunked,
    format_record,
    parse_response,
)
from forgelens.llm.warc_pages import decode_page, decompress_payload, extract_pages
from forgelens.llm.warc_reader import list_captures, read_warc
from forgelens.llm.warc_writer import WarcWriteOptions, write_warc
from tests.builders import values
from tests.llm.texts import to_sorted_tuples, documents, generate_text

PAGES_SCHEMA = "page_id bigint, url string, html string"
CHUNKED_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"


def make_response_record(record_id, block, **extra_headers):
    base_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        "Content-Type": "application/http",
    }
    return format_record(
        base_headers | {key.replace("_", "-"): v for key, v in extra_headers.items()},
        block,
    )


def make_segmented_records(record_id, block, total=None):
    """Split a block into a response record and two continuation records."""
    continuation_headers = {
        "WARC-Type": "continuation",
        "WARC-Segment-Origin-ID": record_id,
    }
    last_segment_headers = {
        "WARC-Segment-Number": 3,
        "WARC-Segment-Total-Length": total or len(block),
    }
    return [
        make_response_record(record_id, block[:20], WARC_Segment_Number=1),
        format_record(continuation_headers | {"WARC-Segment-Number": 2}, block[20:55]),
        format_record(continuation_headers | last_segment_headers, block[55:]),
    ]


@given(strategies.binary(max_size=200), strategies.integers(1, 50))
def test_chunked_framing_round_trips(payload, chunk_size):
    assert parse_response(
        CHUNKED_HEADERS + encode_chunked(payload, chunk_size)
    ) == HttpResponse(200, payload=payload)


@pytest.mark.parametrize(
    ("body", "payload"),
    [
        (
            b"2;name=value\r\nab\r\nA \r\n0123456789\r\n0\r\nExpires: 0\r\n\r\n",
            b"ab0123456789",
        ),
        (b"2\r\nab\r\n", None),
        (b"5\r\nab\r\n0\r\n\r\n", None),
        (b"-2\r\nab\r\n0\r\n\r\n", None),
    ],
)
def test_accepts_chunk_extensions_and_trailers_but_rejects_invalid_framing(
    body, payload
):
    assert parse_response(CHUNKED_HEADERS + body) == HttpResponse(200, payload=payload)


def test_segmented_pages_round_trip_across_multiple_files(spark, tmp_path):
    embedded_record = make_response_record("<urn:x>", b"0\r\n\r\n").decode()
    bodies = [
        None,
        "",
        "é🚀\0" * 70,
        "\r\n\r\n\r\r\n\r\n\r\n",
        embedded_record,
        "\ufeff" + generate_text(0, 900),
    ]
    rows = [(n, f"http://example.com/{n}", html) for n, html in enumerate(bodies)]
    rows += [(None, None, "no id"), (1, "http://example.com/1", "same id")]
    pages_df = documents(
        spark, [*rows, rows[2], (9, "http://a/ b\r\nX: y", "x")], PAGES_SCHEMA
    )
    write_warc(
        pages_df,
        str(tmp_path / "out"),
        WarcWriteOptions(300, chunk_bytes=70, records_per_file=4),
    )
    records_df = read_warc(spark, str(tmp_path / "out")).filter(
        "status = 'ok' AND http_status = 200"
    )
    expected = [(*row[:2], row[2] or "") for row in rows] + [
        (9, "http://a/%20b%0D%0AX:%20y", "x")
    ]
    assert to_sorted_tuples(
        records_df.selectExpr("page_id", "url", "string(payload)")
    ) == to_sorted_tuples(expected)
    assert max(values(records_df, "n_segments")) > 10


def test_writes_each_record_as_separate_gzip_member(spark, tmp_path):
    write_warc(
        documents(spark, [(1, "http://a/", generate_text(0, 500_000))], PAGES_SCHEMA),
        f"{tmp_path}/out",
    )
    data = b"".join(file.read_bytes() for file in tmp_path.glob("out/*.warc.gz"))
    records = []
    while data:
        decompressor = zlib.decompressobj(wbits=31)
        records.append(decompressor.decompress(data))
        assert decompressor.eof
        data = decompressor.unused_data
    assert all(
        r.startswith(b"WARC/1.1\r\n") and r.endswith(b"\r\n\r\n") for r in records
    )
    assert values(read_warc(spark, str(tmp_path)), "n_segments", "status") == [
        (len(records), "ok")
    ]


def test_supports_records_larger_than_16_mb(spark, tmp_path):
    pages_df = documents(spark, [(1, "http://a/", "x" * 17_000_000)], PAGES_SCHEMA)
    write_warc(pages_df, f"{tmp_path}/out", WarcWriteOptions(segment_bytes=1 << 30))
    captures_df = list_captures(read_warc(spark, str(tmp_path)))
    assert values(captures_df, "payload_bytes", "n_segments") == [(17_000_000, 1)]


def test_deduplicates_large_payloads_under_max_page_id(spark, tmp_path):
    large_html, small_html = "é" * 500, "x" * 999
    rows = [
        (1, large_html),
        (10, large_html),
        (9, large_html),
        (None, large_html),
        (2, small_html),
        (3, small_html),
    ]
    write_warc(
        documents(spark, [(n, "u", html) for n, html in rows], PAGES_SCHEMA),
        f"{tmp_path}/out",
    )
    captures_df = list_captures(read_warc(spark, f"{tmp_path}/out"))
    large_digest, small_digest = (
        hashlib.sha1(html.encode()).hexdigest() for html in (large_html, small_html)
    )
    assert to_sorted_tuples(
        captures_df.select(captures_df.columns[:5])
    ) == to_sorted_tuples(
        [(n, 1000, large_digest, "revisit", 10) for n in (1, 9, None)]
        + [(10, 1000, large_digest, "response", None)]
        + [(n, 999, small_digest, "response", None) for n in (2, 3)]
    )


def test_corrupt_records_do_not_affect_valid_records(spark, tmp_path):
    block = CHUNKED_HEADERS + encode_chunked(b"the payload", 4)
    complete, missing_middle, missing_last = (
        make_segmented_records(record_id, block)
        for record_id in ("whole", "gap", "open")
    )
    plain_records = [
        complete[2],
        missing_middle[0],
        b"noise\r\nnoise\r\n",
        complete[0],
        *missing_last[:2],
        complete[2],
    ]
    plain_records += [
        make_response_record("framing", block[:-9]),
        make_response_record("cut", block)[:-10],
    ]
    gzip_records = [
        complete[1],
        missing_middle[2],
        *make_segmented_records("length", block, total=5),
    ]
    gzip_records += [
        make_response_record("digest", block, WARC_Payload_Digest="sha1:AAAA")
    ]
    gzip_records += [
        make_response_record(
            "unchunked", b"HTTP/1.0 404 Gone\r\nA: b\r\n c\r\n\r\nthe payload"
        )
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(plain_records))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(gzip_records)))
    records_df = read_warc(spark, str(tmp_path))
    assert to_sorted_tuples(
        records_df.selectExpr("record_id", "status", "string(payload)")
    ) == to_sorted_tuples(
        [
            ("whole", "ok", "the payload"),
            ("unchunked", "ok", "the payload"),
            ("gap", "missing_segment", None),
            ("open", "missing_segment", None),
            ("length", "wrong_length", None),
            ("framing", "bad_framing", None),
            ("digest", "wrong_digest", None),
            ("cut", "truncated", None),
            (None, "malformed", None),
        ]
    )


@pytest.mark.parametrize(
    ("payload", "encodings", "expected"),
    [
        (b"plain", "identity", (b"plain", "ok")),
        (b"", "gzip", (b"", "ok")),
        (gzip.compress(b""), "gzip", (b"", "ok")),
        (
            gzip.compress(b"two ") + gzip.compress(b"members"),
            "GZIP",
            (b"two members", "ok"),
        ),
        (zlib.compress(b"bare", wbits=-15), "deflate", (b"bare", "ok")),
        (gzip.compress(zlib.compress(b"both")), "deflate, gzip", (b"both", "ok")),
        (gzip.compress(bytes(100)), "gzip", (bytes(100), "ok")),
        (gzip.compress(bytes(101)), "gzip", (None, "too_large")),
        (gzip.compress(b"cut off")[:-3], "gzip", (None, "bad_encoding")),
        (b"plain", "gzip", (None, "bad_encoding")),
        (b"plain", "unheard-of", (None, "bad_encoding")),
    ],
    ids=range(11),
)
def test_decompresses_payload_within_size_limit(payload, encodings, expected):
    assert decompress_payload(payload, encodings, max_bytes=100) == expected


@pytest.mark.parametrize(
    ("text", "codec", "content_type"),
    [
        ("é🚀", "utf-8", ""),
        ("é🚀", "utf-16", "text/html; charset=utf-8"),
        ("é €", "cp1252", 'text/html; Charset="ISO-8859-1"'),
        ("<meta charset=koi8-r>да", "koi8-r", "text/html; charset=unheard-of"),
        ("<meta charset=koi8-r>да", "utf-8", "text/html; charset=utf-8"),
        ("é", "utf-8", "text/html; charset=hex"),
        ("+2AA-", "utf-8", "text/html; charset=utf-7"),
    ],
)
def test_decodes_page_with_detected_charset(text, codec, content_type):
    assert decode_page(text.encode(codec), content_type) == text


@pytest.mark.parametrize("count", [0, 300])
def test_revisit_records_resolve_to_original_payload(
    spark, tmp_path, as_if_large, count
):
    bodies = [generate_text("hot", 400), None, "é"]
    rows = [(n or None, f"http://a/{n}", bodies[n % 3]) for n in range(count)]
    write_warc(
        documents(spark, rows, PAGES_SCHEMA),
        f"{tmp_path}/out",
        WarcWriteOptions(segment_bytes=500),
    )
    records_df = read_warc(spark, f"{tmp_path}/out")
    assert records_df.filter("record_type = 'revisit'").count() == max(
        0, count // 3 - 1
    )
    assert to_sorted_tuples(extract_pages(records_df)) == to_sorted_tuples(
        (*row[:2], row[2] or "", 200, "ok") for row in rows
    )


def test_unrecoverable_pages_report_error_status(spark, tmp_path):
    def make_revisit_record(page_id, original_record_id):
        warc_headers = {
            "WARC-Type": "revisit",
            "WARC-Page-ID": page_id,
            "WARC-Refers-To": original_record_id,
        }
        return format_record(warc_headers, b"")

    http_headers = b"HTTP/1.1 200 OK\r\nContent-Type: a/b;charset=latin1\r\nContent-Encoding: gzip\r\n\r\n"
    records = [
        make_response_record(
            "good", http_headers + gzip.compress(b"caf\xe9"), WARC_Page_ID=1
        )
    ] * 2
    records += [
        make_response_record("bad", http_headers + b"not packed", WARC_Page_ID=2)
    ]
    records += [
        make_revisit_record(3, "good"),
        make_revisit_record(4, "bad"),
        make_revisit_record(5, None),
        make_revisit_record(6, "good")[:-2],
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    assert values(
        extract_pages(read_warc(spark, str(tmp_path))), "page_id", "html", "status"
    ) == [
        *[(1, "café", "ok")] * 2,
        (2, None, "bad_encoding"),
        (3, "café", "ok"),
        (4, None, "missing_original"),
        (5, None, "missing_original"),
        (6, None, "truncated"),
    ]
