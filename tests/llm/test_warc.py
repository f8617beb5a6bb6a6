"""Tests for WARC round trips and handling of deliberately corrupted synthetic archives."""

import gzip
import hashlib
from base64 import b32encode
from pathlib import Path
from urllib.parse import urlparse

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tablewright.llm.warc import (
    ArchiveLayout,
    read_archives,
    resolve_revisits,
    write_archives,
)
from tablewright.llm.warc_format import (
    RESPONSE_HEAD,
    WarcFormatError,
    encode_chunked,
    format_record,
    extract_http_payload,
    parse_records,
)
from tests.llm.support import prose, table
from tests.support.tables import collect_rows

MESSAGE = RESPONSE_HEAD + encode_chunked(b"hello, world", 5)


def response(record_id: str, block: bytes = MESSAGE, **extra_headers) -> bytes:
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        "Content-Type": "application/http",
    }
    return format_record(
        headers | {k.replace("_", "-"): v for k, v in extra_headers.items()}, block
    )


def make_segments(
    record_id: str, total: int = len(MESSAGE), middle: bytes = MESSAGE[60:95]
) -> list[bytes]:
    def make_continuation(number: int, block: bytes, extra_headers: dict) -> bytes:
        segment_headers = {
            "WARC-Segment-Origin-ID": record_id,
            "WARC-Segment-Number": number,
        }
        return format_record(
            {"WARC-Type": "continuation"} | segment_headers | extra_headers, block
        )

    return [
        response(record_id, MESSAGE[:60], WARC_Segment_Number=1),
        make_continuation(2, middle, {}),
        make_continuation(3, MESSAGE[95:], {"WARC-Segment-Total-Length": total}),
    ]


@given(st.binary(), st.integers(1, 20))
def test_chunked_encoding_round_trips(payload, chunk_bytes):
    assert (
        extract_http_payload(RESPONSE_HEAD + encode_chunked(payload, chunk_bytes))
        == payload
    )


def test_strips_chunk_extensions_and_trailers_and_preserves_unchunked_bodies():
    body = b"A;x=1\r\n0123456789\r\n0\r\nT: 1\r\n\r\n"
    assert extract_http_payload(RESPONSE_HEAD + body) == b"0123456789"
    assert extract_http_payload(b"HTTP/1.1 200 OK\r\n\r\n1\r\nx\r\n") == b"1\r\nx\r\n"


@pytest.mark.parametrize(
    "body", [b"", b"5\r\nabc", b"1\r\nab\r\n0\r\n\r\n", b"1\r\na\r\n", b"x"]
)
def test_rejects_malformed_chunked_encoding(body):
    with pytest.raises(WarcFormatError, match="bad_chunking"):
        extract_http_payload(RESPONSE_HEAD + body)


def test_parses_folded_and_mixed_case_headers():
    record = (
        b"WARC/1.0\r\nwarc-TYPE: re\r\n source\r\nContent-Length: 1\r\n\r\nx\r\n\r\n"
    )
    [parsed] = parse_records(record)
    assert parsed == ({"warc-type": "re source", "content-length": "1"}, b"x")


def test_reassembles_pages_from_segments_across_files(spark, tmp_path):
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n0\r\n\r\n\0🏔" * 9
    htmls = [
        warc_like_html,
        prose(1, 200),
        warc_like_html,
        "x" * 99,
        "x" * 99,
        "é" * 50,
        "é" * 50,
        "",
    ]
    rows = [(n, f"http://a.example/{n}\r\nX: y", html) for n, html in enumerate(htmls)]
    layout = ArchiveLayout(segment_bytes=100, chunk_bytes=7, records_per_file=5)
    path = write_archives(
        spark.createDataFrame(table("pages", rows)), str(tmp_path), layout=layout
    )

    files = [
        gzip.decompress(f.read_bytes())
        for f in Path(urlparse(path).path).glob("*.warc.gz")
    ]
    assert all(
        file.startswith(b"WARC/1.1\r\n") and file.endswith(b"\r\n\r\n")
        for file in files
    )
    assert any(
        file.startswith(b"WARC/1.1\r\nWARC-Type: continuation") for file in files
    )
    records_df = resolve_revisits(read_archives(spark, path))
    assert collect_rows(
        records_df, "page_id", "url", "status", "payload", "refers_to"
    ) == [
        (
            n,
            f"http://a.example/{n}%0D%0AX:%20y",
            "ok",
            html.encode(),
            {2: 0, 6: 5}.get(n),
        )
        for n, html in enumerate(htmls)
    ]


def test_large_records_do_not_require_segmentation(spark):
    pages_df = spark.range(2).selectExpr(
        "id page_id", "'u' url", "repeat(id, 17000000) html"
    )
    path = write_archives(pages_df, layout=ArchiveLayout(segment_bytes=1 << 30))
    sizes_df = read_archives(spark, path).selectExpr(
        "status", "length(payload) AS bytes"
    )
    assert collect_rows(sizes_df) == [("ok", 17_000_000)] * 2


def test_reports_corrupt_records_without_affecting_valid_records(spark, tmp_path):
    digest = b32encode(hashlib.sha1(b"hello, world").digest()).decode()
    records = [
        *reversed(make_segments("shuffled")),
        *make_segments("gap")[::2],
        *make_segments("headless")[1:],
        *make_segments("unfinished")[:2],
        *make_segments("short", total=len(MESSAGE) + 1),
        *make_segments("forked"),
        make_segments("forked", middle=b"?" * 35)[1],
        response("cut", MESSAGE[:-9]),
        response("headers", b"HTTP/1.1 200 OK"),
        response("signed", WARC_Payload_Digest=f"sha1:{digest}"),
        response("forged", WARC_Payload_Digest="sha256:00"),
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(records))
    (tmp_path / "b.warc").write_bytes(
        gzip.decompress(make_segments("shuffled")[1] + response("z"))[:-9]
    )
    actual = collect_rows(
        read_archives(spark, str(tmp_path)), "record_id", "status", "payload"
    )
    assert actual == [
        ("cut", "bad_chunking", None),
        ("forged", "digest_mismatch", None),
        ("forked", "conflicting_segments", None),
        ("gap", "missing_segment", None),
        ("headers", "bad_http", None),
        ("headless", "missing_segment", None),
        ("short", "length_mismatch", None),
        ("shuffled", "ok", b"hello, world"),
        ("signed", "ok", b"hello, world"),
        ("unfinished", "missing_segment", None),
        (None, "unreadable_archive", None),
    ]


@pytest.mark.parametrize(
    "blocks", [(MESSAGE[:-9], MESSAGE), (MESSAGE, MESSAGE[:-9])], ids=range(2)
)
def test_revisit_resolves_to_valid_copy_of_duplicate_response(spark, tmp_path, blocks):
    revisit = format_record(
        {"WARC-Type": "revisit", "WARC-Refers-To": "twice"}, RESPONSE_HEAD
    )
    duplicates = [response("twice", block, Page_ID=7) for block in blocks]
    (tmp_path / "a.warc.gz").write_bytes(b"".join([*duplicates, revisit]))
    revisits_df = resolve_revisits(read_archives(spark, str(tmp_path))).filter(
        "refers_to = 7"
    )
    assert collect_rows(revisits_df, "record_type", "payload") == [
        ("revisit", b"hello, world")
    ]
