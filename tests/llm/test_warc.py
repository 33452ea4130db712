"""Tests for WARC archives: lossless round trips and deliberately corrupted synthetic records."""

import gzip
import hashlib
import random
from collections import Counter
from datetime import datetime

import pytest

from barloom.llm.kernels.warc_format import (
    WarcFormatError,
    WarcRecord,
    parse_http_response,
)
from barloom.llm.warc import (
    ArchiveLayout,
    build_page_index,
    read_archives,
    write_archives,
)
from tests.llm.corpus import make_edge_case_texts

CAPTURE_TIME = datetime(2024, 5, 6, 7, 8, 9)
CHUNKED_HEADERS = b"HTTP/1.1 404 Gone\r\ntransfer-encoding:\r\n Chunked\r\n\r\n"
CHUNKED_RESPONSE = (
    CHUNKED_HEADERS
    + b"5;note=1\r\nhello\r\nA\r\n big\r\nwide\r\n0\r\nTrailer: x\r\n\r\n"
)


def make_pages(spark, rows):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    return pages.selectExpr("*", "1 as digest", "2 as response", "3 as payload")


def make_segments(
    record_id: str, message: bytes = CHUNKED_RESPONSE, **first_segment_headers: str
) -> list[WarcRecord]:
    response = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        "Content-Type": "application/http",
    }
    continuation = {"WARC-Type": "continuation", "WARC-Segment-Origin-ID": record_id}
    segment_headers = [
        response | first_segment_headers,
        continuation,
        continuation | {"WARC-Segment-Total-Length": len(CHUNKED_RESPONSE)},
    ]
    blocks = [message[:20], message[20:70], message[70:]]
    return [
        WarcRecord(headers | {"WARC-Segment-Number": segment_number}, block)
        for segment_number, (headers, block) in enumerate(
            zip(segment_headers, blocks), 1
        )
    ]


def test_pages_round_trip_with_segments_chunks_and_revisits(spark, tmp_path):
    warc_like_text = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n0\r\n\r\n\0"
    texts = [
        *make_edge_case_texts(random.Random(0)),
        warc_like_text,
        *["é" * 500] * 3,
        *["y" * 999] * 2,
    ]
    rows = [
        (page_id, f"http://example.org/{page_id}", text)
        for page_id, text in enumerate(texts)
    ]
    rows += [
        (None, "http://example.org/a b\r\n", "x" * 3000),
        *[(-1, None, "z" * 2000)] * 2,
    ]
    layout = ArchiveLayout(segment_bytes=700, chunk_bytes=300, file_bytes=7000)
    path = tmp_path / "a"
    write_archives(make_pages(spark, rows), str(path), CAPTURE_TIME, layout)

    latest_id_by_text = {
        text: page_id for page_id, _, text in rows if page_id is not None
    }
    expected_index = Counter()
    expected_payloads = Counter()
    for page_id, _, text in rows:
        payload = (text or "").encode()
        is_revisit = len(payload) >= 1000 and page_id not in (
            None,
            latest_id_by_text[text],
        )
        type_and_reference = (
            ("revisit", latest_id_by_text[text]) if is_revisit else ("response", None)
        )
        expected_index[
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *type_and_reference,
        ] += 1
        expected_payloads[page_id, b"" if is_revisit else payload, None] += 1
    records = read_archives(spark, str(path))
    actual = records.collect()
    assert (
        Counter((row.page_id, row.payload, row.problem) for row in actual)
        == expected_payloads
    )
    assert {None, "http://example.org/a%20b%0D%0A"} < {row.url for row in actual}
    assert (
        Counter(row[:5] for row in build_page_index(records).collect())
        == expected_index
    )
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in path.glob("part-*")
    )
    assert decompressed.count(b"WARC-Date: 2024-05-06T07:08:09Z\r\n") == sum(
        row.segments for row in actual
    )


def test_reassembles_segments_across_files_and_reports_each_error(spark, tmp_path):
    records = [
        *make_segments("whole"),
        make_segments("whole")[1],
        *make_segments("gap")[::2],
        *make_segments("headless")[1:],
        *make_segments("endless")[:2],
        *make_segments("long", CHUNKED_RESPONSE + b"!"),
        *make_segments("framing", CHUNKED_RESPONSE.replace(b"A\r\n", b"B\r\n")),
        *make_segments("digest", **{"WARC-Payload-Digest": "sha1:AAAA"}),
        *make_segments("conflict"),
        make_segments("conflict", CHUNKED_RESPONSE.upper())[1],
    ]
    random.Random(0).shuffle(records)
    gzip_members = [record.compressed() for record in records]
    (tmp_path / "one.warc.gz").write_bytes(b"".join(gzip_members[::2]))
    truncated_record = b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort"
    (tmp_path / "two.warc").write_bytes(
        gzip.decompress(b"".join(gzip_members[1::2])) + truncated_record
    )
    rows = read_archives(spark, str(tmp_path)).collect()
    actual = {row.record_id: row.problem or row.payload for row in rows}
    assert actual.pop(None).startswith("truncated record in file:")
    assert actual == {
        "whole": b"hello big\r\nwide",
        **dict.fromkeys(("gap", "headless", "endless"), "missing segment"),
        "long": "wrong total length",
        "framing": "broken chunked framing",
        "digest": "wrong payload digest",
        "conflict": "conflicting segments",
    }


@pytest.mark.parametrize(
    "body", [b"", b"5\r\nhello\r\n", b"x\r\n", b"f" * 16 + b"\r\nhi\r\n0\r\n"]
)
def test_rejects_malformed_chunked_body(body):
    with pytest.raises(WarcFormatError):
        parse_http_response(CHUNKED_HEADERS + body)


def test_empty_input_produces_empty_archives(spark, tmp_path):
    write_archives(make_pages(spark, []), str(tmp_path / "a"), CAPTURE_TIME)
    assert build_page_index(read_archives(spark, str(tmp_path / "a"))).collect() == []
