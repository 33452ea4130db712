"""Write pages as WARC (web archive) records and read complete records back.

A large record may be split into segments that span multiple files. The reader shuffles only
segmented records, partitioning them by the ID of their first segment, and reassembles them.
"""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, struct, when
from pyspark.sql.pandas.types import from_arrow_schema

from barloom.llm.frames import with_salted_aggregates
from barloom.llm.kernels.warc_format import (
    WarcFormatError,
    WarcRecord,
    parse_http_response,
    build_http_response,
    read_records,
    parse_int64,
)
from barloom.plans.scratch import materialize, scratch_scope

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_EMPTY_GZIP_MEMBER = bytes.fromhex("1f8b08000000000000ff03000000000000000000")
_BATCH_BYTES = 4 << 20

# Maps output column names to WARC header fields.
_COLUMN_TO_HEADER = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "captured_at": "warc-date",
    "content_type": "content-type",
    "declared_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
_RECORD_SCHEMA = pa.schema(
    {
        **dict.fromkeys(_COLUMN_TO_HEADER, pa.string()),
        "page_id": pa.int64(),
        "segments": pa.int64(),
        "http_status": pa.int32(),
        "payload": pa.binary(),
        "problem": pa.string(),
    }
)
_SEGMENT_SCHEMA = pa.schema(
    [
        *_RECORD_SCHEMA,
        ("origin", pa.string()),
        ("number", pa.int64()),
        ("total_length", pa.int64()),
    ]
)
_GZIP_MEMBER_SCHEMA = pa.schema({"payload": pa.binary()})


@dataclass(frozen=True)
class ArchiveLayout:
    """Size thresholds that control how pages are written to WARC files.

    Attributes:
        segment_bytes: Records with a larger content block are split into segments of this size.
        chunk_bytes: Larger payloads use chunked transfer encoding with chunks of this size.
        min_revisit_bytes: Identical payloads of at least this size are deduplicated.
        file_bytes: Maximum total block size per file. Readers load each file fully into memory.
    """

    segment_bytes: int = 16 << 10
    chunk_bytes: int = 4 << 10
    min_revisit_bytes: int = 1000
    file_bytes: int = 256 << 20


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime,
    layout: ArchiveLayout = ArchiveLayout(),
) -> None:
    """Write `pages` (`page_id`, `url`, `html`) to a new `path` as WARC files, gzipped per record.

    Spark names the files `part-*.txt`, but they are in `.warc.gz` format.

    Among pages with identical payloads, the one with the largest ID is written as the `response`
    and the rest as `revisit` records. The ID is stored in the `WARC-Page-ID` header, and
    `captured_at` is treated as UTC. Null HTML becomes an empty payload, and the header for a null
    ID or URL is omitted. Whitespace and control characters in URLs are percent-encoded. Duplicate
    rows are all written; other columns are ignored.
    """
    payload = coalesce("html", lit("")).cast("binary").alias("payload")
    df = pages.select(col("page_id").cast("long"), "url", payload)
    df = df.withColumn("digest", F.sha1("payload"))
    large_df = df.where(length("payload") >= layout.min_revisit_bytes).select(
        "page_id", "digest"
    )
    grouped = with_salted_aggregates(
        large_df, "digest", "page_id", response=(F.max, "page_id")
    )
    encode = partial(_encode_pages, captured_at.strftime("%Y-%m-%dT%H:%M:%SZ"), layout)
    with scratch_scope(pages.sparkSession):
        # Materialize so Spark knows this table's size and only shuffles the pages if it is large.
        revisits = materialize(
            grouped.where("page_id < response").distinct(), "revisits"
        )
        members = df.join(revisits, ["page_id", "digest"], "left").mapInArrow(
            encode, from_arrow_schema(_GZIP_MEMBER_SCHEMA)
        )
        # The text writer passes bytes through; `lineSep` restores each gzip member's last byte.
        members.select(col("payload").cast("string")).write.options(
            lineSep="\0",
            compression="none",
            maxRecordsPerFile=max(layout.file_bytes // layout.segment_bytes, 1),
        ).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into one row per record, reassembling segmented records.

    `payload` is the dechunked body for HTTP responses and the full content block otherwise.
    Corrupt records are never silently dropped: a missing or conflicting segment, a total length or
    digest mismatch, or invalid HTTP framing yields a null payload and an error in `problem`. The
    unparseable remainder of a file is reported as one such row. Records are not deduplicated.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    unsegmented = files.mapInArrow(
        partial(_scan_files, False), from_arrow_schema(_RECORD_SCHEMA)
    )
    segments = files.mapInArrow(
        partial(_scan_files, True), from_arrow_schema(_SEGMENT_SCHEMA)
    )
    sorted_segments = segments.repartition("origin").sortWithinPartitions(
        "origin", "number"
    )
    return unsegmented.union(
        sorted_segments.mapInArrow(
            _reassemble_records, from_arrow_schema(_RECORD_SCHEMA)
        )
    )


def build_page_index(records: DataFrame) -> DataFrame:
    """Return the payload size, SHA-1 digest and source page for each response and revisit.

    A revisit inherits `payload_bytes` and `payload_digest` from the response it references, whose
    `page_id` is in `refers_to`. All three are null if that response is missing.
    """
    is_revisit = col("record_type") == "revisit"
    captures = records.where(col("record_type").isin("response", "revisit")).select(
        *("page_id", "record_id", "url", "record_type", "segments", "problem"),
        coalesce(when(is_revisit, col("refers_to")), "record_id", lit("")).alias(
            "holder"
        ),
        when(~is_revisit, length("payload").cast("long")).alias("size"),
        when(~is_revisit, F.sha1("payload")).alias("digest"),
    )
    response_info = when(~is_revisit, struct("size", "digest", "page_id"))
    resolved = with_salted_aggregates(
        materialize(captures, "captures"),
        "holder",
        "record_id",
        response=(F.max, response_info),
    )
    payload_info = coalesce(response_info, "response")
    return resolved.select(
        "page_id",
        payload_info["size"].alias("payload_bytes"),
        payload_info["digest"].alias("payload_digest"),
        "record_type",
        when(is_revisit, payload_info["page_id"]).alias("refers_to"),
        *("url", "segments", "problem"),
    )


def _rows(batches: Iterable[pa.RecordBatch], step: int = 256) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), step):
            yield from batch[start : start + step].to_pylist()


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row.get("payload") or b"") + 512
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def _record_id(*parts: object) -> str:
    """Derive a deterministic ID from the content so that task retries write identical records."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, '/'.join(map(str, parts))).urn}>"


def _format_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def _encode_pages(
    date: str, layout: ArchiveLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records = (
        record
        for page in _rows(batches)
        for record in _page_records(page, date, layout)
    )
    # A gzip member ends with the high byte of its uncompressed size, which is 0 below 16 MiB.
    members = (record.compressed() for record in records)
    null_terminated = (
        member + _EMPTY_GZIP_MEMBER if member[-1] else member for member in members
    )
    return _to_record_batches(
        ({"payload": member[:-1]} for member in null_terminated), _GZIP_MEMBER_SCHEMA
    )


def _page_records(page: dict, date: str, layout: ArchiveLayout) -> Iterator[WarcRecord]:
    url = page["url"] and re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"]
    )
    origin_id = _record_id(page["page_id"], page["digest"])
    digest = page["digest"]
    common_fields = {"WARC-Date": date, "WARC-Target-URI": url}
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": origin_id,
        **common_fields,
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": _format_digest(bytes.fromhex(digest)),
    }
    if page["response"] is not None:
        fields["WARC-Type"], fields["WARC-Profile"] = "revisit", _REVISIT_PROFILE
        yield WarcRecord(
            {**fields, "WARC-Refers-To": _record_id(page["response"], digest)}, b""
        )
        return
    fields["Content-Type"] = "application/http;msgtype=response"
    block = build_http_response(page["payload"], layout.chunk_bytes)
    offsets = range(0, len(block), layout.segment_bytes)
    for segment_number, offset in enumerate(offsets, 1):
        if segment_number > 1:
            fields = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": _record_id(origin_id, segment_number),
                **common_fields,
                "WARC-Segment-Origin-ID": origin_id,
                "WARC-Segment-Total-Length": (
                    len(block) if segment_number == len(offsets) else None
                ),
            }
        fields["WARC-Segment-Number"] = segment_number if len(offsets) > 1 else None
        yield WarcRecord(fields, block[offset : offset + layout.segment_bytes])


def _scan_files(
    segmented: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read either segments or unsegmented records. Separate scans avoid shuffling the latter."""

    def parse_rows() -> Iterator[dict]:
        for file in _rows(batches, step=1):
            try:
                for record in read_records(file["content"]):
                    if segmented == ("warc-segment-number" in record.fields):
                        yield (
                            _to_segment_row(record)
                            if segmented
                            else _decode_record(_to_segment_row(record))
                        )
            except WarcFormatError as error:
                if not segmented:
                    yield {"problem": f"{error} in {file['path']}"}

    return _to_record_batches(
        parse_rows(), _SEGMENT_SCHEMA if segmented else _RECORD_SCHEMA
    )


def _to_segment_row(record: WarcRecord) -> dict:
    get_header = record.fields.get
    return {
        **{column: get_header(name) for column, name in _COLUMN_TO_HEADER.items()},
        "page_id": parse_int64(get_header("warc-page-id")),
        "segments": 1,
        "payload": record.block,
        "origin": get_header("warc-segment-origin-id", get_header("warc-record-id")),
        "number": parse_int64(get_header("warc-segment-number")),
        "total_length": parse_int64(get_header("warc-segment-total-length")),
    }


def _reassemble_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    groups = groupby(_rows(batches), itemgetter("origin"))
    return _to_record_batches(
        (row for _, segments in groups for row in _merge_segments(segments)),
        _RECORD_SCHEMA,
    )


def _merge_segments(segments: Iterable[dict]) -> list[dict]:
    """Merge sorted segments into a record, returned once per copy of its first segment."""
    deduplicated, num_copies, problem = [], 0, None
    for segment in segments:
        num_copies += segment["number"] == 1
        if not deduplicated or deduplicated[-1]["number"] != segment["number"]:
            deduplicated.append(segment)
        elif deduplicated[-1]["payload"] != segment["payload"]:
            problem = "conflicting segments"
    first = deduplicated[0]
    total_length = deduplicated[-1]["total_length"]
    block = b"".join(segment["payload"] for segment in deduplicated)
    if total_length is None or any(
        part["number"] != i for i, part in enumerate(deduplicated, 1)
    ):
        problem = "missing segment"
    elif not problem and total_length != len(block):
        problem = "wrong total length"
    record = {
        **first,
        "record_id": first["origin"],
        "segments": len(deduplicated),
        "payload": block,
    }
    record = (
        {**record, "payload": None, "problem": problem}
        if problem
        else _decode_record(record)
    )
    return [record] * max(num_copies, 1)


def _decode_record(record: dict) -> dict:
    """Extract and verify the body of a complete HTTP response record; pass others through."""
    is_http = (record["content_type"] or "").lower().startswith("application/http")
    if record["record_type"] != "response" or not is_http:
        return record
    try:
        status, payload = parse_http_response(record["payload"])
    except WarcFormatError as error:
        return {**record, "payload": None, "problem": str(error)}
    declared = (record["declared_digest"] or "").lower()
    # Some crawlers compute the digest over the raw body, including the transfer encoding.
    bodies = (payload, record["payload"].partition(b"\r\n\r\n")[2])
    digests = (hashlib.sha1(body).digest() for body in bodies)
    if declared.startswith("sha1:") and not any(
        declared in (_format_digest(digest).lower(), f"sha1:{digest.hex()}")
        for digest in digests
    ):
        return {
            **record,
            "http_status": status,
            "payload": None,
            "problem": "wrong payload digest",
        }
    return {**record, "http_status": status, "payload": payload}
