"""Parse and serialize WARC 1.1 records (ISO 28500) and their HTTP responses (RFC 9112)."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

_CRLF = b"\r\n"
_RECORD_TERMINATOR = _CRLF * 2
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9a-fA-F]{1,16})[ \t]*(?:;[^\r\n]*)?(\r?\n)")
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_STATUS_LINE_PATTERN = re.compile(rb"HTTP/\d(?:\.\d)? +(\d{3})")


class WarcFormatError(ValueError):
    """Raised for malformed WARC or HTTP data. The message describes the problem."""


class WarcRecord(NamedTuple):
    """A WARC record's header fields and content block. Parsed field names are lowercased."""

    fields: dict[str, str | None]
    block: bytes

    def compressed(self) -> bytes:
        """Serialize the record as one gzip member, omitting fields whose value is None."""
        fields = {**self.fields, "Content-Length": len(self.block)}
        lines = (
            f"{name}: {value}\r\n"
            for name, value in fields.items()
            if value is not None
        )
        header = f"WARC/1.1\r\n{''.join(lines)}\r\n".encode()
        return zlib.compress(
            header + self.block + _RECORD_TERMINATOR, level=1, wbits=31
        )


def read_records(content: bytes) -> Iterator[WarcRecord]:
    """Yield records from a plain or gzipped archive, raising WarcFormatError if parsing fails."""
    stream = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    try:
        for line in stream:
            if line.isspace():
                continue
            if not line.startswith(b"WARC/"):
                raise WarcFormatError("not a WARC record")
            fields = _parse_fields(iter(lambda: stream.readline().rstrip(_CRLF), b""))
            length = parse_int64(fields.get("content-length"))
            if length is None or not 0 <= length < 1 << 31:
                raise WarcFormatError("record without a valid length")
            block = stream.read(length)
            if len(block) < length:
                raise WarcFormatError("truncated record")
            yield WarcRecord(fields, block)
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise WarcFormatError("broken compression") from error


def parse_int64(value: str | None) -> int | None:
    """Parse a field value as a signed 64-bit integer, returning None if it is not one."""
    if value is None or not re.fullmatch(r"-?[0-9]{1,19}", value):
        return None
    return int(value) if -(1 << 63) <= int(value) < 1 << 63 else None


def build_http_response(payload: bytes, chunk_bytes: int) -> bytes:
    """Build a 200 OK HTML response, using chunked encoding if the payload exceeds `chunk_bytes`."""
    header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if len(payload) <= chunk_bytes:
        return b"%sContent-Length: %d\r\n\r\n%s" % (header, len(payload), payload)
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    body = b"".join(b"%x\r\n%s\r\n" % (len(chunk), chunk) for chunk in chunks)
    return b"%sTransfer-Encoding: chunked\r\n\r\n%s0\r\n\r\n" % (header, body)


def parse_http_response(message: bytes) -> tuple[int, bytes]:
    """Return a response's status code and body, decoding any chunked transfer encoding."""
    status = _STATUS_LINE_PATTERN.match(message)
    header_end = _HEADER_END_PATTERN.search(message)
    if not status or not header_end:
        raise WarcFormatError("not an HTTP response")
    fields = _parse_fields(message[: header_end.start()].splitlines()[1:])
    body = message[header_end.end() :]
    is_chunked = fields.get("transfer-encoding", "").lower().endswith("chunked")
    return int(status[1]), _decode_chunked_body(body) if is_chunked else body


def _decode_chunked_body(body: bytes) -> bytes:
    chunks, offset = [], 0
    while size_line := _CHUNK_SIZE_PATTERN.match(body, offset):
        start = size_line.end()
        end = start + int(size_line[1], 16)
        if end == start:
            return b"".join(chunks)
        if end > len(body) or not body.startswith(size_line[2], end):
            break
        chunks.append(body[start:end])
        offset = end + len(size_line[2])
    raise WarcFormatError("broken chunked framing")


def _parse_fields(lines: Iterator[bytes] | list[bytes]) -> dict[str, str]:
    fields: dict[str, str] = {}
    name = None
    for line in lines:
        text = line.decode(errors="replace")
        if name is not None and text.startswith((" ", "\t")):
            fields[name] = f"{fields[name]} {text.strip()}".lstrip()
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip(" \t")
    return fields
