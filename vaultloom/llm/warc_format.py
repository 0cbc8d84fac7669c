"""Parse and serialize WARC records (ISO 28500), and decode the HTTP responses they contain."""

import base64
import codecs
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa

RECORD_END = b"\r\n\r\n"
# Decompression stops at this size and the body is reported as malformed.
MAX_UNPACKED_BYTES = 256 << 20

_BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")
_CHARSET_PATTERN = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_CHUNK_SIZE_PATTERN = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]+)[^\n]*\n")
_DIGEST_ALGORITHMS = {"md5", "sha1", "sha256", "sha512"}
# Arrow codec names for the content encodings that zlib does not support.
_ARROW_CODECS = {"br": "brotli", "zstd": "zstd"}
_READ_BYTES = 1 << 18


class MalformedRecordError(ValueError):
    """Raised when a WARC record or HTTP response cannot be parsed or decoded."""


@dataclass(frozen=True)
class Message:
    """A WARC or HTTP message: start line, header fields (order and duplicates preserved) and body."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    def get(self, name: str) -> str | None:
        """Return the value of the first header with this name (case-insensitive), or None."""
        lower_name = name.lower()
        return next(
            (
                value
                for field_name, value in self.fields
                if field_name.lower() == lower_name
            ),
            None,
        )


def parse_record(record: bytes | None) -> Message:
    """Parse a WARC record into a message whose body is the content block."""
    message = _parse_message(record or b"", "WARC/")
    length = _parse_content_length(message)
    if len(message.body) < length:
        raise MalformedRecordError("the block is shorter than its Content-Length")
    return Message(message.first_line, message.fields, message.body[:length])


def parse_response(block: bytes) -> Message:
    """Parse an HTTP response without decoding its body."""
    return _parse_message(block, "HTTP/")


def format_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, omitting empty fields and adding Content-Length."""
    header_lines = [f"{name}: {value}" for name, value in fields.items() if value]
    lines = ["WARC/1.1", *header_lines, f"Content-Length: {len(block)}"]
    return b"".join(["\r\n".join(lines).encode(), b"\r\n\r\n", block, RECORD_END])


def split_records(content: bytes) -> Iterator[bytes]:
    """Yield the records of a plain or gzipped file. Truncated records and data between records are also yielded."""
    stream = (
        gzip.GzipFile(fileobj=io.BytesIO(content))
        if content.startswith(b"\x1f\x8b")
        else io.BytesIO(content)
    )
    lines: list[bytes] = []
    try:
        for line in stream:
            if line.startswith(b"WARC/") and lines:
                yield b"".join(lines)
                lines = []
            if lines or line.strip():
                lines.append(line)
            if lines and not line.strip() and lines[0].startswith(b"WARC/"):
                header, lines = b"".join(lines), []
                yield header + _read_record_remainder(header, stream)
    except (EOFError, gzip.BadGzipFile, zlib.error):
        lines.append(b"")
    if lines:
        yield b"".join(lines)


def compute_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def digest_matches(expected: str | None, content: bytes) -> bool | None:
    """Verify content against a base32 or hex digest. Return None if it is missing or its algorithm is unsupported."""
    algorithm, _, value = (expected or "").lower().replace("-", "").partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return None
    actual = hashlib.new(algorithm, content).digest()
    return value == actual.hex() or value.rstrip("=") == base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def extract_payload(response: Message) -> bytes:
    """Return the body with chunked transfer encoding removed.

    Many crawlers dechunk the body but keep the Transfer-Encoding header. Such bodies are returned unchanged.
    """
    if "chunked" not in (response.get("Transfer-Encoding") or "").lower():
        return response.body
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE_PATTERN.match(response.body, offset):
        if not (size := int(size_match[1], 16)):
            return b"".join(chunks)
        offset = min(len(response.body), size_match.end() + size)
        chunks.append(response.body[size_match.end() : offset])
    return response.body


def decode_text(response: Message, payload: bytes) -> str:
    """Decompress the payload and decode it with the charset declared by the response or page, defaulting to UTF-8."""
    content = payload
    for encoding in reversed(
        (response.get("Content-Encoding") or "").lower().replace(",", " ").split()
    ):
        content = (
            content
            if encoding == "identity"
            else _decode_content_encoding(content, encoding)
        )
    if content.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return content.decode("utf-16", "replace")
    charset_match = _CHARSET_PATTERN.search(
        (response.get("Content-Type") or "").encode()
    ) or _CHARSET_PATTERN.search(content, 0, 1024)
    try:
        return content.decode(
            charset_match[1].decode() if charset_match else "utf-8", "replace"
        )
    except (LookupError, UnicodeError):
        return content.decode("utf-8", "replace")


def _read_record_remainder(head: bytes, stream: io.BufferedIOBase) -> bytes:
    try:
        length = _parse_content_length(_parse_message(head, "WARC/"))
    except MalformedRecordError:
        return b""
    block = stream.read(length)
    return block + RECORD_END if len(block) == length else block


def _decode_content_encoding(payload: bytes, encoding: str) -> bytes:
    content = None
    if encoding in ("gzip", "x-gzip", "deflate"):
        content = _inflate(payload)
    elif encoding in _ARROW_CODECS:
        content = _decompress(payload, _ARROW_CODECS[encoding])
    if content is None or len(content) >= MAX_UNPACKED_BYTES:
        raise MalformedRecordError(f"the body cannot be unpacked as {encoding}")
    return content


def _inflate(payload: bytes) -> bytes | None:
    for wbits in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
        try:
            return zlib.decompressobj(wbits).decompress(payload, MAX_UNPACKED_BYTES)
        except zlib.error:
            continue
    return None


def _decompress(payload: bytes, codec: str) -> bytes | None:
    stream = pa.CompressedInputStream(pa.BufferReader(payload), codec)
    content = bytearray()
    try:
        while len(content) < MAX_UNPACKED_BYTES and (chunk := stream.read(_READ_BYTES)):
            content += chunk
    except OSError:
        return None
    return bytes(content)


def _parse_message(content: bytes, protocol: str) -> Message:
    separator = _BLANK_LINE_PATTERN.search(content)
    if not (separator and content.startswith(protocol.encode())):
        raise MalformedRecordError(f"there is no {protocol[:-1]} header")
    try:
        header = content[: separator.start()].decode()
    except UnicodeDecodeError:
        header = content[: separator.start()].decode("latin-1")
    first_line, *lines = header.replace("\r", "").split("\n")
    fields: list[tuple[str, str]] = []
    for line in lines:
        if line.startswith((" ", "\t")) and fields:
            fields[-1] = fields[-1][0], f"{fields[-1][1]} {line.strip()}"
        else:
            name, _, value = line.partition(":")
            fields.append((name.strip(), value.strip()))
    return Message(first_line, fields, content[separator.end() :])


def _parse_content_length(record: Message) -> int:
    length = record.get("Content-Length") or ""
    if not re.fullmatch(r"[0-9]{1,9}", length):
        raise MalformedRecordError("there is no valid Content-Length")
    return int(length)
