"""Read and write WARC records, and parse the HTTP responses they contain."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO, Self

RECORD_END = b"\r\n\r\n"

# Larger records or payloads are reported as malformed instead of exhausting a task's memory.
MAX_BYTES = 256 * 2**20

_BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")
_HEADER_FOLD_PATTERN = re.compile(r"\r?\n[ \t]+")
_CHUNK_HEADER_PATTERN = re.compile(
    rb"(?:\r?\n)?([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r?\n"
)


class MalformedRecordError(ValueError):
    """Raised when bytes cannot be parsed as a WARC record or an HTTP response."""


class Headers(list[tuple[str, str]]):
    """Header fields in their original order and case; duplicate names are allowed."""

    @classmethod
    def parse(cls, raw_headers: bytes) -> Self:
        """Parse ``Name: value`` lines, unfolding indented continuation lines."""
        unfolded = _HEADER_FOLD_PATTERN.sub(" ", raw_headers.decode("utf-8", "replace"))
        fields = (line.partition(":") for line in unfolded.split("\n"))
        return cls(
            (name.strip(), value.strip()) for name, colon, value in fields if colon
        )

    def first(self, name: str) -> str | None:
        """Return the first value of a header, matching its name case-insensitively."""
        name = name.lower()
        return next(
            (value for field_name, value in self if field_name.lower() == name), None
        )


@dataclass(frozen=True)
class Record:
    """A record's header fields and its content block."""

    headers: Headers
    block: bytes

    def to_bytes(self) -> bytes:
        """Serialize the record in WARC 1.1 format."""
        fields = "".join(f"{name}: {value}\r\n" for name, value in self.headers)
        return f"WARC/1.1\r\n{fields}\r\n".encode() + self.block + RECORD_END


def read_records(stream: BinaryIO) -> Iterator[tuple[bytes, Record]]:
    """Yield (raw header, record) pairs. Blocks are read by Content-Length, never by delimiter."""
    while version := stream.readline(MAX_BYTES):
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise MalformedRecordError("no WARC version line")
        lines = [stream.readline(MAX_BYTES)]
        while lines[-1].strip():
            lines.append(stream.readline(MAX_BYTES))
        headers = Headers.parse(b"".join(lines))
        length = headers.first("Content-Length") or ""
        if not re.fullmatch("[0-9]{1,18}", length) or int(length) > MAX_BYTES:
            raise MalformedRecordError("no usable Content-Length")
        block = stream.read(int(length))
        if len(block) < int(length):
            raise MalformedRecordError("the block is shorter than its Content-Length")
        yield b"".join([version, *lines]), Record(headers, block)


def compute_digest(content: bytes) -> str:
    """Return the conventional WARC digest: base32-encoded SHA-1."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def verify_digest(digest: str | None, content: bytes) -> bool | None:
    """Check content against a base32 or hex digest; return None if it is missing or unsupported."""
    algorithm, _, expected = (digest or "").partition(":")
    algorithm = algorithm.lower().replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, content).digest()
    expected = expected.upper().rstrip("=")
    return expected == actual.hex().upper() or expected == base64.b32encode(
        actual
    ).decode().rstrip("=")


@dataclass(frozen=True)
class Response:
    """An HTTP response with its raw, undecoded ``body``."""

    status: int
    headers: Headers
    body: bytes

    @classmethod
    def parse(cls, block: bytes) -> Self:
        """Parse a response record's block into status, headers and body."""
        head, body, *_ = [*_BLANK_LINE_PATTERN.split(block, maxsplit=1), b""]
        status_line, _, raw_headers = head.partition(b"\n")
        status_match = re.match(rb"HTTP/\S+ +([0-9]{3})", status_line)
        if not status_match:
            raise MalformedRecordError("the block is no HTTP response")
        return cls(int(status_match[1]), Headers.parse(raw_headers), body)

    def payload(self) -> bytes:
        """Return the dechunked body. Crawlers often dechunk it themselves but keep the header."""
        if "chunked" not in (self.headers.first("Transfer-Encoding") or "").lower():
            return self.body
        chunks, offset = [], 0
        while chunk_header := _CHUNK_HEADER_PATTERN.match(self.body, offset):
            offset = min(chunk_header.end() + int(chunk_header[1], 16), len(self.body))
            chunks.append(self.body[chunk_header.end() : offset])
            if offset == chunk_header.end():
                break
        return b"".join(chunks) if chunks else self.body

    def content(self) -> bytes:
        """Return the decompressed payload."""
        coding = (self.headers.first("Content-Encoding") or "identity").lower()
        if coding == "identity":
            return self.payload()
        if coding not in ("gzip", "x-gzip", "deflate"):
            raise MalformedRecordError(f"the content coding {coding} is not supported")
        # Try a gzip or zlib header first, then the raw deflate stream that some servers send.
        for window_bits in (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS):
            decompressor = zlib.decompressobj(window_bits)
            try:
                content = decompressor.decompress(self.payload(), MAX_BYTES)
            except zlib.error:
                continue
            if decompressor.eof:
                return content
        raise MalformedRecordError("the content cannot be decompressed whole")
