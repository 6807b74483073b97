"""Read and write WARC 1.1 (ISO 28500) record headers and per-record gzip members."""

import base64
import gzip
import hashlib
import io
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

END_OF_RECORD = b"\r\n\r\n"
MAX_HEADER_BYTES = 2**20
_COPY_BYTES = 2**20
_GZIP_WBITS = 16 + zlib.MAX_WBITS


class MalformedArchiveError(ValueError):
    """Raised when the input is not a sequence of complete WARC records."""


class Member(NamedTuple):
    """The byte offset and length of a record's gzip member, and the record's header fields."""

    offset: int
    length: int
    fields: dict[str, str]


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest of a payload, following the WARC convention."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_header(start_line: str, fields: Mapping[str, object]) -> bytes:
    """Format a WARC or HTTP header with its terminating blank line, omitting null fields."""
    lines = [
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ]
    return f"{start_line}\r\n{''.join(lines)}\r\n".encode()


def read_header(stream: BinaryIO) -> tuple[bytes, dict[str, str]]:
    """Return the next header's raw bytes and fields by lowercase name. Both are empty at EOF."""
    line = stream.readline(MAX_HEADER_BYTES)
    while line in (b"\r\n", b"\n"):
        line = stream.readline(MAX_HEADER_BYTES)
    header, fields, name = bytearray(line), {}, None
    while header:
        line = stream.readline(MAX_HEADER_BYTES)
        header += line
        if not line or len(header) > MAX_HEADER_BYTES:
            raise MalformedArchiveError("a record's head does not end")
        if line in (b"\r\n", b"\n"):
            break
        text = line.decode(errors="replace")
        if text[0] in " \t" and name:
            fields[name] += f" {text.strip()}"
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    return bytes(header), fields


def block_length(header: bytes, fields: Mapping[str, str]) -> int:
    """Validate a WARC header and return the length of its content block in bytes."""
    if (
        not header.startswith(b"WARC/")
        or not fields.get("content-length", "").isdecimal()
    ):
        raise MalformedArchiveError(f"not the head of a WARC record: {header[:60]!r}")
    return int(fields["content-length"])


def new_gzip_compressor(level: int):
    """Create a compressor for one gzip member. Output has no timestamp, so it is reproducible."""
    return zlib.compressobj(level, zlib.DEFLATED, _GZIP_WBITS)


def split_members(source: BinaryIO, target: BinaryIO, level: int) -> Iterator[Member]:
    """Decompress ``source`` in a single pass and write each record as a separate gzip member.

    Headers and content blocks are copied unchanged in chunks, so neither the file nor a record
    has to fit in memory. Existing gzip member boundaries in ``source`` are ignored.
    """
    offset = 0
    with io.BufferedReader(
        gzip.GzipFile(fileobj=source, mode="rb"), _COPY_BYTES
    ) as reader:
        while True:
            header, fields = read_header(reader)
            if not header:
                return
            remaining, compressor = block_length(header, fields), new_gzip_compressor(
                level
            )
            length = target.write(compressor.compress(header))
            while remaining:
                chunk = reader.read(min(remaining, _COPY_BYTES))
                if not chunk:
                    raise MalformedArchiveError("the last record is cut short")
                length += target.write(compressor.compress(chunk))
                remaining -= len(chunk)
            length += target.write(
                compressor.compress(END_OF_RECORD) + compressor.flush()
            )
            yield Member(offset, length, fields)
            offset += length


def read_member(member: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """Decompress one record and return its WARC fields, HTTP fields (if any) and payload."""
    record = io.BytesIO(zlib.decompress(member, _GZIP_WBITS))
    header, fields = read_header(record)
    block = io.BytesIO(record.read(block_length(header, fields)))
    is_http = fields.get("content-type", "").startswith("application/http")
    return fields, read_header(block)[1] if is_http else {}, block.read()
