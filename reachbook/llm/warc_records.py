"""Serialize and parse WARC (ISO 28500): length-delimited records, one per gzip member."""

from __future__ import annotations

import base64
import hashlib
import io
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_CHUNK_BYTES = 1 << 16
_MAX_HEADER_BYTES = 1 << 24
_RECORD_END = b"\r\n\r\n"
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


@dataclass
class Record:
    """A parsed, possibly incomplete WARC record whose gzip member starts at ``offset``."""

    offset: int
    headers: dict[str, str] = field(default_factory=dict)
    http_head: bytes | None = None
    payload: bytes | None = None
    payload_bytes: int | None = None
    payload_digest: str | None = None
    problem: str | None = None


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def labelled_digest(content: bytes) -> str:
    """Return the SHA-1 digest of ``content`` in WARC header format, ``sha1:<base32>``."""
    return f"sha1:{_base32(hashlib.sha1(content).digest())}"


def pack_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record as a gzip member, adding the block's digest and length to the headers."""
    fields = {
        **headers,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    head = "".join(
        ["WARC/1.1\r\n", *(f"{name}: {value}\r\n" for name, value in fields.items())]
    )
    compressor = zlib.compressobj(wbits=_GZIP_WBITS)
    return (
        compressor.compress(b"".join([head.encode(), b"\r\n", block, _RECORD_END]))
        + compressor.flush()
    )


class _GzipMemberReader(io.RawIOBase):
    """A stream that lazily decompresses the gzip member at the current position of ``source``."""

    def __init__(self, source: io.BufferedReader) -> None:
        self.source = source
        self.inflater = zlib.decompressobj(_GZIP_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not self.inflater.eof:
            compressed = self.source.peek()
            content = self.inflater.decompress(compressed, len(buffer))
            unconsumed = (
                self.inflater.unused_data
                if self.inflater.eof
                else self.inflater.unconsumed_tail
            )
            self.source.seek(len(compressed) - len(unconsumed), io.SEEK_CUR)
            if content:
                buffer[: len(content)] = content
                return len(content)
            if not compressed:
                raise ValueError("the file ends inside a gzip member")
        return 0


def _read_head(stream: BinaryIO, limit: int) -> bytes:
    """Read up to and including the first blank line, stopping after at most ``limit`` bytes."""
    lines = []
    while line := stream.readline(limit):
        lines.append(line)
        limit -= len(line)
        if line in (b"\r\n", b"\n"):
            break
    return b"".join(lines)


def _parse_headers(head: bytes) -> dict[str, str]:
    """Parse headers into a dict keyed by lowercase name, joining folded lines and repeated fields."""
    headers = {}
    text = head.decode(errors="replace").replace("\r\n", "\n")
    for line in text.replace("\n ", " ").replace("\n\t", " ").split("\n"):
        name, colon, value = line.partition(":")
        if colon:
            name, value = name.lower(), value.strip(" \t")
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers


class _DigestVerifier:
    """Hashes content incrementally with both SHA-1 and the algorithm of the ``expected`` digest."""

    def __init__(self, expected: str | None) -> None:
        algorithm, _, self.value = (expected or "").partition(":")
        self.algorithm = algorithm.lower().replace("-", "")
        self.hashes = {
            name: hashlib.new(name)
            for name in {"sha1", self.algorithm} & {*_DIGEST_ALGORITHMS}
        }

    def feed(self, content: bytes) -> None:
        for hasher in self.hashes.values():
            hasher.update(content)

    def fails(self) -> bool:
        """Return whether an expected digest was given and could not be verified as base32 or hex."""
        if self.algorithm not in self.hashes:
            return bool(self.algorithm)
        digest = self.hashes[self.algorithm].digest()
        expected = self.value.upper().rstrip("=")
        return expected not in (_base32(digest).rstrip("="), digest.hex().upper())


def _read_record(stream: BinaryIO, record: Record, keep_payload: bool) -> None:
    if not stream.readline(32).startswith(b"WARC/"):
        raise ValueError("not a WARC record")
    headers = record.headers = _parse_headers(_read_head(stream, _MAX_HEADER_BYTES))
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("no valid Content-Length")
    remaining = int(headers["content-length"])
    chunks = []
    block_verifier = _DigestVerifier(headers.get("warc-block-digest"))
    payload_verifier = _DigestVerifier(headers.get("warc-payload-digest"))
    if headers.get("content-type", "").lower().startswith("application/http"):
        record.http_head = _read_head(stream, min(remaining, _MAX_HEADER_BYTES))
        block_verifier.feed(record.http_head)
        remaining -= len(record.http_head)
    size = remaining
    while chunk := stream.read(min(remaining, _CHUNK_BYTES)):
        remaining -= len(chunk)
        block_verifier.feed(chunk)
        payload_verifier.feed(chunk)
        if keep_payload:
            chunks.append(chunk)
    if remaining or stream.read(len(_RECORD_END)) != _RECORD_END:
        raise ValueError("the record doesn't end where its Content-Length says")
    record.payload = b"".join(chunks) if keep_payload else None
    record.payload_bytes, record.payload_digest = size, _base32(
        payload_verifier.hashes["sha1"].digest()
    )
    # A revisit has no payload to verify; its digest describes the payload that it refers to.
    if headers.get("warc-type") != "revisit" and payload_verifier.fails():
        record.problem = "wrong payload digest"
    elif block_verifier.fails():
        record.problem = "wrong block digest"


def _seek_member(source: io.BufferedReader, start: int) -> None:
    """Seek to the next gzip magic number at or after ``start``, or to EOF if there is none."""
    source.seek(start)
    while len(chunk := source.read(_CHUNK_BYTES)) >= len(_GZIP_MAGIC):
        if (magic_offset := chunk.find(_GZIP_MAGIC)) >= 0:
            source.seek(magic_offset - len(chunk), io.SEEK_CUR)
            return
        source.seek(1 - len(_GZIP_MAGIC), io.SEEK_CUR)


def read_records(archive: BinaryIO, keep_payload: bool = True) -> Iterator[Record]:
    """Yield records in order from a seekable ``.warc.gz`` stream, holding one in memory at a time.

    Corrupt data yields one record with a ``problem``, and reading resumes at the next valid member.
    """
    source = io.BufferedReader(archive, _CHUNK_BYTES)
    resyncing = False
    while source.peek():
        record = Record(source.tell())
        try:
            stream = io.BufferedReader(_GzipMemberReader(source))
            _read_record(stream, record, keep_payload)
            if stream.read(1):
                raise ValueError("the gzip member holds more than one record")
        except (ValueError, zlib.error) as error:
            if record.headers or not resyncing:
                yield Record(record.offset, record.headers, problem=str(error))
            resyncing = True
            _seek_member(source, record.offset + 1)
        else:
            resyncing = False
            yield record
