"""Serialization and streaming parsing of WARC 1.1 records (ISO 28500) stored as gzip members."""

import base64
import hashlib
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_INPUT_STEP, _OUTPUT_STEP = 1 << 13, 1 << 16
# Blocks are verified in chunks of this size. The HTTP headers must fit in the first chunk.
_PIECE_BYTES = 1 << 20
_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class Record(NamedTuple):
    """A record parsed from the gzip member at ``offset``. Header names are lowercase; ``fault`` is set if corrupt.

    ``http_head`` holds the start line and headers that precede the payload in an HTTP message.
    """

    offset: int
    headers: dict[str, str]
    payload: bytes | None
    fault: str | None
    payload_bytes: int | None = None
    http_head: str | None = None


class _CorruptMemberError(Exception):
    """Raised when a gzip member cannot be read to its end."""


def serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as one gzip member, adding the block digest and length. Headers set to None are omitted."""
    fields = {
        **headers,
        "WARC-Block-Digest": format_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    lines = "".join(
        f"\r\n{name}: {value}" for name, value in fields.items() if value is not None
    )
    return zlib.compress(
        b"".join((b"WARC/1.1", lines.encode(), _BLANK_LINE, block, _BLANK_LINE)),
        wbits=_GZIP_WBITS,
    )


def format_digest(sha1: bytes) -> str:
    """Format a SHA-1 digest as a WARC header value."""
    return f"sha1:{base64.b32encode(sha1).decode()}"


def read_records(chunks: Iterable[bytes], payloads: bool = True) -> Iterator[Record]:
    """Yield the records of an archive streamed in chunks of any size. Only one record is in memory at a time.

    A corrupt, truncated or incorrectly framed member yields one record with a fault, and reading resumes
    at the next member that contains a record. If ``payloads`` is false, each payload is verified and measured
    incrementally and is never fully decompressed in memory.
    """
    archive, resyncing = _ArchiveBuffer(chunks), False
    while archive.piece(0):
        member, headers = _MemberReader(archive), {}
        try:
            if member.fill(1):
                headers = _read_headers(member)
                yield _verify_record(
                    archive.offset, headers, _read_block(member, headers), payloads
                )
        except _CorruptMemberError as error:
            if headers or not resyncing:
                yield Record(archive.offset, headers, None, str(error))
            resyncing = True
            archive.skip_to_magic()
        else:
            resyncing = False
            archive.skip(member.length())


class _ArchiveBuffer:
    """Buffers an archive's compressed bytes from the start of the current member."""

    def __init__(self, chunks: Iterable[bytes]):
        self.offset = 0
        self._chunks = filter(None, chunks)
        self._held = bytearray()

    def piece(self, start: int) -> bytearray:
        """Peek at up to ``_INPUT_STEP`` bytes from ``start``. The result is empty at the end of the archive."""
        while len(self._held) < start + _INPUT_STEP and (
            chunk := next(self._chunks, None)
        ):
            self._held += chunk
        return self._held[start : start + _INPUT_STEP]

    def skip(self, count: int) -> None:
        del self._held[:count]
        self.offset += count

    def skip_to_magic(self) -> None:
        """Advance to the next gzip magic number, which may start a member."""
        self.skip(1)
        while (chunk := self.piece(0)) and _GZIP_MAGIC not in chunk:
            self.skip(max(len(chunk) - len(_GZIP_MAGIC) + 1, 1))
        self.skip(max(chunk.find(_GZIP_MAGIC), 0))


class _MemberReader:
    """Lazily decompresses a single gzip member."""

    def __init__(self, archive: _ArchiveBuffer):
        self.inflated = bytearray()
        self._archive, self._fed = archive, 0
        self._inflater = zlib.decompressobj(_GZIP_WBITS)

    def fill(self, size: int) -> bool:
        """Decompress until ``size`` unread bytes are buffered. Return False if the member ends first."""
        while len(self.inflated) < size and not self._inflater.eof:
            if not (chunk := self._inflater.unconsumed_tail):
                chunk = self._archive.piece(self._fed)
                self._fed += len(chunk)
            if not chunk:
                raise _CorruptMemberError("cut_off")
            try:
                self.inflated += self._inflater.decompress(chunk, _OUTPUT_STEP)
            except zlib.error as error:
                raise _CorruptMemberError("gzip") from error
        return len(self.inflated) >= size

    def take(self, size: int) -> bytes:
        """Read the next ``size`` bytes, or fewer if the member ends first."""
        self.fill(size)
        data = bytes(self.inflated[:size])
        del self.inflated[:size]
        return data

    def length(self) -> int:
        """Return the member's compressed size. Only valid once it has been fully read."""
        return self._fed - len(self._inflater.unused_data)


def _read_headers(member: _MemberReader) -> dict[str, str]:
    if member.take(5) != b"WARC/":
        raise _CorruptMemberError("header")
    search_start = 0
    while (end := member.inflated.find(_BLANK_LINE, search_start)) < 0:
        search_start = max(len(member.inflated) - len(_BLANK_LINE), 0)
        if not member.fill(len(member.inflated) + 1):
            raise _CorruptMemberError("header")
    text = member.take(end + len(_BLANK_LINE)).decode(errors="replace")
    unfolded = text.replace("\r\n ", " ").replace("\r\n\t", " ")
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip(" \t") for name, colon, value in fields if colon}


def _read_block(member: _MemberReader, headers: dict[str, str]) -> Iterator[bytes]:
    """Yield the block in chunks, framed only by Content-Length. A blank line and the member's end must follow."""
    length = headers.get("content-length", "")
    if not (length.isascii() and length.isdigit() and len(length) < 20):
        raise _CorruptMemberError("length")
    remaining = int(length)
    while remaining and (chunk := member.take(min(remaining, _PIECE_BYTES))):
        remaining -= len(chunk)
        yield chunk
    if member.take(len(_BLANK_LINE) + 1) != _BLANK_LINE:
        raise _CorruptMemberError("length")


def _verify_record(
    offset: int, headers: dict[str, str], block: Iterator[bytes], keep_payload: bool
) -> Record:
    """Verify the block and payload digests and build the record.

    The payload digest is not checked for revisit or truncated records, which do not contain the full payload.
    """
    is_http = headers.get("content-type", "").lower().startswith("application/http")
    block_digest = _DigestVerifier(headers.get("warc-block-digest"))
    payload_digest = _DigestVerifier(headers.get("warc-payload-digest"))
    http_head, payload_chunks, size = None, [], 0
    for chunk in block:
        block_digest.update(chunk)
        if is_http and http_head is None:
            raw_head, _, chunk = chunk.partition(_BLANK_LINE)
            if len(raw_head) == _PIECE_BYTES:
                raise _CorruptMemberError("header")
            http_head = raw_head.decode("latin-1")
        payload_digest.update(chunk)
        size += len(chunk)
        if keep_payload:
            payload_chunks.append(chunk)
    if not block_digest.matches():
        return Record(offset, headers, None, "block_digest")
    if headers.get("warc-type") == "revisit":
        return Record(offset, headers, None, None, http_head=http_head)
    if "warc-truncated" not in headers and not payload_digest.matches():
        return Record(offset, headers, None, "payload_digest")
    return Record(
        offset,
        headers,
        b"".join(payload_chunks) if keep_payload else None,
        None,
        size,
        http_head,
    )


class _DigestVerifier:
    """Incrementally verifies data against the digest in a header, if one is present."""

    def __init__(self, expected: str | None):
        algorithm, _, self._value = (
            (expected or "").lower().replace("-", "").partition(":")
        )
        self._is_stated = expected is not None
        self._hash = hashlib.new(algorithm) if algorithm in _ALGORITHMS else None

    def update(self, chunk: bytes) -> None:
        if self._hash:
            self._hash.update(chunk)

    def matches(self) -> bool:
        if not self._hash:
            return not self._is_stated
        digest = self._hash.digest()
        return self._value.rstrip("=") in (
            digest.hex(),
            base64.b32encode(digest).decode().lower().rstrip("="),
        )
