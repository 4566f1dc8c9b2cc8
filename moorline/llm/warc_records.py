"""Serialize WARC records (ISO 28500) and recover valid records from possibly corrupt files."""

import base64
import hashlib
import re
import zlib
from collections import deque
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_VERSIONS = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_CANDIDATE_RECORD_START = re.compile(
    b"|".join(map(re.escape, (_GZIP_MAGIC, *_VERSIONS)))
)
_BLANK_LINE = b"\r\n\r\n"
_HEADER_CONTINUATION = re.compile(r"\r\n[ \t]+")
_MANDATORY_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_DIGESTS = {"md5": hashlib.md5, "sha1": hashlib.sha1, "sha256": hashlib.sha256}
_MAX_HEADER_BYTES = 1 << 20
_WINDOW_BYTES = 4 << 20
_STEP_BYTES = 8 << 10
# Exceeds the reads in one parse attempt, so seeking back to the record start needs no full rewind.
_MAX_CACHED_READS = 8


class Record(NamedTuple):
    """A validated record. If compressed, its offset and length are those of its gzip member."""

    offset: int
    length: int
    headers: dict[str, str]
    block: bytes


class Gap(NamedTuple):
    """A byte range with no valid record, and the validation failure at its start."""

    offset: int
    length: int
    fault: str


class _CorruptRecordError(Exception):
    """Raised when the bytes at an offset are not a complete, valid record."""


def encode(
    headers: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    """Encode a record as its own gzip member, adding the length and block digest headers."""
    digest_header = {"WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}"}
    fields = {**headers, **digest_header, "Content-Length": len(block)}
    header_bytes = "\r\n".join(
        f"{name}: {value}" for name, value in fields.items()
    ).encode()
    compressor = zlib.compressobj(compression_level, wbits=_GZIP_WINDOW)
    return (
        compressor.compress(
            _VERSIONS[1] + header_bytes + _BLANK_LINE + block + _BLANK_LINE
        )
        + compressor.flush()
    )


def recover_records(
    file: "pa.NativeFile | _Unpacked", most_bytes: int, members: bool = True
) -> Iterator[Record | Gap]:
    """Yield the records and gaps of a file, which together cover every byte.

    After a validation failure, reading resumes at the next gzip member or version line that starts
    a valid record. A record larger than ``most_bytes`` is reported as a gap, so a corrupt length
    can't exhaust memory. A gzip member may contain any number of records.
    """
    window = _BufferedReader(file)
    offset, last_valid_end, first_error = 0, 0, None
    while offset < window.size:
        try:
            is_member = members and window.read(offset, len(_GZIP_MAGIC)) == _GZIP_MAGIC
            length, entries = (_read_member if is_member else _read_plain)(
                window, offset, most_bytes
            )
        except _CorruptRecordError as error:
            first_error = first_error or str(error)
            offset = window.next_start(offset + 1)
            continue
        if first_error:
            yield Gap(last_valid_end, offset - last_valid_end, first_error)
        yield from entries
        offset = last_valid_end = offset + length
        first_error = None
    if first_error:
        yield Gap(last_valid_end, window.size - last_valid_end, first_error)


class _BufferedReader:
    """Random-access file reader with a buffer of a few megabytes."""

    def __init__(self, file: "pa.NativeFile | _Unpacked") -> None:
        self._file, self.size = file, file.size()
        self._start, self._buffer = 0, b""

    def read(self, offset: int, length: int) -> bytes:
        end = min(offset + length, self.size)
        if offset < self._start or end > self._start + len(self._buffer):
            self._start, self._buffer = offset, self._file.read_at(
                max(length, _WINDOW_BYTES), offset
            )
        return self._buffer[offset - self._start : end - self._start]

    def next_start(self, offset: int) -> int:
        for start in range(offset, self.size, _STEP_BYTES):
            if match := _CANDIDATE_RECORD_START.search(
                self.read(start, _STEP_BYTES + len(_VERSIONS[0]))
            ):
                return start + match.start()
        return self.size


class _GzipMemberReader:
    """File-like view of a valid gzip member that decompresses on demand."""

    def __init__(self, window: _BufferedReader, start: int, size: int) -> None:
        self._window, self._size = window, size
        # Each mark is a seek checkpoint: (decompressed offset, file offset, decompressor state).
        self._beginning = 0, start, zlib.decompressobj(_GZIP_WINDOW)
        self._marks = deque(maxlen=_MAX_CACHED_READS)

    def size(self) -> int:
        return self._size

    def read_at(self, length: int, offset: int) -> bytes:
        while self._marks and self._marks[-1][0] > offset:
            self._marks.pop()
        self._reached, self._source, decompressor = (
            self._marks[-1] if self._marks else self._beginning
        )
        self._unpacker = decompressor.copy()
        for _ in self._parts_until(offset):
            pass
        self._marks.append((self._reached, self._source, self._unpacker.copy()))
        return b"".join(self._parts_until(offset + length))

    def _parts_until(self, end: int) -> Iterator[bytes]:
        while (remaining := min(end, self._size) - self._reached) > 0:
            compressed = self._window.read(self._source, _STEP_BYTES)
            chunk = self._unpacker.decompress(compressed, remaining)
            if not compressed and not chunk:
                raise OSError("the archive changed while it was read")
            self._source += len(compressed) - len(self._unpacker.unconsumed_tail)
            self._reached += len(chunk)
            yield chunk


def _read_member(
    window: _BufferedReader, start: int, most_bytes: int
) -> tuple[int, Iterable[Record | Gap]]:
    """Return a gzip member's compressed length and its entries.

    The checksum is in the trailer, so a large member is decompressed twice.
    """
    decompressor = zlib.decompressobj(_GZIP_WINDOW)
    content = bytearray()
    size = 0
    offset = start
    while not decompressor.eof:
        if not (compressed := window.read(offset, _STEP_BYTES)):
            raise _CorruptRecordError("cut-off member")
        try:
            chunk = decompressor.decompress(compressed)
        except zlib.error as error:
            raise _CorruptRecordError("broken member") from error
        size += len(chunk)
        if size <= _WINDOW_BYTES:
            content += chunk
        offset += len(compressed)
    length = offset - len(decompressor.unused_data) - start
    if not size:
        return length, [Gap(start, length, "empty member")]
    file = (
        pa.BufferReader(content)
        if size == len(content)
        else _GzipMemberReader(window, start, size)
    )
    entries = recover_records(file, most_bytes, members=False)
    return length, (entry._replace(offset=start, length=length) for entry in entries)


def _read_plain(
    window: _BufferedReader, start: int, most_bytes: int
) -> tuple[int, list[Record]]:
    header_bytes = window.read(start, _STEP_BYTES)
    if not header_bytes.startswith(_VERSIONS):
        raise _CorruptRecordError("no version line")
    if _BLANK_LINE not in header_bytes:
        header_bytes = window.read(start, _MAX_HEADER_BYTES)
    header_bytes, separator, _ = header_bytes.partition(_BLANK_LINE)
    if not separator:
        raise _CorruptRecordError("cut-off record")
    headers = _parse_headers(header_bytes)
    block_start = start + len(header_bytes) + len(separator)
    length = int(headers["content-length"])
    end = block_start + length + len(_BLANK_LINE)
    if end > window.size:
        raise _CorruptRecordError("cut-off record")
    if length > most_bytes:
        raise _CorruptRecordError("too long")
    block = window.read(block_start, length)
    if window.read(block_start + length, len(_BLANK_LINE)) != _BLANK_LINE:
        raise _CorruptRecordError("wrong length")
    if not _digest_matches(headers.get("warc-block-digest", ""), block):
        raise _CorruptRecordError("wrong digest")
    return end - start, [Record(start, end - start, headers, block)]


def _parse_headers(header_bytes: bytes) -> dict[str, str]:
    lines = _HEADER_CONTINUATION.sub(" ", header_bytes.decode(errors="replace")).split(
        "\r\n"
    )[1:]
    fields = [line.partition(":") for line in lines]
    headers = {name.lower(): value.strip() for name, _, value in fields}
    if (
        not all(colon for _, colon, _ in fields)
        or sum(name.lower() in _MANDATORY_FIELDS for name, _, _ in fields)
        > len(_MANDATORY_FIELDS)
        or not _MANDATORY_FIELDS <= headers.keys()
        or not re.fullmatch("[0-9]{1,18}", headers["content-length"])
    ):
        raise _CorruptRecordError("broken header")
    return headers


def _digest_matches(digest_header: str, block: bytes) -> bool:
    """Verify a hex or base32 digest. A missing digest or unknown algorithm counts as a match."""
    algorithm, _, expected = digest_header.lower().partition(":")
    if algorithm not in _DIGESTS:
        return True
    digest = _DIGESTS[algorithm](block).digest()
    if expected == digest.hex():
        return True
    return expected.rstrip("=") == base64.b32encode(digest).decode().lower().rstrip("=")
