"""Serialize and parse individual WARC records, uncompressed or as one gzip member per record."""

import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote

from pyarrow import fs

RECORD_END = b"\r\n\r\n"

_PLAIN_MAGIC = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_HEADER = re.compile(rb"WARC/1\.[01]\r\n((?:(?:[\w.-]+:|[ \t])[^\r\n]*\r\n)+)\r\n")
_MAX_HEADER_BYTES = 1 << 24
_INITIAL_READ_BYTES = 1 << 12
_MAX_READ_BYTES = 1 << 16
_URI = re.compile(r"(?:(\w+):(?://([^/]*))?)?(/.*)", re.DOTALL)


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for an absolute Hadoop-style path."""
    scheme, authority, path = _URI.fullmatch(uri).groups("")
    scheme = {"": "file", "s3a": "s3"}.get(scheme, scheme)
    return fs.FileSystem.from_uri(f"{scheme}://{authority}{quote(path)}")


def format_record(headers: dict[str, object], block: bytes, compress: bool) -> bytes:
    """Serialize a complete record, omitting headers whose value is None."""
    fields = {**headers, "Content-Length": len(block)}
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    record = f"WARC/1.1\r\n{lines}\r\n".encode() + block + RECORD_END
    return zlib.compress(record, zlib.Z_BEST_SPEED, _GZIP_WBITS) if compress else record


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse exactly one uncompressed record into its headers (lowercase keys) and content block."""
    header = _HEADER.match(record)
    if (
        header is None
        or _record_length(header) != len(record)
        or not record.endswith(RECORD_END)
    ):
        raise ValueError(f"malformed WARC record: {record[:200]!r}")
    return _parse_header_fields(header), record[header.end() : -len(RECORD_END)]


def _parse_header_fields(header: re.Match) -> dict[str, str]:
    unfolded = re.sub(r"\r\n[ \t]+", " ", header[1].decode(errors="replace"))
    lines = (line.partition(":") for line in unfolded.split("\r\n")[:-1])
    return {name.lower(): value.strip(" \t") for name, _, value in lines}


def _record_length(header: re.Match) -> int | None:
    content_length = _parse_header_fields(header).get("content-length", "")
    if not re.fullmatch("[0-9]{1,18}", content_length):
        return None
    return header.end() + int(content_length) + len(RECORD_END)


class Split:
    """A byte range of an archive, buffered in memory. Records may extend past its end."""

    def __init__(self, uri: str, start: int, length: int) -> None:
        filesystem, path = resolve_filesystem(uri)
        self._file = filesystem.open_input_file(path)
        self._size = self._file.size()
        self._compressed = self._file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
        self._start, self.end = start, min(start + length, self._size)
        self._held = self._file.read_at(self.end - start + _MAX_READ_BYTES, start)

    def close(self) -> None:
        """Close the archive."""
        self._file.close()

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield the start offset and successor offset of each candidate record in the split.

        Payloads can contain arbitrary bytes, even entire archives, so false positives are possible.
        """
        magic = _GZIP_MAGIC if self._compressed else _PLAIN_MAGIC
        for match in re.finditer(re.escape(magic), self._held):
            offset = self._start + match.start()
            if offset < self.end and (successor := self._successor(offset)):
                yield offset, successor

    def record(self, offset: int) -> tuple[bytes, int] | None:
        """Return the uncompressed candidate at ``offset`` and its successor's offset, or None."""
        if self._compressed:
            return self._inflate(offset, keep=True)
        successor = self._successor(offset)
        return (
            (self._read(offset, successor - offset), successor) if successor else None
        )

    def _read(self, offset: int, length: int) -> bytes:
        length = min(length, self._size - offset)
        buffer_offset = offset - self._start
        if buffer_offset + length <= len(self._held):
            return self._held[buffer_offset : buffer_offset + length]
        return self._file.read_at(length, offset)

    def _successor(self, offset: int) -> int | None:
        if self._compressed:
            member = self._inflate(offset, keep=False)
            return member and member[1]
        read_size = _INITIAL_READ_BYTES
        while RECORD_END not in (data := self._read(offset, read_size)):
            has_next_record = b"\n" + _PLAIN_MAGIC in data
            is_record = re.match(rb"WARC/1\.[01]\r\n[\w.-]+:", data)
            if (
                len(data) < read_size
                or read_size >= _MAX_HEADER_BYTES
                or has_next_record
                or not is_record
            ):
                return None
            read_size *= 8
        length = (header := _HEADER.match(data)) and _record_length(header)
        return offset + length if length and offset + length <= self._size else None

    def _inflate(self, offset: int, keep: bool) -> tuple[bytes, int] | None:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        read_size = _INITIAL_READ_BYTES
        while not decompressor.eof:
            if not (data := self._read(offset, read_size)):
                return None
            try:
                chunk = decompressor.decompress(data)
            except zlib.error:
                return None
            if chunk and (keep or not chunks):
                chunks.append(chunk)
            offset = offset + len(data)
            read_size = min(2 * read_size, _MAX_READ_BYTES)
        record = b"".join(chunks)
        end = offset - len(decompressor.unused_data)
        return (record, end) if record.startswith(_PLAIN_MAGIC) else None
