"""WARC record framing: uncompressed records, or one gzip member per record in `*.gz` files."""

import re
import zlib
from collections.abc import Iterator

import pyarrow as pa

# Maximum record header size. Without a limit, every false positive could trigger a read to the end of the file.
MAX_HEADER_BYTES = 1 << 20

_VERSION_PATTERN = re.compile(rb"WARC/1\.[01]\r\n")
_HEADER_PATTERN = re.compile(
    _VERSION_PATTERN.pattern
    + rb"(?:(?:[!#-'*+.0-9A-Z^-z|~-]++:|[ \t])[^\r\n]*+\r\n)++\r\n"
)
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\r\ncontent-length:[ \t]*([0-9]{1,18})[ \t]*\r\n", re.IGNORECASE
)
_LINE_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")
_RECORD_END = b"\r\n\r\n"
_GZIP_MAGIC = re.compile(rb"\x1f\x8b\x08")
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_GZIP_STEP = 1 << 14


def find_candidates(
    file: pa.NativeFile, start: int, size: int, is_gzip: bool
) -> Iterator[tuple[int, int]]:
    """Yield the start and end offsets of each validly framed candidate record beginning in `[start, start + size)`."""
    data = file.read_at(size + MAX_HEADER_BYTES, start)
    file_size = file.size()

    def read(offset: int, length: int) -> bytes:
        if offset + length <= len(data) or start + len(data) == file_size:
            return data[offset : offset + length]
        return (
            file.read_at(length, start + offset) if start + offset < file_size else b""
        )

    def find_uncompressed_end(offset: int) -> int | None:
        end = _find_record_end(data, offset)
        return (
            end
            if end and read(end - len(_RECORD_END), len(_RECORD_END)) == _RECORD_END
            else None
        )

    def find_gzip_member_end(offset: int) -> int | None:
        decompressor = zlib.decompressobj(_GZIP_WINDOW)
        prefix = b""
        length = 0
        try:
            while not decompressor.eof and (compressed := read(offset, _GZIP_STEP)):
                chunk = decompressor.decompress(compressed)
                offset, length, prefix = (
                    offset + len(compressed),
                    length + len(chunk),
                    prefix + chunk[: MAX_HEADER_BYTES - len(prefix)],
                )
        except zlib.error:
            return None
        return (
            offset - len(decompressor.unused_data)
            if decompressor.eof and _find_record_end(prefix, 0) == length
            else None
        )

    magic, find_end = (
        (_GZIP_MAGIC, find_gzip_member_end)
        if is_gzip
        else (_VERSION_PATTERN, find_uncompressed_end)
    )
    for match in magic.finditer(data):
        if match.start() < size and (end := find_end(match.start())):
            yield start + match.start(), start + end


def parse_record(data: bytes, is_gzip: bool) -> tuple[list[tuple[str, str]], bytes]:
    """Parse a record located by `find_candidates` into header fields (with lowercased names) and its content block."""
    header, _, body = (
        zlib.decompress(data, _GZIP_WINDOW) if is_gzip else data
    ).partition(_RECORD_END)
    fields = {}
    for line in _LINE_FOLD_PATTERN.sub(" ", header.decode(errors="replace")).split(
        "\r\n"
    )[1:]:
        name, _, value = line.partition(":")
        fields.setdefault(name.lower(), value.strip(" \t"))
    return list(fields.items()), body[: -len(_RECORD_END)]


def _find_record_end(data: bytes, offset: int) -> int | None:
    """Return the record end offset implied by the header at `offset`, or None if there is no valid header."""
    header_match = _HEADER_PATTERN.match(data, offset, offset + MAX_HEADER_BYTES)
    length_match = header_match and _CONTENT_LENGTH_PATTERN.search(header_match[0])
    return (
        header_match.end() + int(length_match[1]) + len(_RECORD_END)
        if length_match
        else None
    )
