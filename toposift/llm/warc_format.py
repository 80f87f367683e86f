"""Encode WARC records as one gzip member each, and read them starting from any byte offset."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_WARC_VERSION = b"WARC/1.1"
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 14

# Maximum size of a stored (uncompressed) deflate block.
_STORED_BLOCK_BYTES = 0xFFFF


class CorruptArchiveError(ValueError):
    """Raised when there is no complete, valid record at an offset where one is expected."""


class WarcRecord(NamedTuple):
    """A WARC record with the byte offsets of its gzip member. Header names are lower-cased."""

    start: int
    end: int
    headers: dict[str, str]
    block: bytes

    def split_block(self) -> tuple[bytes | None, bytes]:
        """Split the block into its HTTP head (None if it is not an HTTP message) and payload."""
        if not self.headers.get("content-type", "").startswith("application/http"):
            return None, self.block
        head, _, payload = self.block.partition(_BLANK_LINE)
        return head, payload


def digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_gzip_member(headers: Mapping[str, str], block: bytes, level: int) -> bytes:
    """Encode a record as a gzip member. The output is deterministic."""
    fields = {**headers, "Content-Length": len(block)}
    head = "".join(f"\r\n{name}: {value}" for name, value in fields.items()).encode()
    return zlib.compress(
        _WARC_VERSION + head + _BLANK_LINE + block + _BLANK_LINE, level, _GZIP_WBITS
    )


def _decompress_member(file: BinaryIO, start: int) -> tuple[bytes, int] | None:
    """Return the content and end offset of the member at `start`, or None if truncated or corrupt."""
    file.seek(start)
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    chunks = []
    while not decompressor.eof:
        if not (compressed := file.read(_READ_BYTES)):
            return None
        try:
            chunks.append(decompressor.decompress(compressed))
        except zlib.error:
            return None
    return b"".join(chunks), file.tell() - len(decompressor.unused_data)


def _read_record_at(file: BinaryIO, start: int) -> WarcRecord | None:
    """Parse the record at `start`; return None unless it has WARC headers and a matching block length."""
    content, end = _decompress_member(file, start) or (b"", start)
    if not content.startswith(b"WARC/"):
        return None
    head, _, body = content.partition(_BLANK_LINE)
    unfolded = (
        head.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
    content_length = headers.get("content-length", "")
    if not content_length.isdecimal() or body[int(content_length) :] != _BLANK_LINE:
        return None
    return WarcRecord(start, end, headers, body[: int(content_length)])


def _is_record_boundary(file: BinaryIO, start: int, file_size: int) -> bool:
    """Check that valid records run from `start` to EOF or for more than one stored block.

    An archive nested in a payload may be stored uncompressed, so its members look like top-level
    records. Deflate interrupts such a run after at most one stored block, which rules these out.
    """
    position = start
    while position < file_size and position - start <= _STORED_BLOCK_BYTES:
        if not (record := _read_record_at(file, position)):
            return False
        position = record.end
    return True


def _find_magic_offsets(file: BinaryIO, start: int, end: int) -> Iterator[int]:
    for chunk_start in range(start, end, _READ_BYTES):
        file.seek(chunk_start)
        chunk = file.read(min(_READ_BYTES, end - chunk_start) + len(_GZIP_MAGIC) - 1)
        index = -1
        while (index := chunk.find(_GZIP_MAGIC, index + 1)) >= 0:
            yield chunk_start + index


def read_records_in_range(
    file: BinaryIO, start: int, end: int, file_size: int
) -> Iterator[WarcRecord]:
    """Yield the records that start in the byte range `[start, end)`.

    The last record may extend past `end`. Each range also validates the boundary where the next one
    resumes, so corruption always raises in some range instead of leaving a silent gap between two.
    """
    candidates = _find_magic_offsets(file, start, end)
    position = (
        next(
            (pos for pos in candidates if _is_record_boundary(file, pos, file_size)),
            None,
        )
        if start
        else 0
    )
    if position is None:
        return
    while position < end and (record := _read_record_at(file, position)):
        yield record
        position = record.end
    if not _is_record_boundary(file, position, file_size):
        raise CorruptArchiveError(
            f"a record at or shortly after byte {position} is damaged"
        )
