"""Parse records from WARC and ARC files, where each record is a separate gzip member.

All reads are streamed: a task holds only the retained part of a payload in memory, never a whole file.
"""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from typing import Any, BinaryIO

from crawlframe.schemas import MAX_PAYLOAD

_FILE_BUFFER_BYTES = 1 << 16
_BODY_BUFFER_BYTES = 1 << 20
_MAX_LINE_BYTES = 1 << 24

_HTTP_URL_PATTERN = re.compile(r"https?:", re.IGNORECASE)
_STATUS_LINE_PATTERN = re.compile(rb"HTTP/\d(?:\.\d)? +(\d{3})(?:\s|\Z)")
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;.*)?\r?\n")
_ARC_HEADER_PATTERN = re.compile(r"(.+) \S+ (\d+) (\S.*) (\d+)\n")

Record = dict[str, Any]

# Given a record's other fields, returns the maximum number of payload bytes to keep, or None for no limit.
PayloadLimit = Callable[[Record], int | None]


class CorruptFileError(Exception):
    """The gzip stream is corrupt, so the next record cannot be located."""


class MalformedRecordError(Exception):
    """A single record cannot be parsed, but subsequent records are still readable."""


class _GzipMemberReader(io.RawIOBase):
    """Reader that decompresses one gzip member, consuming ``read_ahead`` first and then reading from ``file``."""

    def __init__(self, file: BinaryIO, read_ahead: bytes):
        self._file = file
        self._inflater = zlib.decompressobj(wbits=31)
        self.unread, self.compressed_size = read_ahead, 0

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        data = b""
        while not data and not self._inflater.eof:
            compressed = self.unread or self._file.read(_FILE_BUFFER_BYTES)
            if not compressed:
                raise CorruptFileError("gzip member is cut off")
            try:
                data = self._inflater.decompress(compressed, len(buffer))
            except zlib.error as error:
                raise CorruptFileError(f"gzip member is damaged: {error}") from error
            self.unread = (
                self._inflater.unused_data
                if self._inflater.eof
                else self._inflater.unconsumed_tail
            )
            self.compressed_size += len(compressed) - len(self.unread)
        buffer[: len(data)] = data
        return len(data)


class _BlockReader:
    """Reader limited to the next ``size`` bytes of a record."""

    def __init__(self, stream: BinaryIO, size: int):
        self._record, self.left = stream, size

    def readline(self, limit: int = _MAX_LINE_BYTES) -> bytes:
        line = self._record.readline(min(self.left, limit))
        self.left -= len(line)
        return line

    def pieces(self, size: int | None = None) -> Iterator[bytes]:
        target_remaining = 0 if size is None else max(self.left - size, 0)
        while self.left > target_remaining:
            chunk = self._record.read(
                min(self.left - target_remaining, _BODY_BUFFER_BYTES)
            )
            if not chunk:
                raise MalformedRecordError("block is shorter than declared")
            self.left -= len(chunk)
            yield chunk

    def dechunked(self) -> Iterator[bytes]:
        while match := _CHUNK_SIZE_PATTERN.fullmatch(line := self.readline()):
            if not (size := int(match[1], 16)):
                return
            yield from self.pieces(size)
            self.readline()
        # Some crawlers store the body without its chunk framing but keep the Transfer-Encoding header.
        yield line
        yield from self.pieces()


def iter_records(
    file: BinaryIO, payload_limit: PayloadLimit, strip_brackets: bool = False
) -> Iterator[Record]:
    """Yield a file's response, revisit and error records. With ``strip_brackets``, ``<url>`` is read as ``url``."""
    offset, read_ahead = 0, b""
    while read_ahead := read_ahead or file.read(_FILE_BUFFER_BYTES):
        member = _GzipMemberReader(file, read_ahead)
        try:
            record = _read_member(
                io.BufferedReader(member, _FILE_BUFFER_BYTES),
                payload_limit,
                strip_brackets,
            )
        except CorruptFileError as error:
            yield {"member_offset": offset, **_make_error_record(error)}
            return
        if record:
            yield {
                "member_offset": offset,
                "member_bytes": member.compressed_size,
                **record,
            }
        offset = offset + member.compressed_size
        read_ahead = member.unread


def _read_member(
    member: BinaryIO, payload_limit: PayloadLimit, strip_brackets: bool
) -> Record | None:
    remaining_chunks = iter(lambda: member.read(_FILE_BUFFER_BYTES), b"")
    try:
        header, size, terminator = _read_record_header(member)
        if strip_brackets and (match := re.fullmatch("<(.*)>", header["url"] or "")):
            header["url"] = match[1]
        block = _BlockReader(member, size)
        record = (
            _read_block(header, block, payload_limit)
            if header["record_type"] in ("response", "revisit")
            else None
        )
        _drain(block.pieces())
        if member.read(len(terminator)) != terminator:
            raise MalformedRecordError("block does not end where declared")
        if any(chunk.strip() for chunk in remaining_chunks):
            raise MalformedRecordError("gzip member holds more than one record")
    except MalformedRecordError as error:
        record = _make_error_record(error)
    # Read to the end of the member so the trailing gzip checksum is verified before the record is returned.
    _drain(remaining_chunks)
    return record


def _read_record_header(member: BinaryIO) -> tuple[Record, int, bytes]:
    """Parse a WARC or ARC record header and return its fields, the block size and the expected block terminator."""
    first_line = _read_header_line(member).decode(errors="replace")
    if first_line.startswith("WARC/"):
        fields = _read_fields(member)
        record_type = fields.get("warc-type")
        url = fields.get("warc-target-uri")
        digest = fields.get("warc-payload-digest")
        date = _to_compact_date(fields.get("warc-date"))
        content_type = fields.get("content-type")
        size = fields.get("content-length")
        terminator = b"\r\n\r\n"
    elif match := _ARC_HEADER_PATTERN.fullmatch(first_line):
        url, date, content_type, size = match.groups()
        record_type = "filedesc" if url.startswith("filedesc:") else "response"
        digest = None
        terminator = b"\n"
    else:
        raise MalformedRecordError("neither a WARC nor an ARC record")
    if not record_type or not re.fullmatch("[0-9]{1,18}", size or ""):
        raise MalformedRecordError("record header lacks its type or length")
    header = {
        "record_type": record_type.lower(),
        "url": url,
        "date": date,
        "digest": digest,
        "type": content_type,
    }
    return header, int(size), terminator


def _read_block(
    header: Record, block: _BlockReader, payload_limit: PayloadLimit
) -> Record:
    record = dict(header)
    body = block.pieces()
    is_revisit = header["record_type"] == "revisit"
    if _HTTP_URL_PATTERN.match(header["url"] or ""):
        if is_revisit and not block.left:
            return {**record, "type": None}
        if not (status := _STATUS_LINE_PATTERN.match(_read_header_line(block))):
            raise MalformedRecordError("bad status line")
        fields = _read_fields(block)
        record.update(code=status[1].decode(), type=fields.get("content-type"))
        record.update(content_encoding=fields.get("content-encoding"))
        if "chunked" in (fields.get("transfer-encoding") or "").lower():
            body = block.dechunked()
    if is_revisit:
        return record
    limit = payload_limit(record)
    length = 0
    payload_chunks = []
    sha1 = hashlib.sha1(usedforsecurity=False)
    effective_limit = MAX_PAYLOAD if limit is None else min(limit, MAX_PAYLOAD)
    for chunk in body:
        if length < effective_limit:
            payload_chunks.append(chunk[: effective_limit - length])
        if not header["digest"]:
            sha1.update(chunk)
        length += len(chunk)
    digest = header["digest"] or "sha1:" + base64.b32encode(sha1.digest()).decode()
    record.update(digest=digest, length=length)
    if length > effective_limit and effective_limit != limit:
        return {
            **record,
            "error_message": f"a body of {length} bytes does not fit a row",
        }
    return {**record, "payload": b"".join(payload_chunks)}


def _read_header_line(lines: BinaryIO | _BlockReader) -> bytes:
    line = lines.readline(_MAX_LINE_BYTES)
    if len(line) == _MAX_LINE_BYTES and not line.endswith(b"\n"):
        raise MalformedRecordError(f"a header line exceeds {_MAX_LINE_BYTES} bytes")
    return line


def _read_fields(lines: BinaryIO | _BlockReader) -> dict[str, str | None]:
    """Parse ``Name: value`` headers up to a blank line, keyed by lowercase name. Duplicates keep the first value."""
    fields: dict[str, str | None] = {}
    while line := _read_header_line(lines).rstrip(b"\r\n"):
        name, _, value = line.decode(errors="replace").partition(":")
        fields.setdefault(name.lower(), value.strip(" \t") or None)
    return fields


def _to_compact_date(iso_date: str | None) -> str | None:
    if iso_date and (
        utc_match := re.fullmatch(
            r"(\d{4})-(\d\d)-(\d\d)T(\d\d):(\d\d):(\d\d)(?:\.\d+)?Z", iso_date
        )
    ):
        return "".join(utc_match.groups())
    try:
        timestamp = datetime.fromisoformat(iso_date or "")
        return (
            (timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp)
            .strftime("%Y%m%d%H%M%S")
            .zfill(14)
        )
    except (ValueError, OverflowError):
        return None


def _make_error_record(error: Exception) -> Record:
    return {"record_type": "error", "error_message": str(error)}


def _drain(chunks: Iterator[bytes]) -> None:
    for _ in chunks:
        pass
