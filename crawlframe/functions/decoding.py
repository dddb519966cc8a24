"""Decoders for content encodings, character sets and HTML entities that Spark's built-ins do not cover."""

import codecs
import html
import re
import zlib
from html.entities import html5

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, regexp_extract

from crawlframe.schemas import MAX_PAYLOAD

_CHARSET_PATTERN = r"""(?i);\s*charset\s*=\s*["']?\s*([^\s;"']*)"""
_ENTITY_PATTERN = re.compile(
    r"&(?:#[0-9]+|#[xX][0-9A-Fa-f]+|[A-Za-z][A-Za-z0-9]*)[;=]?"
)

# Python codecs that are not character sets.
_NON_CHARSET_CODECS = {
    "charmap",
    "idna",
    "punycode",
    "raw-unicode-escape",
    "undefined",
    "unicode-escape",
}

# Maps each byte-order mark to a codec that strips it.
_BOM_ENCODINGS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_BE: "utf-16",
    codecs.BOM_UTF16_LE: "utf-16",
}

# A chunk of this size decompresses to at most about 16 MiB.
_COMPRESSED_CHUNK_BYTES = 1 << 14
_GZIP_WBITS = 16 + zlib.MAX_WBITS


def decode_text(payload: Column, content_type: Column | str) -> Column:
    """Decode a payload using its Content-Type charset, falling back to UTF-8. Invalid bytes become U+FFFD.

    Spark's ``decode`` supports few charsets and fails on invalid bytes, and its UTF-8 validation is
    slower than the round trip to Python.
    """
    return arrow_udf(_decode_batch, "string")(
        payload, regexp_extract(content_type, _CHARSET_PATTERN, 1)
    )


def decompress(
    payload: Column, content_encoding: Column | str, limit: Column
) -> Column:
    """Decompress by Content-Encoding into ``(payload, error)``. Validates the full body, then truncates to ``limit``."""
    result_type = pa.struct({"payload": pa.binary(), "error": pa.string()})

    def try_decompress(
        body: bytes | None, header: str | None, keep: int | None
    ) -> dict:
        try:
            return (
                {}
                if body is None
                else {"payload": _decompress(body, header or "", keep)}
            )
        except (ValueError, zlib.error) as error:
            return {"error": f"undecodable body: {error}"}

    @arrow_udf("payload binary, error string")
    def decompress_bodies(
        bodies: pa.Array, headers: pa.Array, limits: pa.Array
    ) -> pa.Array:
        return pa.array(
            list(
                map(
                    try_decompress,
                    bodies.to_pylist(),
                    headers.to_pylist(),
                    limits.to_pylist(),
                )
            ),
            result_type,
        )

    return decompress_bodies(payload, content_encoding, limit)


def inflate(data: bytes, wbits: int, keep: int | None = None) -> tuple[bytes, bytes]:
    """Decompress one complete, valid stream. Return its first ``keep`` bytes (default all) and any trailing input."""
    decompressor = zlib.decompressobj(wbits)
    output = bytearray()
    for start in range(0, len(data), _COMPRESSED_CHUNK_BYTES):
        output += decompressor.decompress(data[start : start + _COMPRESSED_CHUNK_BYTES])
        if keep is not None:
            del output[keep:]
        if len(output) > MAX_PAYLOAD:
            raise ValueError("it inflates beyond what fits a row")
        if decompressor.eof:
            return (
                bytes(output),
                decompressor.unused_data + data[start + _COMPRESSED_CHUNK_BYTES :],
            )
    raise ValueError("compressed data is cut off")


def decode_declared(
    payload: Column, content_type: Column | str, meta_charsets: Column
) -> Column:
    """Decode to ``(text, charset_from)`` using the first known charset of ``bom``, ``header``, ``meta``, ``default``."""
    result_type = pa.struct({"text": pa.string(), "charset_from": pa.string()})

    def decode_body(
        body: bytes | None, header_label: str | None, meta_labels: list[str] | None
    ) -> tuple[bytes, str] | None:
        if body is None:
            return None
        candidates = [
            ("bom", codec)
            for bom, codec in _BOM_ENCODINGS.items()
            if body.startswith(bom)
        ]
        candidates += [
            ("header", header_label),
            *[("meta", label) for label in meta_labels or ()],
            ("default", "utf-8"),
        ]
        source, charset = next(
            (source, label) for source, label in candidates if _is_charset(label)
        )
        return _to_utf8(body, charset), source

    @arrow_udf("text string, charset_from string")
    def decode_bodies(
        bodies: pa.Array, header_labels: pa.Array, meta_labels: pa.Array
    ) -> pa.Array:
        return pa.array(
            list(
                map(
                    decode_body,
                    bodies.to_pylist(),
                    header_labels.to_pylist(),
                    meta_labels.to_pylist(),
                )
            ),
            result_type,
        )

    return decode_bodies(
        payload, regexp_extract(content_type, _CHARSET_PATTERN, 1), meta_charsets
    )


def unescape(text: Column, in_attribute: bool = False) -> Column:
    """Decode named and numeric entities in HTML text."""

    def unescape_texts(texts: pa.Array) -> pa.Array:
        return _unescape_batch(texts, in_attribute)

    return arrow_udf(unescape_texts, "string")(text)


def unescape_array(texts: Column, in_attribute: bool = False) -> Column:
    """Apply :func:`unescape` to every element of an array."""

    def unescape_lists(lists: pa.Array) -> pa.Array:
        values = _unescape_batch(lists.values, in_attribute)
        return pa.ListArray.from_arrays(lists.offsets, values, mask=lists.is_null())

    return arrow_udf(unescape_lists, "array<string>")(texts)


def _decode_batch(payloads: pa.Array, charsets: pa.Array) -> pa.Array:
    pairs = zip(payloads.to_pylist(), charsets.to_pylist())
    texts = [
        None if payload is None else _to_utf8(payload, charset)
        for payload, charset in pairs
    ]
    return pa.array(texts, pa.string())


def _is_charset(label: str | None) -> bool:
    try:
        return codecs.lookup(label or "").name not in _NON_CHARSET_CODECS and bool(
            b"text".decode(label, "replace")
        )
    except (LookupError, ValueError):
        return False


def _to_utf8(payload: bytes, charset: str) -> bytes:
    return payload.decode(
        charset if _is_charset(charset) else "utf-8", "replace"
    ).encode("utf-8", "replace")


def _decompress(body: bytes, header: str, keep: int | None) -> bytes:
    encodings = [
        encoding
        for name in header.lower().split(",")
        if (encoding := name.strip()) not in ("", "identity")
    ]
    while encodings:
        encoding = encodings.pop()
        if encoding not in ("gzip", "x-gzip", "deflate"):
            raise ValueError(f"unknown coding {encoding!r}")
        has_zlib_header = (
            len(body) > 1 and body[0] & 0x8F == 8 and int.from_bytes(body[:2]) % 31 == 0
        )
        wbits = (
            _GZIP_WBITS
            if encoding != "deflate"
            else zlib.MAX_WBITS if has_zlib_header else -zlib.MAX_WBITS
        )
        limit = None if encodings else keep
        body, remaining = inflate(body, wbits, limit)
        while remaining := remaining.lstrip(b"\0"):
            member, remaining = inflate(remaining, _GZIP_WBITS, limit)
            if (
                wbits != _GZIP_WBITS
                or len(body := (body + member)[:limit]) > MAX_PAYLOAD
            ):
                raise ValueError("too much follows the compressed data")
    return body[:keep]


def _unescape_batch(texts: pa.Array, in_attribute: bool) -> pa.Array:
    def decode_entity(match: re.Match) -> str:
        entity = match[0]
        # In attributes, named entities must match exactly, so a query string like "?a=1&copy=2" is preserved.
        if in_attribute and entity[1] != "#" and entity[1:] not in html5:
            return entity
        try:
            return html.unescape(entity)
        except ValueError:
            return "\N{REPLACEMENT CHARACTER}"

    decoded = [
        _ENTITY_PATTERN.sub(decode_entity, text) if text and "&" in text else text
        for text in texts.to_pylist()
    ]
    return pa.array(decoded, texts.type)
