"""Write pages to WARC files with payload deduplication, and read those files back."""

import gzip
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    nullif,
    sha2,
    timestamp_add,
    translate,
    unix_seconds,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from crawlframe.llm.corpus import coalesce_empty, write_and_reload
from crawlframe.scaling.joins import lookup_join
from crawlframe.scaling.parallel import get_task_count
from crawlframe.scaling.scratch import materialize
from crawlframe.sources.task_files import create_file, open_file

# Conventional size of a WARC file.
TARGET_FILE_BYTES = 1 << 30

UNKNOWN_URL = "about:blank"

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_GZIP_LEVEL = 3
_READ_CHUNK_BYTES = 1 << 14
_BATCH_BYTES = 1 << 23

_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "payload": pa.binary(),
    }
)


def write_warc(
    pages: DataFrame,
    output: str,
    fetched_at: str | None = None,
    min_revisit_bytes: int = 100,
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Write one gzipped record per ``(page_id, url, html)`` row, and return the files' ``path`` and ``records``.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Payloads of at least ``min_revisit_bytes``
    are deduplicated: the page with the smallest id becomes a response record and the rest become revisit
    records. Duplicates of that row and rows with a null id are also written as responses. ``fetched_at``
    optionally names a timestamp column. Missing timestamps default to the Unix epoch and missing URLs to
    ``UNKNOWN_URL``. Characters not allowed in a URI are percent-encoded. Empty input produces no WARC files.

    The returned table is also saved as ``<output>/manifest``. It is the authoritative file list, because
    a failed task may leave an orphaned file behind.
    """
    epoch_seconds = unix_seconds(fetched_at) if fetched_at else lit(0)
    fetch_time = timestamp_add(
        "second", zeroifnull(epoch_seconds), expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    records = pages.select(
        col("page_id").cast("bigint"),
        coalesce(nullif("url", lit("")), lit(UNKNOWN_URL)).alias("url"),
        concat(translate(fetch_time.cast("string"), " ", "T"), lit("Z")).alias("date"),
        coalesce_empty("html").cast("binary").alias("payload"),
    ).withColumn("digest", sha2("payload", 256))

    # Partial aggregation shuffles one small row per task and digest. Only duplicate digests are joined back.
    groups = records.where(
        f"page_id IS NOT NULL AND length(payload) >= {min_revisit_bytes}"
    ).groupBy("digest")
    originals = groups.agg(
        expr("min(struct(page_id, url, date)) AS original"), expr("count(*) AS copies")
    )
    joined = lookup_join(
        records, materialize(originals.where("copies > 1").drop("copies")), "digest"
    )
    output_records = joined.withColumn(
        "original", expr("if(page_id > original.page_id, original, NULL)")
    )
    files = output_records.mapInArrow(
        partial(_write_warc_files, output, file_bytes), "path string, records bigint"
    )
    return write_and_reload(files, f"{output}/manifest")


def read_warc(files: DataFrame) -> DataFrame:
    """Read files written by :func:`write_warc` into one row per record, streaming each ``path`` on the executors.

    ``offset`` and ``length`` give the byte range needed to read the record on its own. For revisit records,
    ``payload`` is null, and ``payload_bytes`` and ``payload_digest`` describe the payload of the page in
    ``refers_to``. A corrupt file or a payload digest mismatch fails the job.
    """
    paths = files.select("path").repartition(get_task_count(files.sparkSession))
    return paths.mapInArrow(_read_warc_files, from_arrow_schema(_RECORD_SCHEMA))


def _write_warc_files(
    output: str, file_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = (page for batch in batches for page in batch.to_pylist())
    for first_page in pages:
        path = f"{output}/pages-{uuid.uuid4().hex}.warc.gz"
        n_records = 0
        with create_file(path) as stream:
            for page in chain([first_page], pages):
                stream.write(gzip.compress(_record(page), _GZIP_LEVEL, mtime=0))
                n_records += 1
                if stream.tell() >= file_bytes:
                    break
        yield pa.record_batch({"path": [path], "records": [n_records]})


def _record(page: dict[str, Any]) -> bytes:
    original = page["original"]
    payload = page["payload"]
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page["page_id"], page["digest"]),
        "WARC-Target-URI": quote(page["url"], safe=string.punctuation),
        "WARC-Date": page["date"],
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _make_record_id(original["page_id"], page["digest"]),
            "WARC-Refers-To-Target-URI": quote(
                original["url"], safe=string.punctuation
            ),
            "WARC-Refers-To-Date": original["date"],
            "Refers-To-Page-ID": original["page_id"],
        }
    else:
        block += payload
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def _make_record_id(page_id: int | None, digest: str) -> str:
    """Build a deterministic record id, so any task can derive the id of the response that a revisit refers to."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {digest}').urn}>"


def _read_warc_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        for offset, length, record in _iter_gzip_members(path):
            rows.append(
                {
                    **_parse_record(record),
                    "path": path,
                    "offset": offset,
                    "length": length,
                }
            )
            buffered_bytes += len(record)
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _iter_gzip_members(path: str) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member in a file."""
    with open_file(path) as raw:
        stream, offset, pending = pa.BufferedInputStream(raw, 1 << 20), 0, b""
        while pending := pending or stream.read(_READ_CHUNK_BYTES):
            decompressor, length = zlib.decompressobj(wbits=31), len(pending)
            parts = [decompressor.decompress(pending)]
            while not decompressor.eof:
                if not (chunk := stream.read(_READ_CHUNK_BYTES)):
                    raise EOFError(f"{path} ends within the record at byte {offset}")
                parts.append(decompressor.decompress(chunk))
                length += len(chunk)
            pending = decompressor.unused_data
            yield offset, length - len(pending), b"".join(parts)
            offset += length - len(pending)


def _parse_record(record: bytes) -> dict[str, Any]:
    fields, body = _split_header(record)
    http_headers, payload = _split_header(body[: int(fields["content-length"])])
    digest = fields["warc-payload-digest"].removeprefix("sha256:")
    is_response = fields["warc-type"] == "response"
    if is_response and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(
            f"the payload of {fields['warc-record-id']} does not match its digest"
        )
    return {
        "page_id": int(fields["page-id"]) if "page-id" in fields else None,
        "url": fields["warc-target-uri"],
        "date": fields["warc-date"],
        "record_type": fields["warc-type"],
        "refers_to": None if is_response else int(fields["refers-to-page-id"]),
        "payload_bytes": (
            len(payload) if is_response else int(http_headers["content-length"])
        ),
        "payload_digest": digest,
        "payload": payload if is_response else None,
    }


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(b"\r\n\r\n")
    lines = (line.partition(": ") for line in header.decode().split("\r\n")[1:])
    return {name.lower(): value for name, _, value in lines}, body
