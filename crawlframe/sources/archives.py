"""Copy archive files and parse them into records, from a DataFrame with one row per archive.

Each row holds either the archive's bytes in ``content`` or its location in ``path``. Files are opened
inside the task that needs them, which avoids both shuffling archives and the 2 GiB limit of
Spark's ``binaryFile`` source.
"""

import shutil
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import Any, BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crawlframe.scaling.portions import PYTHON_BATCH_BYTES
from crawlframe.sources.folders import to_file_name
from crawlframe.sources.task_files import create_file, file_exists, open_file
from crawlframe.sources.warc import Record, iter_records

_RECORD_SCHEMA = (
    "member_offset bigint, record_type string, url string, date string, digest string, code string, "
    "type string, length bigint, payload binary, error_message string, member_bytes bigint, content_encoding string"
)

_BATCH_ROWS = 4096


def copy_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Copy each archive to ``<folder>/<collection>/<name>`` and return the rows with that ``path``.

    Files are copied lazily, when the result is evaluated. Existing files are skipped,
    so task retries and reruns are idempotent.
    """
    metadata_columns = [
        column for column in archives.columns if column not in ("content", "path")
    ]
    schema = (
        archives.select(*metadata_columns).schema.toNullable().add("path", "string")
    )

    def copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
        for archive, file in _open_archives(batches, metadata_columns):
            path = f"{folder}/{to_file_name(archive['collection'])}/{to_file_name(archive['name'])}"
            if not file_exists(path):
                with create_file(path) as destination:
                    shutil.copyfileobj(file, destination, PYTHON_BATCH_BYTES)
            yield {**archive, "path": path}

    return _map_to_rows(archives, copy_partition, schema)


def read_archive_records(
    archives: DataFrame,
    passthrough_columns: Sequence[str],
    limits: Mapping[str, int | None] | None = None,
    default_limit: int | None = None,
    as_sent: bool = False,
) -> DataFrame:
    """Return one row per response or revisit record, with its ``payload`` and the archive's ``passthrough_columns``.

    ``limits`` caps the payload size by media type while reading; ``length`` and ``digest`` always
    describe the full body. Corrupt data yields a row with ``record_type`` ``error`` and never fails the job.
    If an uncapped body is too large for a row, the record keeps its metadata and gets an ``error_message``.
    With ``as_sent``, URLs may be in angle brackets, and compressed bodies are kept or dropped, never truncated.
    """
    limits = dict(limits or {})
    source = archives.select(
        *passthrough_columns, "content" if "content" in archives.columns else "path"
    )
    schema = StructType(
        [*source.schema.toNullable().fields[:-1], *StructType.fromDDL(_RECORD_SCHEMA)]
    )

    def get_payload_limit(record: Record) -> int | None:
        limit = limits.get(
            (record["type"] or "").partition(";")[0].strip(" ").lower(), default_limit
        )
        return None if limit and as_sent and record.get("content_encoding") else limit

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
        for archive, file in _open_archives(batches, passthrough_columns):
            for record in iter_records(file, get_payload_limit, as_sent):
                yield {**archive, **record}

    return _map_to_rows(source, parse_partition, schema)


def _open_archives(
    batches: Iterable[pa.RecordBatch], columns: Sequence[str]
) -> Iterator[tuple[dict[str, Any], BinaryIO]]:
    """Yield each archive's ``columns`` as a dict, along with an open binary stream of its contents."""
    for batch in batches:
        is_inline = "content" in batch.column_names
        for archive, source in zip(
            batch.select(columns).to_pylist(), batch["content" if is_inline else "path"]
        ):
            with (
                pa.BufferReader(source.as_buffer())
                if is_inline
                else open_file(source.as_py())
            ) as file:
                yield archive, file


def _map_to_rows(df: DataFrame, generate_rows, schema: StructType) -> DataFrame:
    """Apply a function that yields dicts via ``mapInArrow``, batching its output by row count and payload size."""
    use_large_types = (
        df.sparkSession.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    arrow_schema = to_arrow_schema(schema, prefers_large_types=use_large_types)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, payload_bytes = [], 0
        for row in generate_rows(batches):
            buffer.append(row)
            payload_bytes += len(row.get("payload") or b"")
            if len(buffer) >= _BATCH_ROWS or payload_bytes >= PYTHON_BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, payload_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(map_batches, schema)
