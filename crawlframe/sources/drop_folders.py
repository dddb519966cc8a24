"""Batch and incremental streaming discovery of archives delivered to the drop folders.

Two layouts are supported. A file can be anywhere in ``<incoming>/<collection>``, up to two folders deep,
in which case its modification time is its delivery time. Or it can be the only file in its folder at
:func:`delivery_path`, which encodes the delivery time and ID. While a file is being written, its name
must start with a dot and must not end in ``.gz``.

The folders are listed with PyArrow because Spark's built-in file sources skip empty files and names
that start with ``_`` or a dot, and re-list every existing file for each micro-batch.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import batched
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    regexp_extract,
    timestamp_micros,
    try_to_timestamp,
    xxhash64,
)
from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader
from pyspark.sql.pandas.types import from_arrow_schema

from crawlframe.operators.admission import IS_ARCHIVE
from crawlframe.scaling.parallel import get_task_count
from crawlframe.sources.folders import EMPTY_NAME, HadoopFolder, from_file_name
from crawlframe.sources.task_files import file_exists, list_folder

_DAY_PATTERN = re.compile(r"[0-9]{8}")
_DELIVERY_PATTERN = re.compile(r"([0-9]{8}T[0-9]{6}\.[0-9]{6}Z)_(-?[0-9]+)")
_UNSAFE_FILE_NAME_PATTERN = re.compile(r"[%/\x00]|\A\.(?=\.?\Z)")
_FORMAT_EXPR = "CASE WHEN name LIKE '%.warc.gz' THEN 'warc' WHEN name LIKE '%.arc.gz' THEN 'arc' ELSE 'other' END"

_ENTRY_SCHEMA = pa.schema(
    dict.fromkeys(("collection", "path", "name"), pa.string())
    | dict.fromkeys(("size_bytes", "modified"), pa.int64())
)


class _Entry(NamedTuple):
    """A file, or a folder if ``size_bytes`` is None.

    ``modified`` is in microseconds. Object stores do not provide it for folders.
    """

    collection: str
    path: str
    name: str
    size_bytes: int | None
    modified: int | None

    def children(self) -> Iterator["_Entry"]:
        for child in list_folder(self.path):
            name = (
                from_file_name(child.base_name)
                if _DELIVERY_PATTERN.fullmatch(self.name)
                else child.base_name
            )
            mtime_micros = child.mtime_ns and child.mtime_ns // 1000
            yield _Entry(
                self.collection,
                f"{self.path}/{child.base_name}",
                name,
                child.size,
                mtime_micros,
            )

    def files(self, depth: int) -> Iterator["_Entry"]:
        if self.size_bytes is not None:
            yield self
        elif depth:
            for child in self.children():
                yield from child.files(depth - 1)


def delivery_path(
    incoming: str, collection: str, name: str, delivered_at: datetime, delivery_id: int
) -> str:
    """Build ``<incoming>/<collection>/<day>/<time>_<id>/<name>``, escaping only characters unsafe in file names."""

    def escape_segment(segment: str) -> str:
        return (
            _UNSAFE_FILE_NAME_PATTERN.sub(
                lambda match: f"%{ord(match[0]):02X}", segment
            )
            or EMPTY_NAME
        )

    time = delivered_at.astimezone(UTC)
    return f"{incoming}/{escape_segment(collection)}/{time:%Y%m%d}/{time:%Y%m%dT%H%M%S.%f}Z_{delivery_id}/{escape_segment(name)}"


def drop_folders(spark: SparkSession, incoming: str) -> DataFrame:
    """List the folders under ``incoming`` with their ``collection``, ``path`` and whether a ``noindex`` file exists."""
    folders = list(_collections(HadoopFolder(spark, incoming).path))
    columns = {
        "collection": pa.array([folder.collection for folder in folders], pa.string()),
        "path": pa.array([folder.path for folder in folders], pa.string()),
        "noindex": pa.array(
            [file_exists(f"{folder.path}/noindex") for folder in folders], pa.bool_()
        ),
    }
    return spark.createDataFrame(pa.table(columns))


def scan_archives(spark: SparkSession, incoming: str) -> DataFrame:
    """List the ``*.gz`` files in the drop folders without opening them, in parallel across Spark tasks."""

    def flat_map_entries(entries_df: DataFrame, expand_fn) -> DataFrame:
        def expand_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            entries = (
                entry
                for batch in batches
                for row in batch.to_pylist()
                for entry in expand_fn(_Entry(**row))
            )
            for chunk in batched(entries, 10_000):
                yield pa.record_batch(list(map(list, zip(*chunk))), _ENTRY_SCHEMA)

        return entries_df.mapInArrow(expand_batches, from_arrow_schema(_ENTRY_SCHEMA))

    roots_df = (
        drop_folders(spark, incoming)
        .withColumn("name", lit(""))
        .to(from_arrow_schema(_ENTRY_SCHEMA))
    )
    children_df = flat_map_entries(roots_df, _Entry.children).repartition(
        get_task_count(spark), "path"
    )
    return _to_deliveries(
        flat_map_entries(children_df, lambda entry: entry.files(depth=2))
    )


def stream_archives(spark: SparkSession, incoming: str) -> DataFrame:
    """Stream the rows of :func:`scan_archives` with at-least-once semantics.

    A day folder is re-listed only after it changes, and each delivery folder of the latest day is
    processed once. Files outside the :func:`delivery_path` layout are re-emitted whenever one of them changes.
    """
    spark.dataSource.register(_DropFolderSource)
    return _to_deliveries(
        spark.readStream.format(_DropFolderSource.name()).load(
            HadoopFolder(spark, incoming).path
        )
    )


class _DropFolderSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "drop_folders"

    def schema(self):
        return from_arrow_schema(_ENTRY_SCHEMA)

    def simpleStreamReader(self, schema) -> SimpleDataSourceStreamReader:
        return DropFolderReader(self.options["path"])


class DropFolderReader(SimpleDataSourceStreamReader):
    """Stream reader whose offset stores the :func:`_list_new_files` state of each collection.

    The state grows by one entry per day.
    """

    def __init__(self, incoming: str):
        self._incoming = incoming

    def initialOffset(self) -> dict:
        return {}

    def read(self, start: dict) -> tuple[Iterator[tuple], dict]:
        files, end = [], {}
        for folder in _collections(self._incoming):
            new_files, end[folder.path] = _list_new_files(
                folder, start.get(folder.path, {})
            )
            files += map(tuple, new_files)
        return iter(files if end != start else []), end

    def readBetweenOffsets(self, start: dict, end: dict) -> Iterator[tuple]:
        return self.read(start)[0]


def _list_new_files(
    folder: _Entry, prev_state: dict[str, Any]
) -> tuple[list[_Entry], dict[str, Any]]:
    """Return a collection's files that may be new since ``prev_state``, along with the updated state."""
    entries = sorted(folder.children())
    day_folders = [
        entry
        for entry in entries
        if entry.size_bytes is None and _DAY_PATTERN.fullmatch(entry.name)
    ]
    other_files = [
        file
        for entry in sorted(set(entries) - set(day_folders))
        for file in entry.files(depth=2)
    ]
    state = {"others": _digest(other_files)}
    new_files = other_files if state["others"] != prev_state.get("others") else []
    for day in day_folders:
        state[day.name] = prev_day_state = prev_state.get(day.name, {})
        if day.modified and day.modified == prev_day_state.get("settled"):
            continue
        processed = set(prev_day_state.get("opened", ()))
        candidates = {
            entry.name: list(entry.files(depth=1))
            for entry in day.children()
            if entry.name not in processed
        }
        processed |= {
            name
            for name, files in candidates.items()
            if _DELIVERY_PATTERN.fullmatch(name) and any(map(_is_complete_file, files))
        }
        # Adding a file to a pending delivery folder does not update the day folder's modification time.
        pending = {
            name: files for name, files in candidates.items() if name not in processed
        }
        state[day.name] = {
            "settled": None if pending or _is_recently_modified(day) else day.modified,
            "content": _digest([*processed, *map(repr, pending.items())]),
            "opened": sorted(processed),
        }
        if state[day.name]["content"] != prev_day_state.get("content"):
            new_files += [file for files in candidates.values() for file in files]
    for day in day_folders[:-1]:
        state[day.name] = {**state[day.name], "opened": []}
    return new_files, state


def _is_complete_file(file: _Entry) -> bool:
    return file.name.endswith(".gz") or not file.name.startswith(".")


def _is_recently_modified(folder: _Entry) -> bool:
    """Return whether another change could still get the same modification time, given coarse clock resolution."""
    return datetime.now(UTC).timestamp() - folder.modified / 1e6 < 2


def _digest(items: Iterable) -> str:
    return hashlib.sha256(repr(sorted(items)).encode()).hexdigest()[:32]


def _collections(incoming: str) -> Iterator[_Entry]:
    for folder in _Entry("", incoming, "", None, None).children():
        if folder.size_bytes is None:
            yield folder._replace(collection=from_file_name(folder.name), name="")


def _to_deliveries(files_df: DataFrame) -> DataFrame:
    delivery_time, delivery_id = (
        regexp_extract("path", rf"/{_DELIVERY_PATTERN.pattern}/[^/]*\z", group)
        for group in (1, 2)
    )
    return (
        files_df.where(IS_ARCHIVE)
        .withColumn("modified_at", timestamp_micros("modified"))
        .select(
            coalesce(
                delivery_id.try_cast("bigint"), xxhash64("path", "modified_at")
            ).alias("delivery_id"),
            "collection",
            "name",
            "size_bytes",
            "modified_at",
            expr(f"{_FORMAT_EXPR} AS format"),
            coalesce(
                try_to_timestamp(delivery_time, lit("yyyyMMdd'T'HHmmss.SSSSSSX")),
                "modified_at",
            ).alias("delivered_at"),
            "path",
        )
    )
