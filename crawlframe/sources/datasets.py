"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes the old output before the new one exists. Here every write goes to a
new folder, and a versioned manifest, written last, lists the folders that make up each table. A
failed job is therefore invisible to readers, and earlier versions stay readable.
"""

import json
import posixpath
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce
from itertools import groupby
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr, isnull, lit, xxhash64
from pyspark.sql.types import StructType

from crawlframe.scaling.joins import matching
from crawlframe.scaling.key_filters import (
    BUCKET_COLUMN,
    SMALL_PAGE_OPTIONS,
    hash_bucket,
    build_bucket_filter,
)
from crawlframe.sources.folders import NO_CHECKSUM_OPTIONS, HadoopFolder
from crawlframe.sources.tables import empty_table

# Maximum number of folders (layers) a table can accumulate before it is compacted.
MAX_LAYERS = 8

# Maximum on-disk size of a table's delta layers for their keys to be broadcast. They are much larger in memory.
MAX_BROADCAST_BYTES = 2 << 20

# Flags a tombstone: a row that only deletes earlier rows with the same key.
_TOMBSTONE = "_removed"


class Layout(NamedTuple):
    """The physical layout of a table's files.

    If ``key`` is set, newer rows supersede all earlier rows with the same key. ``found_by`` is the bucketing
    column that :meth:`Dataset.matching` uses for data skipping. It must be part of the key, if there is one.
    """

    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    key: Sequence[str] = ()
    found_by: str | None = None

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Bucket rows by ``found_by`` and range-partition them, unless ``partition_by`` leaves that to the caller.

        A salt spreads skewed values across several files.
        """
        if not self.found_by:
            return rows
        bucketed_df = rows.withColumn(BUCKET_COLUMN, hash_bucket(self.found_by))
        salt = xxhash64(*self.key or rows.columns)
        return (
            bucketed_df
            if self.partition_by
            else bucketed_df.repartitionByRange(BUCKET_COLUMN, salt)
        )

    def write(self, df: DataFrame, path: str) -> None:
        """Write the output of :meth:`arrange` as compressed Parquet to a path that must not exist yet."""
        if sort_columns := [BUCKET_COLUMN] if self.found_by else self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *sort_columns)
        writer = df.write.options(
            **NO_CHECKSUM_OPTIONS, **SMALL_PAGE_OPTIONS if self.found_by else {}
        )
        writer.parquet(
            path, "errorifexists", list(self.partition_by) or None, compression="zstd"
        )


FLAT_LAYOUT = Layout()


class TableEntry(NamedTuple):
    """The manifest entry for one table."""

    folders: Sequence[str]
    schema: dict[str, Any] | None = None
    layout: Layout = FLAT_LAYOUT

    def read(
        self, spark: SparkSession, paths: Sequence[str], bookkeeping: bool = False
    ) -> DataFrame:
        """Read all rows from ``paths`` using this table's schema and layout.

        With ``bookkeeping``, include the internal bucket and tombstone columns.
        """
        schema = StructType.fromJson(self.schema).toNullable()
        if bookkeeping:
            schema = schema.add(BUCKET_COLUMN, "integer").add(_TOMBSTONE, "boolean")
        if not paths:
            return empty_table(spark, schema)
        if not self.layout.partition_by:
            return spark.read.schema(schema).parquet(*paths)
        # Read partition folders from the same write (e.g. one per collection) in a single scan.
        path_groups = groupby(
            sorted(paths), lambda path: re.sub(r"/\w+=[^/]*\Z", "", path)
        )
        dfs = [
            spark.read.schema(schema).option("basePath", base).parquet(*folders)
            for base, folders in path_groups
        ]
        return reduce(DataFrame.unionByName, dfs).select(*schema.names)


class Dataset:
    """Named tables and free-form metadata (``notes``) stored under one path and committed together."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = HadoopFolder(spark, path)
        self.path = self._folder.path
        self.version = self._newest_version()
        manifest = (
            json.loads(self._folder.read_text(_manifest_name(self.version)))
            if self.version
            else {}
        )
        self.tables = {
            name: TableEntry(
                entry["folders"], entry["schema"], Layout(**entry["layout"])
            )
            for name, entry in manifest.get("tables", {}).items()
        }
        self.notes: dict[str, Any] = manifest.get("notes", {})
        self._in_transaction = False
        self._listed: dict[tuple[str, ...], DataFrame] = {}

    @contextmanager
    def transaction(self) -> Iterator["Dataset"]:
        """Commit all changes made in the block on exit, or roll them back if it fails.

        A nested block joins the outer transaction. Raises ``FileExistsError`` if another writer committed first.
        """
        if self._in_transaction:
            yield self
            return
        snapshot = dict(self.tables), dict(self.notes)
        self._in_transaction = True
        try:
            yield self
            if (self.tables, self.notes) != snapshot:
                self._publish()
        except BaseException:
            self.tables, self.notes = snapshot
            raise
        finally:
            self._in_transaction = False

    def read(self, name: str) -> DataFrame:
        """Return a snapshot of a table's current rows. Later changes do not affect the returned DataFrame."""
        return self._read(self.tables[name])

    def totals(self, name: str, key: Sequence[str], *aggs: Column) -> DataFrame:
        """Aggregate a table's current rows by ``key``, which must include the layout's key.

        Each layer is pre-aggregated, so only one row per key is checked against later layers.
        """
        latest_df = self._newest(
            self.tables[name],
            condense=lambda rows: rows.groupBy(*key, _TOMBSTONE).agg(*aggs),
        )
        return latest_df.filter(isnull(_TOMBSTONE)).drop(_TOMBSTONE)

    def matching(
        self, name: str, batch_df: DataFrame, join_keys: Sequence[str]
    ) -> DataFrame:
        """Semi-join the current rows with a batch on ``join_keys``, which must include the layout's ``found_by``.

        An approximate bucket filter is pushed down to each folder's scan to prune rows before any shuffle.
        """
        table, bucket_filter = self.tables[name], None
        if table.layout.found_by:
            bucket_filter = build_bucket_filter(
                batch_df,
                table.layout.found_by,
                sum(map(self._folder.size, table.folders)),
            )
        return matching(self._read(table, bucket_filter), batch_df, join_keys)

    def replace(self, name: str, rows: DataFrame, layout: Layout = FLAT_LAYOUT) -> None:
        """Overwrite a table with ``rows``."""
        self.tables[name] = self._write(name, rows, layout)

    def replace_several(
        self,
        rows: DataFrame,
        table_column: str,
        columns_by_table: Mapping[str, Sequence[str]],
    ) -> None:
        """Overwrite the tables in ``columns_by_table`` in one pass, routing each row by its ``table_column`` value."""
        [base_folder] = self._write(
            table_column, rows, Layout(partition_by=[table_column])
        ).folders
        for name, columns in columns_by_table.items():
            folder = f"{base_folder}/{table_column}={name}"
            schema = rows.select(*columns).schema.jsonValue()
            self.tables[name] = TableEntry(
                [folder] if self._folder.exists(folder) else [], schema
            )

    def append(
        self, name: str, rows: DataFrame, layout: Layout = FLAT_LAYOUT
    ) -> DataFrame:
        """Append ``rows`` to a table and return them as stored. An empty append leaves an existing table unchanged."""
        observation = Observation()
        if name in self.tables:
            layout = layout._replace(found_by=self.tables[name].layout.found_by)
        new_entry = self._write(name, rows, layout, observation)
        if observation.get["rows"] or name not in self.tables:
            self.extend(name, new_entry)
        return self._read(new_entry)

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        layout: Layout = FLAT_LAYOUT,
        removed: DataFrame | None = None,
    ) -> DataFrame:
        """Like :meth:`append`, but also delete all existing rows whose ``key`` appears in ``rows`` or ``removed``."""
        if removed is not None:
            rows = rows.unionByName(
                removed.select(*key, lit(True).alias(_TOMBSTONE)),
                allowMissingColumns=True,
            )
        stored_df = self.append(name, rows, layout._replace(key=key))
        self.compact(name)
        return stored_df

    def compact(self, name: str) -> None:
        """Compact a table that has more than ``MAX_LAYERS`` layers.

        The base layer is not rewritten until the delta layers reach a quarter of its size.
        """
        table = self.tables[name]
        if len(table.folders) <= MAX_LAYERS:
            return
        base_size, *delta_sizes = map(self._folder.size, table.folders)
        retained_folders = table.folders[:1] if 4 * sum(delta_sizes) < base_size else []
        rows = (
            self._newest(table._replace(folders=table.folders[1:]))
            if retained_folders
            else self._read(table)
        )
        compacted_entry = self._write(
            name, rows.hint("rebalance", *table.layout.partition_by), table.layout
        )
        self.tables[name] = table._replace(
            folders=[*retained_folders, *compacted_entry.folders]
        )

    def note(self, **values: Any) -> None:
        """Update the metadata in ``notes``. Values must be JSON-serializable."""
        self.notes.update(values)

    def extend(self, name: str, new_entry: TableEntry) -> None:
        """Register already written folders as part of a table."""
        existing_folders = self.tables[name].folders if name in self.tables else []
        self.tables[name] = new_entry._replace(
            folders=[*existing_folders, *new_entry.folders]
        )

    def is_intact(self) -> bool:
        """Return whether a version has been committed and all its folders still exist."""
        folders = [folder for table in self.tables.values() for folder in table.folders]
        return self.version > 0 and all(map(self._folder.exists, folders))

    def folders(self, name: str) -> list[str]:
        """Return the full paths of a table's folders."""
        return [self.full_path(folder) for folder in self.tables[name].folders]

    def new_folder(self, name: str) -> str:
        """Generate a unique relative folder path for a table's next write."""
        return f"{name}/{self.version + 1:08d}-{uuid.uuid4().hex[:12]}"

    def full_path(self, folder: str) -> str:
        """Resolve a folder against ``path``. Manifests store relative paths so a dataset can be moved or copied."""
        base = self.path
        while folder.startswith("../"):
            base = posixpath.dirname(base)
            folder = folder.removeprefix("../")
        return f"{base}/{folder}"

    def _write(
        self,
        name: str,
        rows: DataFrame,
        layout: Layout,
        observation: Observation | None = None,
    ) -> TableEntry:
        if not self._in_transaction:
            raise RuntimeError("a dataset is written inside its transaction()")
        folder = self.new_folder(name)
        output_df = layout.arrange(rows)
        if observation:
            output_df = output_df.observe(observation, expr("count(*) AS rows"))
        layout.write(output_df, self.full_path(folder))
        return TableEntry([folder], rows.drop(_TOMBSTONE).schema.jsonValue(), layout)

    def _read(self, table: TableEntry, condition: Column | None = None) -> DataFrame:
        return (
            self._newest(table, condition).filter(isnull(_TOMBSTONE)).drop(_TOMBSTONE)
        )

    def _newest(
        self,
        table: TableEntry,
        condition: Column | None = None,
        condense: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Merge layers on read, returning the rows and tombstones that no later layer supersedes."""

        def scan(*folders: str) -> DataFrame:
            # Committed folders are immutable, so reuse the DataFrame to avoid listing their many files again.
            if folders not in self._listed:
                self._listed[folders] = table.read(
                    self.spark, list(map(self.full_path, folders)), bookkeeping=True
                )
            rows = self._listed[folders].filter(
                lit(True) if condition is None else condition
            )
            rows = rows.select(*StructType.fromJson(table.schema).names, _TOMBSTONE)
            return condense(rows) if condense else rows

        if not (key := table.layout.key) or len(table.folders) < 2:
            return scan(*table.folders)
        layers = [
            scan(folder).withColumn("_layer", lit(index))
            for index, folder in enumerate(table.folders)
        ]
        latest_layer_df = (
            reduce(DataFrame.unionByName, layers[1:])
            .groupBy(*key)
            .agg(expr("max(_layer) AS _layer"))
        )
        if sum(map(self._folder.size, table.folders[1:])) > MAX_BROADCAST_BYTES:
            latest_layer_df = latest_layer_df.hint("merge")
        is_superseded = " AND ".join(
            [
                *(f"old.{column} <=> new.{column}" for column in key),
                "old._layer < new._layer",
            ]
        )
        all_layers_df = reduce(DataFrame.unionByName, layers).alias("old")
        return all_layers_df.join(
            latest_layer_df.alias("new"), expr(is_superseded), "left_anti"
        ).drop("_layer")

    def _publish(self) -> None:
        tables = {
            name: {**table._asdict(), "layout": table.layout._asdict()}
            for name, table in self.tables.items()
        }
        temp_name = f"_versions/draft-{uuid.uuid4().hex}"
        self._folder.write_text(
            temp_name, json.dumps({"tables": tables, "notes": self.notes})
        )
        self._folder.rename(temp_name, _manifest_name(self.version + 1))
        self.version += 1

    def _newest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""
        version, step = 0, 1
        while step:
            if self._folder.exists(_manifest_name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Atomically overwrite the table at ``path`` with compressed Parquet and return the stored rows."""
    with Dataset(rows.sparkSession, path).transaction() as dataset:
        dataset.replace("rows", rows)
    return dataset.read("rows")


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version committed at ``path`` by :func:`write_table`."""
    return Dataset(spark, path).read("rows")


def _manifest_name(version: int) -> str:
    return f"_versions/{version:08d}.json"
