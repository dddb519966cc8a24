"""Per-collection datasets that are read and written together in a single Spark job."""

import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from crawlframe.sources.datasets import FLAT_LAYOUT, Dataset, Layout, TableEntry
from crawlframe.sources.folders import HadoopFolder, to_file_name


def collection_folder(root: str, collection: str) -> str:
    """Return the directory that holds a collection's manifests and lease."""
    return f"{root}/collections/{to_file_name(collection)}"


class CollectionDatasets:
    """Exposes per-collection datasets as a single :class:`Dataset` whose tables have a ``collection`` column.

    Each collection publishes its own versions under ``<root>/collections/<collection>/<name>``, so
    it can be rebuilt independently. Its data files are one partition of a shared write under
    ``<root>/data``.
    """

    def __init__(
        self, spark: SparkSession, root: HadoopFolder, members: Mapping[str, Dataset]
    ):
        self.spark = spark
        self._root = root
        self.members = dict(members)

    @classmethod
    def open(
        cls, spark: SparkSession, root: str, name: str, collections: Iterable[str]
    ) -> "CollectionDatasets":
        folder = HadoopFolder(spark, root)
        paths = {
            collection: f"{collection_folder(folder.path, collection)}/{name}"
            for collection in collections
        }
        return cls(
            spark,
            folder,
            {collection: Dataset(spark, path) for collection, path in paths.items()},
        )

    @property
    def tables(self) -> dict[str, TableEntry]:
        """Tables present in any collection. A table's schema and layout are the same across collections."""
        return {
            name: table
            for dataset in self.members.values()
            for name, table in dataset.tables.items()
        }

    def only(self, collections: Iterable[str]) -> "CollectionDatasets":
        return CollectionDatasets(
            self.spark, self._root, {name: self.members[name] for name in collections}
        )

    @contextmanager
    def transaction(self) -> Iterator["CollectionDatasets"]:
        with ExitStack() as transactions:
            for dataset in self.members.values():
                transactions.enter_context(dataset.transaction())
            yield self

    def read(self, name: str) -> DataFrame:
        datasets = [
            dataset for dataset in self.members.values() if name in dataset.tables
        ]
        return self.tables[name].read(
            self.spark, [path for dataset in datasets for path in dataset.folders(name)]
        )

    def totals(
        self, name: str, group_by: Sequence[str], *aggregates: Column
    ) -> DataFrame:
        return self.read(name).groupBy(*group_by).agg(*aggregates)

    def replace(self, name: str, df: DataFrame, layout: Layout = FLAT_LAYOUT) -> None:
        for dataset, entry in self._write(name, df, layout):
            dataset.tables[name] = entry

    def append(self, name: str, df: DataFrame, layout: Layout = FLAT_LAYOUT) -> None:
        for dataset, entry in self._write(name, df, layout):
            if entry.folders:
                dataset.extend(name, entry)

    def note(self, **metadata: Any) -> None:
        for dataset in self.members.values():
            dataset.note(**metadata)

    def _write(
        self, name: str, df: DataFrame, layout: Layout
    ) -> list[tuple[Dataset, TableEntry]]:
        folder = f"data/{name}/{uuid.uuid4().hex}"
        # Rows are sorted by partition on write. Integer IDs are cheap to sort and need no escaping in paths.
        names = pa.array(list(self.members), pa.string())
        ids = pa.array(range(len(self.members)), pa.int32())
        partition_lookup = self.spark.createDataFrame(
            pa.table({"collection": names, "part": ids})
        )
        output_df = layout.arrange(df).join(
            broadcast(partition_lookup), "collection", "left"
        )
        layout._replace(partition_by=["part", *layout.partition_by]).write(
            output_df, f"{self._root.path}/{folder}"
        )
        entries = []
        for partition_id, dataset in enumerate(self.members.values()):
            partition_path = f"{folder}/part={partition_id}"
            folders = (
                [f"../../../{partition_path}"]
                if self._root.exists(partition_path)
                else []
            )
            entries.append(
                (dataset, TableEntry(folders, df.schema.jsonValue(), layout))
            )
        return entries
