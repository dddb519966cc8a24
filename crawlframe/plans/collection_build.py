"""End-to-end pipeline that builds a deduplicated, link-boosted index per collection from delivered archives."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from crawlframe.functions.suffixes import SuffixRules
from crawlframe.operators.captures import project_captures
from crawlframe.plans.archive_store import DEFAULT_PARSE_OPTIONS, ArchiveStore, Parsing
from crawlframe.plans.index_build import IndexBuild
from crawlframe.plans.leases import exclusive_update
from crawlframe.plans.sharded_index import DEFAULT_SHARDS, ShardedIndex
from crawlframe.sources.collection_datasets import collection_folder
from crawlframe.sources.datasets import Dataset
from crawlframe.sources.folders import HadoopFolder
from crawlframe.sources.tables import versions_by_collection

# A build holds a lease and a few manifests per collection in memory. Select a subset to stay within this limit.
MAX_COLLECTIONS = 10_000

log = logging.getLogger(__name__)


class UnknownCollection(ValueError):
    """Raised when a requested collection is not in the catalogue or has no index."""


def build_collections(
    root: str,
    catalogue: DataFrame,
    deliveries: DataFrame | None,
    rules: SuffixRules,
    *,
    names: Sequence[str] | None = None,
    earlier_files: DataFrame | None = None,
    earlier_captures: DataFrame | None = None,
    parsing: Parsing = DEFAULT_PARSE_OPTIONS,
    shards: int = DEFAULT_SHARDS,
) -> IndexBuild:
    """Ingest, parse and index the collections in a ``(collection, noindex)`` catalogue, or only those in ``names``.

    ``noindex`` collections are parsed but not indexed, and deliveries for unlisted collections are ignored.
    If ``deliveries`` is None, only archives already in the store are processed.
    ``earlier_files`` and ``earlier_captures`` describe legacy data stored and parsed before the migration
    to ``root``; they are read in place. Reruns are incremental and skip completed work.
    """
    spark = catalogue.sparkSession
    noindex_flags = _listed(catalogue, names)
    with leased(spark, root, list(noindex_flags)):
        store = ArchiveStore.of_collections(spark, root, noindex_flags, earlier_files)
        if deliveries is not None:
            store.admit(
                deliveries.filter(col("collection").isin(list(noindex_flags))),
                recover=True,
            )
        parsed_count = store.parse_pending(parsing)
        log.info("parsed %d archives", parsed_count)

        names_to_index = [
            name for name, noindex in noindex_flags.items() if not noindex
        ]
        captures, earlier_versions = project_captures(store.read("captures")), {}
        if earlier_captures is not None:
            captures = captures.union(project_captures(earlier_captures))
            earlier_versions = versions_by_collection(earlier_captures, names_to_index)
        versions = {
            name: f"{store.dataset.members[name].version} after {earlier_versions.get(name)}"
            for name in names_to_index
        }
        return IndexBuild(root, names_to_index, captures, rules, shards).run(versions)


def collect_collection_names(df: DataFrame) -> list[str]:
    """Collect the distinct ``collection`` values, raising if there are more than ``MAX_COLLECTIONS``."""
    return list(
        _listed(df.selectExpr("collection", "false AS noindex").distinct(), None)
    )


def open_index(spark: SparkSession, root: str, collection: str) -> ShardedIndex:
    """Open the index published by a collection's last successful build."""
    dataset = Dataset(spark, f"{collection_folder(root, collection)}/index")
    if not dataset.version:
        raise UnknownCollection(f"{collection} has no index under {root}")
    return ShardedIndex(dataset)


def find_unreferenced_folders(spark: SparkSession, root: str) -> list[str]:
    """List data folders that no collection's current version references: output of superseded or failed runs.

    Builds never delete data. These folders are safe to remove when no build is running and no reader
    is using an older version.
    """
    collections_dir = HadoopFolder(spark, f"{root}/collections")
    data_dir = HadoopFolder(spark, f"{root}/data")
    datasets = [Dataset(spark, path) for path in collections_dir.matching("*/*")]
    referenced = {
        folder
        for dataset in datasets
        for table in dataset.tables
        for folder in dataset.folders(table)
    }
    return [
        folder
        for folder in data_dir.matching("*/*/{part=*,_temporary}")
        if folder not in referenced
    ]


@contextmanager
def leased(
    spark: SparkSession, root: str, collections: Sequence[str]
) -> Iterator[None]:
    """Acquire an exclusive lease on every collection. If any is unavailable, release the others and raise."""
    with ExitStack() as leases:
        for name in sorted(collections):
            leases.enter_context(exclusive_update(spark, collection_folder(root, name)))
        yield


def _listed(catalogue: DataFrame, names: Sequence[str] | None) -> dict[str, bool]:
    """Return the ``noindex`` flag of each collection to build."""
    selected = (
        catalogue
        if names is None
        else catalogue.filter(col("collection").isin(list(names)))
    )
    noindex_flags = dict(
        selected.select("collection", "noindex").take(MAX_COLLECTIONS + 1)
    )
    if len(noindex_flags) > MAX_COLLECTIONS:
        raise ValueError(f"build at most {MAX_COLLECTIONS} collections at a time")
    if unknown_names := set(names or ()) - set(noindex_flags):
        raise UnknownCollection(
            f"not in the catalogue: {', '.join(sorted(unknown_names))}"
        )
    return noindex_flags
