"""Watch the drop folders and parse each new archive exactly once into the archive store used by index builds."""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from crawlframe.functions.suffixes import SuffixRules
from crawlframe.plans.archive_store import DEFAULT_PARSE_OPTIONS, ArchiveStore, Parsing
from crawlframe.plans.collection_build import (
    build_collections,
    collect_collection_names,
    leased,
)
from crawlframe.plans.index_build import IndexBuild
from crawlframe.plans.leases import UpdateInProgress
from crawlframe.plans.sharded_index import DEFAULT_SHARDS
from crawlframe.scaling.scratch import materialize, short_lived_scratch
from crawlframe.sources.drop_folders import drop_folders, stream_archives
from crawlframe.streaming.batches import for_each_batch


def watch_drop_folders(
    spark: SparkSession,
    incoming: str,
    root: str,
    earlier_files: DataFrame | None = None,
    parsing: Parsing = DEFAULT_PARSE_OPTIONS,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that ingests and parses the files arriving under ``incoming`` into the store at ``root``.

    The stream contains only paths. File contents are streamed by the tasks that copy and parse them.
    Each batch acquires the leases for its collections, so it fails if a build is updating one of them
    and is retried on the next run. Ingestion and parsing are idempotent.
    """

    def ingest_batch(batch: DataFrame, _: int) -> None:
        with short_lived_scratch(batch.sparkSession):
            incoming_files = materialize(batch)
            collection_names = collect_collection_names(incoming_files)
            with leased(batch.sparkSession, root, collection_names):
                store = ArchiveStore.of_collections(
                    batch.sparkSession, root, collection_names, earlier_files
                )
                store.admit(incoming_files, recover=True)
                store.parse_pending(parsing)

    return for_each_batch(stream_archives(spark, incoming), root, ingest_batch, every)


def ingest_archives(
    spark: SparkSession,
    incoming: str,
    root: str,
    earlier_files: DataFrame | None = None,
    parsing: Parsing = DEFAULT_PARSE_OPTIONS,
) -> ArchiveStore:
    """Ingest all archives delivered since the last run and return the store."""
    try:
        watch_drop_folders(
            spark, incoming, root, earlier_files, parsing
        ).awaitTermination()
    except StreamingQueryException as exc:
        if UpdateInProgress.__name__ in str(exc):
            raise UpdateInProgress(
                f"a collection under {root} is being updated"
            ) from exc
        raise
    return ArchiveStore.of_collections(
        spark,
        root,
        collect_collection_names(drop_folders(spark, incoming)),
        earlier_files,
    )


def ingest_to_index(
    incoming: str,
    root: str,
    catalogue: DataFrame,
    rules: SuffixRules,
    *,
    earlier_files: DataFrame | None = None,
    earlier_captures: DataFrame | None = None,
    parsing: Parsing = DEFAULT_PARSE_OPTIONS,
    shards: int = DEFAULT_SHARDS,
) -> IndexBuild:
    """Ingest new archives from the drop folders, then update the indexes of the catalogue's collections."""
    ingest_archives(catalogue.sparkSession, incoming, root, earlier_files, parsing)
    history_kwargs = {
        "earlier_files": earlier_files,
        "earlier_captures": earlier_captures,
    }
    return build_collections(
        root, catalogue, None, rules, parsing=parsing, shards=shards, **history_kwargs
    )
