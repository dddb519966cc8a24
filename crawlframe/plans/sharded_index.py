"""Store index documents and postings in shards that can be read and served independently.

Documents are sharded by key, so shards stay balanced regardless of term or site skew. Only documents
are shuffled, and only once. Postings are built from a few thousand documents at a time, so each
file's postings can be sorted by term in memory regardless of shard size.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, expr, lit, row_number

from crawlframe.functions.text import token_count
from crawlframe.operators.boosts import NEUTRAL_BOOST
from crawlframe.operators.index import (
    DOCUMENT_NUMBER_COLUMNS,
    index_postings,
    get_indexable_documents,
    shard_for_key,
)
from crawlframe.scaling.parallel import run_concurrently, get_task_count
from crawlframe.scaling.portions import small_row_groups, small_scans
from crawlframe.scaling.scratch import materialize, materialize_with_metrics, release
from crawlframe.schemas import INDEX_COLUMNS, POSTING_COLUMNS, TEXT_FIELDS, to_ddl
from crawlframe.sources.collection_datasets import CollectionDatasets
from crawlframe.sources.datasets import Dataset, Layout
from crawlframe.sources.tables import empty_table

# Enough shards that each one fits on a search server, even for a very large collection.
DEFAULT_SHARDS = 1000

INDEX_TABLES = ("index_documents", "index_postings")

# Boosts within this absolute tolerance are treated as equal.
BOOST_TOLERANCE = 1e-12

# Compressed bytes of documents indexed per task. Sorting their postings takes about 50 times as much memory.
INDEXED_BYTES_PER_TASK = 2 << 20

_DOCUMENT_LAYOUT = Layout(partition_by=["shard"], found_by="key")
_POSTING_LAYOUT = Layout(partition_by=["shard"], sort_by=["term"])
_DOCUMENT_KEY = ["shard", "collection", "key"]

_TEXT_HASH = f"sha2(to_json(struct({', '.join(TEXT_FIELDS)})), 256)"
_METADATA_HASH = "sha2(to_json(struct(length, code, type, dates)), 256)"


class ShardedIndex:
    """A dataset's ``index_documents`` and ``index_postings`` tables, both partitioned by shard."""

    def __init__(self, dataset: Dataset | CollectionDatasets):
        self.dataset = dataset

    def documents(self, among: DataFrame | None = None) -> DataFrame:
        """Return the stored documents with their ``shard``, optionally limited to the ``key`` values in ``among``.

        Filtering on ``shard`` prunes the scan to that shard's partition.
        """
        if among is not None and "index_documents" in self.dataset.tables:
            return self.dataset.matching("index_documents", among, ["key"]).drop(
                "tokens", *DOCUMENT_NUMBER_COLUMNS
            )
        return self._read("index_documents", INDEX_COLUMNS).drop(
            "tokens", *DOCUMENT_NUMBER_COLUMNS
        )

    def lengths(self) -> DataFrame:
        """Return each document's ``key`` and ``tokens``, its stored token count across all fields."""
        return self._read(
            "index_documents", {"key": "string", "tokens": "bigint"}
        ).select("key", "tokens")

    def postings(self) -> DataFrame:
        """Return the stored postings with their ``shard``."""
        return self._read("index_postings", POSTING_COLUMNS).drop(
            *DOCUMENT_NUMBER_COLUMNS
        )

    def numbered(self) -> tuple[DataFrame, DataFrame]:
        """Return the documents (with ``tokens``) and postings, identifying each document by ``run`` and ``ordinal``.

        A run belongs to a single shard and numbers its documents consecutively from 0 per ``collection``.
        A fully rebuilt index has one run per slice. In an updated index, each document is its own run.
        """
        documents = self._read("index_documents", {**INDEX_COLUMNS, "tokens": "bigint"})
        postings = self._read("index_postings", POSTING_COLUMNS)
        id_columns = {"run": col("key"), "ordinal": lit(0)}
        if "ordinal" in documents.columns and "ordinal" in postings.columns:
            id_columns = {
                "run": expr("nvl(string(slice), key)"),
                "ordinal": expr("nvl(ordinal, 0)"),
            }
        return documents.withColumns(id_columns).drop("slice"), postings.withColumns(
            id_columns
        ).drop("slice")

    def with_posting_totals(self) -> DataFrame:
        """Return the documents with ``posting_count`` and ``token_count`` aggregated from their shard's postings."""
        aggregations = expr("count(*) AS posting_count"), expr("sum(tf) AS token_count")
        if "index_postings" in self.dataset.tables:
            totals = self.dataset.totals("index_postings", _DOCUMENT_KEY, *aggregations)
        else:
            totals = self.postings().groupBy(*_DOCUMENT_KEY).agg(*aggregations)
        joined = self.documents().join(totals.hint("merge"), _DOCUMENT_KEY, "left")
        return joined.fillna(0, ["posting_count", "token_count"])

    def upsert(
        self, documents: DataFrame, removed: DataFrame | None = None
    ) -> DataFrame:
        """Upsert new or changed ``documents``, reindexing only those whose text changed.

        Returns the upserted rows with ``boost_before`` and an ``action``: ``add``, ``reindex`` for a text change,
        or ``update`` for any other change. The ``(collection, key)`` pairs in ``removed`` are deleted from the index.
        """
        spark = self.dataset.spark
        shards = self.dataset.notes["shards"]
        changes = _repartition_by_shard(
            self._changes(documents), shards
        ).sortWithinPartitions("slice")
        with small_row_groups(spark, INDEXED_BYTES_PER_TASK):
            changes, metrics = materialize_with_metrics(changes, rows=count("*"))
        if metrics["rows"] or removed is not None:
            deletes = (
                changes.limit(0)
                if removed is None
                else _repartition_by_shard(removed, shards)
            )
            # Delete a document's old postings even if it has no new ones.
            stale_keys = (
                changes.filter("action = 'reindex'")
                .select(*_DOCUMENT_KEY)
                .union(deletes.select(*_DOCUMENT_KEY))
            )
            upserts = _with_token_count(changes)
            postings = _build_postings(changes.filter("action != 'update'"))
            with self.dataset.transaction(), small_scans(spark, INDEXED_BYTES_PER_TASK):
                run_concurrently(
                    spark,
                    lambda: self.dataset.upsert(
                        "index_documents",
                        upserts,
                        _DOCUMENT_KEY,
                        _DOCUMENT_LAYOUT,
                        deletes,
                    ),
                    lambda: self.dataset.upsert(
                        "index_postings",
                        postings,
                        _DOCUMENT_KEY,
                        _POSTING_LAYOUT,
                        stale_keys,
                    ),
                )
        return changes

    def _changes(self, documents: DataFrame) -> DataFrame:
        if "index_documents" in self.dataset.tables:
            documents = materialize(documents)
        existing = self.documents(among=documents).selectExpr(
            "collection",
            "key",
            "boost AS boost_before",
            f"{_TEXT_HASH} AS text",
            f"{_METADATA_HASH} AS details",
        )
        action_sql = f"""
            CASE WHEN text IS NULL THEN 'add'
                 WHEN text != {_TEXT_HASH} THEN 'reindex'
                 WHEN details != {_METADATA_HASH} OR abs(boost - boost_before) > {BOOST_TOLERANCE} THEN 'update'
            END AS action"""
        joined = documents.join(existing, ["collection", "key"], "left")
        return joined.selectExpr(*INDEX_COLUMNS, "boost_before", action_sql).filter(
            "action IS NOT NULL"
        )

    def _read(self, name: str, columns: dict[str, str]) -> DataFrame:
        if name not in self.dataset.tables:
            return empty_table(self.dataset.spark, to_ddl({**columns, "shard": "int"}))
        return self.dataset.read(name)


def write_index(
    documents: DataFrame,
    dataset: Dataset | CollectionDatasets,
    shards: int = DEFAULT_SHARDS,
) -> ShardedIndex:
    """Atomically overwrite an index. If the write fails, readers still see the previous index, if any."""
    return _write_clustered(_repartition_by_shard(documents, shards), dataset, shards)


def write_boosted_index(
    deduped: DataFrame,
    boosts: DataFrame,
    dataset: Dataset | CollectionDatasets,
    shards: int = DEFAULT_SHARDS,
) -> ShardedIndex:
    """Write an index like :func:`write_index`, from deduplicated rows and boosts that both have a ``collection``.

    Boosts are unioned with the documents and applied with a window after repartitioning, because a join
    would shuffle the text twice.
    """
    keyed_boosts = get_indexable_documents(boosts).select("collection", "key", "boost")
    combined = _repartition_by_shard(
        get_indexable_documents(deduped).unionByName(
            keyed_boosts, allowMissingColumns=True
        ),
        shards,
    )
    boost = F.max("boost").over(Window.partitionBy("slice", "collection", "key"))
    documents = combined.withColumn(
        "boost", coalesce(boost, lit(NEUTRAL_BOOST))
    ).filter("url IS NOT NULL")
    return _write_clustered(documents, dataset, shards)


def _write_clustered(
    documents: DataFrame, dataset: Dataset | CollectionDatasets, shards: int
) -> ShardedIndex:
    """Write both tables from one materialized copy of the documents to avoid listing and reopening the shards."""
    ordinal = (
        row_number().over(Window.partitionBy("slice", "collection").orderBy("key")) - 1
    )
    with small_row_groups(dataset.spark, INDEXED_BYTES_PER_TASK):
        staged = materialize(
            documents.withColumn("ordinal", ordinal).sortWithinPartitions(
                "slice", "collection"
            )
        )
    with dataset.transaction(), small_scans(dataset.spark, INDEXED_BYTES_PER_TASK):
        dataset.note(shards=shards)
        run_concurrently(
            dataset.spark,
            lambda: dataset.replace(
                "index_documents",
                _with_token_count(staged, *DOCUMENT_NUMBER_COLUMNS),
                _DOCUMENT_LAYOUT,
            ),
            lambda: dataset.replace(
                "index_postings", _build_postings(staged), _POSTING_LAYOUT
            ),
        )
    release(staged)
    return ShardedIndex(dataset)


def _with_token_count(documents: DataFrame, *carry: str) -> DataFrame:
    tokens = token_count(concat_ws(" ", *TEXT_FIELDS))
    return documents.select(*INDEX_COLUMNS, tokens.alias("tokens"), *carry, "shard")


def _build_postings(documents: DataFrame) -> DataFrame:
    return index_postings(documents, carry=["shard"])


def _repartition_by_shard(documents: DataFrame, shards: int) -> DataFrame:
    """Add ``shard`` and ``slice`` and repartition evenly. Shards are split into slices if tasks outnumber them."""
    num_tasks = get_task_count(documents.sparkSession)
    num_slices = shards * math.ceil(num_tasks / shards)
    sharded = documents.withColumns(
        {"shard": shard_for_key(shards), "slice": shard_for_key(num_slices)}
    )
    return sharded.repartitionById(num_tasks, "slice")
