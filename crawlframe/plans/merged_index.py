"""Merge an index into fewer shards for deployment, without reindexing any text."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from crawlframe.plans.sharded_index import ShardedIndex
from crawlframe.scaling.ordering import with_running_totals
from crawlframe.scaling.parallel import run_concurrently
from crawlframe.scaling.portions import small_scans
from crawlframe.scaling.scratch import materialize
from crawlframe.sources.datasets import Dataset, Layout

# Compressed bytes of postings merged per task. Sorting them takes about 20 times as much memory.
MERGED_BYTES_PER_TASK = 8 << 20

_DOC_ID_COLUMNS = ["shard", "doc_number"]
_RUN_KEY = ["collection", "run"]


def merge_shards(source: ShardedIndex, dataset: Dataset, shards: int) -> None:
    """Overwrite the ``merged_documents`` and ``merged_postings`` tables, both partitioned by shard.

    Whole source shards are assigned to merged shards round-robin. Within a merged shard, each document
    gets a zero-based ``doc_number`` that its postings reference. Each shard is written by multiple tasks.

    Each source run keeps its order and only receives a start offset, so postings need no shuffle.
    The exception is an updated index, where each run is a single document.
    """
    documents, postings = source.numbered()
    documents = documents.drop("tokens").withColumnRenamed("shard", "source_shard")
    run_counts = materialize(
        documents.groupBy(*_RUN_KEY, expr(f"source_shard % {shards} AS shard")).count()
    )
    running_totals = with_running_totals(
        run_counts, _RUN_KEY, ["shard"], documents=col("count")
    )
    run_offsets = materialize(
        running_totals.selectExpr(*_RUN_KEY, "shard", "documents - count AS start")
    )

    def assign_doc_numbers(df: DataFrame) -> DataFrame:
        numbered = df.join(run_offsets, _RUN_KEY).withColumn(
            "doc_number", expr("start + ordinal")
        )
        return numbered.drop("run", "start", "ordinal")

    documents, postings = assign_doc_numbers(documents), assign_doc_numbers(
        postings.drop("shard")
    ).drop("collection", "key")
    with dataset.transaction(), small_scans(dataset.spark, MERGED_BYTES_PER_TASK):
        run_concurrently(
            dataset.spark,
            lambda: dataset.replace(
                "merged_documents", documents, Layout(["shard"], ["doc_number"])
            ),
            lambda: dataset.replace(
                "merged_postings", postings, Layout(["shard"], ["term", "doc_number"])
            ),
        )


def read_merged_with_posting_totals(dataset: Dataset) -> DataFrame:
    """Read the merged documents with ``posting_count`` and ``token_count`` aggregated by shard and document number."""
    by_document = dataset.read("merged_postings").groupBy(*_DOC_ID_COLUMNS)
    totals = by_document.agg(
        expr("count(*) AS posting_count"), expr("sum(tf) AS token_count")
    )
    return (
        dataset.read("merged_documents")
        .join(totals, _DOC_ID_COLUMNS, "left")
        .fillna(0, ["posting_count", "token_count"])
    )
