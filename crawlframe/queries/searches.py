"""Run the saved search requests across all collections."""

from pyspark.sql import DataFrame, SparkSession

from crawlframe.plans import sharded_index
from crawlframe.queries.crawl import Crawl, output_dataset
from crawlframe.search import matching, ranking
from crawlframe.search.corpus import Corpus


def term_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index's term dictionary with frequencies aggregated across all shards."""
    return ranking.term_statistics(Crawl(spark, data_dir).captures)


def boosted_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents per search request, ranked by text score multiplied by link boost."""
    crawl = Crawl(spark, data_dir)
    return ranking.boosted_search(
        Corpus.from_captures(crawl.captures, crawl.boosts),
        crawl.table("search_requests"),
    )


def search_stored_index(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    shards: int = sharded_index.DEFAULT_SHARDS,
) -> DataFrame:
    """Write the index and search using only the stored shards. Results must match :func:`boosted_search`."""
    crawl = Crawl(spark, data_dir)
    index = sharded_index.write_index(
        crawl.documents, output_dataset(spark, output), shards
    )
    return ranking.boosted_search(
        Corpus.from_index(index), crawl.table("search_requests")
    )


def phrase_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents that contain a search query as an exact phrase."""
    crawl = Crawl(spark, data_dir)
    return matching.phrase_search(crawl.captures, crawl.table("search_requests"))


def search_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hits for each search request by domain, media type and capture year."""
    crawl = Crawl(spark, data_dir)
    return matching.search_facets(
        Corpus.from_captures(crawl.captures),
        crawl.table("search_requests"),
        crawl.rules,
    )


def search_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare NDCG with and without link boosts for each search request that has relevance judgments."""
    crawl = Crawl(spark, data_dir)
    corpus = Corpus.from_captures(crawl.captures, crawl.boosts)
    return ranking.evaluate_search_quality(
        corpus, crawl.table("search_requests"), crawl.table("search_judgments")
    )
