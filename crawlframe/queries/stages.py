"""Standalone jobs for each stage of an index build."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from crawlframe.operators import dedup, index
from crawlframe.operators.captures import (
    drop_missing_hosts,
    with_domain,
    with_domain_fallback,
    with_host,
)
from crawlframe.plans import sharded_index
from crawlframe.plans.merges import read_inlink_counts
from crawlframe.queries.crawl import (
    ALL_COLLECTIONS,
    Crawl,
    output_dataset,
    publish_table,
    with_joined_dates,
)
from crawlframe.scaling.parallel import run_concurrently


def url_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each captured or linked URL with its host (null if it has none)."""
    return with_host(_all_urls(Crawl(spark, data_dir).captures).distinct())


def host_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the domain of each captured or linked host; ``fallback`` is true if it defaulted to the host."""
    crawl = Crawl(spark, data_dir)
    hosts = (
        drop_missing_hosts(with_host(_all_urls(crawl.captures)))
        .select("host")
        .distinct()
    )
    return with_domain_fallback(
        with_domain(hosts, crawl.rules).withColumn("fallback", isnull("domain"))
    )


def parsed_captures(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the distinct, successfully parsed captures with their host and domain."""
    return publish_table(Crawl(spark, data_dir).parsed, output)


def link_graph(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the distinct cross-domain HTTP(S) links between pages."""
    return publish_table(Crawl(spark, data_dir).edges, output)


def inlink_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the page-level and domain-level inlink counts in one transaction and return their union."""
    counts = Crawl(spark, data_dir).counts
    with output_dataset(spark, output).transaction() as dataset:
        run_concurrently(
            spark,
            lambda: dataset.replace("page_inlinks", counts.pages),
            lambda: dataset.replace("domain_inlinks", counts.domains),
        )
    return read_inlink_counts(dataset).stacked()


def capture_inlinks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each distinct capture with its page and domain inlink counts."""
    return publish_table(Crawl(spark, data_dir).counted, output)


def capture_boosts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the ranking boost of each capture whose boost is greater than 1."""
    return publish_table(Crawl(spark, data_dir).boosts, output)


def capture_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the capture dates for each ``(url, digest)``, whether or not its content is stored."""
    return dedup.collect_capture_dates(Crawl(spark, data_dir).captures).selectExpr(
        "url",
        "digest",
        "array_join(dates, ',') AS dates",
        "bigint(size(dates)) AS date_count",
        "array_min(dates) AS first_date",
        "array_max(dates) AS last_date",
    )


def latest_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest document for each digest across all URLs."""
    return dedup.get_latest_documents(Crawl(spark, data_dir).captures)


def dedup_captures(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each dated ``(url, digest)`` with its capture dates and the latest document for its digest."""
    return with_joined_dates(
        publish_table(dedup.dedup_captures(Crawl(spark, data_dir).captures), output)
    )


def index_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the deduplicated documents with their boosts, ready for indexing."""
    return with_joined_dates(publish_table(Crawl(spark, data_dir).documents, output))


def index_postings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the term frequencies for each field of each deduplicated document."""
    documents = index.get_indexable_documents(
        dedup.dedup_captures(Crawl(spark, data_dir).captures)
    )
    return publish_table(
        index.index_postings(index.with_collection(documents, ALL_COLLECTIONS)), output
    )


def write_index(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    shards: int = sharded_index.DEFAULT_SHARDS,
) -> DataFrame:
    """Write the sharded index and return each document with the posting and token counts from its own shard."""
    stored_index = sharded_index.write_index(
        Crawl(spark, data_dir).documents, output_dataset(spark, output), shards
    )
    return stored_index.with_posting_totals().select(
        "url", "digest", "shard", "boost", "posting_count", "token_count"
    )


def _all_urls(captures: DataFrame) -> DataFrame:
    urls = captures.selectExpr(
        "explode(concat(array(url), nvl(outlinks.url, array()))) AS url"
    )
    return urls.filter("url IS NOT NULL")
