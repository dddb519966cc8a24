"""Approximate queries with known error bounds, for results needed before a full build."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from crawlframe.graph.reach import approx_reach
from crawlframe.queries.crawl import Crawl, output_dataset, publish_table
from crawlframe.reports import estimates
from crawlframe.reports.known_digests import with_maybe_known, write_digest_filter


def approx_inlink_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the inlink counts of pages and domains."""
    crawl = Crawl(spark, data_dir)
    return estimates.approx_inlink_counts(crawl.captures, crawl.rules)


def approx_collection_sizes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write sketches per collection and year and use them to estimate distinct URL, digest and host counts."""
    sketches = publish_table(
        estimates.build_size_summaries(Crawl(spark, data_dir).captures), output
    )
    return estimates.approx_collection_sizes(sketches)


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate payload size percentiles per media type."""
    return estimates.approx_length_quantiles(Crawl(spark, data_dir).captures)


def approx_heavy_link_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter hosts that receive about 0.2% or more of all links."""
    return estimates.approx_heavy_link_targets(Crawl(spark, data_dir).captures)


def approx_known_digests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a membership filter of archived digests and use it to flag possible duplicates among new records."""
    crawl = Crawl(spark, data_dir)
    dataset = output_dataset(spark, output)
    write_digest_filter(crawl.captures, dataset)
    records_by_digest = (
        crawl.table("archive_records").filter("digest IS NOT NULL").groupBy("digest")
    )
    return with_maybe_known(records_by_digest.agg(expr("count(*) AS records")), dataset)


def approx_domain_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many domains can reach each domain within one, two and three hops."""
    return approx_reach(Crawl(spark, data_dir).stored_domain_arcs).withColumnRenamed(
        "node", "domain"
    )
