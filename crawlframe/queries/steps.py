"""Intermediate results of each index build operator, for tracing rows through the pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size

from crawlframe.functions.fields import capture_key
from crawlframe.operators import boosts, captures, dedup, index, inlinks, links
from crawlframe.queries.crawl import (
    ALL_COLLECTIONS,
    Crawl,
    publish_table,
    with_joined_dates,
)
from crawlframe.sources import keyed_json

_FETCH_COLUMNS = ("url", "digest", "date")


def project_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project unparsed records onto the capture schema, filling missing columns with null."""
    return _with_outlink_count(
        captures.project_captures(Crawl(spark, data_dir).table("archive_records"))
    )


def drop_failed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetches that parsed successfully."""
    return captures.drop_failed(Crawl(spark, data_dir).captures).select(*_FETCH_COLUMNS)


def keep_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetches with non-empty text content."""
    return captures.filter_with_text(Crawl(spark, data_dir).captures).select(
        *_FETCH_COLUMNS, "content"
    )


def keep_dated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetches with a non-empty date."""
    return captures.filter_with_date(Crawl(spark, data_dir).captures).select(
        *_FETCH_COLUMNS
    )


def distinct_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all page versions (distinct ``(url, digest)`` pairs), including those that failed to parse."""
    return captures.distinct_captures(Crawl(spark, data_dir).captures)


def with_capture_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page version with its capture key."""
    return captures.with_capture_key(distinct_captures(spark, data_dir))


def with_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page version with its capture key and the collection label of the combined index."""
    return index.with_collection(with_capture_key(spark, data_dir), ALL_COLLECTIONS)


def with_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page version with its host (null if it has none)."""
    return captures.with_host(distinct_captures(spark, data_dir))


def drop_hostless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page versions that have a host."""
    return captures.drop_missing_hosts(with_host(spark, data_dir))


def with_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page version that has a host, with its registrable domain (null if it has none)."""
    return captures.with_domain(
        drop_hostless(spark, data_dir), Crawl(spark, data_dir).rules
    )


def with_domain_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page versions that have a host, falling back to the host when the domain is null."""
    return captures.with_domain_fallback(with_domain(spark, data_dir))


def outlink_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fetch with its outlink URLs as a space-separated string."""
    return _format_outlink_urls(links.outlink_urls(Crawl(spark, data_dir).captures))


def distinct_outlinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fetch with its deduplicated outlink URLs, preserving their order on the page."""
    return _format_outlink_urls(
        links.distinct_outlinks(links.outlink_urls(Crawl(spark, data_dir).captures))
    )


def explode_outlinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each fetch into one row per outlink."""
    return links.explode_outlinks(
        links.outlink_urls(Crawl(spark, data_dir).captures)
    ).select(*_FETCH_COLUMNS, "dest")


def keep_http_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links with an HTTP(S) destination."""
    return links.keep_http_links(explode_outlinks(spark, data_dir))


def drop_same_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-host web links, including duplicates."""
    return links.drop_same_host(
        links.extract_web_links(Crawl(spark, data_dir).captures, keep_repeats=True)
    )


def drop_same_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-domain web links, including duplicates."""
    cross_domain_links = links.filter_cross_domain(
        drop_same_host(spark, data_dir), Crawl(spark, data_dir).rules
    )
    return cross_domain_links.select(*links.EDGE_COLUMNS)


def distinct_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct cross-domain web links."""
    return links.distinct_links(drop_same_domain(spark, data_dir))


def page_inlinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pages on other domains that link to each URL."""
    return inlinks.page_inlinks(Crawl(spark, data_dir).edges)


def domain_inlinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the other domains that link to each domain."""
    crawl = Crawl(spark, data_dir)
    return inlinks.domain_inlinks(
        links.extract_cross_domain_links(crawl.captures, crawl.rules)
    )


def join_page_inlinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the parsed captures with their page inlink counts."""
    return inlinks.join_page_inlinks(
        Crawl(spark, data_dir).parsed, page_inlinks(spark, data_dir)
    )


def join_domain_inlinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the parsed captures with their domain inlink counts."""
    return inlinks.join_domain_inlinks(
        Crawl(spark, data_dir).parsed, domain_inlinks(spark, data_dir)
    )


def default_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed captures with page and domain inlink counts, filling missing counts with 1."""
    return boosts.fill_missing_counts(Crawl(spark, data_dir).counted)


def with_boost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed captures with both inlink counts and the boost computed from them."""
    return boosts.with_boost(default_counts(spark, data_dir))


def drop_neutral_boosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed captures whose boost is greater than 1, with their inlink counts."""
    return boosts.drop_neutral_boosts(with_boost(spark, data_dir))


def truncate_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fetch with its text columns truncated to the length limit for deduplicated documents."""
    return dedup.truncate_text(Crawl(spark, data_dir).captures).select(
        *_FETCH_COLUMNS, "content", "boiled"
    )


def resolve_revisits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each dated page version with the latest document for its digest."""
    fetches = Crawl(spark, data_dir).captures
    return with_joined_dates(
        dedup.resolve_revisits(
            dedup.get_latest_documents(fetches), dedup.collect_capture_dates(fetches)
        )
    )


def merge_boosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each deduplicated page version with its boost."""
    return index.join_boosts(
        resolve_revisits(spark, data_dir), Crawl(spark, data_dir).boosts
    )


def decode_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode keyed JSON into captures, dropping malformed records."""
    decoded = keyed_json.decode_captures(Crawl(spark, data_dir).table("capture_json"))
    return _with_outlink_count(keyed_json.get_valid_captures(decoded))


def encode_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the parsed captures as keyed JSON."""
    return keyed_json.encode_json(Crawl(spark, data_dir).parsed, capture_key())


def write_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return a compressed copy of the captures, fully overwriting any previous copy."""
    return _with_outlink_count(publish_table(Crawl(spark, data_dir).captures, output))


def _with_outlink_count(rows: DataFrame) -> DataFrame:
    return rows.withColumn("outlink_count", array_size("outlinks")).drop(
        "outlinks", "parsed_at"
    )


def _format_outlink_urls(rows: DataFrame) -> DataFrame:
    return rows.selectExpr(*_FETCH_COLUMNS, "array_join(outlinks, ' ') AS outlink_urls")
