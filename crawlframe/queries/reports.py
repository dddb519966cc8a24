"""Reports for curators. See the underlying functions in :mod:`crawlframe.reports` for details."""

from pyspark.sql import DataFrame, SparkSession

from crawlframe.functions.suffixes import SuffixRules
from crawlframe.queries.crawl import Crawl, output_dataset
from crawlframe.reports import history, holdings, links, mirrors, quality

SNAPSHOT_TIME = "20210701000000"


def validate_captures(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine captures that fail validation and return row counts per collection and rule."""
    return quality.validate_captures(
        Crawl(spark, data_dir).captures, output_dataset(spark, output)
    )


def verify_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each stored payload against its declared digest and length."""
    return quality.verify_payloads(Crawl(spark, data_dir).table("archive_records"))


def parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the records that failed to parse, by archive."""
    return quality.parse_failures(Crawl(spark, data_dir).captures)


def unindexed_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the captures excluded from the index, with the exclusion reason."""
    crawl = Crawl(spark, data_dir)
    return quality.unindexed_captures(crawl.captures, crawl.boosts)


def link_filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the outlinks dropped by each link graph filter."""
    crawl = Crawl(spark, data_dir)
    return links.link_filter_funnel(crawl.captures, crawl.rules)


def top_boosted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 captured pages by link boost."""
    crawl = Crawl(spark, data_dir)
    return links.top_boosted_pages(crawl.parsed, crawl.stored_edges)


def domain_link_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weighted domain graph."""
    return links.domain_link_graph(Crawl(spark, data_dir).edges)


def domain_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each domain's archived content, links and maximum boost."""
    crawl = Crawl(spark, data_dir)
    return links.domain_profiles(crawl.parsed, crawl.stored_edges)


def uncrawled_link_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the link target URLs that are missing from the archive."""
    crawl = Crawl(spark, data_dir)
    return links.uncrawled_link_targets(crawl.parsed, crawl.edges)


def anchor_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent anchor texts of cross-domain links to each page."""
    crawl = Crawl(spark, data_dir)
    return links.anchor_texts(crawl.captures, crawl.rules)


def domain_inlinks_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each domain's inlink growth by year."""
    crawl = Crawl(spark, data_dir)
    return links.domain_inlinks_by_year(crawl.captures, crawl.rules)


def url_variant_inlinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find captured pages that lose inlinks to variants of their URL."""
    crawl = Crawl(spark, data_dir)
    return links.url_variant_inlinks(crawl.parsed, crawl.stored_edges)


def private_suffix_inlinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how domain inlink counts change when private suffix rules treat hosted sites as separate domains."""
    crawl = Crawl(spark, data_dir)
    all_rules = SuffixRules.from_table(
        crawl.table("suffix_rules"), sections=("icann", "private")
    )
    return links.private_suffix_inlinks(crawl.captures, crawl.rules, all_rules)


def crawl_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate captures, URLs, failures and bytes by collection, year and media type, with subtotals."""
    return holdings.crawl_report(Crawl(spark, data_dir).captures)


def duplicate_content_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate content indexed under multiple URLs."""
    crawl = Crawl(spark, data_dir)
    return holdings.duplicate_content_groups(crawl.captures, crawl.rules)


def dedup_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bytes saved by deduplication per media type."""
    return holdings.dedup_savings(Crawl(spark, data_dir).captures)


def collection_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overlap between each pair of collections."""
    return holdings.collection_overlap(Crawl(spark, data_dir).captures)


def review_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return a deterministic stratified sample of 20 page versions per collection and year."""
    return holdings.review_sample(Crawl(spark, data_dir).captures, seed=seed)


def mirror_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of domains that share at least half of their content."""
    return mirrors.mirror_domains(Crawl(spark, data_dir).parsed)


def url_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each URL's content versions with their validity intervals."""
    return history.url_version_history(Crawl(spark, data_dir).captures)


def collection_snapshot(
    spark: SparkSession, data_dir: str, at: str = SNAPSHOT_TIME
) -> DataFrame:
    """Return the latest state of each URL as of the timestamp ``at``."""
    return history.collection_snapshot(Crawl(spark, data_dir).captures, at)


def broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return link targets whose latest status is an HTTP error, with the time they started failing."""
    return history.broken_links(Crawl(spark, data_dir).captures)


def link_target_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each archived link to the capture of its target that is nearest in time."""
    return history.link_target_captures(Crawl(spark, data_dir).captures)


def link_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first-seen, last-seen and removal times of each cross-domain link."""
    crawl = Crawl(spark, data_dir)
    return history.link_lifetimes(crawl.captures, crawl.rules)
