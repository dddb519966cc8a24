"""Build the deduplicated graph of cross-domain page links from capture outlinks.

All filters are applied on the map side, so only cross-domain links are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, explode, expr

from crawlframe.functions.suffixes import SuffixRules
from crawlframe.functions.urls import is_http_url
from crawlframe.operators.captures import (
    drop_failed,
    drop_missing_hosts,
    with_domain,
    with_domain_fallback,
    with_host,
)

EDGE_COLUMNS = ("src", "src_host", "src_domain", "dest", "dest_host", "dest_domain")


def get_link_sources(captures: DataFrame) -> DataFrame:
    """Return successfully parsed captures with a host and non-null ``outlinks``, renaming ``url`` to ``src``."""
    sources = (
        drop_failed(captures)
        .filter("outlinks IS NOT NULL")
        .withColumnRenamed("url", "src")
    )
    return drop_missing_hosts(with_host(sources, "src", "src_host"), "src_host")


def outlink_urls(captures: DataFrame) -> DataFrame:
    """Project ``outlinks`` to URLs only, so that anchor text is pruned from the scan."""
    return captures.withColumn("outlinks", expr("outlinks.url"))


def distinct_outlinks(captures: DataFrame) -> DataFrame:
    """Deduplicate each capture's ``outlinks`` array."""
    return captures.withColumn("outlinks", array_distinct("outlinks"))


def explode_outlinks(captures: DataFrame) -> DataFrame:
    """Explode ``outlinks`` into a ``dest`` column. Captures without links produce no rows."""
    return captures.withColumn("dest", explode("outlinks")).drop("outlinks")


def keep_http_links(links: DataFrame) -> DataFrame:
    """Keep links to HTTP(S) URLs, dropping ``mailto:``, script and unresolved relative URLs."""
    return links.filter(is_http_url("dest"))


def keep_web_targets(links: DataFrame) -> DataFrame:
    """Keep links to HTTP(S) URLs that have a host, and add that host as ``dest_host``."""
    return drop_missing_hosts(
        with_host(keep_http_links(links), "dest", "dest_host"), "dest_host"
    )


def drop_same_host(links: DataFrame) -> DataFrame:
    """Drop links whose source and destination have the same host."""
    return links.filter("src_host != dest_host")


def drop_same_domain(links: DataFrame) -> DataFrame:
    """Drop links within the same domain, so that a site cannot boost its own ranking."""
    return links.filter("src_domain != dest_domain")


def with_endpoint_domain(
    links: DataFrame, rules: SuffixRules, endpoint: str
) -> DataFrame:
    """Add ``src_domain`` or ``dest_domain`` from the host of the given ``endpoint`` (``src`` or ``dest``)."""
    columns = f"{endpoint}_host", f"{endpoint}_domain"
    return with_domain_fallback(with_domain(links, rules, *columns), *columns)


def filter_cross_domain(links: DataFrame, rules: SuffixRules) -> DataFrame:
    """Add the source and destination domains, and keep the links where they differ."""
    cross_host_links = drop_same_host(links)
    return drop_same_domain(
        with_endpoint_domain(
            with_endpoint_domain(cross_host_links, rules, "src"), rules, "dest"
        )
    )


def distinct_links(links: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Deduplicate links to one edge per ``(src, dest)`` across all versions of the source page."""
    return links.select(*by, *EDGE_COLUMNS).distinct()


def extract_web_links(
    captures: DataFrame, carry: Sequence[str] = (), keep_repeats: bool = False
) -> DataFrame:
    """Extract all HTTP(S) links of each capture as ``src``, ``dest``, their hosts and the ``carry`` columns."""
    sources = get_link_sources(outlink_urls(captures)).select(
        *carry, "src", "src_host", "outlinks"
    )
    return keep_web_targets(
        explode_outlinks(sources if keep_repeats else distinct_outlinks(sources))
    )


def extract_cross_domain_links(
    captures: DataFrame, rules: SuffixRules, carry: Sequence[str] = ()
) -> DataFrame:
    """Return the cross-domain links from :func:`extract_web_links`, without deduplicating across captures."""
    return filter_cross_domain(extract_web_links(captures, carry), rules)


def link_graph(
    captures: DataFrame, rules: SuffixRules, by: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct HTTP(S) links between pages of different domains. URLs are not normalized."""
    return distinct_links(extract_cross_domain_links(captures, rules, by), by)


def distinct_domain_pairs(links: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the distinct ``(src_domain, dest_domain)`` pairs in ``links``."""
    return links.select(*by, "src_domain", "dest_domain").distinct()
