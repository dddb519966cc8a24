"""Count inlinks per page and per domain, and join the counts to captures.

Counts use map-side aggregation, so even a heavily linked page shuffles only one row per task.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from crawlframe.operators.links import distinct_domain_pairs
from crawlframe.scaling.joins import lookup_join


class InlinkCounts(NamedTuple):
    """The ``(url, num)`` and ``(domain, num)`` inlink count tables of a link graph."""

    pages: DataFrame
    domains: DataFrame

    def stacked(self) -> DataFrame:
        """Union both tables into ``(level, target, num)`` rows."""
        page_counts = self.pages.selectExpr("'page' AS level", "url AS target", "num")
        return page_counts.union(
            self.domains.selectExpr("'domain' AS level", "domain AS target", "num")
        )


def page_inlinks(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the pages that link to each URL. ``edges`` must already be deduplicated, as in a link graph."""
    return edges.groupBy(*by, expr("dest AS url")).agg(expr("count(*) AS num"))


def domain_inlinks(links: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the exact count of distinct domains that link to each domain."""
    return (
        distinct_domain_pairs(links, by)
        .groupBy(*by, expr("dest_domain AS domain"))
        .agg(expr("count(*) AS num"))
    )


def compute_inlink_counts(edges: DataFrame, by: Sequence[str] = ()) -> InlinkCounts:
    """Compute page and domain inlink counts. Each scans ``edges``, so pass a materialized link graph."""
    return InlinkCounts(page_inlinks(edges, by), domain_inlinks(edges, by))


def join_page_inlinks(
    captures: DataFrame, page_counts: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``page_inlink_count`` by exact URL match. The count is null, not 0, for a URL with no inlinks."""
    return lookup_join(
        captures,
        page_counts.withColumnRenamed("num", "page_inlink_count"),
        [*by, "url"],
    )


def join_domain_inlinks(
    captures: DataFrame, domain_counts: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``domain_inlink_count``. The count is null, not 0, for a domain with no inlinks."""
    return lookup_join(
        captures,
        domain_counts.withColumnRenamed("num", "domain_inlink_count"),
        [*by, "domain"],
    )


def with_inlink_counts(
    df: DataFrame, counts: InlinkCounts, by: Sequence[str] = ()
) -> DataFrame:
    """Add page and domain inlink counts to any DataFrame with ``url`` and ``domain`` columns."""
    return join_domain_inlinks(
        join_page_inlinks(df, counts.pages, by), counts.domains, by
    )


def get_capture_inlinks(
    parsed_captures: DataFrame, counts: InlinkCounts, by: Sequence[str] = ()
) -> DataFrame:
    """Return each parsed capture with its page and domain inlink counts."""
    capture_inlinks = with_inlink_counts(parsed_captures, counts, by)
    return capture_inlinks.select(
        *by, "url", "digest", "page_inlink_count", "domain", "domain_inlink_count"
    )
