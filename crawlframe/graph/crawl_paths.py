"""Crawl path analysis: hop distances from seed URLs and redirect chain resolution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from crawlframe.graph.paths import resolve_pointers, nearest_origins
from crawlframe.operators.captures import (
    drop_failed,
    drop_missing_hosts,
    filter_valid_fetches,
    with_host,
)
from crawlframe.operators.links import extract_web_links
from crawlframe.scaling.joins import lookup_join
from crawlframe.scaling.scratch import materialize

REDIRECT_CODES = ("301", "302", "303", "307", "308")


def seed_hop_distances(captures: DataFrame, start_urls: DataFrame) -> DataFrame:
    """Return each captured page with its ``nearest_seed`` and the ``hops`` from it. Ties go to the smallest seed URL."""
    pages = drop_missing_hosts(
        with_host(drop_failed(captures).select("url").distinct())
    ).select("url")
    links = extract_web_links(captures).select("src", "dest").distinct()
    # Most link targets were never captured. They have no outlinks and are not reported, so filter them out first.
    captured_links = materialize(
        lookup_join(links, pages.selectExpr("url AS dest"), "dest", "left_semi")
    )
    seeds = (
        start_urls.filter("url IS NOT NULL")
        .selectExpr("url AS node", "url AS origin")
        .distinct()
    )
    distances = nearest_origins(seeds, captured_links)
    return pages.join(
        distances.selectExpr(
            "node AS url", "distance AS hops", "origin AS nearest_seed"
        ),
        "url",
        "left",
    )


def get_latest_redirects(captures: DataFrame) -> DataFrame:
    """Return ``(url, target)`` for each URL whose latest capture is a redirect. Ties go to the smallest target."""
    first_link = expr("nullif(get(outlinks.url, 0), '')")
    fetches = filter_valid_fetches(captures).filter("outlinks IS NOT NULL")
    targets_by_date = fetches.groupBy("url", "date").agg(
        F.min(when(col("code").isin(*REDIRECT_CODES), first_link)).alias("target")
    )
    return (
        targets_by_date.groupBy("url")
        .agg(expr("max_by(target, date) AS target"))
        .filter("target IS NOT NULL")
    )


def resolve_redirect_chains(captures: DataFrame) -> DataFrame:
    """Return each redirecting URL with its ``final_url``, ``hops`` and ``status``: resolved, uncaptured or loop."""
    final_targets = resolve_pointers(
        materialize(get_latest_redirects(captures).withColumnRenamed("url", "node"))
    )
    captured_urls = (
        drop_failed(captures)
        .selectExpr("url AS target", "true AS is_captured")
        .distinct()
    )
    return lookup_join(final_targets, captured_urls, "target").selectExpr(
        "node AS url",
        "target AS final_url",
        "hops",
        "CASE WHEN target IS NULL THEN 'loop' WHEN is_captured THEN 'resolved' ELSE 'uncaptured' END AS status",
    )
