"""Approximate reports built on sketches: bounded-size summaries that are computed per task and then merged."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, hll_sketch_agg, hll_sketch_estimate

from crawlframe.functions.fields import (
    parse_byte_length,
    capture_year,
    media_type,
    coalesce_unknown,
)
from crawlframe.functions.suffixes import SuffixRules
from crawlframe.operators.captures import drop_failed, with_host
from crawlframe.operators.extraction import PAYLOAD_LIMITS, PLAIN_TEXT
from crawlframe.operators.links import extract_cross_domain_links, extract_web_links
from crawlframe.reports.subtotals import aggregate_with_subtotals
from crawlframe.scaling.parallel import get_task_count

# 16,384 HyperLogLog registers give a standard error of 0.8%. A low-cardinality sketch uses four bytes per value.
SKETCH_BITS = 14

# The rank error of a quantile is at most 1 / QUANTILE_ACCURACY of the row count.
QUANTILE_ACCURACY = 10_000

_SKETCH_COLUMNS = {"urls": "url", "digests": "digest", "hosts": "host"}


def approx_inlink_counts(captures: DataFrame, rules: SuffixRules) -> DataFrame:
    """Estimate page and domain inlink counts in one shuffle, without building the deduplicated link graph."""
    inlinks = extract_cross_domain_links(captures, rules).selectExpr(
        "stack(2, 'page', dest, xxhash64(src), 'domain', dest_domain, xxhash64(src_domain)) AS (level, target, voter)"
    )
    distinct_sources = hll_sketch_estimate(hll_sketch_agg("voter", SKETCH_BITS))
    return inlinks.groupBy("level", "target").agg(distinct_sources.alias("estimate"))


def build_size_summaries(captures: DataFrame) -> DataFrame:
    """Count parsed captures and build HLL sketches of their URLs, digests and hosts per collection and year."""

    def build_sketch(column: str) -> Column:
        # Hash the values because sketches skip empty strings. Check for nulls first because they hash to a value.
        return hll_sketch_agg(
            expr(f"if({column} IS NULL, NULL, xxhash64({column}))"), SKETCH_BITS
        )

    parsed = with_host(_limit_partitions(drop_failed(captures)))
    by_year = parsed.groupBy(
        "collection", coalesce_unknown(capture_year()).alias("year")
    )
    sketches = [
        build_sketch(column).alias(name) for name, column in _SKETCH_COLUMNS.items()
    ]
    return by_year.agg(expr("count(*) AS capture_rows"), *sketches)


def approx_collection_sizes(summaries: DataFrame) -> DataFrame:
    """Estimate distinct counts by collection, by year, by both and overall from :func:`build_size_summaries` output."""
    estimates = [
        expr(f"hll_sketch_estimate(hll_union_agg({name})) AS {name}")
        for name in _SKETCH_COLUMNS
    ]
    grouping_sets = [["collection", "year"], ["collection"], ["year"]]
    return aggregate_with_subtotals(
        summaries,
        grouping_sets,
        expr("nvl(sum(capture_rows), 0) AS capture_rows"),
        *estimates,
    )


def approx_length_quantiles(
    captures: DataFrame, limit: int = PAYLOAD_LIMITS[PLAIN_TEXT]
) -> DataFrame:
    """Estimate payload size percentiles and count payloads above ``limit`` per media type, to help tune payload limits."""
    sizes = captures.select(
        coalesce_unknown(media_type()).alias("media_type"),
        parse_byte_length().alias("size"),
    )
    size_stats = (
        _limit_partitions(sizes.filter("size IS NOT NULL"))
        .groupBy("media_type")
        .agg(
            expr("count(*) AS capture_rows"),
            expr(
                f"percentile_approx(size, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY}) AS p"
            ),
            expr("max(size) AS max_length"),
            expr(f"count_if(size > {limit}) AS over_limit"),
        )
    )
    return size_stats.selectExpr(
        "media_type",
        "capture_rows",
        "p[0] AS p50",
        "p[1] AS p90",
        "p[2] AS p99",
        "max_length",
        "over_limit",
    )


def approx_heavy_link_targets(
    captures: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Return every host that receives at least ``min_share`` of all links, and none below half that share.

    Each task keeps a frequent-items sketch, so hosts are never shuffled. The error in its counts
    is at most 3.5 times the number of links divided by the number of counters.
    """
    top_k = math.ceil(2 / min_share)
    num_counters = math.ceil(16 / min_share)
    summary = _limit_partitions(
        extract_web_links(captures, keep_repeats=True)
    ).selectExpr(
        f"approx_top_k(dest_host, {top_k}, {num_counters}) AS heaviest",
        "count(*) AS total_links",
    )
    hosts = summary.selectExpr("inline(heaviest) AS (host, estimate)", "total_links")
    return hosts.filter(f"estimate >= {0.75 * min_share}D * total_links")


def _limit_partitions(df: DataFrame) -> DataFrame:
    """Cap the partition count by cluster size rather than data size, since one task merges all of a group's sketches."""
    return df.coalesce(4 * get_task_count(df.sparkSession))
