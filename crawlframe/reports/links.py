"""Link graph reports: filter statistics, inlink counts, boosts and coverage gaps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, greatest, least, row_number

from crawlframe.functions.fields import has_valid_date
from crawlframe.functions.once import with_column_once
from crawlframe.functions.suffixes import SuffixRules
from crawlframe.functions.text import collapse_whitespace, lower_case
from crawlframe.functions.urls import is_http_url, normalize_url
from crawlframe.operators.boosts import drop_neutral_boosts, with_boost
from crawlframe.operators.captures import with_host
from crawlframe.operators.inlinks import (
    domain_inlinks,
    compute_inlink_counts,
    page_inlinks,
    with_inlink_counts,
)
from crawlframe.operators.links import (
    filter_cross_domain,
    extract_cross_domain_links,
    distinct_domain_pairs,
    drop_same_host,
    explode_outlinks,
    keep_web_targets,
    get_link_sources,
    outlink_urls,
    extract_web_links,
    with_endpoint_domain,
)
from crawlframe.scaling.joins import lookup_join
from crawlframe.scaling.scratch import materialize
from crawlframe.scaling.tops import top_per_group

# Reasons for excluding a link from the graph, in evaluation order.
_LINK_DROP_CONDITIONS = {
    "failed_source": "error_message IS NOT NULL",
    "hostless_source": "src_host IS NULL",
    "not_http": "is_http IS NOT TRUE",
    "hostless_target": "dest_host IS NULL",
    "same_host": "src_host = dest_host",
    "same_domain": "src_domain = dest_domain",
}


def link_filter_funnel(captures: DataFrame, rules: SuffixRules) -> DataFrame:
    """Count the outlinks dropped by each link graph filter, the duplicates (``repeat``) and the remainder (``kept``)."""
    links = explode_outlinks(with_host(outlink_urls(captures), "url", "src_host"))
    links = with_host(links, "dest", "dest_host").withColumn(
        "is_http", is_http_url("dest")
    )
    links = with_endpoint_domain(
        with_endpoint_domain(links, rules, "src"), rules, "dest"
    )
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{name}'"
        for name, condition in _LINK_DROP_CONDITIONS.items()
    )
    classified = links.withColumn("fault", F.expr(f"CASE {when_clauses} END"))

    # Null out the URLs of dropped links so that they aggregate to one row per drop reason before the shuffle.
    groups = classified.groupBy(
        "fault",
        *[F.expr(f"if(fault IS NULL, {column}, NULL)") for column in ("url", "dest")],
    ).count()
    measures = {
        name: f"sum(count) FILTER (WHERE fault = '{name}')"
        for name in _LINK_DROP_CONDITIONS
    }
    measures |= {
        "repeat": "sum(count - 1) FILTER (WHERE fault IS NULL)",
        "kept": "count_if(fault IS NULL)",
    }
    counts = groups.selectExpr(
        *[f"nvl({expr}, 0) AS {name}" for name, expr in measures.items()]
    )
    return counts.unpivot([], list(measures), "outcome", "num")


def top_boosted_pages(
    parsed: DataFrame, edges: DataFrame, limit: int = 100
) -> DataFrame:
    """Return the captured pages with the highest boost. Each task emits only its local top ``limit`` rows."""
    pages = with_inlink_counts(
        parsed.select("url", "domain").distinct(), compute_inlink_counts(edges)
    )
    sort_order = [desc(F.round("boost", 9)), "url"]
    top_pages = drop_neutral_boosts(with_boost(pages)).orderBy(*sort_order).limit(limit)
    position = row_number().over(Window.orderBy(*sort_order)).alias("position")
    return top_pages.select(
        position, "url", "domain", "page_inlink_count", "domain_inlink_count", "boost"
    )


def domain_link_graph(edges: DataFrame) -> DataFrame:
    """Aggregate the page graph into weighted domain pairs and flag the reciprocal ones."""
    pairs = edges.groupBy("src_domain", "dest_domain").agg(
        F.expr("count(*) AS links"),
        F.expr("count(DISTINCT src) AS src_pages"),
        F.expr("count(DISTINCT dest) AS dest_pages"),
    )
    undirected_pair_window = Window.partitionBy(
        least("src_domain", "dest_domain"), greatest("src_domain", "dest_domain")
    )
    return pairs.withColumn("reciprocal", count("*").over(undirected_pair_window) == 2)


def domain_profiles(parsed: DataFrame, edges: DataFrame) -> DataFrame:
    """Return host, URL and version counts, in- and out-degree, and maximum boost for each captured or linked domain."""
    pages = parsed.groupBy("domain", "host", "url").agg(F.expr("count(*) AS versions"))
    common_aggs = [F.expr("sum(versions) AS versions"), F.expr("max(boost) AS boost")]
    by_host = with_boost(
        with_inlink_counts(pages, compute_inlink_counts(edges))
    ).groupBy("domain", "host")
    domain_stats = (
        by_host.agg(F.expr("count(*) AS urls"), *common_aggs)
        .groupBy("domain")
        .agg(F.expr("count(*) AS hosts"), F.expr("sum(urls) AS urls"), *common_aggs)
    )
    endpoints = distinct_domain_pairs(edges).selectExpr(
        "posexplode(array(dest_domain, src_domain)) AS (leaves, domain)"
    )
    degrees = endpoints.groupBy("domain").agg(
        F.expr("sum(1 - leaves) AS linking_domains"),
        F.expr("sum(leaves) AS linked_domains"),
    )
    count_columns = ["hosts", "urls", "versions", "linking_domains", "linked_domains"]
    profiles = domain_stats.join(degrees, "domain", "full").fillna(0, count_columns)
    return profiles.selectExpr("domain", *count_columns, "boost AS max_boost")


def uncrawled_link_targets(parsed: DataFrame, edges: DataFrame) -> DataFrame:
    """Return URLs that are linked from other domains but missing from the archive, as candidates for the next crawl."""
    targets = edges.groupBy(F.expr("dest AS url"), F.expr("dest_domain AS domain")).agg(
        F.expr("count(*) AS inlinks"),
        F.expr("count(DISTINCT src_domain) AS linking_domains"),
    )
    uncrawled = targets.join(parsed.select("url").distinct(), "url", "left_anti")
    return lookup_join(
        uncrawled, parsed.selectExpr("domain", "true AS captured").distinct(), "domain"
    ).selectExpr(
        "url",
        "domain",
        "inlinks",
        "linking_domains",
        "captured IS NOT NULL AS domain_captured",
    )


def anchor_texts(captures: DataFrame, rules: SuffixRules, limit: int = 5) -> DataFrame:
    """Return each URL's top ``limit`` cross-domain anchor texts, ranked by the number of linking pages."""
    links = get_link_sources(captures).selectExpr(
        "src", "src_host", "inline(outlinks) AS (dest, text)"
    )
    cross_domain_links = filter_cross_domain(keep_web_targets(links), rules)
    anchors = with_column_once(
        cross_domain_links, "anchor_text", collapse_whitespace(lower_case("text"))
    ).dropna(subset="anchor_text")
    anchor_counts = anchors.groupBy("dest", "anchor_text").agg(
        F.expr("count(DISTINCT src) AS linking_pages")
    )
    top_anchors = top_per_group(
        anchor_counts, ["dest"], [desc("linking_pages"), "anchor_text"], limit
    )
    return top_anchors.select("dest", "position", "anchor_text", "linking_pages")


def domain_inlinks_by_year(captures: DataFrame, rules: SuffixRules) -> DataFrame:
    """Count all, new and cumulative linking domains per domain and year. Both windows hold one row per year."""
    dated = captures.filter(has_valid_date()).withColumn(
        "year", F.expr("try_cast(left(date, 4) AS int)")
    )
    yearly_pairs = distinct_domain_pairs(
        extract_cross_domain_links(dated, rules, carry=["year"]), by=["year"]
    )
    first_year = F.min("year").over(Window.partitionBy("src_domain", "dest_domain"))
    yearly_counts = (
        yearly_pairs.withColumn("first_year", first_year)
        .groupBy(F.expr("dest_domain AS domain"), "year")
        .agg(
            F.expr("count(*) AS linking_domains"),
            F.expr("count_if(year = first_year) AS new_domains"),
        )
    )
    return yearly_counts.withColumn(
        "total_domains",
        F.sum("new_domains").over(Window.partitionBy("domain").orderBy("year")),
    )


def url_variant_inlinks(parsed: DataFrame, edges: DataFrame) -> DataFrame:
    """Return captured pages that lose inlinks, and therefore boost, because links use variants of their URL."""
    merged_counts = edges.groupBy(
        normalize_url("dest", "dest_host").alias("normal_form")
    ).agg(
        F.expr("count(DISTINCT src) AS merged_inlinks"),
        F.expr("count(DISTINCT dest) AS spellings"),
    )
    pages = (
        parsed.select("url", "host").distinct().join(page_inlinks(edges), "url", "left")
    )
    exact_counts = pages.select(
        "url",
        normalize_url("url", "host").alias("normal_form"),
        F.expr("nvl(num, 0) AS exact_inlinks"),
    )
    undercounted = lookup_join(
        exact_counts, merged_counts, "normal_form", "inner"
    ).filter("merged_inlinks > exact_inlinks")
    return undercounted.select(
        "url", "normal_form", "exact_inlinks", "merged_inlinks", "spellings"
    )


def private_suffix_inlinks(
    captures: DataFrame, icann_rules: SuffixRules, all_rules: SuffixRules
) -> DataFrame:
    """Return the domain inlink counts that change when sites on hosting platforms are treated as separate domains.

    The captures are scanned once to materialize host pairs, and both rule sets are applied to those pairs.
    """
    host_pairs = materialize(
        drop_same_host(extract_web_links(captures))
        .select("src_host", "dest_host")
        .distinct()
    )
    icann_counts = domain_inlinks(
        filter_cross_domain(host_pairs, icann_rules)
    ).withColumnRenamed("num", "icann_count")
    all_rules_counts = domain_inlinks(
        filter_cross_domain(host_pairs, all_rules)
    ).withColumnRenamed("num", "all_rules_count")
    return (
        icann_counts.join(all_rules_counts, "domain", "full")
        .fillna(0)
        .filter("icann_count != all_rules_count")
    )
