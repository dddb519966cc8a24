"""Graph analytics on the full page and domain graphs."""

from pyspark.sql import DataFrame, SparkSession

from crawlframe.graph import crawl_paths, ranking
from crawlframe.graph.communities import detect_communities
from crawlframe.graph.components import decompose_bow_tie, connected_components
from crawlframe.graph.cores import compute_reciprocal_link_metrics
from crawlframe.operators.captures import with_host_and_domain
from crawlframe.queries.crawl import Crawl


def page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of every page in the link graph."""
    return ranking.page_rank(Crawl(spark, data_dir).edges)


def hubs_and_authorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the HITS hub and authority scores of each page."""
    return ranking.hubs_and_authorities(Crawl(spark, data_dir).edges)


def domain_trust_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each domain's TrustRank from the curated seed sites."""
    crawl = Crawl(spark, data_dir)
    return ranking.trust_rank(
        crawl.edges, with_host_and_domain(crawl.table("start_urls"), crawl.rules)
    )


def domain_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the domain graph. A captured domain without links is its own component."""
    crawl = Crawl(spark, data_dir)
    return _rename_node_to_domain(
        connected_components(
            crawl.stored_domain_arcs, crawl.parsed.selectExpr("domain AS node")
        )
    )


def domain_bow_tie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each domain's strongly connected component and its bow-tie region relative to the largest one."""
    return _rename_node_to_domain(
        decompose_bow_tie(Crawl(spark, data_dir).stored_domain_arcs)
    )


def domain_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each domain's k-core number in the graph of reciprocal links."""
    return _rename_node_to_domain(
        compute_reciprocal_link_metrics(Crawl(spark, data_dir).stored_domain_arcs)
    )


def domain_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of domains that link mostly to each other."""
    return _rename_node_to_domain(
        detect_communities(Crawl(spark, data_dir).stored_domain_arcs)
    )


def seed_hop_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hop distance from the seed URLs to each captured page."""
    crawl = Crawl(spark, data_dir)
    return crawl_paths.seed_hop_distances(crawl.captures, crawl.table("start_urls"))


def redirect_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each archived redirect to its final target and flag redirect loops."""
    return crawl_paths.resolve_redirect_chains(Crawl(spark, data_dir).captures)


def _rename_node_to_domain(nodes: DataFrame) -> DataFrame:
    return nodes.withColumnRenamed("node", "domain")
