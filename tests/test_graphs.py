"""Compare graph jobs with reference implementations on the sample crawl and on pathological graphs."""

import random
from itertools import combinations, pairwise

import pytest

from crawlframe.graph import paths
from crawlframe.graph.communities import detect_communities
from crawlframe.graph.components import decompose_bow_tie, connected_components
from crawlframe.graph.cores import compute_reciprocal_link_metrics
from crawlframe.queries import graphs
from crawlframe.queries.reports_sql import VALID_FETCHES
from crawlframe.queries.stages_sql import (
    LINK_GRAPH,
    PARSED_CAPTURES,
    WEB_LINKS,
    sites_sql,
)
from crawlframe.scaling.scratch import materialize
from tests.support import plain_graphs as plain
from tests.support.compare import assert_same_rows, rows, sql_rows


@pytest.fixture(scope="module")
def page_arcs(sample_dir):
    return set(sql_rows(sample_dir, f"SELECT src, dest FROM ({LINK_GRAPH})"))


@pytest.fixture(scope="module")
def domain_links(sample_dir):
    return sql_rows(sample_dir, f"SELECT src_domain, dest_domain FROM ({LINK_GRAPH})")


def materialize_arcs(spark, arcs):
    return materialize(spark.createDataFrame(sorted(arcs), "src string, dest string"))


def make_path_graph(prefix, node_count):
    return set(pairwise(f"{prefix}{i}" for i in range(node_count)))


def test_page_rank(spark, sample_dir, page_arcs):
    actual = rows(graphs.page_rank(spark, sample_dir))
    assert_same_rows(actual, plain.page_rank(page_arcs), tolerance=1e-3)
    assert sum(score for _, score, _ in actual) == pytest.approx(1)


def test_hubs_and_authorities(spark, sample_dir, page_arcs):
    assert_same_rows(
        graphs.hubs_and_authorities(spark, sample_dir),
        plain.hubs_and_authorities(page_arcs),
    )


def test_trust_rank(spark, sample_dir, domain_links):
    seeds = {
        domain for _, _, domain in sql_rows(sample_dir, sites_sql("FROM start_urls"))
    }
    assert_same_rows(
        graphs.domain_trust_rank(spark, sample_dir),
        plain.trust_rank(domain_links, seeds),
    )


def test_connected_components(spark, sample_dir, domain_links):
    captured_domains = [domain for *_, domain in sql_rows(sample_dir, PARSED_CAPTURES)]
    assert_same_rows(
        graphs.domain_components(spark, sample_dir),
        plain.components(set(domain_links), captured_domains),
    )


def test_connected_components_on_long_paths(spark):
    arcs = make_path_graph("a", 400) | make_path_graph("b", 30)
    actual = connected_components(
        materialize_arcs(spark, arcs),
        spark.createDataFrame([("a7",), ("z",), ("z",)], "node string"),
    )
    assert_same_rows(actual, plain.components(arcs, ["z"]))


def test_bow_tie(spark, sample_dir, domain_links):
    assert_same_rows(
        graphs.domain_bow_tie(spark, sample_dir), plain.bow_tie(set(domain_links))
    )


def test_bow_tie_with_highest_degree_node_outside_long_cycle_core(spark):
    star = {("hub", "s1"), ("hub", "s2"), ("hub", "s3")}
    arcs = (
        make_path_graph("c", 70)
        | make_path_graph("in", 40)
        | make_path_graph("out", 40)
        | star
        | plain.reverse_arcs(star)
        | make_path_graph("island", 3)
    )
    arcs |= {
        ("c69", "c0"),
        ("in39", "c5"),
        ("c9", "out0"),
        ("in3", "hub"),
        ("out20", "out17"),
        ("in0", "out39"),
    }
    assert_same_rows(
        decompose_bow_tie(materialize_arcs(spark, arcs)), plain.bow_tie(arcs)
    )


def test_core_numbers(spark, sample_dir, domain_links):
    assert_same_rows(
        graphs.domain_core_numbers(spark, sample_dir),
        plain.reciprocal_link_stats(set(domain_links)),
    )


def test_core_numbers_with_hub_and_long_path(spark):
    rng = random.Random(0)
    edges = {
        pair
        for pair in combinations([f"n{i}" for i in range(40)], 2)
        if rng.random() < 0.15
    }
    edges |= (
        {("hub", f"n{i}") for i in range(90)}
        | make_path_graph("tail", 300)
        | {("n0", "tail0")}
    )
    edges |= make_path_graph("ring", 50) | {("ring49", "ring0"), ("ring0", "tail40")}
    arcs = edges | plain.reverse_arcs(edges) | {("hub", "one way")}
    assert_same_rows(
        compute_reciprocal_link_metrics(materialize_arcs(spark, arcs)),
        plain.reciprocal_link_stats(arcs),
    )


@pytest.mark.parametrize(
    "crawl, least_modularity", [("sample_dir", 0.3), ("large_dir", 0.24)]
)
def test_communities(spark, crawl, least_modularity, request):
    data_dir = request.getfixturevalue(crawl)
    arcs = set(
        sql_rows(data_dir, f"SELECT src_domain, dest_domain FROM ({LINK_GRAPH})")
    )
    actual = rows(graphs.domain_communities(spark, data_dir))
    community = {domain: label for domain, _, label, _ in actual}
    adjacency = plain.successors(arcs | plain.reverse_arcs(arcs))
    component = {node: label for node, label, _ in plain.components(arcs)}
    assert sorted(community) == plain.nodes(arcs)
    for domain, degree, label, size in actual:
        members = [node for node in community if community[node] == label]
        assert (degree, label, size, component[label]) == (
            len(adjacency[domain]),
            min(members),
            len(members),
            component[domain],
        )
    assert plain.modularity(arcs, community) >= least_modularity


def test_detects_communities_in_ring_of_cliques(spark):
    cliques = {
        pair
        for prefix in "abcd"
        for pair in combinations([f"{prefix}{i}" for i in range(6)], 2)
    }
    arcs = cliques | {("a1", "b2"), ("b1", "c2"), ("c1", "d2"), ("d1", "a2")}
    actual = rows(
        detect_communities(materialize_arcs(spark, arcs)).select("node", "community")
    )
    assert actual == [(node, f"{node[0]}0") for node in plain.nodes(arcs)]


@pytest.mark.parametrize("crawl", ["sample_dir", "odd_dir"])
def test_seed_hop_distances(spark, crawl, request):
    data_dir = request.getfixturevalue(crawl)
    adjacency = plain.successors(
        sql_rows(data_dir, f"SELECT src, dest FROM ({WEB_LINKS})")
    )
    hops_by_seed = {
        seed: plain.bfs_distances(adjacency, seed)
        for [seed] in sql_rows(data_dir, "SELECT url FROM start_urls")
    }
    expected = [
        (
            url,
            *min(
                [
                    (hops[url], seed)
                    for seed, hops in hops_by_seed.items()
                    if url in hops
                ],
                default=(None, None),
            ),
        )
        for [url] in sql_rows(data_dir, f"SELECT DISTINCT url FROM ({PARSED_CAPTURES})")
    ]
    assert_same_rows(graphs.seed_hop_distances(spark, data_dir), expected)


def test_distances_through_crawler_trap_use_few_queries(spark, monkeypatch):
    rng = random.Random(0)
    arcs = (
        make_path_graph("day", 500)
        | plain.reverse_arcs(make_path_graph("day", 500))
        | {(f"day{i}", "home") for i in range(500)}
    )
    arcs |= {("home", "day0"), ("home", "home")} | make_path_graph("page", 200)
    arcs |= {
        (f"page{rng.randrange(200)}", f"page{rng.randrange(200)}") for _ in range(4)
    }
    calls, original_advance = [], paths.advance
    monkeypatch.setattr(
        paths, "advance", lambda *args: calls.append(1) or original_advance(*args)
    )

    origins = spark.createDataFrame(
        [("home", "home"), ("page0", "page0")], "node string, origin string"
    )
    adjacency = plain.successors(arcs)
    expected = [
        (*entry, origin)
        for origin in ("home", "page0")
        for entry in plain.bfs_distances(adjacency, origin).items()
    ]
    assert_same_rows(
        paths.nearest_origins(origins, materialize_arcs(spark, arcs)), expected
    )
    assert len(calls) <= 8


@pytest.mark.parametrize("crawl", ["sample_dir", "odd_dir"])
def test_redirect_chains(spark, crawl, request):
    data_dir = request.getfixturevalue(crawl)
    latest_sql = f"FROM ({VALID_FETCHES} AND outlinks IS NOT NULL) QUALIFY date = max(date) OVER (PARTITION BY url)"
    redirects_sql = f"FROM ({latest_sql}) WHERE code IN ('301', '302', '303', '307', '308') AND outlinks[1].url != ''"
    targets = dict(
        sql_rows(
            data_dir, f"SELECT url, min(outlinks[1].url) {redirects_sql} GROUP BY url"
        )
    )
    captured_urls = {
        url
        for [url] in sql_rows(
            data_dir, "SELECT url FROM captures WHERE error_message IS NULL"
        )
    }

    def follow_redirects(url):
        for hops in range(1, len(targets) + 1):
            if (url := targets[url]) not in targets:
                return url, hops, "resolved" if url in captured_urls else "uncaptured"
        return None, None, "loop"

    assert targets
    assert_same_rows(
        graphs.redirect_chains(spark, data_dir),
        [(url, *follow_redirects(url)) for url in targets],
    )


def test_resolve_pointers_handles_long_chains_and_cycles(spark):
    cyclic_arcs = make_path_graph("loop", 10) | {("loop9", "loop6"), ("self", "self")}
    actual = paths.resolve_pointers(
        materialize_arcs(spark, make_path_graph("p", 100) | cyclic_arcs).toDF(
            "node", "target"
        )
    )
    expected_resolved = [(f"p{i}", "p99", 99 - i) for i in range(99)]
    assert_same_rows(
        actual, expected_resolved + [(node, None, None) for node, _ in cyclic_arcs]
    )
