"""Compare approximate queries and samples against exact results."""

from collections import Counter

import pytest

from crawlframe.queries import estimates, reports
from crawlframe.queries.reports_sql import VALID_FETCHES
from crawlframe.queries.stages_sql import (
    BYTE_LENGTH,
    INLINK_COUNTS,
    LINK_GRAPH,
    MEDIA_TYPE,
    URL_HOSTS,
    VALID_DATE,
    WEB_LINKS,
)
from crawlframe.reports.estimates import approx_heavy_link_targets, approx_inlink_counts
from crawlframe.reports.holdings import review_sample
from crawlframe.reports.known_digests import with_maybe_known, write_digest_filter
from crawlframe.sources.datasets import Dataset
from crawlframe.sources.tables import read_input
from tests.support import plain_graphs
from tests.support.compare import rows, sql_rows
from tests.support.crawls import RULES


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def make_linking_captures(spark, num_pages, target_expr):
    return spark.range(num_pages).selectExpr(
        "concat('http://site', id, '.com/') AS url",
        "string(NULL) AS error_message",
        f"array(struct(concat('http://', {target_expr}, '.org/') AS url)) AS outlinks",
    )


def test_inlink_counts(spark, data_dir):
    approx = {
        (level, target): num
        for level, target, num in rows(estimates.approx_inlink_counts(spark, data_dir))
    }
    exact = {
        (level, target): num for level, target, num in sql_rows(data_dir, INLINK_COUNTS)
    }
    assert approx == pytest.approx(exact, rel=0.05)


def test_inlink_counts_when_cardinality_exceeds_sketch_size(spark):
    approx = rows(
        approx_inlink_counts(make_linking_captures(spark, 200_000, "'hot'"), RULES)
    )
    assert [estimate for *_, estimate in approx] == pytest.approx(
        [200_000] * 2, rel=0.03
    )


def test_collection_sizes(spark, data_dir):
    query = f"""SELECT collection, if({VALID_DATE}, left(date, 4), 'unknown') AS year, count(*),
                       count(DISTINCT url), count(DISTINCT digest), count(DISTINCT host)
                FROM captures LEFT JOIN ({URL_HOSTS}) USING (url)
                WHERE error_message IS NULL GROUP BY CUBE (collection, year)"""
    sizes = rows(estimates.approx_collection_sizes(spark, data_dir))
    for actual, expected in zip(sizes, sql_rows(data_dir, query), strict=True):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.02)


def test_length_quantiles(spark, data_dir):
    query = f"""SELECT coalesce({MEDIA_TYPE}, 'unknown'), list({BYTE_LENGTH})
                FROM captures WHERE {BYTE_LENGTH} >= 0 GROUP BY 1"""
    approx = rows(estimates.approx_length_quantiles(spark, data_dir))
    lengths_by_type = dict(sql_rows(data_dir, query))
    assert [media_type for media_type, *_ in approx] == list(lengths_by_type)
    for media_type, count, *quantiles, max_length, oversized_count in approx:
        lengths = lengths_by_type[media_type]
        assert (count, max_length, oversized_count) == (
            len(lengths),
            max(lengths),
            sum(n > 10**7 for n in lengths),
        )
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert value in lengths
            assert sum(n < value for n in lengths) <= (probability + 0.002) * count + 1
            assert sum(n <= value for n in lengths) >= (probability - 0.002) * count - 1


def test_heavy_link_targets(spark, data_dir):
    exact = Counter(
        dict(
            sql_rows(
                data_dir, f"SELECT dest_host, count(*) FROM ({WEB_LINKS}) GROUP BY 1"
            )
        )
    )
    heavy_hitters = rows(estimates.approx_heavy_link_targets(spark, data_dir))
    total = exact.total()
    assert {host for host, *_ in heavy_hitters} >= {
        host for host in exact if exact[host] >= 0.002 * total
    }
    for host, estimate, total_links in heavy_hitters:
        assert (
            total_links == total
            and exact[host] >= 0.001 * total
            and abs(estimate - exact[host]) <= 0.001 * total
        )


def test_heavy_link_targets_with_more_hosts_than_counters(spark):
    target_expr = "CASE WHEN id % 500 = 0 THEN 'heavy' WHEN id % 1001 = 1 THEN 'light' ELSE string(id) END"
    [(host, estimate, total)] = rows(
        approx_heavy_link_targets(make_linking_captures(spark, 300_000, target_expr))
    )
    assert (host, total) == ("heavy.org", 300_000) and abs(estimate - 600) <= 150


def test_known_digests(spark, data_dir):
    query = """SELECT digest, count(*), (digest IN (SELECT digest FROM captures WHERE content != '')) IS TRUE
               FROM archive_records WHERE digest IS NOT NULL GROUP BY digest"""
    pairs = list(
        zip(
            rows(estimates.approx_known_digests(spark, data_dir)),
            sql_rows(data_dir, query),
            strict=True,
        )
    )
    assert all(
        actual[:2] == expected[:2] and actual[2] >= expected[2]
        for actual, expected in pairs
    )
    assert sum(actual != expected for actual, expected in pairs) <= 3


def test_digest_filter_is_compact_with_low_false_positive_rate(spark, tmp_path):
    digests = spark.range(400_000).selectExpr(
        "sha1(string(id)) AS digest", "if(id < 200000, 'text', '') AS content"
    )
    write_digest_filter(digests, Dataset(spark, str(tmp_path)))
    flagged_digests = with_maybe_known(digests, Dataset(spark, str(tmp_path)))
    positive_counts = dict(
        rows(flagged_digests.filter("maybe_known").groupBy("content").count())
    )
    assert positive_counts["text"] == 200_000 and positive_counts[""] < 0.005 * 200_000
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 3 * 200_000
    )


def test_domain_reach(spark, data_dir):
    edges = set(
        sql_rows(data_dir, f"SELECT src_domain, dest_domain FROM ({LINK_GRAPH})")
    )
    approx = rows(estimates.approx_domain_reach(spark, data_dir))
    predecessors = plain_graphs.successors(plain_graphs.reverse_arcs(edges))
    assert [domain for domain, *_ in approx] == plain_graphs.nodes(edges)
    for domain, *reach in approx:
        distances = plain_graphs.bfs_distances(predecessors, domain).values()
        exact = [
            sum(0 < distance <= hops for distance in distances) for hops in (1, 2, 3)
        ]
        assert reach == pytest.approx(exact, rel=0.05)


def test_review_sample(spark, odd_dir):
    eligible_sql = f"{VALID_FETCHES} AND digest IS NOT NULL"
    members = sql_rows(
        odd_dir,
        f"SELECT DISTINCT collection, left(date, 4)::INT, url, digest {eligible_sql}",
    )
    populations = Counter(member[:2] for member in members)
    sample = rows(reports.review_sample(spark, odd_dir))
    sizes = Counter(member[:2] for member in {row[:4] for row in sample} & set(members))
    assert sizes == {
        stratum: min(size, 20) for stratum, size in populations.items()
    } and sizes.total() == len(sample)
    assert all(
        row[4:] == (populations[row[:2]], populations[row[:2]] / sizes[row[:2]])
        for row in sample
    )

    captures = read_input(spark, odd_dir, "captures")
    assert (
        rows(
            review_sample(
                captures.union(captures.filter("code = '200'")).repartition(5)
            )
        )
        == sample
    )
    assert rows(review_sample(captures, seed=1)) != sample
