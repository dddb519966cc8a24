"""Report tests that supplement the SQL comparisons, mainly covering hot-key optimizations."""

import random
from itertools import combinations

import pytest

from crawlframe.reports.estimates import approx_collection_sizes, build_size_summaries
from crawlframe.reports.history import link_lifetimes
from crawlframe.reports.holdings import crawl_report
from crawlframe.reports.mirrors import candidate_pairs, mirror_domains, rank_by_rarity
from crawlframe.reports.quality import validate_captures
from crawlframe.sources.datasets import Dataset
from crawlframe.sources.tables import read_input
from tests.support.compare import assert_same_rows, rows
from tests.support.crawls import RULES, make_capture, table


@pytest.mark.parametrize("similarity, least", [(0.5, 3), (0.8, 1)])
def test_mirror_domains_match_brute_force_jaccard(spark, similarity, least):
    rng = random.Random(0)
    weights = [1 / rank for rank in range(1, 41)]
    digest_sets = {
        f"d{n}": set(rng.choices(range(40), weights, k=rng.randint(1, 20)))
        for n in range(150)
    }
    expected = [
        (
            a,
            b,
            len(digest_sets[a]),
            len(digest_sets[b]),
            overlap,
            overlap / len(digest_sets[a] | digest_sets[b]),
        )
        for a, b in combinations(sorted(digest_sets), 2)
        if (overlap := len(digest_sets[a] & digest_sets[b])) >= least
        and overlap / len(digest_sets[a] | digest_sets[b]) >= similarity
    ]
    domain_digests = [
        (domain, str(digest))
        for domain, digests in digest_sets.items()
        for digest in digests
    ]
    actual_df = mirror_domains(
        spark.createDataFrame(domain_digests, "domain string, digest string"),
        similarity,
        least,
    )
    assert len(expected) > 10
    assert_same_rows(actual_df, expected)


def test_boilerplate_pages_on_every_domain_yield_no_candidate_pairs(spark):
    domain_digests_df = spark.range(3000).selectExpr(
        "string(id) AS domain",
        "explode(array('not found', 'robots', concat('own', id))) AS digest",
    )
    assert candidate_pairs(rank_by_rarity(domain_digests_df), 0.5, 3).isEmpty()


def test_link_lifetimes_count_distinct_dates_across_versions(spark):
    x, y, z = (f"http://{name}.org/" for name in "xyz")
    days = [f"2020010{day}000000" for day in range(1, 6)]
    versions = {
        "large": ([x, y, "http://w.org/"], days[:2]),
        "one": ([x, z], days[:4]),
        "other": ([z], days[1:]),
    }
    captures = [
        make_capture("http://a.com/", digest, day, links)
        for digest, (links, capture_days) in versions.items()
        for day in capture_days
    ]
    assert rows(
        link_lifetimes(table(spark, "captures", captures), RULES).drop("src")
    ) == [
        ("http://w.org/", days[0], days[1], 2, days[2]),
        (x, days[0], days[3], 4, days[4]),
        (y, days[0], days[1], 2, days[2]),
        (z, days[0], days[4], 5, None),
    ]


def test_validation_stores_every_row_once_and_unchanged(spark, odd_dir, tmp_path):
    captures_df = read_input(spark, odd_dir, "captures")
    validate_captures(captures_df, Dataset(spark, str(tmp_path)))
    accepted_df, quarantine_df = map(
        Dataset(spark, str(tmp_path)).read, ["accepted", "quarantine"]
    )
    assert_same_rows(accepted_df.union(quarantine_df.drop("broken_rules")), captures_df)
    assert quarantine_df.filter(
        "isnotnull(error_message) != array_contains(broken_rules, 'parse_error')"
    ).isEmpty()


def test_reports_return_grand_totals_for_empty_input(spark):
    empty_df = table(spark, "captures", [])
    assert rows(crawl_report(empty_df)) == [(None, None, None, 0, 0, 0, 0, 0, 0)]
    assert rows(approx_collection_sizes(build_size_summaries(empty_df))) == [
        (None, None, 0, 0, 0, 0)
    ]
