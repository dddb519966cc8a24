"""Test the build stages on twelve captures against hand-computed results."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from crawlframe.operators.boosts import capture_boosts, fill_missing_counts, with_boost
from crawlframe.operators.captures import parsed_captures
from crawlframe.operators.dedup import (
    dedup_captures,
    get_latest_documents,
    truncate_text,
)
from crawlframe.operators.index import index_documents
from crawlframe.operators.inlinks import get_capture_inlinks, compute_inlink_counts
from crawlframe.operators.links import link_graph
from crawlframe.sources.tables import read_input
from tests.support.compare import assert_same_rows, rows
from tests.support.crawls import RULES, make_capture, make_edge_case_captures, table

A = "http://a.com/1"
B = "http://b.co.uk/"
T = "http://t.org/"
IP = "http://10.0.0.1/"
IGNORED_LINKS = [
    "http://a.com/2",
    "http://www.a.com/3",
    "mailto:x@t.org",
    "/rel",
    "http:///x",
]

CAPTURES = [
    make_capture(A, "dA", "2001", [T, T, *IGNORED_LINKS], title="old", content="aa"),
    make_capture(A, "dA", "2002"),
    make_capture(A, "dA", "2002", content=""),
    make_capture(B, "dA", "2003", [T, "HTTP://t.org/"], title="new", content="aa"),
    make_capture(A, "dB", "2004", [T, B], title="v2", content="bb"),
    make_capture(T, "dT", "2001", title="top", content="tt"),
    make_capture("http://www.t.org/z", "dT", "2005"),
    make_capture(IP, "dI", "", [T], title="ip", content="ii"),
    make_capture(T, "dO", "2006"),
    make_capture(
        "http://e.net/",
        "dE",
        "2001",
        [T],
        title="err",
        content="ee",
        error_message="boom",
    ),
    make_capture("dns:a.com", "dD", "2001", [T], title="dns", content="dd"),
    make_capture("http://n.net/", None, "2001", title="nod", content="nn"),
]


@pytest.fixture(scope="module")
def captures(spark):
    return table(spark, "captures", CAPTURES)


def compute_boosts(captures):
    return capture_boosts(
        get_capture_inlinks(
            parsed_captures(captures, RULES),
            compute_inlink_counts(link_graph(captures, RULES)),
        )
    )


def test_link_graph(captures):
    edges_df = link_graph(captures, RULES).select("src", "dest")
    assert_same_rows(edges_df, [(A, T), (A, B), (B, T), (B, "HTTP://t.org/"), (IP, T)])


def test_inlink_counts(captures):
    counts = compute_inlink_counts(link_graph(captures, RULES))
    assert dict(rows(counts.pages)) == {T: 3, "HTTP://t.org/": 1, B: 1}
    assert dict(rows(counts.domains)) == {"t.org": 3, "b.co.uk": 1}


def test_boosts(captures):
    expected = [
        (T, "dT", 1.286273),
        (T, "dO", 1.286273),
        ("http://www.t.org/z", "dT", 1.047712),
    ]
    assert_same_rows(compute_boosts(captures), expected, tolerance=1e-6)


def test_index_documents(captures):
    documents_df = index_documents(
        dedup_captures(captures), compute_boosts(captures), "all"
    )
    expected = [
        ("dns:a.com dD", "dns", ["2001"], 1.0),
        (f"{A} dA", "new", ["2001", "2002"], 1.0),
        (f"{A} dB", "v2", ["2004"], 1.0),
        (f"{B} dA", "new", ["2003"], 1.0),
        ("http://e.net/ dE", "err", ["2001"], 1.0),
        (f"{T} dT", "top", ["2001"], 1.286273),
        ("http://www.t.org/z dT", "top", ["2005"], 1.047712),
    ]
    assert_same_rows(
        documents_df.select("key", "title", "dates", "boost"), expected, tolerance=1e-6
    )


def test_boost_formula(spark):
    expected_boosts = {
        (None, None): 1.0,
        (1, 1): 1.0,
        (0, 0): 1.0,
        (10, 1): 1.5,
        (None, 10): 1.1,
        (10**10, 1000): 6.3,
    }
    counts_df = spark.createDataFrame(
        list(expected_boosts), "page_inlink_count bigint, domain_inlink_count int"
    )
    assert [
        row.boost for row in with_boost(fill_missing_counts(counts_df)).collect()
    ] == pytest.approx(list(expected_boosts.values()))


def test_latest_documents_prefer_populated_then_empty_then_null_dates(spark):
    dates_by_digest = {"real": [None, "", "2001"], "empty": [None, ""], "none": [None]}
    documents = [
        make_capture(A, digest, date, content="x")
        for digest, dates in dates_by_digest.items()
        for date in dates
    ]
    latest_df = get_latest_documents(table(spark, "captures", documents)).select(
        "digest", "date"
    )
    assert dict(rows(latest_df)) == {"real": "2001", "empty": "", "none": None}


def test_text_is_truncated_at_code_point_boundaries(spark):
    texts_df = spark.createDataFrame(
        [("a🌿🌿", None), ("a", "ab")], "content string, boiled string"
    )
    assert rows(truncate_text(texts_df, 2)) == [("a", "ab"), ("a🌿", None)]


def test_index_is_independent_of_row_order_partitioning_and_duplicates(spark):
    rng = random.Random(2)
    captures = make_edge_case_captures(rng)

    def build_index(captures_df):
        return index_documents(
            dedup_captures(captures_df), compute_boosts(captures_df), "all"
        )

    shuffled_df = table(
        spark, "captures", rng.sample(captures * 2, 2 * len(captures))
    ).repartition(7)
    assert_same_rows(
        build_index(shuffled_df),
        build_index(table(spark, "captures", captures)),
        tolerance=0,
    )


def test_missing_columns_read_as_null(spark, tmp_path):
    pq.write_table(
        pa.table({"url": [A], "unknown": [1]}), tmp_path / "captures.parquet"
    )
    assert rows(
        parsed_captures(read_input(spark, str(tmp_path), "captures"), RULES)
    ) == [(A, None, "a.com", "a.com")]
