"""Test reports and search on a few synthetic captures against hand-computed results."""

from math import log2

from crawlframe.reports.history import (
    broken_links,
    collection_snapshot,
    url_version_history,
)
from crawlframe.search.corpus import Corpus
from crawlframe.search.matching import phrase_search
from crawlframe.search.ranking import evaluate_search_quality
from tests.support.compare import assert_same_rows, rows
from tests.support.crawls import make_capture, table

A, B, C, D = (f"http://{site}.com/" for site in "abcd")
JAN, FEB, MAR, APR = (f"20200{month}01000000" for month in range(1, 5))


def make_search_requests(spark, *query_texts):
    return table(
        spark,
        "search_requests",
        [{"request_id": n, "query_text": text} for n, text in enumerate(query_texts)],
    )


def test_broken_links(spark):
    fetches = [
        (A, JAN, "404"),
        (A, FEB, "200"),
        (A, MAR, "500"),
        (A, APR, "404"),
        (A, "2021", "200"),
    ]
    fetches += [(B, APR, "404"), (B, APR, "200"), (D, APR, "404")]
    captures = [
        make_capture(url, "d", date, code=code, links=[url])
        for url, date, code in fetches
    ]
    captures += [
        make_capture(C, "c", JAN, links=[A, A, B]),
        make_capture(C, "c2", FEB, links=[A]),
    ]
    captures += [make_capture(A + "x", "x", links=[A])]
    assert rows(broken_links(table(spark, "captures", captures))) == [
        (A, "404", APR, MAR, 2)
    ]


def test_url_version_history(spark):
    fetches = [
        ("x", JAN),
        ("x", JAN),
        ("x", FEB),
        ("z", FEB),
        ("y", MAR),
        ("x", APR),
        ("w", "20200230000000"),
    ]
    assert rows(
        url_version_history(
            table(spark, "captures", [make_capture(A, *fetch) for fetch in fetches])
        )
    ) == [
        (A, 1, "x", JAN, FEB, 2, MAR),
        (A, 2, "y", MAR, MAR, 1, APR),
        (A, 3, "x", APR, APR, 1, None),
    ]


def test_collection_snapshot(spark):
    captures = [
        make_capture(A, "x", JAN, code="200", title="then", content="old"),
        make_capture(A, "x", APR, code="200", title="later", content="new"),
        make_capture(B, "x", MAR, code="304"),
        make_capture(B, "y", MAR, code="200", content="loses the tie"),
        make_capture(C, "orphan", FEB),
        make_capture(D, "x", FEB, content="failed", error_message=""),
    ]
    assert rows(collection_snapshot(table(spark, "captures", captures), at=MAR)) == [
        (A, JAN, "x", "200", "then", "old"),
        (B, MAR, "x", "304", "then", "old"),
        (C, FEB, "orphan", None, None, None),
    ]


def test_phrase_search(spark):
    captures = [make_capture(A, "x", content="Oh no, NO; no!"), make_capture(B, "x")]
    captures += [make_capture(C, "y", title="no no", content="no oh")]
    actual_df = phrase_search(
        table(spark, "captures", captures),
        make_search_requests(spark, "no no", "no", "NO-oh", None),
    )
    assert rows(actual_df) == [(0, A, "x", 2, 2), (0, B, "x", 2, 2), (2, C, "y", 1, 1)]


def test_search_quality(spark):
    captures_df = table(
        spark,
        "captures",
        [
            make_capture(A, "a", content="fig fig"),
            make_capture(B, "b", content="fig plum"),
        ],
    )
    boosts_df = spark.createDataFrame(
        [(B, "b", 2.0)], "url string, digest string, boost double"
    )
    judgment_rows = [
        (0, A, 0),
        (0, A, 2),
        (0, B, 3),
        (0, C, 0),
        (0, D, None),
        (1, A, 0),
        (9, A, 3),
    ]
    judgments_df = spark.createDataFrame(
        judgment_rows, "request_id bigint, url string, grade int"
    )
    actual_df = evaluate_search_quality(
        Corpus.from_captures(captures_df, boosts_df),
        make_search_requests(spark, "fig", "plum"),
        judgments_df,
    )
    assert_same_rows(
        actual_df,
        [(0, 3, (1 + 3 / log2(3)) / (3 + 1 / log2(3)), 1.0), (1, 1, None, None)],
    )
