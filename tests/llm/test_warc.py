import gzip
import hashlib
from datetime import UTC, datetime
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException

from crawlframe.llm.capture_index import (
    build_capture_histories,
    merge_capture_index,
    merge_runs,
    url_key,
)
from crawlframe.llm.queries import archived_pages
from crawlframe.llm.queries_sql import ARCHIVED_RECORDS
from crawlframe.llm.warc_files import read_warc, write_warc
from crawlframe.scaling.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    query_corpus,
    table,
)
from tests.support.compare import assert_same_rows, rows


def test_archived_sample_matches_sql(spark, sample_dir):
    expected = query_corpus(sample_dir, ARCHIVED_RECORDS)
    actual = archived_pages(spark, sample_dir).toArrow()
    assert_same_rows(actual.select(expected.column_names), expected)
    positions, keys = zip(*rows(actual.select(["position", "url_key"])))
    assert positions == tuple(range(1, len(expected) + 1)) and list(keys) == sorted(
        keys
    )


def test_edge_case_pages_round_trip(spark, tmp_path):
    # A synthetic URL and page body that mimic WARC record framing.
    spoofed_page = (
        "http://a.example/é \r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
    )
    pages = [(page_id, None, html) for page_id, html in enumerate(EDGE_CASE_TEXTS)] + [
        (10, *spoofed_page)
    ]
    pages += [(page_id, "", "é" * 50) for page_id in (23, 21, 21, 22, None)]
    pages += [(30, "u", "s" * 99), (31, "u", "s" * 99)]
    files_df = write_warc(
        with_conflicting_columns(table(spark, "pages", pages)),
        str(tmp_path),
        file_bytes=1000,
    )
    records = read_warc(files_df).collect()

    def build_expected_row(page_id, html):
        payload = (html or "").encode()
        is_revisit = page_id in (22, 23)
        record_fields = (
            ("revisit", 21, None) if is_revisit else ("response", None, payload)
        )
        return (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            *record_fields,
        )

    actual = [
        (
            r.page_id,
            r.payload_bytes,
            r.payload_digest,
            r.record_type,
            r.refers_to,
            r.payload,
        )
        for r in records
    ]
    assert rows(actual) == rows(
        build_expected_row(page_id, html) for page_id, _, html in pages
    )
    assert files_df.count() > 3
    raw_records = {
        r.page_id: gzip.decompress(
            Path(r.path).read_bytes()[r.offset :][: r.length]
        ).decode()
        for r in records
    }
    assert all(
        record.startswith("WARC/1.1\r\n") and record.endswith("\r\n\r\n")
        for record in raw_records.values()
    )
    assert (
        raw_records[21].splitlines()[2].replace("Record-ID", "Refers-To")
        in raw_records[23]
    )


def test_writes_utc_dates_and_detects_truncated_files(spark, tmp_path):
    page = (1, "http://a.example/", "x", datetime(2020, 7, 1, 2, 3, 4, 500, UTC))
    pages_df = spark.createDataFrame(
        [page], "page_id bigint, url string, html string, seen timestamp"
    )
    files_df = write_warc(pages_df, str(tmp_path), fetched_at="seen")
    assert rows(read_warc(files_df).select("date")) == [("2020-07-01T02:03:04Z",)]
    warc_path = Path(files_df.first().path)
    warc_path.write_bytes(warc_path.read_bytes()[:-5])
    with pytest.raises(PythonException, match="ends within"):
        read_warc(files_df).collect()


def test_empty_input_yields_empty_index(spark, tmp_path):
    assert (
        merge_capture_index(
            read_warc(write_warc(table(spark, "pages", []), str(tmp_path)))
        ).collect()
        == []
    )


@given(st.lists(st.lists(st.text("ab", max_size=3)).map(sorted), max_size=11))
def test_loser_tree_merges_sorted_runs(runs):
    assert list(merge_runs([iter(run) for run in runs])) == sorted(
        line for run in runs for line in run
    )


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "HTTPS://user@WWW.Blog.Example.org:8080/A b?q=1#top": "org,example,blog)/A%20b?q=1",
        "http://example.org": "org,example)/",
        "dns:example.org": "dns:example.org",
        None: "",
    }
    urls_df = spark.createDataFrame([(url,) for url in expected_keys], "url string")
    assert dict(urls_df.select("url", url_key("url")).collect()) == expected_keys


def test_merge_sorts_skewed_url_across_partitions(spark, chance):
    dates = [None, *[f"{year}-01" for year in range(2010, 2030)]]
    captures = [
        (
            f"http://h.example/{max(0, chance.randrange(-150, 150))}",
            chance.choice(dates),
        )
        for _ in range(1500)
    ]
    records = [(*capture, i) for i, capture in enumerate(captures)] * 2
    index_df = merge_capture_index(
        spark.createDataFrame(records, "url string, date string, id int"), page_lines=3
    )
    merged = index_df.selectExpr(
        "position", "capture.*", "spark_partition_id() AS task"
    ).collect()
    assert [row.position for row in merged] == list(range(1, 3001))
    assert [(row.url, row.date) for row in merged] == sorted(
        captures * 2, key=lambda pair: (pair[0], pair[1] or "")
    )
    hot_key_rows = [row for row in merged if row.url.endswith("/0")]
    assert len({row.task for row in hot_key_rows}) > 1
    history_df = build_capture_histories(materialize(index_df)).filter(
        "url_key = 'example,h)/0'"
    )
    assert rows(history_df.select("capture_number", "captures")) == [
        (i + 1, len(hot_key_rows)) for i in range(len(hot_key_rows))
    ]
