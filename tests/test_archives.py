"""Tests for splitting, storing and parsing archives. All files are synthetic, and some are deliberately corrupt."""

import gzip
import io
import random
import re
from itertools import accumulate
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from crawlframe.plans import archive_store
from crawlframe.plans.archive_store import ArchiveStore, Parsing, parse_archives
from crawlframe.plans.record_lookup import find_records
from crawlframe.queries import archives
from crawlframe.queries.crawl import Crawl
from crawlframe.sources import warc
from crawlframe.sources.archives import copy_archives, read_archive_records
from crawlframe.sources.datasets import Dataset, read_table
from crawlframe.sources.drop_folders import scan_archives
from crawlframe.sources.folders import from_file_name, to_file_name
from crawlframe.sources.warc import iter_records
from tests.support.archive_files import (
    arc_record,
    archive,
    http_response,
    page_record,
    sha1_digest,
    warc_record,
)
from tests.support.compare import rows
from tests.support.crawls import make_delivery, table
from tests.support.pdf_files import pdf as pdf_file
from tests.support.pdf_files import stream

PAGE = page_record("http://a.com/", "page")


def split(content, limit=None):
    return list(iter_records(io.BytesIO(content), lambda record: limit))


def test_reads_warc_and_arc_records(spark):
    members = [
        archive(record)
        for record in (
            warc_record("", b"software: test", "warcinfo"),
            warc_record(
                "HTTP://é.com/ x",
                http_response(b"chunked body", "Text/HTML; x=y", 404, chunk=5),
            ),
            warc_record("http://a.com/", b"GET / HTTP/1.1\r\n\r\n", "request"),
            warc_record(
                "http://a.com/",
                http_response(b"", code=304),
                "revisit",
                WARC_Payload_Digest="sha1:SAID",
            ),
            warc_record(
                "http://a.com/",
                b"",
                "revisit",
                "2024-01-02T03:04:05+01:00",
                Content_Type="application/http",
            ),
            warc_record("dns:a.com", b"a.com. IN A", Content_Type="text/dns"),
            arc_record("filedesc://old.arc", b"1 0 test"),
            arc_record(
                "http://a.com/old", http_response(b"old", "text/plain"), "no-type"
            ),
        )
    ]
    offsets = [0, *accumulate(map(len, members))]
    date = "20240102030405"
    files = spark.createDataFrame(
        [(7, b"".join(members)), (8, b"")], "id int, content binary"
    )

    def make_response_row(index, url, date, code, content_type, body):
        return (
            7,
            offsets[index],
            "response",
            url,
            date,
            sha1_digest(body),
            code,
            content_type,
            len(body),
            body,
            None,
        )

    assert rows(
        read_archive_records(files, ["id"]).drop("member_bytes", "content_encoding")
    ) == [
        make_response_row(
            1, "HTTP://é.com/ x", date, "404", "Text/HTML; x=y", b"chunked body"
        ),
        (
            7,
            offsets[3],
            "revisit",
            "http://a.com/",
            date,
            "sha1:SAID",
            "304",
            "text/html",
            None,
            None,
            None,
        ),
        (
            7,
            offsets[4],
            "revisit",
            "http://a.com/",
            "20240102020405",
            None,
            None,
            None,
            None,
            None,
            None,
        ),
        make_response_row(5, "dns:a.com", date, None, "text/dns", b"a.com. IN A"),
        make_response_row(
            7, "http://a.com/old", "20190102030405", "200", "text/plain", b"old"
        ),
    ]


@pytest.mark.parametrize(
    "record",
    [
        b"",
        b"lost bytes\r\n\r\n",
        PAGE[:40],
        PAGE[:-20],
        PAGE[:-2],
        warc_record("http://a.com/", b"no status line"),
    ],
    ids=["empty", "no record", "cut header", "cut block", "cut ending", "bad status"],
)
def test_reader_continues_after_malformed_record(record):
    assert [parsed["record_type"] for parsed in split(archive(PAGE, record, PAGE))] == [
        "response",
        "error",
        "response",
    ]


@pytest.mark.parametrize(
    "rest",
    [
        archive(PAGE)[:-3],
        archive(PAGE)[:-8] + bytes(8) + archive(PAGE),
        b"not gzip" + archive(PAGE),
        b"\x1f",
    ],
    ids=["cut off", "bad checksum", "not gzip", "one byte"],
)
def test_reader_stops_at_corrupt_gzip_member(rest):
    good, bad = split(archive(PAGE) + rest)
    assert (good["record_type"], bad["record_type"], bad["member_offset"]) == (
        "response",
        "error",
        len(archive(PAGE)),
    )


@given(st.data())
def test_corrupt_record_never_raises(data):
    record = bytearray(
        data.draw(
            st.sampled_from(
                [PAGE, arc_record("http://a.com/", http_response(b"body", chunk=3))]
            )
        )
    )
    start = data.draw(st.integers(0, len(record)))
    record[start : start + data.draw(st.integers(0, 9))] = data.draw(
        st.binary(max_size=9)
    )
    assert (
        split(gzip.compress(bytes(record)) + archive(PAGE))[-1]["url"]
        == "http://a.com/"
    )


def test_multiple_records_in_one_gzip_member_yield_error_record():
    concatenated = warc_record("", b"software: test", "warcinfo") + PAGE * 3
    error, padded = split(archive(concatenated, PAGE + b"\r\n"))
    assert (
        "more than one record" in error["error_message"]
        and padded["record_type"] == "response"
    )


def test_oversized_header_or_body_yields_error_instead_of_truncating(monkeypatch):
    monkeypatch.setattr(warc, "MAX_PAYLOAD", 10)
    long_header = warc_record("http://a.com/", http_response(b""), Note="x" * (1 << 24))
    header_error, body_error = split(archive(long_header, PAGE))
    assert "header line exceeds" in header_error["error_message"]
    assert (
        "does not fit" in body_error["error_message"]
        and "payload" not in body_error
        and body_error["length"] > 10
    )
    assert split(archive(PAGE), limit=7)[0]["payload"] == b"<title>"


@pytest.mark.parametrize("as_sent", [False, True])
def test_as_sent_option_decompresses_body_and_strips_url_brackets(spark, as_sent):
    block = http_response(
        gzip.compress(b"0123456789"), "text/plain\r\nContent-Encoding: gzip"
    )
    file = "main", "a.gz", archive(warc_record("<http://a.com/>", block))
    files = spark.createDataFrame(
        [file], "collection string, name string, content binary"
    )
    captures = parse_archives(
        files, Parsing({"text/plain": 4}, as_sent=as_sent)
    ).select("url", "code", "content")
    assert rows(captures) == [
        ("http://a.com/", "200", "0123") if as_sent else ("<http://a.com/>", None, None)
    ]


def test_stored_records_include_payloads(spark, odd_dir, tmp_path):
    archives.read_archive_records(spark, odd_dir, str(tmp_path))
    responses = rows(
        read_table(spark, str(tmp_path))
        .filter("record_type = 'response'")
        .select("length", "payload")
    )
    assert responses and all(length == len(body) > 0 for length, body in responses)


def test_record_lookup_index_is_sorted_with_valid_byte_ranges(
    spark, sample_dir, tmp_path
):
    entries = (
        archives.record_lookup_index(spark, sample_dir, str(tmp_path))
        .orderBy("collection", "position")
        .collect()
    )
    dataset = Dataset(spark, str(tmp_path))
    expected = []
    for collection, name, path in rows(
        dataset.read("admitted").select("collection", "name", "path")
    ):
        content = Path(path.removeprefix("file:")).read_bytes()
        for record in split(content):
            if parts := re.match(
                r"\w+://(?:[^/?#]*@)?(\[.*?\]|[^/?#:]+)[^/?#]*([^#]*)",
                record.get("url") or "",
            ):
                start = record["member_offset"]
                size = record["member_bytes"]
                assert split(content[start : start + size]) == [
                    {**record, "member_offset": 0}
                ]
                url_key = (
                    ",".join(reversed(parts[1].lower().split("."))) + ")" + parts[2]
                )
                expected.append(
                    (collection, url_key, record["date"], name, start, size)
                )
    actual = [
        (e.collection, e.url_key, e.date, e.archive, e.member_offset, e.member_bytes)
        for e in entries
    ]
    assert actual == rows(expected)
    for previous, entry in zip([None, *entries], entries):
        assert entry.position == (
            previous.position + 1
            if previous and previous.collection == entry.collection
            else 1
        )
    assert (
        entries[5]
        in find_records(dataset, entries[5].collection, entries[5].url).collect()
    )


def test_limit_truncates_payload_but_preserves_length_and_digest():
    body = random.Random(0).randbytes(3_000_000)
    large, page = split(
        archive(
            warc_record("http://a.com/", http_response(body, chunk=1_200_000)), PAGE
        ),
        1_500_000,
    )
    assert (large["payload"], large["length"], large["digest"]) == (
        body[:1_500_000],
        len(body),
        sha1_digest(body),
    )
    assert page["code"] == "200"


@pytest.mark.parametrize("pdf", [False, True])
def test_parsing_truncates_plain_text_and_optionally_extracts_pdf_text(spark, pdf):
    bodies = dict.fromkeys(["text/html", "text/plain"], b"0123456789")
    bodies["application/pdf"] = pdf_file(stream(b"BT /F1 9 Tf (shown) Tj ET"))
    content = archive(
        *[
            warc_record("http://a.com/", http_response(body, mime))
            for mime, body in bodies.items()
        ]
    )
    files = spark.createDataFrame(
        [("main", "a.gz", content)], "collection string, name string, content binary"
    )
    assert rows(
        parse_archives(files, Parsing({"text/plain": 4}, pdf)).select(
            "type", "length", "content"
        )
    ) == [
        (
            "application/pdf",
            str(len(bodies["application/pdf"])),
            "shown" if pdf else None,
        ),
        ("text/html", "10", "0123456789"),
        ("text/plain", "10", "0123"),
    ]


@given(st.text() | st.text(min_size=100))
def test_encoded_file_names_are_unique_safe_and_not_hidden(name):
    file_name = to_file_name(name)
    assert len(file_name) <= 255 and file_name != to_file_name(
        name[:50] + "x" + name[50:]
    )
    assert from_file_name(file_name) == name or len(name.encode()) > 66
    assert (
        file_name
        and file_name[0] not in "._"
        and not set(file_name) & set("/:*?[]{}\\")
    )


def test_scan_archives_lists_gz_files_in_drop_folders(spark, tmp_path):
    files = {
        "main/a.warc.gz": b"12",
        "main/b.arc.gz": b"",
        "main/c.GZ": b"1",
        "x/y/d.gz": b"1",
        "e.gz": b"1",
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
    deliveries = scan_archives(spark, str(tmp_path)).filter(
        "delivered_at = modified_at"
    )
    assert rows(deliveries.select("collection", "name", "size_bytes", "format")) == [
        ("main", "a.warc.gz", 2, "warc"),
        ("main", "b.arc.gz", 0, "arc"),
        ("x", "d.gz", 1, "other"),
    ]


def test_admission_keeps_first_delivery_and_is_idempotent(spark, odd_dir, tmp_path):
    archives.admit_archives(spark, odd_dir, str(tmp_path))
    stored_paths = {
        str(path.relative_to(tmp_path / "archives")): path
        for path in (tmp_path / "archives").glob("*/*")
    }
    assert len(stored_paths) == 7
    assert b"<title>first" in gzip.decompress(
        stored_paths["main/new.warc.gz"].read_bytes()
    )
    assert stored_paths["main/empty.arc.gz"].read_bytes() == b""

    second_run = archives.admit_archives(spark, odd_dir, str(tmp_path))
    assert rows(second_run.select("outcome").distinct()) == [
        ("already_stored",),
        ("ignored",),
    ]
    assert Dataset(spark, str(tmp_path)).version == 1


def test_copy_does_not_overwrite_stored_archive(spark, tmp_path):
    for content in (b"first", b"second"):
        files = spark.createDataFrame(
            [("main", "a.gz", content)],
            "collection string, name string, content binary",
        )
        assert copy_archives(files, str(tmp_path)).count() == 1
    assert {path.name: path.read_bytes() for path in (tmp_path / "main").iterdir()} == {
        "a.gz": b"first"
    }


def test_pending_archives_are_parsed_once(spark, odd_dir, tmp_path):
    columns = ["collection", "archive", "title", "outlink_count", "failed"]
    first_run = archives.parse_archives(spark, odd_dir, str(tmp_path))
    assert rows(first_run.select(*columns)) == [
        ("dark", "new.warc.gz", "dark", 2, False),
        ("main", "_a b:c%20/../é*.gz", "awkward", 2, False),
        ("main", "_a b:c%20/../é*.gz", None, 0, True),
        ("main", "new.warc.gz", "first", 2, False),
        ("main", "stopped.warc.gz", "stopped", 2, False),
        ("unlisted", "new.warc.gz", "unlisted", 2, False),
        ("ü/x", "new.warc.gz", "elsewhere", 2, False),
    ]
    assert rows(archives.parse_archives(spark, odd_dir, str(tmp_path))) == rows(
        first_run
    )


def test_archive_stays_pending_until_captures_are_committed(spark, odd_dir, tmp_path):
    store = ArchiveStore.inside(Dataset(spark, str(tmp_path)))
    store.admit(Crawl(spark, odd_dir).deliveries.filter("collection = 'dark'"))
    archive_path = Path(tmp_path, "archives", "dark", "new.warc.gz")
    moved_path = archive_path.rename(tmp_path / "away")
    with pytest.raises(Exception, match="FileNotFoundError"):
        store.parse_pending()
    moved_path.rename(archive_path)
    assert ArchiveStore.inside(Dataset(spark, str(tmp_path))).parse_pending() == 1


def test_backlog_is_committed_in_batches(spark, odd_dir, tmp_path, monkeypatch):
    store = ArchiveStore.inside(Dataset(spark, str(tmp_path)))
    store.admit(Crawl(spark, odd_dir).deliveries)
    admitted = rows(store.read("admitted").select("collection", "name", "size_bytes"))
    monkeypatch.setattr(
        archive_store, "BYTES_PER_INSTALMENT", sum(size for *_, size in admitted)
    )
    store.parse_pending()
    assert len(store.dataset.folders("captures")) == 2
    expected = [
        (collection, name, 1 if size else 0) for collection, name, size in admitted
    ]
    assert (
        rows(store.summary().select("collection", "archive", "documents")) == expected
    )


def test_large_archive_is_split_across_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archive_store, "LEAST_BYTES_PER_TASK", 1000)
    files = [
        make_delivery(1, "main", "huge.gz", archive(PAGE) * 400),
        make_delivery(2, "main", "small.gz", archive(PAGE)),
    ]
    store = ArchiveStore.inside(Dataset(spark, str(tmp_path)))
    store.admit(
        table(spark, "incoming_files", files).selectExpr(
            "*", "bigint(length(content)) AS size_bytes"
        )
    )
    store.parse_pending()
    records_per_task = [
        count
        for _, count in rows(
            store.read("captures").groupBy("_metadata.file_name").count()
        )
    ]
    assert sum(records_per_task) == 401 and max(records_per_task) < 150


def test_declared_digests_match_sample_payloads(spark, sample_dir):
    records = read_archive_records(Crawl(spark, sample_dir).deliveries, []).filter(
        "record_type = 'response'"
    )
    responses = rows(records.select("digest", "length", "payload"))
    assert len(responses) > 100
    assert all(
        (digest, length) == (sha1_digest(body), len(body))
        for digest, length, body in responses
    )
