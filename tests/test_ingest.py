"""Tests for ingestion from drop folders into the archive store and index. All archives here are synthetic."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from crawlframe.plans.archive_store import ArchiveStore, Parsing
from crawlframe.plans.collection_build import build_collections, leased
from crawlframe.plans.leases import UpdateInProgress
from crawlframe.queries import builds
from crawlframe.queries.crawl import Crawl
from crawlframe.sources import drop_folders
from crawlframe.sources.drop_folders import delivery_path, scan_archives
from crawlframe.streaming.ingest import ingest_archives, ingest_to_index
from tests.support.archive_files import archive, page_record
from tests.support.compare import assert_same_rows, rows
from tests.support.crawls import RULES, make_delivery, write_delivery_file

PAGE = archive(page_record("http://a.com/", "page", "/x"))


def deliver(incoming, *files):
    for file in files:
        path_parts = (
            file["collection"],
            file["name"],
            file["delivered_at"],
            file["delivery_id"],
        )
        write_delivery_file(delivery_path(str(incoming), *path_parts), file)


def test_ingest_deduplicates_by_file_name_across_runs(spark, tmp_path):
    def ingest(*files):
        deliver(tmp_path / "incoming", *files)
        summary = ingest_archives(
            spark, str(tmp_path / "incoming"), str(tmp_path / "store")
        ).summary()
        return rows(summary.select("archive", "delivery_id", "records", "outlinks"))

    # Each file's modification time is more than a year earlier than that of the previous delivery.
    expected_first = [("a b.gz", 1, 1, 1)]
    assert (
        ingest(
            make_delivery(1, "main", "a b.gz", PAGE),
            make_delivery(2, "main", "a b.gz", PAGE * 2),
        )
        == expected_first
    )
    expected_second = [*expected_first, ("empty.gz", 3, 0, 0)]
    assert ingest(make_delivery(3, "main", "empty.gz", b"")) == expected_second
    names = ["a b.gz", "empty.gz", "old.gz", "x.tmp"]
    third_batch = [
        make_delivery(delivery_id, "main", name, PAGE * 3)
        for delivery_id, name in enumerate(names, 4)
    ]
    assert ingest(*third_batch) == [*expected_second, ("old.gz", 6, 3, 3)]


@pytest.mark.parametrize("streamed", [False, True])
def test_each_valid_file_name_is_parsed_once_with_custom_payload_limits(
    spark, tmp_path, streamed
):
    names = [
        "字" * 82 + ".warc.gz",
        "a%20b.warc.gz",
        "a b.warc.gz",
        "_c.warc.gz",
        ".d.warc.gz",
    ]
    (tmp_path / "incoming" / "main").mkdir(parents=True)
    for name in names:
        (tmp_path / "incoming" / "main" / name).write_bytes(PAGE)
    incoming = str(tmp_path / "incoming")
    root = str(tmp_path)
    parse_options = Parsing({"text/html": 9})
    if streamed:
        ingest_archives(spark, incoming, root, parsing=parse_options)
    else:
        catalogue = spark.sql("SELECT 'main' AS collection, true AS noindex")
        build_collections(
            root,
            catalogue,
            scan_archives(spark, incoming),
            RULES,
            parsing=parse_options,
        )
    captures = ArchiveStore.of_collections(spark, root, ["main"]).read("captures")
    assert rows(captures.select("archive", "title")) == [
        (name, "pa") for name in sorted(names)
    ]


def test_streaming_ingest_and_batch_build_share_store_and_leases(
    spark, odd_dir, tmp_path
):
    crawl = Crawl(spark, odd_dir)
    incoming = str(tmp_path / "incoming")
    root = str(tmp_path / "root")
    deliver(incoming, *pq.read_table(f"{odd_dir}/incoming_files.parquet").to_pylist())
    with leased(spark, root, ["main"]), pytest.raises(UpdateInProgress):
        ingest_archives(spark, incoming, root)

    catalogue = crawl.table("crawl_collections")
    options = {
        "earlier_files": crawl.table("stored_files"),
        "earlier_captures": crawl.captures,
        "shards": 2,
    }
    build = ingest_to_index(incoming, root, catalogue, crawl.rules, **options)
    actual = builds.summarize_ingested_documents(
        build,
        ArchiveStore.of_collections(spark, root, ["main", "ü/x"]).read("captures"),
    )
    columns = ["collection", "url", "digest", "title", "boost"]
    assert_same_rows(
        actual.select(*columns),
        builds.build_collection(spark, odd_dir, shards=2).select(*columns),
    )
    new_documents = rows(
        actual.filter("new_rows > 0").select("title", "capture_rows", "new_rows")
    )
    assert new_documents == [
        (title, 1, 1) for title in ("awkward", "elsewhere", "first", "stopped")
    ]

    files_before = set(Path(root, "data").rglob("*"))
    build_collections(
        root, catalogue, scan_archives(spark, incoming), crawl.rules, **options
    )
    assert set(Path(root, "data").rglob("*")) == files_before


def test_incremental_listing_skips_old_deliveries_and_detects_late_arrivals(
    tmp_path, monkeypatch
):
    listed_paths, original_list_folder = [], drop_folders.list_folder
    monkeypatch.setattr(
        drop_folders,
        "list_folder",
        lambda path: listed_paths.append(path) or original_list_folder(path),
    )
    reader, offset = drop_folders.DropFolderReader(str(tmp_path)), {}

    def deliver_and_poll(*deliveries):
        nonlocal offset
        deliver(
            tmp_path,
            *[
                make_delivery(i, "main", f"{i}.gz", PAGE, minute=day * 1440)
                for i, day in deliveries
            ],
        )
        listed_paths.clear()
        files, offset = reader.read(offset)
        return sorted(file[2] for file in files)

    assert deliver_and_poll((1, 0), (2, 1)) == ["1.gz", "2.gz"]
    for day_dir in (tmp_path / "main").iterdir():
        os.utime(day_dir, (1, 1))
    assert deliver_and_poll() == []
    assert deliver_and_poll() == [] and len(listed_paths) == 2
    assert deliver_and_poll((3, 1)) == ["3.gz"] and len(listed_paths) == 4
    assert "4.gz" in deliver_and_poll((4, 0))

    late_file = Path(
        delivery_path(
            str(tmp_path),
            "main",
            "5.gz",
            make_delivery(5, "", "", b"")["delivered_at"],
            5,
        )
    )
    late_file.parent.mkdir()
    os.utime(late_file.parent.parent, (2, 2))
    deliver_and_poll()
    late_file.write_bytes(PAGE)
    assert "5.gz" in deliver_and_poll()
