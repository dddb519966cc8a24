"""Tests for end-to-end builds, build restarts and the stored index, using synthetic captures."""

import shutil
from collections import Counter
from pathlib import Path

import pytest

from crawlframe.operators.index import (
    build_index_documents_from_captures,
    index_postings,
)
from crawlframe.plans.collection_build import (
    UnknownCollection,
    build_collections,
    leased,
    open_index,
    find_unreferenced_folders,
)
from crawlframe.plans.index_build import STEPS, IndexBuild, StageFailedError
from crawlframe.plans.leases import UpdateInProgress
from crawlframe.plans.sharded_index import write_index
from crawlframe.plans.withdrawals import withdraw_archives
from crawlframe.queries import builds, stages
from crawlframe.queries.crawl import Crawl
from crawlframe.queries.stages_sql import (
    INDEX_DOCUMENTS,
    POSTING_TOTALS,
    substitute_captures,
)
from crawlframe.schemas import INDEX_COLUMNS, to_ddl
from crawlframe.sources.datasets import Dataset
from tests.support.archive_files import archive, page_record
from tests.support.compare import assert_same_rows, rows, sql_rows
from tests.support.crawls import RULES, make_capture, make_delivery, table

ALL_STAGES = [stage.name for step in STEPS for stage in step]
PAGES = [
    make_capture(f"http://{site}.com/", site, links=["http://a.com/"], content=site)
    for site in "abc"
]


@pytest.fixture(scope="module")
def built(spark, odd_dir, tmp_path_factory):
    """Run a full build and return its root directory and indexed rows."""
    root = str(tmp_path_factory.mktemp("build"))
    return root, rows(builds.build_collection(spark, odd_dir, root, shards=2))


def rerun_build(spark, odd_dir, root, deliveries=None, **options):
    crawl = Crawl(spark, odd_dir)
    existing_inputs = {
        "earlier_files": crawl.table("stored_files"),
        "earlier_captures": crawl.captures,
    }
    deliveries = crawl.deliveries if deliveries is None else deliveries
    catalog = crawl.table("crawl_collections")
    return build_collections(
        root, catalog, deliveries, crawl.rules, shards=2, **existing_inputs, **options
    )


def test_registered_collections_are_built_independently(built, odd_dir):
    root, actual = built
    parsed_sql = (
        f"read_parquet('{root}/data/captures/*/*/*.parquet', hive_partitioning = false)"
    )
    assert sql_rows(odd_dir, f"SELECT DISTINCT collection FROM {parsed_sql}") == [
        ("dark",),
        ("main",),
        ("ü/x",),
    ]
    expected = []
    for name in ("main", "ü/x"):
        captures_sql = f"FROM (FROM captures UNION ALL BY NAME FROM {parsed_sql}) WHERE collection = '{name}'"
        columns = (
            "url, digest, title, len(split(dates, ',')), split(dates, ',')[-1], boost"
        )
        expected += sql_rows(
            odd_dir,
            f"SELECT '{name}', {columns} FROM ({substitute_captures(captures_sql, INDEX_DOCUMENTS)})",
        )
    assert_same_rows(actual, expected)


def test_only_collections_with_new_archives_are_rebuilt(
    spark, odd_dir, built, tmp_path
):
    root = shutil.copytree(built[0], str(tmp_path / "copy"))
    files = set(Path(root, "data").rglob("*"))
    assert not any(rerun_build(spark, odd_dir, root).rebuilt.values())
    assert set(Path(root, "data").rglob("*")) == files

    content = archive(page_record("http://l.com/", "late"))
    new_deliveries = table(
        spark, "incoming_files", [make_delivery(20, "new", "late.gz", content)]
    )
    build = rerun_build(
        spark, odd_dir, root, new_deliveries.selectExpr("*", "1L AS size_bytes")
    )
    assert build.rebuilt == dict.fromkeys(ALL_STAGES, ["new"])
    assert rows(
        open_index(spark, root, "new").documents().select("collection", "title")
    ) == [("new", "late")]


def test_build_rejects_unknown_and_leased_collections(spark, odd_dir, tmp_path):
    with pytest.raises(UnknownCollection, match="unlisted"):
        rerun_build(spark, odd_dir, str(tmp_path), names=["main", "unlisted"])
    with leased(spark, str(tmp_path), ["main"]), pytest.raises(UpdateInProgress):
        rerun_build(spark, odd_dir, str(tmp_path))
    with leased(spark, str(tmp_path), ["dark", "main"]):
        assert not (tmp_path / "data").exists()


def test_failed_build_publishes_no_index_and_can_resume(spark, tmp_path):
    [index_stage] = STEPS[-1]

    def write_then_fail(inputs, output):
        index_stage.write(inputs, output)
        raise OSError("failed on purpose")

    build_args = str(tmp_path), ["main"], table(spark, "captures", PAGES), RULES
    with pytest.raises(StageFailedError, match="index failed for main"):
        IndexBuild(
            *build_args, 2, [*STEPS[:-1], [index_stage._replace(write=write_then_fail)]]
        ).run()
    with pytest.raises(UnknownCollection):
        open_index(spark, str(tmp_path), "main")

    def rerun(shards):
        return [
            stage
            for stage, collections in IndexBuild(*build_args, shards)
            .run()
            .rebuilt.items()
            if collections
        ]

    assert rerun(2) == ["index"]
    assert rerun(2) == []
    assert rerun(3) == ["index"]
    unreferenced_counts = Counter(
        folder.split("/")[-3]
        for folder in find_unreferenced_folders(spark, str(tmp_path))
    )
    assert unreferenced_counts == {"index_documents": 2, "index_postings": 2}
    (tmp_path / "data" / "capture_boosts").rename(tmp_path / "mislaid")
    assert rerun(3) == ["capture_boosts", "index"]


@pytest.mark.parametrize("from_files", [False, True])
def test_corrected_capture_triggers_index_rebuild(spark, tmp_path, from_files):
    def run_build(text):
        captures = table(
            spark, "captures", [make_capture("http://a.com/", "d", content=text)]
        )
        if from_files:
            captures.write.parquet(str(tmp_path / "captures"), "overwrite")
            captures = spark.read.parquet(str(tmp_path / "captures"))
        return IndexBuild(str(tmp_path), ["main"], captures, RULES, 1).run()

    run_build("wrnog text")
    corrected_build = run_build("right text")
    assert rows(corrected_build.index.documents().select("content")) == [
        ("right text",)
    ]
    assert {("index_postings", 2, False), ("link_graph", 0, False)} < set(
        rows(corrected_build.summary())
    )
    assert rows(corrected_build.run().summary().select("reused").distinct()) == [
        (True,)
    ]


def test_shard_merge_numbers_documents_sequentially_and_preserves_postings(
    spark, odd_dir
):
    merged = builds.merge_index_shards(spark, odd_dir, shards=7, merged=3)
    columns = "url, digest, title, dates, boost, posting_count, token_count"
    expected_sql = f"SELECT {columns} FROM ({INDEX_DOCUMENTS}) JOIN ({POSTING_TOTALS}) USING (url, digest)"
    assert_same_rows(
        merged.select(columns.split(", ")), sql_rows(odd_dir, expected_sql)
    )
    assert rows(merged.select("source_shard", "shard").distinct()) == [
        (source, source % 3) for source in range(7)
    ]
    doc_ids = rows(merged.select("shard", "doc_number"))
    shard_sizes = Counter(shard for shard, _ in doc_ids)
    assert doc_ids == [
        (shard, doc_number)
        for shard in range(3)
        for doc_number in range(shard_sizes[shard])
    ]


def test_withdrawal_reverts_text_dates_and_links_idempotently(spark, tmp_path):
    retained = [
        make_capture("http://a.com/", "a", "2001", content="older"),
        make_capture("http://r.com/", "b"),
    ]
    referrers = [
        make_capture(f"http://{site}.com/", site, links=["http://a.com/"], content=site)
        for site in "bc"
    ]
    withdrawn = [
        {**row, "archive": "gone"}
        for row in [
            make_capture("http://a.com/", "a", "2002", content="newer"),
            *referrers,
        ]
    ]
    captures = table(spark, "captures", retained + withdrawn)
    boosts = spark.sql("SELECT 'http://a.com/' AS url, 'a' AS digest, 1.2D AS boost")
    index = write_index(
        build_index_documents_from_captures(captures, boosts, "all"),
        Dataset(spark, str(tmp_path)),
        shards=2,
    )
    for _ in range(2):
        withdraw_archives(
            index,
            captures,
            spark.sql("SELECT 'main' AS collection, 'gone' AS archive"),
            RULES,
            "all",
        )
    assert rows(index.documents().select("content", "dates", "boost")) == [
        ("older", ["2001"], 1.0)
    ]
    assert (
        rows(index.postings().select("term")) == [("older",)]
        and index.dataset.version == 2
    )


def test_postings_are_colocated_with_documents_by_shard(spark, odd_dir, tmp_path):
    actual = stages.write_index(spark, odd_dir, str(tmp_path), shards=7)
    totals_sql = f"FROM (SELECT url, digest, boost FROM ({INDEX_DOCUMENTS})) JOIN ({POSTING_TOTALS}) USING (url, digest)"
    assert_same_rows(actual.drop("shard"), sql_rows(odd_dir, totals_sql))
    shard_sizes = Counter(shard for [shard] in rows(actual.select("shard")))
    assert (
        sorted(shard_sizes) == list(range(7))
        and max(shard_sizes.values()) < 2 * shard_sizes.total() / 7
    )

    dataset = Dataset(spark, str(tmp_path))
    documents, postings = (
        spark.read.parquet(f"{dataset.folders(name)[0]}/shard=3")
        for name in dataset.tables
    )
    assert_same_rows(postings, index_postings(documents))


def test_upsert_leaves_no_stale_postings(spark, tmp_path):
    def make_documents(**overrides_by_key):
        defaults = {"collection": "c", "boost": 1.0, "content": "old"}
        records = [
            {"key": key, **defaults, **overrides}
            for key, overrides in overrides_by_key.items()
        ]
        return spark.createDataFrame(records, to_ddl(INDEX_COLUMNS))

    index = write_index(
        make_documents(same={}, linked={}, edited={}, emptied={}),
        Dataset(spark, str(tmp_path)),
        shards=2,
    )
    updates = make_documents(
        same={"boost": 1 + 1e-13},
        linked={"boost": 2.0},
        edited={"content": "new"},
        emptied={"content": "?"},
        new={},
    )
    actions = dict(rows(index.upsert(updates).select("key", "action")))
    assert actions == {
        "linked": "update",
        "edited": "reindex",
        "emptied": "reindex",
        "new": "add",
    }
    assert_same_rows(index.postings().drop("shard"), index_postings(updates))
    assert_same_rows(index.documents().drop("shard"), updates)
    assert index.upsert(updates).isEmpty() and index.dataset.version == 2
