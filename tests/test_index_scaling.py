"""Index scalability tests on synthetic text.

Postings far outnumber documents, so no step may shuffle them or sort them in large batches.
"""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr, input_file_name, length, lit

from crawlframe.operators.captures import project_captures
from crawlframe.plans import sharded_index
from crawlframe.plans.index_build import IndexBuild
from crawlframe.plans.merged_index import merge_shards, read_merged_with_posting_totals
from crawlframe.schemas import INDEX_COLUMNS, to_ddl
from crawlframe.search import ranking
from crawlframe.search.corpus import Corpus
from crawlframe.sources.collection_datasets import CollectionDatasets
from crawlframe.sources.datasets import Dataset, Layout
from tests.support.compare import rows
from tests.support.crawls import RULES

WORDS = 20


@pytest.fixture
def posting_plans(monkeypatch):
    """Record the physical plan of each postings write."""
    plans, original_write = [], Layout.write

    def write_spy(layout, arranged, path):
        if "term" in arranged.columns:
            plans.append(executed_plan(arranged))
        original_write(layout, arranged, path)

    monkeypatch.setattr(Layout, "write", write_spy)
    return plans


def pages(spark, count):
    """Generate pages with WORDS terms each. Only the first term is shared across pages."""
    terms_sql = f"transform(sequence(2, {WORDS}), word -> md5(concat(id, '-', word)))"
    return spark.range(count).selectExpr(
        "concat('http://a.com/', id) AS url",
        "string(id) AS digest",
        f"concat_ws(' ', 'fig', {terms_sql}) AS content",
        "'all' AS collection",
    )


def documents(spark, count):
    keyed = pages(spark, count).selectExpr(
        "*", "concat(url, ' ', digest) AS key", "1D AS boost"
    )
    return (
        spark.createDataFrame([], to_ddl(INDEX_COLUMNS))
        .limit(0)
        .unionByName(keyed, allowMissingColumns=True)
    )


def executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def postings_per_file(index):
    return [
        count
        for _, count in index.postings().groupBy(input_file_name()).count().collect()
    ]


def test_large_shard_is_indexed_in_small_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sharded_index, "INDEXED_BYTES_PER_TASK", 1 << 16, raising=False)
    original_conf = spark.conf.getAll
    counts = postings_per_file(
        sharded_index.write_index(
            documents(spark, 4000), Dataset(spark, str(tmp_path)), 2
        )
    )
    assert sum(counts) == 4000 * WORDS and max(counts) <= 500 * WORDS
    assert spark.conf.getAll == original_conf


def test_hits_are_ranked_in_small_tasks_without_being_shuffled(
    spark, tmp_path, settings, monkeypatch
):
    monkeypatch.setattr(ranking, "HITS_PER_TASK", 100, raising=False)
    settings({"spark.sql.autoBroadcastJoinThreshold": "8k"})
    corpus = Corpus.from_index(
        sharded_index.write_index(
            documents(spark, 1000), Dataset(spark, str(tmp_path)), 2
        )
    )
    top_hits = ranking.boosted_search(
        corpus, spark.sql("SELECT 1L AS request_id, 'fig' AS query_text"), limit=3
    )
    assert re.search(r"hashpartitioning\(text_id#\d+, 11\)", executed_plan(top_hits))
    assert not re.search(
        r"hashpartitioning\((request_id#\w+, text_id|_key_hash)",
        executed_plan(top_hits),
    )
    assert rows(top_hits.select("position", "digest")) == [
        (1, "0"),
        (2, "1"),
        (3, "10"),
    ]
    assert corpus.postings.filter("text_id LIKE '%a.com%'").isEmpty()


def assert_fully_merged(dataset, digests):
    merged = read_merged_with_posting_totals(dataset)
    actual = merged.select("shard", "doc_number", "digest", "posting_count").collect()
    assert sorted(row[2:] for row in actual) == sorted(
        (digest, WORDS) for digest in digests
    )
    for shard in {row.shard for row in actual}:
        doc_numbers = sorted(row.doc_number for row in actual if row.shard == shard)
        assert doc_numbers == list(range(len(doc_numbers)))
    joined = dataset.read("merged_postings").join(
        dataset.read("merged_documents"), ["shard", "doc_number"]
    )
    assert joined.filter("NOT contains(content, term)").isEmpty()


def test_merge_shards_does_not_shuffle_postings(
    spark, tmp_path, settings, posting_plans
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "8k"})
    source = sharded_index.write_index(
        documents(spark, 2000), Dataset(spark, str(tmp_path / "source")), 3
    )
    merge_shards(source, merged := Dataset(spark, str(tmp_path / "merged")), 2)
    assert "hashpartitioning" not in posting_plans[-1]
    assert_fully_merged(merged, map(str, range(2000)))


def test_merge_shards_assigns_contiguous_doc_numbers_after_deletes(spark, tmp_path):
    source = sharded_index.write_index(
        documents(spark, 30), Dataset(spark, str(tmp_path / "source")), 3
    )
    source.upsert(
        documents(spark, 40).filter("digest >= 30"),
        removed=documents(spark, 10).select("collection", "key"),
    )
    merge_shards(source, merged := Dataset(spark, str(tmp_path / "merged")), 2)
    assert_fully_merged(merged, map(str, range(10, 40)))


def test_postings_are_aggregated_before_filtering_deleted_documents(
    spark, tmp_path, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    index = sharded_index.write_index(
        documents(spark, 4), Dataset(spark, str(tmp_path)), 2
    )
    updates = (
        documents(spark, 4).filter("digest = '3'").withColumn("content", lit("fig fig"))
    )
    index.upsert(updates, removed=documents(spark, 2).select("collection", "key"))
    totals = index.with_posting_totals().select(
        "digest", "posting_count", "token_count"
    )
    plans_above_scans = re.split(
        r"FileScan parquet \[[^\]]*\btf#", executed_plan(totals)
    )[:-1]
    assert plans_above_scans and all(
        "partial_sum" in plan.rpartition("Exchange")[2] for plan in plans_above_scans
    )
    assert rows(totals) == [("2", WORDS, WORDS), ("3", 1, 2)]


def test_postings_are_routed_to_collections_without_per_row_hashing(
    spark, tmp_path, posting_plans
):
    datasets = CollectionDatasets.open(
        spark, str(tmp_path), "index", ["empty", "odd", "ü/x"]
    )
    labelled = documents(spark, 5).withColumn(
        "collection", expr("if(digest % 2 = 1, 'odd', 'ü/x')")
    )
    sharded_index.write_index(labelled, datasets, 2)
    assert not re.search("sha2|xxhash64|hashpartitioning", posting_plans[-1])
    for name, expected in {
        "empty": [],
        "odd": [("odd", 2 * WORDS)],
        "ü/x": [("ü/x", 3 * WORDS)],
    }.items():
        postings = sharded_index.ShardedIndex(datasets.members[name]).postings()
        assert rows(postings.groupBy("collection").count()) == expected


def test_index_build_writes_postings_in_small_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sharded_index, "INDEXED_BYTES_PER_TASK", 1 << 16, raising=False)
    captures = project_captures(
        pages(spark, 4000).withColumn("date", lit("20200101000000"))
    )
    counts = postings_per_file(
        IndexBuild(str(tmp_path), ["all"], captures, RULES, shards=2).run().index
    )
    assert sum(counts) == 4000 * WORDS and max(counts) <= 500 * WORDS


@pytest.mark.parametrize("collection", ["'all'", "if(id >= 0, 'all', 'other')"])
def test_build_shuffles_text_once_to_deduplicate_and_once_to_index(
    spark, tmp_path, settings, collection
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def get_shuffle_write_bytes():
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorList(True).head().totalShuffleWrite()

    # 200 long, poorly compressible texts, plus one short text duplicated across 3,000 URLs.
    text = "array_join(transform(sequence(1, 1000), part -> md5(concat(id, ' ', part))), '')"
    fetches = spark.range(3200).selectExpr(
        "id AS url",
        "least(id, 200) AS digest",
        f"if(id < 200, {text}, 'gone') AS content",
        f"{collection} collection",
    )
    captures = project_captures(fetches.withColumn("date", lit("2020")))
    bytes_before = get_shuffle_write_bytes()
    build = IndexBuild(str(tmp_path), ["all"], captures, RULES, shards=2).run(
        {"all": "first"}
    )
    assert get_shuffle_write_bytes() - bytes_before < 2.5 * 200 * 32_000
    lengths = (
        build.read("dedup_captures")
        .groupBy(length("content"))
        .agg(F.count("*"), count_distinct("url"))
    )
    assert set(lengths.collect()) == {(4, 3000, 3000), (32_000, 200, 200)}
