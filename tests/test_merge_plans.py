"""Spark retains every plan string, so a merge's plan size must not grow with batch size. Uses synthetic captures."""

import re

import pytest

from crawlframe.plans import merges
from crawlframe.queries import streams
from crawlframe.scaling.key_filters import (
    BUCKET_COLUMN,
    hash_bucket,
    build_bucket_filter,
)
from crawlframe.sources.datasets import Dataset, Layout
from crawlframe.streaming.batches import read_table_stream
from tests.support.crawls import RULES, make_capture, table

PAGES = [
    make_capture(
        f"http://site{n}.com/", f"d{n}", links=["http://site0.com/"], content="fig"
    )
    for n in range(600)
]


@pytest.fixture
def longest_lists(monkeypatch):
    """Record the length of the longest numeric array literal in the plan of each table write."""
    lengths, original_write = [], Layout.write

    def write_spy(layout, df, path):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        lengths.append(
            max(
                (literal.count(",") for literal in re.findall(r"\[[-0-9,]+", plan)),
                default=0,
            )
        )
        original_write(layout, df, path)

    monkeypatch.setattr(Layout, "write", write_spy)
    return lengths


@pytest.fixture
def two_batches(spark, tmp_path):
    table(spark, "captures", PAGES).repartition(2).write.parquet(str(tmp_path / "in"))
    return read_table_stream(spark, str(tmp_path / "in"), "captures", files_per_batch=1)


def test_streaming_dedup_does_not_inline_keys_in_plans(two_batches, longest_lists):
    assert streams.dedup_captures(two_batches).count() == len(PAGES)
    assert max(longest_lists) < 50


def test_merge_index_does_not_inline_keys_in_plans(spark, tmp_path, longest_lists):
    dataset = Dataset(spark, str(tmp_path))
    for pages in (PAGES[:300], PAGES[300:]):
        changes_df = merges.merge_index(
            table(spark, "captures", pages), RULES, dataset, "all", shards=2
        )
    assert dict(changes_df.groupBy("action").count().collect()) == {
        "add": 300,
        "update": 1,
    }
    assert max(longest_lists) < 50


def test_merge_dedup_does_not_inline_keys_in_plans(spark, tmp_path, longest_lists):
    dataset = Dataset(spark, str(tmp_path))
    for pages in (PAGES[:300], PAGES[300:]):
        merges.merge_dedup(table(spark, "captures", pages), dataset)
    assert dataset.read("dedup_captures").count() == len(PAGES)
    assert max(longest_lists) < 50


def test_streaming_boosts_do_not_inline_keys_in_plans(two_batches, longest_lists):
    assert [
        row.url for row in streams.capture_boosts(two_batches, RULES).collect()
    ] == ["http://site0.com/"]
    assert max(longest_lists) < 50


@pytest.mark.parametrize(
    ("table_bytes", "bitmap_bytes"), [(1 << 30, 1 << 18), (1 << 40, 1 << 21)]
)
def test_bucket_filter_uses_large_bitmap_only_for_large_tables(
    spark, monkeypatch, table_bytes, bitmap_bytes
):
    recorded_inputs = []
    original_create = spark.createDataFrame
    monkeypatch.setattr(
        spark,
        "createDataFrame",
        lambda data: recorded_inputs.append(data) or original_create(data),
    )
    batch_df = spark.range(500_000)
    assert (
        batch_df.withColumn(BUCKET_COLUMN, hash_bucket("id"))
        .filter(build_bucket_filter(batch_df, "id", table_bytes))
        .count()
        == 500_000
    )
    assert [8 * len(data["bitmap"][0]) for data in recorded_inputs] == [bitmap_bytes]
