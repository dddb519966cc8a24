"""Broadcasts are built on the driver, so a merge must not broadcast anything that grows with its input. Uses synthetic captures."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from crawlframe.queries import builds, streams
from crawlframe.sources import datasets
from crawlframe.sources.tables import read_input
from crawlframe.streaming.batches import read_table_stream
from tests.support.crawls import RULES

HOT_KEYS_PLAN_NODE = "TakeOrderedAndProject(limit=10000"


@pytest.fixture
def broadcasts(spark, monkeypatch):
    """Yield a function that returns the plan nodes broadcast by a result and by any intermediate table writes."""
    plans = []
    original_write = DataFrameWriter.parquet
    original_conf = spark.conf.getAll

    def write_spy(writer, *args, **kwargs):
        plans.append(executed_plan(writer._df))
        original_write(writer, *args, **kwargs)

    def get_broadcast_nodes(result_df):
        return set(
            re.findall(
                r"BroadcastExchange.*\n(?:.*Filter.*\n)?\W*([^,]*)",
                "".join([*plans, executed_plan(result_df)]),
            )
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    monkeypatch.setattr(datasets, "MAX_BROADCAST_BYTES", 0, raising=False)
    yield get_broadcast_nodes
    assert spark.conf.getAll == original_conf


def executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_merge_dedup_broadcasts_only_hot_keys(spark, odd_dir, broadcasts):
    assert broadcasts(builds.merge_dedup(spark, odd_dir)) == {HOT_KEYS_PLAN_NODE}


def test_streaming_boosts_use_no_broadcasts(spark, odd_dir, tmp_path, broadcasts):
    read_input(spark, odd_dir, "captures").repartition(2).write.parquet(
        str(tmp_path / "in")
    )
    stream_df = read_table_stream(
        spark, str(tmp_path / "in"), "captures", files_per_batch=1
    )
    assert broadcasts(streams.capture_boosts(stream_df, RULES)) == set()


def test_index_upsert_broadcasts_only_hot_keys(spark, odd_dir, broadcasts):
    assert broadcasts(builds.upsert_index(spark, odd_dir, shards=2)) == {
        HOT_KEYS_PLAN_NODE
    }
