"""Test the query plan properties that determine whether jobs scale on a large cluster."""

import re
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from crawlframe.operators.captures import parsed_captures
from crawlframe.operators.dedup import dedup_captures, get_latest_documents
from crawlframe.operators.extraction import extract_documents
from crawlframe.operators.index import index_postings
from crawlframe.operators.links import link_graph
from crawlframe.plans import sharded_index
from crawlframe.queries.crawl import Crawl
from crawlframe.reports.mirrors import candidate_pairs, rank_by_rarity
from crawlframe.scaling.joins import lookup_join
from crawlframe.scaling.key_filters import (
    BUCKET_COLUMN,
    hash_bucket,
    build_bucket_filter,
)
from crawlframe.scaling.ordering import KeyRanges, with_running_totals
from crawlframe.scaling.parallel import run_concurrently
from crawlframe.scaling.scratch import (
    materialize,
    release,
    get_checkpoint_dir,
    short_lived_scratch,
)
from crawlframe.search.corpus import Corpus
from crawlframe.sources.datasets import Dataset
from crawlframe.sources.tables import read_input
from crawlframe.streaming.batches import start_dataset_updates, read_table_stream
from tests.support.compare import rows
from tests.support.crawls import RULES

# Make Spark treat a few hundred kilobytes as a large, skewed table.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@pytest.fixture(scope="module")
def captures(spark, odd_dir):
    return read_input(spark, odd_dir, "captures")


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def final_plan(df) -> str:
    df.collect()
    return executed_plan(df).partition("== Initial Plan ==")[0]


def test_lookup_join_splits_skewed_partition_between_aggregations_on_join_key(
    spark, settings
):
    settings(LARGE_DATA_CONF)
    facts_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS value"
    )
    counts_df = facts_df.groupBy("key").count()

    def uses_skew_join(joined_df):
        return "skew=true" in final_plan(
            joined_df.groupBy("key").agg(F.max("value"), F.max("count"))
        )

    assert not uses_skew_join(facts_df.join(counts_df, "key"))
    assert uses_skew_join(lookup_join(facts_df, counts_df, "key"))


def test_dedup_distributes_hot_digest_across_partitions(spark, settings):
    settings({**LARGE_DATA_CONF, "spark.sql.adaptive.enabled": "false"})
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "md5(string(id)) AS url",
        "string(if(id % 3 = 0, 0, id)) AS digest",
        "'2020' AS date",
        "'text' AS content",
    )
    empty_columns = dict.fromkeys(
        ["title", "keywords", "description", "length", "code", "boiled", "type"],
        lit(""),
    )
    partition_counts = (
        dedup_captures(skewed_df.withColumns(empty_columns))
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert sum(count for _, count in partition_counts) == 60_000
    assert max(count for _, count in partition_counts) < 6_000


def test_duplicate_documents_are_dropped_before_shuffle(captures):
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial",
        executed_plan(get_latest_documents(captures)),
    )


def test_link_graph_prunes_columns_pushes_down_filter_and_shuffles_once(
    captures, settings
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = executed_plan(link_graph(captures, RULES))
    assert (
        "ReadSchema: struct<url:string,error_message:string,outlinks:array<struct<url:string>>>"
        in plan
    )
    assert "IsNull(error_message)" in plan
    assert (
        plan.count("Exchange"),
        plan.count("regexp_extract("),
        plan.count("Join"),
    ) == (1, 2, 0)


def test_inlink_counts_reuse_materialized_link_graph(spark, odd_dir):
    assert "outlinks" not in executed_plan(Crawl(spark, odd_dir).boosts)


def test_domain_parsing_postings_and_extraction_add_no_shuffle(
    spark, captures, odd_dir
):
    assert executed_plan(parsed_captures(captures, RULES)).count("Exchange") == 1
    assert "Exchange" not in executed_plan(
        index_postings(captures.withColumnRenamed("url", "key"))
    )
    extraction_plan = executed_plan(
        extract_documents(read_input(spark, odd_dir, "archive_records"))
    )
    assert (
        extraction_plan.count("Exchange"),
        extraction_plan.count("ArrowEvalPython"),
    ) == (0, 2)


def test_indexing_runs_in_jvm_and_broadcasts_only_bounded_hot_digest_list(
    spark, odd_dir, settings
):
    settings(LARGE_DATA_CONF)
    plan = executed_plan(Crawl(spark, odd_dir).documents)
    assert not re.search("Python|NestedLoop|Cartesian|SinglePartition", plan)
    broadcast_nodes = re.findall(
        r"BroadcastExchange.*\n(?:.*Filter.*\n)?\W*([^,]*)", plan
    )
    assert set(broadcast_nodes) == {"TakeOrderedAndProject(limit=10000"}


@pytest.mark.parametrize("wanted", [0, 4, 50_000])
def test_bucket_filter_keeps_all_matches_with_few_false_positives(spark, wanted):
    stored_df = spark.range(100_000).withColumn(BUCKET_COLUMN, hash_bucket("id"))
    filtered_df = stored_df.filter(
        build_bucket_filter(spark.range(wanted), "id", table_bytes=1 << 40)
    )
    assert (
        filtered_df.filter(f"id < {wanted}").count() == wanted
        and filtered_df.count() <= wanted + 3000
    )


def test_boosted_index_applies_boosts_and_shards_in_single_shuffle(
    spark, captures, tmp_path, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        sharded_index,
        "materialize",
        lambda df: plans.append(executed_plan(df)) or materialize(df),
    )
    dedup_df = materialize(dedup_captures(captures, ["collection"]))
    boosts_df = dedup_df.selectExpr("collection", "url", "digest", "2D AS boost")
    sharded_index.write_boosted_index(
        dedup_df, boosts_df, Dataset(spark, str(tmp_path)), shards=2
    )
    assert [plan.count("Exchange") for plan in plans] == [1]


def test_index_search_pushes_down_term_filter_and_uses_stored_lengths(
    spark, odd_dir, tmp_path, settings
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    index = sharded_index.write_index(
        Crawl(spark, odd_dir).documents, Dataset(spark, str(tmp_path)), shards=2
    )
    corpus = Corpus.from_index(index)
    assert "EqualTo(term,fig)" in executed_plan(
        corpus.occurrences(spark.sql("SELECT 'fig' AS term"))
    )
    assert "index_postings" not in executed_plan(corpus.lengths)


def test_parked_domain_pairs_are_distributed_across_partitions(
    spark, settings, monkeypatch
):
    settings(LARGE_DATA_CONF)
    domain_digests_df = spark.range(1500).selectExpr(
        "string(id) AS domain", "explode(array('a', 'b', 'c')) AS digest"
    )
    monkeypatch.setattr(
        type(domain_digests_df),
        "distinct",
        lambda pairs_df: pairs_df.groupBy(spark_partition_id()).count(),
    )
    partition_counts = [
        count
        for _, count in candidate_pairs(
            materialize(rank_by_rarity(domain_digests_df)), 0.5, 3
        ).collect()
    ]
    assert (
        sum(partition_counts) == 3 * 1500 * 1499 // 2
        and max(partition_counts) < sum(partition_counts) / 10
    )


def test_release_deletes_only_scratch_tables(spark, captures):
    scratch_df = materialize(spark.range(3))
    release(scratch_df, captures)
    assert not captures.isEmpty()
    assert not any(
        Path(file.removeprefix("file:")).exists() for file in scratch_df.inputFiles()
    )


def test_micro_batches_use_adaptive_query_execution(spark, captures, tmp_path):
    captures.write.parquet(str(tmp_path / "in"))
    plans = []
    stream_df = read_table_stream(spark, str(tmp_path / "in"), "captures")
    query = start_dataset_updates(
        stream_df,
        str(tmp_path / "out"),
        lambda batch_df, _: plans.append(executed_plan(dedup_captures(batch_df))),
    )
    query.awaitTermination()
    assert plans[0].startswith("AdaptiveSparkPlan")


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        get_checkpoint_dir(spark).removeprefix("file:") in file for file in files
    )


def test_missing_checkpoint_dir_raises_on_cluster():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_spark)


def test_short_lived_scratch_deletes_only_tables_created_in_scope(spark):
    outer_df = materialize(spark.range(3))
    with short_lived_scratch(spark):
        [scoped_df] = run_concurrently(spark, lambda: materialize(outer_df))
    assert outer_df.count() == 3
    assert not any(
        Path(file.removeprefix("file:")).exists() for file in scoped_df.inputFiles()
    )


def test_running_totals_split_skewed_group(spark):
    values = [
        (None if n % 50 == 0 else "hot" if n % 5 else f"g{n % 7}", n)
        for n in range(2000)
    ]
    skewed_df = spark.createDataFrame(values, "name string, number bigint")
    actual_df = with_running_totals(
        skewed_df, ["number"], within=["name"], total=col("number")
    )
    expected_df = skewed_df.selectExpr(
        "*", "sum(number) OVER (PARTITION BY name ORDER BY number)"
    )
    assert rows(actual_df) == rows(expected_df)
    range_counts_df = skewed_df.groupBy(
        KeyRanges(skewed_df, ["name", "number"]).number()
    ).count()
    assert range_counts_df.selectExpr("max(count)").first()[0] < 200
