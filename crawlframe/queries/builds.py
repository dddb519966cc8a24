"""Full builds and incremental updates of stored tables from newly parsed captures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from crawlframe.plans import merges, withdrawals
from crawlframe.plans.collection_build import build_collections
from crawlframe.plans.index_build import IndexBuild
from crawlframe.plans.merged_index import merge_shards, read_merged_with_posting_totals
from crawlframe.plans.sharded_index import DEFAULT_SHARDS, ShardedIndex, write_index
from crawlframe.queries.crawl import (
    ALL_COLLECTIONS,
    Crawl,
    output_dataset,
    with_joined_dates,
)
from crawlframe.scaling.joins import join_null_safe

# Captures parsed before this cutoff form the initial load; the rest form the incremental load.
NEW_SINCE = "2023-01-01 00:00:00Z"


def build_collection(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    shards: int = DEFAULT_SHARDS,
) -> DataFrame:
    """Build every listed collection from its deliveries and existing captures and return the indexed documents."""
    crawl = Crawl(spark, data_dir)
    build = build_collections(
        output_dataset(spark, output).path,
        crawl.table("crawl_collections"),
        crawl.deliveries,
        crawl.rules,
        earlier_files=crawl.table("stored_files"),
        earlier_captures=crawl.captures,
        shards=shards,
    )
    return build.index.documents().selectExpr(
        "collection",
        "url",
        "digest",
        "title",
        "bigint(size(dates)) date_count",
        "array_max(dates) last_date",
        "boost",
    )


def summarize_ingested_documents(
    build: IndexBuild, new_captures: DataFrame
) -> DataFrame:
    """Return each stored document with its token count and its total and new capture counts."""
    key_cols = ["collection", "url", "digest"]
    total_counts = (
        build.read("captures").groupBy(*key_cols).agg(expr("count(*) AS capture_rows"))
    )
    new_counts = new_captures.groupBy(*key_cols).agg(expr("count(*) AS new_rows"))
    documents = build.index.with_posting_totals().select(
        *key_cols, "title", "dates", "boost", "token_count"
    )
    return (
        with_joined_dates(documents)
        .join(total_counts, key_cols)
        .join(new_counts, key_cols, "left")
        .fillna(0, ["new_rows"])
    )


def merge_dedup(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    since: str = NEW_SINCE,
) -> DataFrame:
    """Write the deduplicated initial load, merge in the new captures and return each row's change type."""
    dataset = output_dataset(spark, output)
    initial_captures, new_captures = _split_by_parse_time(
        Crawl(spark, data_dir).captures, since
    )
    merges.merge_dedup(initial_captures, dataset)
    row_hash = "sha2(to_json(struct(*)), 256)"
    before_df = dataset.read("dedup_captures").selectExpr(
        "url", "digest", f"{row_hash} AS before"
    )
    merges.merge_dedup(new_captures, dataset)
    after_df = dataset.read("dedup_captures").selectExpr("*", f"{row_hash} AS after")
    change_expr = "CASE WHEN before IS NULL THEN 'inserted' WHEN before != after THEN 'updated' ELSE 'unchanged' END change"
    comparison_df = with_joined_dates(
        join_null_safe(after_df, before_df.hint("merge"), ["url", "digest"], "left")
    )
    return comparison_df.selectExpr(
        "url", "digest", "title", "code", "content", "dates", change_expr
    )


def merge_inlink_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    since: str = NEW_SINCE,
) -> DataFrame:
    """Write the initial link graph and inlink counts, merge in the new links and return counts before and after."""
    crawl = Crawl(spark, data_dir)
    dataset = output_dataset(spark, output)
    initial_captures, new_captures = _split_by_parse_time(crawl.captures, since)
    merges.merge_inlink_counts(initial_captures, crawl.rules, dataset)
    before_df = (
        merges.read_inlink_counts(dataset).stacked().withColumnRenamed("num", "before")
    )
    merges.merge_inlink_counts(new_captures, crawl.rules, dataset)
    comparison_df = (
        merges.read_inlink_counts(dataset)
        .stacked()
        .join(before_df, ["level", "target"], "left")
    )
    return comparison_df.selectExpr(
        "level", "target", "nvl(before, 0) AS num_before", "num"
    )


def upsert_index(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    since: str = NEW_SINCE,
    shards: int = DEFAULT_SHARDS,
) -> DataFrame:
    """Index the initial load, upsert the new captures and return the action applied to each document."""
    crawl = Crawl(spark, data_dir)
    dataset = output_dataset(spark, output)
    initial_captures, new_captures = _split_by_parse_time(crawl.captures, since)
    merges.merge_index(initial_captures, crawl.rules, dataset, ALL_COLLECTIONS, shards)
    changes = merges.merge_index(
        new_captures, crawl.rules, dataset, ALL_COLLECTIONS, shards
    )
    return (
        ShardedIndex(dataset)
        .with_posting_totals()
        .join(
            changes.select("url", "digest", "action", "boost_before").hint("merge"),
            ["url", "digest"],
            "left",
        )
        .selectExpr(
            "url",
            "digest",
            "nvl(action, 'keep') AS action",
            "if(action IS NULL, boost, boost_before) AS boost_before",
            "boost",
            "token_count",
        )
    )


def withdraw_archives(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    shards: int = DEFAULT_SHARDS,
) -> DataFrame:
    """Index all captures, delete those from withdrawn archives and compare each document before and after."""
    crawl = Crawl(spark, data_dir)
    index = write_index(crawl.documents, output_dataset(spark, output), shards)
    before_df = index.documents().selectExpr("url", "digest", "boost AS boost_before")
    withdrawn_archives = withdrawals.find_withdrawn_archives(
        crawl.table("stored_files")
    )
    withdrawals.withdraw_archives(
        index, crawl.captures, withdrawn_archives, crawl.rules, ALL_COLLECTIONS
    )
    comparison_df = before_df.join(
        with_joined_dates(index.with_posting_totals()), ["url", "digest"], "left"
    )
    return comparison_df.selectExpr(
        "url",
        "digest",
        "key IS NULL AS removed",
        "title",
        "dates",
        "boost_before",
        "boost",
        "token_count",
    )


def merge_index_shards(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    shards: int = DEFAULT_SHARDS,
    merged: int = 10,
) -> DataFrame:
    """Write a sharded index, compact it into ``merged`` shards and return each document with its posting totals."""
    source_index = write_index(
        Crawl(spark, data_dir).documents, output_dataset(spark, None), shards
    )
    dataset = output_dataset(spark, output)
    merge_shards(source_index, dataset, merged)
    return with_joined_dates(read_merged_with_posting_totals(dataset)).select(
        *("url", "digest", "source_shard", "shard", "doc_number"),
        *("title", "dates", "boost", "posting_count", "token_count"),
    )


def _split_by_parse_time(
    captures: DataFrame, since: str
) -> tuple[DataFrame, DataFrame]:
    """Split captures into those parsed before ``since`` and those parsed at or after it."""
    is_new = col("parsed_at") >= since
    return captures.filter(~is_new), captures.filter(is_new)
