"""Jobs that read and write keyed JSON. ``source`` is a directory or glob of SequenceFiles containing captures."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from crawlframe.functions.suffixes import SuffixRules
from crawlframe.plans import json_exchange
from crawlframe.plans.sharded_index import DEFAULT_SHARDS
from crawlframe.queries.crawl import (
    ALL_COLLECTIONS,
    Crawl,
    output_dataset,
    with_joined_dates,
)
from crawlframe.sources.keyed_json import decode_captures, read_keyed_json


def write_keyed_json(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export all captures as keyed JSON, read the files back and return a summary of each row."""
    export_dir = json_exchange.export_captures(
        Crawl(spark, data_dir).captures, output_dataset(spark, output)
    )
    key_value_pairs = read_keyed_json(spark, export_dir).selectExpr(
        "struct(key, value) AS key", "value"
    )
    return decode_captures(key_value_pairs).selectExpr(
        *("key.*", "url", "digest", "date", "error_message"),
        "bigint(char_length(content)) AS content_chars",
        "array_size(outlinks) AS outlink_count",
    )


def import_files(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Read the source files into typed captures, flagging and quarantining corrupt rows."""
    return json_exchange.import_captures(
        source, output_dataset(spark, output)
    ).selectExpr(
        "* EXCEPT (value, outlinks)",
        "array_size(outlinks) AS outlink_count",
        "array_join(outlinks.url, ' ') AS outlink_urls",
    )


def dedup_files(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the source captures, write them to new files and return the written rows."""
    deduplicated_df = json_exchange.dedup_keyed_json(
        source, output_dataset(spark, output)
    )
    return with_joined_dates(deduplicated_df.withColumnRenamed("date", "dates"))


def boost_files(
    spark: SparkSession, source: str, rules: SuffixRules, output: str | None = None
) -> DataFrame:
    """Run the graph stages on the source files, write the results to new files and return the written boosts."""
    return json_exchange.boosts_keyed_json(source, rules, output_dataset(spark, output))


def index_files(
    spark: SparkSession,
    stored: Mapping[str, str],
    rules: SuffixRules,
    output: str | None = None,
    shards: int = DEFAULT_SHARDS,
) -> DataFrame:
    """Resume a build from the ``stored`` stage outputs and return each indexed document with its posting totals."""
    index = json_exchange.index_keyed_json(
        stored, rules, output_dataset(spark, output), ALL_COLLECTIONS, shards
    )
    return with_joined_dates(index.with_posting_totals()).select(
        *("collection", "key", "url", "digest", "title", "code", "type", "dates"),
        *("boost", "shard", "posting_count", "token_count"),
    )
