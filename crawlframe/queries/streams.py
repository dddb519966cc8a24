"""Run a streaming query until all available input is processed, and return its output table.

A later call with the same ``output`` resumes where the previous run stopped.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from crawlframe.functions.suffixes import SuffixRules
from crawlframe.queries.crawl import output_dataset, with_joined_dates
from crawlframe.sources.datasets import Dataset
from crawlframe.streaming import activity, tables


def json_captures(
    json_records: DataFrame, rules: SuffixRules, output: str | None = None
) -> DataFrame:
    """Return the distinct, successfully parsed captures from a stream of keyed JSON."""
    return _run_until_caught_up(
        json_records, partial(tables.stream_json_captures, rules=rules), output
    ).read("parsed_captures")


def link_graph(
    captures: DataFrame, rules: SuffixRules, output: str | None = None
) -> DataFrame:
    """Build the link graph from a stream of captures."""
    return _run_until_caught_up(
        captures, partial(tables.stream_link_graph, rules=rules), output
    ).read("link_graph")


def capture_boosts(
    captures: DataFrame, rules: SuffixRules, output: str | None = None
) -> DataFrame:
    """Compute ranking boosts from a stream of captures."""
    return _run_until_caught_up(
        captures, partial(tables.stream_capture_boosts, rules=rules), output
    ).read("capture_boosts")


def dedup_captures(captures: DataFrame, output: str | None = None) -> DataFrame:
    """Return the deduplicated documents from a stream of captures."""
    documents = _run_until_caught_up(
        captures, tables.stream_dedup_captures, output
    ).read("dedup_captures")
    return with_joined_dates(
        documents.select("url", "digest", "title", "code", "type", "content", "dates")
    )


def crawl_activity(captures: DataFrame, output: str | None = None) -> DataFrame:
    """Aggregate a stream of captures into daily counts per collection."""
    return _run_until_caught_up(captures, activity.stream_crawl_activity, output).read(
        "crawl_activity"
    )


def host_visits(captures: DataFrame, output: str | None = None) -> DataFrame:
    """Sessionize a stream of captures into crawler visits per host."""
    return _run_until_caught_up(captures, activity.stream_host_visits, output).read(
        "host_visits"
    )


def _run_until_caught_up(
    stream: DataFrame, start_query: Callable[..., StreamingQuery], output: str | None
) -> Dataset:
    path = output_dataset(stream.sparkSession, output).path
    start_query(stream, path=path).awaitTermination()
    return Dataset(stream.sparkSession, path)
