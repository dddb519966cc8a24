"""Incrementally update the index build tables from a stream of captures.

Captures can arrive years late and a link may recur at any time, so no watermark could safely
expire a key. The stored tables therefore serve as the state, avoiding a second copy in executor
memory. See :func:`crawlframe.streaming.batches.start_dataset_updates` for ``every``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from crawlframe.functions.suffixes import SuffixRules
from crawlframe.operators.captures import drop_failed
from crawlframe.plans.merges import (
    merge_capture_boosts,
    merge_dedup,
    merge_link_graph,
    merge_parsed_captures,
)
from crawlframe.scaling.parallel import run_concurrently
from crawlframe.scaling.scratch import materialize
from crawlframe.schemas import DOCUMENT_FIELDS
from crawlframe.sources.datasets import Dataset
from crawlframe.sources.keyed_json import get_corrupt_rows, decode_captures
from crawlframe.streaming.batches import start_dataset_updates


def stream_json_captures(
    pairs: DataFrame, rules: SuffixRules, path: str, every: str | None = None
) -> StreamingQuery:
    """Decode a keyed JSON stream, appending new pairs to ``parsed_captures`` and corrupt rows to ``quarantine``."""

    def process_batch(batch: DataFrame, dataset: Dataset) -> None:
        decoded = materialize(batch)
        run_concurrently(
            dataset.spark,
            lambda: dataset.append("quarantine", get_corrupt_rows(decoded)),
            lambda: merge_parsed_captures(
                decoded.filter("NOT corrupt"), rules, dataset
            ),
        )

    stream = decode_captures(pairs).select(
        "key", "value", "corrupt", "url", "digest", "error_message"
    )
    return start_dataset_updates(stream, path, process_batch, every)


def stream_link_graph(
    captures: DataFrame, rules: SuffixRules, path: str, every: str | None = None
) -> StreamingQuery:
    """Append each edge to ``link_graph`` in the micro-batch where it first appears."""
    stream = drop_failed(captures).select("url", "error_message", "outlinks")
    return start_dataset_updates(
        stream,
        path,
        lambda batch, dataset: merge_link_graph(batch, rules, dataset),
        every,
    )


def stream_capture_boosts(
    captures: DataFrame, rules: SuffixRules, path: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally update the link graph, both inlink counts and ``capture_boosts``."""
    stream = drop_failed(captures).select("url", "digest", "error_message", "outlinks")
    return start_dataset_updates(
        stream,
        path,
        lambda batch, dataset: merge_capture_boosts(batch, rules, dataset),
        every,
    )


def stream_dedup_captures(
    captures: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally update ``dedup_captures``. A revisit stays pending, with no timeout, until its document arrives."""
    return start_dataset_updates(
        captures.select("url", "digest", "date", *DOCUMENT_FIELDS),
        path,
        merge_dedup,
        every,
    )
