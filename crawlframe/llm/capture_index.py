"""Build a global index of captures, sorted by URL key and timestamp, with an external k-way merge.

1. Each task sorts the CDXJ lines of its partition into a run.
2. Runs are split at shared key range boundaries, then into pages of a few hundred lines.
3. One task per range merges its part of all runs using a loser tree.

The merge needs a run's next page as soon as it emits the last line of the previous page. Pages are
therefore sorted by that line (Knuth's forecasting), so a task buffers one page per run regardless
of run length. Ranges are defined over whole lines, so a hot URL is spread across many tasks.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import batched, groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    concat,
    concat_ws,
    expr,
    from_json,
    lit,
    regexp_extract,
    regexp_replace,
    reverse,
    spark_partition_id,
    split,
    struct,
    to_json,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from crawlframe.functions.urls import extract_host
from crawlframe.llm.corpus import coalesce_empty
from crawlframe.scaling.joins import lookup_join
from crawlframe.scaling.ordering import KeyRanges
from crawlframe.scaling.parallel import get_task_count
from crawlframe.scaling.scratch import materialize

PAGE_LINES = 256

_PAGES_PER_BATCH = 64
_LINES_PER_BATCH = 10_000
_PAGE_SCHEMA = pa.schema(
    {
        "range": pa.int32(),
        "follows": pa.string(),
        "run": pa.int32(),
        "page": pa.int64(),
        "lines": pa.list_(pa.string()),
    }
)
_MERGED_SCHEMA = pa.schema(
    {"range": pa.int32(), "place": pa.int64(), "line": pa.string()}
)


def url_key(url: Column | str) -> Column:
    """``org,example)/path?query``: a site's pages sort together, whatever their scheme, port, ``www`` or fragment.

    A URL without a host is its own key, and a null one has the empty key. Spaces and control characters become ``%20``.
    """
    host_labels = reverse(
        split(regexp_replace(extract_host(url), r"\Awww\d*\.|\.\z", ""), r"\.")
    )
    path_and_query = regexp_extract(url, r"://[^/?#]*+/?([^#]*+)", 1)
    key = coalesce(
        concat(array_join(host_labels, ","), lit(")/"), path_and_query),
        coalesce_empty(url),
    )
    return regexp_replace(key, r"[\x00-\x20]", "%20")


def merge_capture_index(records: DataFrame, page_lines: int = PAGE_LINES) -> DataFrame:
    """Sort ``records`` by ``url_key`` and ``timestamp`` (the digits of ``date``) and number them from 1.

    Returns ``position``, ``url_key``, ``timestamp`` and the whole row as ``capture``, sorted within
    and across partitions. Null dates sort first, ties are broken by the row's JSON text, and duplicate
    rows are preserved. Drop payload columns first, as every column is serialized into the index line.
    """
    entry = struct(*[records[f"`{name}`"] for name in records.columns])
    timestamp = regexp_replace(coalesce_empty("date"), r"\D", "")
    lines = materialize(
        records.select(
            concat_ws(" ", url_key("url"), timestamp, to_json(entry)).alias("line")
        )
    )
    ranges = KeyRanges(lines, ["line"], get_task_count(records.sparkSession))
    bucketed = lines.withColumn("range", ranges.number())

    runs = bucketed.withColumn("run", spark_partition_id()).sortWithinPartitions("line")
    pages = runs.mapInArrow(
        partial(_paginate_runs, page_lines), from_arrow_schema(_PAGE_SCHEMA)
    )
    sorted_pages = pages.repartitionById(ranges.count, "range").sortWithinPartitions(
        "range", "follows", "run", "page"
    )
    merged = sorted_pages.mapInArrow(_merge_ranges, from_arrow_schema(_MERGED_SCHEMA))

    # The unpartitioned window is safe: it has one row per range, and there are at most MAX_RANGES.
    window = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        bucketed.groupBy("range")
        .count()
        .select("range", zeroifnull(F.sum("count").over(window)).alias("start"))
    )
    fields = split("line", " ", 3)
    return merged.join(broadcast(offsets), "range").select(
        expr("start + place AS position"),
        fields[0].alias("url_key"),
        fields[1].alias("timestamp"),
        from_json(fields[2], records.schema).alias("capture"),
    )


def build_capture_histories(index: DataFrame) -> DataFrame:
    """Add the 1-based ``capture_number`` and total ``captures`` per URL key to a materialized index."""
    url_stats = index.groupBy("url_key").agg(
        expr("min(position) AS opening"), expr("count(*) AS captures")
    )
    joined = lookup_join(index, url_stats, "url_key", "inner")
    return joined.selectExpr(
        *index.columns, "position - opening + 1 AS capture_number", "captures"
    )


def merge_runs(runs: Sequence[Iterator[str]]) -> Iterator[str]:
    """Merge sorted runs using a loser tree, with one comparison per level. Ties are broken by run order."""

    def next_entry(run: int) -> tuple[bool, str, int]:
        line = next(runs[run], None)
        return line is None, line or "", run

    if not runs:
        return
    # Node n has children 2n and 2n + 1, and the runs are the leaves.
    losers = [None] * len(runs)
    winners = losers + [next_entry(run) for run in range(len(runs))]
    for node in reversed(range(1, len(runs))):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    exhausted, line, run = winners[1]
    while not exhausted:
        yield line
        candidate, node = next_entry(run), len(runs) + run
        while node := node // 2:
            if losers[node] < candidate:
                losers[node], candidate = candidate, losers[node]
        exhausted, line, run = candidate


def _iter_rows(
    batches: Iterable[pa.RecordBatch], chunk_size: int
) -> Iterator[dict[str, Any]]:
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            yield from batch[start : start + chunk_size].to_pylist()


def _paginate_runs(
    page_lines: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_pages() -> Iterator[dict[str, Any]]:
        for (key_range, run), rows in groupby(
            _iter_rows(batches, _LINES_PER_BATCH), itemgetter("range", "run")
        ):
            prev_last_line = None
            for page_number, lines in enumerate(
                batched(map(itemgetter("line"), rows), page_lines)
            ):
                yield {
                    "range": key_range,
                    "follows": prev_last_line,
                    "run": run,
                    "page": page_number,
                    "lines": lines,
                }
                prev_last_line = lines[-1]

    for chunk in batched(iter_pages(), _PAGES_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(chunk), _PAGE_SCHEMA)


def _merge_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for key_range, pages in groupby(
        _iter_rows(batches, _PAGES_PER_BATCH), itemgetter("range")
    ):
        for chunk in batched(
            enumerate(merge_runs(_open_runs(pages)), 1), _LINES_PER_BATCH
        ):
            yield pa.record_batch(
                [[key_range] * len(chunk), *map(list, zip(*chunk))], _MERGED_SCHEMA
            )


def _open_runs(pages: Iterator[dict[str, Any]]) -> list[Iterator[str]]:
    """Return one line iterator per run.

    ``pages`` must start with the first page of every run, followed by the rest in the order the merge needs them.
    """
    next_page = next(pages, None)

    def pop_page() -> dict[str, Any]:
        nonlocal next_page
        page, next_page = next_page, next(pages, None)
        return page

    def iter_lines(page: dict[str, Any]) -> Iterator[str]:
        yield from page["lines"]
        while next_page and next_page["run"] == page["run"]:
            page = pop_page()
            yield from page["lines"]

    runs = []
    while next_page and next_page["follows"] is None:
        runs.append(iter_lines(pop_page()))
    return runs
