"""Run build stages with keyed JSON input and output, for interoperability with tools that use that format."""

from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from crawlframe.functions.fields import capture_key
from crawlframe.functions.suffixes import SuffixRules
from crawlframe.operators.boosts import capture_boosts
from crawlframe.operators.captures import parsed_captures
from crawlframe.operators.dedup import dedup_captures
from crawlframe.operators.index import with_collection
from crawlframe.operators.inlinks import (
    InlinkCounts,
    get_capture_inlinks,
    domain_inlinks,
    page_inlinks,
)
from crawlframe.operators.links import EDGE_COLUMNS, link_graph
from crawlframe.plans.sharded_index import (
    DEFAULT_SHARDS,
    ShardedIndex,
    write_boosted_index,
)
from crawlframe.scaling.parallel import run_concurrently
from crawlframe.scaling.scratch import materialize
from crawlframe.schemas import CAPTURE_FIELDS, DOCUMENT_FIELDS
from crawlframe.sources.datasets import Dataset
from crawlframe.sources.keyed_json import (
    JSON_FIELD_NAMES,
    get_corrupt_rows,
    decode_json,
    read_keyed_json,
    write_keyed_json,
)


class _Stage(NamedTuple):
    """A build stage. ``derive`` is called with the suffix rules and the input tables listed in ``needs``."""

    needs: tuple[str, ...]
    derive: Callable[..., DataFrame]
    fields: dict[str, str]
    is_keyed: bool = False


def _string_fields(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


_STAGES = {
    "parsed_captures": _Stage(
        ("captures",),
        lambda rules, captures: parsed_captures(captures, rules),
        _string_fields("url", "digest", "host", "domain"),
    ),
    "link_graph": _Stage(
        ("captures",),
        lambda rules, captures: link_graph(captures, rules),
        _string_fields(*EDGE_COLUMNS),
    ),
    "page_inlinks": _Stage(
        ("link_graph",),
        lambda _, edges: page_inlinks(edges),
        {"url": "string", "num": "bigint"},
    ),
    "domain_inlinks": _Stage(
        ("link_graph",),
        lambda _, edges: domain_inlinks(edges),
        {"domain": "string", "num": "bigint"},
    ),
    "capture_inlinks": _Stage(
        ("parsed_captures", "page_inlinks", "domain_inlinks"),
        lambda _, parsed, *counts: get_capture_inlinks(parsed, InlinkCounts(*counts)),
        {
            **_string_fields("url", "digest", "domain"),
            "page_inlink_count": "bigint",
            "domain_inlink_count": "bigint",
        },
    ),
    "capture_boosts": _Stage(
        ("capture_inlinks",),
        lambda _, capture_inlinks: capture_boosts(capture_inlinks),
        {**_string_fields("url", "digest"), "boost": "double"},
        is_keyed=True,
    ),
    # In this format, the JSON field ``date`` holds the list of dates.
    "dedup_captures": _Stage(
        ("captures",),
        lambda _, captures: dedup_captures(captures).withColumnRenamed("dates", "date"),
        {**_string_fields("url", "digest", *DOCUMENT_FIELDS), "date": "array<string>"},
        is_keyed=True,
    ),
}


def import_captures(source: str, dataset: Dataset) -> DataFrame:
    """Decode the SequenceFiles at ``source`` once and write corrupt rows to the ``quarantine`` table.

    Returns all rows with their ``key``, the ``corrupt`` flag and the capture fields.
    """
    return _import_with_quarantine(source, CAPTURE_FIELDS, dataset, "quarantine")


def export_captures(captures: DataFrame, dataset: Dataset, keyed: bool = True) -> str:
    """Write captures losslessly to the ``captures`` table and return the output folder."""
    json_df = captures.select(*CAPTURE_FIELDS).withColumnsRenamed(JSON_FIELD_NAMES)
    return write_keyed_json(
        json_df, dataset, "captures", capture_key() if keyed else None
    )


def dedup_keyed_json(source: str, dataset: Dataset) -> DataFrame:
    """Deduplicate the captures at ``source`` into the ``dedup_captures`` table and return its decoded rows."""
    return JsonStages(dataset, {"captures": source}).produce("dedup_captures")[
        "dedup_captures"
    ]


def boosts_keyed_json(source: str, rules: SuffixRules, dataset: Dataset) -> DataFrame:
    """Run the five graph stages on the captures at ``source``, and return the decoded ``capture_boosts``."""
    return JsonStages(dataset, {"captures": source}, rules).produce("capture_boosts")[
        "capture_boosts"
    ]


def index_keyed_json(
    stage_paths: Mapping[str, str],
    rules: SuffixRules,
    dataset: Dataset,
    collection: str,
    shards: int = DEFAULT_SHARDS,
) -> ShardedIndex:
    """Resume a build from the outputs in ``stage_paths``, then index the deduplicated captures with their boosts."""
    tables = JsonStages(dataset, stage_paths, rules).produce(
        "dedup_captures", "capture_boosts"
    )
    deduped, boosts = (
        with_collection(table.drop("key"), collection) for table in tables.values()
    )
    return write_boosted_index(
        deduped.withColumnRenamed("date", "dates"), boosts, dataset, shards
    )


class JsonStages:
    """Runs the stages of one build. ``stage_paths`` maps any precomputed stages to a folder or file glob.

    Corrupt input rows go to the dataset's ``quarantine`` table, or to ``quarantine_<stage>`` for stages
    downstream of the captures. Every other stage is written to the dataset and read back from it.
    """

    def __init__(
        self,
        dataset: Dataset,
        stage_paths: Mapping[str, str],
        rules: SuffixRules | None = None,
    ):
        self._dataset = dataset
        self._stored = stage_paths
        self._rules = rules
        self._tables: dict[str, DataFrame] = {}

    def produce(self, *names: str) -> dict[str, DataFrame]:
        """Return the decoded rows of the named stages, including ``key``, running only required stages not yet run."""
        with self._dataset.transaction():
            while ready_stages := set().union(*map(self._next_for, names)):
                run_concurrently(
                    self._dataset.spark,
                    *[partial(self._run, name) for name in ready_stages],
                )
        return {name: self._tables[name] for name in names}

    def _next_for(self, name: str) -> set[str]:
        """Return the pending stages that are ready to run, among ``name`` and its upstream dependencies."""
        if name in self._tables:
            return set()
        if name in self._stored:
            return {name}
        if name not in _STAGES:
            raise ValueError(f"no files are given for {name}")
        return set().union(*map(self._next_for, _STAGES[name].needs)) or {name}

    def _run(self, name: str) -> None:
        if name in self._stored:
            fields = _STAGES[name].fields if name in _STAGES else CAPTURE_FIELDS
            quarantine_table = f"quarantine_{name}" if name in _STAGES else "quarantine"
            decoded = _import_with_quarantine(
                self._stored[name], fields, self._dataset, quarantine_table
            ).filter("NOT corrupt")
        else:
            dependencies, transform, fields, is_keyed = _STAGES[name]
            df = transform(
                self._rules, *[self._tables[dep].drop("key") for dep in dependencies]
            )
            folder = write_keyed_json(
                df, self._dataset, name, capture_key() if is_keyed else None
            )
            decoded = decode_json(read_keyed_json(self._dataset.spark, folder), fields)
        self._tables[name] = decoded.drop("corrupt", "value")


def _import_with_quarantine(
    source: str, fields: Mapping[str, str], dataset: Dataset, quarantine_table: str
) -> DataFrame:
    decoded = materialize(decode_json(read_keyed_json(dataset.spark, source), fields))
    with dataset.transaction():
        dataset.replace(quarantine_table, get_corrupt_rows(decoded))
    return decoded
