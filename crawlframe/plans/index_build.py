"""Build each collection's link graph, boosts, deduplicated documents and index from its captures.

Every stage publishes its tables together with the versions of its inputs. A stage reruns only for
collections whose input versions changed or whose output is missing, and processes them all in one
Spark job. The same mechanism lets an interrupted build resume.
"""

import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from crawlframe.functions.suffixes import SuffixRules
from crawlframe.operators.boosts import capture_boosts
from crawlframe.operators.captures import parsed_captures
from crawlframe.operators.dedup import dedup_captures
from crawlframe.operators.inlinks import (
    InlinkCounts,
    get_capture_inlinks,
    compute_inlink_counts,
)
from crawlframe.operators.links import link_graph
from crawlframe.plans.sharded_index import (
    DEFAULT_SHARDS,
    INDEX_TABLES,
    ShardedIndex,
    write_boosted_index,
)
from crawlframe.scaling.parallel import run_concurrently
from crawlframe.sources.collection_datasets import CollectionDatasets
from crawlframe.sources.tables import versions_by_collection

BY_COLLECTION = ("collection",)

log = logging.getLogger(__name__)


class StageFailedError(RuntimeError):
    """Raised when a build stage fails. The output of earlier stages remains published."""

    def __init__(self, stage: str, collections: Sequence[str]):
        super().__init__(f"stage {stage} failed for {', '.join(collections)}")
        self.stage, self.collections = stage, collections


class StageInputs(NamedTuple):
    """Inputs to a stage. ``read`` returns a table filtered to the collections being rebuilt."""

    read: Callable[[str], DataFrame]
    rules: SuffixRules
    shards: int


class Stage(NamedTuple):
    """A build stage. ``needs`` lists its dependencies: upstream stages, ``captures``, ``rules`` or ``shards``.

    Unless ``tables`` is set, the stage writes a single table with the same name as the stage.
    """

    name: str
    needs: tuple[str, ...]
    write: Callable[[StageInputs, CollectionDatasets], None]
    tables: tuple[str, ...] = ()


def _write_parsed_captures(inputs: StageInputs, output: CollectionDatasets) -> None:
    output.replace(
        "parsed_captures",
        parsed_captures(inputs.read("captures"), inputs.rules, BY_COLLECTION),
    )


def _write_link_graph(inputs: StageInputs, output: CollectionDatasets) -> None:
    output.replace(
        "link_graph", link_graph(inputs.read("captures"), inputs.rules, BY_COLLECTION)
    )


def _write_inlink_counts(inputs: StageInputs, output: CollectionDatasets) -> None:
    counts = compute_inlink_counts(inputs.read("link_graph"), BY_COLLECTION)
    run_concurrently(
        output.spark,
        lambda: output.replace("page_inlinks", counts.pages),
        lambda: output.replace("domain_inlinks", counts.domains),
    )


def _write_capture_inlinks(inputs: StageInputs, output: CollectionDatasets) -> None:
    counts = InlinkCounts(inputs.read("page_inlinks"), inputs.read("domain_inlinks"))
    output.replace(
        "capture_inlinks",
        get_capture_inlinks(inputs.read("parsed_captures"), counts, BY_COLLECTION),
    )


def _write_capture_boosts(inputs: StageInputs, output: CollectionDatasets) -> None:
    output.replace(
        "capture_boosts", capture_boosts(inputs.read("capture_inlinks"), BY_COLLECTION)
    )


def _write_dedup_captures(inputs: StageInputs, output: CollectionDatasets) -> None:
    output.replace(
        "dedup_captures", dedup_captures(inputs.read("captures"), BY_COLLECTION)
    )


def _write_index(inputs: StageInputs, output: CollectionDatasets) -> None:
    write_boosted_index(
        inputs.read("dedup_captures"),
        inputs.read("capture_boosts"),
        output,
        inputs.shards,
    )


# Build steps in execution order. Stages within a step run concurrently.
STEPS = (
    (
        Stage("parsed_captures", ("captures", "rules"), _write_parsed_captures),
        Stage("link_graph", ("captures", "rules"), _write_link_graph),
    ),
    (
        Stage(
            "inlink_counts",
            ("link_graph",),
            _write_inlink_counts,
            ("page_inlinks", "domain_inlinks"),
        ),
    ),
    (
        Stage(
            "capture_inlinks",
            ("parsed_captures", "inlink_counts"),
            _write_capture_inlinks,
        ),
        Stage("dedup_captures", ("captures",), _write_dedup_captures),
    ),
    (Stage("capture_boosts", ("capture_inlinks",), _write_capture_boosts),),
    (
        Stage(
            "index",
            ("dedup_captures", "capture_boosts", "shards"),
            _write_index,
            INDEX_TABLES,
        ),
    ),
)


class IndexBuild:
    """Builds the derived tables for a set of collections under ``root``, keeping each collection's data isolated."""

    def __init__(
        self,
        root: str,
        collections: Sequence[str],
        captures: DataFrame,
        rules: SuffixRules,
        shards: int = DEFAULT_SHARDS,
        steps: Sequence[Sequence[Stage]] = STEPS,
    ):
        self._spark = captures.sparkSession
        self._collections = list(collections)
        self._captures = captures
        self._rules = rules
        self._shards = shards
        self._steps = steps
        stages = [stage for step in steps for stage in step]
        self._outputs = {
            name: CollectionDatasets.open(self._spark, root, name, collections)
            for name, *_ in stages
        }
        self._stage_of = {
            table: stage.name
            for stage in stages
            for table in stage.tables or [stage.name]
        }
        self.rebuilt: dict[str, list[str]] = {}

    @property
    def index(self) -> ShardedIndex:
        return ShardedIndex(self._outputs["index"])

    def run(self, versions: Mapping[str, str] | None = None) -> "IndexBuild":
        """Rebuild stale stages and record in ``rebuilt`` which collections each stage processed.

        ``versions`` maps each collection to a version string that changes whenever its captures change.
        By default it is computed from the captures.
        """
        versions = (
            versions_by_collection(self._captures, self._collections)
            if versions is None
            else versions
        )
        settings = {"rules": self._rules.fingerprint, "shards": self._shards}
        source_versions = {
            name: {"captures": versions.get(name), **settings}
            for name in self._collections
        }
        for step in self._steps:
            run_concurrently(
                self._spark,
                *[partial(self._refresh, stage, source_versions) for stage in step],
            )
        return self

    def read(self, table: str, collections: Sequence[str] | None = None) -> DataFrame:
        """Read the captures or a stored table for ``collections``, which defaults to all in the build."""
        collections = self._collections if collections is None else collections
        if table == "captures":
            return self._captures.filter(col("collection").isin(list(collections)))
        return self._outputs[self._stage_of[table]].only(collections).read(table)

    def summary(self) -> DataFrame:
        """Return each stored table's name as ``dataset``, its ``row_count``, and whether the last run ``reused`` it."""
        counts = [
            self.read(table).selectExpr(
                f"'{table}' AS dataset",
                "count(*) AS row_count",
                f"{not self.rebuilt[stage]} AS reused",
            )
            for table, stage in self._stage_of.items()
        ]
        return reduce(DataFrame.unionByName, counts)

    def _refresh(
        self, stage: Stage, source_versions: dict[str, dict[str, Any]]
    ) -> None:
        datasets = self._outputs[stage.name].members
        versions = {
            name: {
                dep: self._version(dep, name, source_versions) for dep in stage.needs
            }
            for name in datasets
        }
        stale = [
            name
            for name, dataset in datasets.items()
            if dataset.notes.get("inputs") != versions[name] or not dataset.is_intact()
        ]
        log.info(
            "%s: rebuilding %d of %d collections", stage.name, len(stale), len(datasets)
        )
        if stale:
            try:
                with self._outputs[stage.name].only(stale).transaction() as output:
                    stage.write(
                        StageInputs(
                            partial(self.read, collections=stale),
                            self._rules,
                            self._shards,
                        ),
                        output,
                    )
                    for name in stale:
                        datasets[name].note(
                            inputs=versions[name], version=uuid.uuid4().hex
                        )
            except Exception as error:
                raise StageFailedError(stage.name, stale) from error
        self.rebuilt[stage.name] = stale

    def _version(
        self,
        dependency: str,
        collection: str,
        source_versions: dict[str, dict[str, Any]],
    ) -> Any:
        if dependency in self._outputs:
            return self._outputs[dependency].members[collection].notes["version"]
        return source_versions[collection][dependency]
