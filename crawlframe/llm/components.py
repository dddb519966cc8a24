"""Connected components of a graph of 64-bit values, such as near-duplicate fingerprints."""

from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, expr

from crawlframe.scaling.joins import lookup_join
from crawlframe.scaling.scratch import materialize_with_metrics, release

# Number of Arrow batches a task contracts at once: a million links at Spark's default batch size.
_BATCHES_AT_ONCE = 100


def link_to_roots(links: DataFrame) -> DataFrame:
    """Link each non-root node to its component's minimum, given ``(node, parent)`` links with ``parent < node``.

    Each iteration repartitions the links by node and contracts them within each partition. Pointer
    jumping then redirects each link to its grandparent, which halves long chains. To avoid skew, a
    large component is partitioned by member, never by root.
    """
    links = current = links.selectExpr("node", "parent", "true AS moved")
    while True:
        previous = current
        partitioned = links.repartition("node").sortWithinPartitions("node")
        contracted = partitioned.mapInArrow(
            _contract_partition, "node bigint, parent bigint, moved boolean"
        )
        current, metrics = materialize_with_metrics(contracted, moved=count_if("moved"))
        release(previous)
        if not metrics["moved"]:
            return current.drop("moved")
        grandparents = (
            current.groupBy("node")
            .agg(expr("min(parent) AS above"))
            .withColumnRenamed("node", "parent")
        )
        links = lookup_join(current, grandparents, "parent")
        links = links.selectExpr(
            "node", "nvl(above, parent) AS parent", "above IS NOT NULL AS moved"
        )


def build_star_links(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce each component to a star: one link from each non-root node to the minimum, sorted by node."""
    values, indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    roots = np.arange(len(values))
    edges = indices.reshape(2, -1)
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        edges = roots[edges]
    has_parent = roots != np.arange(len(values))
    return values[has_parent], values[roots[has_parent]]


def _contract_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    carryover = []
    for chunk in batched(batches, _BATCHES_AT_ONCE):
        nodes, parents, changed = map(
            np.concatenate, zip(*[batch.columns for batch in (*carryover, *chunk)])
        )
        changed = changed.any() or np.any(
            (nodes[1:] == nodes[:-1]) & (parents[1:] != parents[:-1])
        )
        nodes, parents = build_star_links(nodes, parents)
        links = pa.record_batch(
            {"node": nodes, "parent": parents, "moved": np.full(len(nodes), changed)}
        )
        # Carry over the last node, as it may have more links in the next chunk.
        carryover = [links[-1:]]
        yield links[:-1]
    yield from carryover
