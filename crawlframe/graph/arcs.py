"""Helpers for graphs stored as ``(src, dest)`` arcs and node groupings stored as ``(node, label)``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from crawlframe.scaling.joins import lookup_join


def build_domain_arcs(links: DataFrame) -> DataFrame:
    """Return one arc per ordered pair of linked domains."""
    return links.selectExpr("src_domain AS src", "dest_domain AS dest").distinct()


def get_nodes(arcs: DataFrame) -> DataFrame:
    """Return the distinct arc endpoints as ``node``."""
    return arcs.selectExpr("explode(array(src, dest)) AS node").distinct()


def compute_degrees(arcs: DataFrame) -> DataFrame:
    """Compute the ``in_degree`` and ``out_degree`` of each ``node``."""
    endpoints = arcs.selectExpr("posexplode(array(dest, src)) AS (leaves, node)")
    return endpoints.groupBy("node").agg(
        expr("sum(1 - leaves) AS in_degree"), expr("sum(leaves) AS out_degree")
    )


def reverse_arcs(arcs: DataFrame) -> DataFrame:
    return arcs.selectExpr("dest AS src", "src AS dest")


def symmetrize_arcs(arcs: DataFrame) -> DataFrame:
    """Return one arc in each direction for every pair of adjacent nodes."""
    return arcs.selectExpr("stack(2, src, dest, dest, src) AS (src, dest)").distinct()


def get_reciprocal_arcs(arcs: DataFrame) -> DataFrame:
    """Return the arcs whose reverse arc also exists."""
    return arcs.join(reverse_arcs(arcs), ["src", "dest"], "left_semi")


def contract_graph(arcs: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace both endpoints of every arc with their labels, preserving other columns."""
    for endpoint in ("src", "dest"):
        labeled_arcs = lookup_join(
            arcs, labels.selectExpr(f"node AS {endpoint}", "label"), endpoint, "inner"
        )
        arcs = labeled_arcs.selectExpr(
            f"* EXCEPT ({endpoint}, label)", f"label AS {endpoint}"
        )
    return arcs


def flatten_levels(levels: Sequence[DataFrame]) -> DataFrame:
    """Resolve each first-level node to its final label. Each level maps the previous level's labels to new ones."""
    labels = levels[-1].select("node", "label")
    for level in reversed(levels[:-1]):
        parent_labels = labels.selectExpr("node AS label", "label AS final")
        labels = lookup_join(
            level.select("node", "label"), parent_labels, "label"
        ).selectExpr("node", "nvl(final, label) AS label")
    return labels


def assign_group_ids(labels: DataFrame, id_col: str) -> DataFrame:
    """Replace ``label`` with the group's minimum node as ``<id_col>`` and its node count as ``<id_col>_size``."""
    groups = labels.groupBy("label").agg(
        expr(f"min(node) AS {id_col}"), expr(f"count(*) AS {id_col}_size")
    )
    return lookup_join(labels, groups, "label", "inner").drop("label")
