"""Weakly and strongly connected components (SCCs), and the bow-tie decomposition around the largest SCC."""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from crawlframe.graph.arcs import (
    symmetrize_arcs,
    contract_graph,
    compute_degrees,
    flatten_levels,
    assign_group_ids,
    get_nodes,
    reverse_arcs,
)
from crawlframe.graph.paths import advance, build_transitions, nearest_origins
from crawlframe.scaling.joins import lookup_join
from crawlframe.scaling.parallel import run_concurrently
from crawlframe.scaling.scratch import materialize, materialize_with_metrics

_CLUSTER_RADIUS = 5


def connected_components(arcs: DataFrame, extra_nodes: DataFrame) -> DataFrame:
    """Return the weakly connected ``component`` and ``component_size`` of each node in ``arcs`` or ``extra_nodes``.

    Each node is assigned to the node with the smallest hash within a few hops, and each cluster is
    contracted into one node for the next level. Randomized contraction needs a logarithmic number of
    levels regardless of path length (Bögeholz, Brand and Todor, 2020).
    """
    levels = []
    edges = materialize(symmetrize_arcs(arcs))
    for level in count():
        origins = _init_hashed_origins(
            edges.selectExpr("src AS node").distinct(), seed=level
        )
        transitions = materialize(build_transitions(edges, origins, arc_length=0))
        min_origins = advance(
            origins.selectExpr("*", "0 AS distance", "true AS fresh"),
            transitions,
            _CLUSTER_RADIUS,
        )
        levels.append(
            materialize(min_origins.selectExpr("node", "origin.node AS label"))
        )
        contracted = contract_graph(edges, levels[-1]).filter("src != dest").distinct()
        edges, metrics = materialize_with_metrics(contracted, joins=F.count("*"))
        if not metrics["joins"]:
            break
    isolated_nodes = (
        extra_nodes.distinct()
        .join(levels[0], "node", "left_anti")
        .selectExpr("node", "node AS label")
    )
    return assign_group_ids(
        materialize(flatten_levels(levels).union(isolated_nodes)), "component"
    )


def decompose_bow_tie(arcs: DataFrame) -> DataFrame:
    """Return each node's strongly connected ``component``, ``component_size`` and ``region`` around the largest SCC.

    The node with the highest product of in- and out-degree is almost certainly in the giant SCC, so a
    forward-backward search from it finds that SCC directly. Only the small remainder is then split by
    colouring (Slota, Rajamanickam and Madduri, 2014). ``arcs`` should already be materialized.
    """
    pivot_candidates = compute_degrees(arcs).orderBy(
        expr("-1D * in_degree * out_degree"), "node"
    )
    regions = _classify_regions(arcs, materialize(pivot_candidates.limit(1)))
    core_labels = regions.filter("region = 'core'").selectExpr("node", "'' AS label")
    remaining_arcs = _induced_subgraph(arcs, regions.filter("region != 'core'"))
    labels = regions.join(
        reduce(
            DataFrame.unionByName, _find_nontrivial_sccs(remaining_arcs), core_labels
        ),
        "node",
        "left",
    )
    components = materialize(
        assign_group_ids(
            labels.withColumn("label", expr("nvl(label, node)")), "component"
        )
    )

    largest_scc_pivot = components.orderBy(desc("component_size"), "node").limit(1)
    if not largest_scc_pivot.filter("region != 'core'").isEmpty():
        components = components.drop("region").join(
            _classify_regions(arcs, largest_scc_pivot), "node"
        )
    return components.select("node", "component", "component_size", "region")


def _classify_regions(arcs: DataFrame, pivot: DataFrame) -> DataFrame:
    """Return each node's ``region`` relative to a single pivot ``node``: core, in, out, attached or apart."""
    start = pivot.selectExpr("node", "true AS origin")
    directions = {
        "leads_in": reverse_arcs(arcs),
        "led_to": arcs,
        "attached": symmetrize_arcs(arcs),
    }
    searches = [
        partial(nearest_origins, start, search_arcs, arc_length=0)
        for search_arcs in directions.values()
    ]
    reachability = get_nodes(arcs)
    for name, reached in zip(
        directions, run_concurrently(arcs.sparkSession, *searches)
    ):
        reachability = reachability.join(
            reached.selectExpr("node", f"origin AS {name}"), "node", "left"
        )
    region_sql = """
        CASE WHEN leads_in AND led_to THEN 'core' WHEN leads_in THEN 'in' WHEN led_to THEN 'out'
             WHEN attached THEN 'attached' ELSE 'apart' END AS region"""
    return materialize(reachability.selectExpr("node", region_sql))


def _find_nontrivial_sccs(arcs: DataFrame) -> Iterator[DataFrame]:
    """Yield ``(node, label)`` DataFrames that together cover every SCC with more than one node.

    Each node is coloured with its minimum-hash ancestor and its minimum-hash descendant. If the two
    colours match, they identify its SCC. Nodes that differ in either colour cannot share an SCC,
    so the arcs between them are dropped and all remaining subgraphs are split again in parallel.
    """
    for iteration in count():
        arcs, metrics = materialize_with_metrics(arcs, arcs=F.count("*"))
        if not metrics["arcs"]:
            return
        pivots = _init_hashed_origins(
            compute_degrees(arcs).filter("in_degree > 0 AND out_degree > 0"),
            seed=iteration,
        )
        forward_labels, backward_labels = run_concurrently(
            arcs.sparkSession,
            partial(nearest_origins, pivots, arcs, arc_length=0),
            partial(nearest_origins, pivots, reverse_arcs(arcs), arc_length=0),
        )
        colours = forward_labels.selectExpr("node", "origin.node AS above")
        colours = colours.join(
            backward_labels.selectExpr("node", "origin.node AS below"), "node"
        )
        yield colours.filter("above = below").selectExpr("node", "above AS label")
        arcs = _induced_subgraph(arcs, colours.filter("above != below"))


def _init_hashed_origins(nodes: DataFrame, seed: int) -> DataFrame:
    """Initialize each node as its own ``origin``, a struct that sorts by the node's seeded hash."""
    return nodes.selectExpr(
        "node", f"struct(xxhash64(node, {seed}) AS rank, node) AS origin"
    )


def _induced_subgraph(arcs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the arcs whose endpoints are both in ``nodes`` and match on all its other columns."""
    outgoing_arcs = lookup_join(
        arcs, nodes.withColumnRenamed("node", "src"), "src", "inner"
    )
    dest_nodes = nodes.withColumnRenamed("node", "dest")
    return lookup_join(
        outgoing_arcs, dest_nodes, dest_nodes.columns, "left_semi"
    ).select("src", "dest")
