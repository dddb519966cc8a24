"""Graph traversal to any depth: multi-source shortest paths and pointer jumping."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, expr, lit

from crawlframe.scaling.joins import lookup_join
from crawlframe.scaling.scratch import materialize, materialize_with_metrics, release

# Steps per Spark query before the labels are materialized and checked for convergence. Many searches converge early.
_INITIAL_QUERY_STEPS = 4
_SUBSEQUENT_QUERY_STEPS = 10


def nearest_origins(
    starts: DataFrame, arcs: DataFrame, arc_length: int = 1
) -> DataFrame:
    """Return the minimum ``(distance, origin)`` of each node reachable from the ``(node, origin)`` rows of ``starts``.

    With ``arc_length=0`` this is the smallest origin that reaches the node. Only newly improved labels
    are propagated. Long chains, such as calendar crawler traps, are compressed between
    queries, so they take a logarithmic number of steps.
    """
    transitions = materialize(build_transitions(arcs, starts, arc_length))
    labels = starts.selectExpr("node", "0 AS distance", "origin", "true AS fresh")
    for query_index in count():
        previous = labels
        next_labels = advance(
            labels,
            transitions,
            _SUBSEQUENT_QUERY_STEPS if query_index else _INITIAL_QUERY_STEPS,
        )
        labels, metrics = materialize_with_metrics(next_labels, fresh=count_if("fresh"))
        release(previous)
        if not metrics["fresh"]:
            break
        if query_index:
            previous = transitions
            transitions = materialize(_compress_chains(transitions, labels))
            release(previous)
    release(transitions)
    return labels.drop("fresh")


def build_transitions(arcs: DataFrame, starts: DataFrame, arc_length: int) -> DataFrame:
    """Return the arcs with a ``length``, plus zero-length self-loops that let nodes retain their current labels."""
    nodes = arcs.selectExpr("dest AS node").union(starts.select("node")).distinct()
    non_loop_arcs = arcs.filter("src != dest").selectExpr(
        "src", "dest", f"{arc_length} AS length"
    )
    return non_loop_arcs.union(
        nodes.selectExpr("node AS src", "node AS dest", "0 AS length")
    )


def advance(labels: DataFrame, moves: DataFrame, steps: int) -> DataFrame:
    """Propagate labels for ``steps`` iterations, keeping the minimum of each node's own and its predecessors' labels."""
    min_label = expr(
        "min(struct(distance + length AS distance, origin, src != dest AS fresh)) AS best"
    )
    labels = labels.withColumnRenamed("node", "src")
    for _ in range(steps):
        messages = lookup_join(moves, labels, "src", "inner").filter(
            "fresh OR src = dest"
        )
        labels = (
            messages.groupBy("dest").agg(min_label).selectExpr("dest AS src", "best.*")
        )
    return labels.withColumnRenamed("src", "node")


def resolve_pointers(pointers: DataFrame) -> DataFrame:
    """Follow ``(node, target)`` rows, one per node, to the first target that has no row of its own.

    Returns each ``node`` with that final ``target`` and the ``hops`` to it, both null if the path enters a cycle.
    Pointer jumping doubles the distance covered per iteration. Once an iteration resolves no new path,
    all remaining paths lead into cycles.
    """
    unresolved_count = expr("count_if(NOT ended)")
    successors = pointers.selectExpr("node AS target", "true AS continues")
    initial_paths = lookup_join(pointers, successors, "target").selectExpr(
        "node", "target", "1L AS hops", "continues IS NULL AS ended"
    )
    paths, metrics = materialize_with_metrics(
        initial_paths, unfinished=unresolved_count
    )
    previous_count = None
    while metrics["unfinished"] not in (0, previous_count):
        previous_paths = paths
        previous_count = metrics["unfinished"]
        successors = paths.selectExpr(
            "node AS target", "struct(target, hops, ended) AS rest"
        )
        extended_paths = lookup_join(
            paths.filter("NOT ended"), successors, "target", "inner"
        ).selectExpr("node", "rest.target", "hops + rest.hops AS hops", "rest.ended")
        paths, metrics = materialize_with_metrics(
            extended_paths.union(paths.filter("ended")), unfinished=unresolved_count
        )
        release(previous_paths)
    return paths.selectExpr(
        "node",
        "if(ended, target, NULL) AS target",
        "CAST(if(ended, hops, NULL) AS int) AS hops",
    )


def _compress_chains(moves: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace each transition within a chain with shortcuts from the predecessors of its source.

    Chain nodes have one or two predecessors, so none ends up with more than four. Results are unchanged:
    the bypassed node has already propagated its label, and a better one can only come from its predecessors.
    """
    chain_nodes = (
        moves.filter("src != dest")
        .groupBy("dest")
        .count()
        .filter("count <= 2")
        .select("dest")
    )
    flagged = lookup_join(moves, chain_nodes.withColumn("is_thin", lit(True)), "dest")
    predecessors = flagged.filter("is_thin AND src != dest").selectExpr(
        "dest AS src", "src AS entry", "length AS lead"
    )
    bypassable = predecessors.join(
        labels.filter("fresh").selectExpr("node AS src"), "src", "left_anti"
    )
    chain_arcs = lookup_join(
        flagged.filter("is_thin AND src != dest"), bypassable, "src"
    )
    shortcuts = chain_arcs.selectExpr(
        "nvl(entry, src) AS src", "dest", "length + nvl(lead, 0) AS length"
    )
    shortest_arcs = (
        shortcuts.filter("src != dest")
        .groupBy("src", "dest")
        .agg(expr("min(length) AS length"))
    )
    return shortest_arcs.unionByName(
        flagged.filter("is_thin IS NULL OR src = dest").drop("is_thin")
    )
