"""Community detection with a parallel variant of the Louvain method (Blondel et al., 2008)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from crawlframe.graph.arcs import (
    symmetrize_arcs,
    contract_graph,
    flatten_levels,
    assign_group_ids,
)
from crawlframe.scaling.joins import lookup_join
from crawlframe.scaling.scratch import materialize, materialize_with_metrics, release

MAX_SWEEPS = 8

# Local moves and graph contraction stop once the modularity gain falls below this threshold.
MIN_MODULARITY_GAIN = 0.004

# If more nodes move per sweep, neighbours swap communities or all collapse into the same one.
_ACTIVE_NODE_PERCENT = 50


def detect_communities(arcs: DataFrame, max_sweeps: int = MAX_SWEEPS) -> DataFrame:
    """Return each node with its number of ``neighbours``, its ``community`` and the ``community_size``.

    Nodes move to the neighbouring community with the highest modularity gain. Each community is then
    contracted into one node, and the process repeats until the gain is negligible. Hashing replaces
    random sampling, so the result is deterministic. Nodes move at most ``max_sweeps`` times per level.
    """
    graph, metrics = materialize_with_metrics(
        symmetrize_arcs(arcs).withColumn("weight", expr("1L")), total=F.count("*")
    )
    neighbour_counts = graph.groupBy(expr("src AS node")).agg(
        expr("count(*) AS neighbours")
    )
    levels = []
    for level in count():
        labels, gain = _optimize_modularity(
            graph, max(metrics["total"], 1), level, max_sweeps
        )
        levels.append(labels)
        if gain < MIN_MODULARITY_GAIN:
            break
        graph = materialize(
            contract_graph(graph, labels)
            .groupBy("src", "dest")
            .agg(expr("sum(weight) AS weight"))
        )
    return neighbour_counts.join(
        assign_group_ids(materialize(flatten_levels(levels)), "community"), "node"
    )


def _optimize_modularity(
    graph: DataFrame, total_weight: int, level: int, max_sweeps: int
) -> tuple[DataFrame, float]:
    """Run the local moving phase for one level and return the best labels and their modularity gain."""
    singletons = (
        graph.groupBy(expr("src AS node"))
        .agg(expr("sum(weight) AS degree"))
        .selectExpr("*", "node AS label")
    )
    labels, history = materialize(singletons), []
    for sweep in range(max_sweeps + 1):
        # Each sweep also computes the modularity gain of its input labels over singleton communities.
        sweep_result = _run_sweep(graph, labels, total_weight, seed=f"{level}.{sweep}")
        next_labels, metrics = materialize_with_metrics(
            sweep_result, gain=expr(f"nvl(sum(present_gain), 0) / {total_weight}")
        )
        history.append((metrics["gain"], labels))
        if sweep > 1 and history[-1][0] - history[-2][0] < MIN_MODULARITY_GAIN:
            break
        labels = next_labels
    gain, labels = max(history, key=lambda entry: round(entry[0], 9))
    release(*{next_labels, *[candidate for _, candidate in history]} - {labels})
    return labels, gain


def _run_sweep(
    graph: DataFrame, labels: DataFrame, total_weight: int, seed: str
) -> DataFrame:
    """Sample half the nodes by hash and assign each to the community with the highest modularity gain."""
    neighbour_labels = lookup_join(
        graph.filter("src != dest"),
        labels.selectExpr("node AS dest", "label"),
        "dest",
        "inner",
    )
    candidates = (
        neighbour_labels.selectExpr("src AS node", "label", "weight", "false AS is_own")
        .union(labels.selectExpr("node", "label", "0L", "true"))
        .groupBy("node", "label")
        .agg(expr("sum(weight) AS weight"), expr("max(is_own) AS is_own"))
        .filter(
            f"is_own OR pmod(xxhash64(node, '{seed}'), 100) < {_ACTIVE_NODE_PERCENT}"
        )
    )
    volumes = labels.groupBy("label").agg(expr("sum(degree) AS volume"))
    candidate_stats = lookup_join(
        lookup_join(candidates, labels.select("node", "degree"), "node", "inner"),
        volumes,
        "label",
        "inner",
    )
    gain_sql = f"weight - (volume - if(is_own, degree, 0)) / {total_weight} * degree"
    return candidate_stats.groupBy("node", "degree").agg(
        expr(
            f"max(struct({gain_sql}, is_own, xxhash64(label, '{seed}'), label)).label AS label"
        ),
        expr(f"sum(if(is_own, {gain_sql}, 0)) AS present_gain"),
    )
