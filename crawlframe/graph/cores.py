"""K-core decomposition and triangle counting on the graph of reciprocal links."""

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, least

from crawlframe.graph.arcs import get_reciprocal_arcs, get_nodes
from crawlframe.graph.paths import nearest_origins
from crawlframe.scaling.joins import lookup_join
from crawlframe.scaling.parallel import run_concurrently
from crawlframe.scaling.scratch import materialize, materialize_with_metrics

_STEPS_PER_QUERY = 2

# A graph that has not converged after this many queries probably contains long chains.
_QUERIES_BEFORE_CASCADE = 5


def compute_reciprocal_link_metrics(arcs: DataFrame) -> DataFrame:
    """Return each node's degree (``partners``), ``core_number`` and ``triangles`` in the reciprocal link graph."""
    edges = materialize(get_reciprocal_arcs(arcs))
    degrees = materialize(
        edges.groupBy(expr("src AS node")).agg(expr("count(*) AS partners"))
    )
    core_numbers, triangle_counts = run_concurrently(
        arcs.sparkSession,
        lambda: compute_core_numbers(edges, degrees),
        lambda: materialize(count_triangles(edges, degrees)),
    )
    node_metrics = (
        get_nodes(arcs)
        .join(degrees, "node", "left")
        .join(core_numbers, "node", "left")
        .join(triangle_counts, "node", "left")
    )
    return node_metrics.fillna(0)


def compute_core_numbers(edges: DataFrame, degrees: DataFrame) -> DataFrame:
    """Compute each node's exact ``core_number``. ``edges`` must contain every edge in both directions.

    Estimates start at the node's degree and are repeatedly replaced by the h-index of its neighbours'
    estimates, which converges to the core number (Lü, Zhou, Zhang and Stanley, 2016).
    """
    estimates = degrees.selectExpr("node AS src", "partners AS value")
    previous_total = None
    for query_index in count():
        if query_index >= _QUERIES_BEFORE_CASCADE:
            estimates = _cascade_core_decrements(edges, estimates)
        for _ in range(_STEPS_PER_QUERY):
            estimates = _compute_h_index(edges, estimates)
        estimates, metrics = materialize_with_metrics(estimates, total=F.sum("value"))
        if metrics["total"] == previous_total:
            break
        previous_total = metrics["total"]
    return estimates.selectExpr("src AS node", "CAST(value AS int) AS core_number")


def count_triangles(edges: DataFrame, degrees: DataFrame) -> DataFrame:
    """Count the ``triangles`` at each node, omitting nodes that have none.

    Each edge is oriented towards its higher-degree endpoint. This bounds out-degree by the square root
    of twice the edge count, so adjacency lists are safe to collect and intersect, even around a hub.
    """
    ranked_edges = edges
    for endpoint in ("src", "dest"):
        ranked_edges = lookup_join(
            ranked_edges,
            degrees.selectExpr(f"node AS {endpoint}", f"partners AS {endpoint}_rank"),
            endpoint,
            "inner",
        )
    oriented_edges = ranked_edges.filter(
        "src_rank < dest_rank OR (src_rank = dest_rank AND src < dest)"
    ).select("src", "dest")
    adjacency = oriented_edges.groupBy("src").agg(expr("collect_list(dest) AS above"))
    adjacency_pairs = lookup_join(
        oriented_edges.join(adjacency, "src"),
        adjacency.selectExpr("src AS dest", "above AS above_dest"),
        "dest",
        "inner",
    )
    triangles = adjacency_pairs.selectExpr(
        "src", "dest", "explode(array_intersect(above, above_dest)) AS apex"
    )
    triangle_nodes = triangles.selectExpr("explode(array(src, dest, apex)) AS node")
    return triangle_nodes.groupBy("node").agg(expr("count(*) AS triangles"))


def _compute_h_index(edges: DataFrame, estimates: DataFrame) -> DataFrame:
    """Compute the h-index of each node's neighbour estimates.

    The window runs over a histogram, so even a hub's partition has only one row per distinct value.
    """
    histogram = (
        lookup_join(edges, estimates, "src", "inner").groupBy("dest", "value").count()
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("dest").orderBy(desc("value"))
    )
    candidates = histogram.select(
        expr("dest AS src"), least("value", cumulative_count).alias("value")
    )
    return candidates.groupBy("src").agg(expr("max(value) AS value"))


def _cascade_core_decrements(edges: DataFrame, estimates: DataFrame) -> DataFrame:
    """Apply in bulk the decrements that would otherwise propagate one hop per iteration, e.g. along a broken web ring.

    A node with just enough neighbours to support its estimate is decremented whenever a neighbour with the same estimate is.
    """
    dest_estimates = estimates.selectExpr("src AS dest", "value AS own")
    edge_estimates = lookup_join(
        lookup_join(edges, estimates, "src", "inner"), dest_estimates, "dest", "inner"
    )
    slack = materialize(
        edge_estimates.groupBy("dest").agg(
            expr("count_if(value >= own) - max(own) AS spare")
        )
    )
    cascade_arcs = lookup_join(
        edge_estimates.filter("value = own"),
        slack.filter("spare = 0"),
        "dest",
        "left_semi",
    )
    cascade_sources = slack.filter("spare < 0").selectExpr(
        "dest AS node", "1 AS origin"
    )
    decrements = nearest_origins(
        cascade_sources, cascade_arcs, arc_length=0
    ).selectExpr("node AS src", "origin AS fall")
    return estimates.join(decrements, "src", "left").selectExpr(
        "src", "value - nvl(fall, 0) AS value"
    )
