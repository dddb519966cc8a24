"""Approximate inbound reachability counts using HyperLogLog sketches (Boldi, Rosa and Vigna, 2011)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, hll_sketch_agg, hll_union_agg

from crawlframe.graph.arcs import get_nodes
from crawlframe.scaling.joins import lookup_join
from crawlframe.scaling.scratch import materialize

# 2,048 registers give a standard error of 2.3% and use at most 2 KB per node.
SKETCH_BITS = 11


def approx_reach(arcs: DataFrame, max_hops: int = 3) -> DataFrame:
    """Estimate how many other nodes reach each node within k hops, as ``within_1`` to ``within_<max_hops>``.

    Each node's sketch starts with the node itself and is merged with its predecessors' sketches once
    per hop, so multi-hop node pairs are never enumerated. ``within_1`` is exact.
    """
    self_loops = get_nodes(arcs).selectExpr("node AS src", "node AS dest")
    transitions = materialize(arcs.union(self_loops))
    reach = transitions.groupBy(expr("dest AS node")).agg(
        hll_sketch_agg("src", SKETCH_BITS).alias("sketch"),
        expr("count(*) - 1 AS within_1"),
    )
    for hops in range(2, max_hops + 1):
        previous_counts = [
            expr(f"max(if(src = dest, within_{k}, 0)) AS within_{k}")
            for k in range(1, hops)
        ]
        messages = lookup_join(
            transitions, reach.withColumnRenamed("node", "src"), "src", "inner"
        )
        merged = messages.groupBy(expr("dest AS node")).agg(
            hll_union_agg("sketch").alias("sketch"), *previous_counts
        )
        estimate = expr(f"greatest(hll_sketch_estimate(sketch) - 1, within_{hops - 1})")
        reach = merged.withColumn(f"within_{hops}", estimate)
    return reach.drop("sketch")
