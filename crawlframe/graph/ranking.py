"""Link analysis on the full graph: PageRank, TrustRank and HITS (hubs and authorities).

Each iteration is one join and one sum. Map-side partial aggregation keeps a page with a billion
inlinks from becoming a hot key. Several iterations run as one query, which shuffles the arcs only once.
"""

from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, monotonically_increasing_id

from crawlframe.graph.arcs import compute_degrees
from crawlframe.scaling.joins import lookup_join
from crawlframe.scaling.scratch import materialize, materialize_with_metrics, release

DAMPING = 0.85
ITERATIONS_PER_QUERY = 8


def page_rank(
    edges: DataFrame, damping: float = DAMPING, tolerance: float = 1e-3
) -> DataFrame:
    """Return each URL's PageRank ``score``, accurate to a relative ``tolerance``, and its number of ``inlinks``.

    Solves ``x = 1 + Ax``, whose solution is proportional to PageRank, so dangling nodes (no outlinks) need
    no global sum and are only included in the last iteration. If ``residual = 1 + Ax - x`` is at most ``e``
    everywhere, each score is within ``e`` of its solution, and within ``2e / (1 - e)`` after normalization.
    """
    nodes, arcs = _encode_node_ids(edges, weight=f"{damping}D / out_degree")
    non_dangling_arcs = arcs.filter("leads_on")
    base = nodes.filter("out_degree > 0").selectExpr(
        "node", "1D AS score", "0D AS residual"
    )

    # Rank sinks (sites that link only to each other) converge slowest, by exactly the damping factor per iteration.
    # Extrapolating from two iterations removes that error component (Haveliwala et al., 2003).
    second_iterate = _propagate_scores(
        _propagate_scores(
            base.selectExpr("node", "0D AS score", "1D AS residual"),
            non_dangling_arcs,
            base,
        ),
        non_dangling_arcs,
        base,
    )
    decay_sql = f"{damping**2}D"
    scores = second_iterate.selectExpr(
        "node",
        f"score / (1 - {decay_sql}) AS score",
        f"(residual - {decay_sql}) / (1 - {decay_sql}) AS residual",
    )
    while True:
        previous_scores = scores
        for _ in range(ITERATIONS_PER_QUERY):
            scores = _propagate_scores(scores, non_dangling_arcs, base)
        scores, metrics = materialize_with_metrics(
            scores, residual=expr("nvl(max(abs(residual)), 0)")
        )
        release(previous_scores)
        if metrics["residual"] <= tolerance / (2 + tolerance):
            break

    scores = _normalize_scores(
        _propagate_scores(
            scores.drop("residual"), arcs, nodes.selectExpr("node", "1D AS score")
        )
    )
    return nodes.join(scores, "node").selectExpr("url", "score", "in_degree AS inlinks")


def hubs_and_authorities(edges: DataFrame, iterations: int = 10) -> DataFrame:
    """Return each URL's ``hub`` and ``authority`` scores from Kleinberg's HITS, each normalized to sum to 1."""
    nodes, forward_arcs = _encode_node_ids(edges, weight="1D")
    backward_arcs = forward_arcs.selectExpr("dest AS src", "src AS dest", "weight")
    scores = nodes.selectExpr("node", "1D AS score")
    for batch in batched(
        [forward_arcs, *[backward_arcs, forward_arcs] * (iterations - 1)],
        ITERATIONS_PER_QUERY,
    ):
        scores = _normalize_scores(reduce(_propagate_scores, batch, scores))
    hubs = _normalize_scores(
        _propagate_scores(scores, backward_arcs)
    ).withColumnRenamed("score", "hub")
    scored = nodes.join(hubs, "node", "left").join(scores, "node", "left")
    return scored.selectExpr("url", "nvl(hub, 0) AS hub", "nvl(score, 0) AS authority")


def trust_rank(
    edges: DataFrame, seeds: DataFrame, iterations: int = 20, damping: float = DAMPING
) -> DataFrame:
    """Compute each domain's ``trust`` by propagating it from the ``seeds`` domains, weighted by link count.

    Dangling domains (no outlinks) redistribute their trust to the seeds. Since they all behave the same, they are
    lumped into one node, keyed by the empty string, until the last iteration. This avoids a global sum per iteration.
    """
    link_counts = materialize(
        edges.groupBy(expr("src_domain AS src"), expr("dest_domain AS dest")).count()
    )
    endpoints = link_counts.selectExpr(
        "stack(2, src, count, dest, 0L) AS (node, links)"
    )
    seed_flags = seeds.selectExpr("domain AS node", "true AS is_seed").distinct()
    flagged_nodes = (
        endpoints.groupBy("node")
        .agg(expr("sum(links) AS outlinks"))
        .join(seed_flags, "node", "left")
    )
    nodes, metrics = materialize_with_metrics(flagged_nodes, seeds=count("is_seed"))

    seed_weight_sql = f"1D / {max(metrics['seeds'], 1)}"
    sources = nodes.selectExpr("node AS src", "outlinks")
    transitions = lookup_join(link_counts, sources, "src", "inner").selectExpr(
        "src", "dest", f"{damping}D * count / outlinks AS weight"
    )
    transitions = transitions.union(
        nodes.filter("is_seed").selectExpr(
            "''", "node", f"{damping}D * {seed_weight_sql}"
        )
    )
    targets = nodes.selectExpr(
        "node AS dest", "if(outlinks > 0, node, '') AS lump", "is_seed"
    )
    arcs = materialize(
        lookup_join(transitions, targets.drop("is_seed"), "dest", "inner")
    )

    def build_seed_scores(node_col: str, total_trust: float) -> DataFrame:
        return targets.filter("is_seed").selectExpr(
            f"{node_col} AS node", f"{total_trust}D * {seed_weight_sql} AS score"
        )

    lumped_arcs = arcs.selectExpr("src", "lump AS dest", "weight")
    restart_scores = build_seed_scores("lump", 1 - damping)
    trust = (
        build_seed_scores("lump", 1).groupBy("node").agg(expr("sum(score) AS score"))
    )
    for batch in batched(range(iterations - 1), ITERATIONS_PER_QUERY):
        for _ in batch:
            trust = _propagate_scores(trust, lumped_arcs, restart_scores)
        trust = materialize(trust)
    scored = nodes.join(
        _propagate_scores(trust, arcs, build_seed_scores("dest", 1 - damping)),
        "node",
        "left",
    )
    return scored.selectExpr(
        "node AS domain", "is_seed IS NOT NULL AS is_seed", "nvl(score, 0) AS trust"
    )


def _encode_node_ids(edges: DataFrame, weight: str) -> tuple[DataFrame, DataFrame]:
    """Return each ``url`` with a numeric ``node`` ID, and the arcs between IDs, so iterations do not shuffle URLs."""
    edges = materialize(edges.select("src", "dest"))
    pages = compute_degrees(edges).withColumnRenamed("node", "url")
    # Partitioning and sort order are deterministic, so a retried task assigns the same IDs.
    nodes = materialize(
        pages.sortWithinPartitions("url").withColumn(
            "node", monotonically_increasing_id()
        )
    )
    sources = nodes.filter("out_degree > 0").selectExpr(
        "url AS src", "node AS src_node", f"{weight} AS weight"
    )
    targets = nodes.selectExpr(
        "url AS dest", "node AS dest_node", "out_degree > 0 AS leads_on"
    )
    arcs = lookup_join(
        lookup_join(edges, sources, "src", "inner"), targets, "dest", "inner"
    )
    return nodes, materialize(
        arcs.selectExpr("src_node AS src", "dest_node AS dest", "weight", "leads_on")
    )


def _propagate_scores(
    scores: DataFrame, arcs: DataFrame, base: DataFrame | None = None
) -> DataFrame:
    """Propagate each score column along weighted arcs and sum the contributions per ``node``, plus ``base`` if given."""
    score_cols = [column for column in scores.columns if column != "node"]
    messages = lookup_join(
        arcs, scores.withColumnRenamed("node", "src"), "src", "inner"
    )
    contributions = messages.selectExpr(
        "dest AS node", *[f"weight * {column} AS {column}" for column in score_cols]
    )
    if base is not None:
        contributions = contributions.union(base)
    return contributions.groupBy("node").agg(
        *[expr(f"sum({column}) AS {column}") for column in score_cols]
    )


def _normalize_scores(scores: DataFrame) -> DataFrame:
    """Materialize the scores and normalize them to sum to 1."""
    scores, metrics = materialize_with_metrics(scores, total=expr("nvl(sum(score), 1)"))
    return scores.withColumn("score", col("score") / metrics["total"])
