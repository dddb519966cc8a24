"""Detect mirror domains with an exact set-similarity join on their digests.

Joining domains on every shared digest would pair all domains that serve a default error page. Prefix
filtering (Xiao, Wang, Lin and Yu, 2008) avoids that without false negatives: with each set sorted by
ascending digest frequency, two sufficiently similar sets must share a digest in their prefixes.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from crawlframe.scaling.joins import lookup_join
from crawlframe.scaling.parallel import get_task_count
from crawlframe.scaling.scratch import materialize

# Keeps the overlap bound conservative despite floating-point error in products such as 3 * (2 / 3).
_SIMILARITY_EPSILON = "1e-9"

# Each digest's self-join is split into square tiles with at least this many domains per side.
_TILE_SIZE = 100


def mirror_domains(
    parsed: DataFrame, min_similarity: float = 0.5, min_shared: int = 3
) -> DataFrame:
    """Return domain pairs with at least ``min_shared`` shared digests and ``min_similarity`` Jaccard similarity."""
    domain_digests = materialize(
        parsed.filter("digest != ''").select("domain", "digest").distinct()
    )
    ranked = materialize(rank_by_rarity(domain_digests))
    candidates = candidate_pairs(ranked, min_similarity, min_shared)

    candidate_digests = lookup_join(
        ranked.selectExpr("domain AS small", "digest"), candidates, "small", "inner"
    )
    shared_digests = lookup_join(
        candidate_digests,
        ranked.selectExpr("domain AS large", "digest"),
        ["large", "digest"],
        "left_semi",
    )
    pairs = shared_digests.groupBy(*candidates.columns).agg(expr("count(*) AS shared"))
    return pairs.selectExpr(
        "least(small, large) AS domain_a",
        "greatest(small, large) AS domain_b",
        "if(small < large, small_size, large_size) AS digests_a",
        "if(small < large, large_size, small_size) AS digests_b",
        "shared",
        "shared / (small_size + large_size - shared) AS similarity",
    ).filter(f"shared >= {min_shared} AND similarity >= {min_similarity}D")


def rank_by_rarity(domain_digests: DataFrame) -> DataFrame:
    """Return the ``(domain, digest)`` rows for shared digests, with ``frequency``, ``size`` and ``remaining``.

    ``remaining`` counts the domain's digests that are at least as frequent. It is computed from a
    frequency histogram, so no task has to sort all digests of a large domain.
    """
    frequencies = domain_digests.groupBy("digest").agg(expr("count(*) AS frequency"))
    with_frequency = lookup_join(domain_digests, frequencies, "digest", "inner")
    domain_window = Window.partitionBy("domain")
    histogram = with_frequency.groupBy("domain", "frequency").count()
    ranks = histogram.select(
        "domain",
        "frequency",
        F.sum("count").over(domain_window).alias("size"),
        F.sum("count")
        .over(domain_window.orderBy(desc("frequency")))
        .alias("remaining"),
    )
    return lookup_join(
        with_frequency.filter("frequency > 1"), ranks, ["domain", "frequency"], "inner"
    )


def candidate_pairs(
    ranked: DataFrame, min_similarity: float, min_shared: int
) -> DataFrame:
    """Return domain pairs that share a digest with enough digests remaining in both sets to reach the required overlap.

    Parked domains serve only boilerplate pages, so they all qualify. The pairs for a frequent digest are
    therefore generated in tiles with a fixed task count, as Spark would size the tasks by their small input.
    """
    num_tasks = get_task_count(ranked.sparkSession)
    tile_keys = ["digest", "small_band", "large_band"]
    num_bands_sql = f"int(least(ceil(frequency / {_TILE_SIZE}), 4 * sqrt({num_tasks})))"

    def min_overlap_sql(total_size: str) -> str:
        return f"greatest({min_shared}, ({total_size}) * {min_similarity / (1 + min_similarity)}D - {_SIMILARITY_EPSILON})"

    def build_join_side(side: str, other_side: str, min_other_size: str) -> DataFrame:
        prefix = ranked.filter(
            f"remaining >= {min_overlap_sql(f'size + {min_other_size}')}"
        )
        return prefix.selectExpr(
            *(
                "digest",
                f"domain AS {side}",
                f"size AS {side}_size",
                f"remaining AS {side}_left",
            ),
            f"pmod(hash(domain), {num_bands_sql}) AS {side}_band",
            f"explode(sequence(0, {num_bands_sql} - 1)) AS {other_side}_band",
        ).repartition(num_tasks, *tile_keys)

    prefix_matches = build_join_side(
        "large", "small", f"size * {min_similarity}D"
    ).join(build_join_side("small", "large", "size"), tile_keys)
    return (
        prefix_matches.filter(
            "small_size < large_size OR (small_size = large_size AND small < large)"
        )
        .filter(
            f"least(small_left, large_left) >= {min_overlap_sql('small_size + large_size')}"
        )
        .select("small", "small_size", "large", "large_size")
        .distinct()
    )
