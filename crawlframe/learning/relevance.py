"""Learn ranking weights for text match and inlink counts from relevance judgments."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from crawlframe.functions.suffixes import SuffixRules
from crawlframe.learning.training import feature_vector, with_estimate
from crawlframe.operators.boosts import inlink_magnitude
from crawlframe.operators.captures import drop_missing_hosts, with_host_and_domain
from crawlframe.operators.inlinks import InlinkCounts, with_inlink_counts
from crawlframe.search.corpus import Corpus
from crawlframe.search.ranking import aggregate_judgments, score_judged

MAX_GRADE = 3

# Hold out all rows of every fifth request, so that no request appears in both the train and test sets.
TEST_SPLIT_MODULUS = 5

# Predictors are treated as collinear when their squared correlation is this close to 1.
_COLLINEARITY_TOLERANCE = 1e-10


def fit_boost_weights(
    judgments: DataFrame, inlink_counts: InlinkCounts, rules: SuffixRules
) -> DataFrame:
    """Fit grade to the log page and domain inlink counts by least squares; the fit is null if it is not unique.

    With two predictors there is a closed-form solution, which needs only one aggregation of covariances.
    """
    graded = drop_missing_hosts(
        with_host_and_domain(judgments.filter("grade IS NOT NULL"), rules)
    )
    examples = with_inlink_counts(graded, inlink_counts).select(
        inlink_magnitude("page_inlink_count").alias("p"),
        inlink_magnitude("domain_inlink_count").alias("d"),
        expr("grade AS g"),
    )
    moments = examples.selectExpr(
        "count(*) AS examples",
        "min(p) < max(p) AND min(d) < max(d) AS both_vary",
        *[f"avg({x}) AS mean_{x}" for x in "pdg"],
        *[
            f"covar_pop({x}, {y}) AS {x}{y}"
            for x, y in ("pp", "pd", "pg", "dd", "dg", "gg")
        ],
    )
    determinant_sql = f"if(both_vary AND pp * dd - pd * pd > {_COLLINEARITY_TOLERANCE} * pp * dd, pp * dd - pd * pd, NULL)"
    coefficients = moments.selectExpr(
        "*",
        f"(pg * dd - dg * pd) / {determinant_sql} AS page_weight",
        f"(dg * pp - pg * pd) / {determinant_sql} AS domain_weight",
    )
    return coefficients.selectExpr(
        "examples",
        "mean_g - page_weight * mean_p - domain_weight * mean_d AS intercept",
        "page_weight",
        "domain_weight",
        "sqrt(abs(gg - page_weight * pg - domain_weight * dg)) AS rmse",
    )


def learned_search_ranking(
    corpus: Corpus,
    requests: DataFrame,
    judgments: DataFrame,
    inlink_counts: InlinkCounts,
    rules: SuffixRules,
) -> DataFrame:
    """Return a ``predicted_grade`` for every judged and indexed URL, using text match and inlink features."""
    matched = score_judged(
        corpus, requests, aggregate_judgments(requests, judgments)
    ).filter("is_indexed")
    features = feature_vector(
        "coverage",
        "coverage = 1",
        "log1p(text_score)",
        inlink_magnitude("page_inlink_count"),
        inlink_magnitude("domain_inlink_count"),
    )
    split = expr(f"if(request_id % {TEST_SPLIT_MODULUS} = 0, 'test', 'train') AS split")
    key_cols = ["request_id", "url"]
    enriched = with_inlink_counts(with_host_and_domain(matched, rules), inlink_counts)
    examples = enriched.select(
        *key_cols, split, "mean_grade", features.alias("features")
    )
    return with_estimate(
        examples, key_cols, "mean_grade", "estimate", penalty=0.01
    ).selectExpr(
        *key_cols,
        "split",
        "mean_grade",
        f"least(greatest(estimate, 0), {MAX_GRADE}) AS predicted_grade",
    )
