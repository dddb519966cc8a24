"""Detect link farms, whose links should not boost rankings, with a model trained on curator-labelled domains."""

from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat_ws,
    explode,
    expr,
    lit,
    to_timestamp,
    when,
)

from crawlframe.functions.suffixes import SuffixRules
from crawlframe.functions.text import extract_terms
from crawlframe.graph.arcs import compute_degrees, get_reciprocal_arcs
from crawlframe.learning.training import with_probability
from crawlframe.operators.captures import (
    drop_failed,
    drop_missing_hosts,
    filter_with_text,
    with_host_and_domain,
)

TEST_FROM = "2023-01-01 00:00:00Z"

# Terms are hashed into this many features, which also bounds the size of the list collected per domain.
NUM_TERM_FEATURES = 1 << 15

_LINK_FEATURES = {
    "linked_from": "log1p(in_degree)",
    "linking_to": "log1p(out_degree)",
    "trading_with": "log1p(partners)",
    "traded_inlinks": "partners / (in_degree + 1)",
    "traded_outlinks": "partners / (out_degree + 1)",
}


def link_spam_classifier(
    captures: DataFrame,
    arcs: DataFrame,
    reviews: DataFrame,
    rules: SuffixRules,
    test_from: str = TEST_FROM,
) -> DataFrame:
    """Predict a ``spam_score`` for every domain in the graph, training on those last labelled before ``test_from``.

    Link farms are identified by their reciprocal links and their vocabulary.
    """
    labelled_reviews = reviews.filter("is_spam IS NOT NULL")
    latest_reviews = labelled_reviews.groupBy("domain").agg(
        expr("max(struct(reviewed_at, is_spam)) AS review")
    )
    is_before_cutoff = col("review.reviewed_at") < to_timestamp(lit(test_from))
    split = (
        when(is_before_cutoff, "train")
        .when(~is_before_cutoff, "test")
        .otherwise("unlabelled")
    )

    domains = _build_link_features(arcs).join(
        _build_term_features(captures, rules), "domain", "left"
    )
    domains = domains.withColumn("vocabulary", expr("nvl(vocabulary, array())"))
    for transformer in (
        HashingTF(
            inputCol="vocabulary",
            outputCol="used",
            numFeatures=NUM_TERM_FEATURES,
            binary=True,
        ),
        Normalizer(inputCol="used", outputCol="wording"),
        VectorAssembler(inputCols=[*_LINK_FEATURES, "wording"], outputCol="features"),
    ):
        domains = transformer.transform(domains)
    # Clear VectorAssembler's per-feature schema metadata, which would add a megabyte to each task and file.
    domains = domains.withMetadata("features", {})

    examples = domains.join(latest_reviews, "domain", "left").select(
        "domain", split.alias("split"), expr("review.is_spam AS label"), "features"
    )
    scored = with_probability(
        examples, ["domain"], "label", "spam_score", penalty=0.002
    )
    return scored.select("domain", "split", "label", "spam_score")


def _build_link_features(arcs: DataFrame) -> DataFrame:
    reciprocal_degrees = (
        get_reciprocal_arcs(arcs)
        .groupBy(expr("src AS node"))
        .agg(expr("count(*) AS partners"))
    )
    degrees = compute_degrees(arcs).join(reciprocal_degrees, "node", "left").fillna(0)
    return degrees.selectExpr(
        "node AS domain",
        *[f"{expression} AS {name}" for name, expression in _LINK_FEATURES.items()],
    )


def _build_term_features(captures: DataFrame, rules: SuffixRules) -> DataFrame:
    """Collect the distinct hashed terms across each domain's documents."""
    documents = drop_missing_hosts(
        with_host_and_domain(filter_with_text(drop_failed(captures)), rules)
    )
    vocabulary = array_distinct(extract_terms(concat_ws(" ", "title", "content")))
    domain_terms = documents.select("domain", explode(vocabulary).alias("term"))
    hashed_terms = domain_terms.selectExpr(
        "domain", f"pmod(hash(term), {NUM_TERM_FEATURES}) AS feature"
    ).distinct()
    return hashed_terms.groupBy("domain").agg(
        expr("collect_list(feature) AS vocabulary")
    )
