"""Cluster documents into topics for browsing, using k-means with cosine distance on TF-IDF vectors."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF, Normalizer
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    desc,
    expr,
    lit,
    sqrt,
    try_divide,
    zeroifnull,
)

from crawlframe.functions.text import count_terms, extract_terms
from crawlframe.learning.training import fit, repartition_deterministically
from crawlframe.operators.dedup import get_latest_documents
from crawlframe.scaling.joins import lookup_join
from crawlframe.scaling.scratch import materialize, materialize_with_metrics
from crawlframe.scaling.tops import top_per_group

# Clustering hashes terms into this many features, which bounds the size of the centroids.
NUM_TERM_FEATURES = 1 << 16
MAX_ITERATIONS = 10
NUM_LABEL_TERMS = 5

# Avoids a zero vector, for which cosine distance is undefined, when all of a document's terms have zero IDF.
_MIN_WEIGHT = 1e-6


def document_topics(
    captures: DataFrame,
    num_topics: int = 12,
    seed: int = 0,
    iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Assign a ``topic`` to each distinct document with at least one term, and label each topic with its top terms."""
    tokenized = get_latest_documents(captures, last_field="content").select(
        "digest", extract_terms("content").alias("terms")
    )
    materialized, metrics = materialize_with_metrics(
        tokenized, documents=expr("count_if(size(terms) > 0)")
    )
    clustered = _assign_topics(
        materialized.filter("size(terms) > 0"),
        metrics["documents"],
        num_topics,
        seed,
        iterations,
    )
    term_counts = clustered.withColumns(
        {"token_count": expr("bigint(size(terms))"), "counts": count_terms("terms")}
    )
    documents = materialize(
        term_counts.select("digest", "token_count", "topic", "counts")
    )
    # The labels have only one row per topic, so they are safe to broadcast.
    labels = broadcast(_build_topic_labels(documents, metrics["documents"]))
    return documents.join(labels, "topic").select(
        "digest", "token_count", "topic", "topic_terms"
    )


def _assign_topics(
    documents: DataFrame,
    num_documents: int,
    num_topics: int,
    seed: int,
    iterations: int,
) -> DataFrame:
    if not num_documents:
        return documents.withColumn("topic", lit(0))
    term_frequencies = HashingTF(
        inputCol="terms", outputCol="tf", numFeatures=NUM_TERM_FEATURES
    ).transform(documents)
    idf = IDF(inputCol="tf").fit(term_frequencies).idf + _MIN_WEIGHT
    tf_idf = ElementwiseProduct(
        scalingVec=idf, inputCol="tf", outputCol="tf_idf"
    ).transform(term_frequencies)
    vectors = Normalizer(inputCol="tf_idf", outputCol="features").transform(tf_idf)
    estimator = KMeans(
        k=num_topics,
        seed=seed,
        distanceMeasure="cosine",
        maxIter=iterations,
        predictionCol="topic",
    )
    return fit(
        estimator,
        repartition_deterministically(
            vectors.select("digest", "features"), ["digest"], num_documents
        ),
    ).transform(vectors)


def _build_topic_labels(documents: DataFrame, num_documents: int) -> DataFrame:
    """Label each topic with its top unhashed terms by TF-IDF, L2-normalized so that documents have equal weight."""
    postings = documents.selectExpr("digest", "topic", "inline(counts)")
    idf = postings.groupBy("term").agg(
        expr(f"ln({num_documents} / count(*)) AS rarity")
    )
    tf_idf = lookup_join(postings, idf, "term", "inner").withColumn(
        "weight", expr("tf * rarity")
    )
    l2_norm = sqrt(expr("sum(weight * weight)").over(Window.partitionBy("digest")))
    normalized = tf_idf.withColumn("share", zeroifnull(try_divide("weight", l2_norm)))
    term_scores = normalized.groupBy("topic", "term").agg(
        expr("round(sum(share), 10) AS total")
    )
    top_terms = top_per_group(
        term_scores, ["topic"], [desc("total"), "term"], NUM_LABEL_TERMS
    )
    sorted_terms_sql = "sort_array(collect_list(struct(position, term))).term"
    return top_terms.groupBy("topic").agg(
        expr(f"array_join({sorted_terms_sql}, ' ') AS topic_terms")
    )
