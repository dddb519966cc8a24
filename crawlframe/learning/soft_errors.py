"""Detect soft 404s: error pages that were served with status 200 and therefore indexed as content."""

from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, expr, lit, transform, when

from crawlframe.functions.text import extract_terms
from crawlframe.learning.training import with_probability
from crawlframe.operators.dedup import get_latest_documents

TEST_FROM = "2023"
NUM_TERM_FEATURES = 1 << 17


def soft_error_classifier(captures: DataFrame, test_from: str = TEST_FROM) -> DataFrame:
    """Predict an ``error_score`` for each distinct document with status 200 or 404.

    The model is trained on documents dated before ``test_from``, with real 404s as the positive class.
    A high score on a 200 response indicates a soft 404.
    """
    title_terms = transform(
        extract_terms(expr("nvl(title, '')")), lambda term: concat(lit("title:"), term)
    )
    split = when(col("date") >= test_from, "test").otherwise("train")
    documents = get_latest_documents(captures, last_field="content").filter(
        "code IN ('200', '404')"
    )
    terms = concat(title_terms, extract_terms("content"))
    pages = documents.select(
        "digest", split.alias("split"), "code", terms.alias("terms")
    )
    pages = HashingTF(
        inputCol="terms", outputCol="used", numFeatures=NUM_TERM_FEATURES, binary=True
    ).transform(pages)
    pages = (
        Normalizer(inputCol="used", outputCol="features")
        .transform(pages)
        .drop("terms", "used")
    )
    scored = with_probability(
        pages, ["digest"], "code = '404'", "error_score", penalty=0.0005
    )
    return scored.select("digest", "split", "code", "error_score")
