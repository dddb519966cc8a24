"""Jobs that fit a model on the training set of a time-based or holdout split and score the full dataset."""

from pyspark.sql import DataFrame, SparkSession

from crawlframe.learning import page_changes, relevance, soft_errors, spam, topics
from crawlframe.queries.crawl import Crawl
from crawlframe.search.corpus import Corpus


def fit_boost_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the boost formula's page and domain weights to the relevance judgments."""
    crawl = Crawl(spark, data_dir)
    return relevance.fit_boost_weights(
        crawl.table("search_judgments"), crawl.counts, crawl.rules
    )


def learned_search_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a relevance grade for each judged search result."""
    crawl = Crawl(spark, data_dir)
    corpus = Corpus.from_captures(crawl.captures, crawl.boosts)
    requests = crawl.table("search_requests")
    judgments = crawl.table("search_judgments")
    return relevance.learned_search_ranking(
        corpus, requests, judgments, crawl.counts, crawl.rules
    )


def link_spam_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each domain with inlinks or outlinks is part of a link farm."""
    crawl = Crawl(spark, data_dir)
    reviews = crawl.table("domain_reviews")
    return spam.link_spam_classifier(
        crawl.captures, crawl.stored_domain_arcs, reviews, crawl.rules
    )


def soft_error_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each distinct document is an error page, regardless of its HTTP status."""
    return soft_errors.soft_error_classifier(Crawl(spark, data_dir).captures)


def page_change_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a page changed at each capture, based on its prior history."""
    return page_changes.page_change_forecast(Crawl(spark, data_dir).captures)


def document_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the distinct documents into twelve labelled topics."""
    return topics.document_topics(Crawl(spark, data_dir).captures)
