"""Evaluate models on held-out data."""

import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc

from crawlframe.learning.page_changes import page_change_forecast
from crawlframe.learning.relevance import fit_boost_weights
from crawlframe.learning.topics import document_topics
from crawlframe.learning.training import feature_vector, with_estimate, with_probability
from crawlframe.queries import models
from crawlframe.queries.crawl import Crawl
from crawlframe.queries.reports_sql import OBSERVATIONS
from crawlframe.queries.stages_sql import (
    INDEXED,
    LATEST_DOCUMENTS,
    LINK_GRAPH,
    sites_sql,
    tokenize_sql,
    join_inlink_counts_sql,
)
from crawlframe.sources.tables import read_input
from tests.support.compare import assert_same_rows, rows, sql_rows
from tests.support.crawls import make_capture, table


def held_out_auc(scored_rows: list[tuple]) -> float:
    """Compute ROC AUC on the test split. Each row must end with (split, label, score)."""
    assert all(0 <= score <= 1 for *_, score in scored_rows)
    labels, scores = zip(
        *[(label, score) for *_, split, label, score in scored_rows if split == "test"]
    )
    positives = sum(labels)
    ranks = pd.Series(scores).rank()
    assert min(positives, len(labels) - positives) >= 30
    return (
        (ranks[list(labels)].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


def test_boost_weights_match_least_squares_fit(spark, odd_dir):
    graded_sql = f"FROM search_judgments JOIN ({sites_sql('FROM search_judgments')}) USING (url) WHERE grade IS NOT NULL"
    columns = "grade, 1, log10(coalesce(page_inlink_count, 1)), log10(coalesce(domain_inlink_count, 1))"
    examples = np.array(
        sql_rows(
            odd_dir, f"SELECT {columns} FROM ({join_inlink_counts_sql(graded_sql)})"
        )
    )
    weights, [sum_squared_error], *_ = np.linalg.lstsq(examples[:, 1:], examples[:, 0])
    expected = (
        len(examples),
        *weights.tolist(),
        math.sqrt(sum_squared_error / len(examples)),
    )
    assert_same_rows(models.fit_boost_weights(spark, odd_dir), [expected])


def test_boost_weights_are_null_when_fit_is_not_unique(spark, odd_dir):
    crawl = Crawl(spark, odd_dir)
    most_linked_url = crawl.counts.pages.orderBy(desc("num")).first().url
    for urls in (
        [],
        [most_linked_url] * 3,
        [most_linked_url, "http://unlinked.com/"] * 3,
    ):
        judgments_df = table(
            spark,
            "search_judgments",
            [{"url": url, "grade": n % 4} for n, url in enumerate(urls)],
        )
        assert rows(fit_boost_weights(judgments_df, crawl.counts, crawl.rules)) == [
            (len(urls), None, None, None, None)
        ]


def test_link_spam_classifier_meets_auc_threshold(spark, large_dir):
    assert held_out_auc(rows(models.link_spam_classifier(spark, large_dir))) >= 0.8


def test_link_spam_classifier_uses_latest_decided_label_per_domain(spark, odd_dir):
    actual = {
        domain: (split, label)
        for domain, split, label, _ in rows(models.link_spam_classifier(spark, odd_dir))
    }
    domains_sql = f"SELECT unnest([src_domain, dest_domain]) FROM ({LINK_GRAPH})"
    domains = [domain for [domain] in sql_rows(odd_dir, domains_sql)]
    labelled = {
        "a.com": ("train", False),
        "b.org": ("train", True),
        "c.co.uk": ("test", False),
    }
    assert actual == dict.fromkeys(domains, ("unlabelled", None)) | labelled


def test_soft_error_classifier_meets_auc_threshold(spark, large_dir):
    actual = rows(models.soft_error_classifier(spark, large_dir))
    expected_sql = f"""SELECT digest, if(date >= '2023', 'test', 'train'), code
                   FROM ({LATEST_DOCUMENTS}) WHERE code IN ('200', '404')"""
    assert [row[:3] for row in actual] == sql_rows(large_dir, expected_sql)
    assert (
        held_out_auc(
            [(split, code == "404", score) for _, split, code, score in actual]
        )
        >= 0.9
    )


def test_page_change_forecast_meets_auc_threshold_without_leakage(spark, sample_dir):
    actual = rows(models.page_change_forecast(spark, sample_dir))
    expected_sql = f"""SELECT url, date, if(date < '2023', 'train', 'test'), changed
                   FROM ({OBSERVATIONS}) WHERE changed IS NOT NULL"""
    assert [row[:4] for row in actual] == sql_rows(sample_dir, expected_sql)
    assert held_out_auc(actual) >= 0.65

    cutoff_forecast_df = page_change_forecast(
        read_input(spark, sample_dir, "captures").where("date < '202306'")
    )
    assert rows(cutoff_forecast_df) == [row for row in actual if row[1] < "202306"]


def test_learned_ranking_correlates_with_held_out_grades(spark, large_dir):
    actual = rows(models.learned_search_ranking(spark, large_dir))
    expected_sql = f"""SELECT request_id, url, if(request_id % 5 = 0, 'test', 'train'), avg(grade) FROM search_judgments
                   SEMI JOIN search_requests USING (request_id) SEMI JOIN ({INDEXED}) USING (url)
                   WHERE grade IS NOT NULL GROUP BY request_id, url"""
    assert_same_rows([row[:4] for row in actual], sql_rows(large_dir, expected_sql))
    assert all(0 <= predicted <= 3 for *_, predicted in actual)
    assert (
        np.corrcoef(np.array([row[3:] for row in actual if row[2] == "test"]).T)[0, 1]
        >= 0.5
    )


@pytest.mark.parametrize("learn", [with_probability, with_estimate])
def test_model_is_independent_of_held_out_labels_and_partitioning(spark, learn):
    def fit_and_score(label_expr, partitions=1):
        split_expr = "if(id % 4 = 0, 'test', 'train') AS split"
        examples_df = spark.range(0, 200, 1, partitions).selectExpr(
            "id", split_expr, f"{label_expr} AS y"
        )
        examples_df = examples_df.withColumn(
            "features", feature_vector("id / 100", "id % 7")
        )
        return rows(
            learn(examples_df, ["id"], "y", "score", penalty=0.01).select("id", "score")
        )

    assert fit_and_score("id > 90") == fit_and_score(
        "if(id % 4 = 0, id < 9, id > 90)", partitions=5
    )
    assert len({score for _, score in fit_and_score("id % 4 = 0")}) == 1


def test_document_topics(spark, sample_dir):
    tokens_sql = f"SELECT digest, {tokenize_sql('content')} AS words FROM ({LATEST_DOCUMENTS}) WHERE words != []"
    doc_tokens = dict(sql_rows(sample_dir, tokens_sql))
    doc_freqs = Counter(term for tokens in doc_tokens.values() for term in set(tokens))
    topic_vectors = defaultdict(Counter)
    actual = rows(models.document_topics(spark, sample_dir))
    assert [row[:2] for row in actual] == [
        (digest, len(tokens)) for digest, tokens in doc_tokens.items()
    ]
    for digest, _, topic, _ in actual:
        tfidf = {
            term: tf * math.log(len(doc_tokens) / doc_freqs[term])
            for term, tf in Counter(doc_tokens[digest]).items()
        }
        norm = math.hypot(*tfidf.values())
        topic_vectors[topic].update(
            {term: weight / norm for term, weight in tfidf.items()}
        )

    top_terms = {
        topic: sorted(vector, key=lambda term: (-vector[term], term))[:5]
        for topic, vector in topic_vectors.items()
    }
    assert {row[2:] for row in actual} == {
        (topic, " ".join(terms)) for topic, terms in top_terms.items()
    }
    assert set(topic_vectors) <= set(range(12))
    single_cluster_norm = math.hypot(*sum(topic_vectors.values(), Counter()).values())
    assert (
        sum(math.hypot(*vector.values()) for vector in topic_vectors.values())
        >= 2 * single_cluster_norm
    )
    assert (
        rows(document_topics(read_input(spark, sample_dir, "captures").repartition(5)))
        == actual
    )


@pytest.mark.parametrize(
    "texts, expected", [(["?"], []), (["same", "Same"], [(1, 0, "same")] * 2)]
)
def test_document_topics_with_empty_or_single_term_vocabulary(spark, texts, expected):
    captures_df = table(
        spark,
        "captures",
        [make_capture("http://a.com/", text, content=text) for text in texts],
    )
    assert rows(document_topics(captures_df).drop("digest")) == expected
