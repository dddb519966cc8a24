import math
import re
from collections import Counter

import pytest
from pyspark.sql.functions import desc, expr, lit, pmod, xxhash64

from crawlframe.llm.corpus import read_corpus
from crawlframe.llm.importance import (
    NUM_BUCKETS,
    importance_resample,
    select_target_documents,
)
from crawlframe.llm.queries import QUALITY_SAMPLE_FRACTION, quality_sample
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    executed_plan,
    table,
)
from tests.support.compare import rows


def extract_ngrams(text):
    words = re.findall(r"\w+|[^\w\s]+", text.lower())
    return [*words, *zip(words, words[1:])]


def test_weights_match_reference_and_determine_selection_probability(spark):
    raw = ["Good text"] * 4000 + ["bad text!!"] * 4000
    target = ["good text"] * 11 + ["bad text!!"] * 10
    raw_counts, target_counts = (
        Counter(f for text in texts for f in extract_ngrams(text))
        for texts in (raw, target)
    )

    def likelihood_ratio(feature):
        raw_prob = (raw_counts[feature] + 1) / (raw_counts.total() + NUM_BUCKETS)
        pseudocount = 1 + target_counts.total() / 100
        return (
            (target_counts[feature] + pseudocount * raw_prob)
            / (target_counts.total() + pseudocount)
            / raw_prob
        )

    log_weights = [
        sum(math.log(likelihood_ratio(feature)) for feature in extract_ngrams(text))
        for text in raw
    ]
    docs, target_docs = (
        table(spark, "documents", list(enumerate(texts))) for texts in (raw, target)
    )
    resampled = importance_resample(docs, target_docs, 0.05).orderBy("doc_id").collect()
    assert [row.log_weight for row in resampled] == pytest.approx(log_weights)
    selected_ids = [row.doc_id for row in resampled if row.selected]
    expected_fraction = 1 / (1 + math.exp(log_weights[-1] - log_weights[0]))
    assert len(selected_ids) == 400
    assert sum(doc_id < 4000 for doc_id in selected_ids) / 400 == pytest.approx(
        expected_fraction, abs=0.07
    )


def test_excludes_most_held_out_low_quality_documents(spark, large_dir):
    docs = read_corpus(spark, large_dir, "documents")
    labels = read_corpus(spark, large_dir, "labels")
    labelled = docs.join(labels, "doc_id").withColumn(
        "held_out", pmod(xxhash64("text"), lit(2)) == 0
    )
    resampled = importance_resample(
        docs,
        labelled.filter("quality = 1 AND toxic = 0 AND NOT held_out"),
        QUALITY_SAMPLE_FRACTION,
    )
    by_quality = resampled.join(labelled.filter("held_out"), "doc_id").groupBy(
        "quality"
    )
    selection_rates = dict(by_quality.agg(expr("avg(int(selected))")).collect())
    assert selection_rates[1] > 0.85 and selection_rates[0] < 0.25


def test_selects_top_documents_by_global_rank(spark, sample_dir):
    ranked = quality_sample(spark, sample_dir).orderBy(desc("key"), "doc_id").collect()
    assert [row.rank for row in ranked] == list(range(1, len(ranked) + 1))
    assert [row.selected for row in ranked] == [
        row.rank <= QUALITY_SAMPLE_FRACTION * len(ranked) for row in ranked
    ]


def test_target_selection_is_bounded_and_does_not_shuffle_text(
    spark, sample_dir, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs = read_corpus(spark, sample_dir, "documents")
    labels = read_corpus(spark, sample_dir, "labels")
    assert rows(select_target_documents(docs, labels).select("doc_id")) == rows(
        labels.select("doc_id")
    )
    limited_docs = select_target_documents(docs, labels, max_documents=10)
    assert limited_docs.count() == 10 and "hashpartitioning" not in executed_plan(
        limited_docs
    )


def test_edge_case_rows_and_empty_tables(spark):
    docs = with_conflicting_columns(
        table(spark, "documents", [*enumerate(EDGE_CASE_TEXTS), (3, "x"), (None, "y")])
    )
    empty_df = table(spark, "documents", [])
    result = importance_resample(docs, empty_df, 1.0)
    assert rows(result.filter("selected").select("doc_id", "log_weight")) == [
        (i, 0.0) for i in (3, 3, 5, 6, 7, None)
    ]
    assert rows(result.filter("key IS NULL").select("doc_id", "rank")) == [
        (0, 7),
        (1, 8),
        (2, 9),
        (4, 10),
    ]
    assert rows(importance_resample(docs.coalesce(1), empty_df, 1.0)) == rows(result)
    assert importance_resample(empty_df, docs, 0.5).collect() == []
