"""Data skew tests: duplicates of one row (same ID and text) make up a third of the table and always hash alike."""

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from crawlframe.llm import repeated_passages
from crawlframe.llm.importance import importance_resample
from crawlframe.llm.queries import tokenize_and_verify
from crawlframe.llm.simhash import drop_near_duplicates
from tests.llm.corpora import executed_plan, random_text, table
from tests.support.compare import rows

HOT_ID, REPEATS, OTHERS = 300, 300, 600


@pytest.fixture
def texts(chance):
    return [random_text(chance, 60) for _ in range(OTHERS + 1)]


@pytest.fixture
def docs(spark, texts, settings):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
        }
    )
    return table(
        spark,
        "documents",
        [*enumerate(texts), *[(HOT_ID, texts[HOT_ID])] * (REPEATS - 1)],
    )


def test_duplicate_rows_span_multiple_passage_blocks(spark, docs, texts, monkeypatch):
    original_clean = repeated_passages._clean
    max_block_rows = REPEATS // 2

    def clean_with_size_check(lengths, block, matches):
        if len(block) > max_block_rows:
            raise ValueError(f"a block has {len(block)} rows")
        return original_clean(lengths, block, matches)

    monkeypatch.setattr(repeated_passages, "_clean", clean_with_size_check)
    earlier_doc = table(
        spark, "documents", [(-1, " ".join(texts[HOT_ID].split()[:55]))]
    )
    cleaned = repeated_passages.remove_repeated_passages(
        docs.union(earlier_doc), block_bytes=20_000
    )
    unchanged = [
        (-1, 0),
        *[(doc_id, 0) for doc_id in range(OTHERS + 1) if doc_id != HOT_ID],
    ]
    assert rows(cleaned.select("doc_id", "n_removed")) == rows(
        unchanged + [(HOT_ID, 55)] * REPEATS
    )


def test_deduplication_uses_skew_join(docs, texts, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        }
    )
    # AQE detects skew from compressed sizes, so this few duplicates need a random column to register as skewed.
    deduplicated = drop_near_duplicates(
        docs.withColumn("noise", expr("transform(sequence(1, 200), n -> rand(1))"))
    )
    assert "skew=true" in executed_plan(deduplicated)
    assert rows(deduplicated.select("doc_id", "text")) == list(enumerate(texts))


def test_duplicate_rows_span_multiple_token_files(spark, docs, tmp_path):
    written = tokenize_and_verify(docs, str(tmp_path)).orderBy("start").collect()
    assert [row.doc_id for row in written] == sorted(
        [*range(OTHERS + 1), *[HOT_ID] * (REPEATS - 1)]
    )
    files = spark.read.parquet(str(tmp_path / "manifest")).collect()
    assert max(file.tokens for file in files) < sum(
        row.n_tokens for row in written if row.doc_id == HOT_ID
    )


def test_duplicate_rows_are_ranked_across_partitions(docs):
    resampled = importance_resample(docs, docs, 0.5).select(
        "doc_id", "rank", spark_partition_id().alias("task")
    )
    duplicates = [row for row in resampled.collect() if row.doc_id == HOT_ID]
    min_rank = min(row.rank for row in duplicates)
    assert sorted(row.rank for row in duplicates) == list(
        range(min_rank, min_rank + REPEATS)
    )
    assert len({row.task for row in duplicates}) > 3
