"""Data selection with importance resampling, or DSIR (Xie, Santurkar, Ma and Liang, 2023).

Two generative models, bags of hashed unigrams and bigrams, are fitted on all target text and all raw
text. A document's importance weight is its likelihood ratio between the target and raw models. Adding
Gumbel noise to the log weights and taking the top k samples k documents without replacement in
proportion to their weights, so the sample resembles the target while staying diverse.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    count,
    expr,
    lit,
    log,
    monotonically_increasing_id,
    shiftrightunsigned,
    xxhash64,
)

from crawlframe.llm.words import (
    WORDS_AND_PUNCTUATION,
    sizes_to_offsets,
    tokenize_texts,
    segment_sum,
    slice_text_batches,
    extend_ngram_hashes,
)
from crawlframe.scaling.ordering import with_running_totals
from crawlframe.scaling.scratch import materialize_with_metrics

# Hash buckets per model. This bounds the size of the collected counts and the broadcast log ratios.
NUM_BUCKETS = 1 << 16

# Log weights of longer documents are normalized to this many features, about 256 words.
# Otherwise document length would dominate the ranking.
PASSAGE_FEATURES = 512

# More than enough documents to fit a model of this size, and few enough to broadcast their ids.
MAX_TARGET_DOCUMENTS = 1_000_000

# Weight of the raw model when smoothing the target model, so that no feature has zero probability.
_RAW_SMOOTHING_WEIGHT = 0.01


def importance_resample(
    docs: DataFrame, target: DataFrame, share: float, seed: int = 0
) -> DataFrame:
    """Sample a fraction ``share`` of ``docs``, rounded to whole rows, whose ``text`` resembles that of ``target``.

    Returns each row's ``doc_id``, ``log_weight``, Gumbel-perturbed ``key``, 1-based ``rank`` by that
    key, and a ``selected`` flag. The noise depends only on the id, the text and ``seed``.

    A null or empty text has a null weight and key, ranks last and is never selected. An empty target
    gives a uniform sample. Ties are broken by ``doc_id``, and duplicate rows get consecutive ranks.
    """
    if not 0 <= share <= 1:
        raise ValueError("share must be from 0 to 1")
    log_ratios = compute_log_ratios(count_features(target), count_features(docs))
    weighted = docs.select(
        "doc_id",
        _compute_log_weight(docs, log_ratios).alias("log_weight"),
        _gumbel_noise(seed).alias("noise"),
    )
    # The materialized row id is a tiebreaker that lets the ranking split duplicate rows.
    with_row_id = weighted.withColumn("row", monotonically_increasing_id())
    weighted, metrics = materialize_with_metrics(with_row_id, rows=count("*"))
    with_sort_keys = weighted.selectExpr(
        "*", "log_weight IS NULL AS is_empty", "-(log_weight + noise) AS descending"
    )
    ranked = with_running_totals(
        with_sort_keys, ["is_empty", "descending", "doc_id", "row"], rank=lit(1)
    )
    selected_expr = (
        f"rank <= {round(share * metrics['rows'])} AND NOT is_empty AS selected"
    )
    return ranked.selectExpr(
        "doc_id", "log_weight", "-descending AS key", "rank", selected_expr
    )


def select_target_documents(
    docs: DataFrame, target_ids: DataFrame, max_documents: int = MAX_TARGET_DOCUMENTS
) -> DataFrame:
    """Select the documents whose ``doc_id`` is in ``target_ids``, for fitting the target model.

    The ids are broadcast to avoid shuffling the text. If there are more than ``max_documents`` ids,
    a deterministic uniform sample of that size is used.
    """
    sampled_ids = (
        target_ids.select("doc_id").orderBy(xxhash64("doc_id")).limit(max_documents)
    )
    return docs.join(broadcast(sampled_ids), "doc_id", "left_semi")


def count_features(df: DataFrame) -> np.ndarray:
    """Count the ``text`` features per hash bucket. A task emits at most one row per bucket regardless of input size."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(NUM_BUCKETS, np.int64)
        for batch in slice_text_batches(batches):
            for buckets, _ in _hash_ngram_features(batch["text"]):
                counts += np.bincount(buckets, minlength=NUM_BUCKETS)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts = df.select("text").mapInArrow(
        count_partition, "bucket bigint, n bigint"
    )
    total_counts = partial_counts.groupBy("bucket").agg(expr("sum(n) AS n")).toArrow()
    return np.bincount(
        total_counts["bucket"].to_numpy(), total_counts["n"].to_numpy(), NUM_BUCKETS
    )


def compute_log_ratios(target_counts: np.ndarray, raw_counts: np.ndarray) -> np.ndarray:
    """Compute the smoothed ``log(p_target / p_raw)`` for each bucket."""
    raw_probs = (raw_counts + 1) / (raw_counts + 1).sum()
    pseudocount = 1 + _RAW_SMOOTHING_WEIGHT * target_counts.sum()
    return np.log(
        (target_counts / raw_probs + pseudocount) / (target_counts.sum() + pseudocount)
    )


def _hash_ngram_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield hash buckets and per-text offsets for unigrams, then for bigrams. Punctuation counts as tokens."""
    tokenized = tokenize_texts(pc.utf8_lower(texts), WORDS_AND_PUNCTUATION)
    token_hashes = tokenized.hashes()
    yield (token_hashes % NUM_BUCKETS).view(np.int64), tokenized.bounds
    bigram_hashes = extend_ngram_hashes(token_hashes, 1, 2)[tokenized.fits(2)]
    yield (bigram_hashes % NUM_BUCKETS).view(np.int64), sizes_to_offsets(
        np.maximum(np.diff(tokenized.bounds) - 1, 0)
    )


def _compute_log_weight(docs: DataFrame, log_ratios: np.ndarray) -> Column:
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(log_ratios)

    def score_texts(texts: pa.Array) -> pa.Array:
        ngram_features = list(_hash_ngram_features(texts))
        total = sum(
            segment_sum(broadcast_ratios.value[buckets], offsets)
            for buckets, offsets in ngram_features
        )
        num_features = sum(np.diff(offsets) for _, offsets in ngram_features)
        return pa.array(
            total * PASSAGE_FEATURES / np.maximum(num_features, PASSAGE_FEATURES),
            mask=num_features == 0,
        )

    @arrow_udf("double")
    def log_weights(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                score_texts(batch["text"])
                for batch in slice_text_batches([pa.record_batch({"text": texts})])
            ]
        )

    return log_weights("text")


def _gumbel_noise(seed: int) -> Column:
    """Generate standard Gumbel noise from a hash, so that it is deterministic across task retries."""
    uniform = (
        shiftrightunsigned(xxhash64("doc_id", "text", lit(seed)), 12) + 0.5
    ) / float(1 << 52)
    return -log(-log(uniform))
