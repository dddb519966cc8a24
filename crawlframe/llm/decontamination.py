"""Detect benchmark items in documents, even with their passages reordered, using greedy string tiling.

Tokens are lowercased runs of letters and digits, or single ideographs or kana. A seed is an n-gram
of ``min_match`` tokens, so every tile consists of seeds shared by the item and the document.

1. A bounded-size Bloom filter of the benchmark's seeds reduces each document to the candidate
   spans that could be part of a tile. Most documents are filtered out here, without a shuffle.
2. The seeds of those spans are joined to the items' seeds. Prefix filtering drops an item's most
   frequent seeds as long as they could not reach the threshold alone, so a prompt shared by all
   items does not pair a document with every item.
3. Each candidate pair is tiled and reported as a leak if the tiles cover enough of the item.

Neither filter causes false negatives, and there is no limit on the size of the benchmark.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    size,
)

from crawlframe.llm.corpus import filter_rows, small_batches
from crawlframe.llm.tiling import greedy_string_tiling
from crawlframe.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    to_list_array,
    window_coverage_mask,
    tokenize_texts,
    slice_text_batches,
    extend_ngram_hashes,
)
from crawlframe.scaling.joins import join_null_safe, lookup_join
from crawlframe.scaling.scratch import materialize, materialize_with_metrics

MIN_MATCH = 4
MIN_COVERAGE = 0.5

# The Bloom filter has one 64-bit word per seed, capped at 8 MiB. Overfilling it only makes it less selective.
MAX_FILTER_WORDS = 1 << 20

# Offsets of the three 6-bit fields in a seed hash that select which bits to set in its filter word.
_BLOOM_FILTER_SHIFTS = (40, 46, 52)

_TILES_TYPE = "array<struct<item_start:int,doc_start:int,length:int>>"
_TILES_ARROW_TYPE = pa.list_(
    pa.struct(dict.fromkeys(("item_start", "doc_start", "length"), pa.int32()))
)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return ``(doc_id, item_id, coverage, tiles)`` where tiles cover at least ``min_coverage`` of the item's tokens.

    A tile is ``(item_start, doc_start, length)``, in tokens with 0-based offsets. Null and empty texts
    never match, nor do items shorter than ``min_match`` tokens, which any text could contain by chance.
    Duplicate rows on either side and rows with null ids are processed like any others.
    """
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be positive, and min_coverage above 0 and at most 1"
        )
    items, metrics = materialize_with_metrics(
        _extract_seeds(benchmark, "item_id", min_match, None),
        seeds=F.sum(size("seeds")),
    )
    item_seeds = items.selectExpr(
        "row AS item_row", "posexplode(seeds) AS (place, seed)"
    )
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_seeds, metrics["seeds"] or 0)
    )
    with small_batches(docs.sparkSession):
        candidate_spans = materialize(
            _extract_seeds(docs, "doc_id", min_match, bloom_filter)
        )

    doc_seeds = candidate_spans.selectExpr(
        "row", "explode(array_distinct(seeds)) AS seed"
    )
    pairs = (
        lookup_join(
            doc_seeds,
            _select_prefix_filter_seeds(item_seeds, min_match, min_coverage),
            "seed",
            "inner",
        )
        .drop("seed")
        .distinct()
    )
    pairs = lookup_join(
        pairs,
        items.selectExpr("row AS item_row", "item_id", "tokens AS pattern"),
        "item_row",
        "inner",
    )
    pairs = lookup_join(pairs, candidate_spans.drop("seeds"), "row", "inner")
    tiled = pairs.filter(f"size(tokens) / size(pattern) >= {min_coverage}D").withColumn(
        "tiles", _compute_tiles(min_match)
    )
    coverage_expr = "aggregate(tiles.length, 0, (sum, length) -> sum + length) / size(pattern) AS coverage"
    return tiled.selectExpr("doc_id", "item_id", coverage_expr, "tiles").filter(
        col("coverage") >= min_coverage
    )


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag and the number of ``leaked_items``.

    ``coverage``, ``item_id`` and ``n_tiles`` describe the item with the highest coverage, with ties
    broken by smallest id. They are 0, null and 0 for a clean document. Rows that share a ``doc_id``
    are evaluated together.
    """
    leaks_by_doc = find_leaks(docs, benchmark, min_match, min_coverage).groupBy(
        "doc_id"
    )
    leak_summary = leaks_by_doc.agg(
        expr(
            "min(struct(-coverage AS rank, item_id, size(tiles) AS n_tiles)) AS worst"
        ),
        expr("count(DISTINCT struct(item_id)) AS leaked_items"),
    )
    return join_null_safe(
        docs.select("doc_id"), leak_summary, ["doc_id"], "left"
    ).selectExpr(
        "doc_id",
        "worst IS NOT NULL AS contaminated",
        "nvl(leaked_items, 0) AS leaked_items",
        "nvl(-worst.rank, 0D) AS coverage",
        "worst.item_id",
        "nvl(worst.n_tiles, 0) AS n_tiles",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Drop the rows of ``docs`` that leak a benchmark item, preserving all columns."""
    return filter_rows(
        docs, lambda df: find_leaks(df, benchmark, min_match, min_coverage), keep=False
    )


def _extract_seeds(
    df: DataFrame, key: str, min_match: int, bloom_filter: Broadcast | None
) -> DataFrame:
    """Extract each text's ``seeds``, the ``tokens`` they cover and those tokens' positions (``places``).

    If ``bloom_filter`` is given, only seeds that pass it are kept. Texts with no seeds are dropped.
    ``row`` is a unique row id that is only stable once the result is materialized.
    """

    def find_seeds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            tokenized = _tokenize(batch["text"])
            token_hashes = tokenized.hashes()
            seeds = extend_ngram_hashes(token_hashes, 1, min_match)
            starts = np.flatnonzero(
                tokenized.fits(min_match)
                & (_might_contain(bloom_filter.value, seeds) if bloom_filter else True)
            )
            positions = np.flatnonzero(
                window_coverage_mask(starts, min_match, len(token_hashes))
            )
            offsets = np.searchsorted(positions, tokenized.bounds)
            columns = {
                key: batch[key],
                "seeds": to_list_array(
                    seeds[starts].view(np.int64),
                    np.searchsorted(starts, tokenized.bounds),
                ),
                "tokens": to_list_array(
                    token_hashes[positions].view(np.int64), offsets
                ),
                "places": to_list_array(
                    positions - np.repeat(tokenized.bounds[:-1], np.diff(offsets)),
                    offsets,
                ),
            }
            yield pa.record_batch(columns).filter(np.diff(offsets) > 0)

    array_cols = [
        lit(None).cast("array<bigint>").alias(name)
        for name in ("seeds", "tokens", "places")
    ]
    with_seeds = df.select(key, "text").mapInArrow(
        find_seeds, df.select(key, *array_cols).schema
    )
    return with_seeds.withColumn("row", monotonically_increasing_id())


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\p{L}\p{M}\p{N}]", " "
    )
    return tokenize_texts(
        pc.replace_substring_regex(
            normalized, r"[\p{Han}\p{Hiragana}\p{Katakana}]", r" \0 "
        ),
        ALPHANUMERIC,
    )


def _build_bloom_filter(seeds: DataFrame, num_seeds: int) -> np.ndarray:
    num_words = min(1 << num_seeds.bit_length(), MAX_FILTER_WORDS)
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftrightunsigned(seed, {shift}) & 63))"
        for shift in _BLOOM_FILTER_SHIFTS
    )
    word_masks = (
        seeds.groupBy(expr(f"seed & {num_words - 1} AS word"))
        .agg(expr(f"bit_or({mask_expr}) AS bits"))
        .toArrow()
    )
    words = np.zeros(num_words, np.int64)
    words[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
    return words.view(np.uint64)


def _might_contain(bloom_filter: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    words = bloom_filter[(seeds & (len(bloom_filter) - 1)).view(np.int64)]
    return np.logical_and.reduce(
        [words >> (seeds >> shift & 63) & 1 for shift in _BLOOM_FILTER_SHIFTS]
    )


def _select_prefix_filter_seeds(
    seeds: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Return ``(item_row, seed)`` pairs such that a document needs one of an item's seeds to reach ``min_coverage``.

    A token's frequency is that of the most frequent seed covering it. Any k covered tokens include one
    that is no more frequent than the k-th most frequent token, and the same bound holds for all its seeds.
    """
    seed_freqs = lookup_join(seeds, seeds.groupBy("seed").count(), "seed", "inner")
    tokens = seed_freqs.selectExpr(
        "item_row",
        "count",
        f"explode(sequence(place, place + {min_match - 1})) AS token",
    )
    token_freqs_by_item = (
        tokens.groupBy("item_row", "token")
        .agg(expr("max(count) AS count"))
        .groupBy("item_row")
    )
    rank_expr = f"int(greatest(1, floor(count(*) * {min_coverage}D)))"
    thresholds = token_freqs_by_item.agg(
        expr(f"element_at(sort_array(collect_list(count), false), {rank_expr}) AS most")
    )
    return (
        seed_freqs.join(thresholds, "item_row")
        .filter("count <= most")
        .select("item_row", "seed")
        .distinct()
    )


def _compute_tiles(min_match: int) -> Column:
    """Tile an item's ``pattern`` against a document's candidate spans, given as ``tokens`` and ``places``."""

    def tile_pair(
        pattern: pa.ListScalar, tokens: pa.ListScalar, positions: pa.ListScalar
    ) -> list[tuple[int, int, int]]:
        # Insert a sentinel between spans so that no tile crosses a gap.
        positions = positions.values.to_numpy()
        gaps = np.flatnonzero(np.diff(positions) > 1) + 1
        text, positions = np.insert(
            tokens.values.to_numpy().astype(object), gaps, None
        ), np.insert(positions, gaps, 0)
        tiles = greedy_string_tiling(
            pattern.values.to_numpy().tolist(), text, min_match
        )
        return [
            (item_start, positions[text_start], length)
            for item_start, text_start, length in tiles
        ]

    @arrow_udf(_TILES_TYPE)
    def tile_pairs(
        patterns: pa.Array, tokens: pa.Array, positions: pa.Array
    ) -> pa.Array:
        return pa.array(
            list(map(tile_pair, patterns, tokens, positions)), _TILES_ARROW_TYPE
        )

    # Mark the UDF as nondeterministic so the optimizer does not duplicate it in a downstream filter.
    return tile_pairs.asNondeterministic()("pattern", "tokens", "places")
