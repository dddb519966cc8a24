"""Data-skipping filters for looking up a batch's keys in a stored table without a full scan or shuffle.

The table is stored in small Parquet pages, sorted by the hash bucket of its lookup column. The
buckets of a batch then give a two-part predicate. A few bucket ranges are pushed down to the scan,
which skips all files and pages outside them. A bitmap drops nearly all remaining non-matching rows
before any shuffle. Both are bounded regardless of batch size, and neither drops a matching row.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_get, col, expr, get, lit

BUCKET_COLUMN = "_bucket"

# The bitmap has at most one bit per bucket, which is 2 MiB.
_NUM_BUCKETS = 1 << 24

# Every stage that scans the table keeps copies of the bitmap, so it exceeds 256 KiB only if the table size justifies it.
_BASE_BITMAP_WORDS = 1 << 15
_BYTES_PER_WORD = 1 << 16

# Each range adds milliseconds of planning time, which pays off only if it can skip about this many bytes.
_BYTES_PER_RANGE = 1 << 17
_MAX_RANGES = 256

SMALL_PAGE_OPTIONS = {
    "parquet.page.size": 1 << 14,
    "parquet.dictionary.page.size": 1 << 14,
    "parquet.page.size.row.check.min": 4,
}


def hash_bucket(column: str) -> Column:
    return expr(f"int(xxhash64({column}) & {_NUM_BUCKETS - 1})")


def build_bucket_filter(batch: DataFrame, column: str, table_bytes: int) -> Column:
    """Build a predicate on ``BUCKET_COLUMN`` that matches every stored row whose ``column`` value occurs in the batch."""
    by_word = batch.select(hash_bucket(column).alias("bucket")).groupBy(
        expr("bucket DIV 64 AS word")
    )
    sparse_bitmap = (
        by_word.agg(expr("bit_or(shiftleft(1L, bucket % 64)) AS bits"))
        .toArrow()
        .sort_by("word")
    )
    if not len(sparse_bitmap):
        return lit(False)
    word_indices = sparse_bitmap["word"].to_numpy()
    target_words = min(
        len(word_indices), max(table_bytes // _BYTES_PER_WORD, _BASE_BITMAP_WORDS - 1)
    )
    bitmap = np.zeros(min(1 << target_words.bit_length(), _NUM_BUCKETS // 64), np.int64)
    np.bitwise_or.at(
        bitmap, word_indices % len(bitmap), sparse_bitmap["bits"].to_numpy()
    )
    # Use a scalar subquery: a literal would appear in full in every version of every plan string Spark keeps in memory.
    subquery = batch.sparkSession.createDataFrame(
        pa.table({"bitmap": [bitmap]})
    ).scalar()
    word = get(subquery, expr(f"shiftright({BUCKET_COLUMN}, 6) % {len(bitmap)}"))
    max_ranges = min(table_bytes // _BYTES_PER_RANGE + 1, _MAX_RANGES)
    return expr(_build_range_predicate(word_indices, max_ranges)) & (
        bit_get(word, col(BUCKET_COLUMN) % 64) == 1
    )


def _build_range_predicate(word_indices: np.ndarray, max_ranges: int) -> str:
    """Cover the sorted word indices with bucket ranges split at the widest gaps, or return ``true`` if too little is pruned."""
    split_points = np.sort(np.argsort(np.diff(word_indices))[::-1][: max_ranges - 1])
    starts = 64 * word_indices[np.append(0, split_points + 1)]
    ends = 64 * word_indices[np.append(split_points, -1)] + 64
    return (
        _build_balanced_or(starts, ends)
        if 4 * (ends - starts).sum() < 3 * _NUM_BUCKETS
        else "true"
    )


def _build_balanced_or(starts: np.ndarray, ends: np.ndarray) -> str:
    """Combine the ranges into a balanced OR tree to limit recursion depth in Spark and Parquet."""
    if len(starts) == 1:
        return f"({BUCKET_COLUMN} >= {starts[0]} AND {BUCKET_COLUMN} < {ends[0]})"
    mid = len(starts) // 2
    return f"({_build_balanced_or(starts[:mid], ends[:mid])} OR {_build_balanced_or(starts[mid:], ends[mid:])})"
