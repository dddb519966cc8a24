"""Deduplicate passages across documents by iteratively doubling the window length.

A window can be a duplicate only if both of its halves are. All short windows are counted first, then
the duplicates are extended to twice the length and counted again, up to the full window length. A block
of documents is pruned from the search as soon as it has no candidates left.

The text is shuffled once, into blocks of bounded size. At each level:

1. every block sends its candidate hashes, packed into one request per bucket, at most two copies of each;
2. every bucket responds to each block with those of the block's hashes that it received more than once.

This limits skew: even a passage shared by a third of all documents costs only two hashes per block. Early
levels send 32 bits per window, since a collision only adds a false-positive candidate. The last level sends
64 bits and the document id to a bucket chosen by a second hash, which responds with the minimum id. Windows
are compared by hash only, so about one in 10^13 is removed incorrectly.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, monotonically_increasing_id
from pyspark.sql.pandas.types import from_arrow_schema

from crawlframe.llm.words import (
    TokenizedTexts,
    to_list_array,
    window_coverage_mask,
    tokenize_texts,
    slice_text_batches,
    extend_ngram_hashes,
)
from crawlframe.scaling.scratch import materialize

BLOCK_BYTES = 1 << 23

# Added to each document's text size, so that a block of empty documents is also bounded.
_ROW_OVERHEAD_BYTES = 32

# Maximum block size as a multiple of the target size, excluding the block's longest document.
_MAX_SKEW_FACTOR = 4

_MESSAGE_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "bucket": pa.int64(),
        "hashes": pa.binary(),
        "owners": pa.binary(),
    }
)
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_CLEANED_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("doc_id", "n_words", "n_removed"), pa.int64()),
        "removed": pa.list_(_SPAN_TYPE),
        "text": pa.string(),
    }
)


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    first_length: int = 13,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace, and windows are matched against the original input. For every
    row, returns ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` spans as zero-based
    ``(start, end)`` word offsets, and the remaining words joined by spaces as ``text``.

    A null text has no words. Duplicates within one document, or between rows with the same id, are kept.
    Rows with a null id are excluded from matching: they lose no words and cause no removals elsewhere.
    """
    if min(window, first_length) < 1:
        raise ValueError("window and first_length must be positive")
    lengths = [min(first_length, window)]
    while lengths[-1] < window:
        lengths.append(min(2 * lengths[-1], window))

    docs, block_id, num_blocks = _partition_into_blocks(
        docs.select(col("doc_id").cast("bigint"), "text"), block_bytes
    )
    message_schema = from_arrow_schema(_MESSAGE_SCHEMA)

    def apply_per_block(
        func: Callable, answers: DataFrame | None, schema=message_schema
    ) -> DataFrame:
        # This exchange is identical at every level, so Spark runs the shuffle once and reuses it.
        blocks = docs.select("doc_id", "text", block_id.alias("block")).groupBy("block")
        if answers is None:
            return blocks.applyInArrow(lambda block: func(block, None), schema)
        return blocks.cogroup(answers.groupBy("block")).applyInArrow(func, schema)

    duplicates = None
    for level in range(1, len(lengths)):
        requests = apply_per_block(
            partial(_build_duplicate_requests, lengths[:level], num_blocks), duplicates
        )
        duplicates = requests.groupBy("bucket").applyInArrow(
            _resolve_duplicate_requests, message_schema
        )
    requests = apply_per_block(
        partial(_build_owner_requests, lengths, num_blocks), duplicates
    )
    owners = requests.groupBy("bucket").applyInArrow(
        _resolve_owner_requests, message_schema
    )
    return apply_per_block(
        partial(_clean, lengths), owners, from_arrow_schema(_CLEANED_SCHEMA)
    )


def _partition_into_blocks(
    docs: DataFrame, block_bytes: int
) -> tuple[DataFrame, Column, int]:
    """Return the documents, an expression for each row's block id, and the number of blocks.

    Rows are hash-partitioned by content. If duplicate rows would skew a block, all rows are partitioned by a
    generated row id instead. They are then materialized, so that the ids are stable across levels and retries.
    """
    row_bytes = expr(f"nvl(octet_length(text), 0) + {_ROW_OVERHEAD_BYTES}L")
    total_bytes = docs.select(F.sum(row_bytes)).first()[0] or 0
    num_blocks = max(
        math.ceil(total_bytes / block_bytes),
        2 * docs.sparkSession.sparkContext.defaultParallelism,
    )
    content_block_id = expr(f"pmod(xxhash64(doc_id, text), {num_blocks})")
    block_sizes = docs.groupBy(content_block_id).agg(
        (F.sum(row_bytes) - F.max(row_bytes)).alias("load")
    )
    if block_sizes.where(col("load") > _MAX_SKEW_FACTOR * block_bytes).isEmpty():
        return docs, content_block_id, num_blocks
    with_row_ids = materialize(docs.withColumn("row", monotonically_increasing_id()))
    return with_row_ids, expr(f"pmod(xxhash64(row), {num_blocks})"), num_blocks


def _hash_windows(words: TokenizedTexts, lengths: list[int]) -> np.ndarray:
    """Hash the window of ``lengths[-1]`` words at each position, extending through the shorter lengths in turn."""
    return reduce(
        lambda hashes, step: extend_ngram_hashes(hashes, *step),
        pairwise([1, *lengths]),
        words.hashes(),
    )


def _iter_candidate_windows(
    lengths: list[int], block: pa.Table, answers: pa.Table | None
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield, per batch, two independent hashes and the document id of each window whose halves are both duplicates."""
    if answers is not None and not len(answers):
        return
    duplicate_hashes = (
        None
        if answers is None
        else pd.Index(_unpack(answers["hashes"], np.uint32)).unique()
    )
    *_, half_length, length = 1, *lengths
    for batch in slice_text_batches(
        block.filter(pc.is_valid(block["doc_id"])).to_batches()
    ):
        words = tokenize_texts(batch["text"])
        half_hashes = _hash_windows(words, lengths[:-1])
        is_candidate = words.fits(length)
        if duplicate_hashes is not None:
            is_duplicate = (
                duplicate_hashes.get_indexer(half_hashes.astype(np.uint32)) >= 0
            )
            is_candidate &= is_duplicate & np.roll(is_duplicate, half_length - length)
        owners = np.repeat(batch["doc_id"].to_numpy(), np.diff(words.bounds))
        secondary_hashes = half_hashes ^ np.roll(half_hashes, half_length - length) >> 1
        yield extend_ngram_hashes(half_hashes, half_length, length)[
            is_candidate
        ], secondary_hashes[is_candidate], owners[is_candidate]


def _build_duplicate_requests(
    lengths: list[int], buckets: int, block: pa.Table, answers: pa.Table
) -> pa.Table:
    """Build requests containing the low 32 bits of each candidate hash, bucketed by the high 32 bits."""
    hash_batches = [
        hashes for hashes, _, _ in _iter_candidate_windows(lengths, block, answers)
    ]
    hashes = np.sort(np.concatenate([np.empty(0, np.uint64), *hash_batches]))
    # Two copies are enough to detect a duplicate.
    hashes = np.delete(hashes, np.flatnonzero(hashes[2:] == hashes[:-2]))
    return _pack_messages(
        block["block"][0].as_py(),
        (hashes >> 32) * buckets >> 32,
        hashes.astype(np.uint32),
    )


def _resolve_duplicate_requests(questions: pa.Table) -> pa.Table:
    """Return, for each block, those of its hashes that this bucket received more than once."""
    hashes = _unpack(questions["hashes"], np.uint32)
    # Pack each hash and its block id into one uint64, which sorts many times faster than a pair.
    packed_keys = np.sort(
        hashes.astype(np.uint64) << 32
        | _get_source_blocks(questions, hashes).view(np.uint64)
    )
    is_duplicate = _equals_previous(packed_keys >> 32)
    packed_keys = packed_keys[
        (is_duplicate | np.roll(is_duplicate, -1)) & ~_equals_previous(packed_keys)
    ]
    keys_by_block = np.sort(packed_keys << 32 | packed_keys >> 32)
    return _pack_messages(
        keys_by_block >> 32,
        questions["bucket"][0].as_py(),
        keys_by_block.astype(np.uint32),
    )


def _build_owner_requests(
    lengths: list[int], buckets: int, block: pa.Table, answers: pa.Table
) -> pa.Table:
    """Build requests containing each candidate's full hash and its minimum and maximum document id in this block."""
    if not (candidates := list(_iter_candidate_windows(lengths, block, answers))):
        return _MESSAGE_SCHEMA.empty_table()
    hashes, secondary_hashes, owners = map(np.concatenate, zip(*candidates))
    bucket = (hashes ^ secondary_hashes) % buckets
    order = np.lexsort((owners, hashes, bucket))
    # A window's minimum id in this block may be the global minimum; its maximum determines whether a response is needed.
    is_duplicate = _equals_previous(hashes[order])
    order = order[~(is_duplicate & np.roll(is_duplicate, -1))]
    return _pack_messages(
        block["block"][0].as_py(), bucket[order], hashes[order], owners[order]
    )


def _resolve_owner_requests(questions: pa.Table) -> pa.Table:
    """Return each window's minimum document id to the blocks that contain that window under a larger id."""
    hashes = _unpack(questions["hashes"], np.uint64)
    owners = _unpack(questions["owners"], np.int64)
    min_owners = (
        pd.Series(owners).groupby(hashes, sort=False).transform("min").to_numpy()
    )
    is_duplicate = owners > min_owners
    return _pack_messages(
        _get_source_blocks(questions, hashes)[is_duplicate],
        questions["bucket"][0].as_py(),
        hashes[is_duplicate],
        min_owners[is_duplicate],
    )


def _clean(lengths: list[int], block: pa.Table, answers: pa.Table) -> pa.Table:
    """Remove from each document the windows that ``answers`` attributes to a smaller document id."""
    hashes, first_indices = np.unique(
        _unpack(answers["hashes"], np.uint64), return_index=True
    )
    # A window with no response gets index -1, which selects the int64 max sentinel, so it is never a duplicate.
    hash_index = pd.Index(hashes)
    min_owners = np.append(
        _unpack(answers["owners"], np.int64)[first_indices], np.iinfo(np.int64).max
    )
    cleaned_batches = []
    for batch in slice_text_batches(block.to_batches()):
        words = tokenize_texts(batch["text"])
        owners = np.repeat(
            batch["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy(),
            np.diff(words.bounds),
        )
        is_duplicate = words.fits(lengths[-1]) & (
            min_owners[hash_index.get_indexer(_hash_windows(words, lengths))] < owners
        )
        cleaned_batches.append(
            _remove_marked_words(
                batch["doc_id"],
                words,
                window_coverage_mask(
                    np.flatnonzero(is_duplicate), lengths[-1], len(owners)
                ),
            )
        )
    return pa.Table.from_batches(cleaned_batches, _CLEANED_SCHEMA)


def _remove_marked_words(
    doc_ids: pa.Array, words: TokenizedTexts, removed: np.ndarray
) -> pa.RecordBatch:
    """Build the output batch, dropping the words flagged in the ``removed`` mask."""
    span_continues = removed & np.roll(removed, -1) & words.fits(2)
    starts = np.flatnonzero(removed & ~np.roll(span_continues, 1))
    ends = np.flatnonzero(removed & ~span_continues) + 1
    span_bounds = np.searchsorted(starts, words.bounds)
    doc_starts = np.repeat(words.bounds[:-1], np.diff(span_bounds))
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], fields=list(_SPAN_TYPE)
    )

    retained_indices = np.flatnonzero(~removed)
    retained_bounds = np.searchsorted(retained_indices, words.bounds)
    byte_offsets = np.append(
        np.column_stack([words.starts, words.ends]), len(words.data)
    )
    words_and_separators = pa.LargeStringArray.from_buffers(
        len(byte_offsets) - 1, pa.py_buffer(byte_offsets), pa.py_buffer(words.data)
    )
    text = pc.binary_join(
        to_list_array(
            words_and_separators.take(2 * retained_indices).cast(pa.string()),
            retained_bounds,
        ),
        " ",
    )
    word_counts = np.diff(words.bounds)
    return pa.record_batch(
        [
            doc_ids,
            word_counts,
            word_counts - np.diff(retained_bounds),
            to_list_array(spans, span_bounds),
            text,
        ],
        _CLEANED_SCHEMA,
    )


def _pack_messages(
    block: np.ndarray | int,
    bucket: np.ndarray | int,
    hashes: np.ndarray,
    owners: np.ndarray | None = None,
) -> pa.Table:
    """Serialize each run of consecutive hashes with the same block and bucket into one message row."""
    block, bucket, _ = np.broadcast_arrays(block, bucket, hashes)
    starts = np.flatnonzero(~(_equals_previous(block) & _equals_previous(bucket)))
    bounds = list(pairwise([*starts.tolist(), len(hashes)]))
    packed = [
        [
            b"" if values is None else values[start:end].tobytes()
            for start, end in bounds
        ]
        for values in (hashes, owners)
    ]
    return pa.table([block[starts], bucket[starts], *packed], schema=_MESSAGE_SCHEMA)


def _unpack(packed: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), dtype)


def _get_source_blocks(questions: pa.Table, hashes: np.ndarray) -> np.ndarray:
    """Return the source block id of each unpacked hash."""
    return np.repeat(
        questions["block"].to_numpy(),
        pc.binary_length(questions["hashes"]).to_numpy() // hashes.itemsize,
    )


def _equals_previous(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask that is true where a value equals the previous one."""
    mask = np.zeros(len(values), bool)
    mask[1:] = values[1:] == values[:-1]
    return mask
