"""Vectorized tokenization and token hashing for batches of texts within a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate bytes of text per slice. Slicing bounds task memory and improves cache locality.
SLICE_BYTES = 1 << 20

# Lookup tables that map each byte to a class. A token is a run of bytes with the same non-zero class.
NON_WHITESPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte >= 0x80 or bytes([byte]).isalnum() for byte in range(256))
WORDS_AND_PUNCTUATION = bytes(
    non_space + alnum for non_space, alnum in zip(NON_WHITESPACE, ALPHANUMERIC)
)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB


class TokenizedTexts(NamedTuple):
    """Token offsets for a batch of texts.

    Token ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` contains tokens ``bounds[t]:bounds[t + 1]``.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token, computed over all of its bytes in 8-byte chunks."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def hash_chunks(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
            excess_bits = (64 - 8 * np.minimum(lengths, 8)).astype(np.uint64)
            return mix_bits(
                (uint64_view[starts] << excess_bits)
                + lengths.astype(np.uint64) * _GOLDEN
            )

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, lengths)
        long_idx = np.flatnonzero(lengths > 8)
        if long_idx.size:
            extra_chunks = (lengths[long_idx] - 1) // 8
            token_idx = np.repeat(long_idx, extra_chunks)
            offsets = 8 * concat_ranges(np.ones_like(extra_chunks), extra_chunks)
            chunk_hashes = hash_chunks(
                self.starts[token_idx] + offsets, lengths[token_idx] - offsets
            )
            hashes[long_idx] += np.add.reduceat(
                chunk_hashes, sizes_to_offsets(extra_chunks)[:-1]
            )
        return hashes

    def fits(self, length: int) -> np.ndarray:
        """Return a mask of the positions where an n-gram of ``length`` tokens can start and stay within its text."""
        tail_sizes = np.minimum(np.diff(self.bounds), length - 1)
        mask = np.ones(len(self.starts), bool)
        mask[concat_ranges(self.bounds[1:] - tail_sizes, tail_sizes)] = False
        return mask


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``limit`` bytes in the ``text`` column. Texts are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, end in split_ranges_by_cost(sizes, limit):
            yield batch[start:end]


def split_ranges_by_cost(costs: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return consecutive non-empty index ranges, each costing at most ``limit`` excluding its last item."""
    group_ids = sizes_to_offsets(costs)[:-1] // limit
    return pairwise(
        [*np.flatnonzero(np.diff(group_ids, prepend=-1)).tolist(), len(costs)]
    )


def pack_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Pack texts into one UTF-8 buffer, separated and padded by spaces, and return it with their start offsets.

    Nulls are treated as empty strings.
    """
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
    return b" ".join([b"", *encoded, b" " * 8]), sizes_to_offsets(sizes + 1) + 1


def tokenize_texts(
    texts: pa.Array, class_table: bytes = NON_WHITESPACE
) -> TokenizedTexts:
    data, text_starts = pack_texts(texts)
    byte_classes = np.frombuffer(data.translate(class_table), np.uint8)
    transitions = np.flatnonzero(byte_classes[1:] != byte_classes[:-1]) + 1
    start_idx = np.flatnonzero(byte_classes[transitions])
    starts = transitions[start_idx]
    return TokenizedTexts(
        data, starts, transitions[start_idx + 1], np.searchsorted(starts, text_starts)
    )


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values in place."""
    values ^= values >> 30
    values *= _FIRST_MIX
    values ^= values >> 27
    values *= _SECOND_MIX
    values ^= values >> 31
    return values


def extend_ngram_hashes(
    hashes: np.ndarray, length: int, target_length: int
) -> np.ndarray:
    """Extend the n-gram hash at each position from ``length`` to ``target_length`` tokens.

    The hashes of two adjacent or overlapping windows are combined into a hash of the window they span.
    Values are meaningless for windows that cross a text boundary.
    """
    while length < target_length:
        step = min(length, target_length - length)
        hashes = mix_bits(hashes * _GOLDEN + np.roll(hashes, -step))
        length += step
    return hashes


def window_coverage_mask(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Return a mask over ``size`` positions marking the windows of ``length`` at ``starts``, which must be ascending."""
    mask = np.zeros(size, bool)
    mask[concat_ranges(starts, np.minimum(np.diff(starts, append=size), length))] = True
    return mask


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each ``(start, size)`` pair."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def segment_sum(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum ``values[bounds[i]:bounds[i + 1]]`` for each ``i``. The bounds must span all values."""
    sums = np.zeros(len(bounds) - 1)
    non_empty = np.diff(bounds) > 0
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=np.float64)
    return sums


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))
