"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from collections import defaultdict, deque
from collections.abc import Iterator, Sequence
from typing import NamedTuple

_HASH_BASE = 1_000_003
_HASH_MODULUS = (1 << 61) - 1


class Tile(NamedTuple):
    """A match of ``length`` tokens starting at ``pattern_start`` in the pattern and ``text_start`` in the text."""

    pattern_start: int
    text_start: int
    length: int


def greedy_string_tiling(
    pattern: Sequence[int | None], text: Sequence[int | None], min_match: int
) -> list[Tile]:
    """Find non-overlapping matches of at least ``min_match`` tokens, longest first.

    Ties are broken by earliest position in the pattern, then in the text. ``None`` never matches.
    Binary search finds the longest remaining match length and a single scan marks all tiles of that
    length, so the running time is near-linear even for a text that repeats one word.
    """
    pattern = list(pattern)
    text = list(text)
    tiles = []
    length = min(len(pattern), len(text)) + 1
    while (
        length := _find_longest_match_length(pattern, text, min_match, length - 1)
    ) >= min_match:
        for tile in _iter_matches(pattern, text, length):
            tiles.append(tile)
            pattern[tile.pattern_start : tile.pattern_start + length] = [None] * length
            text[tile.text_start : tile.text_start + length] = [None] * length
    return tiles


def _find_longest_match_length(
    pattern: list[int | None], text: list[int | None], min_length: int, max_length: int
) -> int:
    """Return the longest unmarked match length in ``[min_length, max_length]``, or ``min_length - 1`` if none."""
    best_length = min_length - 1
    candidate_length = min_length
    while best_length < max_length:
        if any(_iter_matches(pattern, text, candidate_length)):
            best_length = candidate_length
        else:
            max_length = candidate_length - 1
        candidate_length = (best_length + max_length + 1) // 2
    return best_length


def _iter_matches(
    pattern: list[int | None], text: list[int | None], length: int
) -> Iterator[Tile]:
    """Yield the first match for each pattern window that is still unmarked when the scan reaches it."""
    windows = list(_iter_rolling_hashes(pattern, length))
    pattern_hashes = {window_hash for _, window_hash in windows}
    text_starts_by_hash = defaultdict(deque)
    for start, window_hash in _iter_rolling_hashes(text, length):
        if window_hash in pattern_hashes:
            text_starts_by_hash[window_hash].append(start)
    for start, window_hash in windows:
        # All tiles in a scan have the same length, so checking a window's endpoints is enough to detect overlap.
        candidates = (
            text_starts_by_hash[window_hash] if pattern[start] is not None else ()
        )
        while candidates:
            text_start = candidates.popleft()
            is_unmarked = None not in (text[text_start], text[text_start + length - 1])
            if (
                is_unmarked
                and text[text_start : text_start + length]
                == pattern[start : start + length]
            ):
                yield Tile(start, text_start, length)
                break


def _iter_rolling_hashes(
    tokens: list[int | None], length: int
) -> Iterator[tuple[int, int]]:
    """Yield the start index and rolling Karp-Rabin hash of every window that has no marked token."""
    outgoing_weight = pow(_HASH_BASE, length, _HASH_MODULUS)
    window_hash = 0
    run_length = 0
    for index, token in enumerate(tokens):
        if token is None:
            window_hash = run_length = 0
            continue
        run_length += 1
        window_hash = (
            window_hash * _HASH_BASE
            + token
            - (tokens[index - length] * outgoing_weight if run_length > length else 0)
        ) % _HASH_MODULUS
        if run_length >= length:
            yield index - length + 1, window_hash
