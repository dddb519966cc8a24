"""Vectorized BK-trees over 64-bit values under Hamming distance (Burkhard and Keller, 1973).

A node has at most one child for each distance, and all values in that child's subtree have that
distance to the node. By the triangle inequality, if a query is at distance ``d`` from the node, a
value within ``r`` of the query can only be in the subtrees under edges ``d - r`` to ``d + r``.

A forest is stored as two arrays: the values, where each tree is a contiguous slice with its root
first, and the index of each value's parent relative to the start of its tree.
"""

import numpy as np

from crawlframe.llm.words import concat_ranges

_NUM_DISTANCES = 65


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def build_forest(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Insert ``values[offsets[t]:offsets[t + 1]]`` into tree ``t`` in order. Return parent indices, -1 for roots."""
    roots = np.repeat(offsets[:-1], np.diff(offsets))
    parents = np.full(len(values), -1, np.int32)
    pending = np.flatnonzero(roots != np.arange(len(values)))
    nodes = roots[pending]
    while pending.size:
        edges = nodes * _NUM_DISTANCES + hamming_distance(
            values[pending], values[nodes]
        )
        _, first_idx, inverse_idx = np.unique(
            edges, return_index=True, return_inverse=True
        )
        children = pending[first_idx]
        parents[children] = nodes[first_idx] - roots[children]
        pending = np.delete(pending, first_idx)
        nodes = np.delete(children[inverse_idx], first_idx)
    return parents


def search_forest(
    values: np.ndarray,
    parents: np.ndarray,
    offsets: np.ndarray,
    queries: np.ndarray,
    tree_ids: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return all (query, value) pairs within ``radius``, searching tree ``tree_ids[q]`` for query ``q``."""
    children = np.flatnonzero(parents >= 0)
    parent_idx = (parents + np.repeat(offsets[:-1], np.diff(offsets)))[children]
    edges = parent_idx * _NUM_DISTANCES + hamming_distance(
        values[children], values[parent_idx]
    )
    order = np.argsort(edges)
    edges, children = edges[order], children[order]

    matched_queries = [queries[:0]]
    matched_values = [values[:0]]
    nodes = offsets[tree_ids]
    while nodes.size:
        dist = hamming_distance(queries, values[nodes])
        matched_queries.append(queries[dist <= radius])
        matched_values.append(values[nodes[dist <= radius]])
        starts = np.searchsorted(
            edges, nodes * _NUM_DISTANCES + np.maximum(dist - radius, 0)
        )
        counts = (
            np.searchsorted(
                edges,
                nodes * _NUM_DISTANCES + np.minimum(dist + radius + 1, _NUM_DISTANCES),
            )
            - starts
        )
        queries = np.repeat(queries, counts)
        nodes = children[concat_ranges(starts, counts)]
    return np.concatenate(matched_queries), np.concatenate(matched_values)
