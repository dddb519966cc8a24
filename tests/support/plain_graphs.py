"""Reference implementations of graph metrics for in-memory sets of ``(src, dest)`` arcs."""

from collections import Counter, defaultdict
from itertools import combinations, count

import numpy as np


def nodes(arcs) -> list:
    return sorted({node for arc in arcs for node in arc})


def reverse_arcs(arcs) -> set:
    return {(dest, src) for src, dest in arcs}


def successors(arcs) -> dict:
    adjacency = defaultdict(set)
    for src, dest in arcs:
        adjacency[src].add(dest)
    return adjacency


def bfs_distances(adjacency: dict, start) -> dict:
    distances, frontier = {}, {start}
    for distance in count():
        if not frontier:
            return distances
        distances |= dict.fromkeys(frontier, distance)
        frontier = {dest for src in frontier for dest in adjacency[src]} - set(
            distances
        )


def components(arcs, extra_nodes=()) -> list[tuple]:
    neighbors = successors(arcs | reverse_arcs(arcs))
    component_by_node = {
        node: bfs_distances(neighbors, node) for node in {*nodes(arcs), *extra_nodes}
    }
    return [
        (node, min(component), len(component))
        for node, component in component_by_node.items()
    ]


def bow_tie(arcs) -> list[tuple]:
    adjacency = successors(arcs)
    reachable = {node: set(bfs_distances(adjacency, node)) for node in nodes(arcs)}
    scc_by_node = {
        node: {other for other in reachable[node] if node in reachable[other]}
        for node in reachable
    }
    core_node = min(scc_by_node, key=lambda node: (-len(scc_by_node[node]), node))
    regions = {
        "core": scc_by_node[core_node],
        "in": {node for node in reachable if core_node in reachable[node]},
        "out": reachable[core_node],
        "attached": bfs_distances(successors(arcs | reverse_arcs(arcs)), core_node),
        "apart": reachable,
    }
    return [
        (
            node,
            min(scc),
            len(scc),
            next(name for name, members in regions.items() if node in members),
        )
        for node, scc in scc_by_node.items()
    ]


def reciprocal_link_stats(arcs) -> list[tuple]:
    neighbors, core_numbers, remaining = (
        successors(arcs & reverse_arcs(arcs)),
        {},
        set(nodes(arcs)),
    )
    for k in count():
        while low_degree_nodes := {
            node for node in remaining if len(neighbors[node] & remaining) < k
        }:
            remaining -= low_degree_nodes
        if not remaining:
            break
        core_numbers |= dict.fromkeys(remaining, k)
    return [
        (
            node,
            len(neighbors[node]),
            core_number,
            sum(b in neighbors[a] for a, b in combinations(neighbors[node], 2)),
        )
        for node, core_number in core_numbers.items()
    ]


def _adjacency_matrix(weights: Counter) -> tuple[list, np.ndarray]:
    node_ids = nodes(weights)
    node_index = {node: i for i, node in enumerate(node_ids)}
    matrix = np.zeros((len(node_ids), len(node_ids)))
    for (src, dest), weight in weights.items():
        matrix[node_index[src], node_index[dest]] = weight
    return node_ids, matrix


def _transition_matrix(matrix: np.ndarray, restart: np.ndarray) -> np.ndarray:
    out_degree = matrix.sum(axis=1, keepdims=True)
    return np.where(out_degree > 0, matrix / np.maximum(out_degree, 1), restart).T


def page_rank(arcs) -> list[tuple]:
    node_ids, matrix = _adjacency_matrix(Counter(arcs))
    uniform = np.full(len(node_ids), 1 / len(node_ids))
    scores = np.linalg.solve(
        np.eye(len(node_ids)) - 0.85 * _transition_matrix(matrix, uniform),
        0.15 * uniform,
    )
    return list(zip(node_ids, scores.tolist(), matrix.sum(axis=0).astype(int).tolist()))


def hubs_and_authorities(arcs) -> list[tuple]:
    node_ids, matrix = _adjacency_matrix(Counter(arcs))
    hubs = np.ones(len(node_ids))
    for _ in range(10):
        authorities = matrix.T @ hubs
        hubs = matrix @ authorities
    return list(
        zip(
            node_ids,
            (hubs / hubs.sum()).tolist(),
            (authorities / authorities.sum()).tolist(),
        )
    )


def trust_rank(links, seeds) -> list[tuple]:
    node_ids, matrix = _adjacency_matrix(Counter(links))
    is_seed = np.array([node in seeds for node in node_ids])
    trust = restart = is_seed / max(is_seed.sum(), 1)
    for _ in range(20):
        trust = 0.15 * restart + 0.85 * _transition_matrix(matrix, restart) @ trust
    return list(zip(node_ids, is_seed.tolist(), trust.tolist()))


def modularity(arcs, community: dict) -> float:
    symmetric_arcs = arcs | reverse_arcs(arcs)
    volumes = Counter(community[src] for src, _ in symmetric_arcs)
    internal_count = sum(
        community[src] == community[dest] for src, dest in symmetric_arcs
    )
    return internal_count / len(symmetric_arcs) - sum(
        (volume / len(symmetric_arcs)) ** 2 for volume in volumes.values()
    )
