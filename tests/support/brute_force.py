"""Brute-force reference implementations of the algorithms, using plain Python collections."""

from collections import Counter, defaultdict

import numpy as np

from knotwork.queries.shared_sql import ANCHORS_CTE, GRAPH_CTE, VERTICES_CTE
from tests.support.compare import sql_rows


def read_vertex_ids(data_dir: str) -> list[str]:
    return [
        vertex
        for (vertex,) in sql_rows(
            data_dir, f"WITH {VERTICES_CTE} SELECT id FROM v ORDER BY id"
        )
    ]


def read_edge_pairs(data_dir: str) -> list[tuple]:
    return sql_rows(data_dir, f"WITH {GRAPH_CTE} SELECT src, dst FROM e ORDER BY ALL")


def read_anchors(data_dir: str) -> dict[int, set]:
    return group_by_key(
        sql_rows(data_dir, f"WITH {VERTICES_CTE}, {ANCHORS_CTE} FROM anchors")
    )


def group_by_key(pairs) -> defaultdict:
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return groups


def build_undirected_adjacency(edges) -> defaultdict:
    return group_by_key([*edges, *((dst, src) for src, dst in edges)])


def find_reachable_vertices(start, successors, max_hops: float = float("inf")) -> set:
    visited, frontier = {start}, {start}
    while frontier and max_hops > 0:
        frontier, max_hops = (
            set().union(*(successors[node] for node in frontier)) - visited,
            max_hops - 1,
        )
        visited |= frontier
    return visited


def strong_components(vertex_ids, edges) -> dict:
    """Map each vertex to the smallest vertex ID in its strongly connected component."""
    successors = group_by_key(edges)
    predecessors = group_by_key((dst, src) for src, dst in edges)
    labels = {}
    for vertex in sorted(vertex_ids):
        if vertex not in labels:
            labels.update(
                dict.fromkeys(
                    find_reachable_vertices(vertex, successors)
                    & find_reachable_vertices(vertex, predecessors),
                    vertex,
                )
            )
    return labels


def components(vertex_ids, edges) -> dict:
    return strong_components(vertex_ids, [*edges, *((dst, src) for src, dst in edges)])


def pagerank(vertex_ids, edges, iterations: int = 10, reset: float = 0.15) -> dict:
    out_degree, ranks = Counter(src for src, _ in edges), dict.fromkeys(vertex_ids, 1.0)
    for _ in range(iterations):
        previous_ranks, ranks = ranks, dict.fromkeys(vertex_ids, reset)
        for src, dst in edges:
            ranks[dst] += (1 - reset) * previous_ranks[src] / out_degree[src]
    mean = sum(ranks.values()) / len(ranks)
    return {vertex: rank / mean for vertex, rank in ranks.items()}


def personalized_pagerank(sources, edges, steps: int = 10) -> Counter:
    """Compute personalized PageRank by propagating the full probability distribution from `sources`."""
    out_degree = Counter(src for src, _ in edges)
    scores = Counter()
    distribution = Counter({source: 1 / len(sources) for source in sources})
    for step in range(steps + 1):
        scores.update(
            {vertex: 0.15 * 0.85**step * mass for vertex, mass in distribution.items()}
        )
        previous_distribution, distribution = distribution, Counter()
        for src, dst in edges:
            if src in previous_distribution:
                distribution[dst] += previous_distribution[src] / out_degree[src]
    return scores


def deduplicate_undirected_edges(edges) -> list[tuple]:
    return sorted({tuple(sorted(edge)) for edge in edges})


def modularity(edges, community: dict, resolution: float = 1.0) -> float:
    unique_edges = deduplicate_undirected_edges(edges)
    internal_edge_count = sum(community[a] == community[b] for a, b in unique_edges)
    degrees = Counter(community[vertex] for edge in unique_edges for vertex in edge)
    return internal_edge_count / len(unique_edges) - resolution * sum(
        (degree / (2 * len(unique_edges))) ** 2 for degree in degrees.values()
    )


def sequential_louvain_modularity(edges, resolution: float = 1.0) -> float:
    """Return the modularity achieved by the standard Louvain method, which moves one node at a time."""
    unique_edges = deduplicate_undirected_edges(edges)
    membership = {vertex: vertex for edge in unique_edges for vertex in edge}
    while True:
        adjacency = defaultdict(list)
        for a, b in unique_edges:
            adjacency[membership[a]].append(membership[b])
            adjacency[membership[b]].append(membership[a])
        community, total_degree = {node: node for node in adjacency}, {
            node: len(neighbors) for node, neighbors in adjacency.items()
        }
        moved = True
        while moved:
            moved = False
            for node, neighbors in adjacency.items():
                old_label, penalty = community[node], resolution * len(neighbors) / (
                    2 * len(unique_edges)
                )
                edge_counts = Counter(
                    community[neighbor] for neighbor in neighbors if neighbor != node
                )
                total_degree[old_label] -= len(neighbors)
                community[node] = max(
                    [old_label, *edge_counts],
                    key=lambda label: edge_counts[label]
                    - penalty * total_degree[label],
                )
                total_degree[community[node]] += len(neighbors)
                moved |= community[node] != old_label
        if len(set(community.values())) == len(community):
            return modularity(unique_edges, membership, resolution)
        membership = {vertex: community[node] for vertex, node in membership.items()}


def assert_valid_communities(
    edges, community: dict, resolution: float = 1.0, tolerance: float = 0.03
) -> None:
    """Assert that `community` is a valid partition of the graph.

    It must cover exactly the non-isolated vertices, no community may span connected components,
    and its modularity must be at most `tolerance` below that of sequential Louvain.
    """
    assert set(community) == {vertex for edge in edges for vertex in edge}
    component = components(community, edges)
    assert len(
        {(label, component[vertex]) for vertex, label in community.items()}
    ) == len(set(community.values()))
    assert (
        modularity(edges, community, resolution)
        >= sequential_louvain_modularity(edges, resolution) - tolerance
    )


def assert_contiguous_labels(labels) -> None:
    assert set(labels) == set(range(len(set(labels))))


def roc_auc(positives, negatives) -> float:
    """Return the ROC AUC: the probability that a positive scores higher than a negative, counting ties as half."""
    sorted_negatives = np.sort(negatives)
    doubled_ranks = np.searchsorted(
        sorted_negatives, positives, "left"
    ) + np.searchsorted(sorted_negatives, positives, "right")
    return float(doubled_ranks.mean() / (2 * len(sorted_negatives)))


def unit_vectors(rows) -> dict:
    """L2-normalize the vectors in (key, vector) rows, keeping only finite, non-zero, 32-dimensional ones."""
    vectors = {
        key: np.array(vector, dtype=float)
        for key, vector in rows
        if vector is not None and len(vector) == 32
    }
    return {
        key: v / np.linalg.norm(v)
        for key, v in vectors.items()
        if np.isfinite(v).all() and v.any()
    }
