import random
from collections import Counter
from itertools import combinations

import pytest

from knotwork.operators import community_profiles
from knotwork.queries import communities as queries
from knotwork.queries.shared_sql import GRAPH_CTE
from knotwork.sources.staging import stage
from knotwork.sources.tables import literal_table
from tests.support import brute_force
from tests.support.brute_force import group_by_key
from tests.support.compare import assert_rows_equal, sql_rows
from tests.support.datasets import create_graph, table

_rng = random.Random(11)
_ids = [f"v{n}" for n in range(60)]

# Random edges with duplicates, self-loops and null relations. Communities are arbitrary and internally disconnected.
EDGES = [
    (
        _rng.choice(_ids),
        _rng.choice(_ids[:40]),
        _rng.choice([None, "", "a", "b"]),
        "seed",
    )
    for _ in range(110)
]
EDGES += [
    *EDGES[:10],
    ("v1", "v1", "a", None),
    ("solo", "solo", None, None),
    ("mute", "v0", None, None),
]
PAIRS = [edge[:2] for edge in EDGES]
COMMUNITY_BY_VERTEX = {
    endpoint: _rng.randrange(5) for pair in PAIRS for endpoint in pair
} | {"solo": 5, "mute": 6, "alone": -1}


def with_communities(graph, membership: dict):
    labels = literal_table(
        graph.spark, list(membership.items()), "id string, community_id bigint"
    )
    return stage(graph.vertices.drop("type").join(labels, "id"))


@pytest.fixture(scope="module")
def graph(spark):
    return create_graph(spark, PAIRS, isolated=["alone"]).with_edges(
        table(spark, "edges", EDGES)
    )


@pytest.fixture(scope="module")
def communities(graph):
    return with_communities(graph, COMMUNITY_BY_VERTEX)


@pytest.fixture(scope="module")
def results(run_queries, data_dir):
    return run_queries(
        data_dir,
        queries.louvain_communities,
        queries.community_links,
        queries.community_cohesion,
        queries.bridge_entities,
        queries.split_large_communities,
        queries.community_spot_check,
    )


def expected_links(edges, membership: dict) -> list[tuple]:
    relation_counts = {}
    for src, dst, relation, _ in edges:
        if membership[src] != membership[dst]:
            relation_counts.setdefault((membership[src], membership[dst]), Counter())[
                relation
            ] += 1
    return [
        (
            *pair,
            counts.total(),
            max(sorted(counts.keys() - {None}), key=counts.get, default=None),
        )
        for pair, counts in relation_counts.items()
    ]


def expected_cohesion(pairs, membership: dict) -> list[tuple]:
    edges = brute_force.deduplicate_undirected_edges(pairs)
    expected = []
    for label, members in group_by_key(
        (label, vertex) for vertex, label in membership.items() if label != -1
    ).items():
        internal_edges = [edge for edge in edges if members.issuperset(edge)]
        cut_size = sum((a in members) != (b in members) for a, b in edges)
        volume = 2 * len(internal_edges) + cut_size
        components = set(brute_force.components(members, internal_edges).values())
        conductance = cut_size / min(volume, 2 * len(edges) - volume)
        expected.append(
            (
                label,
                len(members),
                len(components),
                len(internal_edges),
                cut_size,
                conductance,
            )
        )
    return expected


def expected_bridges(pairs, membership: dict, names: dict) -> list[tuple]:
    expected = []
    for vertex, neighbors in brute_force.build_undirected_adjacency(pairs).items():
        counts = Counter(membership[neighbor] for neighbor in neighbors - {vertex})
        if len(counts) > 1:
            participation = 1 - sum(
                (count / counts.total()) ** 2 for count in counts.values()
            )
            expected.append(
                (
                    vertex,
                    names[vertex],
                    membership[vertex],
                    counts.total(),
                    len(counts),
                    participation,
                )
            )
    return expected


def test_community_links_count_every_inter_community_edge(graph, communities):
    assert_rows_equal(
        community_profiles.community_links(graph, communities),
        expected_links(EDGES, COMMUNITY_BY_VERTEX),
    )


def test_cohesion_counts_components_and_cut_edges(graph, communities):
    assert_rows_equal(
        community_profiles.community_cohesion(graph, communities),
        expected_cohesion(PAIRS, COMMUNITY_BY_VERTEX),
    )


def test_bridge_vertices_have_neighbors_in_multiple_communities(graph, communities):
    expected = expected_bridges(
        PAIRS, COMMUNITY_BY_VERTEX, {vertex: vertex for vertex in COMMUNITY_BY_VERTEX}
    )
    assert_rows_equal(community_profiles.bridge_vertices(graph, communities), expected)


def test_profile_queries_use_louvain_communities(results, data_dir):
    membership = dict(results[queries.louvain_communities])
    edges = sql_rows(data_dir, f"WITH {GRAPH_CTE} FROM e")
    pairs = [edge[:2] for edge in edges]
    names = dict(sql_rows(data_dir, f"WITH {GRAPH_CTE} SELECT id, name FROM v"))
    assert_rows_equal(
        results[queries.community_links], expected_links(edges, membership)
    )
    assert_rows_equal(
        results[queries.community_cohesion], expected_cohesion(pairs, membership)
    )
    assert_rows_equal(
        results[queries.bridge_entities], expected_bridges(pairs, membership, names)
    )

    members = group_by_key((label, vertex) for vertex, label in membership.items())
    sampled_rows = results[queries.community_spot_check]
    assert len({row[1] for row in sampled_rows}) == len(sampled_rows) == 20
    for _, label, size, sampled_names in sampled_rows:
        member_names = [
            names[member] for member in members[label] if names[member] is not None
        ]
        assert (
            size == len(members[label])
            and len(sampled_names) == min(len(member_names), 10)
            and set(sampled_names) <= set(member_names)
        )


def test_split_modularity_is_comparable_to_sequential_louvain_on_each_subgraph(
    results, data_dir
):
    membership = dict(results[queries.louvain_communities])
    rows = results[queries.split_large_communities]
    assert {
        row.id: row.community_id for row in rows if row.community_id != -1
    } == membership
    pairs = brute_force.read_edge_pairs(data_dir)
    communities = group_by_key((row.community_id, row) for row in rows)
    assert (
        max(len(members) for label, members in communities.items() if label != -1) > 100
    )
    for label, members in communities.items():
        subcommunity_by_vertex = {row.id: row.subcommunity for row in members}
        if len(subcommunity_by_vertex) <= 100 or label == -1:
            assert set(subcommunity_by_vertex.values()) == {0}
        else:
            internal_edges = [
                pair for pair in pairs if subcommunity_by_vertex.keys() >= set(pair)
            ]
            assert (
                brute_force.modularity(internal_edges, subcommunity_by_vertex)
                >= brute_force.sequential_louvain_modularity(internal_edges) - 0.05
            )


def test_only_oversized_communities_are_split(spark):
    clique_sizes = {"a": 8, "b": 6, "c": 4, "d": 4}
    pairs = [
        (f"{name}{i}", f"{name}{j}")
        for name, size in clique_sizes.items()
        for i, j in combinations(range(size), 2)
    ]
    graph = create_graph(
        spark, [*pairs, ("a0", "b0"), ("c0", "d0"), ("b1", "c1")], isolated=["e0"]
    )
    expected_labels = {"a": (0, 0), "b": (0, 1), "c": (1, 0), "d": (1, 0), "e": (-1, 0)}
    ids = {endpoint for pair in pairs for endpoint in pair} | {"e0"}
    communities = with_communities(
        graph, {vertex: expected_labels[vertex[0]][0] for vertex in ids}
    )
    actual = community_profiles.split_large_communities(graph, communities, max_size=8)
    assert_rows_equal(
        actual.select("id", "community_id", "subcommunity"),
        [(vertex, *expected_labels[vertex[0]]) for vertex in ids],
    )


def test_community_sample_lists_valid_members_and_is_deterministic_per_seed(
    communities,
):
    members = group_by_key(
        (label, vertex) for vertex, label in COMMUNITY_BY_VERTEX.items()
    )
    rows = sorted(
        community_profiles.sample_communities(communities, count=3, members=4).collect()
    )
    assert [row.rank for row in rows] == [1, 2, 3]
    for _, label, size, names in rows:
        assert label != -1 and size == len(members[label])
        assert len(members[label].intersection(names)) == len(names) == min(size, 4)
    assert (
        sorted(
            community_profiles.sample_communities(
                communities.repartition(5), 3, 4
            ).collect()
        )
        == rows
    )
    assert (
        sorted(
            community_profiles.sample_communities(communities, 3, 4, seed=1).collect()
        )
        != rows
    )
