import random
from collections import Counter
from itertools import combinations

import pytest

from knotwork.operators.communities import (
    filter_assigned_vertices,
    preserve_community_ids,
)
from knotwork.operators.louvain import Louvain
from knotwork.queries import communities, updates, updates_sql
from knotwork.sources.tables import literal_table
from tests.support import brute_force
from tests.support.brute_force import (
    assert_valid_communities,
    assert_contiguous_labels,
    group_by_key,
    modularity,
)
from tests.support.compare import assert_rows_equal, sql_rows
from tests.support.datasets import create_graph


def generate_clique_edges(num_cliques: int, clique_size: int) -> list[tuple]:
    return [
        (f"{c}-{a}", f"{c}-{b}")
        for c in range(num_cliques)
        for a, b in combinations(range(clique_size), 2)
    ]


def labels(vertices_df) -> dict:
    return dict(vertices_df.select("id", "community_id").collect())


@pytest.fixture(scope="module")
def pairs(any_dir):
    return brute_force.read_edge_pairs(any_dir)


@pytest.fixture(scope="module")
def partition(spark, any_dir):
    return labels(communities.louvain_communities(spark, any_dir))


def test_bridged_cliques_with_self_loop_and_isolated_vertex(spark):
    edges = [*generate_clique_edges(2, 5), ("0-0", "1-0")]
    assignments = labels(
        Louvain().run(
            create_graph(spark, [*edges, ("loop", "loop")], isolated=["alone"])
        )
    )
    assert assignments["alone"] == -1 and assignments["loop"] == 2
    assert modularity(edges, assignments) == pytest.approx(0.45238, abs=1e-5)


def test_graph_without_edges_has_no_communities(spark):
    assert labels(Louvain().run(create_graph(spark, [], isolated="ab"))) == {
        "a": -1,
        "b": -1,
    }


def test_modularity_is_comparable_to_sequential_louvain(pairs, partition):
    assert_valid_communities(pairs, partition)
    assert_contiguous_labels(partition.values())
    sizes = [size for _, size in sorted(Counter(partition.values()).items())]
    assert sizes == sorted(sizes, reverse=True)


def test_communities_are_invariant_to_edge_order_direction_and_duplicates(
    spark, pairs, partition
):
    shuffled = [
        pair[::-1] for pair in random.Random(1).sample(pairs, len(pairs))
    ] + pairs[:500]
    assert (
        labels(
            filter_assigned_vertices(
                Louvain().run(create_graph(spark, shuffled, isolated=["extra"]))
            )
        )
        == partition
    )


def test_small_graph_has_valid_communities_at_each_resolution(spark, small_dir):
    rows = communities.louvain_resolution_sweep(spark, small_dir).collect()
    for resolution in (0.5, 1.0, 2.0):
        assignments = {
            row.id: row.community_id for row in rows if row.resolution == resolution
        }
        assert_valid_communities(
            brute_force.read_edge_pairs(small_dir), assignments, resolution
        )


def test_converges_on_ring_of_cliques(spark):
    ring_edges = [
        *generate_clique_edges(12, 10),
        *((f"{c}-0", f"{(c + 1) % 12}-1") for c in range(12)),
    ]
    assert_valid_communities(
        ring_edges, labels(Louvain().run(create_graph(spark, ring_edges)))
    )


def test_small_components_have_non_negative_modularity(spark):
    rng = random.Random(5)
    graph_specs = [(i, rng.randint(1, 7), rng.randint(1, 20)) for i in range(1500)]
    edges = [
        (f"{i}-{rng.randrange(n)}", f"{i}-{rng.randrange(n)}")
        for i, n, m in graph_specs
        for _ in range(m)
    ]
    rows = Louvain().run_per_component(create_graph(spark, edges)).collect()
    assignments = {row.id: row.community_id for row in rows}
    components = {row.id: row.component_id for row in rows}
    subgraphs = group_by_key((components[a], (a, b)) for a, b in edges).values()
    assert min(modularity(subgraph, assignments) for subgraph in subgraphs) >= -1e-12


def test_simultaneous_moves_yield_valid_communities_on_dense_bipartite_graph(spark):
    rng = random.Random(2)
    edges = [
        (f"left{rng.randrange(150)}", f"right{rng.randrange(200)}") for _ in range(4000)
    ]
    assert_valid_communities(edges, labels(Louvain().run(create_graph(spark, edges))))


@pytest.mark.parametrize("hubs, links_each", [(3, 2), (8, 3)])
def test_vertices_sharing_hubs_do_not_collapse_into_lowest_degree_community(
    spark, hubs, links_each
):
    rng = random.Random(3)
    edges = [
        (f"leaf{n}", f"hub{rng.randrange(hubs)}")
        for n in range(1500)
        for _ in range(links_each)
    ]
    rows = (
        Louvain().run_at_resolutions(create_graph(spark, edges), [1.0, 2.0]).collect()
    )
    for resolution in (1.0, 2.0):
        assignments = {
            row.id: row.community_id for row in rows if row.resolution == resolution
        }
        assert_valid_communities(edges, assignments, resolution)


@pytest.mark.parametrize("any_dir", ["data_dir"], indirect=True)
def test_each_resolution_is_optimised_independently(spark, any_dir, pairs):
    rows = communities.louvain_resolution_sweep(spark, any_dir).collect()
    community_counts = []
    for resolution in (0.5, 1.0, 2.0):
        assignments = {
            row.id: row.community_id for row in rows if row.resolution == resolution
        }
        assert_valid_communities(pairs, assignments, resolution)
        assert_contiguous_labels(assignments.values())
        community_counts.append(len(set(assignments.values())))
    assert community_counts[0] < community_counts[1] < community_counts[2]


@pytest.mark.parametrize("tables", ["small_dir", "data_dir", "scrambled_dir"])
def test_each_component_is_optimised_independently(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    rows = communities.louvain_within_components(spark, input_dir).collect()
    edges = brute_force.read_edge_pairs(input_dir)
    assignments = {row.id: row.community_id for row in rows}
    components = {row.id: row.component_id for row in rows}
    assert components == brute_force.components(assignments, edges)
    assert_contiguous_labels(assignments.values())
    assert len({(row.community_id, row.component_id) for row in rows}) == len(
        set(assignments.values())
    )
    for subgraph in group_by_key(
        (components[a], (a, b))
        for a, b in brute_force.deduplicate_undirected_edges(edges)
    ).values():
        assert modularity(subgraph, assignments) >= -1e-12
        if len(subgraph) >= 200:
            assert (
                modularity(subgraph, assignments)
                >= brute_force.sequential_louvain_modularity(subgraph) - 0.03
            )


def test_community_stats_match_assignments(spark, any_dir, pairs, partition):
    sizes = Counter(partition.values())
    num_isolated = len(brute_force.read_vertex_ids(any_dir)) - len(partition)
    size_stats = sizes[0], min(sizes.values()), 0, sizes[0] / len(partition)
    expected = (
        len(partition),
        num_isolated,
        len(sizes),
        *size_stats,
        modularity(pairs, partition),
    )
    assert_rows_equal(communities.community_stats(spark, any_dir), [expected])


def test_purity_is_fraction_of_most_frequent_topic(spark, any_dir, partition):
    topics = dict(
        sql_rows(
            any_dir, "SELECT entity_id, topic FROM entity_labels WHERE topic NOTNULL"
        )
    )
    expected = []
    for community, members in group_by_key(
        (label, vertex) for vertex, label in partition.items()
    ).items():
        if counts := Counter(topics[member] for member in members if member in topics):
            top_topic = min(counts, key=lambda topic: (-counts[topic], topic))
            expected.append(
                (
                    community,
                    len(members),
                    counts.total(),
                    top_topic,
                    counts[top_topic] / counts.total(),
                )
            )
    assert_rows_equal(communities.community_topic_purity(spark, any_dir), expected)


def test_community_ids_are_preserved_only_for_mutual_best_matches(spark):
    split_rows = [("a", 0, 1, 0), ("b", 0, 1, 0), ("c", 0, 0, 8)]
    tied_merge_rows = [("d", 7, 2, 7), ("e", 3, 2, 7)]
    connectivity_change_rows = [("f", -1, 3, 9), ("g", 5, -1, -1)]
    rows = [*split_rows, *tied_merge_rows, *connectivity_change_rows]
    vertices_df = literal_table(
        spark,
        [row[:3] for row in rows],
        "id string, old_community_id long, community_id long",
    )
    assert labels(preserve_community_ids(vertices_df)) == {
        row[0]: row[3] for row in rows
    }


def test_refresh_reclusters_updated_graph_with_stable_ids(spark, any_dir, partition):
    rows = updates.community_refresh(spark, any_dir).collect()
    ids = set(brute_force.read_vertex_ids(any_dir))
    assert_rows_equal(
        [row[:2] for row in rows],
        [(vertex, partition.get(vertex, -1)) for vertex in ids],
    )
    updated_edges = [
        row[:2]
        for row in sql_rows(any_dir, updates_sql.EDGES_AFTER_CHANGES)
        if ids.issuperset(row[:2])
    ]
    new_assignments = {
        row.id: row.community_id for row in rows if row.community_id != -1
    }
    assert_valid_communities(updated_edges, new_assignments)
    overlaps = group_by_key(
        ((partition[v], new_assignments[v]), v)
        for v in new_assignments.keys() & partition.keys()
    )
    ascending_overlaps = sorted(
        overlaps,
        key=lambda pair: (-len(overlaps[pair]), min(overlaps[pair])),
        reverse=True,
    )
    old_to_new = dict(ascending_overlaps)
    new_to_old = {new_id: old_id for old_id, new_id in ascending_overlaps}
    for new_id in set(new_assignments.values()):
        is_mutual_match = (
            new_id in new_to_old and old_to_new[new_to_old[new_id]] == new_id
        )
        assert (
            new_id == new_to_old[new_id]
            if is_mutual_match
            else new_id > max(partition.values())
        )
