import random
from collections import Counter

import pytest

from knotwork.operators.components import connected_components
from knotwork.operators.strong_components import strongly_connected_components
from knotwork.queries import communities
from tests.support import brute_force
from tests.support.compare import assert_rows_equal
from tests.support.datasets import create_graph


def assert_components(actual, expected: dict) -> None:
    sizes = Counter(expected.values())
    expected_rows = [
        (vertex, label, sizes[label]) for vertex, label in expected.items()
    ]
    assert_rows_equal(
        actual.select("id", "component_id", "component_size"), expected_rows
    )


def get_endpoints(pairs) -> set:
    return {endpoint for pair in pairs for endpoint in pair}


def test_connected_components_handle_long_chain_star_and_self_loop(spark):
    chain = [(f"c{n:03}", f"c{n + 1:03}") for n in range(300)]
    star = [(f"s{n}", "hub") for n in range(200)]
    pairs = [*chain, *star, ("loop", "loop")]
    actual = connected_components(create_graph(spark, pairs, isolated=["alone"]))
    assert_components(
        actual, brute_force.components(get_endpoints(pairs) | {"alone"}, pairs)
    )


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_strong_components_match_mutually_reachable_sets(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    expected = brute_force.strong_components(
        brute_force.read_vertex_ids(input_dir), brute_force.read_edge_pairs(input_dir)
    )
    assert_components(
        communities.strongly_connected_components(spark, input_dir), expected
    )


def test_strong_components_handle_cycles_chains_and_dense_subgraphs(spark):
    rng = random.Random(3)
    dense_edges = [
        (f"{prefix}{rng.randrange(12)}", f"{prefix}{rng.randrange(12)}")
        for prefix in "abc"
        for _ in range(90)
    ]
    cycle = [(f"r{n}", f"r{(n + 1) % 12}") for n in range(12)]
    chain = [(f"t{n}", f"t{n + 1}") for n in range(8)]
    pairs = [
        *dense_edges,
        *cycle,
        *chain,
        ("a0", "b0"),
        ("b1", "t0"),
        ("t8", "c0"),
        ("r0", "a1"),
        ("x", "y"),
        ("y", "x"),
    ]
    actual = strongly_connected_components(create_graph(spark, pairs))
    assert_components(
        actual, brute_force.strong_components(get_endpoints(pairs), pairs)
    )


def test_strong_components_converge_on_long_paths_that_cannot_be_contracted(spark):
    bidirectional_chain = [
        pair
        for n in range(1000)
        for pair in ((f"c{n}", f"c{n + 1}"), (f"c{n + 1}", f"c{n}"))
    ]
    ring_lattice = [
        (f"r{n}", f"r{(n + stride) % 1000}") for n in range(1000) for stride in (1, 2)
    ]
    pairs = [*bidirectional_chain, *ring_lattice]
    actual = strongly_connected_components(create_graph(spark, pairs))
    assert_components(
        actual, brute_force.strong_components(get_endpoints(pairs), pairs)
    )


@pytest.mark.parametrize("find", [connected_components, strongly_connected_components])
def test_graph_without_edges_has_only_singleton_components(spark, find):
    assert_components(
        find(create_graph(spark, [], isolated="ab")), {"a": "a", "b": "b"}
    )
