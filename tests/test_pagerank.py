import logging
import random
from pathlib import Path
from urllib.parse import urlparse

import pytest

from knotwork.operators.pagerank import PageRank
from knotwork.operators.score_reports import confidence_weighted_scores
from knotwork.plans.resumable import ResumablePageRank
from knotwork.queries import scoring
from knotwork.sources.tables import literal_table
from tests.support import brute_force
from tests.support.compare import assert_rows_equal
from tests.support.datasets import create_graph, table

# A graph with a parallel edge, a self-loop, a source and a sink, and the GraphX reference scores for vertices 1 to 6.
TOY_EDGES = [(1, 2), (1, 2), (1, 3), (2, 3), (3, 1), (4, 3), (4, 4), (5, 6)]
GRAPHX_SCORES = {
    1: [
        1.165048543689,
        0.834951456311,
        1.990291262136,
        0.669902912621,
        0.174757281553,
        1.165048543689,
    ],
    10: [
        1.869957779700,
        1.241053358639,
        1.955940860911,
        0.353714290981,
        0.203274985884,
        0.376058723885,
    ],
}


def scores(scores_df) -> dict:
    return dict(sorted(scores_df.select("id", "pagerank").collect()))


@pytest.fixture(scope="module")
def toy(spark):
    return create_graph(spark, TOY_EDGES).topology()


def test_scores_match_graphx(toy):
    snapshots = PageRank(toy).snapshots([0, 1, 10])
    assert set(scores(snapshots[0]).values()) == {1.0}
    for iterations, expected in GRAPHX_SCORES.items():
        assert list(scores(snapshots[iterations]).values()) == pytest.approx(
            expected, abs=1e-11
        )


@pytest.mark.parametrize(
    "pairs, isolated",
    [([], ["a", "b", "c"]), ([("a", "a")], [])],
    ids=["no edges", "one loop"],
)
def test_scores_are_one_when_all_vertices_are_equivalent(spark, pairs, isolated):
    actual = scores(PageRank(create_graph(spark, pairs, isolated)).run(3))
    assert actual and actual == pytest.approx(dict.fromkeys(actual, 1.0))


def test_scores_are_bit_identical_across_row_order_partitioning_and_join_plan(spark):
    rng = random.Random(1)
    edges = [
        (rng.choice([0, rng.randrange(200)]), rng.choice([1, rng.randrange(200)]))
        for _ in range(1500)
    ]
    baseline = scores(PageRank(create_graph(spark, edges)).run(4))
    assert (
        scores(PageRank(create_graph(spark, edges[::-1]), num_partitions=7).run(4))
        == baseline
    )
    assert (
        scores(PageRank(create_graph(spark, edges), hub_fanout=10).run(4)) == baseline
    )


@pytest.mark.parametrize("reset", [0, -0.1, 1.5])
def test_rejects_invalid_reset_probability(toy, reset):
    with pytest.raises(ValueError, match="reset probability"):
        PageRank(toy, reset)


def test_scores_converge_within_tolerance_with_rank_sink(spark):
    edges = [
        *((f"fan{n}", "trap") for n in range(300)),
        ("trap", "twin"),
        ("twin", "trap"),
        ("fan0", "step0"),
    ]
    edges += [(f"step{n}", f"step{n + 1}") for n in range(60)]
    actual = scores(PageRank(create_graph(spark, edges)).run_until_settled())
    assert actual == pytest.approx(
        brute_force.pagerank(actual, edges, iterations=400), rel=0.005
    )
    assert sum(actual.values()) == pytest.approx(len(actual))


def test_converged_query_matches_reference_within_half_a_percent(spark, small_dir):
    expected = brute_force.pagerank(
        brute_force.read_vertex_ids(small_dir),
        brute_force.read_edge_pairs(small_dir),
        iterations=300,
    )
    assert scores(scoring.pagerank_converged(spark, small_dir)) == pytest.approx(
        expected, rel=0.005
    )


def test_long_run_retains_only_latest_checkpoint(toy):
    pagerank = PageRank(toy)
    staging_dir = Path(urlparse(toy.edges.inputFiles()[0]).path).parents[1]
    initial_count = len(list(staging_dir.iterdir()))
    pagerank.run(21)
    assert len(list(staging_dir.iterdir())) == initial_count + 1


def test_confidence_weights_are_equivalent_to_parallel_edges(spark):
    edge_counts = {
        ("a", "b", "r", "seed"): 4,
        ("a", "b", "r", "extracted"): 3,
        ("a", "c", "r", "extracted"): 1,
    }
    edge_counts |= {("a", "a", None, None): 2, ("c", "a", "r", "seed"): 4}
    graph = create_graph(spark, [], isolated="abcd").with_edges(
        table(spark, "edges", list(edge_counts))
    )
    schema = "src string, relation string, dst string, confidence double"
    confidence_df = literal_table(
        spark, [("a", "r", "b", 0.75), ("a", "r", "c", 0.25)], schema
    )
    unweighted = brute_force.pagerank("abcd", [edge[:2] for edge in edge_counts])
    weighted = brute_force.pagerank(
        "abcd", [edge[:2] for edge, count in edge_counts.items() for _ in range(count)]
    )
    assert_rows_equal(
        confidence_weighted_scores(graph, confidence_df),
        [(v, unweighted[v], weighted[v]) for v in "abcd"],
    )


def test_resume_uses_only_complete_checkpoints_from_same_run(
    spark, toy, tmp_path, caplog
):
    def create_runner(graph=toy, reset=0.15):
        return ResumablePageRank(PageRank(graph, reset), str(tmp_path), save_every=2)

    create_runner().run(4)
    assert create_runner().latest_save(at_most=10).iterations == 4
    assert create_runner().latest_save(at_most=3).iterations == 2
    assert create_runner(reset=0.2).latest_save(at_most=10).iterations == 0
    assert (
        create_runner(create_graph(spark, TOY_EDGES[1:]))
        .latest_save(at_most=10)
        .iterations
        == 0
    )

    max(Path(tmp_path).glob("manifests/*/_SUCCESS")).unlink()
    with caplog.at_level(logging.INFO, "knotwork"):
        assert scores(create_runner().run(5)) == scores(PageRank(toy).run(5))
    assert "from iteration 2 to 5" in caplog.text


def test_approximate_quantiles_are_within_rank_tolerance(spark, any_dir):
    exact = brute_force.pagerank(
        brute_force.read_vertex_ids(any_dir), brute_force.read_edge_pairs(any_dir)
    ).values()
    rows = scoring.pagerank_quantiles_approx(spark, any_dir).collect()
    assert [row.quantile for row in rows] == [0.25, 0.5, 0.75, 0.9, 0.99, 0.999]
    for quantile, count, score in rows:
        min_rank = sum(value < score - 1e-9 for value in exact) + 1
        max_rank = sum(value < score + 1e-9 for value in exact)
        tolerance = 0.0005 * count + 1
        assert (
            count == len(exact)
            and min_rank <= max_rank
            and min_rank - tolerance <= quantile * count <= max_rank + tolerance
        )
