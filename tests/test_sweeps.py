import csv
import re
from collections import Counter

import pytest

from knotwork.operators import pagerank
from knotwork.plans.sweeps import SweepRunner, build_partition_layouts
from knotwork.queries import enrichment
from knotwork.sources.staging import stage_and_measure
from knotwork.sources.tables import read_graph
from tests.support import brute_force
from tests.support.compare import assert_rows_equal


@pytest.fixture(scope="module")
def sweeps(run_queries, awkward_dir):
    return run_queries(
        awkward_dir,
        enrichment.scale_sweep,
        enrichment.partition_sweep,
        enrichment.layout_sweep,
    )


@pytest.fixture(scope="module")
def graph_rows(awkward_dir):
    return brute_force.read_vertex_ids(awkward_dir), brute_force.read_edge_pairs(
        awkward_dir
    )


@pytest.fixture(scope="module")
def checksums(graph_rows):
    scores = brute_force.pagerank(*graph_rows)
    return (
        len(scores),
        max(scores.values()),
        sum(score**2 for score in scores.values()),
        max(scores, key=scores.get),
    )


def test_scale_sweep_runs_pagerank_and_louvain_on_each_sample(
    sweeps, graph_rows, checksums
):
    (ids, pairs), (quarter, half, full) = graph_rows, sweeps[enrichment.scale_sweep]
    assert (quarter[:3], half[:3]) == (
        (0.25, "25%", len(ids) // 4),
        (0.5, "50%", len(ids) // 2),
    )
    assert_rows_equal(
        [full[:6]], [(1.0, "100%", len(ids), len(pairs), float(len(ids)), checksums[1])]
    )
    assert full.num_communities >= 2 and full.pagerank_sec > 0 and full.louvain_sec > 0


def test_sweep_uses_algorithm_parameters_and_overwrites_output(
    spark, awkward_dir, graph_rows, tmp_path
):
    output_path = tmp_path / "scalability_results.csv"
    output_path.write_text("stale\n" * 100)
    empty, full = (
        SweepRunner(str(tmp_path), 0.4, 2)
        .by_scale(read_graph(spark, awkward_dir), [0.0, 1.0])
        .collect()
    )
    assert empty[:7] == (0.0, "0%", 0, 0, 0.0, None, 0)
    assert full.max_pagerank == pytest.approx(
        max(brute_force.pagerank(*graph_rows, iterations=2, reset=0.4).values())
    )
    assert [
        row["label"] for row in csv.DictReader(output_path.read_text().splitlines())
    ] == ["0%", "100%"]


def test_partition_sweep_produces_identical_scores(sweeps, checksums):
    rows = sweeps[enrichment.partition_sweep]
    assert_rows_equal(
        [row[:6] for row in rows],
        [(count, f"{count} partitions", *checksums) for count in (50, 100, 200)],
    )
    assert len({row[2:6] for row in rows}) == 1


def test_layout_sweep_produces_identical_scores_and_measures_skew(
    sweeps, graph_rows, checksums
):
    (_, pairs), rows = graph_rows, sweeps[enrichment.layout_sweep]
    assert_rows_equal([row[3:7] for row in rows], [checksums] * 3)
    # With more partitions than vertices, the degree layout assigns each vertex its own partition.
    max_partition_edges = max(Counter(src for src, _ in pairs).values())
    cut_edges = sum(src != dst for src, dst in pairs)
    assert rows[2][:3] == (
        "by degree",
        max_partition_edges / len(pairs),
        cut_edges / len(pairs),
    )


@pytest.fixture
def plans(settings, monkeypatch):
    """Capture the physical plan of each DataFrame that PageRank stages, with automatic broadcast joins disabled."""

    def capture_plan_and_stage(df, **metrics):
        captured_plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stage_and_measure(df, **metrics)

    captured_plans = []
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(pagerank, "stage_and_measure", capture_plan_and_stage)
    return captured_plans


def test_pagerank_falls_back_to_sort_merge_join_for_large_partitions(
    spark, awkward_dir, plans, monkeypatch
):
    monkeypatch.setattr(pagerank, "HASHED_RANKS", 2)
    for num_partitions, expected_join in (
        (2, "SortMergeJoin"),
        (20, "ShuffledHashJoin"),
    ):
        pagerank.PageRank(
            read_graph(spark, awkward_dir), num_partitions=num_partitions
        ).run(2)
        assert expected_join in plans[-1]


def test_layout_controls_pagerank_join_partitioning(spark, awkward_dir, plans):
    graph = read_graph(spark, awkward_dir, "type")
    pagerank.PageRank(
        graph, num_partitions=3, layout=build_partition_layouts(graph, 3)["by type"]
    ).run(2)
    # The layout partitions the first iteration's transition weights and both sides of the join.
    # Only the two sum aggregations use hash partitioning.
    exchanges = Counter(re.findall(r"exchange (\w+)", plans[-1].lower()))
    assert (
        exchanges["shufflepartitionidpassthrough"] == 3
        and exchanges["hashpartitioning"] == 2
    )
