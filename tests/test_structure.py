import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, desc

from knotwork.graph import Graph, with_node_numbers
from knotwork.operators.distributions import histogram
from knotwork.operators.sampling import VertexSampler
from knotwork.operators.validation import InvalidDataError, check_graph_tables
from knotwork.plans import exports
from knotwork.queries import structure
from knotwork.schemas import EDGE_COLUMNS, VERTEX_COLUMNS
from knotwork.sources.tables import literal_table, read_tables
from tests.support import brute_force
from tests.support.brute_force import group_by_key
from tests.support.compare import assert_rows_equal, sql_rows
from tests.support.datasets import read_records, table


def test_node_numbers_are_unique_despite_hash_collisions(spark):
    numbered_df = with_node_numbers(
        spark.range(500).selectExpr("string(id) AS id"), collision_bits=60
    )
    assert numbered_df.select("node").distinct().count() == 500


def test_required_columns_must_be_present_as_strings(spark):
    with pytest.raises(InvalidDataError, match="id is bigint, name is missing"):
        check_graph_tables(spark.range(1), table(spark, "edges", []))


def test_strict_validation_fails_on_dangling_edges(spark, awkward_dir):
    with pytest.raises(InvalidDataError, match="dangling"):
        structure.validate_graph_input(spark, awkward_dir, strict=True)


def test_sampled_subgraphs_are_exact_size_uniform_induced_and_deterministic(
    spark, any_dir, tmp_path
):
    ids = brute_force.read_vertex_ids(any_dir)
    pairs = brute_force.read_edge_pairs(any_dir)
    samples = group_by_key(
        (row[0], row[1:])
        for row in structure.sample_subgraph(spark, any_dir, str(tmp_path)).collect()
    )
    assert samples.keys() == {0.25, 0.5, 1.0}
    for fraction, rows in samples.items():
        sampled_ids = {row[0] for row in rows}
        induced_edges = [pair for pair in pairs if sampled_ids.issuperset(pair)]
        out_degrees, in_degrees = Counter(src for src, _ in induced_edges), Counter(
            dst for _, dst in induced_edges
        )
        assert len(sampled_ids) == math.floor(fraction * len(ids))
        assert rows == {
            (vertex, out_degrees[vertex], in_degrees[vertex]) for vertex in sampled_ids
        }
        for prefix_group in group_by_key(
            (vertex[0], vertex) for vertex in ids
        ).values():
            stddev = math.sqrt(len(prefix_group) * fraction * (1 - fraction))
            assert (
                abs(len(prefix_group & sampled_ids) - fraction * len(prefix_group))
                <= 5 * stddev
            )
        vertices, edges = (
            read_records(tmp_path / f"sample_{fraction}" / name)
            for name in ("vertices", "edges")
        )
        assert (tuple(vertices[0]), tuple(edges[0])) == (VERTEX_COLUMNS, EDGE_COLUMNS)
        assert (len(vertices), len(edges)) == (len(sampled_ids), len(induced_edges))

    repartitioned = Graph.from_tables(
        *(df.repartition(7) for df in read_tables(spark, any_dir, "vertices", "edges"))
    )
    subgraphs = (VertexSampler(repartitioned, seed).sample(0.25) for seed in (42, 7))
    same_seed_ids, other_seed_ids = (
        {row.id for row in subgraph.vertices.collect()} for subgraph in subgraphs
    )
    assert {row[0] for row in samples[0.25]} == same_seed_ids != other_seed_ids


def test_buckets_balance_degree_and_colocate_edges_with_source_vertex(
    spark, any_dir, tmp_path
):
    pairs = brute_force.read_edge_pairs(any_dir)
    degrees = Counter(endpoint for pair in pairs for endpoint in pair)
    rows = (
        structure.degree_balanced_layout(spark, any_dir, str(tmp_path))
        .orderBy(desc("degree"), "id")
        .collect()
    )
    assert_rows_equal(
        [row[:2] for row in rows],
        [(vertex, degrees[vertex]) for vertex in brute_force.read_vertex_ids(any_dir)],
    )
    assert (
        {row.bucket for row in rows[:50]}
        == {row.bucket for row in rows}
        == set(range(min(len(rows), 50)))
    )
    for bucket in range(50):
        assert (
            sum(row.degree for row in rows[50:] if row.bucket == bucket)
            <= degrees.total() / 50
        )
    bucket_by_id = {row.id: row.bucket for row in rows}
    stored_edges = spark.read.parquet(f"{tmp_path}/edges").select(
        "src", "dst", "bucket"
    )
    assert_rows_equal(
        stored_edges, [(src, dst, bucket_by_id[src]) for src, dst in pairs]
    )


def test_filter_by_type_reads_matching_partition(spark, awkward_dir, tmp_path):
    vertices, _ = exports.write_partitioned_by_type(
        *read_tables(spark, awkward_dir, "vertices", "edges"), str(tmp_path)
    )
    for vertex_type, count in (
        ("entity", 3),
        ("Entity", 1),
        ("a/b=c 東", 1),
        ("007", 1),
        (None, 1),
    ):
        assert [
            row.type for row in exports.filter_by_type(vertices, vertex_type).collect()
        ] == [vertex_type] * count
    assert (tmp_path / "edges" / "type_folder=location").is_dir()


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_distinct_endpoint_estimates_are_within_tolerance(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    counts_sql = """SELECT relation, source, count(*), count(DISTINCT src), count(DISTINCT dst), count(DISTINCT (src, dst))
                FROM edges WHERE src NOTNULL AND dst NOTNULL GROUP BY ALL"""
    exact = {row[:3]: row[3:] for row in sql_rows(input_dir, counts_sql)}
    estimates = {
        row[:3]: row[3:]
        for row in structure.distinct_endpoints_approx(spark, input_dir).collect()
    }
    assert estimates == {
        key: pytest.approx(values, rel=0.05, abs=2) for key, values in exact.items()
    }


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_hop_reach_estimates_are_within_tolerance(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    adjacency = brute_force.build_undirected_adjacency(
        brute_force.read_edge_pairs(input_dir)
    )
    rows = sorted(structure.hop_reach_approx(spark, input_dir).collect())
    assert [row.id for row in rows] == brute_force.read_vertex_ids(input_dir)
    estimates = np.array([row[1:] for row in rows])
    exact = np.array(
        [
            [
                len(brute_force.find_reachable_vertices(row.id, adjacency, hops))
                for hops in (1, 2, 3)
            ]
            for row in rows
        ]
    )
    assert (
        (estimates[:, 0] == exact[:, 0]).all()
        and (np.diff(estimates) >= 0).all()
        and (estimates[exact == 1] == 1).all()
    )
    assert (
        (abs(estimates - exact) <= np.maximum(0.1 * exact, 1)).mean(axis=0) >= 0.95
    ).all()


@pytest.mark.parametrize(
    "values",
    [[3.0, 3.0], [0.0, 1.0, 2.5, 5.0, 7.5, 10.0, 10.0]],
    ids=["all equal", "on edges"],
)
def test_histogram_bins_match_numpy(spark, values):
    df = literal_table(spark, [(value,) for value in [*values, None]], "x double")
    counts, bin_edges = np.histogram(values, 4)
    expected = zip(
        range(1, 5), bin_edges.tolist(), bin_edges[1:].tolist(), counts.tolist()
    )
    assert_rows_equal(histogram(df, col("x"), 4).drop("total"), list(expected))
