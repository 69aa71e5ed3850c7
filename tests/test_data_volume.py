"""Tests for the shuffle and staging volume of the larger jobs. All test data is synthetic."""

import random
import re
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import expr, lit, spark_partition_id

from knotwork.graph import (
    hash_node_id,
    with_endpoint_nodes,
    with_endpoint_nodes_in_place,
    with_node_numbers,
    resolve_node_collisions,
)
from knotwork.operators import contexts
from knotwork.operators.components import assign_component_ids
from knotwork.operators.passages import rank_passages
from knotwork.operators.sampling import VertexSampler
from knotwork.queries import enrichment, learning, retrieval, text, text_sql, updates
from knotwork.sources.staging import stage
from knotwork.sources.tables import literal_table, read_graph, read_table, read_tables
from tests.support.compare import assert_matches_sql, assert_rows_equal
from tests.support.datasets import timestamp_at, table, write_tables

ID_BYTES, EDGES = 2000, 8000

# Upper bound on the bytes moved by one shuffle of the edges with their endpoint ids.
EDGE_ID_BYTES = 2 * ID_BYTES * EDGES

PROSE_WORDS = 400_000


@pytest.fixture(scope="module")
def long_ids(tmp_path_factory):
    """Write a dense graph with long random ids, so shuffling edges with their ids is obvious in the metrics."""
    rng = random.Random(2)
    ids = [rng.randbytes(ID_BYTES // 2).hex() for _ in range(300)]
    edges = [
        (*rng.sample(ids, 2), rng.choice("ab"), rng.choice(["seed", "extracted"]))
        for _ in range(EDGES)
    ]
    return write_tables(
        tmp_path_factory.mktemp("long_ids"),
        vertices=[(vertex, f"name{n}", "entity") for n, vertex in enumerate(ids)],
        edges=edges,
        edge_changes=[
            (n, timestamp_at(n), timestamp_at(n), "remove", *edge)
            for n, edge in enumerate(edges[:10])
        ],
        entity_lookup=[(vertex, None, f"name{n}") for n, vertex in enumerate(ids)],
        questions=[
            (n, timestamp_at(0), None, [f"name{n + k}" for k in range(5)], None)
            for n in range(0, 300, 5)
        ],
    )


@pytest.fixture(scope="module")
def prose(tmp_path_factory):
    """Write articles of random words with few entity mentions. Only one entity has a single-word name."""
    rng = random.Random(3)
    vocabulary = [f"w{n}" for n in range(2000)]
    names = [
        "w0",
        *(" ".join(rng.sample(vocabulary, rng.choice([2, 3]))) for _ in range(10_000)),
    ]
    return write_tables(
        tmp_path_factory.mktemp("prose"),
        articles=[
            (n, None, " ".join(rng.choices(vocabulary, k=200)))
            for n in range(PROSE_WORDS // 200)
        ],
        entity_lookup=[(f"v{n}", None, name) for n, name in enumerate(names)],
    )


@pytest.fixture
def enriched(spark, long_ids):
    return read_table(spark, long_ids, "vertices").withColumns(
        {"pagerank": lit(1.0), "community_id": lit(0)}
    )


def test_keyword_search_does_not_shuffle_question_article_pairs(
    spark, tmp_path, shuffled_bytes
):
    rng = random.Random(1)
    vocabulary = [f"w{n}" for n in range(200)]
    input_dir = write_tables(
        tmp_path,
        articles=[(n, None, " ".join(rng.sample(vocabulary, 8))) for n in range(3000)],
        questions=[
            (n, timestamp_at(0), " ".join(rng.sample(vocabulary, 4)), None, None)
            for n in range(1000)
        ],
    )
    assert (
        shuffled_bytes(lambda: text.article_keyword_search(spark, input_dir).collect())
        < 10_000_000
    )


def test_single_word_names_are_broadcast_when_multi_word_names_exceed_threshold(
    spark, prose, settings, capsys
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "16k"})
    actual = text.link_article_mentions(spark, prose)
    actual.explain()
    join_strategies = re.findall(
        r"(\w+Join) \[greatest\(opening#", capsys.readouterr().out
    )
    assert join_strategies == ["BroadcastHashJoin", "SortMergeJoin"]
    assert_matches_sql(actual, prose, text_sql.ARTICLE_MENTIONS)


def test_mention_linking_shuffles_few_bytes_per_word_without_broadcasts(
    spark, prose, shuffled_bytes
):
    assert (
        shuffled_bytes(lambda: text.link_article_mentions(spark, prose).collect())
        < 36 * PROSE_WORDS
    )


def test_name_variants_are_never_broadcast(spark, tmp_path, capsys):
    input_dir = write_tables(
        tmp_path,
        extracted_triples=[(1, "Ada Vael", "knows", "Ada Val", "extracted")],
        entity_lookup=[("ada", "Ada Vale", "Ada Vale")],
    )
    actual = text.suggest_aliases(spark, input_dir)
    assert actual.collect() == [("Ada Val", "ada", 1)]
    actual.explain()
    assert set(re.findall(r"(\w+Join) \[greatest\(key#", capsys.readouterr().out)) == {
        "SortMergeJoin"
    }


def test_passages_of_frequent_entities_do_not_fan_out_per_question(
    spark, shuffled_bytes
):
    frequent = ["north", "south"]
    rare = [f"village{n}" for n in range(500)]
    lookup = table(
        spark, "entity_lookup", [(name, name, name) for name in [*frequent, *rare]]
    )
    questions = table(
        spark,
        "questions",
        [
            (n, timestamp_at(0), None, [*frequent, name], None)
            for n, name in enumerate(rare)
        ],
    )
    key_schema = "doc_id bigint, passage_no int"
    passages = literal_table(
        spark, [(n, 1, "text") for n in range(3000)], f"{key_schema}, passage string"
    )
    mentions = [(n, 1, name) for n in range(3000) for name in frequent] + [
        (n + 9, 1, name) for n, name in enumerate(rare)
    ]
    index = literal_table(spark, mentions, f"{key_schema}, entity_id string")
    actual = []
    assert (
        shuffled_bytes(
            lambda: actual.extend(
                rank_passages(questions, lookup, passages, index).collect()
            )
        )
        < 3_000_000
    )
    expected = [
        (n, rank, doc_id)
        for n in range(500)
        for rank, doc_id in enumerate([n + 9, 0, 1, 2, 3], 1)
    ]
    assert sorted(row[:3] for row in actual) == expected


def test_contexts_shuffle_facts_without_their_ids(
    spark, long_ids, enriched, shuffled_bytes
):
    tables = read_tables(
        spark, long_ids, "questions", "entity_lookup", "candidates", "edges"
    )
    assert (
        shuffled_bytes(lambda: contexts.build_contexts(*tables, enriched).collect())
        < EDGE_ID_BYTES / 2
    )


def test_personalized_pagerank_does_not_stage_scores_every_iteration(
    spark, tmp_path, staged_rows
):
    ids = [f"v{n}" for n in range(200)]
    input_dir = write_tables(
        tmp_path,
        vertices=[(vertex, vertex, "entity") for vertex in ids],
        edges=[(ids[n - 1], vertex, "a", "seed") for n, vertex in enumerate(ids)],
        entity_lookup=[(vertex, None, vertex) for vertex in ids],
        questions=[
            (n, timestamp_at(0), None, [vertex], None) for n, vertex in enumerate(ids)
        ],
    )
    num_scores = retrieval.personalized_pagerank(spark, input_dir).count()
    assert num_scores == 200 * 11 and sum(staged_rows) < 4 * num_scores


def test_confidence_weighted_pagerank_does_not_shuffle_edge_ids(
    spark, long_ids, shuffled_bytes
):
    assert (
        shuffled_bytes(
            lambda: learning.pagerank_confidence_weighted(spark, long_ids).collect()
        )
        < EDGE_ID_BYTES / 2
    )


def test_partition_sweep_repartitions_edges_without_their_ids(
    spark, long_ids, shuffled_bytes
):
    num_bytes = shuffled_bytes(
        lambda: enrichment.partition_sweep(spark, long_ids, counts=[20], iterations=2)
    )
    assert num_bytes < EDGE_ID_BYTES / 2


def test_graph_load_shuffles_vertex_ids_once(spark, long_ids, shuffled_bytes):
    job = enrichment.create_parquet_job(spark, long_ids, None)
    assert shuffled_bytes(lambda: job.graph) < 1.5 * ID_BYTES * job.graph.num_vertices


def test_resolving_hash_collisions_matches_full_node_numbering(spark):
    ids = spark.range(500).selectExpr("string(id) AS id")
    staged = stage(ids.withColumn("node", hash_node_id("id", collision_bits=55)))
    assert_rows_equal(
        resolve_node_collisions(staged, collision_bits=55),
        with_node_numbers(ids, collision_bits=55).collect(),
    )


def test_vertex_sampling_does_not_shuffle_edges(spark, long_ids, shuffled_bytes):
    graph = read_graph(spark, long_ids)
    sampler = VertexSampler(replace(graph, edges=stage(graph.edges)))
    actual = []
    assert (
        shuffled_bytes(lambda: actual.extend(sampler.sample(0.25).edges.collect()))
        < EDGE_ID_BYTES / 100
    )
    assert_rows_equal(
        [row[-2:] for row in actual],
        VertexSampler(graph.topology()).sample(0.25).edges.collect(),
    )


def test_in_place_endpoint_resolution_matches_join(spark):
    vertices = with_node_numbers(spark.range(4).selectExpr("string(id) AS id"))
    vertices = vertices.withColumn("node", expr("if(id = '2', node + 1, node)"))
    endpoints = ["0", "1", "2", "unknown", None]
    edges = table(
        spark,
        "edges",
        [(src, dst, None, "seed") for src in endpoints for dst in endpoints] * 2,
    )
    assert_rows_equal(
        with_endpoint_nodes_in_place(edges, vertices),
        with_endpoint_nodes(edges, vertices).collect(),
    )


def test_reports_rank_facts_without_shuffling_their_ids(
    spark, long_ids, enriched, shuffled_bytes
):
    summary = literal_table(spark, [(0,)], "community_id bigint")
    edges = read_table(spark, long_ids, "edges")
    num_bytes = shuffled_bytes(
        lambda: contexts.build_community_reports(summary, edges, enriched).collect()
    )
    assert num_bytes < EDGE_ID_BYTES / 4


def test_component_id_assignment_avoids_skew_on_giant_component(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    vertices = spark.range(4000).selectExpr("string(id) AS id", "id AS node")
    components = assign_component_ids(
        vertices, spark.range(4000).selectExpr("id AS node", "id DIV 3990 AS component")
    )
    rows = components.withColumn("task", spark_partition_id()).collect()
    assert Counter((row.component_id, row.component_size) for row in rows) == {
        ("0", 3990): 3990,
        ("3990", 10): 10,
    }
    assert max(Counter(row.task for row in rows).values()) < 1000


def test_community_refresh_applies_changes_without_shuffling_edge_ids(
    spark, long_ids, shuffled_bytes
):
    assert (
        shuffled_bytes(lambda: updates.community_refresh(spark, long_ids).collect())
        < EDGE_ID_BYTES / 2
    )
