from collections import Counter

import numpy as np
import pytest

from knotwork.functions.similarity import select_probe_cells
from knotwork.operators import embeddings, vector_search
from knotwork.operators.vector_search import nearest_neighbors, normalize_vectors
from knotwork.queries import learning, retrieval
from knotwork.sources.tables import literal_table
from tests.support import brute_force
from tests.support.brute_force import group_by_key, unit_vectors
from tests.support.compare import sql_rows
from tests.support.datasets import create_graph


def assert_search_recall(actual, queries: dict, items: dict, k: int) -> None:
    matrix = np.stack(list(items.values()))
    results = group_by_key((row[0], row[1:]) for row in actual)
    hits = []
    k = min(k, len(items))
    assert results.keys() == queries.keys()
    for query, rows in results.items():
        ranks, keys, similarities = zip(
            *sorted(rows, key=lambda row: (-row[2], row[1]))
        )
        assert ranks == tuple(range(1, k + 1)) and len(set(keys)) == k
        assert similarities == pytest.approx(
            [queries[query] @ items[key] for key in keys]
        )
        hits += [
            similarity >= np.sort(matrix @ queries[query])[-k] - 1e-9
            for similarity in similarities
        ]
    assert np.mean(hits) >= 0.9


def read_question_vectors(input_dir: str) -> dict:
    return unit_vectors(
        sql_rows(input_dir, "SELECT question_id, embedding FROM questions")
    )


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_approximate_entity_search_meets_recall_threshold(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    entities = unit_vectors(
        sql_rows(
            input_dir,
            "FROM entity_vectors WHERE entity_id IN (SELECT id FROM vertices)",
        )
    )
    actual = retrieval.nearest_entities_approx(spark, input_dir).collect()
    assert_search_recall(actual, read_question_vectors(input_dir), entities, 10)


def test_search_handles_unclustered_vectors_duplicates_and_small_tiles(spark):
    rng = np.random.default_rng(5)
    items = list(
        enumerate([*rng.normal(size=(1000, 32)).tolist(), *[[1.0] * 32] * 500])
    )
    queries = list(enumerate([*rng.normal(size=(400, 32)).tolist(), [2.0] * 32]))
    vector_dfs = [
        normalize_vectors(
            literal_table(spark, rows, f"{key} bigint, embedding array<double>"),
            key,
            "embedding",
        )
        for key, rows in (("asked", queries), ("found", items))
    ]
    actual = nearest_neighbors(*vector_dfs, 5, tile_side=30).collect()
    assert_search_recall(actual, unit_vectors(queries), unit_vectors(items), 5)


def test_centroids_are_trained_on_all_items(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "MAX_CELLS", 1)
    items = np.random.default_rng(7).normal(size=(5000, 32))
    df = literal_table(
        spark, list(enumerate(items.tolist())), "item bigint, vector array<double>"
    )
    mean = items.mean(axis=0)
    assert vector_search._train_centroids(df, len(items))[0] == pytest.approx(
        mean / np.linalg.norm(mean)
    )


def test_boundary_query_probes_more_cells_than_interior_query():
    axes = np.eye(32)
    interior_probes, boundary_probes = select_probe_cells(
        [axes[0], axes[:4].sum(axis=0) / 2], 0.9 * axes, np.full(32, 100), 10, 0.97
    )
    assert list(interior_probes) == [0] and sorted(boundary_probes) == [0, 1, 2, 3]


def test_community_index_averages_unit_vectors_and_is_searchable(
    run_queries, any_dir, finished_job
):
    enriched = finished_job.read_enriched()
    vectors = unit_vectors(sql_rows(any_dir, "FROM entity_vectors"))
    members = group_by_key(
        enriched.filter("community_id != -1").select("community_id", "id").collect()
    )
    index_query = retrieval.community_vector_index
    results = run_queries(any_dir, index_query, retrieval.community_index_search)
    rows = results[index_query]
    assert {row.community_id for row in rows} == {
        community for community, ids in members.items() if ids & vectors.keys()
    }
    for community, size, num_vectors, centroid in rows:
        member_vectors = [
            vectors[member] for member in members[community] & vectors.keys()
        ]
        assert (size, num_vectors) == (len(members[community]), len(member_vectors))
        assert centroid == pytest.approx(np.mean(member_vectors, axis=0))

    actual = results[retrieval.community_index_search]
    assert_search_recall(
        actual,
        read_question_vectors(any_dir),
        unit_vectors((row[0], row[3]) for row in rows),
        3,
    )


@pytest.mark.parametrize("any_dir", ["data_dir"], indirect=True)
def test_member_name_retrieves_its_community_summary(spark, any_dir, finished_job):
    summary = finished_job.read_summary()
    embeddings_df = retrieval.embed_community_summaries(spark, any_dir)
    index = dict(embeddings_df.select("community_id", "embedding").dropna().collect())
    assert np.linalg.norm(list(index.values()), axis=1) == pytest.approx(1, abs=1e-4)
    names = summary.filter("community_id != -1").selectExpr(
        "community_id", "get(top_members, 0) AS text"
    )
    queries = (
        embeddings.embed_texts(
            names, "community_id", embeddings.compute_idf(embeddings_df)
        )
        .dropna()
        .collect()
    )
    community_ids = list(index)
    matrix = np.array(list(index.values()))
    outcomes = Counter(
        community_ids[(matrix @ row.embedding).argmax()] == row.community_id
        for row in queries
    )
    assert outcomes[True] >= 0.9 * len(index)


def assert_link_prediction_auc(embeddings_df, pairs) -> None:
    edges = [
        edge
        for edge in brute_force.deduplicate_undirected_edges(pairs)
        if edge[0] != edge[1]
    ]
    vectors = {row.id: np.array(row.embedding) for row in embeddings_df.collect()}
    assert vectors.keys() == {endpoint for edge in edges for endpoint in edge}
    assert np.linalg.norm(list(vectors.values()), axis=1) == pytest.approx(1, abs=1e-4)
    sampled_pairs = (
        np.random.default_rng(6).choice(sorted(vectors), size=(5000, 2)).tolist()
    )
    negative_pairs = set(
        brute_force.deduplicate_undirected_edges(
            pair for pair in sampled_pairs if pair[0] != pair[1]
        )
    ) - set(edges)
    similarities = [
        [vectors[a] @ vectors[b] for a, b in pairs] for pairs in (edges, negative_pairs)
    ]
    assert brute_force.roc_auc(*similarities) >= 0.85


def test_adjacent_vertices_have_more_similar_embeddings_than_random_pairs(
    spark, data_dir
):
    assert_link_prediction_auc(
        learning.learn_vertex_embeddings(spark, data_dir),
        brute_force.read_edge_pairs(data_dir),
    )


def test_high_degree_hub_embedding_is_similar_to_its_neighbors(spark):
    pairs = [
        *((f"v{n}", f"v{n + 1}") for n in range(3000)),
        *((f"v{n}", "hub") for n in range(3000)),
    ]
    assert_link_prediction_auc(
        embeddings.embed_vertices(create_graph(spark, pairs)), pairs
    )
