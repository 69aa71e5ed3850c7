import math

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from knotwork.llm import queries
from knotwork.llm.dimension_scan import DimensionScan
from knotwork.llm.nearest_neighbors import IndexSettings, VectorIndex, build_index
from knotwork.sources.tables import literal_table
from tests.llm.support import read_rows, with_conflicting_columns
from tests.support.brute_force import group_by_key
from tests.support.compare import assert_rows_equal


def create_vectors_df(spark, rows):
    return literal_table(spark, rows, "vec_id bigint, embedding array<float>")


def validate_and_compute_recall(actual, rows, query_ids) -> float:
    """Validate scores and ranks, and return recall@20 against a brute-force search."""
    ids = np.array([row[0] for row in rows])
    matrix = np.array([row[1] for row in rows], np.float32).astype(float)
    neighbors_by_query = group_by_key((row.query_id, row) for row in actual)
    hits = 0
    assert neighbors_by_query.keys() == set(query_ids)
    for query_id, neighbors in neighbors_by_query.items():
        scores = dict(zip(ids.tolist(), (matrix * matrix[ids == query_id]).sum(axis=1)))
        del scores[query_id]
        neighbors = sorted(neighbors, key=lambda row: (-row.score, row.vec_id))
        assert [row.rank for row in neighbors] == list(range(1, 21))
        assert [row.score for row in neighbors] == pytest.approx(
            [scores[row.vec_id] for row in neighbors], rel=1e-12
        )
        true_neighbor_ids = sorted(
            scores, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:20]
        hits += sum(row.vec_id in true_neighbor_ids for row in neighbors)
    return hits / (20 * len(neighbors_by_query))


def test_recall_against_brute_force(spark, data_dir):
    rows = read_rows(data_dir, "embeddings", "vec_id", "embedding")
    actual = queries.nearest_embeddings(spark, data_dir).collect()
    assert (
        validate_and_compute_recall(
            actual, rows, [vec_id for vec_id, _ in rows if vec_id % 20 == 0]
        )
        >= 0.93
    )


def test_recall_with_small_sample_varying_norms_and_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    matrix = (
        rng.normal(size=(30, 40))[rng.integers(30, size=4500)]
        + rng.normal(size=(4500, 40)) / 2
    )
    matrix *= rng.lognormal(0, 0.3, (4500, 1))
    matrix[::3] = matrix[0]
    rows = list(enumerate(matrix.tolist()))
    vectors_df = create_vectors_df(spark, rows)
    index = build_index(
        vectors_df, IndexSettings(sample_size=1500, shard_rows=100, block_width=8)
    )
    assert (
        index.shards_per_list.max() >= 15
        and index.shards.selectExpr("sum(length(ids))").first()[0] == 8 * 4500
    )
    query_df = vectors_df.filter("vec_id % 10 = 0")
    recall = validate_and_compute_recall(
        index.search(query_df).collect(), rows, range(0, 4500, 10)
    )
    assert recall >= 0.93 and index.recall(query_df) == pytest.approx(recall)


def test_dimension_scan_prunes_most_candidates_early_with_high_recall():
    rng = np.random.default_rng(2)
    matrix = (
        rng.normal(size=(40, 128))[rng.integers(40, size=4000)]
        + rng.normal(size=(4000, 128)) / 2
    )
    scan = DimensionScan.create(128, 16, 0.001, rng)
    first_block_scan = DimensionScan(
        scan.rotation, scan.block_ends, scan.plausible_shares[:1]
    )
    shard = scan.shard(np.arange(4000), matrix)
    candidates = np.arange(4000)
    hits = 0
    retained_after_first_block = 0
    for row in range(100):
        scores = matrix @ matrix[row]
        top_k = np.argsort(-scores)[:20]
        hits += np.isin(
            top_k, scan.survivors(shard, candidates, shard, row, scores[top_k[-1]])
        ).sum()
        retained_after_first_block += len(
            first_block_scan.survivors(shard, candidates, shard, row, scores[top_k[-1]])
        )
    assert hits >= 0.99 * 2000 and retained_after_first_block <= 0.1 * 100 * 4000


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_rows = enumerate(
        [None, [], [0.0, 0.0], [1.0, None], [math.nan, 1.0], [-math.inf, 1.0]], 10
    )
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0]),
        (2, [5.0, 5.0]),
    ]
    vectors_df = create_vectors_df(
        spark, [*invalid_rows, *valid_rows, (None, [9.0, 9.0])]
    )
    vectors_df = with_conflicting_columns(vectors_df, "score", "list", "floor")
    expected = [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (2, 1, 3, 4.0),
        (2, 2, 1, 2.0),
        (3, 1, 2, 4.0),
        (3, 2, 1, 2.0),
    ]
    assert_rows_equal(build_index(vectors_df).search(vectors_df), expected)


def test_saved_index_returns_same_neighbors_and_rejects_overwrite(spark, tmp_path):
    vectors_df = create_vectors_df(
        spark, list(enumerate(np.random.default_rng(3).normal(size=(600, 24)).tolist()))
    )
    index = build_index(vectors_df, IndexSettings(neighbors=5, shard_rows=50))
    query_df = vectors_df.filter("vec_id < 30")
    index.save(f"{tmp_path}/index")
    assert_rows_equal(
        VectorIndex.load(spark, f"{tmp_path}/index").search(query_df),
        index.search(query_df).collect(),
    )
    with pytest.raises(AnalysisException, match="already exists"):
        index.save(f"{tmp_path}/index")


def test_empty_index_returns_no_neighbors(spark):
    assert (
        build_index(create_vectors_df(spark, []))
        .search(create_vectors_df(spark, [(1, [1.0, 2.0])]))
        .collect()
        == []
    )
