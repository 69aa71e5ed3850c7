import random
from itertools import combinations

import pytest

from knotwork.operators import personalized, traversal
from knotwork.operators.validation import InvalidDataError
from knotwork.plans.enrichment import read_published_run
from knotwork.queries import retrieval as queries, retrieval_sql
from knotwork.queries.shared_sql import GRAPH_CTE
from tests.support import brute_force
from tests.support.brute_force import group_by_key
from tests.support.compare import assert_matches_sql, assert_rows_equal, sql_rows
from tests.support.datasets import timestamp_at, write_tables


@pytest.fixture(scope="module")
def vertices(finished_job):
    return {row.id: row for row in finished_job.read_enriched().collect()}


@pytest.fixture(scope="module")
def results(run_queries, any_dir):
    return run_queries(
        any_dir,
        queries.community_recall,
        queries.community_filter_candidates,
        queries.retrieval_context,
        queries.community_reports,
        queries.retrieve_from_published_run,
    )


@pytest.fixture(scope="module")
def expected_peers(any_dir, vertices):
    ranked = sorted(
        vertices.values(), key=lambda row: (-round(row.pagerank, 6), row.id)
    )
    rows = []
    for question, anchors in brute_force.read_anchors(any_dir).items():
        for anchor in anchors:
            community = vertices[anchor].community_id
            peers = [
                row
                for row in ranked
                if row.community_id == community != -1 and row.id != anchor
            ][:5]
            rows += [
                (question, anchor, rank, row.id, community, row.pagerank)
                for rank, row in enumerate(peers, 1)
            ]
    return rows


@pytest.fixture(scope="module")
def reached(any_dir, expected_peers):
    """Return the retrieved entity IDs, keyed by origin and then by question."""
    return {
        "anchor": brute_force.read_anchors(any_dir),
        "candidate": group_by_key(
            (row[0], row[2])
            for row in sql_rows(any_dir, retrieval_sql.CANDIDATES_BY_FUSION)
        ),
        "community": group_by_key((row[0], row[3]) for row in expected_peers),
    }


@pytest.fixture(scope="module")
def fact_lines(any_dir, vertices):
    """Return (src, dst, text) for every fact, sorted by combined endpoint PageRank in descending order."""
    facts = sql_rows(
        any_dir,
        f"WITH {GRAPH_CTE} SELECT DISTINCT src, relation, dst FROM e WHERE relation NOTNULL",
    )
    facts.sort(
        key=lambda fact: (
            -round(vertices[fact[0]].pagerank + vertices[fact[2]].pagerank, 6),
            fact,
        )
    )
    names = {
        row.id: row.id if row.name is None else row.name for row in vertices.values()
    }
    return [
        (src, dst, f"{names[src]} | {relation} | {names[dst]}")
        for src, relation, dst in facts
    ]


def write_retrieval_tables(input_dir, pairs, mentions) -> str:
    ids = sorted({endpoint for pair in pairs for endpoint in pair})
    return write_tables(
        input_dir,
        vertices=[(vertex, vertex, "entity") for vertex in ids],
        edges=[(*pair, "related_to", "seed") for pair in pairs],
        entity_lookup=[(vertex, vertex, vertex) for vertex in ids],
        questions=[
            (question_id, timestamp_at(0), None, list(names), None)
            for question_id, names in enumerate(mentions)
        ],
    )


def test_community_recall_returns_top_ranked_peers(results, expected_peers):
    assert_rows_equal(results[queries.community_recall], expected_peers)


def test_community_filter_keeps_candidates_in_anchor_communities(
    results, any_dir, vertices
):
    anchors = brute_force.read_anchors(any_dir)
    expected = []
    max_similarity_sql = "max(similarity) FILTER (isfinite(similarity))"
    candidates = sql_rows(
        any_dir,
        f"SELECT question_id, entity_id, {max_similarity_sql} FROM candidates GROUP BY ALL",
    )
    for question, entity, similarity in candidates:
        if entity in vertices:
            anchor_communities = {
                vertices[anchor].community_id for anchor in anchors[question]
            } - {-1}
            is_anchor = entity in anchors[question]
            community = vertices[entity].community_id
            expected.append(
                (
                    question,
                    entity,
                    similarity,
                    is_anchor,
                    community,
                    is_anchor or community in anchor_communities,
                )
            )
    assert_rows_equal(results[queries.community_filter_candidates], expected)


def test_retrieval_context_lists_facts_between_retrieved_entities(
    results, any_dir, fact_lines, reached
):
    (anchors, candidates, peers), expected = reached.values(), []
    for (question,) in sql_rows(any_dir, "SELECT question_id FROM questions"):
        entities = anchors[question] | candidates[question] | peers[question]
        lines = [line for src, dst, line in fact_lines if {src, dst} <= entities]
        expected.append(
            (
                question,
                len(anchors[question]),
                sorted(entities),
                len(lines),
                "\n".join(lines),
            )
        )
    assert_rows_equal(results[queries.retrieval_context], expected)


def test_retrieved_entities_have_highest_priority_origin_and_correct_rank(
    results, any_dir, vertices, reached
):
    expected = []
    for (question,) in sql_rows(any_dir, "SELECT question_id FROM questions"):
        origins = {
            entity: origin
            for origin, entities in reversed(reached.items())
            for entity in entities[question]
        }
        ranked = sorted(
            map(vertices.get, origins),
            key=lambda row: (-round(row.pagerank, 6), row.id),
        )
        for rank, row in enumerate(ranked, 1):
            expected.append(
                (
                    question,
                    row.id,
                    origins[row.id],
                    rank,
                    row.name,
                    row.pagerank,
                    row.community_id,
                )
            )
    assert_rows_equal(results[queries.retrieve_from_published_run], expected)


def test_published_run_returns_same_rows_without_recomputing(
    spark, any_dir, finished_job, results, monkeypatch
):
    for algorithm in ("pagerank.PageRank.__init__", "louvain.Louvain.run"):
        monkeypatch.setattr(f"knotwork.operators.{algorithm}", None)
    for query, rows in results.items():
        assert_rows_equal(query(spark, any_dir, run_dir=finished_job.output_dir), rows)
    for query, sql in (
        (queries.fuse_similarity_pagerank, retrieval_sql.CANDIDATES_BY_FUSION),
        (queries.two_hop_recall, retrieval_sql.ENTITIES_WITHIN_TWO_HOPS),
    ):
        assert_matches_sql(
            query(spark, any_dir, run_dir=finished_job.output_dir), any_dir, sql
        )


def test_read_published_run_rejects_missing_file_or_community_ids(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="vertices_enriched.jsonl"):
        read_published_run(spark, str(tmp_path))
    (tmp_path / "vertices_enriched.jsonl").write_text('{"id": "a", "pagerank": 1.0}')
    with pytest.raises(InvalidDataError, match="1 without community_id"):
        read_published_run(spark, str(tmp_path))


def test_community_report_lists_top_intra_community_facts(
    results, finished_job, vertices, fact_lines
):
    summary = finished_job.read_summary()
    community_facts = {row.community_id: [] for row in vertices.values()}
    for src, dst, line in fact_lines:
        if vertices[src].community_id == vertices[dst].community_id:
            community_facts[vertices[src].community_id].append(line)
    expected = [
        (*row, "\n".join(community_facts[row.community_id][:10]))
        for row in summary.collect()
        if row.community_id != -1
    ]
    assert_rows_equal(results[queries.community_reports], expected)


def test_two_hop_recall_is_exact_when_top_hub_neighbors_are_anchors(spark, tmp_path):
    top_neighbors = [f"star{n}" for n in range(30)]
    leaves = [f"leaf{n}" for n in range(60)]
    pairs = [
        *(("hub", neighbor) for neighbor in top_neighbors),
        *((leaf, "hub") for leaf in leaves),
    ]
    input_dir = write_retrieval_tables(
        tmp_path,
        pairs,
        [top_neighbors, ["leaf0"], ["hub", "leaf1"], [*top_neighbors, *leaves[:25]]],
    )
    assert_matches_sql(
        queries.two_hop_recall(spark, input_dir),
        input_dir,
        retrieval_sql.ENTITIES_WITHIN_TWO_HOPS,
    )


def test_two_hop_recall_limits_hub_expansion_with_many_anchors(
    spark, tmp_path, monkeypatch
):
    def shortlist_spy(*args):
        candidate_counts.append(original_shortlist(*args).count())
        return original_shortlist(*args)

    candidate_counts = []
    original_shortlist = traversal._shortlisted_nearby
    leaves = [f"leaf{n:04}" for n in range(9000)]
    monkeypatch.setattr(traversal, "_shortlisted_nearby", shortlist_spy)
    input_dir = write_retrieval_tables(
        tmp_path, [(leaf, "hub") for leaf in leaves], [leaves[::100]]
    )
    assert_matches_sql(
        queries.two_hop_recall(spark, input_dir),
        input_dir,
        retrieval_sql.ENTITIES_WITHIN_TWO_HOPS,
    )
    assert candidate_counts == [90 * 40]


def test_shortest_path_ties_resolve_to_smallest_path_from_either_endpoint(
    spark, tmp_path
):
    rng = random.Random(4)
    ids = [f"v{n:02}" for n in range(60)]
    pairs = [
        (rng.choice(ids), rng.choice(rng.choice([ids, ids[10:13]]))) for _ in range(130)
    ]
    input_dir = write_retrieval_tables(tmp_path, pairs, combinations(ids[::2], 2))
    assert_matches_sql(
        queries.mention_paths(spark, input_dir),
        input_dir,
        retrieval_sql.PATHS_BETWEEN_ANCHORS,
    )


def assert_personalized_pagerank_scores(spark, input_dir: str) -> None:
    pairs = brute_force.read_edge_pairs(input_dir)
    anchors = brute_force.read_anchors(input_dir)
    scores = group_by_key(
        (row[0], row[1:])
        for row in queries.personalized_pagerank(spark, input_dir).collect()
    )
    assert scores.keys() == anchors.keys()
    for question, anchor_ids in anchors.items():
        exact, actual = brute_force.personalized_pagerank(anchor_ids, pairs), dict(
            scores[question]
        )
        assert {
            vertex for vertex, score in exact.items() if score >= 0.02
        } <= actual.keys()
        assert all(
            exact[vertex] >= 0.005 and abs(score - exact[vertex]) <= 0.005
            for vertex, score in actual.items()
        )


def test_personalized_pagerank_is_within_error_bound(spark, any_dir):
    assert_personalized_pagerank_scores(spark, any_dir)


def test_personalized_pagerank_preserves_mass_through_fan_out_and_fan_in(
    spark, tmp_path
):
    pairs = [
        pair
        for n in range(3000)
        for pair in (("list", f"item{n}"), (f"item{n}", "country"))
    ]
    assert_personalized_pagerank_scores(
        spark,
        write_retrieval_tables(
            tmp_path, [*pairs, ("country", "country")], [["list"], ["item0", "list"]]
        ),
    )


def test_personalized_pagerank_stages_no_scores_for_unreachable_vertices(
    spark, tmp_path, staged_rows
):
    upstream = [
        (f"far{n}", f"far{(n + stride) % 500}") for n in range(500) for stride in (1, 7)
    ]
    assert_personalized_pagerank_scores(
        spark,
        write_retrieval_tables(
            tmp_path, [("a", "b"), ("b", "a"), ("far0", "a"), *upstream], [["a"]]
        ),
    )
    # Only the staged vertices and transition weights have more rows than the scores between `a` and `b`.
    assert [count for count in staged_rows if count > 4] == [502, 1003]


@pytest.mark.parametrize(
    "max_task_fanout", [1, 1000], ids=["summed across tasks", "summed in each lane"]
)
def test_personalized_pagerank_is_accurate_around_hubs(
    spark, tmp_path, monkeypatch, max_task_fanout
):
    monkeypatch.setattr(personalized, "MAX_TASK_FANOUT", max_task_fanout)
    monkeypatch.setattr(personalized, "LANE_EDGES", 4)
    pairs = [
        pair
        for n in range(12)
        for pair in (("list", f"item{n}"), (f"item{n}", "country"))
    ]
    assert_personalized_pagerank_scores(
        spark,
        write_retrieval_tables(
            tmp_path, [*pairs, ("country", "list")], [["country"], ["item0", "list"]]
        ),
    )
