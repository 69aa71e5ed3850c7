"""Check each query that has a single correct result against its reference SQL."""

import pytest

from knotwork.queries import (
    communities,
    communities_sql,
    enrichment,
    enrichment_sql,
    ingestion,
    ingestion_sql,
    retrieval,
    retrieval_sql,
    scoring,
    scoring_sql,
    structure,
    structure_sql,
    text,
    text_sql,
    updates,
    updates_sql,
)
from tests.support.compare import assert_matches_sql

REFERENCE_SQL_BY_QUERY = {
    enrichment.pagerank_step: enrichment_sql.SCORED_VERTICES,
    enrichment.pagerank_top100: enrichment_sql.TOP_VERTICES,
    enrichment.pagerank_rerun_overwrite: enrichment_sql.RESCORED_VERTICES,
    enrichment.pagerank_histogram: enrichment_sql.SCORE_HISTOGRAM,
    scoring.pagerank_resume: scoring_sql.SCORES_AFTER_TWENTY_ITERATIONS,
    scoring.pagerank_stats: scoring_sql.SCORE_STATISTICS,
    scoring.pagerank_iteration_sweep: scoring_sql.ITERATION_DIFFERENCES,
    scoring.pagerank_by_source: scoring_sql.SCORES_BY_SOURCE,
    scoring.pagerank_source_weighted: scoring_sql.SOURCE_WEIGHTED_SCORES,
    scoring.pagerank_self_loop_effect: scoring_sql.SELF_LOOP_EFFECT,
    scoring.top_vertex_edge_sources: scoring_sql.SOURCES_OF_TOP_VERTICES,
    scoring.top_vertex_contributors: scoring_sql.CONTRIBUTORS_OF_TOP_VERTICES,
    scoring.prune_low_score_graph: scoring_sql.CORE_VERTICES,
    communities.grouping_modularity: communities_sql.GROUPING_MODULARITY,
    communities.connected_components: communities_sql.CONNECTED_COMPONENTS,
    communities.component_summary: communities_sql.COMPONENT_SUMMARY,
    structure.validate_graph_input: structure_sql.INPUT_CHECKS,
    structure.dangling_edges: structure_sql.DANGLING_EDGES,
    structure.duplicate_vertex_ids: structure_sql.REPEATED_VERTEX_IDS,
    structure.parallel_edges_and_loops: structure_sql.PARALLEL_EDGES_AND_LOOPS,
    structure.vertex_id_audit: structure_sql.MISMATCHED_VERTEX_IDS,
    structure.undirected_edges: structure_sql.UNDIRECTED_EDGES,
    structure.vertex_degrees: structure_sql.VERTEX_DEGREES,
    structure.triangle_counts: structure_sql.TRIANGLE_COUNTS,
    structure.degree_distribution: structure_sql.DEGREE_DISTRIBUTION,
    structure.relation_profile: structure_sql.RELATION_PROFILE,
    structure.source_agreement: structure_sql.SOURCE_AGREEMENT,
    structure.conflicting_facts: structure_sql.CONFLICTING_FACTS,
    structure.export_graph_csv: structure_sql.NODES_WITH_EDGE_COUNTS,
    structure.store_graph_by_type: structure_sql.TYPE_SHARES,
    ingestion.load_vertex_files: ingestion_sql.LOADED_VERTICES,
    ingestion.load_edge_files: ingestion_sql.LOADED_EDGES,
    ingestion.audit_graph_files: ingestion_sql.FILE_AUDIT,
    ingestion.schema_drift_report: ingestion_sql.SCHEMA_DRIFT,
    ingestion.merge_json_files: ingestion_sql.MERGED_LINES,
    ingestion.build_graph_from_triples: ingestion_sql.EDGES_FROM_TRIPLES,
    ingestion.upsert_vertices_from_triples: ingestion_sql.UPSERTED_VERTICES,
    ingestion.upsert_edges_from_triples: ingestion_sql.UPSERTED_EDGES,
    text.clean_articles: text_sql.CLEAN_ARTICLES,
    text.edge_evidence: text_sql.FACT_EVIDENCE,
    text.link_article_mentions: text_sql.ARTICLE_MENTIONS,
    text.article_keyword_search: text_sql.KEYWORD_MATCHES,
    text.question_passages: text_sql.BEST_PASSAGES,
    text.entity_aliases: text_sql.ENTITY_ALIASES,
    text.disambiguate_aliases: text_sql.DISAMBIGUATED_ALIASES,
    text.suggest_aliases: text_sql.SUGGESTED_ALIASES,
    text.resolve_mentions: text_sql.RESOLVED_MENTIONS,
    retrieval.rank_candidates: retrieval_sql.CANDIDATES_BY_IMPORTANCE,
    retrieval.fuse_similarity_pagerank: retrieval_sql.CANDIDATES_BY_FUSION,
    retrieval.retrieval_quality: retrieval_sql.RANKING_QUALITY,
    retrieval.rank_candidate_edges: retrieval_sql.FACTS_AROUND_ANCHORS,
    retrieval.two_hop_recall: retrieval_sql.ENTITIES_WITHIN_TWO_HOPS,
    retrieval.mention_paths: retrieval_sql.PATHS_BETWEEN_ANCHORS,
    updates.apply_edge_changes: updates_sql.EDGES_AFTER_CHANGES,
    updates.pagerank_refresh: updates_sql.SCORES_BEFORE_AND_AFTER,
    updates.stream_vertex_upsert: updates_sql.LATEST_VERTICES,
    updates.stream_live_degrees: updates_sql.DEGREES_AFTER_CHANGES,
    updates.stream_components: updates_sql.COMPONENTS_AFTER_ADDITIONS,
    updates.stream_inlink_bursts: updates_sql.INLINK_BURSTS,
    updates.stream_feed_health: updates_sql.FEED_HEALTH,
    updates.stream_question_anchors: updates_sql.TOP_ANCHORS,
}

DATASET_FIXTURES = [
    "awkward_dir",
    pytest.param("data_dir", marks=pytest.mark.exhaustive),
    pytest.param("scrambled_dir", marks=pytest.mark.exhaustive),
    pytest.param("empty_dir", marks=pytest.mark.exhaustive),
]


@pytest.mark.parametrize("tables", DATASET_FIXTURES)
@pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(request, query_results, query, tables):
    assert_matches_sql(
        query_results[query, tables].result(),
        request.getfixturevalue(tables),
        REFERENCE_SQL_BY_QUERY[query],
    )
