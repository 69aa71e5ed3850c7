"""Empty-input tests for queries that have no reference SQL."""

import pytest

from knotwork.queries import (
    communities,
    enrichment,
    learning,
    retrieval,
    scoring,
    structure,
    text,
    updates,
)

EMPTY_RESULT_QUERIES = [
    enrichment.enrich_graph,
    enrichment.quality_check_top10,
    enrichment.community_size_histogram,
    scoring.pagerank_converged,
    scoring.pagerank_quantiles_approx,
    communities.louvain_resolution_sweep,
    communities.louvain_within_components,
    communities.community_topic_purity,
    communities.community_cohesion,
    communities.community_links,
    communities.bridge_entities,
    communities.split_large_communities,
    communities.community_spot_check,
    communities.strongly_connected_components,
    structure.hop_reach_approx,
    structure.sample_subgraph,
    structure.degree_balanced_layout,
    text.extract_triples,
    retrieval.retrieve_from_published_run,
    retrieval.community_recall,
    retrieval.community_filter_candidates,
    retrieval.personalized_pagerank,
    retrieval.retrieval_context,
    retrieval.community_reports,
    retrieval.community_index_search,
    retrieval.embed_community_summaries,
    retrieval.nearest_entities_approx,
    updates.community_refresh,
    learning.refine_entity_types,
    learning.propagate_topics,
    learning.learn_fusion_ranker,
    learning.learn_edge_confidence,
    learning.pagerank_confidence_weighted,
    learning.learn_vertex_embeddings,
]

pytestmark = pytest.mark.exhaustive


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize(
    "query", EMPTY_RESULT_QUERIES, ids=lambda query: query.__name__
)
def test_empty_input_returns_empty_result(query_results, query, tables):
    assert query_results[query, tables].result().num_rows == 0


def test_summary_reports_return_zero_counts_for_empty_input(spark, empty_dir):
    assert communities.community_stats(spark, empty_dir).collect() == [
        (0, 0, 0, None, None, None, None, None)
    ]
    assert enrichment.validate_deliverables(spark, empty_dir).collect() == [
        (0, 0, 0, 0, 0, 0, 0, 0, False)
    ]
    assert [row[2:4] for row in enrichment.publish_run(spark, empty_dir).collect()] == [
        (0, 0)
    ] * 5
