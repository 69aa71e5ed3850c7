"""Graph retrieval queries for question answering: candidate ranking, context expansion and semantic search.

Queries that accept `run_dir` read scores and communities from that published run, or compute them if it is not set.
"""

from pyspark.sql import DataFrame, SparkSession

from knotwork.operators import contexts, personalized, retrieval, traversal
from knotwork.operators.communities import summarize_communities
from knotwork.operators.embeddings import compute_community_centroids, embed_summaries
from knotwork.operators.louvain import Louvain
from knotwork.operators.pagerank import PageRank
from knotwork.operators.vector_search import nearest_neighbors, normalize_vectors
from knotwork.plans.enrichment import read_published_run
from knotwork.queries.enrichment import run_enrichment_job
from knotwork.sources.files import publish_json_lines, publish_parquet
from knotwork.sources.staging import resolve_output_dir, stage
from knotwork.sources.tables import read_graph, read_table, read_tables


def _get_scored_vertices(
    spark: SparkSession, data_dir: str, run_dir: str | None, *attributes: str
) -> DataFrame:
    if run_dir:
        return read_published_run(spark, run_dir).select("id", *attributes, "pagerank")
    return stage(PageRank(read_graph(spark, data_dir, *attributes)).run().drop("node"))


def _get_communities(
    spark: SparkSession, data_dir: str, run_dir: str | None
) -> DataFrame:
    if run_dir:
        return read_published_run(spark, run_dir).select("id", "community_id")
    return stage(
        Louvain().run(read_graph(spark, data_dir)).select("id", "community_id")
    )


def _get_enriched_vertices(
    spark: SparkSession,
    data_dir: str,
    run_dir: str | None,
    output_dir: str | None = None,
) -> DataFrame:
    return read_published_run(
        spark, run_dir or run_enrichment_job(spark, data_dir, output_dir).output_dir
    )


def _get_anchors(vertices: DataFrame, data_dir: str) -> DataFrame:
    questions, lookup = read_tables(
        vertices.sparkSession, data_dir, "questions", "entity_lookup"
    )
    return stage(retrieval.find_anchors(questions, lookup, vertices))


def _read_question_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_vectors(
        read_table(spark, data_dir, "questions"), "question_id", "embedding"
    )


def retrieve_from_published_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_dir: str | None = None,
) -> DataFrame:
    """Return each question's anchors, top candidates and community peers by PageRank, using only published vertices."""
    tables = read_tables(spark, data_dir, "questions", "entity_lookup", "candidates")
    return retrieval.retrieve_entities(
        *tables, _get_enriched_vertices(spark, data_dir, run_dir, output_dir)
    )


def rank_candidates(
    spark: SparkSession, data_dir: str, run_dir: str | None = None
) -> DataFrame:
    """Return each question's top 10 candidate entities by PageRank."""
    scored = _get_scored_vertices(spark, data_dir, run_dir, "name")
    return retrieval.rank_by_importance(
        read_table(spark, data_dir, "candidates"), scored
    )


def fuse_similarity_pagerank(
    spark: SparkSession,
    data_dir: str,
    similarity_weight: float = retrieval.SIMILARITY_WEIGHT,
    run_dir: str | None = None,
) -> DataFrame:
    """Return each question's top 10 candidates by a weighted fusion of text similarity and PageRank."""
    candidates = read_table(spark, data_dir, "candidates")
    scored = _get_scored_vertices(spark, data_dir, run_dir)
    return retrieval.rank_by_fusion(
        candidates, scored, similarity_weight=similarity_weight
    )


def retrieval_quality(
    spark: SparkSession, data_dir: str, run_dir: str | None = None
) -> DataFrame:
    """Evaluate the similarity, PageRank and fusion rankings against the candidates' relevance labels."""
    scored = _get_scored_vertices(spark, data_dir, run_dir)
    return retrieval.ranking_quality(read_table(spark, data_dir, "candidates"), scored)


def rank_candidate_edges(
    spark: SparkSession, data_dir: str, run_dir: str | None = None
) -> DataFrame:
    """Return the top 20 facts involving each question's mentioned entities, ranked by endpoint PageRank."""
    tables = read_tables(spark, data_dir, "questions", "entity_lookup", "edges")
    return retrieval.rank_facts(*tables, _get_scored_vertices(spark, data_dir, run_dir))


def community_recall(
    spark: SparkSession, data_dir: str, run_dir: str | None = None
) -> DataFrame:
    """Return the top five community peers by PageRank for each entity mentioned in a question."""
    enriched = _get_enriched_vertices(spark, data_dir, run_dir).drop("name", "type")
    return retrieval.recall_community_peers(_get_anchors(enriched, data_dir), enriched)


def community_filter_candidates(
    spark: SparkSession, data_dir: str, run_dir: str | None = None
) -> DataFrame:
    """Flag whether each candidate shares a community with an entity mentioned in the question."""
    tables = read_tables(spark, data_dir, "candidates", "questions", "entity_lookup")
    return retrieval.mark_community_candidates(
        *tables, _get_communities(spark, data_dir, run_dir)
    )


def two_hop_recall(
    spark: SparkSession, data_dir: str, run_dir: str | None = None
) -> DataFrame:
    """Return the top 20 entities by PageRank within two hops of each question's mentioned entities."""
    graph = read_graph(spark, data_dir).topology()
    scored = (
        graph.vertices.join(read_published_run(spark, run_dir), "id")
        if run_dir
        else PageRank(graph).run()
    )
    return traversal.recall_two_hops(
        _get_anchors(graph.vertices, data_dir), graph, scored
    )


def mention_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a shortest path of up to three hops between each pair of entities mentioned in a question."""
    graph = read_graph(spark, data_dir)
    return traversal.find_anchor_paths(_get_anchors(graph.vertices, data_dir), graph)


def personalized_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank entities by personalized PageRank, using each question's mentioned entities as source vertices."""
    graph = read_graph(spark, data_dir)
    return personalized.personalized_pagerank(
        _get_anchors(graph.vertices, data_dir), graph
    )


def retrieval_context(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_dir: str | None = None,
) -> DataFrame:
    """Build and publish each question's prompt context: its entities and the facts connecting them."""
    output_root = resolve_output_dir(spark, output_dir)
    tables = read_tables(
        spark, data_dir, "questions", "entity_lookup", "candidates", "edges"
    )
    prompt_contexts = contexts.build_contexts(
        *tables, _get_enriched_vertices(spark, data_dir, run_dir, output_root)
    )
    return publish_json_lines(prompt_contexts, f"{output_root}/contexts")


def community_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_dir: str | None = None,
) -> DataFrame:
    """Build and publish prompt text for each community, for questions about a topic rather than a single entity."""
    output_root = resolve_output_dir(spark, output_dir)
    edges = read_table(spark, data_dir, "edges")
    enriched = _get_enriched_vertices(spark, data_dir, run_dir, output_root)
    reports = contexts.build_community_reports(
        summarize_communities(enriched), edges, enriched
    )
    return publish_json_lines(reports, f"{output_root}/community_reports")


def community_vector_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_dir: str | None = None,
) -> DataFrame:
    """Build and publish a vector index containing the centroid of each community's member embeddings."""
    centroids = compute_community_centroids(
        _get_communities(spark, data_dir, run_dir),
        read_table(spark, data_dir, "entity_vectors"),
    )
    return publish_parquet(
        centroids, f"{resolve_output_dir(spark, output_dir)}/community_index"
    )


def community_index_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_dir: str | None = None,
) -> DataFrame:
    """Return the three communities whose centroids are nearest to each question's embedding."""
    centroids = normalize_vectors(
        community_vector_index(spark, data_dir, output_dir, run_dir),
        "community_id",
        "centroid",
    )
    return nearest_neighbors(
        _read_question_vectors(spark, data_dir), centroids, count=3
    )


def embed_community_summaries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_dir: str | None = None,
) -> DataFrame:
    """Publish a text embedding of each community's summary, including communities without member embeddings."""
    output_root = resolve_output_dir(spark, output_dir)
    summaries = stage(
        summarize_communities(
            _get_enriched_vertices(spark, data_dir, run_dir, output_root)
        )
    )
    return publish_parquet(embed_summaries(summaries), f"{output_root}/summary_vectors")


def nearest_entities_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 nearest entities to each question by embedding similarity."""
    vectors, vertices = read_tables(spark, data_dir, "entity_vectors", "vertices")
    matched_vectors = vectors.join(
        vertices.selectExpr("id AS entity_id").distinct(), "entity_id", "left_semi"
    )
    normalized_vectors = normalize_vectors(matched_vectors, "entity_id", "embedding")
    return nearest_neighbors(
        _read_question_vectors(spark, data_dir), normalized_vectors, count=10
    )
