"""Queries for detecting and evaluating communities and connected components."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from knotwork.concurrency import run_concurrently
from knotwork.operators import community_profiles, components, strong_components
from knotwork.operators.communities import (
    filter_assigned_vertices,
    compute_modularity_terms,
    compute_community_statistics,
    summarize_components,
    compute_topic_purity,
)
from knotwork.operators.louvain import Louvain
from knotwork.operators.pagerank import PageRank
from knotwork.sources.staging import stage
from knotwork.sources.tables import read_graph, read_table

log = logging.getLogger(__name__)

RESOLUTIONS = (0.5, 1.0, 2.0)


def _with_topics(vertices: DataFrame, data_dir: str) -> DataFrame:
    labels = read_table(vertices.sparkSession, data_dir, "entity_labels")
    return vertices.join(labels.selectExpr("entity_id AS id", "topic"), "id", "left")


def louvain_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Louvain community of every vertex with at least one edge."""
    return filter_assigned_vertices(Louvain().run(read_graph(spark, data_dir))).select(
        "id", "community_id"
    )


def louvain_resolution_sweep(
    spark: SparkSession, data_dir: str, resolutions: Sequence[float] = RESOLUTIONS
) -> DataFrame:
    """Run Louvain at each resolution. Lower values merge small communities and higher values split large ones."""
    communities = Louvain().run_at_resolutions(read_graph(spark, data_dir), resolutions)
    return communities.select("resolution", "id", "community_id")


def louvain_within_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Louvain on each connected component independently, so that small components are subdivided too."""
    return (
        Louvain()
        .run_per_component(read_graph(spark, data_dir))
        .select("id", "component_id", "community_id")
    )


def community_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the community count, the largest and smallest community sizes, and the modularity."""
    graph = read_graph(spark, data_dir, "name").topology()
    communities = stage(Louvain().run(graph))
    examples = (
        communities.filter("community_id = 0 AND name IS NOT NULL")
        .orderBy("id")
        .take(3)
    )
    log.info("The largest community includes %s", [row.name for row in examples])
    return compute_community_statistics(graph, communities)


def community_topic_purity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each community's topic purity against the manually assigned labels."""
    return compute_topic_purity(
        _with_topics(Louvain().run(read_graph(spark, data_dir)), data_dir)
    )


def community_cohesion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each community's separation from the rest of the graph and whether it is internally connected."""
    graph = read_graph(spark, data_dir).topology()
    return community_profiles.community_cohesion(
        graph, stage(Louvain().run(graph).drop("id"))
    )


def community_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inter-community edges, so that retrieval can traverse to neighbouring communities."""
    graph = read_graph(spark, data_dir)
    return community_profiles.community_links(
        graph, stage(Louvain().run(graph).drop("id"))
    )


def bridge_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entities that connect multiple communities, and how evenly their neighbours are spread across them."""
    graph = read_graph(spark, data_dir, "name").topology()
    return community_profiles.bridge_vertices(graph, stage(Louvain().run(graph)))


def split_large_communities(
    spark: SparkSession,
    data_dir: str,
    max_size: int = community_profiles.MAX_COMMUNITY_SIZE,
) -> DataFrame:
    """Split communities larger than `max_size` into subcommunities, leaving the others unchanged."""
    graph = read_graph(spark, data_dir).topology()
    subcommunities = community_profiles.split_large_communities(
        graph, stage(Louvain().run(graph)), max_size
    )
    return subcommunities.select("id", "community_id", "subcommunity")


def community_spot_check(
    spark: SparkSession, data_dir: str, seed: int = community_profiles.SAMPLE_SEED
) -> DataFrame:
    """Randomly sample 20 communities and 10 members of each for manual review of cluster quality."""
    communities = stage(Louvain().run(read_graph(spark, data_dir, "name")))
    return community_profiles.sample_communities(communities, seed=seed)


def grouping_modularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute modularity terms for grouping by type and by topic, as baselines for the detected communities."""
    graph = read_graph(spark, data_dir, "type")
    return compute_modularity_terms(
        graph, stage(_with_topics(graph.vertices, data_dir)), ["type", "topic"]
    )


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's weakly connected component, identified by its smallest vertex ID."""
    return components.connected_components(read_graph(spark, data_dir)).select(
        "id", "component_id", "component_size"
    )


def component_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each component's size, edge count and top members, to show whether a giant component dominates."""
    graph = read_graph(spark, data_dir, "name").topology()
    members, scored = run_concurrently(
        spark,
        lambda: components.connected_components(graph),
        lambda: PageRank(graph).run(),
    )
    return summarize_components(
        graph, members.join(scored.select("node", "pagerank"), "node")
    )


def strongly_connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's strongly connected component."""
    assignments = strong_components.strongly_connected_components(
        read_graph(spark, data_dir)
    )
    return assignments.select("id", "component_id", "component_size")
