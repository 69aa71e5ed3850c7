"""Queries for PageRank variants and score analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from knotwork.operators import score_reports
from knotwork.operators.distributions import (
    compare_scorings,
    score_quantiles,
    score_statistics,
)
from knotwork.operators.pagerank import TOLERANCE, PageRank
from knotwork.operators.structure import with_edge_counts
from knotwork.plans.resumable import ResumablePageRank
from knotwork.sources.graph_files import write_graph_tables
from knotwork.sources.staging import resolve_output_dir, stage
from knotwork.sources.tables import read_graph


def pagerank_resume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run PageRank for 10 iterations, resume from the checkpoint, and return the scores at iteration 20."""
    checkpoint_dir = f"{resolve_output_dir(spark, output_dir)}/pagerank_progress"
    ResumablePageRank(PageRank(read_graph(spark, data_dir)), checkpoint_dir).run(
        iterations=10
    )
    return (
        ResumablePageRank(PageRank(read_graph(spark, data_dir)), checkpoint_dir)
        .run(iterations=20)
        .select("id", "pagerank")
    )


def pagerank_converged(
    spark: SparkSession, data_dir: str, tolerance: float = TOLERANCE
) -> DataFrame:
    """Run PageRank until every score is guaranteed to be within the relative tolerance of its limit."""
    return (
        PageRank(read_graph(spark, data_dir))
        .run_until_settled(tolerance)
        .select("id", "pagerank")
    )


def pagerank_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the graph size, the min, median and max score, and the top 1% of vertices' share of the total score."""
    graph = read_graph(spark, data_dir).topology()
    statistics = score_statistics(PageRank(graph).run(), graph.num_vertices)
    counts = {"num_vertices": graph.num_vertices, "num_edges": graph.edges.count()}
    return statistics.select(
        *(lit(count).cast("bigint").alias(name) for name, count in counts.items()), "*"
    )


def pagerank_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate score quantiles, for choosing a noise threshold without a global sort."""
    return score_quantiles(PageRank(read_graph(spark, data_dir)).run())


def pagerank_iteration_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the scores and the top 100 vertices after 5, 10 and 20 iterations."""
    snapshots = PageRank(read_graph(spark, data_dir)).snapshots([5, 10, 20])
    comparison = compare_scorings(snapshots, score_reports.TOP_COUNT)
    return comparison.toDF(
        "rounds_a", "rounds_b", "sum_abs_diff", "max_abs_diff", "top100_overlap"
    )


def pagerank_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare PageRank on curated and extracted edges to identify scores that depend on extraction."""
    return score_reports.scores_by_source(read_graph(spark, data_dir))


def pagerank_source_weighted(
    spark: SparkSession,
    data_dir: str,
    uncurated_weight: float = score_reports.UNCURATED_WEIGHT,
) -> DataFrame:
    """Compute PageRank with uncurated edges down-weighted."""
    return score_reports.source_weighted_scores(
        read_graph(spark, data_dir), uncurated_weight
    ).select("id", "pagerank")


def pagerank_self_loop_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare PageRank with and without self-loops for the vertices that have them."""
    return score_reports.self_loop_effect(read_graph(spark, data_dir).topology())


def top_vertex_edge_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the top 100 entities' incoming edges by data source; having only extracted edges suggests noise."""
    graph = read_graph(spark, data_dir, "name")
    return score_reports.sources_of_top_vertices(graph, PageRank(graph).run())


def top_vertex_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five largest score contributors to each top-100 entity; one dominant contributor suggests noise."""
    graph = read_graph(spark, data_dir, "name").topology()
    return score_reports.contributors_of_top_vertices(graph, PageRank(graph).run())


def prune_low_score_graph(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = score_reports.CORE_THRESHOLD,
) -> DataFrame:
    """Prune low-scoring entities, publish the core graph, and return its vertices with their remaining edge counts."""
    graph = read_graph(spark, data_dir, "name", "type")
    core = score_reports.core_graph(graph, PageRank(graph).run(), threshold)
    edges = stage(core.edges)
    write_graph_tables(
        core.vertices, edges, f"{resolve_output_dir(spark, output_dir)}/core_graph"
    )
    return with_edge_counts(core.vertices, edges).select(
        "id", "pagerank", "out_edges", "in_edges"
    )
