"""Batch and streaming queries that update results as the graph changes.

The streaming queries backfill their job by replaying a stored table in several batches, restarting the job after each.
"""

from pyspark.sql import DataFrame, SparkSession

from knotwork.graph import Graph
from knotwork.operators.changes import apply_graph_changes
from knotwork.plans.updates import CdcEdgeStore, CommunityStore
from knotwork.queries.enrichment import create_parquet_job
from knotwork.sources.staging import resolve_output_dir, stage
from knotwork.sources.tables import read_graph, read_table, read_tables
from knotwork.streaming.feed_monitors import FeedHealth, InlinkBursts
from knotwork.streaming.graph_state import LiveComponents, LiveDegrees, VertexUpsert
from knotwork.streaming.job import StreamingJob
from knotwork.streaming.questions import QuestionAnchors
from knotwork.streaming.replay import replay, require_unchanged

ARRIVAL_COLUMNS = {
    "graph_lines": "line_no",
    "edge_changes": "logged_at",
    "questions": "question_id",
}


def _apply_edge_changes(graph: Graph, data_dir: str) -> Graph:
    return apply_graph_changes(graph, read_table(graph.spark, data_dir, "edge_changes"))


def _backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None, job: type[StreamingJob]
) -> DataFrame:
    base_dir = resolve_output_dir(spark, output_dir)
    static_tables = read_tables(spark, data_dir, *job.fixed_tables)
    require_unchanged(
        dict(zip(job.fixed_tables, static_tables)), f"{base_dir}/started_from"
    )
    source_rows = read_table(spark, data_dir, job.source_table)
    return replay(
        lambda: job(spark, base_dir, *static_tables),
        source_rows,
        ARRIVAL_COLUMNS[job.source_table],
        f"{base_dir}/landing",
    )


def apply_edge_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the CDC feed of inserts and deletes into the stored edge table and return the result."""
    store = CdcEdgeStore(spark, resolve_output_dir(spark, output_dir))
    store.load(read_table(spark, data_dir, "edges"))
    store.apply(read_table(spark, data_dir, "edge_changes"))
    return store.read()


def pagerank_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each vertex's published PageRank before and after the edge changes."""
    job = create_parquet_job(spark, data_dir, output_dir)
    scores_before = stage(job.score().selectExpr("id", "pagerank AS pagerank_before"))
    scores_after = job.score(_apply_edge_changes(job.graph, data_dir))
    joined = scores_before.join(
        scores_after.selectExpr("id", "pagerank AS pagerank_after"), "id"
    )
    return joined.selectExpr("*", "pagerank_after / pagerank_before AS change_ratio")


def community_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each vertex's community before and after the edge changes. Surviving communities keep their ids."""
    graph = read_graph(spark, data_dir).topology("relation", "source")
    store = CommunityStore(
        spark, f"{resolve_output_dir(spark, output_dir)}/communities"
    )
    store.load(graph)
    return store.refresh(_apply_edge_changes(graph, data_dir))


def stream_vertex_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert a stream of JSON Lines records into the vertex table."""
    return _backfill(spark, data_dir, output_dir, VertexUpsert)


def stream_live_degrees(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update vertex degrees incrementally from the stream of edge changes."""
    return _backfill(spark, data_dir, output_dir, LiveDegrees)


def stream_components(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update connected components incrementally as edges are added."""
    return _backfill(spark, data_dir, output_dir, LiveComponents)


def stream_inlink_bursts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag bursts of extracted edges pointing to one entity before they distort its score."""
    return _backfill(spark, data_dir, output_dir, InlinkBursts)


def stream_feed_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute hourly counts of dangling edges, self-loops and late changes in the edge feed."""
    return _backfill(spark, data_dir, output_dir, FeedHealth)


def stream_question_anchors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich each incoming question with the highest-PageRank entity it mentions."""
    return _backfill(spark, data_dir, output_dir, QuestionAnchors)
