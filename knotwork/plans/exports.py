"""Graph exports: CSV for bulk import, and partitioned Parquet that lets downstream jobs prune partitions."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, nullif, sha2, when

from knotwork.graph import Graph, deduplicate_vertices, with_endpoint_values
from knotwork.operators.relational import skew_join
from knotwork.operators.structure import degree_balanced_buckets
from knotwork.operators.validation import with_endpoint_flags
from knotwork.schemas import EDGE_COLUMNS
from knotwork.sources.files import publish_csv, publish_parquet
from knotwork.sources.staging import stage, stage_and_measure

log = logging.getLogger(__name__)

NUM_BUCKETS = 50


def export_csv(
    vertices: DataFrame, edges: DataFrame, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write `nodes` and `relationships` CSVs for graph database bulk import, then read back and return both."""
    flagged_edges, metrics = stage_and_measure(
        with_endpoint_flags(edges, vertices), left_out=count_if("dangling")
    )
    log.info("Left out %d edge rows with a missing end", metrics["left_out"])
    nodes = publish_csv(deduplicate_vertices(vertices), f"{output_dir}/nodes")
    return nodes, publish_csv(
        flagged_edges.filter("NOT dangling").select(*EDGE_COLUMNS),
        f"{output_dir}/relationships",
    )


def type_partition_value(vertex_type: Column) -> Column:
    """Return a type's partition value: its name if safe and collision-free on all file systems, otherwise its hash."""
    return when(vertex_type.rlike(r"\A[a-z0-9_]{1,60}\z"), vertex_type).otherwise(
        sha2(vertex_type, 256)
    )


def filter_by_type(df: DataFrame, vertex_type: str | None) -> DataFrame:
    """Filter a table written by `write_partitioned_by_type` to one type, scanning only that partition."""
    return df.filter(
        col("type_folder").eqNullSafe(
            type_partition_value(lit(vertex_type).cast("string"))
        )
    )


def write_partitioned_by_type(
    vertices: DataFrame, edges: DataFrame, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write vertices partitioned by type and edges by source vertex type. Empty types are treated as null."""
    deduplicated = stage(
        deduplicate_vertices(vertices.withColumn("type", nullif("type", lit(""))))
    )
    edges = with_endpoint_values(edges, deduplicated, "type").withColumn(
        "type_folder", type_partition_value(col("src_type"))
    )
    vertices = deduplicated.withColumn("type_folder", type_partition_value(col("type")))
    return (
        publish_parquet(vertices, f"{output_dir}/vertices", "type_folder"),
        publish_parquet(edges, f"{output_dir}/edges", "type_folder"),
    )


def summarize_type_partitions(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Count the vertices, edges and cross-type edges in each partition written by `write_partitioned_by_type`."""
    combined = vertices.selectExpr(
        "type", "true AS is_vertex", "false AS crosses"
    ).union(edges.selectExpr("src_type", "false", "NOT src_type <=> dst_type"))
    return combined.groupBy("type").agg(
        expr("count_if(is_vertex) AS num_vertices"),
        expr("count_if(NOT is_vertex) AS num_edges"),
        expr("count_if(crosses) AS crossing_edges"),
    )


def write_bucketed_by_degree(
    graph: Graph, output_dir: str, num_buckets: int = NUM_BUCKETS
) -> tuple[DataFrame, DataFrame]:
    """Write vertices to buckets of roughly equal total degree, and each edge to its source vertex's bucket."""
    bucketed_vertices = degree_balanced_buckets(graph, num_buckets)
    bucket_stats = (
        bucketed_vertices.groupBy("bucket").agg(count("*"), F.sum("degree")).collect()
    )
    log.info("(bucket, vertices, degree): %s", sorted(map(tuple, bucket_stats)))
    edges = skew_join(
        graph.edges,
        bucketed_vertices.selectExpr("node AS src_node", "bucket"),
        "src_node",
    )
    return (
        publish_parquet(
            bucketed_vertices.drop("node"), f"{output_dir}/vertices", "bucket"
        ),
        publish_parquet(
            edges.select(*EDGE_COLUMNS, "bucket"), f"{output_dir}/edges", "bucket"
        ),
    )
