"""Graph validation, structural statistics, sampling, storage and export queries."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from knotwork.concurrency import run_concurrently
from knotwork.graph import with_endpoint_nodes_in_place
from knotwork.operators import structure, validation
from knotwork.operators.sampling import FRACTIONS, SEED, VertexSampler
from knotwork.plans import exports
from knotwork.sources.graph_files import write_graph_tables
from knotwork.sources.staging import resolve_output_dir, stage
from knotwork.sources.tables import read_graph, read_table, read_tables, table_path


def validate_graph_input(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Run ten data quality checks on the input. Strict mode raises on null keys, duplicate ids and dangling edges."""
    vertices, edges = (
        spark.read.parquet(table_path(data_dir, name)) for name in ("vertices", "edges")
    )
    report = validation.check_graph_tables(vertices, edges)
    if strict:
        report = stage(report)
        validation.require_valid_keys(
            dict(report.select("check_name", "violations").collect())
        )
    return report


def dangling_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return edges that reference missing vertices, for reporting to the data provider."""
    return validation.dangling_edges(*read_tables(spark, data_dir, "vertices", "edges"))


def duplicate_vertex_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate vertex ids and flag those with conflicting rows."""
    return validation.repeated_vertex_ids(read_table(spark, data_dir, "vertices"))


def parallel_edges_and_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return self-loops and parallel edges, both of which add extra weight in PageRank."""
    return validation.parallel_edges_and_loops(read_table(spark, data_dir, "edges"))


def vertex_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vertices whose id is not the hash of their name. The next build would split each into two vertices."""
    return validation.mismatched_vertex_ids(read_table(spark, data_dir, "vertices"))


def undirected_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the directed multigraph into the edges of a simple undirected graph."""
    return structure.undirected_edges(read_graph(spark, data_dir))


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the in-degree, out-degree and neighbor count of each vertex."""
    return structure.vertex_degrees(read_graph(spark, data_dir))


def triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each entity's triangle count and clustering coefficient. Noise entities have low clustering."""
    return structure.count_triangles(read_graph(spark, data_dir))


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vertices by degree to show how skewed the graph is."""
    return structure.degree_distribution(read_graph(spark, data_dir))


def relation_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count edges by relation and endpoint types."""
    return structure.relation_profile(
        *read_tables(spark, data_dir, "vertices", "edges")
    )


def source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the extracted facts confirmed by curated facts, per relation."""
    return structure.source_agreement(read_table(spark, data_dir, "edges"))


def conflicting_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return extracted facts that contradict a curated fact, such as a second birthplace."""
    return validation.conflicting_facts(read_table(spark, data_dir, "edges"))


def distinct_endpoints_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct subject, object and pair counts per relation in a single scan."""
    return structure.estimate_distinct_endpoints(read_table(spark, data_dir, "edges"))


def hop_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of entities within one, two and three hops of each entity."""
    return structure.estimate_hop_reach(read_graph(spark, data_dir))


def sample_subgraph(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fractions: Sequence[float] = FRACTIONS,
    seed: int = SEED,
) -> DataFrame:
    """Publish exact-size vertex samples with their induced edges, and return edge counts per sampled vertex."""
    base_dir = resolve_output_dir(spark, output_dir)
    graph = read_graph(spark, data_dir, "name", "type")
    edges = stage(
        with_endpoint_nodes_in_place(
            read_table(spark, data_dir, "edges"), graph.vertices
        )
    )
    sampler = VertexSampler(replace(graph, edges=edges), seed)

    def publish_sample(fraction: float) -> DataFrame:
        sample = sampler.sample(fraction)
        write_graph_tables(
            sample.vertices, sample.edges, f"{base_dir}/sample_{fraction}"
        )
        edge_counts = structure.with_edge_counts(sample.vertices, sample.edges)
        return edge_counts.select(
            lit(fraction).alias("fraction"), "id", "out_edges", "in_edges"
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(publish_sample, fraction) for fraction in fractions)
        ),
    )


def export_graph_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the graph as bulk-import CSV, read it back and return each node with its relationship counts."""
    vertices, edges = read_tables(spark, data_dir, "vertices", "edges")
    nodes, relationships = exports.export_csv(
        vertices, edges, resolve_output_dir(spark, output_dir)
    )
    return structure.with_edge_counts(
        nodes, relationships, key="id", ends=("src", "dst")
    )


def store_graph_by_type(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the graph partitioned by vertex type and return the counts for each partition."""
    vertices, edges = read_tables(spark, data_dir, "vertices", "edges")
    return exports.summarize_type_partitions(
        *exports.write_partitioned_by_type(
            vertices, edges, resolve_output_dir(spark, output_dir)
        )
    )


def degree_balanced_layout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the graph to 50 buckets, spreading high-degree vertices evenly, and return each vertex's bucket."""
    graph = read_graph(spark, data_dir, "name", "type")
    vertices, _ = exports.write_bucketed_by_degree(
        graph, resolve_output_dir(spark, output_dir)
    )
    return vertices.select("id", "degree", "bucket")
