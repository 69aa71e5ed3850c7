"""Queries that load delivered files and build or update the graph from triples."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from knotwork.operators import deliveries
from knotwork.operators.triples import (
    triples_to_edges,
    name_assignments,
    resolve_triples,
    validate_triples,
    vertices_of,
)
from knotwork.plans import ingestion
from knotwork.plans.updates import EdgeStore, VertexStore
from knotwork.schemas import EDGE_COLUMNS
from knotwork.sources.line_files import write_lines
from knotwork.sources.staging import resolve_output_dir
from knotwork.sources.tables import read_table, read_tables


def _unpack_delivery(
    spark: SparkSession, data_dir: str, output_dir: str, *folders: str
) -> str:
    """Write the archived lines of the given folders as text files and return the delivery directory."""
    lines = read_table(spark, data_dir, "graph_lines")
    delivery_dir = f"{output_dir}/delivery"
    for folder in folders:
        write_lines(
            deliveries.filter_by_folder(lines, folder), f"{delivery_dir}/{folder}"
        )
    return delivery_dir


def _read_all_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    curated, extracted = read_tables(
        spark, data_dir, "seed_triples", "extracted_triples"
    )
    return extracted.unionByName(curated, allowMissingColumns=True)


def _read_resolved_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    valid_triples, _ = validate_triples(_read_all_triples(spark, data_dir))
    return resolve_triples(valid_triples, read_table(spark, data_dir, "entity_lookup"))


def load_vertex_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load and deduplicate the delivered vertex records, quarantining invalid lines."""
    output_root = resolve_output_dir(spark, output_dir)
    return ingestion.load_vertices(
        spark, _unpack_delivery(spark, data_dir, output_root, "vertices"), output_root
    )


def load_edge_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load and deduplicate the delivered edge records, checking endpoints against the same delivery's vertices."""
    output_root = resolve_output_dir(spark, output_dir)
    delivery_dir = _unpack_delivery(spark, data_dir, output_root, "vertices", "edges")
    return ingestion.load_edges(
        ingestion.load_vertices(spark, delivery_dir, output_root),
        delivery_dir,
        output_root,
    )


def audit_graph_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each delivered file would pass a strict load, and its first invalid line."""
    return deliveries.audit_files(read_table(spark, data_dir, "graph_lines"))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report new, renamed and missing fields and type changes in the delivered files."""
    return deliveries.schema_drift(read_table(spark, data_dir, "graph_lines"))


def merge_json_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folders: Sequence[str] = (),
) -> DataFrame:
    """Concatenate each folder's part files in order, dropping blank lines."""
    lines = read_table(spark, data_dir, "graph_lines")
    return ingestion.merge_folders(
        lines, f"{resolve_output_dir(spark, output_dir)}/merged", folders
    )


def build_graph_from_triples(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and publish a graph from all triples, and return its edges with their endpoint names."""
    lookup = read_table(spark, data_dir, "entity_lookup")
    _, edges = ingestion.build_graph(
        _read_all_triples(spark, data_dir),
        lookup,
        resolve_output_dir(spark, output_dir),
    )
    return edges.select(*EDGE_COLUMNS, "src_name", "dst_name", "num_triples")


def upsert_vertices_from_triples(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the entities from the new triples into the vertex store and return the updated table."""
    store = VertexStore(spark, f"{resolve_output_dir(spark, output_dir)}/vertex_store")
    store.upsert(read_table(spark, data_dir, "vertices"), batch=0)
    store.upsert(
        vertices_of(name_assignments(_read_resolved_batch(spark, data_dir))), batch=1
    )
    return store.read(batch=1)


def upsert_edges_from_triples(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the new triples into the edge store without creating duplicates and return the updated table."""
    store = EdgeStore(spark, f"{resolve_output_dir(spark, output_dir)}/edge_store")
    store.upsert(read_table(spark, data_dir, "edges"), batch=0)
    store.upsert(triples_to_edges(_read_resolved_batch(spark, data_dir)), batch=1)
    return store.read(batch=1)
