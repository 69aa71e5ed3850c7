"""Readers and writers for vertex and edge files."""

from pyspark.sql import DataFrame, SparkSession

from knotwork import schemas
from knotwork.concurrency import run_concurrently
from knotwork.graph import Graph
from knotwork.sources.files import (
    read_csv,
    read_json_lines,
    read_parquet,
    write_json_lines,
)

READERS = {"json": read_json_lines, "csv": read_csv, "parquet": read_parquet}


def read_graph_tables(
    spark: SparkSession, vertices_path: str, edges_path: str, file_format: str = "json"
) -> tuple[DataFrame, DataFrame]:
    """Read the raw vertex and edge tables using their declared schemas."""
    if file_format not in READERS:
        raise ValueError(
            f"Unknown format {file_format!r}; choose one of {', '.join(READERS)}"
        )
    read_fn = READERS[file_format]
    return read_fn(spark, vertices_path, schemas.VERTICES), read_fn(
        spark, edges_path, schemas.EDGES
    )


def load_graph(
    spark: SparkSession, vertices_path: str, edges_path: str, file_format: str = "json"
) -> Graph:
    """Load a graph from vertex and edge files or directories in JSON Lines, CSV or Parquet format."""
    return Graph.from_tables(
        *read_graph_tables(spark, vertices_path, edges_path, file_format)
    )


def write_graph_tables(
    vertices: DataFrame, edges: DataFrame, path: str
) -> tuple[str, str]:
    """Write `vertices` and `edges` as JSON Lines directories, without internal node numbers, and return their paths."""
    paths = f"{path}/vertices", f"{path}/edges"
    run_concurrently(
        vertices.sparkSession,
        lambda: write_json_lines(vertices.drop("node"), paths[0]),
        lambda: write_json_lines(edges.drop("src_node", "dst_node"), paths[1]),
    )
    return paths
