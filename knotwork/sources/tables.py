"""Readers for the input tables, stored as `NAME.parquet` in a single data directory."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from knotwork import schemas
from knotwork.graph import Graph


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the input table `name`."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables, in the order given by `names`."""
    return [read_table(spark, data_dir, name) for name in names]


def read_graph(spark: SparkSession, data_dir: str, *attributes: str) -> Graph:
    """Build a graph from the `vertices` and `edges` tables, reading only the vertex id and `attributes` columns."""
    vertices, edges = read_tables(spark, data_dir, "vertices", "edges")
    return Graph.from_tables(vertices.select("id", *attributes), edges)


def literal_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows. Unlike a parallelized list, it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
