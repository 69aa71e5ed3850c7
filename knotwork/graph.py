"""A directed multigraph represented by vertex and edge DataFrames."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    raise_error,
    row_number,
    when,
    xxhash64,
)

from knotwork.operators.relational import symmetrize_pairs, join_endpoints, skew_join
from knotwork.schemas import EDGE_ENDPOINTS, FACT_COLUMNS
from knotwork.sources.staging import stage, stage_and_count

# The low bits of a node number are reserved for resolving hash collisions in the remaining bits.
COLLISION_BITS = 12


def deduplicate_vertices(vertices: DataFrame) -> DataFrame:
    """Return one row per non-null id, with the minimum non-null value of every other column."""
    return aggregate_vertices_by_id(vertices.filter(col("id").isNotNull()))


def aggregate_vertices_by_id(vertices: DataFrame, *aggregates: Column) -> DataFrame:
    """Deduplicate like `deduplicate_vertices`, but keep a row for the null id and add extra `aggregates`."""
    agg_exprs = [
        *(F.min(name).alias(name) for name in vertices.columns if name != "id"),
        *aggregates,
    ]
    return vertices.groupBy("id").agg(*agg_exprs) if agg_exprs else vertices.distinct()


def hash_node_id(column: str, collision_bits: int = COLLISION_BITS) -> Column:
    """Hash the id in `column` to its default node number, which applies unless it collides with a smaller id."""
    return xxhash64(column).bitwiseAND(-1 << collision_bits)


def with_node_numbers(
    vertices: DataFrame, collision_bits: int = COLLISION_BITS
) -> DataFrame:
    """Assign each distinct `id` a unique 64-bit `node` that does not depend on row order or partitioning."""
    prefix = hash_node_id("id", collision_bits)
    slot = row_number().over(Window.partitionBy(prefix).orderBy("id")) - 1
    overflow_error = raise_error(lit("Too many vertex ids share one hash"))
    return vertices.withColumn(
        "node",
        when(slot < 1 << collision_bits, prefix + slot).otherwise(overflow_error),
    )


def resolve_node_collisions(
    vertices: DataFrame, collision_bits: int = COLLISION_BITS
) -> DataFrame:
    """Resolve `hash_node_id` collisions in staged vertices via `with_node_numbers`, shuffling only colliding ids."""
    collisions = vertices.groupBy("node").count().filter("count > 1")
    if collisions.isEmpty():
        return vertices
    collisions = stage(collisions)
    unique, colliding = (
        skew_join(vertices, collisions, "node", how)
        for how in ("left_anti", "left_semi")
    )
    return stage(unique.unionByName(with_node_numbers(colliding, collision_bits)))


def with_endpoint_values(
    edges: DataFrame,
    vertices: DataFrame,
    column: str,
    how: str = "inner",
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Add a vertex column and extra `attributes` for both edge endpoints, as `src_<column>` and `dst_<column>`."""
    return join_endpoints(
        edges, vertices.select("id", column, *attributes), EDGE_ENDPOINTS, how
    )


def _fingerprint(column: str) -> dict[str, Column]:
    return {f"{column}_hash{half}": xxhash64(lit(half), column) for half in range(2)}


def with_endpoint_nodes(
    edges: DataFrame,
    vertices: DataFrame,
    how: str = "inner",
    num_partitions: int | None = None,
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Join edges to `vertices` to add `src_node` and `dst_node`. A left join also keeps dangling edges.

    This is the largest join in most jobs, so the join key is a 128-bit fingerprint computed during the scan, and ids
    are shuffled only for jobs that use them. The collision probability for 10^11 ids is about 10^-17.
    For the same reason, edges are repartitioned to `num_partitions`, if given, only after fingerprinting.
    Extra vertex `attributes` are added for both endpoints in the same way as the node numbers.
    """
    if how == "inner":
        edges = edges.dropna(subset=EDGE_ENDPOINTS)
    edges = edges.withColumns(_fingerprint("src") | _fingerprint("dst"))
    if num_partitions:
        edges = edges.repartition(num_partitions)
    columns = "node", *attributes
    nodes = vertices.select(*_fingerprint("id").values(), *columns)
    for endpoint in EDGE_ENDPOINTS:
        keys = list(_fingerprint(endpoint))
        edges = skew_join(
            edges,
            nodes.toDF(*keys, *(f"{endpoint}_{name}" for name in columns)),
            keys,
            how,
        ).drop(*keys)
    return edges


def with_endpoint_nodes_in_place(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Add node numbers like `with_endpoint_nodes`, for jobs that need full edge rows, which are costly to shuffle.

    Nearly every endpoint is a vertex whose node number equals its `hash_node_id`. Only the exceptions (renumbered or
    missing vertices) are looked up, and Spark broadcasts that lookup table if it is small.
    """
    edges = edges.dropna(subset=EDGE_ENDPOINTS)
    keys = list(_fingerprint("id"))
    endpoints = (
        edges.select(explode(array(*EDGE_ENDPOINTS)).alias("id"))
        .withColumns(_fingerprint("id"))
        .select(*keys)
    )
    nodes = vertices.withColumns(_fingerprint("id"))
    unmatched = endpoints.distinct().join(nodes, keys, "left_anti")
    renumbered = nodes.filter(col("node") != hash_node_id("id")).select(*keys, "node")
    overrides = stage(
        renumbered.unionByName(unmatched, allowMissingColumns=True).withColumn(
            "is_unusual", lit(True)
        )
    )
    for endpoint in EDGE_ENDPOINTS:
        keys = list(_fingerprint(endpoint))
        node_col = f"{endpoint}_node"
        edges = skew_join(
            edges.withColumns(_fingerprint(endpoint)),
            overrides.toDF(*keys, node_col, "_is_unusual"),
            keys,
            "left",
        )
        edges = edges.withColumn(
            node_col,
            when(col("_is_unusual"), col(node_col)).otherwise(hash_node_id(endpoint)),
        )
        edges = edges.dropna(subset=node_col).drop(*keys, "_is_unusual")
    return edges


def join_by_id(
    df: DataFrame, vertices: DataFrame, id_col: str = "id", how: str = "inner"
) -> DataFrame:
    """Join vertex attributes to `df` on `id_col`, using the id's fingerprint as the join key to reduce shuffle size."""
    keys = _fingerprint(id_col)
    vertices = (
        vertices.dropna(subset="id")
        .withColumnRenamed("id", id_col)
        .withColumns(keys)
        .drop(id_col)
    )
    return skew_join(df.withColumns(keys), vertices, list(keys), how).drop(*keys)


def distinct_facts(edges: DataFrame) -> DataFrame:
    """Return the distinct (src, relation, dst) triples that contain no nulls."""
    return edges.select(*FACT_COLUMNS).dropna().distinct()


@dataclass(frozen=True)
class Graph:
    """Deduplicated vertices and the edges between them, including duplicate edges and self-loops.

    `vertices` has a `node` number for each id, and `edges` has `src_node` and `dst_node`. Iterative algorithms
    shuffle these 8-byte surrogate keys instead of the much longer ids.
    """

    vertices: DataFrame
    edges: DataFrame
    num_vertices: int

    @classmethod
    def from_tables(
        cls, vertices: DataFrame, edges: DataFrame, num_partitions: int | None = None
    ) -> Graph:
        """Build a graph, deduplicating vertices and dropping null ids and dangling edges.

        If `num_partitions` is given, both tables are repartitioned first.
        """
        if num_partitions is not None:
            vertices = vertices.repartition(num_partitions)
        vertices, num_vertices = stage_and_count(
            deduplicate_vertices(vertices).withColumn("node", hash_node_id("id"))
        )
        vertices = resolve_node_collisions(vertices)
        return cls(
            vertices,
            with_endpoint_nodes(edges, vertices, num_partitions=num_partitions),
            num_vertices,
        )

    @classmethod
    def from_edges(cls, edges: DataFrame) -> Graph:
        """Build a graph whose vertices are the endpoints of `edges`."""
        return cls.from_tables(
            edges.selectExpr("explode(array(src, dst)) AS id"), edges
        )

    @property
    def spark(self) -> SparkSession:
        return self.vertices.sparkSession

    def with_edges(self, edges: DataFrame) -> Graph:
        """Return a graph with the same vertices and the given edges."""
        return replace(self, edges=with_endpoint_nodes(edges, self.vertices))

    def induced(self, vertices: DataFrame) -> Graph:
        """Return the subgraph induced by a subset of `self.vertices`, keeping edges with both endpoints in it."""
        vertices, num_vertices = stage_and_count(vertices)
        edges = join_endpoints(
            self.edges, vertices.select("node"), ("src_node", "dst_node"), "left_semi"
        )
        return Graph(vertices, edges, num_vertices)

    def topology(self, *attributes: str) -> Graph:
        """Return the graph with its edges materialized as node pairs and `attributes`, for jobs that reuse them."""
        return replace(
            self, edges=stage(self.edges.select("src_node", "dst_node", *attributes))
        )

    def links(self) -> DataFrame:
        """Return the undirected edges as distinct node pairs `a <= b`, including self-loops."""
        return self.edges.selectExpr(
            "least(src_node, dst_node) AS a", "greatest(src_node, dst_node) AS b"
        ).distinct()

    def adjacency(self) -> DataFrame:
        """Return the undirected adjacency list as distinct (node, neighbor) rows, excluding self-loops."""
        return symmetrize_pairs(self.links().filter("a != b"))
