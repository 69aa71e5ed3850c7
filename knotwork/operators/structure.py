"""Structural graph statistics: degrees, neighbourhood sizes and edge profiles."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    posexplode,
    xxhash64,
)

from knotwork.graph import Graph, deduplicate_vertices, with_endpoint_values
from knotwork.operators.relational import (
    symmetrize_pairs,
    join_endpoints,
    number_rows,
    skew_join,
)
from knotwork.schemas import SOURCE_EXTRACTED, FACT_COLUMNS, SOURCE_SEED
from knotwork.sources.staging import stage

# HyperLogLog sketches with 2^bits registers have a standard error of about 1 / sqrt(2^bits).
ENDPOINT_SKETCH_BITS = 14
REACH_SKETCH_BITS = 10


def with_edge_counts(
    vertices: DataFrame,
    edges: DataFrame,
    key: str = "node",
    ends: tuple[str, str] = ("src_node", "dst_node"),
) -> DataFrame:
    """Add `out_edges` and `in_edges`, each vertex's outgoing and incoming edge counts. A self-loop counts in both."""
    counts = (
        edges.select(posexplode(array(*ends)).alias("entering", key))
        .groupBy(key)
        .agg(
            expr("count_if(entering = 0) AS out_edges"),
            expr("count_if(entering = 1) AS in_edges"),
        )
    )
    return vertices.join(counts, key, "left").fillna(0, ["out_edges", "in_edges"])


def vertex_degrees(graph: Graph) -> DataFrame:
    """Return (id, in_degree, out_degree, degree, neighbors), where `neighbors` counts distinct other vertices."""
    pairs = graph.edges.groupBy(
        least("src_node", "dst_node").alias("a"),
        greatest("src_node", "dst_node").alias("b"),
    ).agg(
        expr("count_if(src_node <= dst_node) AS from_a"),
        expr("count_if(src_node >= dst_node) AS from_b"),
    )
    endpoints = pairs.selectExpr(
        "stack(2, a, from_a, from_b, nullif(b, a), from_b, from_a) AS (node, leaving, entering)",
        "a != b AS is_link",
    )
    degrees = endpoints.groupBy("node").agg(
        expr("sum(entering) AS in_degree"),
        expr("sum(leaving) AS out_degree"),
        expr("sum(entering + leaving) AS degree"),
        expr("count_if(is_link) AS neighbors"),
    )
    return (
        graph.vertices.select("node", "id")
        .join(degrees, "node", "left")
        .drop("node")
        .fillna(0)
    )


def degree_distribution(graph: Graph) -> DataFrame:
    """Count the vertices with each in-, out- and total degree, and the fraction with at least that degree."""
    degrees = with_edge_counts(graph.vertices, graph.edges).selectExpr(
        "stack(3, 'in', in_edges, 'out', out_edges, 'total', in_edges + out_edges) AS (direction, degree)"
    )
    counts = degrees.groupBy("direction", "degree").agg(
        count("*").alias("num_vertices")
    )
    # E edges allow at most about 2 * sqrt(E) distinct degrees, which bounds the size of each window partition.
    cumulative_window = Window.partitionBy("direction").orderBy(desc("degree"))
    return counts.withColumn(
        "share_at_least",
        F.sum("num_vertices").over(cumulative_window) / graph.num_vertices,
    )


def degree_balanced_buckets(graph: Graph, num_buckets: int) -> DataFrame:
    """Return the vertices with their `degree` and a `bucket`, assigned round-robin by descending degree.

    Excluding its first vertex, no bucket holds more than an equal share of the total degree.
    """
    degrees = with_edge_counts(graph.vertices, graph.edges).selectExpr(
        *graph.vertices.columns, "in_edges + out_edges AS degree"
    )
    ranked = number_rows(degrees, [desc("degree"), "id"], "bucket")
    return ranked.withColumn("bucket", (col("bucket") % num_buckets).cast("int"))


def undirected_edges(graph: Graph) -> DataFrame:
    """Return one row per unordered pair of ids, with its edge count and whether it is bidirectional."""
    return graph.edges.groupBy(
        least("src", "dst").alias("id_a"), greatest("src", "dst").alias("id_b")
    ).agg(
        count("*").alias("edge_rows"),
        expr("any(src < dst) AND any(src > dst) AS both_ways"),
    )


def relation_profile(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return exact counts of edge rows and distinct endpoints for each (src_type, relation, dst_type)."""
    typed_edges = with_endpoint_values(edges, deduplicate_vertices(vertices), "type")
    return typed_edges.groupBy("src_type", "relation", "dst_type").agg(
        count("*").alias("edge_rows"),
        count_distinct("src").alias("distinct_src"),
        count_distinct("dst").alias("distinct_dst"),
    )


def source_agreement(edges: DataFrame) -> DataFrame:
    """Count each relation's facts by source, with the fraction of extracted facts confirmed by the seed data."""
    source = col("source")
    facts = (
        edges.filter(source.isin(SOURCE_SEED, SOURCE_EXTRACTED))
        .dropna(subset=FACT_COLUMNS)
        .groupBy(*FACT_COLUMNS)
        .agg(
            bool_or(source == SOURCE_SEED).alias("curated"),
            bool_or(source == SOURCE_EXTRACTED).alias("extracted"),
        )
    )
    return facts.groupBy("relation").agg(
        expr("count_if(NOT extracted) AS seed_only"),
        expr("count_if(NOT curated) AS extracted_only"),
        expr("count_if(curated AND extracted) AS in_both"),
        expr(
            "try_divide(count_if(curated AND extracted), count_if(extracted)) AS confirmed_share"
        ),
    )


def estimate_distinct_endpoints(edges: DataFrame) -> DataFrame:
    """Estimate distinct subjects, objects and pairs per (relation, source). Only sketches are shuffled."""

    def estimate_distinct(*columns: str) -> Column:
        return hll_sketch_estimate(
            hll_sketch_agg(xxhash64(*columns), ENDPOINT_SKETCH_BITS)
        )

    groups = edges.dropna(subset=["src", "dst"]).groupBy("relation", "source")
    return groups.agg(
        count("*").alias("edge_rows"),
        estimate_distinct("src").alias("approx_src"),
        estimate_distinct("dst").alias("approx_dst"),
        estimate_distinct("src", "dst").alias("approx_pairs"),
    )


def estimate_hop_reach(graph: Graph, max_hops: int = 3) -> DataFrame:
    """Estimate `reach_k`, the number of vertices within k undirected hops of each vertex, for k up to `max_hops`.

    One hop is counted exactly. Each further hop merges the neighbours' fixed-size sketches (Boldi, Rosa and Vigna,
    2011), so the cost is proportional to the number of links regardless of neighbourhood size.
    """
    self_loops = graph.vertices.selectExpr("node", "node AS neighbor")
    adjacency = stage(graph.adjacency().union(self_loops))
    first_hop_sketch = hll_sketch_agg("neighbor", REACH_SKETCH_BITS).alias("sketch")
    sketches = stage(
        adjacency.groupBy("node").agg(first_hop_sketch, count("*").alias("reach_1"))
    )
    reach = graph.vertices.select("node", "id").join(sketches.drop("sketch"), "node")
    for hop in range(2, max_hops + 1):
        neighbor_sketches = skew_join(
            adjacency, sketches.selectExpr("node AS neighbor", "sketch"), "neighbor"
        )
        merged = neighbor_sketches.groupBy("node").agg(
            hll_union_agg("sketch").alias("sketch")
        )
        merged = merged.withColumn(
            "estimate", least(hll_sketch_estimate("sketch"), lit(graph.num_vertices))
        )
        sketches = stage(merged if hop < max_hops else merged.drop("sketch"))
        reach = reach.join(sketches.drop("sketch"), "node")
        reach = reach.withColumn(
            f"reach_{hop}", greatest("estimate", f"reach_{hop - 1}")
        ).drop("estimate")
    return reach.drop("node")


def count_triangles(graph: Graph) -> DataFrame:
    """Return (id, neighbors, triangles, clustering), where `clustering` is the local clustering coefficient.

    Each link is oriented from its lower-degree endpoint to the other (Suri and Vassilvitskii, 2011). This bounds
    out-degree by about the square root of the number of links, so a hub's neighbour pairs are never enumerated.
    """
    links = stage(graph.links().filter("a != b"))
    degrees = stage(
        symmetrize_pairs(links).groupBy("node").agg(count("*").alias("neighbors"))
    )
    a_precedes_b = "array(a_neighbors, a) < array(b_neighbors, b)"
    arcs = stage(
        join_endpoints(links, degrees).selectExpr(
            f"if({a_precedes_b}, a, b) AS a", f"if({a_precedes_b}, b, a) AS b"
        )
    )
    with_successors = join_endpoints(
        arcs, arcs.groupBy("a").agg(collect_list("b").alias("above"))
    )
    triangles = with_successors.selectExpr(
        "a", "b", "explode(array_intersect(a_above, b_above)) AS c"
    )
    triangle_counts = (
        triangles.selectExpr("stack(3, a, b, c) AS node")
        .groupBy("node")
        .agg(count("*").alias("triangles"))
    )
    vertex_stats = (
        graph.vertices.join(degrees, "node", "left")
        .join(triangle_counts, "node", "left")
        .fillna(0)
    )
    clustering = (
        "try_divide(2D * triangles, neighbors * (neighbors - 1D)) AS clustering"
    )
    return vertex_stats.selectExpr("id", "neighbors", "triangles", clustering)
