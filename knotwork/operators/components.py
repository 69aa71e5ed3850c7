"""Connected components by randomized contraction (Boegeholz, Brand and Todor, 2020).

Each node points to its neighbor with the lowest hash and merges into the lowest-hash node within a few pointer hops.
This removes a large fraction of the nodes regardless of graph diameter, so long chains take a logarithmic
number of levels, a star takes one, and each level processes fewer links than the previous one.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    min_by,
    pmod,
    when,
    xxhash64,
)

from knotwork.graph import Graph
from knotwork.operators.relational import symmetrize_pairs, join_endpoints, skew_join
from knotwork.sources.staging import discard, stage, stage_and_count, temporary_stages

# One component often contains most vertices, so members are salted into buckets to avoid skew when assigning ids.
NUM_BUCKETS = 1024


def salted_node_hash(node: str | Column, *salt: object) -> Column:
    """Return a deterministic pseudo-random hash of a node. Distinct nodes never collide for a given salt."""
    return xxhash64(lit(repr(salt)), node)


def label_connected_components(links: DataFrame) -> DataFrame:
    """Return (node, component) for each endpoint of the materialized (a, b) `links`, using a member node as the label."""
    with temporary_stages() as keep:
        levels, num_links = [], None
        while num_links != 0:
            levels.append(stage(_select_parents(links, len(levels))))
            parent_links = join_endpoints(links, levels[-1]).selectExpr(
                "least(a_parent, b_parent) AS a", "greatest(a_parent, b_parent) AS b"
            )
            contracted, num_links = stage_and_count(
                parent_links.filter("a != b").distinct()
            )
            discard(links)
            links = contracted
        return keep(stage(_compose_parent_mappings(levels).toDF("node", "component")))


def _select_parents(links: DataFrame, level: int) -> DataFrame:
    """Return (node, parent), mapping each node to the node it merges into at the next level."""
    min_hash_neighbor = min_by("neighbor", salted_node_hash("neighbor", level))
    pointers = (
        symmetrize_pairs(links).groupBy("node").agg(min_hash_neighbor.alias("first"))
    )
    two_hop_pointers = skew_join(pointers, pointers.toDF("first", "second"), "first")
    parent = when(
        salted_node_hash("first", level) < salted_node_hash("second", level),
        col("first"),
    ).otherwise(col("second"))
    parents = two_hop_pointers.select("node", parent.alias("parent"))
    return _compose_parent_mappings([parents, parents])


def _compose_parent_mappings(mappings: list[DataFrame]) -> DataFrame:
    """Compose (node, parent) mappings in order. A node missing from a later mapping maps to itself."""
    if len(mappings) == 1:
        return mappings[0]
    left = _compose_parent_mappings(mappings[: len(mappings) // 2])
    right = _compose_parent_mappings(mappings[len(mappings) // 2 :])
    joined = skew_join(left, right.toDF("parent", "ancestor"), "parent", "left")
    return joined.selectExpr("node", "coalesce(ancestor, parent) AS parent")


def assign_component_ids(vertices: DataFrame, labels: DataFrame) -> DataFrame:
    """Add `component_id` (the minimum vertex id per label) and `component_size`. Unlabeled vertices are singletons."""
    members = vertices.join(labels, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    members = members.withColumn(
        "lane", pmod(salted_node_hash("node", "lane"), lit(NUM_BUCKETS))
    )
    buckets = members.groupBy("component", "lane").agg(
        F.min("id").alias("first"), count("*").alias("size")
    )
    window = Window.partitionBy("component")
    component_cols = F.min("first").over(window).alias("component_id"), F.sum(
        "size"
    ).over(window).alias("component_size")
    return skew_join(
        members,
        buckets.select("component", "lane", *component_cols),
        ["component", "lane"],
    ).drop("lane")


def connected_components(graph: Graph) -> DataFrame:
    """Return the vertices with `component`, `component_id` and `component_size`, treating the graph as undirected."""
    return assign_component_ids(
        graph.vertices, label_connected_components(stage(graph.links()))
    )
