"""Profiling of cohesion within detected communities and connectivity between them.

`communities` is a materialized table of the graph's vertices with their `community_id`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    expr,
    isnotnull,
    least,
    min_by,
    struct,
    try_divide,
    when,
)

from knotwork.graph import Graph
from knotwork.operators.communities import filter_assigned_vertices, community_sizes
from knotwork.operators.components import label_connected_components, salted_node_hash
from knotwork.operators.louvain import Louvain
from knotwork.operators.relational import (
    symmetrize_pairs,
    join_endpoints,
    number_rows_per_group,
    collect_ranked_list,
    skew_join,
    top_per_group,
    top_rows,
)
from knotwork.sources.staging import stage, stage_and_count

# Communities larger than this are too broad to use as context for a single question.
MAX_COMMUNITY_SIZE = 100

SAMPLED_COMMUNITIES = 20
SAMPLED_MEMBERS = 10
SAMPLE_SEED = 42


def _label_links_with_communities(graph: Graph, members: DataFrame) -> DataFrame:
    """Return (a, b, a_community_id, b_community_id) for the links between `members`."""
    return join_endpoints(graph.links(), members.select("node", "community_id"))


def community_links(graph: Graph, communities: DataFrame) -> DataFrame:
    """Build the directed community graph, with the edge row count and most frequent relation per community pair."""
    labeled_edges = join_endpoints(
        graph.edges,
        communities.select("node", "community_id"),
        ("src_node", "dst_node"),
    )
    boundary_edges = labeled_edges.selectExpr(
        "src_node_community_id AS src_community_id",
        "dst_node_community_id AS dst_community_id",
        "relation",
    ).filter("src_community_id != dst_community_id")
    top_relation = min_by(
        "relation", when(isnotnull("relation"), struct(-col("count"), "relation"))
    )
    relation_counts = boundary_edges.groupBy(boundary_edges.columns).count()
    return relation_counts.groupBy("src_community_id", "dst_community_id").agg(
        F.sum("count").alias("edge_rows"), top_relation.alias("main_relation")
    )


def community_cohesion(graph: Graph, communities: DataFrame) -> DataFrame:
    """Compute each community's size, connected component count, internal and boundary link counts, and conductance.

    Conductance is the cut size divided by the total degree of the community or its complement, whichever is smaller.
    Values near 0 indicate good separation. Multiple components mean the community is internally disconnected.
    """
    links, num_links = stage_and_count(
        _label_links_with_communities(graph, communities)
    )
    labels = label_connected_components(
        links.filter("a_community_id = b_community_id").select("a", "b")
    )
    members = filter_assigned_vertices(communities).join(labels, "node", "left")
    components = members.groupBy("community_id", coalesce("component", "node")).count()
    sizes = components.groupBy("community_id").agg(
        F.sum("count").alias("size"), F.count("*").alias("num_pieces")
    )

    endpoints = symmetrize_pairs(links, "a_community_id", "b_community_id").toDF(
        "community_id", "other"
    )
    degree_sum = F.count("*")
    cut_size = count_if(col("community_id") != col("other"))
    cut_metrics = endpoints.groupBy("community_id").agg(
        expr("count_if(community_id = other) DIV 2 AS inner_links"),
        cut_size.alias("boundary_links"),
        try_divide(cut_size, least(degree_sum, 2 * num_links - degree_sum)).alias(
            "conductance"
        ),
    )
    return sizes.join(cut_metrics, "community_id")


def bridge_vertices(graph: Graph, communities: DataFrame) -> DataFrame:
    """Return vertices with neighbors in multiple communities. These connect topics in multi-hop answers.

    `participation` is the probability that two random neighbors are in different communities (Guimera and Amaral, 2005).
    """
    neighbor_communities = skew_join(
        graph.adjacency(),
        communities.selectExpr("node AS neighbor", "community_id"),
        "neighbor",
    )
    counts = neighbor_communities.groupBy("node", "community_id").count()
    neighbor_stats = counts.groupBy("node").agg(
        F.sum("count").alias("neighbors"),
        F.count("*").alias("num_communities"),
        (1 - F.sum(col("count") ** 2) / F.sum("count") ** 2).alias("participation"),
    )
    return communities.join(neighbor_stats.filter("num_communities > 1"), "node").drop(
        "node"
    )


def split_large_communities(
    graph: Graph,
    communities: DataFrame,
    max_size: int = MAX_COMMUNITY_SIZE,
    louvain: Louvain = Louvain(),
) -> DataFrame:
    """Recluster each oversized community and add `subcommunity`, numbered from 0 per community by descending size.

    Unlike raising the resolution, this leaves communities of up to `max_size` members intact, as subcommunity 0.
    """
    oversized = community_sizes(filter_assigned_vertices(communities)).filter(
        col("size") > max_size
    )
    links = _label_links_with_communities(
        graph, skew_join(communities, oversized, "community_id", "left_semi")
    )
    internal_links = links.filter("a_community_id = b_community_id").selectExpr(
        "a_community_id AS scope", "a", "b"
    )
    members = communities.join(
        louvain.run_per_scope(internal_links).toDF("node", "part"), "node", "left"
    )
    members = stage(members.fillna({"part": -1}))
    subcommunity_sizes = members.groupBy("community_id", "part").count()
    subcommunity_ids = number_rows_per_group(
        subcommunity_sizes, "community_id", [desc("count"), "part"], "subcommunity"
    )
    return skew_join(members, subcommunity_ids, ["community_id", "part"]).drop(
        "part", "count"
    )


def sample_communities(
    communities: DataFrame,
    count: int = SAMPLED_COMMUNITIES,
    members: int = SAMPLED_MEMBERS,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Sample communities and member names for manual review, returning (rank, community_id, size, members).

    Communities are ranked by their minimum member hash. This weights the sample by size, so the many tiny
    communities do not displace those that contain most of the graph.
    """
    hashed = filter_assigned_vertices(communities).withColumn(
        "draw", salted_node_hash("node", "sample", seed)
    )
    min_hashes = hashed.groupBy("community_id").agg(
        F.count("*").alias("size"), F.min("draw").alias("draw")
    )
    sample = stage(top_rows(min_hashes, [col("draw")], count).drop("draw"))
    named_members = skew_join(
        hashed.filter("name IS NOT NULL"), sample, "community_id", "left_semi"
    )
    sampled_members = top_per_group(
        named_members, "community_id", [col("draw")], members
    )
    names = sampled_members.groupBy("community_id").agg(
        collect_ranked_list("name").alias("members")
    )
    return sample.join(names, "community_id", "left").selectExpr(
        *sample.columns, "nvl(members, array()) AS members"
    )
