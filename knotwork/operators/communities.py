"""Summaries, quality metrics and id tracking for communities, components and other vertex groupings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from knotwork.functions.scores import ranking_order, stable_sum
from knotwork.graph import Graph
from knotwork.operators.relational import (
    symmetrize_pairs,
    join_endpoints,
    number_rows,
    collect_ranked_list,
    skew_join,
    top_per_group,
)
from knotwork.operators.structure import with_edge_counts
from knotwork.schemas import UNASSIGNED
from knotwork.sources.staging import stage, stage_and_count

NUM_TOP_MEMBERS = 5


def filter_assigned_vertices(vertices: DataFrame) -> DataFrame:
    """Return the rows that are assigned to a community."""
    return vertices.filter(col("community_id") != UNASSIGNED)


def community_sizes(vertices: DataFrame) -> DataFrame:
    """Count the vertices per `community_id`, returning (community_id, size)."""
    return vertices.groupBy("community_id").agg(count("*").alias("size"))


def with_top_members(
    groups: DataFrame,
    scored_vertices: DataFrame,
    key: str,
    top_n: int = NUM_TOP_MEMBERS,
) -> DataFrame:
    """Add `top_members` to each group's row: the names of its top named vertices, by descending PageRank."""
    top_vertices = top_per_group(
        scored_vertices.filter("name IS NOT NULL"),
        key,
        ranking_order("pagerank", "id"),
        top_n,
    )
    names = top_vertices.groupBy(key).agg(
        collect_ranked_list("name").alias("top_members")
    )
    return groups.join(names, key, "left").withColumn(
        "top_members", coalesce("top_members", array())
    )


def summarize_communities(
    enriched_vertices: DataFrame, top_n: int = NUM_TOP_MEMBERS
) -> DataFrame:
    """Return (community_id, size, top_members) per community, treating isolated vertices as one group."""
    return with_top_members(
        community_sizes(enriched_vertices), enriched_vertices, "community_id", top_n
    )


def summarize_components(
    graph: Graph, members: DataFrame, top_n: int = NUM_TOP_MEMBERS
) -> DataFrame:
    """Return the size, edge row count, vertex share and top members per `component_id` of the scored `members`."""
    members = stage(
        with_edge_counts(
            members.select("node", "id", "name", "pagerank", "component_id"),
            graph.edges,
        )
    )
    totals = members.groupBy("component_id").agg(
        count("*").alias("size"),
        F.sum("out_edges").alias("edge_rows"),
        (count("*") / graph.num_vertices).alias("vertex_share"),
    )
    return with_top_members(totals, members, "component_id", top_n)


def compute_modularity_terms(
    graph: Graph, members: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute each group's modularity contribution for several groupings in one pass over the links.

    `members` has one row per node. All `group_cols` must have the same type; null is treated as its own group.
    """
    links, num_links = stage_and_count(graph.links())
    groups = members.select("node", array(*group_cols).alias("groups"))
    links = join_endpoints(links, groups)
    endpoints = symmetrize_pairs(links, "a_groups", "b_groups").selectExpr(
        "posexplode(node)", "neighbor"
    )
    combined = endpoints.selectExpr(
        "pos", "col", "false AS is_vertex", "col <=> neighbor[pos] AS is_inner"
    ).union(groups.selectExpr("posexplode(groups)", "true", "false"))
    terms = combined.groupBy("pos", "col").agg(
        expr("count_if(is_vertex) AS num_vertices"),
        expr("count_if(is_inner) DIV 2 AS inner_links"),
        expr("count_if(NOT is_vertex) AS degree_sum"),
    )
    contribution = (
        try_divide("inner_links", lit(num_links))
        - try_divide("degree_sum", lit(2 * num_links)) ** 2
    )
    return terms.select(
        lit(list(group_cols))[col("pos")].alias("grouped_by"),
        col("col").alias("group_name"),
        "num_vertices",
        "inner_links",
        "degree_sum",
        contribution.alias("contribution"),
    )


def compute_community_statistics(graph: Graph, communities: DataFrame) -> DataFrame:
    """Return a single row with the community count, size statistics and modularity."""
    terms = compute_modularity_terms(graph, communities, ["community_id"])
    is_community = col("group_name") != UNASSIGNED
    size = when(is_community, col("num_vertices"))
    return terms.agg(
        coalesce(F.sum(size), lit(0)).alias("assigned_vertices"),
        coalesce(F.sum(when(~is_community, col("num_vertices"))), lit(0)).alias(
            "unassigned_vertices"
        ),
        count(size).alias("num_communities"),
        F.max(size).alias("largest_size"),
        F.min(size).alias("smallest_size"),
        min_by("group_name", when(is_community, struct(-size, "group_name"))).alias(
            "largest_community_id"
        ),
        (F.max(size) / F.sum(size)).alias("largest_share"),
        stable_sum(f"if(group_name = {UNASSIGNED}, NULL, contribution)").alias(
            "modularity"
        ),
    )


def compute_topic_purity(members: DataFrame) -> DataFrame:
    """Return each community's most frequent topic and its share of labeled members, omitting unlabeled communities."""
    counts = filter_assigned_vertices(members).groupBy("community_id", "topic").count()
    labeled_count = when(col("topic").isNotNull(), col("count"))
    purity = counts.groupBy("community_id").agg(
        F.sum("count").alias("size"),
        F.sum(labeled_count).alias("num_labelled"),
        min_by(
            "topic", when(labeled_count.isNotNull(), struct(-labeled_count, "topic"))
        ).alias("main_topic"),
        (F.max(labeled_count) / F.sum(labeled_count)).alias("purity"),
    )
    return purity.filter("num_labelled > 0")


def preserve_community_ids(vertices: DataFrame) -> DataFrame:
    """Renumber the new communities in (id, old_community_id, community_id) to keep ids stable across runs.

    A new community inherits an old one's id when each is the other's largest overlap, with ties broken by the
    smallest vertex id in the overlap. Unmatched communities get sequential ids after the highest old id.
    """
    overlaps = stage(
        vertices.groupBy("old_community_id", "community_id").agg(
            count("*").alias("shared"), F.min("id").alias("id")
        )
    )
    assigned_overlaps = filter_assigned_vertices(overlaps).filter(
        col("old_community_id") != UNASSIGNED
    )
    sort_key = struct(-col("shared"), "id")
    successors = assigned_overlaps.groupBy("old_community_id").agg(
        min_by("community_id", sort_key).alias("community_id")
    )
    predecessors = assigned_overlaps.groupBy("community_id").agg(
        min_by("old_community_id", sort_key).alias("old_community_id")
    )
    inherited_ids = stage(
        predecessors.join(successors, ["community_id", "old_community_id"]).toDF(
            "community_id", "stable_id"
        )
    )

    next_id = overlaps.agg(
        coalesce(F.max("old_community_id"), lit(UNASSIGNED)) + 1
    ).first()[0]
    unmatched = (
        filter_assigned_vertices(overlaps)
        .select("community_id")
        .distinct()
        .join(inherited_ids, "community_id", "left_anti")
    )
    new_ids = number_rows(unmatched, ["community_id"], "stable_id").withColumn(
        "stable_id", col("stable_id") + next_id
    )
    renumbered = skew_join(
        vertices, inherited_ids.unionByName(new_ids), "community_id", "left"
    )
    return renumbered.withColumn(
        "community_id", coalesce("stable_id", lit(UNASSIGNED))
    ).drop("stable_id")
