"""PageRank reports for score attribution and graph pruning."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit, try_divide, when

from knotwork.functions.scores import ranking_order, round_score, stable_sum
from knotwork.graph import Graph
from knotwork.operators.pagerank import PageRank, transition_probabilities
from knotwork.operators.relational import skew_join, top_per_group, top_rows
from knotwork.schemas import (
    SOURCE_EXTRACTED,
    FACT_COLUMNS,
    NODE_FACT_COLUMNS,
    SOURCE_SEED,
)
from knotwork.sources.staging import stage

TOP_COUNT = 100
TOP_CONTRIBUTORS = 5
UNCURATED_WEIGHT = 0.5
CORE_THRESHOLD = 0.5


def top_vertices(scored: DataFrame, top_k: int = TOP_COUNT) -> DataFrame:
    """Return the `top_k` highest-scoring vertices in order, with their `rank`."""
    return top_rows(scored, ranking_order("pagerank", "id"), top_k)


def _has_source(source: str) -> Column:
    return col("source").eqNullSafe(source)


def scores_by_source(graph: Graph) -> DataFrame:
    """Compute PageRank separately over curated and extracted edges, along with the extracted-to-curated ratio."""
    weights = {
        "pagerank_seed": _has_source(SOURCE_SEED),
        "pagerank_extracted": _has_source(SOURCE_EXTRACTED),
    }
    scored = PageRank(graph, weights=weights).run()
    return scored.selectExpr(
        "id", *weights, "pagerank_extracted / pagerank_seed AS extracted_ratio"
    )


def source_weighted_scores(
    graph: Graph, uncurated_weight: float = UNCURATED_WEIGHT
) -> DataFrame:
    """Compute PageRank with weight 1 for curated edges and `uncurated_weight` for all others."""
    return PageRank(
        graph,
        weights={
            "pagerank": when(_has_source(SOURCE_SEED), 1.0).otherwise(uncurated_weight)
        },
    ).run()


def confidence_weighted_scores(graph: Graph, confidences: DataFrame) -> DataFrame:
    """Compute unweighted PageRank and `pagerank_trusted`, which weights uncurated edges by their fact's `confidence`.

    `confidences` has at most one row per (src, relation, dst), or per (src_node, relation, dst_node) if it has the
    graph's node numbers, which avoids shuffling the ids. Missing confidences default to the mean.
    """
    mean = try_divide(stable_sum("confidence"), count("confidence"))
    default_confidence = confidences.agg(coalesce(mean, lit(UNCURATED_WEIGHT))).first()[
        0
    ]
    join_keys = (
        NODE_FACT_COLUMNS
        if set(NODE_FACT_COLUMNS) <= set(confidences.columns)
        else FACT_COLUMNS
    )
    edges = skew_join(
        graph.edges, confidences.select(*join_keys, "confidence"), join_keys, "left"
    )
    edge_weight = when(_has_source(SOURCE_SEED), 1.0).otherwise(
        coalesce("confidence", lit(default_confidence))
    )
    weights = {"pagerank": lit(1.0), "pagerank_trusted": edge_weight}
    return (
        PageRank(replace(graph, edges=edges), weights=weights)
        .run()
        .select("id", *weights)
    )


def self_loop_effect(graph: Graph) -> DataFrame:
    """Return each vertex that has a self-loop, its `loop_rows`, and its PageRank with and without all self-loops."""
    is_loop = col("src_node") == col("dst_node")
    weights = {"pagerank": lit(1.0), "pagerank_no_loops": ~is_loop}
    loops = (
        graph.edges.filter(is_loop)
        .groupBy(col("src_node").alias("node"))
        .agg(count("*").alias("loop_rows"))
    )
    return (
        PageRank(graph, weights=weights)
        .run()
        .join(loops, "node")
        .select("id", "loop_rows", *weights)
    )


def sources_of_top_vertices(
    graph: Graph, scored: DataFrame, top_k: int = TOP_COUNT
) -> DataFrame:
    """Return the top vertices with their incoming edge row counts by source and the fraction that is extracted."""
    top_nodes = stage(top_vertices(scored, top_k))
    source_filters = {
        "seed_edges": _has_source(SOURCE_SEED),
        "extracted_edges": _has_source(SOURCE_EXTRACTED),
        "other_edges": ~_has_source(SOURCE_SEED) & ~_has_source(SOURCE_EXTRACTED),
    }
    incoming = skew_join(
        graph.edges.selectExpr("dst_node AS node", "source"),
        top_nodes,
        "node",
        "left_semi",
    )
    counts = incoming.groupBy("node").agg(
        *(
            count_if(condition).alias(name)
            for name, condition in source_filters.items()
        ),
        (count_if(_has_source(SOURCE_EXTRACTED)) / count("*")).alias("extracted_share"),
    )
    report = top_nodes.join(counts, "node", "left").fillna(0, list(source_filters))
    return report.select(
        "rank", "id", "name", "pagerank", *source_filters, "extracted_share"
    )


def contributors_of_top_vertices(
    graph: Graph,
    scored: DataFrame,
    top_k: int = TOP_COUNT,
    num_contributors: int = TOP_CONTRIBUTORS,
) -> DataFrame:
    """Return the largest PageRank contributors to each top vertex, with their share of its total inflow."""
    top_nodes = stage(top_vertices(scored, top_k).selectExpr("node AS target", "id"))
    transitions = skew_join(
        transition_probabilities(graph.edges, {"share": lit(1.0)}), top_nodes, "target"
    )
    contributors = scored.selectExpr(
        "node", "id AS contributor_id", "name AS contributor_name", "pagerank"
    )
    flows = stage(
        skew_join(transitions, contributors, "node").withColumn(
            "flow", col("pagerank") * col("share")
        )
    )
    totals = flows.groupBy("id").agg(stable_sum("flow").alias("inflow"))
    top_contributors = top_per_group(
        flows, "id", ranking_order("flow", "contributor_id"), num_contributors
    )
    return top_contributors.join(totals, "id").selectExpr(
        "id",
        "rank",
        "contributor_id",
        "contributor_name",
        "flow / inflow AS inflow_share",
    )


def core_graph(
    graph: Graph, scored: DataFrame, threshold: float = CORE_THRESHOLD
) -> Graph:
    """Return the subgraph induced by the vertices whose rounded PageRank is at least `threshold`."""
    return graph.induced(scored.filter(round_score("pagerank") >= threshold))
