"""Rank and expand a question's retrieval context using graph scores and communities.

A question's anchors are the vertices that its mentions resolve to. Many questions mention the same hub, so results
that depend only on an anchor are reduced to their top rows before being joined to the questions.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    explode,
    expr,
    lit,
    log1p,
    struct,
    try_divide,
    when,
)

from knotwork.functions.scores import ranking_order, stable_sum
from knotwork.functions.vectors import is_finite
from knotwork.graph import join_by_id
from knotwork.operators.aliases import (
    distinct_alias_pairs,
    extract_question_mentions,
    join_aliases_to_vertices,
)
from knotwork.operators.communities import filter_assigned_vertices
from knotwork.operators.relational import (
    number_rows_per_group,
    collect_ranked_list,
    skew_join,
    top_per_group,
)
from knotwork.schemas import FACT_COLUMNS
from knotwork.sources.staging import stage

TOP_CANDIDATES = 10
TOP_FACTS = 20
COMMUNITY_PEERS = 5
SIMILARITY_WEIGHT = 0.7
RECALL_DEPTH = 3

# Origins of a retrieved entity, in order of precedence when several apply. This is also their sort order.
ANCHOR = "anchor"
CANDIDATE = "candidate"
COMMUNITY = "community"


def find_anchors(
    questions: DataFrame, lookup: DataFrame, vertices: DataFrame
) -> DataFrame:
    """Pair each `question_id` with every distinct row of `vertices` that exactly matches one of its mentions."""
    mentions = extract_question_mentions(questions)
    matched_aliases = skew_join(
        lookup, mentions.select("raw_name").distinct(), "raw_name", "left_semi"
    )
    resolved = skew_join(
        mentions,
        join_by_id(distinct_alias_pairs(matched_aliases), vertices),
        "raw_name",
    )
    return resolved.drop("raw_name").distinct()


def candidate_pairs(candidates: DataFrame, vertices: DataFrame) -> DataFrame:
    """Deduplicate candidates by (question_id, entity_id) and add their vertex columns.

    Each pair keeps its highest finite `similarity` and is `relevant` if any of its rows is.
    """
    similarity = col("similarity")
    pairs = candidates.groupBy("question_id", "entity_id").agg(
        F.max(when(is_finite(similarity), similarity)).alias("similarity"),
        bool_or("relevant").alias("relevant"),
    )
    return join_by_id(pairs, vertices, "entity_id")


def rank_by_importance(
    candidates: DataFrame, scored: DataFrame, top_k: int = TOP_CANDIDATES
) -> DataFrame:
    """Return each question's `top_k` candidates by PageRank."""
    ranked = top_per_group(
        candidate_pairs(candidates, scored),
        "question_id",
        ranking_order("pagerank", "entity_id"),
        top_k,
    )
    return ranked.select("question_id", "rank", "entity_id", "name", "pagerank")


def with_fused_score(
    candidates: DataFrame, scored: DataFrame, similarity_weight: float
) -> DataFrame:
    """Return the candidate pairs with a non-null similarity, adding `fused_score`.

    The score is a weighted average of similarity and log PageRank, the latter normalized by the graph's maximum.
    """
    max_pagerank = scored.agg(F.max("pagerank")).first()[0] or 1.0
    importance = log1p("pagerank") / math.log1p(max_pagerank)
    fused_score = (
        similarity_weight * col("similarity") + (1 - similarity_weight) * importance
    )
    return (
        candidate_pairs(candidates, scored)
        .filter("similarity IS NOT NULL")
        .withColumn("fused_score", fused_score)
    )


def rank_by_fusion(
    candidates: DataFrame,
    scored: DataFrame,
    top_k: int = TOP_CANDIDATES,
    similarity_weight: float = SIMILARITY_WEIGHT,
) -> DataFrame:
    """Return each question's `top_k` candidates by the fused similarity and PageRank score."""
    fused = with_fused_score(candidates, scored, similarity_weight)
    ranked = top_per_group(
        fused, "question_id", ranking_order("fused_score", "entity_id"), top_k
    )
    return ranked.select(
        "question_id", "rank", "entity_id", "similarity", "pagerank", "fused_score"
    )


def ranking_quality(
    candidates: DataFrame,
    scored: DataFrame,
    similarity_weight: float = SIMILARITY_WEIGHT,
) -> DataFrame:
    """Compute mean reciprocal rank and recall of the labeled candidates ranked by similarity, PageRank and fusion."""
    methods = {
        "similarity": "similarity",
        "pagerank": "pagerank",
        "fusion": "fused_score",
    }
    labeled = with_fused_score(candidates, scored, similarity_weight).filter(
        "relevant IS NOT NULL"
    )
    scores = labeled.unpivot(
        ["question_id", "entity_id", "relevant"],
        [col(column).alias(method) for method, column in methods.items()],
        "method",
        "score",
    )
    ranked = number_rows_per_group(
        stage(scores),
        ["method", "question_id"],
        ranking_order("score", "entity_id"),
        "ahead",
    )
    question_metrics = (
        ranked.filter("relevant")
        .groupBy("method", "question_id")
        .agg(
            (1 / (F.min("ahead") + 1)).alias("reciprocal_rank"),
            avg((col("ahead") < RECALL_DEPTH).cast("double")).alias("recall"),
        )
    )
    all_methods = scored.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(methods))).alias("method")
    )

    def mean(column: str) -> Column:
        return try_divide(stable_sum(column), count(column))

    return (
        question_metrics.unionByName(all_methods, allowMissingColumns=True)
        .groupBy("method")
        .agg(
            count("recall").alias("num_questions"),
            mean("reciprocal_rank").alias("mrr"),
            mean("recall").alias(f"recall_at_{RECALL_DEPTH}"),
        )
    )


def rank_facts(
    questions: DataFrame,
    lookup: DataFrame,
    edges: DataFrame,
    scored: DataFrame,
    top_k: int = TOP_FACTS,
) -> DataFrame:
    """Return each question's `top_k` facts incident to an anchor, ranked by the summed PageRank of their endpoints.

    The limit is applied per vertex, then per name and finally per question; pruning early does not change the result.
    """
    order_by = ranking_order("edge_score", *FACT_COLUMNS)
    mentions = extract_question_mentions(questions)
    matched_aliases = skew_join(
        lookup, mentions.select("raw_name").distinct(), "raw_name", "left_semi"
    )
    resolved = stage(
        join_aliases_to_vertices(matched_aliases, scored.select("id", "pagerank"))
    )
    endpoints = (
        edges.select(*FACT_COLUMNS)
        .dropna()
        .selectExpr("*", "stack(2, src, dst, dst, src) AS (id, other)")
    )
    incident_edges = skew_join(
        endpoints, resolved.drop("raw_name").distinct(), "id"
    ).distinct()
    facts = skew_join(
        incident_edges,
        scored.selectExpr("id AS other", "pagerank AS other_pagerank"),
        "other",
    ).selectExpr("id", *FACT_COLUMNS, "pagerank + other_pagerank AS edge_score")
    top_per_vertex = top_per_group(facts, "id", order_by, top_k).drop("rank")
    name_facts = (
        skew_join(resolved.drop("pagerank"), top_per_vertex, "id").drop("id").distinct()
    )
    top_per_name = top_per_group(name_facts, "raw_name", order_by, top_k).drop("rank")
    question_facts = (
        skew_join(mentions, top_per_name, "raw_name").drop("raw_name").distinct()
    )
    ranked = top_per_group(question_facts, "question_id", order_by, top_k)
    return ranked.select("question_id", "rank", *FACT_COLUMNS, "edge_score")


def recall_community_peers(
    anchors: DataFrame, enriched: DataFrame, top_k: int = COMMUNITY_PEERS
) -> DataFrame:
    """For each question and anchor, return the `top_k` other members of the anchor's community by PageRank."""
    # Keep one extra member in case the anchor itself is among the top members.
    top_members = top_per_group(
        filter_assigned_vertices(enriched),
        "community_id",
        ranking_order("pagerank", "id"),
        top_k + 1,
    )
    member_lists = top_members.groupBy("community_id").agg(
        collect_ranked_list(struct("id", "pagerank")).alias("leaders")
    )
    peers = skew_join(
        filter_assigned_vertices(anchors), member_lists, "community_id"
    ).selectExpr(
        "*",
        f"posexplode(slice(filter(leaders, leader -> leader.id != id), 1, {top_k})) AS (ahead, peer)",
    )
    return peers.selectExpr(
        "question_id",
        "id AS anchor_id",
        "ahead + 1 AS rank",
        "peer.id AS entity_id",
        "community_id",
        "peer.pagerank",
    )


def recall_entities(
    questions: DataFrame, lookup: DataFrame, candidates: DataFrame, enriched: DataFrame
) -> DataFrame:
    """Return (question_id, id, origin) for each question's anchors, top candidates and anchors' community peers."""
    anchors = stage(
        find_anchors(questions, lookup, enriched.select("id", "community_id"))
    )
    candidates = skew_join(
        candidates, questions.select("question_id"), "question_id", "left_semi"
    )
    return (
        anchors.select("question_id", "id", lit(ANCHOR).alias("origin"))
        .union(
            rank_by_fusion(candidates, enriched).select(
                "question_id", "entity_id", lit(CANDIDATE)
            )
        )
        .union(
            recall_community_peers(anchors, enriched).select(
                "question_id", "entity_id", lit(COMMUNITY)
            )
        )
        .groupBy("question_id", "id")
        .agg(F.min("origin").alias("origin"))
    )


def retrieve_entities(
    questions: DataFrame, lookup: DataFrame, candidates: DataFrame, enriched: DataFrame
) -> DataFrame:
    """Return the output of `recall_entities` with the enriched columns, ranked by PageRank within each question."""
    recalled = join_by_id(
        recall_entities(questions, lookup, candidates, enriched), enriched
    )
    return number_rows_per_group(
        recalled, "question_id", ranking_order("pagerank", "id"), "ahead"
    ).selectExpr(
        "question_id",
        "id AS entity_id",
        "origin",
        "int(ahead + 1) AS rank",
        "name",
        "pagerank",
        "community_id",
    )


def mark_community_candidates(
    candidates: DataFrame,
    questions: DataFrame,
    lookup: DataFrame,
    communities: DataFrame,
) -> DataFrame:
    """Return the candidate pairs, with `keep` set for anchors and for entities in the same community as an anchor.

    Candidates are checked against their question's mentions to avoid expanding an ambiguous name for every question.
    """
    resolved = join_aliases_to_vertices(
        lookup, communities.select("id", "community_id")
    )
    anchors = resolved.selectExpr("raw_name", "id AS entity_id", "true AS is_anchor")
    anchor_communities = (
        filter_assigned_vertices(resolved)
        .selectExpr("raw_name", "community_id", "true AS is_near")
        .distinct()
    )
    joined = skew_join(
        candidate_pairs(candidates, communities),
        extract_question_mentions(questions),
        "question_id",
        "left",
    )
    joined = skew_join(joined, anchors, ["raw_name", "entity_id"], "left")
    joined = skew_join(
        joined, anchor_communities, ["raw_name", "community_id"], "left"
    ).fillna(False, ["is_anchor", "is_near"])
    flagged = joined.groupBy(
        "question_id", "entity_id", "similarity", "community_id"
    ).agg(
        expr("any(is_anchor) AS is_anchor"), expr("any(is_anchor OR is_near) AS keep")
    )
    return flagged.select(
        "question_id", "entity_id", "similarity", "is_anchor", "community_id", "keep"
    )
