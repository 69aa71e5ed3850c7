"""Personalized PageRank for a batch of questions, with a guaranteed error bound.

Propagating each question's random walks forward would repeat the work around every popular entity, and pruning small
probabilities along the way would lose mass that disperses and later reconverges. Instead, a vertex's scores are
computed from those of its successors, pruning negligible entries at each step (Sarlos et al., 2006). Averaging never
amplifies the pruning error, so the bound holds on any graph. Since a vertex's scores sum to at most 1, it retains at
most `steps / max_error` entries.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, collect_list, count, expr, lit, struct

from knotwork.functions.scores import stable_sum
from knotwork.graph import Graph
from knotwork.operators.pagerank import (
    ITERATIONS_PER_STAGE,
    RESET_PROBABILITY,
    transition_probabilities,
)
from knotwork.operators.relational import number_rows, skew_join
from knotwork.sources.staging import discard, stage, stage_and_measure, temporary_stages

STEPS = 10
MIN_SCORE = 0.02
MAX_ERROR = 0.0049

# Target edges per salt bucket (`lane`). Hubs are salted because each incoming edge is joined to all of their scores.
LANE_EDGES = 2000

# Target number of edges whose scores are aggregated by one task.
EDGES_PER_TASK = 40_000

# A vertex with more out-neighbors than this is too large for a single task.
MAX_TASK_FANOUT = 1_000_000


def personalized_pagerank(
    anchors: DataFrame,
    graph: Graph,
    reset_probability: float = RESET_PROBABILITY,
    steps: int = STEPS,
    min_score: float = MIN_SCORE,
    max_error: float = MAX_ERROR,
) -> DataFrame:
    """(question_id, entity_id, score): where walks of up to `steps` steps from a question's anchors spend their time.

    `anchors` has one (question_id, node) row for each vertex that a question names. Every vertex whose true score
    reaches `min_score` is reported, at most `max_error` too low.
    """
    with temporary_stages() as keep:
        visits = _compute_visit_scores(
            graph,
            anchors.select("node").distinct(),
            reset_probability,
            steps,
            max_error / steps,
        )
        anchors_with_counts = skew_join(
            anchors, anchors.groupBy("question_id").count(), "question_id"
        )
        grouped = skew_join(anchors_with_counts, visits, "node").groupBy(
            "question_id", "seen"
        )
        scores = grouped.agg(stable_sum("score / count").alias("score")).filter(
            col("score") >= min_score - max_error
        )
        entity_scores = skew_join(
            scores, graph.vertices.selectExpr("node AS seen", "id AS entity_id"), "seen"
        )
        return keep(stage(entity_scores.select("question_id", "entity_id", "score")))


def _compute_visit_scores(
    graph: Graph,
    start_nodes: DataFrame,
    reset_probability: float,
    steps: int,
    step_error: float,
) -> DataFrame:
    """Return (node, seen, score): the score of each vertex visited by walks from each of the `start_nodes`."""
    damping = 1 - reset_probability
    transitions = stage(transition_probabilities(graph.edges, {"share": lit(1.0)}))
    distances = _compute_hop_distances(transitions, start_nodes, steps)
    transitions = stage(
        skew_join(
            transitions, distances.filter(col("distance") < steps), "node", "left_semi"
        )
    )
    nodes = number_rows(_with_salt_counts(distances, transitions), ["node"], "number")
    nodes = nodes.withColumn(
        "number", col("number").cast("int" if graph.num_vertices < 2**31 else "bigint")
    )
    targets = nodes.selectExpr(
        "node AS target", "number AS sender", "lanes AS sender_lanes"
    )
    transitions = skew_join(
        skew_join(transitions, targets, "target"), nodes, "node"
    ).selectExpr(
        "number",
        "lanes",
        "distance",
        "fanout",
        "share",
        "sender",
        "pmod(xxhash64(node), sender_lanes) AS lane",
    )
    transitions, metrics = stage_and_measure(
        transitions, edges=count("*"), copies=F.sum("lanes"), fanout=F.max("fanout")
    )
    partitions = max(
        graph.spark.sparkContext.defaultParallelism,
        math.ceil(metrics["edges"] / EDGES_PER_TASK),
    )
    if metrics["edges"] and (
        metrics["fanout"] > MAX_TASK_FANOUT or metrics["copies"] > 2 * metrics["edges"]
    ):
        partitions = None

    node_cols = "number", "lanes", "distance"
    reset_terms = nodes.selectExpr(
        *node_cols,
        "1D AS weight",
        "array(number) AS seen",
        f"array({reset_probability}D) AS scores",
    )
    visits = _sum_weighted_scores(reset_terms, 0.0, partitions)
    for distance in reversed(range(steps)):
        # Use a sort-merge join: broadcasting the transitions would leave all of a hub's salt buckets in one task.
        messages = visits.withColumnRenamed("number", "sender").hint("merge")
        propagated = transitions.join(messages, ["sender", "lane"]).selectExpr(
            *node_cols, f"{damping}D * share", "seen", "scores"
        )
        terms = reset_terms.union(propagated).filter(f"distance <= {distance}")
        visits = _sum_weighted_scores(terms, step_error, partitions, damping**distance)
        if distance and distance % ITERATIONS_PER_STAGE == 0:
            visits = stage(visits)
    scores = stage(
        visits.filter("lane = 0").selectExpr(
            "number", "inline(arrays_zip(seen, scores)) AS (at, score)"
        )
    )
    scores = skew_join(scores, nodes.select("number", "node"), "number")
    return skew_join(
        scores, nodes.selectExpr("number AS at", "node AS seen"), "at"
    ).select("node", "seen", "score")


def _sum_weighted_scores(
    terms: DataFrame, step_error: float, partitions: int | None, decay: float = 1.0
) -> DataFrame:
    """Return (number, lane, seen, scores): the weighted sum of each node's `terms`, replicated per salt bucket.

    A score is pruned if it is below `step_error` after scaling by `decay`, the fraction of a walk's probability mass
    that can reach the node. The terms are shuffled to each salt bucket as whole arrays, so the sums are already
    partitioned for the next step. For graphs where this would overload a task, set `partitions` to None to aggregate
    individual scores across tasks instead.
    """

    def explode_salts(df: DataFrame) -> DataFrame:
        return df.withColumn("lane", expr("explode(sequence(0L, lanes - 1))")).drop(
            "lanes"
        )

    def aggregate_scores(df: DataFrame, *keys: str) -> DataFrame:
        entries = df.selectExpr(
            *keys, "weight", "inline(arrays_zip(seen, scores)) AS (at, score)"
        )
        sums = entries.groupBy(*keys, "at").agg(
            stable_sum("weight * score").alias("score")
        )
        above_threshold = sums.filter(f"score * {decay}D >= {step_error}D").groupBy(
            *keys
        )
        vectors = above_threshold.agg(
            collect_list(struct("at", "score")).alias("entries")
        )
        return vectors.selectExpr(
            *keys, "entries.at AS seen", "entries.score AS scores"
        )

    if partitions:
        return aggregate_scores(
            explode_salts(terms).repartition(partitions, "number", "lane"),
            "number",
            "lane",
        )
    return explode_salts(aggregate_scores(terms, "number", "lanes"))


def _compute_hop_distances(
    transitions: DataFrame, start_nodes: DataFrame, steps: int
) -> DataFrame:
    """Return (node, distance) for the nodes within `steps` hops of `start_nodes`, using breadth-first search."""
    distances = start_nodes.withColumn("distance", lit(0))
    for step in range(steps):
        neighbors = skew_join(
            transitions, distances.filter(f"distance = {step}"), "node"
        ).select("target", lit(step + 1))
        previous = distances
        updated = (
            distances.union(neighbors)
            .groupBy("node")
            .agg(F.min("distance").alias("distance"))
        )
        distances, metrics = stage_and_measure(updated, furthest=F.max("distance"))
        discard(previous)
        if metrics["furthest"] != step + 1:
            break
    return distances


def _with_salt_counts(nodes: DataFrame, transitions: DataFrame) -> DataFrame:
    """Add `lanes`, the number of salt buckets per node.

    A node's scores propagate back along all its incoming edges, so those edges are split into bounded-size buckets.
    """
    salt_counts = transitions.groupBy(col("target").alias("node")).agg(
        ceil(count("*") / LANE_EDGES).alias("lanes")
    )
    return nodes.join(salt_counts, "node", "left").fillna({"lanes": 1})
