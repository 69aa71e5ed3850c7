"""Multi-level Louvain community detection (Blondel et al., 2008) implemented with joins and aggregations.

The standard algorithm moves one node at a time. This implementation updates all nodes in parallel, in two phases:

1. Coarsening: nodes form stars around the neighbours with the highest modularity gain, and each star is contracted
   into a node of the next level. Star centres are fixed, which prevents two nodes from swapping instead of merging.
2. Refinement: nodes of the finer levels inherit their star's community and then move to the best neighbouring
   community, which corrects poor early assignments.

Nodes with the same candidates would all pick the one with a slightly lower degree, making it too large. In both phases,
each node therefore applies its own pseudo-random jitter to the sizes, which distributes such nodes evenly.

A level is a table of links: `(scope, penalty, a, a_degree, b, b_degree, weight)`. A scope is an independent problem,
either the whole graph or a subgraph, and its penalty is `resolution / (2 * links)`. Weights and degrees are integers
and all random choices are derived from node ids, so the result does not depend on row order or partitioning.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr, lit, struct

from knotwork.concurrency import run_concurrently
from knotwork.functions.scores import stable_sum
from knotwork.graph import Graph
from knotwork.operators.components import (
    label_connected_components,
    salted_node_hash,
    assign_component_ids,
)
from knotwork.operators.relational import join_endpoints, number_rows, skew_join
from knotwork.schemas import UNASSIGNED
from knotwork.sources.staging import (
    stage,
    stage_and_count,
    stage_and_measure,
    temporary_stages,
)

SEED = 42

# Coarsening stops once the upper bound on the remaining modularity gain is at or below this threshold.
MIN_HEADROOM = 0.004

# Number of finest levels to refine. Their initial assignments are the least reliable; coarser levels gain little.
REFINED_LEVELS = 3


@dataclass(frozen=True)
class Louvain:
    """Assigns non-isolated vertices to communities, ignoring edge direction and duplicate edges.

    Community ids are consecutive from 0, in descending order of size. A higher `resolution` gives smaller communities.
    """

    seed: int = SEED

    def run(self, graph: Graph, resolution: float = 1.0) -> DataFrame:
        """Return all vertices with their `community_id`, which is -1 for isolated vertices."""
        (assignment,) = self._at_resolutions(graph, [resolution])
        return graph.vertices.join(assignment, "node", "left").fillna(
            {"community_id": UNASSIGNED}
        )

    def run_at_resolutions(
        self, graph: Graph, resolutions: Sequence[float]
    ) -> DataFrame:
        """Return each non-isolated vertex with its community at each `resolution`. Runs share the initial level."""
        assignments = (
            assignment.withColumn("resolution", lit(float(resolution)))
            for resolution, assignment in zip(
                resolutions, self._at_resolutions(graph, resolutions)
            )
        )
        return graph.vertices.join(reduce(DataFrame.union, assignments), "node")

    def run_per_component(self, graph: Graph, resolution: float = 1.0) -> DataFrame:
        """Cluster each connected component independently and return non-isolated vertices with their `component_id`."""
        links = stage(graph.links())
        components = label_connected_components(links)
        assignment = self.run_per_scope(
            skew_join(links, components.toDF("a", "scope"), "a"), resolution
        )
        return assign_component_ids(graph.vertices, components).join(assignment, "node")

    def run_per_scope(self, links: DataFrame, resolution: float = 1.0) -> DataFrame:
        """Return (node, community_id) for distinct (scope, a, b) links. Scopes must be node-disjoint subgraphs."""
        _validate_resolutions([resolution])
        with temporary_stages() as keep:
            links = stage(links)
            scopes = links.groupBy("scope").agg(
                (resolution / (2 * count("*"))).alias("penalty")
            )
            level = stage(skew_join(_build_initial_level(links), scopes, "scope"))
            assignment = keep(
                stage(_revert_low_modularity_splits(level, self._solve(level)))
            )
        return _renumber_communities(assignment)

    def _at_resolutions(
        self, graph: Graph, resolutions: Sequence[float]
    ) -> list[DataFrame]:
        """Return a (node, community_id) DataFrame for each resolution, treating the whole graph as one scope."""
        _validate_resolutions(resolutions)

        def solve(resolution: float) -> DataFrame:
            return self._solve(
                level.withColumns(
                    {
                        "scope": lit(0),
                        "penalty": lit(resolution / max(2 * num_links, 1)),
                    }
                )
            )

        with temporary_stages() as keep:
            level, num_links = stage_and_count(_build_initial_level(graph.links()))
            results = run_concurrently(
                graph.spark, *(partial(solve, resolution) for resolution in resolutions)
            )
            assignments = [keep(result) for result in results]
        return [_renumber_communities(assignment) for assignment in assignments]

    def _solve(self, level: DataFrame, depth: int = 0) -> DataFrame:
        """Recursively compute a level's (node, community) assignment. The result is staged if the level is refined."""
        assignment = stage(_with_community_degrees(self._gather_in_stars(level, depth)))
        max_gain = stable_sum(
            "2 * penalty * greatest(weight - penalty * a_degree * b_degree, 0)"
        )
        contracted, metrics = stage_and_measure(
            _contract_communities(level, assignment), headroom=max_gain
        )
        if (metrics["headroom"] or 0) > MIN_HEADROOM:
            coarse_assignment = self._solve(contracted, depth + 1)
            merged = skew_join(
                assignment,
                coarse_assignment.toDF("community", "parent"),
                "community",
                "left",
            )
            assignment = merged.selectExpr(
                "node", "degree", "penalty", "coalesce(parent, community) AS community"
            )
        if depth >= REFINED_LEVELS:
            return assignment.select("node", "community")
        return stage(
            self._move_nodes(
                level, stage(_with_community_degrees(assignment.drop("total"))), depth
            )
        )

    def _gather_in_stars(self, level: DataFrame, depth: int) -> DataFrame:
        """Assign each node to its best neighbour if it has a higher degree, unless the node is itself a star centre."""
        expected_weight = expr("penalty * degree * neighbor_degree")
        candidate = struct(
            (col("weight") > expected_weight).alias("gains"),
            col("weight")
            - expected_weight * (1 + self._jitter(depth, "node", "neighbor")),
            salted_node_hash("neighbor", self.seed, depth).alias("draw"),
            col("neighbor_degree").alias("degree"),
            col("neighbor").alias("node"),
        )
        agg_exprs = F.max(candidate).alias("best"), salted_node_hash(
            "node", self.seed, depth
        ).alias("draw")
        nodes = (
            _to_directed_arcs(level)
            .groupBy("node", "degree", "penalty")
            .agg(*agg_exprs)
        )
        can_merge = "best.gains AND array(best.degree, best.draw) > array(degree, draw)"
        proposals = nodes.selectExpr(
            "*",
            f"if({can_merge}, best.node, node) AS leader",
            f"if({can_merge}, best.degree, degree) AS leader_degree",
        )
        # Each proposal also emits a row for its leader, pinning the leader to its own community.
        endpoints_expr = (
            "stack(2, node, degree, leader, leader_degree) AS (node, degree)"
        )
        community = expr("if(any(node = leader), node, max(leader)) AS community")
        return (
            proposals.selectExpr(endpoints_expr, "penalty", "leader")
            .groupBy("node", "degree", "penalty")
            .agg(community)
        )

    def _move_nodes(
        self, level: DataFrame, assignment: DataFrame, depth: int
    ) -> DataFrame:
        """Move each node to its best community, or to a singleton if all gains are negative. Return (node, community).

        The jitter discounts the size of a node's current community. When nodes are equally connected to a smaller
        community, only the fraction needed to balance the two moves (Berenbrink et al., 2007).
        """
        columns = ["node", "degree", "penalty", "community", "total"]
        neighbor_communities = skew_join(
            _to_directed_arcs(level),
            assignment.selectExpr("node AS neighbor", "community", "total"),
            "neighbor",
        )
        candidates = (
            neighbor_communities.selectExpr(*columns, "weight", "false AS own")
            .union(assignment.selectExpr(*columns, "0L AS weight", "true AS own"))
            .groupBy(*columns)
            .agg(F.sum("weight").alias("weight"), F.max("own").alias("own"))
            .withColumn("jitter", self._jitter(depth, "node"))
        )
        gain = expr(
            "weight - penalty * degree * if(own, (total - degree) * jitter, total) AS gain"
        )
        best_moves = candidates.groupBy("node").agg(
            F.max(struct(gain, "own", "community")).alias("best")
        )
        return best_moves.selectExpr(
            "node", "if(best.gain < 0, node, best.community) AS community"
        )

    def _jitter(self, depth: int, *node_cols: str) -> Column:
        """Return a deterministic pseudo-random number between 0 and 1."""
        return (
            salted_node_hash(struct(*node_cols), "jitter", self.seed, depth) / 2.0**64
            + 0.5
        )


def _validate_resolutions(resolutions: Sequence[float]) -> None:
    if not resolutions or min(resolutions) <= 0:
        raise ValueError(f"Resolutions must be positive, not {list(resolutions)}")


def _build_initial_level(links: DataFrame) -> DataFrame:
    """Add degrees and weights to distinct links.

    A self-loop adds 2 to its node's degree but has weight 0, since it does not favour any community.
    """
    degrees = (
        links.selectExpr("stack(2, a, b) AS node")
        .groupBy("node")
        .agg(count("*").alias("degree"))
    )
    return join_endpoints(links, degrees).withColumn("weight", expr("bigint(a != b)"))


def _to_directed_arcs(level: DataFrame) -> DataFrame:
    """Expand each undirected link into two directed arcs."""
    return level.selectExpr(
        "stack(2, a, a_degree, b, b_degree, b, b_degree, a, a_degree) AS (node, degree, neighbor, neighbor_degree)",
        "penalty",
        "weight",
    )


def _with_community_degrees(nodes: DataFrame) -> DataFrame:
    """Add `total`, the summed degree of each node's community."""
    return skew_join(
        nodes,
        nodes.groupBy("community").agg(F.sum("degree").alias("total")),
        "community",
    )


def _contract_communities(level: DataFrame, assignment: DataFrame) -> DataFrame:
    """Build the next level from inter-community links. Communities with no external links are final and omitted."""
    cut_links = join_endpoints(
        level, assignment.select("node", "community", "total")
    ).filter("a_community != b_community")
    return cut_links.groupBy(
        "scope",
        "penalty",
        expr("least(a_community, b_community) AS a"),
        expr("if(a_community < b_community, a_total, b_total) AS a_degree"),
        expr("greatest(a_community, b_community) AS b"),
        expr("if(a_community < b_community, b_total, a_total) AS b_degree"),
    ).agg(F.sum("weight").alias("weight"))


def _revert_low_modularity_splits(level: DataFrame, assignment: DataFrame) -> DataFrame:
    """Merge a scope into a single community if that has higher modularity than its current split.

    Conflicting parallel moves can cause such splits in very small scopes. A split loses the weight of the links it
    cuts and saves the penalty on every pair of link endpoints it separates.
    """
    endpoints = join_endpoints(level, assignment).selectExpr(
        "scope",
        "penalty",
        "stack(2, a_community, b_community) AS community",
        "a_community != b_community AS is_cut",
    )
    agg_exprs = count("*").cast("decimal(19, 0)").alias("total"), count_if(
        "is_cut"
    ).alias("cut")
    communities = stage(
        endpoints.groupBy("scope", "penalty", "community").agg(*agg_exprs)
    )
    lowers_modularity = expr(
        "sum(cut) > penalty * (sum(total) * sum(total) - sum(total * total)) AS harmful"
    )
    scopes = (
        communities.groupBy("scope", "penalty")
        .agg(lowers_modularity, F.min("community").alias("whole"))
        .filter("harmful")
    )
    merged = skew_join(communities, scopes.select("scope", "whole"), "scope").select(
        "community", "whole"
    )
    relabelled = skew_join(assignment, merged, "community", "left")
    return relabelled.selectExpr("node", "coalesce(whole, community) AS community")


def _renumber_communities(assignment: DataFrame) -> DataFrame:
    """Return (node, community_id) with consecutive ids from 0, in descending order of community size."""
    ids = number_rows(
        assignment.groupBy("community").count(),
        [desc("count"), "community"],
        "community_id",
    )
    return skew_join(assignment, ids, "community").select("node", "community_id")
