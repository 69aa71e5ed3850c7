"""Compaction of an edge change feed to the latest state per edge.

A state row is an edge with `last_changed_at`, `last_change_id` and `present`. Deleted edges are kept as tombstones so
that an older, late-arriving change cannot restore them.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct, when

from knotwork.graph import Graph, with_endpoint_nodes
from knotwork.operators.relational import null_safe_join
from knotwork.schemas import (
    EDGE_COLUMNS,
    EDGE_ENDPOINTS,
    EDGES,
    NODE_EDGE_COLUMNS,
    NODE_ENDPOINTS,
)
from knotwork.sources.staging import stage

ADD = "add"
EDGE_STATES_SCHEMA = (
    f"{EDGES}, last_changed_at timestamp, last_change_id bigint, present boolean"
)


def has_both_endpoints() -> Column:
    """Return a predicate that is true when both `src` and `dst` are non-null."""
    return isnotnull("src") & isnotnull("dst")


def edge_state_struct() -> Column:
    """Return the edge state as a struct that sorts chronologically, with never-changed states first."""
    return struct("last_changed_at", "last_change_id", "present")


def edges_to_states(edges: DataFrame) -> DataFrame:
    """Convert edges to initial state rows, which are marked present and sort before any change."""
    return edges.filter(has_both_endpoints()).selectExpr(
        *EDGE_COLUMNS,
        "timestamp(NULL) AS last_changed_at",
        "bigint(NULL) AS last_change_id",
        "true AS present",
    )


def changes_to_states(changes: DataFrame) -> DataFrame:
    """Convert changes to state rows. Any operation other than an add is treated as a delete."""
    return changes.filter(has_both_endpoints()).selectExpr(
        *EDGE_COLUMNS,
        "changed_at AS last_changed_at",
        "change_id AS last_change_id",
        f"op = '{ADD}' AS present",
    )


def latest_states(states: DataFrame) -> DataFrame:
    """Return the latest state for each edge, regardless of row order or duplicates."""
    return (
        states.groupBy(*EDGE_COLUMNS)
        .agg(F.max(edge_state_struct()).alias("latest"))
        .select(*EDGE_COLUMNS, "latest.*")
    )


def apply_edge_changes(edges: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the change feed to `edges`. Changed edges get at most one row; unchanged edges keep their duplicates."""
    latest = latest_states(changes_to_states(changes))
    unchanged = null_safe_join(
        edges.select(*EDGE_COLUMNS), latest, EDGE_COLUMNS, "left_anti"
    )
    return unchanged.union(latest.filter("present").select(*EDGE_COLUMNS))


def apply_graph_changes(graph: Graph, changes: DataFrame) -> Graph:
    """Return the graph after `apply_edge_changes`. Edges are matched and returned by node index, without vertex ids."""

    def key_by_node(df: DataFrame) -> DataFrame:
        return df.drop(*EDGE_ENDPOINTS).withColumnsRenamed(
            dict(zip(NODE_ENDPOINTS, EDGE_ENDPOINTS))
        )

    edges = apply_edge_changes(
        key_by_node(graph.edges),
        stage(key_by_node(with_endpoint_nodes(changes, graph.vertices))),
    )
    return replace(graph, edges=edges.toDF(*NODE_EDGE_COLUMNS))


def compute_degree_contributions(edges: DataFrame, weight: str = "1L") -> DataFrame:
    """Return an (id, in_degree, out_degree) row per edge endpoint, weighted by the SQL expression `weight`."""
    return edges.selectExpr(
        f"stack(2, dst, {weight}, 0L, src, 0L, {weight}) AS (id, in_degree, out_degree)"
    )


def degree_changes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the (id, in_degree, out_degree) deltas from merging `incoming` edge states into `stored`."""
    affected = null_safe_join(
        stored, incoming.select(*EDGE_COLUMNS), EDGE_COLUMNS, "left_semi"
    )
    combined = affected.withColumn("is_stored", lit(True)).unionByName(
        incoming, allowMissingColumns=True
    )
    was_present = coalesce(
        F.max(when(col("is_stored"), edge_state_struct()))["present"], lit(False)
    )
    delta = F.max(edge_state_struct())["present"].cast("bigint") - was_present.cast(
        "bigint"
    )
    edge_deltas = (
        combined.groupBy(*EDGE_COLUMNS).agg(delta.alias("step")).filter("step != 0")
    )
    return compute_degree_contributions(edge_deltas, "step")
