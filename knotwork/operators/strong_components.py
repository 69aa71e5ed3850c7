"""Compute strongly connected components by alternating two reductions of the directed graph.

Contraction removes nodes with at most one predecessor or successor while preserving reachability between the rest.
It shrinks chains and cycles geometrically. When it stalls on a denser core, min-label propagation (Yan et al., 2014)
extracts whole components and partitions the remaining graph.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    expr,
    isnotnull,
    max_by,
    min_by,
    struct,
    when,
)

from knotwork.graph import Graph
from knotwork.operators.components import salted_node_hash, assign_component_ids
from knotwork.operators.relational import join_endpoints, skew_join
from knotwork.sources.staging import (
    discard,
    stage,
    stage_and_count,
    stage_and_measure,
    temporary_stages,
)

# Contraction has stalled when more than this fraction of the arcs remains.
STALL_RATIO = 0.8

_ARC_ENDPOINTS = ("tail", "head")


def strongly_connected_components(graph: Graph) -> DataFrame:
    """Return the vertices with the `component_id` and `component_size` of their strongly connected component."""
    with temporary_stages() as keep:
        pairs = graph.edges.selectExpr("src_node AS tail", "dst_node AS head")
        arcs, num_arcs = stage_and_count(pairs.filter("tail != head").distinct())
        labels = keep(_label_by_reduction(arcs, num_arcs, level=0))
    return assign_component_ids(graph.vertices, labels)


def _label_by_reduction(arcs: DataFrame, num_arcs: int, level: int) -> DataFrame:
    """Return (node, component) rows, labelling each component with one of its nodes. Omitted nodes are singletons."""
    if num_arcs == 0:
        return arcs.limit(0).toDF("node", "component")
    reduced, shortcuts = _contract_nodes(arcs, level)
    reduced, num_reduced_arcs = stage_and_count(reduced)
    resolved_labels = None
    if num_reduced_arcs > STALL_RATIO * num_arcs:
        reduced, resolved_labels = _split_by_min_labels(reduced, level)
        reduced, num_reduced_arcs = stage_and_count(reduced)
    labels = _label_by_reduction(reduced, num_reduced_arcs, level + 1)
    if resolved_labels is not None:
        labels = labels.unionByName(resolved_labels)
    return stage(labels.unionByName(_label_contracted_nodes(shortcuts, labels)))


def _min_degrees(arcs: DataFrame) -> DataFrame:
    """Return (node, width), where `width` is the smaller of the node's in-degree and out-degree."""
    endpoints = arcs.selectExpr("stack(2, tail, false, head, true) AS (node, entering)")
    return endpoints.groupBy("node").agg(
        expr("least(count_if(entering), count_if(NOT entering)) AS width")
    )


def _contract_nodes(arcs: DataFrame, level: int) -> tuple[DataFrame, DataFrame]:
    """Drop source and sink nodes, then contract an independent set of nodes with in-degree or out-degree 1.

    Returns the new arcs and the (tail, node, head) shortcuts that became arcs. A contracted node has a single arc on
    one side, so there are fewer shortcuts than the arcs they replace.
    """
    min_degrees = stage(_min_degrees(arcs).filter("width > 0"))
    trimmed_arcs = stage(join_endpoints(arcs, min_degrees, _ARC_ENDPOINTS))
    higher_hash_node = when(
        salted_node_hash("tail", level) > salted_node_hash("head", level), col("tail")
    ).otherwise(col("head"))
    deferred = (
        trimmed_arcs.filter("tail_width = 1 AND head_width = 1")
        .select(higher_hash_node.alias("node"))
        .distinct()
    )
    contracted = (
        min_degrees.filter("width = 1")
        .join(deferred, "node", "left_anti")
        .selectExpr("node", "true AS bypassed")
    )
    flagged_arcs = stage(
        join_endpoints(
            trimmed_arcs.select(*_ARC_ENDPOINTS), contracted, _ARC_ENDPOINTS, "left"
        ).fillna(False)
    )
    shortcuts = skew_join(
        flagged_arcs.filter("head_bypassed").selectExpr("tail", "head AS node"),
        flagged_arcs.filter("tail_bypassed").selectExpr("tail AS node", "head"),
        "node",
    )
    unchanged_arcs = flagged_arcs.filter("NOT (tail_bypassed OR head_bypassed)").select(
        *_ARC_ENDPOINTS
    )
    return (
        unchanged_arcs.union(shortcuts.select(*_ARC_ENDPOINTS))
        .filter("tail != head")
        .distinct(),
        shortcuts,
    )


def _label_contracted_nodes(shortcuts: DataFrame, labels: DataFrame) -> DataFrame:
    """Assign each contracted node to the component, if any, that contains both a predecessor and a successor."""
    labelled = join_endpoints(shortcuts, labels, _ARC_ENDPOINTS, "left")
    same_component = labelled.filter(
        "coalesce(tail_component, tail) = coalesce(head_component, head)"
    )
    return same_component.selectExpr(
        "node", "coalesce(tail_component, tail) AS component"
    ).distinct()


def _split_by_min_labels(arcs: DataFrame, level: int) -> tuple[DataFrame, DataFrame]:
    """Partition nodes by minimum ancestor and descendant label, and return the unresolved arcs and resolved labels.

    A node whose two labels match belongs to that label's component. All members of a component share the same label
    pair, so arcs between different pairs cannot be on a cycle.
    """
    with temporary_stages() as keep:
        label_pairs = keep(_propagate_min_labels(arcs, level)).select(
            "node", "above", "below"
        )
    labelled_arcs = join_endpoints(
        arcs, label_pairs.filter("above != below"), _ARC_ENDPOINTS
    )
    unresolved_arcs = labelled_arcs.filter(
        "tail_above = head_above AND tail_below = head_below"
    ).select(*_ARC_ENDPOINTS)
    return unresolved_arcs, label_pairs.filter("above = below").selectExpr(
        "node", "above AS component"
    )


def _propagate_min_labels(arcs: DataFrame, level: int) -> DataFrame:
    """Return a staged table of each node's minimum ancestor (`above`) and descendant (`below`), itself included."""
    nodes, metrics = stage_and_measure(
        _min_degrees(arcs), widest=max_by("node", struct("width", "node"))
    )
    pivot = metrics["widest"]

    def min_label(label: str) -> Column:
        """Take the minimum by hash, pivot first. It is likely in the giant component, which then resolves at once."""
        return min_by(
            label,
            when(col(label) == pivot, -(2**63)).when(
                isnotnull(label), salted_node_hash(label, level)
            ),
        )

    state = nodes.selectExpr(
        "node",
        "node AS above",
        "node AS below",
        "node AS was_above",
        "node AS was_below",
    )
    active_nodes = state
    is_changed = expr("above != was_above OR below != was_below")
    while True:
        current_labels = state.selectExpr(
            "node", "above", "below", "above AS was_above", "below AS was_below"
        )
        candidates = current_labels.unionByName(
            _build_label_messages(arcs, state, active_nodes), allowMissingColumns=True
        )
        new_labels = candidates.groupBy("node").agg(
            min_label("above"),
            min_label("below"),
            F.max("was_above"),
            F.max("was_below"),
        )
        previous_state = state
        state, metrics = stage_and_measure(
            new_labels.toDF(*state.columns), changed=bool_or(is_changed)
        )
        discard(previous_state)
        if not metrics["changed"]:
            return state
        active_nodes = state.filter(is_changed)


def _build_label_messages(
    arcs: DataFrame, state: DataFrame, active_nodes: DataFrame
) -> DataFrame:
    """Build (node, above, below) messages, each carrying one ancestor or descendant label to a node.

    The `active_nodes` send their labels to their neighbours. Two pointer-jumping rules cover long paths in a
    logarithmic number of iterations: a node fetches its ancestor's ancestor, and sends its new ancestor to its
    previous descendant. Both rules apply symmetrically to descendant labels.
    """

    def gather_labels(recipients: DataFrame, senders: DataFrame) -> DataFrame:
        messages = skew_join(
            recipients, senders.withColumnRenamed("node", "speaker"), "speaker"
        )
        return messages.selectExpr(
            "node",
            "if(is_above, above, NULL) AS above",
            "if(is_above, NULL, below) AS below",
        )

    neighbors = arcs.selectExpr(
        "stack(2, head, tail, true, tail, head, false) AS (node, speaker, is_above)"
    )
    label_pointers = state.selectExpr(
        "node", "stack(2, above, true, below, false) AS (speaker, is_above)"
    )
    label_updates = active_nodes.selectExpr(
        "stack(2, was_below, above, NULL, was_above, NULL, below)"
    )
    return (
        gather_labels(neighbors, active_nodes)
        .union(gather_labels(label_pointers, state))
        .union(label_updates)
    )
