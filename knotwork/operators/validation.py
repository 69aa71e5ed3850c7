"""Data quality checks and reports for raw vertex and edge tables."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    isnotnull,
    isnull,
    lit,
    sort_array,
    when,
)

from knotwork.functions.text import entity_id
from knotwork.graph import (
    Graph,
    distinct_facts,
    deduplicate_vertices,
    aggregate_vertices_by_id,
    hash_node_id,
    with_endpoint_nodes,
    with_endpoint_values,
    resolve_node_collisions,
)
from knotwork.operators.relational import skew_join
from knotwork.schemas import EDGE_COLUMNS, SOURCE_EXTRACTED, SOURCE_SEED, VERTEX_COLUMNS
from knotwork.sources.staging import stage

# Checks whose violations affect which rows are included in the graph.
KEY_CHECKS = ("null_id", "repeated_id", "null_end", "dangling")

# A relation counts as single-valued when at least this fraction of its curated subjects have exactly one object.
SINGLE_VALUED_THRESHOLD = 0.9


class InvalidDataError(ValueError):
    """Raised when a table or file violates a validation rule that the job enforces."""


class CheckedGraph(NamedTuple):
    """A graph and the violation counts of its input rows for a subset of the `KEY_CHECKS`."""

    graph: Graph
    defects: dict[str, int]


def require_string_columns(
    df: DataFrame, table_name: str, columns: Sequence[str]
) -> None:
    """Raise `InvalidDataError` listing any `columns` that are missing or not of string type."""
    dtypes = dict(df.dtypes)
    errors = [
        f"{column} is {dtypes.get(column, 'missing')}"
        for column in columns
        if dtypes.get(column) != "string"
    ]
    if errors:
        raise InvalidDataError(
            f"The {table_name} table needs string columns, but {', '.join(errors)}"
        )


def with_endpoint_flags(
    edges: DataFrame, vertices: DataFrame, attributes: Sequence[str] = ()
) -> DataFrame:
    """Add `src_known` and `dst_known`, and flag edges with a null or unknown endpoint as `dangling`.

    The same joins add both endpoints' `attributes` from the output of `deduplicate_vertices`.
    """
    ids = deduplicate_vertices(vertices.select("id", *attributes)).withColumn(
        "known", lit(True)
    )
    flagged_edges = with_endpoint_values(
        edges, ids, "known", "left", attributes
    ).fillna(False, ["src_known", "dst_known"])
    return flagged_edges.withColumn("dangling", ~(col("src_known") & col("dst_known")))


def count_occurrences(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct values of `columns`, with the row count of each as `copies`."""
    return df.groupBy(*columns).agg(count("*").alias("copies"))


def _summarize_checks(
    grouped: DataFrame, violations: Mapping[str, Column]
) -> DataFrame:
    def sum_or_zero(row_count: Column) -> Column:
        return coalesce(F.sum(row_count), lit(0))

    totals = grouped.agg(
        sum_or_zero(col("copies")).alias("checked_rows"),
        *(sum_or_zero(row_count).alias(name) for name, row_count in violations.items()),
    )
    report = totals.unpivot(
        "checked_rows", list(violations), "check_name", "violations"
    )
    return report.selectExpr(
        "check_name", "checked_rows", "violations", "violations = 0 AS passed"
    )


def check_graph_tables(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Run the ten input checks and return (check_name, checked_rows, violations, passed) for each."""
    require_string_columns(vertices, "vertices", VERTEX_COLUMNS)
    require_string_columns(edges, "edges", EDGE_COLUMNS)
    copies = col("copies")
    id_counts = vertices.groupBy("id").agg(
        count("*").alias("copies"),
        count("name").alias("names"),
        count("type").alias("types"),
    )
    vertex_checks = {
        "null_id": when(isnull("id"), copies),
        "repeated_id": when(isnotnull("id"), copies - 1),
        "null_name": copies - col("names"),
        "null_type": copies - col("types"),
    }
    edge_checks = {
        "null_end": when(isnull("src") | isnull("dst"), copies),
        "dangling": when(col("dangling"), copies),
        "self_loop": when(col("src") == col("dst"), copies),
        "repeated_edge": copies - 1,
        "null_relation": when(isnull("relation"), copies),
        "unknown_source": when(
            col("source").isin(SOURCE_SEED, SOURCE_EXTRACTED), 0
        ).otherwise(copies),
    }
    distinct_edges = with_endpoint_flags(
        count_occurrences(edges, EDGE_COLUMNS), vertices
    )
    return _summarize_checks(id_counts, vertex_checks).union(
        _summarize_checks(distinct_edges, edge_checks)
    )


def build_checked_graph(vertices: DataFrame, edges: DataFrame) -> CheckedGraph:
    """Build a graph as `Graph.from_tables` does, counting null and duplicate vertex ids in the same pass."""
    vertices_by_id = aggregate_vertices_by_id(
        vertices, count("*").alias("_copies")
    ).withColumn("node", hash_node_id("id"))
    staged_vertices, counts = _stage_complete_rows(
        vertices_by_id,
        required=["id"],
        columns=[*vertices.columns, "node"],
        null_id="sum(if(id IS NULL, _copies, 0))",
        repeated_id="sum(if(id IS NULL, 0, _copies - 1))",
        vertices="count(id)",
    )
    staged_vertices = resolve_node_collisions(staged_vertices)
    num_vertices = counts.pop("vertices")
    return CheckedGraph(
        Graph(
            staged_vertices, with_endpoint_nodes(edges, staged_vertices), num_vertices
        ),
        counts,
    )


def build_checked_topology(graph: Graph, edges: DataFrame) -> CheckedGraph:
    """Build the `topology` of `edges` over the graph's vertices, counting null and dangling endpoints in one pass."""
    flagged_edges = edges.selectExpr(
        "src", "dst", "src IS NULL OR dst IS NULL AS null_end"
    )
    staged_edges, counts = _stage_complete_rows(
        with_endpoint_nodes(flagged_edges, graph.vertices, "left"),
        required=["src_node", "dst_node"],
        columns=["src_node", "dst_node"],
        null_end="count_if(null_end)",
        dangling="count_if(src_node IS NULL OR dst_node IS NULL)",
    )
    return CheckedGraph(replace(graph, edges=staged_edges), counts)


def _stage_complete_rows(
    df: DataFrame, required: Sequence[str], columns: Sequence[str], **metrics: str
) -> tuple[DataFrame, dict[str, int]]:
    """Stage `columns` for the rows with no nulls in `required`, and evaluate `metrics` over all rows.

    Incomplete rows are only dropped just before the write, because metrics observed before a shuffle would overcount
    whenever tasks are retried after an executor is lost.
    """
    observation = Observation()
    observed = df.observe(
        observation, *(F.expr(expr).alias(name) for name, expr in metrics.items())
    )
    staged = stage(observed.dropna(subset=required).select(*columns))
    return staged, {name: observation.get[name] or 0 for name in metrics}


def require_valid_keys(violations: Mapping[str, int]) -> None:
    """Raise `InvalidDataError` if any of the `KEY_CHECKS` has violations."""
    if failed_checks := [
        f"{name}: {violations[name]}" for name in KEY_CHECKS if violations[name]
    ]:
        raise InvalidDataError(
            f"The graph has rows that break its key rules ({', '.join(failed_checks)})"
        )


def dangling_edges(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the distinct edges with a null or unknown endpoint, with the `missing_end` and number of `copies`."""
    dangling = with_endpoint_flags(edges, vertices).filter("dangling")
    missing_end = (
        when(col("src_known"), "dst").when(col("dst_known"), "src").otherwise("both")
    )
    return count_occurrences(
        dangling.withColumn("missing_end", missing_end), [*EDGE_COLUMNS, "missing_end"]
    )


def repeated_vertex_ids(vertices: DataFrame) -> DataFrame:
    """Return duplicate vertex ids with their distinct names and types and whether their rows conflict."""
    row_counts = count_occurrences(vertices.filter("id IS NOT NULL"), VERTEX_COLUMNS)
    id_stats = row_counts.groupBy("id").agg(
        F.sum("copies").alias("copies"),
        sort_array(collect_set("name")).alias("names"),
        sort_array(collect_set("type")).alias("types"),
        (count("*") > 1).alias("conflicting"),
    )
    return id_stats.filter("copies > 1")


def parallel_edges_and_loops(edges: DataFrame) -> DataFrame:
    """Return the (src, dst) pairs that are self-loops or have more than one edge row."""
    row_counts = count_occurrences(edges.dropna(subset=["src", "dst"]), EDGE_COLUMNS)
    pair_stats = row_counts.groupBy("src", "dst").agg(
        (col("src") == col("dst")).alias("is_loop"),
        F.sum("copies").alias("edge_rows"),
        count("*").alias("distinct_rows"),
        sort_array(collect_set("relation")).alias("relations"),
    )
    return pair_stats.filter("is_loop OR edge_rows > 1")


def mismatched_vertex_ids(vertices: DataFrame) -> DataFrame:
    """Return (id, name) pairs whose id is not the hash of the name, and whether another name for that id matches."""
    named_vertices = (
        vertices.select("id", "name")
        .dropna()
        .withColumn("expected_id", entity_id("name"))
    )
    matching = (
        named_vertices.filter("id = expected_id")
        .select("id")
        .distinct()
        .withColumn("has_matching_row", lit(True))
    )
    mismatched = named_vertices.filter("id != expected_id").distinct()
    return skew_join(mismatched, matching, "id", "left").fillna(
        {"has_matching_row": False}
    )


def conflicting_facts(
    edges: DataFrame, min_share: float = SINGLE_VALUED_THRESHOLD
) -> DataFrame:
    """Return extracted facts of single-valued relations whose object differs from the subject's only curated one.

    `single_share` is the fraction of the relation's curated subjects that have exactly one object.
    """
    curated, extracted = (
        distinct_facts(edges.filter(col("source") == source))
        for source in (SOURCE_SEED, SOURCE_EXTRACTED)
    )
    subjects = curated.groupBy("src", "relation").agg(
        when(count("*") == 1, F.min("dst")).alias("curated_dst")
    )
    relations = subjects.groupBy("relation").agg(
        (count("curated_dst") / count("*")).alias("single_share")
    )
    conflicts = skew_join(extracted, subjects, ["src", "relation"]).filter(
        "dst != curated_dst"
    )
    return skew_join(
        conflicts, relations.filter(col("single_share") >= min_share), "relation"
    )
