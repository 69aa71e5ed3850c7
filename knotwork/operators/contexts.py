"""Formatting of graph facts as prompt-ready question contexts and community reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    sort_array,
    struct,
)

from knotwork.functions.scores import ranking_order, round_score
from knotwork.graph import join_by_id, with_endpoint_nodes
from knotwork.operators.communities import filter_assigned_vertices
from knotwork.operators.relational import (
    join_endpoints,
    number_rows,
    collect_ranked_list,
    skew_join,
    top_per_group,
)
from knotwork.operators.retrieval import ANCHOR, recall_entities
from knotwork.schemas import NODE_ENDPOINTS, NODE_FACT_COLUMNS
from knotwork.sources.staging import stage

MAX_REPORT_FACTS = 10


def _index_entities(entities: DataFrame) -> DataFrame:
    """Add a compact `node` index in id order to the materialized `entities`, and fill null names with the id."""
    return number_rows(
        entities.withColumn("name", coalesce("name", "id")), ["id"], "node"
    )


def _format_facts(facts: DataFrame, entities: DataFrame) -> DataFrame:
    """Add endpoint ids, their summed PageRank `score` and a text `line`. `entities` comes from `_index_entities`."""
    return join_endpoints(
        facts, entities.select("node", "id", "name", "pagerank"), NODE_ENDPOINTS
    ).selectExpr(
        *facts.columns,
        "src_node_id AS src",
        "dst_node_id AS dst",
        "src_node_pagerank + dst_node_pagerank AS score",
        "concat_ws(' | ', src_node_name, relation, dst_node_name) AS line",
    )


def find_facts_among_members(
    members: DataFrame, edges: DataFrame, scored_vertices: DataFrame
) -> DataFrame:
    """Return (question_id, src, relation, dst, score, line) for facts with both endpoints in a question's `members`.

    Facts are joined on their lower-degree endpoint and then filtered on the other, to avoid fan-out on hubs.
    Until formatting, endpoints are represented by `src_node` and `dst_node`, which sort in the same order as the ids.
    """
    entities = scored_vertices.select("id", "name", "pagerank")
    entities = _index_entities(
        join_by_id(entities, members.select("id").distinct(), how="left_semi")
    )
    members = stage(join_by_id(members, entities).select("question_id", "node"))
    facts = stage(
        with_endpoint_nodes(edges.dropna(subset="relation"), entities)
        .select(*NODE_FACT_COLUMNS)
        .distinct()
    )
    degrees = (
        facts.select(explode(array(*NODE_ENDPOINTS)).alias("node"))
        .groupBy("node")
        .count()
    )
    keyed_facts = join_endpoints(facts, degrees, NODE_ENDPOINTS).selectExpr(
        *facts.columns,
        "if(src_node_count <= dst_node_count, src_node, dst_node) AS node",
        "if(src_node_count <= dst_node_count, dst_node, src_node) AS other",
    )
    candidate_facts = skew_join(members, keyed_facts, "node")
    matched_facts = skew_join(
        candidate_facts,
        members.withColumnRenamed("node", "other"),
        ["question_id", "other"],
        "left_semi",
    )
    return _format_facts(matched_facts.drop("node", "other"), entities)


def build_contexts(
    questions: DataFrame,
    lookup: DataFrame,
    candidates: DataFrame,
    edges: DataFrame,
    enriched_vertices: DataFrame,
) -> DataFrame:
    """Build one context row per question from its anchors, top candidates, community peers and the facts among them."""
    members = stage(recall_entities(questions, lookup, candidates, enriched_vertices))
    entities = members.groupBy("question_id").agg(
        count_if(col("origin") == ANCHOR).alias("num_anchors"),
        sort_array(collect_list("id")).alias("entity_ids"),
    )
    sorted_facts = sort_array(
        collect_list(struct(-round_score("score"), *NODE_FACT_COLUMNS, "line"))
    )
    facts = (
        find_facts_among_members(members.drop("origin"), edges, enriched_vertices)
        .groupBy("question_id")
        .agg(
            count("*").alias("num_facts"),
            array_join(sorted_facts["line"], "\n").alias("context"),
        )
    )
    contexts = (
        questions.select("question_id")
        .join(entities, "question_id", "left")
        .join(facts, "question_id", "left")
    )
    contexts = contexts.withColumn("entity_ids", coalesce("entity_ids", array()))
    return contexts.fillna({"num_anchors": 0, "num_facts": 0, "context": ""})


def build_community_reports(
    summary: DataFrame,
    edges: DataFrame,
    enriched_vertices: DataFrame,
    max_facts: int = MAX_REPORT_FACTS,
) -> DataFrame:
    """Add a `report` to each community summary, listing its top `max_facts` internal facts by score, one per line."""
    entities = _index_entities(
        filter_assigned_vertices(enriched_vertices).select(
            "id", "name", "pagerank", "community_id"
        )
    )
    facts = with_endpoint_nodes(
        edges.dropna(subset="relation"),
        entities,
        attributes=["pagerank", "community_id"],
    )
    internal_facts = facts.filter("src_community_id = dst_community_id").selectExpr(
        "src_community_id AS community_id",
        *NODE_FACT_COLUMNS,
        "src_pagerank + dst_pagerank AS score",
    )
    top_facts = top_per_group(
        internal_facts.distinct(),
        "community_id",
        ranking_order("score", *NODE_FACT_COLUMNS),
        max_facts,
    )
    top_facts = _format_facts(top_facts.drop("score"), entities)
    reports = top_facts.groupBy("community_id").agg(
        array_join(collect_ranked_list("line"), "\n").alias("report")
    )
    return (
        filter_assigned_vertices(summary)
        .join(reports, "community_id", "left")
        .fillna({"report": ""})
    )
