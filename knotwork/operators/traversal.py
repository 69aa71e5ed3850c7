"""Multi-hop retrieval around each question's anchors that avoids expanding hubs once per question.

`anchors` is a staged table with one (question_id, node, id) row for each vertex that a question mentions. Both searches
first number the vertices in result order, so they only need to compare and shuffle that row number (`place`).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    when,
)

from knotwork.functions.scores import ranking_order
from knotwork.graph import Graph
from knotwork.operators.relational import (
    symmetrize_pairs,
    join_endpoints,
    number_rows,
    skew_join,
    top_per_group,
)
from knotwork.sources.staging import stage, stage_and_count

NEARBY_ENTITIES = 20

# Shortlist length multiplier for each retry when excluding a question's anchors leaves too few results.
SHORTLIST_GROWTH_FACTOR = 4


def recall_two_hops(
    anchors: DataFrame, graph: Graph, scores: DataFrame, count: int = NEARBY_ENTITIES
) -> DataFrame:
    """Return each question's top `count` vertices by PageRank within two undirected hops of its anchors.

    Each vertex propagates only a shortlist of its top neighbours. Anchors are excluded from the results, so questions
    whose anchors fill too much of the shortlist are retried with a longer one.
    """
    ranked = number_rows(
        scores.select("node", "id", "pagerank"),
        ranking_order("pagerank", "id"),
        "place",
    )
    adjacency = stage(
        skew_join(
            graph.adjacency(),
            ranked.selectExpr("node AS neighbor", "place"),
            "neighbor",
        )
    )
    starts = skew_join(
        anchors.select("question_id", "node"), ranked.select("node", "place"), "node"
    )
    starts, num_pending = stage_and_count(starts)
    results = starts.limit(0).selectExpr("question_id", "place", "0 AS hops")
    length = 2 * count
    while num_pending:
        candidates = _shortlisted_nearby(starts, adjacency, length).groupBy(
            "question_id", "place"
        )
        shortlist = top_per_group(
            candidates.agg(F.min("hops").alias("hops")),
            "question_id",
            [col("place")],
            length,
        )
        shortlist = stage(shortlist.join(starts, ["question_id", "place"], "left"))
        needs_retry = (F.count("*") == length) & (count_if(isnull("node")) < count)
        retry_questions = (
            shortlist.groupBy("question_id")
            .agg(needs_retry.alias("is_crowded"))
            .filter("is_crowded")
        )
        completed = shortlist.filter("node IS NULL").join(
            retry_questions, "question_id", "left_anti"
        )
        results = results.union(completed.select(results.columns))
        length = length * SHORTLIST_GROWTH_FACTOR
        starts, num_pending = stage_and_count(
            skew_join(starts, retry_questions, "question_id", "left_semi")
        )
    top_results = top_per_group(results, "question_id", [col("place")], count)
    return skew_join(top_results, ranked, "place").selectExpr(
        "question_id", "rank", "id AS entity_id", "hops", "pagerank"
    )


def _shortlisted_nearby(
    starts: DataFrame, adjacency: DataFrame, length: int
) -> DataFrame:
    """Return (question_id, place, hops) for the top `length` vertices within two hops of each anchor.

    Pruning early is lossless: a vertex in the top k of a union of neighbourhoods is also in the top k of its own.
    """

    def top_per_node(df: DataFrame) -> DataFrame:
        return top_per_group(df, "node", [col("place")], length)

    first_hop = skew_join(
        adjacency, starts.select("node").distinct(), "node", "left_semi"
    )
    frontier = first_hop.selectExpr("neighbor AS node").distinct()
    frontier_neighbors = top_per_node(
        skew_join(adjacency, frontier, "node", "left_semi")
    ).selectExpr("node AS neighbor", "place")
    second_hop = skew_join(first_hop.drop("place"), frontier_neighbors, "neighbor")
    candidates = first_hop.selectExpr("node", "place", "1 AS hops").union(
        second_hop.selectExpr("node", "place", "2")
    )
    per_anchor = top_per_node(
        candidates.groupBy("node", "place").agg(F.min("hops").alias("hops"))
    )
    return skew_join(starts.select("question_id", "node"), per_anchor, "node").select(
        "question_id", "place", "hops"
    )


def find_anchor_paths(anchors: DataFrame, graph: Graph) -> DataFrame:
    """Return (question_id, id_a, id_b, hops, path) with the shortest path of up to three hops for each anchor pair.

    Ties are broken lexicographically. Each distinct pair is solved once, always expanding the lower-degree endpoint.
    A hub is only probed for a specific link, unless the other endpoint is also a hub.
    """
    links = stage(graph.links().filter("a != b"))
    degrees = symmetrize_pairs(links).groupBy("node").agg(F.count("*").alias("degree"))
    ranked = number_rows(
        graph.vertices.select("node", "id").join(degrees, "node"), ["id"], "place"
    )
    node_keys = ranked.selectExpr("node", "struct(degree, place) AS point")
    arcs = symmetrize_pairs(join_endpoints(links, node_keys), "a_point", "b_point")
    adjacency = stage(arcs.selectExpr("node.place AS place", "neighbor AS via"))

    endpoints = skew_join(anchors, node_keys, "node", "left").select(
        "question_id", "id", "point"
    )
    anchor_pairs = skew_join(
        endpoints.toDF("question_id", "id_a", "a"),
        endpoints.toDF("question_id", "id_b", "b"),
        "question_id",
    )
    anchor_pairs = stage(anchor_pairs.filter("id_a < id_b"))
    paths = _find_shortest_paths(
        anchor_pairs.select("a", "b").dropna().distinct(), adjacency
    )
    paths = paths.selectExpr(
        "a",
        "b",
        "size(stops) + 1 AS hops",
        "get(stops, 0) AS stop1",
        "get(stops, 1) AS stop2",
    )
    paths = join_endpoints(
        paths, ranked.select("place", "id"), ("stop1", "stop2"), "left"
    )
    path_ids = when(
        isnotnull("hops"), array_compact(array("id_a", "stop1_id", "stop2_id", "id_b"))
    )
    anchor_paths = skew_join(anchor_pairs, paths, ["a", "b"], "left")
    return anchor_paths.select(
        "question_id", "id_a", "id_b", "hops", path_ids.alias("path")
    )


def _find_shortest_paths(pairs: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Return (a, b, stops) for pairs of (degree, place) keys within three hops.

    `stops` holds the `place` of each intermediate vertex.
    """
    direct_links = adjacency.selectExpr("place", "via AS b", "true AS is_link")
    pairs = stage(
        skew_join(
            pairs.withColumn("place", col("a.place")),
            direct_links,
            ["place", "b"],
            "left",
        ).drop("place")
    )
    pairs = _orient_by_degree(pairs, "a", "b")
    common_neighbors = _smallest_common_neighbor(
        pairs.filter("is_link IS NULL"), adjacency
    )
    short_path_stops = expr(
        "CASE WHEN is_link THEN array() WHEN middle IS NOT NULL THEN array(middle) END AS stops"
    )
    pairs = stage(
        pairs.join(common_neighbors, ["near", "far"], "left").select(
            "a", "b", "near", "far", short_path_stops
        )
    )

    # A three-hop path is one hop from the lower-degree endpoint followed by a two-hop path.
    expanded = stage(
        _orient_by_degree(
            _expand_near_endpoint(pairs.filter("stops IS NULL"), adjacency),
            "via",
            "far",
        )
    )
    three_hop_stops = expr(
        "if(a < b, array(via.place, middle), array(middle, via.place))"
    )
    candidate_paths = skew_join(
        expanded, _smallest_common_neighbor(expanded, adjacency), ["near", "far"]
    )
    three_hop_paths = candidate_paths.groupBy("a", "b").agg(
        F.min(three_hop_stops).alias("stops")
    )
    return (
        pairs.filter("stops IS NOT NULL")
        .select("a", "b", "stops")
        .union(three_hop_paths)
    )


def _orient_by_degree(pairs: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Set `near` to the lower-degree endpoint and `far` to the other."""
    return pairs.withColumns(
        {"near": least(left_col, right_col), "far": greatest(left_col, right_col)}
    )


def _expand_near_endpoint(pairs: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Expand each pair to one row per neighbour of its `near` endpoint, adding the neighbour as `via`."""
    return skew_join(
        adjacency, pairs.withColumn("place", col("near.place")), "place"
    ).drop("place")


def _smallest_common_neighbor(pairs: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Return (near, far, middle) for pairs with a common neighbour, where `middle` is the smallest one's `place`."""
    expanded = _expand_near_endpoint(pairs.select("near", "far").distinct(), adjacency)
    common_neighbors = skew_join(
        expanded.selectExpr("near", "far", "via.place AS place", "far.place AS goal"),
        adjacency.selectExpr("place", "via.place AS goal"),
        ["place", "goal"],
        "left_semi",
    )
    return common_neighbors.groupBy("near", "far").agg(F.min("place").alias("middle"))
