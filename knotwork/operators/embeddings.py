"""Vertex and community embeddings computed from graph structure, member embeddings or text."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    collect_list,
    count,
    explode,
    expr,
    log1p,
    map_from_entries,
    struct,
)

from knotwork.functions.scores import stable_sum
from knotwork.functions.text import words
from knotwork.functions.vectors import DIMENSIONS, mean_vector, l2_normalize
from knotwork.graph import Graph
from knotwork.operators.communities import filter_assigned_vertices
from knotwork.operators.relational import skew_join
from knotwork.operators.vector_search import normalize_vectors
from knotwork.sources.staging import discard, stage, stage_and_count, temporary_stages

SEED = 42
SMOOTHING_STEPS = 3
MIN_WEIGHT = 0.25

TEXT_DIMENSIONS = 256
SLOTS_PER_WORD = 4

# Coordinates sent to neighbours are quantized to multiples of 1 / _SCALE, so sums are exact and order-independent.
_SCALE = 2**24


def embed_vertices(
    graph: Graph, steps: int = SMOOTHING_STEPS, seed: int = SEED
) -> DataFrame:
    """Return (id, embedding) for each vertex linked to another, using random projection (Chen et al., 2019).

    Each vertex starts with a pseudo-random vector that is iteratively smoothed with its neighbours' vectors and
    L2-normalized. Vertices are weighted by 1 / sqrt(degree), which prevents a hub from over-smoothing its neighbours.
    The weight is floored at `MIN_WEIGHT` so that a hub stays close to its neighbours regardless of graph size.
    """
    dim_cols = [f"x{i}" for i in range(DIMENSIONS)]
    with temporary_stages() as keep:
        adjacency = stage(graph.adjacency())
        weights = stage(
            adjacency.groupBy("node").agg(
                expr(f"greatest(1 / sqrt(count(*)), {MIN_WEIGHT}D) AS weight")
            )
        )
        adjacency_with_loops = adjacency.union(weights.select("node", "node"))
        init_exprs = (
            f"xxhash64({seed}, {i}, node) / pow(2, 63) AS {dim}"
            for i, dim in enumerate(dim_cols)
        )
        vectors = weights.selectExpr("node", "weight", *init_exprs)
        norm_expr = f"sqrt({' + '.join(f'{dim} * {dim}' for dim in dim_cols)})"
        for _ in range(steps):
            scaled = vectors.selectExpr(
                "*", f"{_SCALE} * weight / {norm_expr} AS factor"
            )
            quantized_exprs = (f"rint({dim} * factor) AS {dim}" for dim in dim_cols)
            messages = scaled.selectExpr("node AS neighbor", "weight", *quantized_exprs)
            self_weight = expr("max(weight) FILTER (WHERE node = neighbor) AS weight")
            messages_by_node = skew_join(
                adjacency_with_loops, messages, "neighbor"
            ).groupBy("node")
            smoothed = messages_by_node.agg(
                self_weight, *(expr(f"sum({dim}) AS {dim}") for dim in dim_cols)
            )
            previous, vectors = vectors, stage(smoothed)
            discard(previous)
        embedding = (
            l2_normalize(array(*dim_cols)).cast("array<float>").alias("embedding")
        )
        return keep(stage(graph.vertices.join(vectors, "node").select("id", embedding)))


def compute_community_centroids(
    communities: DataFrame, entity_vectors: DataFrame
) -> DataFrame:
    """Return (community_id, size, num_vectors, centroid), averaging the members' valid, L2-normalized embeddings."""
    vectors = normalize_vectors(entity_vectors, "entity_id", "embedding").toDF(
        "id", "vector"
    )
    members = (
        filter_assigned_vertices(communities)
        .join(vectors, "id", "left")
        .groupBy("community_id")
    )
    centroids = members.agg(
        count("*").alias("size"),
        count("vector").alias("num_vectors"),
        mean_vector("vector").alias("centroid"),
    )
    return centroids.filter("num_vectors > 0")


def compute_idf(texts: DataFrame) -> DataFrame:
    """Return (word, idf) with the inverse document frequency of each word in the `text` column."""
    documents, num_documents = stage_and_count(
        texts.select(array_distinct(words(col("text"))).alias("words"))
    )
    occurrences = documents.select(explode("words").alias("word"))
    return occurrences.groupBy("word").agg(
        log1p(num_documents / count("*")).alias("idf")
    )


def embed_texts(
    texts: DataFrame,
    key: str,
    idf_weights: DataFrame,
    dimensions: int = TEXT_DIMENSIONS,
) -> DataFrame:
    """Add an L2-normalized `embedding` for each `text`, or null if none of its words are in the vocabulary.

    Signed feature hashing maps each word's TF-IDF weight to a few slots (Weinberger et al., 2009). Texts embedded with
    the same `idf_weights` share a vector space, so a question can be compared with the community summaries.
    """
    weighted = skew_join(
        texts.select(key, explode(words(col("text"))).alias("word")),
        idf_weights,
        "word",
    )
    hashes = ", ".join(f"xxhash64({salt}, word)" for salt in range(SLOTS_PER_WORD))
    slots = (
        weighted.selectExpr(key, "idf", f"explode(array({hashes})) AS hash")
        .groupBy(key, expr(f"int(pmod(hash, {dimensions})) AS slot"))
        .agg(stable_sum("if(hash < 0, -idf, idf)").alias("value"))
    )
    sparse = slots.groupBy(key).agg(
        map_from_entries(collect_list(struct("slot", "value"))).alias("slots")
    )
    dense = expr(
        f"transform(sequence(0, {dimensions - 1}), slot -> coalesce(slots[slot], 0D))"
    )
    return texts.join(
        sparse.select(key, l2_normalize(dense).cast("array<float>").alias("embedding")),
        key,
        "left",
    )


def embed_summaries(summary: DataFrame) -> DataFrame:
    """Return (community_id, size, text, embedding), where the text lists the community's top members."""
    texts = filter_assigned_vertices(summary).select(
        "community_id", "size", array_join("top_members", "; ").alias("text")
    )
    return embed_texts(texts, "community_id", compute_idf(texts))
