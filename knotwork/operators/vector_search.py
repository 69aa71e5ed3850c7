"""Approximate cosine similarity search with an inverted-file (IVF) index.

Items are assigned to the nearest of a bounded number of centroids, and a query is compared only with items in the
cells likely to contain its neighbours. Cells are selected per query by distance, so more are probed where the data
clusters poorly. Large cells are split into tiles, each a unit of work for one task.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, desc, explode, pandas_udf, xxhash64

from knotwork.functions.similarity import (
    find_top_k_matches,
    find_nearest_cell,
    select_probe_cells,
)
from knotwork.functions.vectors import is_valid_vector, mean_vector, l2_normalize
from knotwork.operators.relational import skew_join, top_per_group
from knotwork.sources.staging import stage, stage_and_count

TARGET_RECALL = 0.97

# This bounds what is collected and broadcast: 65,536 centroids of 32 doubles take 17 MB.
MAX_CELLS = 65_536

TRAINING_PASSES = 2

# The expected number of queries, and of items, in a full tile.
TILE_SIZE = 4096


def normalize_vectors(df: DataFrame, key: str, vector_col: str) -> DataFrame:
    """Drop rows with invalid vectors and return (key, vector) with each vector L2-normalized."""
    return df.where(is_valid_vector(vector_col)).select(
        key, l2_normalize(vector_col).alias("vector")
    )


def nearest_neighbors(
    queries: DataFrame,
    items: DataFrame,
    count: int,
    target_recall: float = TARGET_RECALL,
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Return each query's approximate nearest items as (query key, rank, item key, cosine).

    Both inputs must be in the format returned by `normalize_vectors`. Cosine similarities are exact, and every query
    gets `count` rows if there are that many items.
    """
    output_columns = [queries.columns[0], "rank", items.columns[0], "cosine"]
    schema = f"query {queries.dtypes[0][1]}, item {items.dtypes[0][1]}, cosine double"
    queries, num_queries = stage_and_count(queries.toDF("query", "vector"))
    # Duplicate vectors tie for every query, so only the first `count` of them can ever be returned.
    candidates = top_per_group(
        items.toDF("item", "vector"), "vector", [col("item")], count
    ).drop("rank")
    items, num_items = stage_and_count(candidates)
    if num_queries == 0 or num_items == 0:
        return (
            items.limit(0)
            .selectExpr(f"cast(NULL AS {queries.dtypes[0][1]})", "0", "item", "0D")
            .toDF(*output_columns)
        )

    items = stage(
        items.withColumn(
            "cell", _nearest_centroid(items, _train_centroids(items, num_items))
        )
    )
    query_cells = stage(
        queries.withColumn("cells", _cells_to_probe(items, count, target_recall))
    )
    probes = query_cells.select("query", "vector", explode("cells").alias("cell"))
    matches = _search_tiles(probes, items, count, tile_side, schema)
    top_matches = top_per_group(matches, "query", [desc("cosine"), col("item")], count)
    return top_matches.select("query", "rank", "item", "cosine").toDF(*output_columns)


def _nearest_centroid(items: DataFrame, centroids: np.ndarray) -> Column:
    broadcast_centroids = items.sparkSession.sparkContext.broadcast(centroids)

    @pandas_udf("int")
    def assign_cell(vectors: pd.Series) -> pd.Series:
        return pd.Series(find_nearest_cell(vectors, broadcast_centroids.value))

    return assign_cell("vector")


def _cells_to_probe(items: DataFrame, count: int, target_recall: float) -> Column:
    """Select the cells expected to contain `target_recall` of the `count` items nearest to a query's `vector`."""
    cell_stats = (
        items.groupBy("cell").agg(F.count("*"), mean_vector("vector")).collect()
    )
    broadcast_stats = items.sparkSession.sparkContext.broadcast(
        [np.array(column) for column in zip(*sorted(cell_stats))]
    )

    @pandas_udf("array<int>")
    def select_cells(vectors: pd.Series) -> pd.Series:
        cell_ids, sizes, means = broadcast_stats.value
        return pd.Series(
            [
                cell_ids[indices]
                for indices in select_probe_cells(
                    vectors, means, sizes, count, target_recall
                )
            ]
        )

    return select_cells("vector")


def _train_centroids(items: DataFrame, num_items: int) -> np.ndarray:
    """Run spherical k-means over all items with about sqrt(num_items) cells, seeded from a pseudo-random sample."""
    seed_rows = (
        items.orderBy(xxhash64("item"), "item")
        .limit(min(math.isqrt(num_items), MAX_CELLS))
        .collect()
    )
    centroids = np.unique([row.vector for row in seed_rows], axis=0)
    for _ in range(TRAINING_PASSES):
        cells = items.withColumn("cell", _nearest_centroid(items, centroids)).groupBy(
            "cell"
        )
        for cell, mean in normalize_vectors(
            cells.agg(mean_vector("vector").alias("mean")), "cell", "mean"
        ).collect():
            centroids[cell] = mean
    return centroids


def _search_tiles(
    probes: DataFrame, items: DataFrame, count: int, tile_side: int, schema: str
) -> DataFrame:
    """Return each query's top matches in every tile of the cells it probes."""

    def count_strips(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("cell").agg(ceil(F.count("*") / tile_side).alias(output_col))

    def group_by_tile(df: DataFrame, key_col: str, other_key_col: str) -> DataFrame:
        replicated = skew_join(df, grid, "cell").selectExpr(
            "cell",
            key_col,
            "vector",
            f"pmod(xxhash64({key_col}, cell), {key_col}_strips) AS {key_col}_strip",
            f"explode(sequence(0L, {other_key_col}_strips - 1)) AS {other_key_col}_strip",
        )
        return replicated.groupBy("cell", "query_strip", "item_strip")

    grid = count_strips(probes, "query_strips").join(
        count_strips(items, "item_strips"), "cell"
    )
    tiles = group_by_tile(probes, "query", "item").cogroup(
        group_by_tile(items, "item", "query")
    )
    return tiles.applyInPandas(
        lambda tile_queries, tile_items: find_top_k_matches(
            tile_queries, tile_items, count
        ),
        schema,
    )
