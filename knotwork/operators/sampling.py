"""Deterministic vertex sampling with exact sample sizes."""

import math
from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, shiftright, xxhash64

from knotwork.graph import Graph
from knotwork.operators.relational import number_rows
from knotwork.schemas import EDGE_ENDPOINTS

SEED = 42
FRACTIONS = (0.25, 0.5, 1.0)

# Number of leading hash bits that determine the histogram bin.
HISTOGRAM_BITS = 10


class VertexSampler:
    """Samples vertices by ordering them by a seeded hash of their ids and taking a prefix.

    A sample therefore depends only on the seed, the fraction and the set of ids, and contains every smaller sample. A
    histogram of the hashes locates the bin containing the cutoff, and only that bin is sorted. Membership then depends
    only on the id, so edges that include their endpoint ids are filtered without a join.
    """

    def __init__(self, graph: Graph, seed: int = SEED):
        self._graph = graph
        self._seed = seed
        self._bin = shiftright(self._hash("id"), 64 - HISTOGRAM_BITS)
        self._histogram = sorted(graph.vertices.groupBy(self._bin).count().collect())

    def sample(self, fraction: float) -> Graph:
        """Return the subgraph induced by a sample of exactly `floor(fraction * num_vertices)` vertices."""
        if not 0 <= fraction <= 1:
            raise ValueError(f"The fraction must be between 0 and 1, not {fraction}")
        vertices = self._graph.vertices
        size = math.floor(fraction * self._graph.num_vertices)
        if size == self._graph.num_vertices:
            return self._graph
        bins, counts = zip(*self._histogram)
        offsets = list(accumulate(counts, initial=0))
        bin_index = bisect_right(offsets, size) - 1
        cutoff_bin = number_rows(
            vertices.select("id").filter(self._bin == bins[bin_index]),
            [self._hash("id"), "id"],
            "position",
        )
        cutoff_hash, cutoff_id = (
            cutoff_bin.filter(col("position") == size - offsets[bin_index])
            .select(self._hash("id"), "id")
            .first()
        )

        def is_sampled(column: str) -> Column:
            return (self._hash(column) < cutoff_hash) | (
                (self._hash(column) == cutoff_hash) & (col(column) < cutoff_id)
            )

        vertices = vertices.filter(is_sampled("id"))
        edges = self._graph.edges
        if not set(EDGE_ENDPOINTS) <= set(edges.columns):
            return self._graph.induced(vertices)
        return Graph(
            vertices, edges.filter(is_sampled("src") & is_sampled("dst")), size
        )

    def _hash(self, column: str) -> Column:
        return xxhash64(lit(self._seed), column)
