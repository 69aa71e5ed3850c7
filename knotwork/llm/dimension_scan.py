"""Top-k inner product search with adaptive dimension sampling (Gao and Long, 2023).

Vectors are normalised, randomly rotated and stored in column blocks. After the rotation, the fraction of a squared
distance in the first `d` of `D` dimensions follows a Beta(d / 2, (D - d) / 2) distribution for any pair of vectors.
After each block, the scan tests the hypothesis that a candidate is close enough to beat the current results, and
prunes it if its partial distance is too large. Candidates that pass all tests are scored exactly.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from knotwork.functions.shipping import register_module_by_value

register_module_by_value(__name__)

# Tolerance for single-precision distances, so that rounding error never prunes a tied candidate.
_ROUNDING_TOLERANCE = 1e-4


def as_matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    """Convert vectors to the rows of a float64 matrix, zero-padded or truncated to `dimensions`."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return np.ascontiguousarray(matrix[:, :dimensions])


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit length, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


@dataclass(frozen=True)
class Shard:
    """Part of an inverted list: ids, original vectors, norms, and rotated unit vectors split into column blocks."""

    ids: np.ndarray
    originals: np.ndarray
    norms: np.ndarray
    blocks: list[np.ndarray]

    SCHEMA = "ids binary, originals binary, norms binary, blocks array<binary>"

    def to_row(self) -> dict:
        serialized = {
            name: getattr(self, name).tobytes()
            for name in ("ids", "originals", "norms")
        }
        return serialized | {"blocks": [block.tobytes() for block in self.blocks]}

    @classmethod
    def from_row(cls, row: dict) -> Self:
        ids = np.frombuffer(row["ids"], np.int64)
        blocks = [
            np.frombuffer(block, np.float32).reshape(len(ids), -1)
            for block in row["blocks"]
        ]
        return cls(
            ids,
            np.frombuffer(row["originals"]).reshape(len(ids), -1),
            np.frombuffer(row["norms"]),
            blocks,
        )


@dataclass(frozen=True)
class DimensionScan:
    """A rotation matrix, its column block boundaries, and the maximum plausible distance fraction at each boundary."""

    rotation: np.ndarray
    block_ends: list[int]
    plausible_shares: list[float]

    @classmethod
    def create(
        cls,
        dimensions: int,
        block_width: int,
        significance: float,
        rng: np.random.Generator,
    ) -> Self:
        """Create a scan in which each test prunes a true neighbour with probability at most `significance`."""
        rotation, _ = np.linalg.qr(rng.standard_normal((dimensions, dimensions)))
        block_ends = list(range(block_width, dimensions, block_width))
        quantiles = [
            _beta_quantile(end / 2, (dimensions - end) / 2, 1 - significance)
            for end in block_ends
        ]
        return cls(rotation, [*block_ends, dimensions], [*quantiles, 1.0])

    def column_blocks(self, matrix: np.ndarray) -> list[np.ndarray]:
        return np.split(
            (normalize_rows(matrix) @ self.rotation).astype(np.float32),
            self.block_ends[:-1],
            axis=1,
        )

    def shard(self, ids: np.ndarray, matrix: np.ndarray) -> Shard:
        return Shard(
            ids, matrix, np.linalg.norm(matrix, axis=1), self.column_blocks(matrix)
        )

    def nearest(
        self,
        shard: Shard,
        queries: Shard,
        min_scores: np.ndarray,
        k: int,
        skip_own: bool,
    ) -> pa.Table:
        """Return each query's top `k` vectors that reach its minimum score, breaking ties by lowest id."""
        results = [
            self._scan(shard, queries, i, min_score, k, skip_own)
            for i, min_score in enumerate(min_scores)
        ]
        ids, scores = map(np.concatenate, zip(*results))
        query_ids = np.repeat(queries.ids, [len(hits) for hits, _ in results])
        return pa.table({"query_id": query_ids, "vec_id": ids, "score": scores})

    def survivors(
        self,
        shard: Shard,
        indices: np.ndarray,
        queries: Shard,
        query_idx: int,
        min_score: float,
    ) -> np.ndarray:
        """Return the candidate `indices` that may reach `min_score` for the query at `query_idx`."""
        # A score is |q| |x| (1 - distance / 2), so each candidate has its own limit on the squared distance.
        limits = 2 - 2 * min_score / (queries.norms[query_idx] * shard.norms[indices])
        partial_dist = 0.0
        for block, query_block, fraction in zip(
            shard.blocks, queries.blocks, self.plausible_shares
        ):
            differences = block.take(indices, axis=0) - query_block[query_idx]
            partial_dist = partial_dist + np.einsum(
                "ij,ij->i", differences, differences
            )
            passed = np.flatnonzero(
                partial_dist <= fraction * limits + _ROUNDING_TOLERANCE
            )
            indices = indices[passed]
            limits = limits[passed]
            partial_dist = partial_dist[passed]
        return indices

    def _scan(
        self,
        shard: Shard,
        queries: Shard,
        query_idx: int,
        min_score: float,
        k: int,
        skip_own: bool,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find one query's top `k`. Without a minimum score, derive one from a small chunk, then grow the chunks."""
        candidates = (
            np.flatnonzero(shard.ids != queries.ids[query_idx])
            if skip_own
            else np.arange(len(shard.ids))
        )
        ids = shard.ids[:0]
        scores = np.empty(0)
        chunk_size = len(candidates) if min_score > -np.inf else 4 * k
        while len(candidates):
            indices = candidates[:chunk_size]
            candidates = candidates[chunk_size:]
            chunk_size = 4 * chunk_size
            if min_score > -np.inf and queries.norms[query_idx] > 0:
                indices = self.survivors(shard, indices, queries, query_idx, min_score)
            exact_scores = (
                shard.originals[indices] * queries.originals[query_idx]
            ).sum(axis=1)
            is_hit = exact_scores >= min_score
            ids = np.concatenate([ids, shard.ids[indices[is_hit]]])
            scores = np.concatenate([scores, exact_scores[is_hit]])
            top_k = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top_k], scores[top_k]
            min_score = scores[-1] if len(top_k) == k else min_score
        return ids, scores


def _beta_quantile(
    a: float, b: float, probability: float, steps: int = 10_000
) -> float:
    """Approximate a Beta(a, b) quantile by numerical integration, rounding up to a whole step."""
    points = (np.arange(steps) + 0.5) / steps
    log_density = (a - 1) * np.log(points) + (b - 1) * np.log1p(-points)
    cumulative = np.cumsum(np.exp(log_density - log_density.max()))
    return float(np.searchsorted(cumulative, probability * cumulative[-1]) + 1) / steps
