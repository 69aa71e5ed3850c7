"""Dense cosine similarity computations for a batch or tile of unit vectors."""

from collections.abc import Iterator

import numpy as np
import pandas as pd

from knotwork.functions.shipping import register_module_by_value

register_module_by_value(__name__)

# Compute similarities for this many rows at a time to bound task memory.
_BATCH_ROWS = 256

_BISECTION_STEPS = 24
_MIN_VARIANCE = 1e-8


def _iter_similarity_batches(
    vectors: pd.Series, targets: np.ndarray
) -> Iterator[np.ndarray]:
    matrix = np.stack(vectors)
    return (
        matrix[start : start + _BATCH_ROWS] @ targets.T
        for start in range(0, len(matrix), _BATCH_ROWS)
    )


def find_nearest_cell(vectors: pd.Series, centroids: np.ndarray) -> np.ndarray:
    """Return the index of the most similar centroid for each vector."""
    return np.concatenate(
        [
            cosines.argmax(axis=1)
            for cosines in _iter_similarity_batches(vectors, centroids)
        ]
    )


def select_probe_cells(
    vectors: pd.Series,
    cell_means: np.ndarray,
    cell_sizes: np.ndarray,
    k: int,
    recall: float,
) -> Iterator[np.ndarray]:
    """For each vector, yield the fewest cells that contain `k` items and are expected to reach the target `recall`.

    Cosine similarities within a cell are centred on the vector's dot product with the cell mean, and their variance
    grows as the norm of that mean shrinks. Assuming they are normally distributed, bisection finds the threshold that
    `k` items exceed, which gives each cell's expected share of the top k.
    """
    stddevs = np.sqrt(
        np.maximum(1 - (cell_means**2).sum(axis=1), _MIN_VARIANCE) / cell_means.shape[1]
    )
    for mean_cosines in _iter_similarity_batches(vectors, cell_means):
        threshold = np.full((len(mean_cosines), 1), -2.0)
        step = 2.0
        for _ in range(_BISECTION_STEPS):
            has_k_items = (
                _estimate_items_above(
                    threshold + step, mean_cosines, stddevs, cell_sizes
                ).sum(axis=1, keepdims=True)
                >= k
            )
            threshold = threshold + step * has_k_items
            step = step / 2
        for expected_counts in _estimate_items_above(
            threshold, mean_cosines, stddevs, cell_sizes
        ):
            order = np.argsort(-expected_counts, kind="stable")
            recall_cutoff = np.searchsorted(
                expected_counts[order].cumsum(), recall * expected_counts.sum()
            )
            yield order[
                : max(recall_cutoff, np.searchsorted(cell_sizes[order].cumsum(), k)) + 1
            ]


def _estimate_items_above(
    threshold: np.ndarray,
    means: np.ndarray,
    stddevs: np.ndarray,
    cell_sizes: np.ndarray,
) -> np.ndarray:
    """Estimate each cell's item count above `threshold`, using Page's (1977) approximation of the normal CDF."""
    z = (means - threshold) / stddevs
    return (
        cell_sizes * (1 + np.tanh(np.sqrt(2 / np.pi) * z * (1 + 0.044715 * z * z))) / 2
    )


def find_top_k_matches(
    queries: pd.DataFrame, items: pd.DataFrame, k: int
) -> pd.DataFrame:
    """Return (query, item, cosine) for each query's `k` most similar items, breaking ties by smallest item."""
    items, chunks = items.sort_values("item"), []
    if queries.empty or items.empty:
        return pd.DataFrame()
    query_vectors = np.stack(queries["vector"])
    item_vectors = np.stack(items["vector"])
    for start in range(0, len(queries), _BATCH_ROWS):
        cosines = query_vectors[start : start + _BATCH_ROWS] @ item_vectors.T
        kth_index = max(len(items) - k, 0)
        threshold = np.partition(cosines, kth_index, axis=1)[:, [kth_index]]
        above = cosines > threshold
        tied = cosines == threshold
        remaining_slots = k - above.sum(axis=1, keepdims=True)
        rows, columns = np.nonzero(
            above | (tied & (tied.cumsum(axis=1) <= remaining_slots))
        )
        matches = {
            "query": queries["query"].to_numpy()[start + rows],
            "item": items["item"].to_numpy()[columns],
        }
        chunks.append(pd.DataFrame({**matches, "cosine": cosines[rows, columns]}))
    return pd.concat(chunks)
