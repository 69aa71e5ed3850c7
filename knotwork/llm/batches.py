"""Helpers for the Arrow batches that tasks receive."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from knotwork.functions.shipping import register_module_by_value

register_module_by_value(__name__)


def slice_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in slices that hold about `size` bytes of a column without nulls, and one row at least."""
    for batch in batches:
        slice_of_row = (
            np.cumsum(pc.binary_length(batch[column]).to_numpy(), dtype=np.int64)
            // size
        )
        _, firsts, counts = np.unique(
            slice_of_row, return_index=True, return_counts=True
        )
        yield from map(batch.slice, firsts, counts)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
