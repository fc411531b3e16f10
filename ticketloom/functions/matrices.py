"""NumPy helpers for vector columns that Spark passes to tasks as Arrow arrays."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_ROWS = 1024


def blocks(num_rows: int, block_size: int = BLOCK_ROWS) -> list[slice]:
    """Split ``num_rows`` rows into consecutive slices of at most ``block_size`` rows."""
    return [
        slice(start, min(start + block_size, num_rows))
        for start in range(0, num_rows, block_size)
    ]


def find_sorted(keys: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of matching ``queries`` and their positions in the sorted, non-negative ``keys``."""
    if len(keys) and keys[-1] < len(queries) // 4:
        positions = np.searchsorted(keys, np.arange(keys[-1] + 2)).take(
            queries, mode="clip"
        )
    else:
        positions = np.searchsorted(keys, queries)
    matches = np.flatnonzero(np.append(keys, -1)[positions] == queries)
    return matches, positions[matches]


def is_dense(vectors: pa.StructArray) -> bool:
    """Return whether the vectors are dense. They must all belong to the same embedding space."""
    return vectors.field("slots").null_count > 0


def sparse_entries(
    vectors: pa.StructArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse vectors in coordinate (COO) format, as row, slot and weight arrays."""
    slots = vectors.field("slots")
    rows = np.repeat(np.arange(len(vectors)), slots.value_lengths().to_numpy())
    return (
        rows,
        slots.flatten().to_numpy(),
        vectors.field("weights").flatten().to_numpy(),
    )


def to_matrix(
    vectors: pa.StructArray, dtype: type = np.float64, order: str = "C"
) -> np.ndarray:
    """Convert vectors to a dense matrix with one row per vector."""
    shape = len(vectors), vectors.field("dim")[0].as_py()
    if is_dense(vectors):
        return (
            vectors.field("weights")
            .flatten()
            .to_numpy()
            .reshape(shape)
            .astype(dtype, order=order)
        )
    rows, slots, weights = sparse_entries(vectors)
    matrix = np.zeros(shape, dtype, order)
    matrix[rows, slots] = weights
    return matrix


def squared_row_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", matrix, matrix)


def squared_vector_norms(vectors: pa.StructArray) -> np.ndarray:
    """Return the squared L2 norm of each vector."""
    if is_dense(vectors):
        return squared_row_norms(to_matrix(vectors))
    norms = np.zeros(len(vectors))
    for block in blocks(len(vectors)):
        rows, _, weights = sparse_entries(vectors[block])
        norms[block] = np.bincount(rows, weights * weights, block.stop - block.start)
    return norms


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the pairwise squared Euclidean distances between points and centroids."""
    return np.maximum(
        squared_row_norms(points)[:, None]
        + squared_row_norms(centroids)
        - 2 * (points @ centroids.T),
        0,
    )


def to_lists(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def iter_blocks_by_space(
    batches: Iterable[pa.RecordBatch], block_size: int = BLOCK_ROWS
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Group each batch by ``space`` and yield ``(space, block)`` pairs of at most ``block_size`` rows."""
    for batch in batches:
        for space in pc.unique(batch["space"]):
            rows = batch.filter(pc.equal(batch["space"], space))
            for block in blocks(len(rows), block_size):
                yield space.as_py(), rows[block]
