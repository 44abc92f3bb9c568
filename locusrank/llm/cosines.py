"""Exact cosine similarity between the vectors of a tile, in double precision."""

import numpy as np
import pyarrow as pa

from locusrank.llm import tiles
from locusrank.llm.components import find_local_roots
from locusrank.llm.workers import as_matrix

# Partial aggregate over a subset of a distinct vector's links: the linked row count and the local component root.
GAINS_SCHEMA = "item long, node long, root long, links long"


def unit_vectors(vectors: pa.ListArray) -> np.ndarray:
    """Convert equal-length vectors to a matrix with L2-normalised rows."""
    matrix, norms = _rescale_with_norms(vectors)
    return matrix / norms[:, None]


def find_close_pairs(
    tile: pa.RecordBatch, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the tile's pairs whose ``vector`` cosine similarity is at least ``threshold``."""
    matrix, norms = _rescale_with_norms(tile["vector"])
    left, right, pair_mask = tiles.get_tile_pairs(tile)
    pair_mask &= (
        matrix[left] @ matrix[right].T / (norms[left, None] * norms[right]) >= threshold
    )
    rows, cols = np.nonzero(pair_mask)
    return left[rows], right[cols]


def aggregate_gains(
    tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch | None:
    """Aggregate linked index pairs into one ``GAINS_SCHEMA`` row per linked item, or return None if there are none."""
    if not len(left):
        return None
    copies = tile["copies"].to_numpy()
    link_counts = np.bincount(left, copies[right], len(tile)) + np.bincount(
        right, copies[left], len(tile)
    )
    roots = find_local_roots(tile["node"].to_numpy(), left, right)
    columns = {
        "item": tile["item"],
        "node": tile["node"],
        "root": roots,
        "links": link_counts.astype(np.int64),
    }
    return pa.record_batch(columns).filter(link_counts > 0)


def _rescale_with_norms(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the rescaled vectors and their norms. Scaling by a power of two is exact and keeps squares in range."""
    matrix = as_matrix(vectors).astype(np.float64)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.linalg.norm(matrix, axis=1)
